"""Streaming jobs for points. Rows with incomplete or non-finite coordinates are skipped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, isnotnull, lit, zip_with
from pyspark.sql.streaming import StreamingQuery

from tallywick.arguments import require_positive
from tallywick.functions.draws import DEFAULT_SEED
from tallywick.operators.assignment import assign_nearest_center, filter_valid_points
from tallywick.operators.moments import (
    cluster_moments,
    coordinate_moments,
    gather_moments,
)
from tallywick.operators.sampling import compute_cluster_sizes, mark_sample
from tallywick.plans.side_tables import SideTable
from tallywick.sources.versions import DraftVersion
from tallywick.streaming.base import (
    SMALL_STATE_PARTITIONS,
    AggregatingStreamJob,
    AppendOnlyTable,
    StreamJob,
)

_ASSIGNMENT_SCHEMA = (
    "point_id bigint, observed_day date, cluster_no int, sq_distance double"
)


class ClusterProfilesStream(AggregatingStreamJob):
    """Maintain each cluster's size, centroid and scatter over a stream of labeled points.

    The state consists of a few running moments per cluster and coordinate.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dimension: int,
        state_partitions: int = SMALL_STATE_PARTITIONS,
    ):
        super().__init__(spark, path, state_partitions)
        self._dimension = dimension

    def prepare(self, df: DataFrame) -> DataFrame:
        return coordinate_moments(
            _filter_labeled(filter_valid_points(df, self._dimension))
        )

    def publish(self, batch_df: DataFrame, draft: DraftVersion) -> None:
        profiles = gather_moments(batch_df).select(
            "cluster_no", "cluster_size", "centroid", "scatter"
        )
        draft.replace("profiles", profiles)

    def read(self) -> DataFrame:
        """Return cluster profiles as ``(cluster_no, cluster_size, centroid, scatter)``."""
        return self.store.read("profiles")


class StratifiedSampleStream(StreamJob):
    """Maintain a stratified sample of about ``t`` points per cluster as the clusters grow.

    Each point's random value is fixed and its cluster's sampling probability only decreases, so
    dropped points never re-enter. After each batch the sample matches a batch job over all points.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dimension: int,
        t: float,
        seed: int = DEFAULT_SEED,
    ):
        require_positive(t=t)
        super().__init__(spark, path)
        self._dimension = dimension
        self._t = t
        self._seed = seed

    def prepare(self, df: DataFrame) -> DataFrame:
        valid_points = _filter_labeled(filter_valid_points(df, self._dimension))
        return valid_points.select("point_id", "cluster_no", "features")

    def publish(self, batch_df: DataFrame, draft: DraftVersion) -> None:
        draft.merge(
            "sizes", compute_cluster_sizes(batch_df), _sum_cluster_sizes, max_parts=1
        )
        candidates = batch_df
        if "sample" in draft:
            candidates = batch_df.unionByName(draft.read("sample").drop("cluster_size"))
        flagged_points = mark_sample(
            candidates, self._t, self._seed, sizes=SideTable(draft.read("sizes"))
        )
        draft.replace(
            "sample",
            flagged_points.filter("sampled").select(*batch_df.columns, "cluster_size"),
        )

    def read(self) -> DataFrame:
        """Return the sample as ``(point_id, cluster_no, features, cluster_size)``."""
        return self.store.read("sample")


class DailyClusterLoadStream:
    """Assign incoming points to fixed centers and track daily counts and distances per cluster.

    One query appends the assignments to ``<path>/assignments`` and a second aggregates that table
    by day. Points are grouped by event date (``observed_at``), however late they arrive.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        centers: DataFrame,
        state_partitions: int = SMALL_STATE_PARTITIONS,
    ):
        self._centers = SideTable(centers)
        self._assignments = AppendOnlyTable(
            spark, path, "assignments", _ASSIGNMENT_SCHEMA
        )
        self._days = _DailyLoad(spark, f"{path}/days", state_partitions)

    def start(self, df: DataFrame, interval: str) -> list[StreamingQuery]:
        """Start both queries, or resume them from their checkpoints."""
        assignment_query = self._assignments.start(self._label(df), interval)
        return [
            assignment_query,
            self._days.start(self._assignments.read_stream(), interval),
        ]

    def catch_up(self, df: DataFrame) -> None:
        """Process all available input, then stop."""
        self._assignments.start(self._label(df)).awaitTermination()
        self._days.catch_up(self._assignments.read_stream())

    def read(self) -> DataFrame:
        """Return ``(observed_day, cluster_no, n_points, mean_sq_distance, max_sq_distance)``."""
        return self._days.read()

    def read_assignments(self) -> DataFrame:
        """Return one ``(point_id, observed_day, cluster_no, sq_distance)`` row per point."""
        return self._assignments.read()

    def _label(self, df: DataFrame) -> DataFrame:
        observed_day = col("observed_at").cast("date").alias("observed_day")
        assignments = _filter_labeled(assign_nearest_center(df, self._centers.frame))
        return assignments.select(
            col("point_id").cast("bigint"), observed_day, "cluster_no", "sq_distance"
        )


class _DailyLoad(AggregatingStreamJob):
    def prepare(self, df: DataFrame) -> DataFrame:
        return df.groupBy("observed_day", "cluster_no").agg(
            count("*").alias("n_points"),
            avg("sq_distance").alias("mean_sq_distance"),
            F.max("sq_distance").alias("max_sq_distance"),
        )

    def publish(self, batch_df: DataFrame, draft: DraftVersion) -> None:
        draft.replace("days", batch_df)

    def read(self) -> DataFrame:
        return self.store.read("days")


class KMeansStream(StreamJob):
    """Update k-means centers incrementally, without reprocessing earlier points.

    Each batch's points are assigned to the nearest center, and each center becomes the running
    mean of all its assigned points. Centers with no points keep their value from ``centers``.
    """

    def __init__(self, spark: SparkSession, path: str, centers: DataFrame):
        super().__init__(spark, path)
        self._start = centers.select("cluster_no", "center", lit(0).alias("n_assigned"))

    def publish(self, batch_df: DataFrame, draft: DraftVersion) -> None:
        centers = draft.read("centers") if "centers" in draft else self._start
        batch_moments = cluster_moments(
            _filter_labeled(assign_nearest_center(batch_df, centers))
        )
        n_assigned = col("n_assigned") + coalesce("cluster_size", lit(0))
        batch_weight = col("cluster_size") / n_assigned
        new_center = zip_with(
            "center",
            "centroid",
            lambda old, new: new + (old - new) * (1 - batch_weight),
        )
        updated_centers = centers.join(batch_moments, "cluster_no", "left").select(
            "cluster_no",
            coalesce(new_center, "center").alias("center"),
            n_assigned.alias("n_assigned"),
        )
        draft.replace("centers", updated_centers)

    def read(self) -> DataFrame:
        """Return the current centers as ``(cluster_no, center, n_assigned)``."""
        return self.store.read("centers")


def _filter_labeled(points: DataFrame) -> DataFrame:
    return points.filter(isnotnull("cluster_no"))


def _sum_cluster_sizes(sizes: DataFrame) -> DataFrame:
    return sizes.groupBy("cluster_no").agg(F.sum("cluster_size").alias("cluster_size"))
