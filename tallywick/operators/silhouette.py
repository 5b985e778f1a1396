"""Silhouette scores under squared Euclidean distance.

A point's score is ``(b - a) / max(a, b)``, where ``a`` is its distance to its own cluster and ``b``
is its distance to the nearest other cluster. The distance to a cluster is

* *exact*: the mean squared distance to the cluster's points, including the point itself;
* *approximate*: the sum of squared distances to the cluster's sampled points, divided by the
  expected sample size ``min(t, cluster size)``. It is 0 for a cluster with no sampled points.

A score is null if there is no other cluster or ``a`` and ``b`` are both 0, and a mean is null if
any score is null. ``b_cap`` caps ``b`` and is its fallback value when there is no other cluster.

Scoring needs no pairwise join or shuffle of the points: see :mod:`tallywick.operators.moments`.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from tallywick.arguments import require_positive
from tallywick.functions.draws import DEFAULT_SEED, hashed_draw
from tallywick.functions.kernels import DistanceTargets
from tallywick.functions.numeric import round_for_comparison, null_if_any_null
from tallywick.operators.moments import (
    cluster_moments,
    mean_distance_targets,
    member_targets,
)
from tallywick.operators.nearest import distances_to_all, with_nearest
from tallywick.operators.sampling import (
    RandomDrawFn,
    compute_cluster_sizes,
    mark_sample,
    mark_samples,
)
from tallywick.plans.side_tables import SideTable, create_local_df
from tallywick.plans.workspace import cached

# Upper bound on b used by the file-to-report jobs: the largest signed 32-bit integer.
REPORT_B_CAP = 2147483647.0

_QUANTILE_ACCURACY = 2000


def compute_cluster_distance_sums(flagged_points: DataFrame) -> DataFrame:
    """Sum the squared distances from every point to the ``sampled`` points of each cluster.

    Returns ``(point_id, cluster_no, sampled, other_cluster_no, dist_sum)``.
    """
    targets = member_targets(_compute_sample_moments(flagged_points), lambda cluster: 1)
    distances = distances_to_all(
        flagged_points, targets, keep=["point_id", "cluster_no", "sampled"]
    )
    return distances.withColumnRenamed("distance", "dist_sum")


def with_exact_silhouette(
    clustering: DataFrame, b_cap: float | None = None
) -> DataFrame:
    """Add the exact ``a``, ``b`` and ``silhouette`` of every point."""
    moments = SideTable(cluster_moments(clustering))
    return with_silhouette_scores(clustering, mean_distance_targets(moments), b_cap)


def compute_exact_silhouette(
    clustering: DataFrame, b_cap: float | None = None
) -> DataFrame:
    """Return the mean exact score as one row: ``(n_points, n_clusters, silhouette)``."""
    moments = SideTable(cluster_moments(clustering))
    return with_silhouette_scores(
        clustering, mean_distance_targets(moments), b_cap
    ).agg(
        count("*").alias("n_points"),
        lit(moments.n_rows).alias("n_clusters"),
        mean_score().alias("silhouette"),
    )


def with_approx_silhouette(
    flagged_points: DataFrame, t: float, b_cap: float | None = None
) -> DataFrame:
    """Add every point's approximate ``a``, ``b`` and ``silhouette``.

    ``flagged_points`` is a clustering whose ``sampled`` flag was computed with the same ``t``.
    """
    return SharedSample(flagged_points, t, b_cap).approximate_scores()


def compute_approx_silhouette(
    clustering: DataFrame,
    t: float | None = None,
    seed: int = DEFAULT_SEED,
    *,
    sample_budget: float | None = None,
    b_cap: float | None = None,
) -> DataFrame:
    """Return the mean approximate score as one row: ``(n_points, n_clusters, t, silhouette)``.

    Pass either ``t`` or a total ``sample_budget`` to split evenly across the clusters.
    """
    if (t is None) == (sample_budget is None):
        raise ValueError("give either t or sample_budget")
    sizes = SideTable(compute_cluster_sizes(clustering))
    if t is None:
        t = sample_budget / max(sizes.n_rows, 1)
    scored = with_approx_silhouette(
        mark_sample(clustering, t, seed, sizes=sizes), t, b_cap
    )
    return scored.agg(
        count("*").alias("n_points"),
        lit(sizes.n_rows).alias("n_clusters"),
        when(count("*") > 0, float(t)).alias("t"),
        mean_score().alias("silhouette"),
    )


class SharedSample:
    """A sample whose moments are computed once and reused for approximate and exact scores."""

    def __init__(
        self,
        flagged_points: DataFrame,
        t: float,
        b_cap: float | None = None,
        moments: SideTable | None = None,
    ):
        require_positive(t=t)
        self._marked = flagged_points
        self._t = t
        self._b_cap = b_cap
        self._moments = moments or _compute_sample_moments(flagged_points)

    def approximate_scores(self) -> DataFrame:
        """Score every point against the sample."""
        return with_silhouette_scores(
            self._marked, _build_expected_targets(self._moments, self._t), self._b_cap
        )

    def exact_scores_of_sample(self) -> DataFrame:
        """Score the sampled points as a standalone clustering."""
        sample = self._marked.filter("sampled")
        return with_silhouette_scores(
            sample, mean_distance_targets(self._moments), self._b_cap
        )

    def misses_a_cluster(self) -> bool:
        return not self._moments.frame.filter(col("n_members") == 0).isEmpty()


@contextmanager
def cached_sample(
    clustering: DataFrame,
    t: float,
    seed: int = DEFAULT_SEED,
    b_cap: float | None = None,
) -> Iterator[SharedSample]:
    """Draw a sample and cache it within the context, so scoring it does not rescan the input."""
    dimension = F.max(array_size("features")).alias("dimension")
    by_cluster = clustering.groupBy("cluster_no")
    sizes = SideTable(by_cluster.agg(count("*").alias("cluster_size"), dimension))
    flagged_points = mark_sample(
        clustering.drop("dimension"), t, seed, sizes=sizes
    ).drop("dimension")
    with cached(flagged_points.filter("sampled")) as sample:
        sample_moments = cluster_moments(sample).drop("cluster_size", "dimension")
        moments = sizes.frame.join(sample_moments, "cluster_no", "left").fillna(
            0, ["n_members", "scatter"]
        )
        yield SharedSample(flagged_points, t, b_cap, SideTable(moments))


def evaluate_clustering(
    clustering: DataFrame,
    t: float,
    seed: int = DEFAULT_SEED,
    *,
    draw: RandomDrawFn = hashed_draw,
    b_cap: float | None = None,
) -> DataFrame:
    """Return one row: ``(n_points, sample_size, approx_silh_full, exact_silh_sample)``.

    The first score is the approximate silhouette of all points. The second is the exact
    silhouette of the same sample, ignoring clusters with no sampled points.
    """
    sample = SharedSample(mark_sample(clustering, t, seed, draw=draw), t, b_cap)
    sample_summary = sample.exact_scores_of_sample().agg(
        struct(count("*").alias("size"), mean_score().alias("score"))
    )
    return (
        sample.approximate_scores()
        .agg(count("*").alias("n_points"), mean_score().alias("approx_silh_full"))
        .withColumn("sample", sample_summary.scalar())
        .select(
            "n_points",
            col("sample.size").alias("sample_size"),
            "approx_silh_full",
            col("sample.score").alias("exact_silh_sample"),
        )
    )


def summarize_silhouette_by_cluster(scored: DataFrame) -> DataFrame:
    """Return each cluster's size, mean and minimum score, and number of negative scores."""
    return scored.groupBy("cluster_no").agg(
        count("*").alias("cluster_size"),
        mean_score().alias("mean_silhouette"),
        null_if_any_null("silhouette", F.min("silhouette")).alias("min_silhouette"),
        count_if(
            (col("silhouette") < 0) & (round_for_comparison("silhouette") < 0)
        ).alias("n_negative"),
    )


def compute_silhouette_quantiles(
    scored: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Return ``n_scored`` and approximate score quantiles (e.g. column ``q05``) per cluster."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("silhouette", probabilities, _QUANTILE_ACCURACY)
    return scored.groupBy("cluster_no").agg(
        count("silhouette").alias("n_scored"),
        *(
            quantiles[i].alias(f"q{percentile:02d}")
            for i, percentile in enumerate(percentiles)
        ),
    )


def evaluate_sample_sizes(
    clustering: DataFrame, t_values: Sequence[int], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the sample size and absolute error of the approximate silhouette for each ``t``.

    Moments for all samples are computed in one scan, and all scores in another.
    """
    flagged_points = mark_samples(clustering, t_values, seed)
    moments = SideTable(
        cluster_moments(flagged_points, ["t", "cluster_no"], col("sampled"))
    ).frame
    targets = {"_exact": mean_distance_targets(SideTable(cluster_moments(clustering)))}
    for t in t_values:
        targets[f"_t{t}"] = _build_expected_targets(
            SideTable(moments.filter(col("t") == t)), t
        )
    with_distances = with_nearest(clustering, targets, own="cluster_no")
    scores = {
        name: _silhouette_score(col(name).own_distance, col(name).distance)
        for name in targets
    }
    means = with_distances.agg(
        *(mean_score(score).alias(name) for name, score in scores.items())
    ).first()

    results = create_local_df(
        clustering.sparkSession,
        [(t, means[f"_t{t}"], means["_exact"]) for t in sorted(set(t_values))],
        "t int, approx_silhouette double, exact_silhouette double",
    )
    sizes = moments.groupBy("t").agg(
        F.sum(least("t", "cluster_size")).alias("expected_size"),
        F.sum("n_members").alias("sample_size"),
    )
    return (
        sizes.join(results, "t", "right")
        .fillna(0, ["expected_size", "sample_size"])
        .withColumn(
            "abs_error", F.abs(col("approx_silhouette") - col("exact_silhouette"))
        )
    )


def with_silhouette_scores(
    clustering: DataFrame,
    targets: Iterable[DistanceTargets],
    b_cap: float | None = None,
) -> DataFrame:
    """Add ``a``, ``b`` and ``silhouette``, using the distances defined by ``targets``."""
    with_distances = with_nearest(clustering, {"_nearest": targets}, own="cluster_no")
    a = col("_nearest.own_distance")
    b = col("_nearest.distance")
    if b_cap is not None:
        b = least(b, lit(float(b_cap)))
    return with_distances.withColumns(
        {"a": a, "b": b, "silhouette": _silhouette_score(a, b)}
    ).drop("_nearest")


def mean_score(score: Column | str = "silhouette") -> Column:
    """Return an aggregate expression for the mean score, which is null if any score is null."""
    return null_if_any_null(score, avg(score))


def _silhouette_score(a: Column, b: Column) -> Column:
    return try_divide(b - a, greatest(a, b))


def _compute_sample_moments(flagged_points: DataFrame) -> SideTable:
    return SideTable(cluster_moments(flagged_points, where=col("sampled")))


def _build_expected_targets(
    sample_moments: SideTable, t: float
) -> Iterator[DistanceTargets]:
    return member_targets(sample_moments, lambda cluster: min(t, cluster.cluster_size))
