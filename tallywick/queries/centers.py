"""Apply the stored ``center_sets`` to ``feature_points``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tallywick.kmeans import selection
from tallywick.operators import assignment
from tallywick.plans.workspace import new_scratch_path
from tallywick.queries.inputs import center_sets, centers, load_valid_points
from tallywick.sources.line_ids import with_position_ids
from tallywick.sources.readers import read_labeled_points
from tallywick.sources.tables import DIMENSIONS, read_table
from tallywick.sources.writers import write_labeled_points


def assign_nearest_center(
    spark: SparkSession, data_dir: str, set_name: str = "current"
) -> DataFrame:
    """Assign each point to its nearest center, or to null if its feature vector is invalid."""
    assigned_df = assignment.assign_nearest_center(
        read_table(spark, data_dir, "feature_points"),
        centers(spark, data_dir, set_name),
    )
    return assigned_df.select("point_id", "cluster_no", "sq_distance")


def export_labeled_points(
    spark: SparkSession,
    data_dir: str,
    set_name: str = "fine",
    output: str | None = None,
) -> DataFrame:
    """Export labeled points to files for clustering evaluation and read them back."""
    output = output or new_scratch_path(spark, "labeled-points")
    assigned_df = assignment.assign_nearest_center(
        load_valid_points(spark, data_dir, "feature_points"),
        centers(spark, data_dir, set_name),
    )
    write_labeled_points(assigned_df.filter(isnotnull("cluster_no")), output)
    exported_df = read_labeled_points(
        spark, output, DIMENSIONS["feature_points"], strict=True, ids=with_position_ids
    )
    return exported_df.select("features", "cluster_no")


def center_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost and exact silhouette score of each stored center set."""
    return selection.center_set_comparison(
        load_valid_points(spark, data_dir, "feature_points"),
        center_sets(spark, data_dir),
    )


def center_set_migration(
    spark: SparkSession,
    data_dir: str,
    previous: str = "previous",
    current: str = "current",
) -> DataFrame:
    """Summarize how cluster assignments change between two center sets."""
    return assignment.center_set_migration(
        load_valid_points(spark, data_dir, "feature_points"),
        centers(spark, data_dir, previous),
        centers(spark, data_dir, current),
    )


def cluster_outliers(
    spark: SparkSession, data_dir: str, set_name: str = "current", n: int = 20
) -> DataFrame:
    """Return the ``n`` points in each cluster that are farthest from its center."""
    return assignment.cluster_outliers(
        load_valid_points(spark, data_dir, "feature_points"),
        centers(spark, data_dir, set_name),
        n,
    )
