"""Fit a small k-means model for each group of points in a single job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    get,
    isnotnull,
    lit,
    sort_array,
    struct,
    transform,
    zip_with,
)

from tallywick.arguments import require_at_least
from tallywick.functions.vectors import mean_offset, squared_distance
from tallywick.plans.evaluation import with_columns_no_pushdown
from tallywick.plans.joins import join_salted, with_salt
from tallywick.plans.partitioning import laid_out, estimate_partition_count
from tallywick.plans.ranking import get_top_per_group
from tallywick.plans.workspace import materialize


def kmeans_by_group(
    points: DataFrame, group_col: str, dimension: int, k: int, iterations: int
) -> DataFrame:
    """Return ``(group_col, cluster_no, center, cluster_size)`` after exactly ``iterations`` steps.

    Each group is initialized from its ``k`` lowest-id points, and empty clusters keep their center.
    ``cluster_size`` counts the points assigned in the last iteration. Null groups are excluded.

    Models are kept in a DataFrame because there may be millions, and large groups are salted across
    many tasks. The points are shuffled only once; each iteration joins the models to them.
    """
    require_at_least(1, dimension=dimension, k=k, iterations=iterations)
    filtered_df = points.filter(isnotnull(group_col)).select(
        group_col, "point_id", "features"
    )
    salted_df = with_salt(filtered_df, group_col, "salt", spread_by="point_id")
    with laid_out(
        salted_df, estimate_partition_count(filtered_df), group_col, "salt"
    ) as partitioned_df:
        centers = materialize(_init_centers(partitioned_df, group_col, k))
        for _ in range(iterations):
            assigned_df = _assign_clusters(
                partitioned_df, centers, group_col, dimension
            )
            centers = materialize(
                _update_centers(centers, assigned_df, group_col, dimension)
            )
    return centers.drop("salt")


def _init_centers(partitioned_df: DataFrame, group_col: str, k: int) -> DataFrame:
    max_salts = partitioned_df.groupBy(group_col).agg(F.max("salt").alias("salt"))
    initial_centers = get_top_per_group(
        partitioned_df, k, [group_col], ["point_id"]
    ).select(
        group_col,
        (col("rank_no") - 1).alias("cluster_no"),
        col("features").alias("center"),
    )
    return initial_centers.join(max_salts, group_col)


def _assign_clusters(
    partitioned_df: DataFrame, centers: DataFrame, group_col: str, dimension: int
) -> DataFrame:
    sorted_centers = sort_array(collect_list(struct("cluster_no", "center")))["center"]
    models = centers.groupBy(group_col, "salt").agg(sorted_centers.alias("centers"))
    point = col("features")
    distances = transform(
        "centers", lambda center: squared_distance(point, center, dimension)
    )
    nearest_index = array_position("distances", array_min("distances")) - 1
    joined_df = join_salted(partitioned_df, models, group_col, "salt")
    return (
        with_columns_no_pushdown(joined_df, {"distances": distances})
        .withColumn("cluster_no", nearest_index.cast("int"))
        .withColumn("center", get("centers", "cluster_no"))
    )


def _update_centers(
    centers: DataFrame, assigned_df: DataFrame, group_col: str, dimension: int
) -> DataFrame:
    shifts = assigned_df.groupBy(group_col, "cluster_no").agg(
        count("*").alias("n_assigned"),
        mean_offset("features", "center", dimension).alias("shift"),
    )
    updated_center = zip_with(
        "center", "shift", lambda position, shift: position + shift
    )
    return centers.join(shifts, [group_col, "cluster_no"], "left").select(
        group_col,
        "cluster_no",
        coalesce(updated_center, "center").alias("center"),
        coalesce("n_assigned", lit(0)).alias("cluster_size"),
        "salt",
    )
