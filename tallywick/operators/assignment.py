"""Assign points to stored cluster centers.

*Centers* have ``cluster_no`` and ``center``. A point is assigned to its nearest center by squared
Euclidean distance, with ties broken by the lowest ``cluster_no``.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tallywick.functions.kernels import DistanceTargets
from tallywick.functions.numeric import round_for_comparison
from tallywick.functions.vectors import is_valid_vector
from tallywick.operators.nearest import with_nearest
from tallywick.plans.ranking import get_top_per_group
from tallywick.plans.side_tables import SideTable
from tallywick.plans.workspace import cached, materialize


def filter_valid_points(points: DataFrame, dimension: int) -> DataFrame:
    """Keep the rows whose ``features`` contain exactly ``dimension`` finite numbers."""
    return points.filter(is_valid_vector("features", dimension))


def center_targets(centers: DataFrame) -> Iterator[DistanceTargets]:
    """Yield the centers as distance targets, in blocks small enough to send to tasks."""
    for block in SideTable(centers.select("cluster_no", "center")).blocks():
        labels, positions = zip(*sorted(block))
        matrix = np.array(positions, dtype=float)
        if matrix.ndim != 2 or matrix.size == 0 or not np.isfinite(matrix).all():
            raise ValueError(
                "centers must have the same number of coordinates, all finite"
            )
        yield DistanceTargets(
            np.array(labels), matrix, np.ones(len(block)), np.zeros(len(block))
        )


def assign_nearest_center(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Add ``cluster_no`` and ``sq_distance``; both are null for an invalid point or no centers."""
    nearest = with_nearest(points, {"_nearest": center_targets(centers)})
    return nearest.withColumns(
        {
            "cluster_no": col("_nearest.cluster_no"),
            "sq_distance": col("_nearest.distance"),
        }
    ).drop("_nearest")


def with_size_and_cost(centers: DataFrame, points: DataFrame) -> DataFrame:
    """Add each center's ``cluster_size`` and ``cost`` (sum of squared distances to its points)."""
    totals = (
        assign_nearest_center(points, centers)
        .groupBy("cluster_no")
        .agg(count("*").alias("cluster_size"), F.sum("sq_distance").alias("cost"))
    )
    return centers.join(totals, "cluster_no", "left").fillna(
        0, ["cluster_size", "cost"]
    )


def center_set_migration(
    points: DataFrame, previous: DataFrame, current: DataFrame
) -> DataFrame:
    """Return the count and share of each previous cluster's points in each current cluster."""
    targets = {"previous": center_targets(previous), "current": center_targets(current)}
    transitions = (
        with_nearest(points.select("features"), targets)
        .groupBy(
            *(col(name).cluster_no.alias(f"{name}_cluster_no") for name in targets)
        )
        .agg(count("*").alias("n_points"))
        .dropna()
    )
    previous_size = F.sum("n_points").over(Window.partitionBy("previous_cluster_no"))
    return transitions.withColumn("share_of_previous", col("n_points") / previous_size)


def cluster_outliers(points: DataFrame, centers: DataFrame, n: int) -> DataFrame:
    """Return each cluster's ``n`` points furthest from its center and its mean squared distance."""
    assigned = assign_nearest_center(points, centers)
    order = [round_for_comparison("sq_distance").desc(), "point_id"]
    with cached(assigned.select("cluster_no", "point_id", "sq_distance")) as distances:
        mean = avg("sq_distance").alias("cluster_mean_sq_distance")
        furthest = get_top_per_group(distances, n, ["cluster_no"], order)
        means = distances.groupBy("cluster_no").agg(mean)
        outliers = materialize(furthest.join(means, "cluster_no"))
    return outliers.select(
        "cluster_no", "rank_no", "point_id", "sq_distance", "cluster_mean_sq_distance"
    )
