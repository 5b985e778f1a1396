"""Compute each cluster's count, centroid and scatter.

These are sufficient statistics for squared distances to a cluster's points, which makes every
silhouette computation here linear in the number of points.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr, posexplode_outer, raise_error, when

from tallywick.functions.kernels import DistanceTargets
from tallywick.functions.vectors import squared_distance
from tallywick.plans.side_tables import SideTable

_INVALID_POINTS_MESSAGE = "points must have the same number of coordinates, all finite"


def cluster_moments(
    points: DataFrame,
    group_cols: Sequence[str] = ("cluster_no",),
    where: Column | None = None,
) -> DataFrame:
    """Compute each cluster's moments in a single scan.

    Returns ``(*group_cols, cluster_size, dimension, n_members, centroid, variance, scatter)``.
    Members are the points that satisfy ``where`` (all by default). ``variance`` holds their
    population variance per coordinate and ``scatter`` their sum of squared distances to
    ``centroid``. A cluster without members has an empty centroid and zero scatter.
    """
    return gather_moments(coordinate_moments(points, group_cols, where), group_cols)


def coordinate_moments(
    points: DataFrame,
    group_cols: Sequence[str] = ("cluster_no",),
    where: Column | None = None,
) -> DataFrame:
    """Run the first step of :func:`cluster_moments`, a streaming-compatible aggregation.

    Returns a row per cluster and coordinate, and one with a null ``axis`` for the non-members.
    """
    features = col("features").cast("array<double>")
    member_features = features if where is None else when(where, features)
    return (
        points.withColumn("dimension", expr("coalesce(array_size(features), 0)"))
        .select(
            *group_cols,
            "dimension",
            posexplode_outer(member_features).alias("axis", "x")
        )
        .groupBy(*group_cols, "dimension", "axis")
        .agg(
            expr("count(*) AS n"),
            expr("count_if(abs(x) < double('inf')) AS n_finite"),
            # Integer parts sum exactly, which keeps the mean precise under a large offset.
            expr("(sum(rint(x)) + sum(x - rint(x))) / count(*) AS mean"),
            expr("var_pop(x) AS variance"),
            expr("if(min(x) = max(x), min(x), NULL) AS constant"),
        )
    )


def gather_moments(
    axis_stats: DataFrame, group_cols: Sequence[str] = ("cluster_no",)
) -> DataFrame:
    """Run the second step of :func:`cluster_moments`, aggregating to one row per cluster."""
    # Use a constant coordinate's value as its mean, so identical points have exactly 0 distance.
    corrected_stats = axis_stats.withColumns(
        {
            "mean": expr("coalesce(constant, mean)"),
            "variance": expr("if(constant IS NULL, variance, 0)"),
        }
    )
    axes = expr(
        "sort_array(collect_list((axis, mean, variance)) FILTER (WHERE axis >= 0))"
    )
    is_invalid = expr(
        "min(dimension) < greatest(max(dimension), 1) OR any(axis >= 0 AND n_finite < n)"
    )
    return corrected_stats.groupBy(*group_cols).agg(
        expr("sum(n) FILTER (WHERE axis IS NULL OR axis = 0) AS cluster_size"),
        expr("max(dimension) AS dimension"),
        expr("sum(if(axis = 0, n, 0)) AS n_members"),
        when(is_invalid, raise_error(_INVALID_POINTS_MESSAGE))
        .otherwise(axes["mean"])
        .alias("centroid"),
        axes["variance"].alias("variance"),
        expr("coalesce(sum(variance * n), 0) AS scatter"),
    )


def member_targets(
    moments: SideTable, divisor_fn: Callable[[Row], float]
) -> Iterator[DistanceTargets]:
    """Yield targets measuring the sum of squared distances to a cluster's members over a divisor.

    ``divisor_fn`` is called on each row of :func:`cluster_moments`. Clusters with a zero divisor
    are skipped.
    """
    for block in moments.blocks():
        if any(row.cluster_no is None for row in block):
            raise ValueError("every point of a clustering must have a cluster_no")
        rows = sorted(filter(divisor_fn, block), key=lambda row: row.cluster_no)
        if not rows:
            continue
        if len({row.dimension for row in [moments.first, *rows]}) > 1:
            raise ValueError(_INVALID_POINTS_MESSAGE)
        divisors = np.array([divisor_fn(row) for row in rows], dtype=float)
        yield DistanceTargets(
            labels=np.array([row.cluster_no for row in rows]),
            positions=np.array([row.centroid or [0.0] * row.dimension for row in rows]),
            scales=np.array([row.n_members for row in rows]) / divisors,
            offsets=np.array([row.scatter for row in rows]) / divisors,
        )


def mean_distance_targets(moments: SideTable) -> Iterator[DistanceTargets]:
    """Yield targets measuring the mean squared distance to a cluster's members."""
    return member_targets(moments, lambda cluster: cluster.n_members)


def with_centroid_distance(clustering: DataFrame, moments: SideTable) -> DataFrame:
    """Join each point to its cluster's moments and add ``centroid_sq_distance``."""
    members = clustering.select("point_id", "features", "cluster_no")
    dimension = moments.first.dimension if moments.first else 1
    return moments.join_to(members, "cluster_no", "cluster_size").withColumn(
        "centroid_sq_distance",
        squared_distance(col("features"), col("centroid"), dimension),
    )
