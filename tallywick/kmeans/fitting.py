"""Fit k-means to ``(point_id, features)`` rows.

Each point is assigned to its nearest center by squared Euclidean distance, with ties broken by
the lowest cluster number. ``cluster_size`` and ``cost`` always describe the returned centers.
Random values are derived by hashing the seed and ``point_id``, so a fit is reproducible regardless
of row order or partitioning.

A fit runs until it converges or reaches ``max_iter``. Given a ``tolerance``, such as 0.001, it also
stops once another iteration would reduce the cost by no more than that fraction.
"""

import math
from collections.abc import Sequence
from dataclasses import replace
from itertools import count, islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, transform

from tallywick.arguments import require_at_least, require_positive
from tallywick.functions.draws import DEFAULT_SEED, hashed_draw
from tallywick.kmeans import lloyd
from tallywick.kmeans.lloyd import KMeansFit
from tallywick.kmeans.packed import PackedPoints
from tallywick.kmeans.seeding import choose_initial_centers
from tallywick.operators.assignment import with_size_and_cost
from tallywick.operators.moments import cluster_moments
from tallywick.plans.ranking import collect_top
from tallywick.plans.side_tables import create_local_df

_SAMPLED_POINTS_PER_TASK = 100_000
_CLUSTERS_SCHEMA = "cluster_no int, center array<double>, cluster_size bigint"


def fit_models(
    points: PackedPoints,
    k_values: Sequence[int],
    max_iter: int,
    seeds: Sequence[int] = (DEFAULT_SEED,),
    tolerance: float = 0.0,
) -> list[KMeansFit]:
    """Fit one model per (seed, k) pair, in seed-major order, sharing passes over the points."""
    require_at_least(1, k=min(k_values), max_iter=max_iter)
    initial_centers, init_seconds = choose_initial_centers(points, k_values, seeds)
    fits = lloyd.fit_until_converged(points, initial_centers, max_iter, tolerance)
    return [
        replace(fit, seconds=fit.seconds + seconds)
        for fit, seconds in zip(fits, init_seconds)
    ]


def kmeans_fit(
    points: DataFrame,
    k: int,
    max_iter: int = 20,
    seed: int = DEFAULT_SEED,
    tolerance: float = 0.0,
) -> DataFrame:
    """Fit ``k`` non-empty clusters and return ``(cluster_no, center, cluster_size, cost)``.

    Fewer clusters are returned only if there are fewer than ``k`` distinct points.
    """
    with PackedPoints(points) as packed:
        (fit,) = fit_models(packed, [k], max_iter, [seed], tolerance)
    return fit_to_dataframe(points.sparkSession, fit)


def kmeans_fit_on_sample(
    points: DataFrame,
    k: int,
    sample_size: float,
    max_iter: int = 20,
    seed: int = DEFAULT_SEED,
    tolerance: float = 0.0,
) -> DataFrame:
    """Fit on a uniform sample of about ``sample_size`` points, then evaluate on the full dataset.

    Returns ``(cluster_no, center, n_sampled, cluster_size, cost)``.
    """
    require_positive(sample_size=sample_size)
    sample = points.filter(
        hashed_draw("point_id", seed) * points.count() <= sample_size
    )
    repartitioned = sample.repartition(
        math.ceil(sample_size / _SAMPLED_POINTS_PER_TASK)
    )
    centers = kmeans_fit(repartitioned, k, max_iter, seed, tolerance).drop("cost")
    return with_size_and_cost(
        centers.withColumnRenamed("cluster_size", "n_sampled"), points
    )


def kmeans_standardized(
    points: DataFrame,
    k: int,
    max_iter: int = 20,
    seed: int = DEFAULT_SEED,
    tolerance: float = 0.0,
) -> DataFrame:
    """Like :func:`kmeans_fit`, with each feature standardized to unit population variance.

    Constant features do not affect distances. Centers are returned in the original units.
    """
    moments = cluster_moments(points.withColumn("cluster_no", lit(0))).first()
    if moments is None:
        return kmeans_fit(points, k, max_iter, seed)
    mean = np.array(moments.centroid)
    stddev = np.sqrt(moments.variance)
    scale = np.divide(1, stddev, out=np.zeros_like(stddev), where=stddev > 0)
    scaled = transform("features", lambda x, i: (x - lit(mean)[i]) * lit(scale)[i])
    with PackedPoints(points.withColumn("features", scaled)) as packed:
        (fit,) = fit_models(packed, [k], max_iter, [seed], tolerance)
    return fit_to_dataframe(
        points.sparkSession, replace(fit, centers=mean + fit.centers * stddev)
    )


def kmeans_from_given_centers(
    points: DataFrame, centers: DataFrame, iterations: int
) -> DataFrame:
    """Run exactly ``iterations`` Lloyd iterations from the given ``(cluster_no, center)`` rows.

    Cluster numbers are preserved, and centers of empty clusters do not move. Returns
    ``(cluster_no, center, cluster_size, moved)``, where ``moved`` is the Euclidean distance from
    the initial center.
    """
    require_at_least(0, iterations=iterations)
    labels, initial_centers = collect_centers(centers)
    rows = []
    if labels:
        with PackedPoints(points) as packed:
            fit = lloyd.iterate(packed, initial_centers, iterations)
        displacements = np.linalg.norm(fit.centers - initial_centers, axis=1)
        rows = zip(
            labels, fit.centers.tolist(), fit.sizes.tolist(), displacements.tolist()
        )
    return create_local_df(
        points.sparkSession, rows, f"{_CLUSTERS_SCHEMA}, moved double"
    )


def kmeans_convergence_trace(
    points: DataFrame,
    centers: DataFrame,
    max_iter: int = 20,
    min_move: float = lloyd.MIN_MOVE,
) -> DataFrame:
    """Return ``(round_no, cost, n_changed, max_move)`` for each iteration from the given centers.

    Stops early after the first iteration in which no center moves further than ``min_move``.
    """
    require_at_least(1, max_iter=max_iter)
    labels, initial_centers = collect_centers(centers)
    rows = []
    with PackedPoints(points) as packed:
        trace = (
            lloyd.trace_iterations(packed, initial_centers)
            if labels and packed.n_points
            else []
        )
        for iteration, stats in enumerate(islice(trace, max_iter), start=1):
            rows.append((iteration, *stats))
            if stats.max_move <= min_move:
                break
    schema = "round_no int, cost double, n_changed bigint, max_move double"
    return create_local_df(points.sparkSession, rows, schema)


def first_points(points: DataFrame, k: int) -> np.ndarray:
    """Return the ``k`` points with the lowest ``point_id``, for initialization without a seed."""
    rows = collect_top(points.select("point_id", "features"), k, ["point_id"])
    return (
        np.array([row.features for row in rows], dtype=float)
        if rows
        else np.empty((0, 1))
    )


def collect_centers(centers: DataFrame) -> tuple[list[int], np.ndarray]:
    """Collect one model's cluster numbers and center coordinates, sorted by ``cluster_no``."""
    rows = sorted(centers.select("cluster_no", "center").collect())
    return [row.cluster_no for row in rows], np.array(
        [row.center for row in rows], dtype=float
    )


def fit_to_dataframe(spark: SparkSession, fit: KMeansFit) -> DataFrame:
    """Convert a fit to ``(cluster_no, center, cluster_size, cost)`` rows."""
    rows = zip(count(), fit.centers.tolist(), fit.sizes.tolist(), fit.costs.tolist())
    return create_local_df(spark, rows, f"{_CLUSTERS_SCHEMA}, cost double")
