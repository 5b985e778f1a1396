"""Estimate the standard silhouette (Rousseeuw, 1987), which uses unsquared Euclidean distances.

Mean Euclidean distances have no closed form, so every point is compared with a sample of each
cluster. Importance sampling favors members far from the centroid and downweights them accordingly,
since a few outliers would otherwise dominate the error.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from tallywick.arguments import require_at_least
from tallywick.functions.draws import DEFAULT_SEED, hashed_draw
from tallywick.functions.kernels import (
    NO_TARGET,
    DistanceTargets,
    row_slices,
    squared_row_norms,
)
from tallywick.functions.numeric import null_if_any_null
from tallywick.operators.moments import cluster_moments, with_centroid_distance
from tallywick.operators.nearest import with_nearest
from tallywick.plans.side_tables import SideTable
from tallywick.plans.workspace import materialize

# Limit on the expected number of sampled points in each block sent to the tasks.
MAX_SHIPPED_POINTS = 100_000


def approx_plain_silhouette(
    clustering: DataFrame, t: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``(cluster_no, cluster_size, mean_silhouette, overall_silhouette)``.

    ``a`` is a point's mean distance to the *other* points of its cluster. A point scores 0 if its
    cluster is a singleton or ``a`` and ``b`` are both 0; with one cluster the scores are null.
    About ``t`` points are sampled per cluster, and the result is exact if no cluster is larger.
    """
    require_at_least(1, t=t)
    members = with_centroid_distance(clustering, SideTable(cluster_moments(clustering)))
    samples = SideTable(
        _weighted_samples(members, t, seed), max(1, MAX_SHIPPED_POINTS // t)
    )
    points = members.select("cluster_no", "cluster_size", "features")
    nearest = with_nearest(
        points, {"nearest": _sample_targets(samples)}, own="cluster_no"
    )

    size = col("cluster_size")
    b = col("nearest.distance")
    a = try_divide(col("nearest.own_distance") * size, size - 1)
    score = when(b.isNotNull(), coalesce(try_divide(b - a, greatest(a, b)), lit(0.0)))
    cluster_scores = materialize(
        nearest.groupBy("cluster_no", "cluster_size").agg(
            null_if_any_null(score, avg(score)).alias("mean_silhouette")
        )
    )
    overall = cluster_scores.agg(F.sum(size * col("mean_silhouette")) / F.sum(size))
    return cluster_scores.withColumn("overall_silhouette", overall.scalar())


def _weighted_samples(members: DataFrame, t: int, seed: int) -> DataFrame:
    """Return one row per cluster with a weighted sample whose expected size is at most ``t``."""
    uniform_share = 1 / col("cluster_size")
    scatter_share = coalesce(
        try_divide("centroid_sq_distance", "scatter"), uniform_share
    )
    inclusion_prob = least(t * (uniform_share + scatter_share) / 2, lit(1.0))
    inclusion_prob = when(col("cluster_size") > t, inclusion_prob).otherwise(1.0)
    weighted_point = struct("features", (1 / inclusion_prob).alias("weight"))
    return (
        members.filter(hashed_draw("point_id", seed) <= inclusion_prob)
        .groupBy("cluster_no")
        .agg(collect_list(weighted_point).alias("sample"))
        .select("cluster_no", "sample.features", "sample.weight")
    )


@dataclass(frozen=True)
class _SampleTargets(DistanceTargets):
    """Targets measuring the weighted mean Euclidean distance to each cluster's sampled members.

    ``members`` are centered on the sample centroids in ``positions``. The distance to a centroid
    is a lower bound on the mean distance, which prunes most clusters without a full comparison.
    """

    members: list[np.ndarray]
    weights: list[np.ndarray]

    def distance_to(self, points: np.ndarray, index: np.ndarray) -> np.ndarray:
        distances = np.full(len(points), np.inf)
        for target in np.unique(index[index != NO_TARGET]):
            distances[index == target] = self._mean_distances(
                points[index == target], target
            )
        return distances

    def nearest(
        self, points: np.ndarray, excluded: np.ndarray | None = None
    ) -> np.ndarray:
        initial_index = super().nearest(points, excluded)
        index = initial_index.copy()
        min_distance = self.distance_to(points, initial_index)
        for target, centroid in enumerate(self.positions):
            is_candidate = squared_row_norms(points - centroid) < min_distance**2
            rows = np.flatnonzero(
                is_candidate & (initial_index != target) & (excluded != target)
            )
            distances = self._mean_distances(points[rows], target)
            index[rows[distances < min_distance[rows]]] = target
            min_distance[rows] = np.minimum(min_distance[rows], distances)
        return index

    def _mean_distances(self, points: np.ndarray, target: int) -> np.ndarray:
        centered = points - self.positions[target]
        members = self.members[target]
        left = np.column_stack(
            [centered, squared_row_norms(centered), np.ones(len(centered))]
        )
        right = np.column_stack(
            [-2 * members, np.ones(len(members)), squared_row_norms(members)]
        )
        means = np.empty(len(points))
        for rows in row_slices(len(points), len(members)):
            sq_dist = left[rows] @ right.T
            means[rows] = (
                np.sqrt(np.abs(sq_dist, out=sq_dist), out=sq_dist)
                @ self.weights[target]
            )
        return means


def _sample_targets(samples: SideTable) -> Iterator[DistanceTargets]:
    for block in samples.blocks():
        rows = sorted(block, key=lambda row: row.cluster_no)
        points = [np.array(row.features) for row in rows]
        weights = [np.array(row.weight) / sum(row.weight) for row in rows]
        centroids = [x[0] + w @ (x - x[0]) for x, w in zip(points, weights)]
        members = [x - centroid for x, centroid in zip(points, centroids)]
        yield _SampleTargets(
            labels=np.array([row.cluster_no for row in rows]),
            positions=np.array(centroids),
            scales=np.ones(len(rows)),
            offsets=np.array(
                [w @ squared_row_norms(x) for x, w in zip(members, weights)]
            ),
            members=members,
            weights=weights,
        )
