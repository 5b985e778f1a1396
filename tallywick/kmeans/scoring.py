"""Compute silhouette scores for several fits at once, reusing the cached points.

See :mod:`tallywick.operators.silhouette` for the definitions. Empty clusters are ignored.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np

from tallywick.arguments import require_positive
from tallywick.functions.kernels import NO_TARGET, DistanceTargets, uniform_draws
from tallywick.kmeans.lloyd import KMeansFit, cluster_totals, nearest_center
from tallywick.kmeans.packed import PackedPoints

# Scatter is the difference of two sums. Above this ratio, cancellation loses too much precision.
_MAX_COST_PER_SCATTER = 1e5


def exact_silhouettes(
    points: PackedPoints, fits: Sequence[KMeansFit]
) -> list[float | None]:
    """Return each fit's exact silhouette score.

    Takes one pass, or two if the centers are very far from their points and need recentering.
    """
    needs_recentering = any(
        fit.cost > _MAX_COST_PER_SCATTER * fit.scatters.sum() for fit in fits
    )
    cluster_stats = _recenter_on_means(points, fits) if needs_recentering else fits
    targets = [_build_targets(stats, stats.sizes) for stats in cluster_stats]
    return _mean_silhouettes(points, fits, targets, b_cap=None)[0]


def sampled_silhouettes(
    points: PackedPoints,
    fits: Sequence[KMeansFit],
    sample_sizes: Sequence[float],
    seed: int,
    b_cap: float | None = None,
) -> tuple[list[float | None], list[float]]:
    """Return each fit's approximate silhouette score and elapsed seconds.

    ``sample_sizes`` holds each fit's ``t``, the target number of sampled points per cluster.
    """
    require_positive(t=min(sample_sizes))
    model_fns = [
        partial(_sample_totals, fit, t, seed) for fit, t in zip(fits, sample_sizes)
    ]
    sample_totals, sampling_seconds = points.timed_sum(model_fns)
    targets = [
        _build_targets(
            KMeansFit.from_totals(fit.centers, totals), np.minimum(t, fit.sizes)
        )
        for fit, t, totals in zip(fits, sample_sizes, sample_totals)
    ]
    scores, scoring_seconds = _mean_silhouettes(points, fits, targets, b_cap)
    return scores, np.add(sampling_seconds, scoring_seconds).tolist()


def _sample_totals(
    fit: KMeansFit, t: float, seed: int, block: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    draws = uniform_draws(keys, seed)
    sampling_rates = t / fit.sizes.clip(min=1)
    candidate_indices = np.flatnonzero(draws <= sampling_rates.max(initial=0))
    labels = nearest_center(block[candidate_indices], fit.centers)
    is_sampled = draws[candidate_indices] <= sampling_rates[labels]
    return cluster_totals(
        block[candidate_indices[is_sampled]], fit.centers, labels[is_sampled]
    )


def _recenter_on_means(
    points: PackedPoints, fits: Sequence[KMeansFit]
) -> list[KMeansFit]:
    def compute_totals(block: np.ndarray, keys: np.ndarray) -> list[np.ndarray]:
        return [
            cluster_totals(block, f.means, nearest_center(block, f.centers))
            for f in fits
        ]

    return [
        KMeansFit.from_totals(fit.means, sums)
        for fit, sums in zip(fits, points.sum(compute_totals))
    ]


def _build_targets(members: KMeansFit, divisors: np.ndarray) -> DistanceTargets:
    nonempty = np.flatnonzero(divisors)
    return DistanceTargets(
        labels=nonempty,
        positions=members.means[nonempty],
        scales=members.sizes[nonempty] / divisors[nonempty],
        offsets=members.scatters[nonempty] / divisors[nonempty],
    )


def _mean_silhouettes(
    points: PackedPoints,
    fits: Sequence[KMeansFit],
    targets: Sequence[DistanceTargets],
    b_cap: float | None,
) -> tuple[list[float | None], list[float]]:
    def sum_scores(
        fit: KMeansFit, clusters: DistanceTargets, block: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        return _point_silhouettes(block, fit.centers, clusters, b_cap).sum(
            keepdims=True
        )

    if points.n_points == 0:
        return [None] * len(fits), [0.0] * len(fits)
    sums, seconds = points.timed_sum(
        [partial(sum_scores, *model) for model in zip(fits, targets)]
    )
    means = [
        None if np.isnan(total) else float(total / points.n_points) for (total,) in sums
    ]
    return means, seconds


def _point_silhouettes(
    block: np.ndarray,
    centers: np.ndarray,
    clusters: DistanceTargets,
    b_cap: float | None,
) -> np.ndarray:
    """Return each point's silhouette score, or NaN where it is undefined."""
    assigned_idx = clusters.index_of(nearest_center(block, centers))
    neighbor_idx = clusters.nearest(block, excluded=assigned_idx)
    a = clusters.distance_to(block, assigned_idx)
    b = np.where(
        neighbor_idx == NO_TARGET, np.nan, clusters.distance_to(block, neighbor_idx)
    )
    if b_cap is not None:
        b = np.fmin(b, b_cap)
    with np.errstate(invalid="ignore"):
        return (b - a) / np.maximum(a, b)
