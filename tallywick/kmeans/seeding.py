"""Initialize centers by oversampling, based on k-means|| (Bahmani et al., 2012).

A few passes sample a multiple of k candidates, favoring points far from the existing candidates.
One more pass replaces each candidate with the mean and count of the points nearest to it. This
small weighted summary is clustered in memory, so few iterations over the full dataset are needed.
The same summary is reused for every k in a sweep.
"""

import heapq
import math
from collections.abc import Sequence
from itertools import count

import numpy as np

from tallywick.functions.kernels import squared_row_norms, sum_by_group, uniform_draws
from tallywick.kmeans.lloyd import (
    KMeansFit,
    evaluate_centers,
    nearest_center,
    nearest_distance,
)
from tallywick.kmeans.packed import PackedPoints
from tallywick.timing import Stopwatch

_SAMPLING_ROUNDS = 3
_CANDIDATES_PER_CENTER = 4
_MIN_CANDIDATES = 48
_SUMMARY_ITERATIONS = 30

# Keep the best of several random restarts. Results vary less for large k, so fewer are needed.
_MAX_ATTEMPTS = 8
_TOTAL_CENTER_BUDGET = 256
# Each restart is quadratic in k, so bisecting k-means is used above this many centers.
_MAX_GREEDY_CENTERS = 256


def choose_initial_centers(
    points: PackedPoints, k_values: Sequence[int], seeds: Sequence[int]
) -> tuple[list[np.ndarray], list[float]]:
    """Return initial centers and elapsed seconds for each (seed, k) pair, in seed-major order.

    A set has fewer than k centers only if there are too few distinct points. Each timing covers
    that initialization's own work plus an equal share of the shared passes.
    """
    with Stopwatch() as sampling_timer:
        summaries = evaluate_centers(
            points, _sample_candidates(points, max(k_values), seeds)
        )
    initial_centers, seconds = [], []
    for seed, summary in zip(seeds, summaries):
        for k in k_values:
            with Stopwatch() as init_timer:
                rng = np.random.default_rng([seed % 2**64, k])
                initial_centers.append(_cluster_summary(summary, k, rng))
            seconds.append(
                init_timer.seconds
                + sampling_timer.seconds / (len(seeds) * len(k_values))
            )
    return initial_centers, seconds


def _sample_candidates(
    points: PackedPoints, k: int, seeds: Sequence[int]
) -> list[np.ndarray]:
    """Sample distinct candidates for each seed. Many duplicate points may require extra rounds."""
    candidates = [np.empty((0, points.dimension))] * len(seeds)
    for round_no in count(1):
        samples = _sample_by_distance(points, candidates, seeds, round_no, k)
        candidates = [
            np.unique(np.concatenate(pair), axis=0) for pair in zip(candidates, samples)
        ]
        is_exhausted = not any(map(len, samples))
        if is_exhausted or (
            round_no >= _SAMPLING_ROUNDS and min(map(len, candidates)) >= k
        ):
            return candidates


def _sample_by_distance(
    points: PackedPoints,
    candidates: list[np.ndarray],
    seeds: Sequence[int],
    round_no: int,
    k: int,
) -> list[np.ndarray]:
    """Sample points weighted by squared distance to the nearest candidate.

    Uses weighted reservoir sampling with exponential keys, which avoids computing the total weight.
    """

    def compute_priorities(block: np.ndarray, keys: np.ndarray) -> list[np.ndarray]:
        priorities = []
        for seed, centers in zip(seeds, candidates):
            weights = (
                nearest_distance(block, centers)
                if len(centers)
                else np.ones(len(block))
            )
            priorities.append(
                _exponential_sampling_keys(uniform_draws(keys, seed, round_no), weights)
            )
        return priorities

    return points.lowest(
        compute_priorities, max(_MIN_CANDIDATES, _CANDIDATES_PER_CENTER * k)
    )


def _exponential_sampling_keys(draws: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.divide(
        -np.log(draws), weights, out=np.full_like(draws, np.inf), where=weights > 0
    )


def _cluster_summary(
    summary: KMeansFit, k: int, rng: np.random.Generator
) -> np.ndarray:
    points, weights = summary.means, summary.sizes
    if len(points) <= k:
        return points
    if k > _MAX_GREEDY_CENTERS:
        return _init_bisecting(points, weights, k)
    n_attempts = min(_MAX_ATTEMPTS, math.ceil(_TOTAL_CENTER_BUDGET / k))
    initial_centers = (
        _init_greedy_kmeans_pp(points, weights, k, rng) for _ in range(n_attempts)
    )
    refined_centers = (
        _refine_centers(points, weights, initial) for initial in initial_centers
    )
    return min(
        refined_centers, key=lambda centers: weights @ nearest_distance(points, centers)
    )


def _init_bisecting(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Bisect the highest-cost cluster until there are ``k`` clusters, and return their means."""

    def make_heap_entry(
        indices: np.ndarray,
    ) -> tuple[float, int, np.ndarray, np.ndarray]:
        mean = np.average(points[indices], axis=0, weights=weights[indices])
        cost = (
            weights[indices] @ squared_row_norms(points[indices] - mean)
            if len(indices) > 1
            else -1
        )
        return -cost, indices[0], indices, mean

    heap = [make_heap_entry(np.arange(len(points)))]
    while len(heap) < k:
        _, _, indices, mean = heapq.heappop(heap)
        cluster = points[indices]
        farthest = cluster[squared_row_norms(cluster - mean).argmax()]
        centers = np.array(
            [farthest, cluster[squared_row_norms(cluster - farthest).argmax()]]
        )
        labels = nearest_center(
            cluster, _refine_centers(cluster, weights[indices], centers)
        )
        if labels.min() == labels.max():
            labels = np.arange(len(indices)) % 2
        for label in (0, 1):
            heapq.heappush(heap, make_heap_entry(indices[labels == label]))
    return np.array([mean for *_, mean in heap])


def _init_greedy_kmeans_pp(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose centers with greedy k-means++.

    Each step samples a few candidates weighted by cost and picks the one that reduces cost most.
    """
    center_indices = [
        _exponential_sampling_keys(1 - rng.random(len(points)), weights).argmin()
    ]
    distances = squared_row_norms(points - points[center_indices[0]])
    for _ in range(k - 1):
        draws = 1 - rng.random((2 + int(math.log(k)), len(points)))
        candidates = _exponential_sampling_keys(draws, weights * distances).argmin(
            axis=1
        )
        trial_distances = [
            np.minimum(distances, squared_row_norms(points - points[i]))
            for i in candidates
        ]
        best_idx = np.argmin([weights @ trial for trial in trial_distances])
        center_indices.append(candidates[best_idx])
        distances = trial_distances[best_idx]
    return points[center_indices]


def _refine_centers(
    points: np.ndarray, weights: np.ndarray, centers: np.ndarray
) -> np.ndarray:
    for _ in range(_SUMMARY_ITERATIONS):
        labels = nearest_center(points, centers)
        sums = sum_by_group(points * weights[:, None], labels, len(centers))
        sizes = np.bincount(labels, weights, len(centers))[:, None]
        means = np.divide(sums, sizes, out=centers.copy(), where=sizes > 0)
        if np.array_equal(means, centers):
            break
        centers = means
    return centers
