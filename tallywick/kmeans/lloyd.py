"""Run Lloyd's algorithm on several sets of centers at once.

An iteration assigns each point to its nearest center (the lowest index on ties) and moves each
center to its cluster mean. All sets share one narrow pass per iteration, so a sweep over k scans
the points no more often than its slowest fit does.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np

from tallywick.functions.kernels import DistanceTargets, squared_row_norms, sum_by_group
from tallywick.kmeans.packed import PackedPoints
from tallywick.timing import Stopwatch

# A fit has converged when no center would move further than this threshold. The threshold is
# scaled by the RMS point-to-center distance when that distance is below 1.
MIN_MOVE = 1e-4


@dataclass(frozen=True)
class KMeansFit:
    """Cluster centers and per-cluster statistics.

    ``costs`` are the sums of squared distances to each center, and ``shifts`` are the vectors from
    each center to its cluster mean. ``seconds`` is this fit's measured share of the wall time of
    the passes it took part in.
    """

    centers: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray
    shifts: np.ndarray
    iterations: int = 0
    seconds: float = 0.0

    @classmethod
    def from_totals(
        cls, centers: np.ndarray, totals: np.ndarray, seconds: float = 0.0
    ) -> KMeansFit:
        """Build a fit from the summed results of :func:`cluster_totals`."""
        sizes = totals[:, 0].round().astype(np.int64)
        shifts = totals[:, 2:] / sizes.clip(min=1)[:, None]
        return cls(centers, sizes, totals[:, 1], shifts, seconds=seconds)

    @property
    def cost(self) -> float:
        return float(self.costs.sum())

    @property
    def means(self) -> np.ndarray:
        """The cluster means, used as the next centers. An empty cluster keeps its center."""
        return self.centers + self.shifts

    @property
    def max_move(self) -> float:
        return float(np.sqrt(squared_row_norms(self.shifts).max(initial=0)))

    @property
    def is_settled(self) -> bool:
        rms_distance = np.sqrt(self.cost / max(self.sizes.sum(), 1))
        return not self.max_move > MIN_MOVE * min(rms_distance, 1)

    @property
    def gains(self) -> np.ndarray:
        """The cost reduction from moving each center to its cluster mean."""
        return self.sizes * squared_row_norms(self.shifts)

    @property
    def scatters(self) -> np.ndarray:
        """The within-cluster sum of squares about each cluster's mean."""
        return (self.costs - self.gains).clip(min=0)


class IterationStats(NamedTuple):
    """One iteration's cost before the update, reassignment count and largest center shift."""

    cost: float
    n_changed: int
    max_move: float


def nearest_center(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return DistanceTargets.of_centers(centers).nearest(points)


def nearest_distance(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return each point's squared distance to its nearest center."""
    return squared_row_norms(
        points - centers.take(nearest_center(points, centers), axis=0)
    )


def cluster_totals(
    points: np.ndarray, centers: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return one row per cluster: point count, cost and summed offsets from the center."""
    k = len(centers)
    offsets = points - centers.take(labels, axis=0)
    sizes = np.bincount(labels, None, k)
    costs = np.bincount(labels, squared_row_norms(offsets), k)
    return np.column_stack([sizes, costs, sum_by_group(offsets, labels, k)])


def evaluate_centers(
    points: PackedPoints, center_sets: Sequence[np.ndarray]
) -> list[KMeansFit]:
    """Compute cluster statistics for every set of centers in one pass."""
    if points.n_points and any(
        centers.shape[1] != points.dimension for centers in center_sets
    ):
        raise ValueError(
            f"centers must have the points' {points.dimension} coordinates"
        )

    def compute_totals(
        centers: np.ndarray, block: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        return cluster_totals(block, centers, nearest_center(block, centers))

    sums, seconds = points.timed_sum(
        [partial(compute_totals, centers) for centers in center_sets]
    )
    return list(map(KMeansFit.from_totals, center_sets, sums, seconds))


def iterate(points: PackedPoints, start: np.ndarray, iterations: int) -> KMeansFit:
    """Run a fixed number of iterations, then evaluate the final centers."""
    (fit,) = evaluate_centers(points, [start])
    for _ in range(iterations):
        (fit,) = evaluate_centers(points, [fit.means])
    return replace(fit, iterations=iterations)


def trace_iterations(
    points: PackedPoints, start: np.ndarray
) -> Iterator[IterationStats]:
    """Yield per-iteration statistics indefinitely.

    Reassignments are counted by recomputing the previous assignments, so no labels are stored.
    """
    centers, previous = start, None
    while True:
        fit, n_changed = _evaluate_with_reassignments(points, centers, previous)
        yield IterationStats(fit.cost, n_changed, fit.max_move)
        centers, previous = fit.means, centers


def fit_until_converged(
    points: PackedPoints,
    initial_centers: Sequence[np.ndarray],
    max_iter: int,
    tolerance: float = 0.0,
) -> list[KMeansFit]:
    """Iterate each set of initial centers until it converges or reaches ``max_iter``.

    With a ``tolerance``, a fit also stops when another update would reduce its cost by at most that
    fraction. The center of an empty cluster is relocated to one of the points farthest from their
    nearest center, so that no returned cluster is empty.
    """
    pending = dict(enumerate(initial_centers))
    seconds = dict.fromkeys(pending, 0.0)
    finished = {}
    iteration = 0
    while pending:
        fits = dict(zip(pending, evaluate_centers(points, list(pending.values()))))
        pending, incomplete_models = {}, {}
        for model, fit in fits.items():
            seconds[model] += fit.seconds
            can_improve = not fit.is_settled and fit.gains.sum() > tolerance * fit.cost
            should_update = iteration < max_iter and can_improve
            centers = fit.means if should_update else fit.centers
            if not fit.sizes.all():
                incomplete_models[model] = (centers[fit.sizes > 0], len(centers))
            elif should_update:
                pending[model] = centers
            else:
                iterations = min(iteration, max_iter)
                finished[model] = replace(
                    fit, iterations=iterations, seconds=seconds[model]
                )
        with Stopwatch() as relocation_timer:
            pending |= _fill_missing_centers(points, incomplete_models)
        for model in incomplete_models:
            seconds[model] += relocation_timer.seconds / len(incomplete_models)
        iteration += 1
    return [finished[model] for model in range(len(initial_centers))]


def _evaluate_with_reassignments(
    points: PackedPoints, centers: np.ndarray, previous: np.ndarray | None
) -> tuple[KMeansFit, int]:
    def compute_block_stats(block: np.ndarray, keys: np.ndarray) -> list[np.ndarray]:
        labels = nearest_center(block, centers)
        prev_labels = -1 if previous is None else nearest_center(block, previous)
        return [
            cluster_totals(block, centers, labels),
            np.sum(labels != prev_labels, keepdims=True),
        ]

    totals, n_changed = points.sum(compute_block_stats)
    return KMeansFit.from_totals(centers, totals), int(n_changed[0])


def _fill_missing_centers(
    points: PackedPoints, incomplete_models: dict[int, tuple[np.ndarray, int]]
) -> dict[int, np.ndarray]:
    """Add the farthest points as centers until each model has k or runs out of distinct points.

    All models share one pass. Another is needed only if the farthest points contain duplicates.
    """
    filled = {model: centers for model, (centers, _) in incomplete_models.items()}
    n_missing = {
        model: k - len(centers) for model, (centers, k) in incomplete_models.items()
    }
    while n_missing:
        priority_fn = partial(
            _farthest_point_priorities, [filled[model] for model in n_missing]
        )
        farthest = dict(
            zip(n_missing, points.lowest(priority_fn, max(n_missing.values())))
        )
        for model, candidates in farthest.items():
            new_centers = np.unique(candidates[: n_missing[model]], axis=0)
            filled[model] = np.concatenate([filled[model], new_centers])
            n_missing[model] -= len(new_centers)
        n_missing = {
            model: n for model, n in n_missing.items() if n and len(farthest[model])
        }
    return filled


def _farthest_point_priorities(
    center_sets: list[np.ndarray], block: np.ndarray, keys: np.ndarray
) -> list[np.ndarray]:
    distances_by_model = (nearest_distance(block, centers) for centers in center_sets)
    return [
        np.where(distances > 0, -distances, np.inf) for distances in distances_by_model
    ]
