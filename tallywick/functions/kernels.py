"""NumPy helpers that compare one batch of points with a bounded set of clusters.

This is the one step that runs in Python. SQL's higher-order functions are interpreted and about
ten times slower at it, and a spelled-out sum stops being compiled at a few hundred terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

NO_TARGET = -1

# Point-by-target matrices are built in pieces of this many cells, which fit a CPU cache.
_CELLS_PER_SLICE = 1 << 17
_MIN_ROWS_PER_SLICE = 64


def row_slices(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Divide rows so that a matrix of ``n_columns`` stays small for each piece."""
    step = max(_MIN_ROWS_PER_SLICE, _CELLS_PER_SLICE // n_columns)
    return (slice(start, start + step) for start in range(0, n_rows, step))


def valid_points(vectors: pa.Array, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """A mask of the vectors with ``dimension`` finite coordinates, and those as a matrix."""
    valid = vectors.value_lengths().fill_null(0).to_numpy() == dimension
    sized = vectors if valid.all() else vectors.filter(valid)
    points = sized.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)
    if np.isfinite(points).all():
        return valid, points
    finite = np.isfinite(points).all(axis=1)
    valid[valid] = finite
    return valid, points[finite]


def squared_row_norms(rows: np.ndarray) -> np.ndarray:
    """The squared length of every row."""
    return np.einsum("ij,ij->i", rows, rows)


def sum_by_group(rows: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
    """Add up the rows of each group."""
    sums = [np.bincount(groups, column, n_groups) for column in rows.T]
    return np.stack(sums, axis=1, dtype=float)


def uniform_draws(keys: np.ndarray, *seeds: int) -> np.ndarray:
    """A uniform number in (0, 1] for each 64-bit key, independent between seeds."""
    entropy = [seed % 2**64 for seed in seeds]
    bits = keys + np.random.SeedSequence(entropy).generate_state(1, np.uint64)
    # The SplitMix64 output function of Steele, Lea and Flood (2014).
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return (((bits ^ (bits >> 31)) >> 11) + 1) / 2**53


@dataclass(frozen=True)
class DistanceTargets:
    """Clusters whose distance from a point ``p`` is ``scale * |p - position|**2 + offset``.

    That covers a plain center, and also a whole set of points: the squared distances from ``p``
    to ``m`` points add up to ``m * |p - centroid|**2 + scatter``. ``labels`` must be ascending.
    """

    labels: np.ndarray
    positions: np.ndarray
    scales: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_centers(cls, centers: np.ndarray) -> DistanceTargets:
        """Plain centers, labeled from 0."""
        return cls(
            np.arange(len(centers)),
            centers,
            np.ones(len(centers)),
            np.zeros(len(centers)),
        )

    @property
    def dimension(self) -> int:
        return self.positions.shape[1]

    def index_of(self, labels: np.ndarray) -> np.ndarray:
        """Where each label stands among the targets, or ``NO_TARGET``."""
        index = np.searchsorted(self.labels, labels).clip(max=len(self.labels) - 1)
        return np.where(self.labels[index] == labels, index, NO_TARGET)

    def distance_to(self, points: np.ndarray, index: np.ndarray) -> np.ndarray:
        """The distance from each point to the one target given for it."""
        squares = squared_row_norms(points - self.positions.take(index, axis=0))
        return self.scales[index] * squares + self.offsets[index]

    def all_distances(self, points: np.ndarray) -> np.ndarray:
        """The matrix of distances from each point to each target."""
        squares = np.zeros((len(points), len(self.labels)))
        for coordinates, positions in zip(points.T, self.positions.T):
            squares += np.subtract.outer(coordinates, positions) ** 2
        return self.scales * squares + self.offsets

    def nearest(
        self, points: np.ndarray, excluded: np.ndarray | None = None
    ) -> np.ndarray:
        """The index of each point's nearest target other than ``excluded``; the first wins ties."""
        if excluded is None:
            excluded = np.full(len(points), NO_TARGET)
        index = np.empty(len(points), dtype=np.intp)
        for rows in row_slices(len(points), len(self.labels) + 2 * self.dimension):
            index[rows] = self._nearest_in_slice(points[rows], excluded[rows])
        return np.where(index == excluded, NO_TARGET, index)

    def _nearest_in_slice(self, points: np.ndarray, excluded: np.ndarray) -> np.ndarray:
        """Shortlist by one matrix product, and settle near ties by exact differences."""
        rough, error = self._rough_distances(points)
        _mask_distances(rough.T, excluded)
        shortlist = rough <= rough.min(axis=0) + 2 * error
        # For a shortlist of one, the sum of its indexes is the answer. This is faster than argmin.
        tally = np.array([np.ones(len(rough)), np.arange(len(rough))], dtype=np.float32)
        n_listed, index = tally @ shortlist.astype(np.float32)
        unsure = n_listed != 1
        if unsure.any():
            exact = self.all_distances(points[unsure])
            _mask_distances(exact, excluded[unsure])
            index[unsure] = exact.argmin(axis=1)
        return index

    def _rough_distances(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Target-by-point distances from the expanded square, and each point's error bound."""
        origin = points[0]
        near = points - origin
        far = self.positions - origin
        near_norms = squared_row_norms(near)
        constants = self.scales * squared_row_norms(far) + self.offsets
        left = np.column_stack(
            [-2 * self.scales[:, None] * far, self.scales, constants]
        )
        right = np.column_stack([near, near_norms, np.ones(len(near))])
        magnitude = near_norms * self.scales.max() + constants.max()
        return (
            left @ right.T,
            4 * (self.dimension + 4) * np.finfo(float).eps * magnitude,
        )


def _mask_distances(distances: np.ndarray, index: np.ndarray) -> None:
    rows = np.flatnonzero(index != NO_TARGET)
    distances[rows, index[rows]] = np.inf
