"""Tests for the NumPy kernels. No Spark session is required."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tallywick.functions.kernels import (
    NO_TARGET,
    DistanceTargets,
    uniform_draws,
    valid_points,
)
from tests.brute_force import squared_distances

# Use a coarse grid so that distance ties are common.
grid_points = arrays(
    float, st.tuples(st.integers(1, 12), st.just(3)), elements=st.integers(-3, 3)
)


@given(grid_points, grid_points, st.sampled_from([0.0, 250_000.125, 1e12]))
def test_nearest_breaks_ties_by_lowest_index_at_any_offset(points, centers, offset):
    points_with_origin = np.vstack([np.zeros(3), points + offset])
    actual = DistanceTargets.of_centers(centers + offset).nearest(points_with_origin)[
        1:
    ]
    assert actual.tolist() == squared_distances(points, centers).argmin(axis=1).tolist()


@given(grid_points, grid_points, st.integers(0, 1000))
def test_nearest_excludes_assigned_target(points, positions, seed):
    rng = np.random.default_rng(seed)
    k = len(positions)
    scales, offsets = rng.integers(0, 3, (2, k)).astype(float)
    assigned = rng.integers(NO_TARGET, k, len(points))
    distances = squared_distances(points, positions) * scales + offsets
    distances[np.arange(k) == assigned[:, None]] = np.inf
    expected = np.where(
        np.isinf(distances.min(axis=1)), NO_TARGET, distances.argmin(axis=1)
    )
    actual = DistanceTargets(np.arange(k), positions, scales, offsets).nearest(
        points, assigned
    )
    assert actual.tolist() == expected.tolist()


def test_chunked_nearest_matches_brute_force():
    points, centers = np.split(np.random.default_rng(0).normal(size=(3700, 5)), [3000])
    actual = DistanceTargets.of_centers(centers).nearest(points)
    assert actual.tolist() == squared_distances(points, centers).argmin(axis=1).tolist()


def test_invalid_vectors_are_masked():
    vectors = [
        [0.0],
        [1.0, 2.0],
        None,
        [],
        [1.0, None],
        [np.inf, 0.0],
        [1.0] * 3,
        [3.0, 4.0],
    ]
    valid_mask, points = valid_points(pa.array(vectors)[1:], 2)
    assert np.flatnonzero(valid_mask).tolist() == [0, 6]
    assert points.tolist() == [[1, 2], [3, 4]]


def test_draws_are_uniform_and_independent_between_seeds():
    keys = np.arange(100_000, dtype=np.uint64)
    first = uniform_draws(keys, 1)
    second = uniform_draws(keys, -1, 2)
    assert np.histogram(first, 10, (0, 1))[0] == pytest.approx(10_000, abs=400)
    assert np.corrcoef(first, second)[0, 1] == pytest.approx(0, abs=0.02)
