"""Tests for k-means on synthetic clusters and degenerate inputs."""

import time

import numpy as np
import pytest

from tallywick.kmeans import fitting, lloyd, mllib, scoring, selection, sweep
from tallywick.kmeans.packed import PackedPoints
from tallywick.operators.assignment import assign_nearest_center
from tallywick.plans import side_tables
from tallywick.plans.side_tables import create_local_df
from tallywick.queries import inputs
from tests.brute_force import (
    assert_cluster_stats_match,
    create_clustering_df,
    extract_column,
    nearest,
    silhouette,
    read_valid_rows,
)
from tests.comparing import assert_same_rows
from tests.failures import stopping_before_publishing
from tests.measuring import measured

TRUE_CENTERS = np.array(
    [[0, 0, 0], [30, 0, 0], [0, 30, 0], [0, 0, 30], [90, 90, 90]], dtype=float
)
TRUE_CLUSTER_SIZES = [3000, 900, 300, 100, 5]


@pytest.fixture
def planted():
    noise = np.random.default_rng(0).normal(size=(sum(TRUE_CLUSTER_SIZES), 3))
    return TRUE_CENTERS.repeat(TRUE_CLUSTER_SIZES, axis=0) + noise


def fit(spark, points, k, **options):
    return sorted(
        fitting.kmeans_fit(create_clustering_df(spark, points), k, **options).collect()
    )


def test_assignment_breaks_ties_by_lowest_cluster_no(spark):
    rows = [(7, [1.0]), (3, [11.0]), (5, [11.0])]
    centers = create_local_df(spark, rows, "cluster_no int, center array<double>")
    assigned = assign_nearest_center(create_clustering_df(spark, [0, 6, 12]), centers)
    expected = [(0, 7, 1.0), (1, 3, 25.0), (2, 3, 1.0)]
    assert_same_rows(assigned.select("point_id", "cluster_no", "sq_distance"), expected)


@pytest.mark.parametrize(
    ("k", "centers"), [(1, [6]), (2, [1, 11]), (6, [0, 2, 10, 12])]
)
def test_fit_on_four_points(spark, k, centers):
    assert sorted(row.center[0] for row in fit(spark, [0, 2, 10, 12], k)) == centers


@pytest.mark.parametrize("seed", [1, 2, -3])
def test_fit_recovers_true_clusters_even_when_tiny(spark, planted, seed):
    clusters = fit(spark, planted, 5, seed=seed)
    assert (
        sorted(extract_column(clusters, "cluster_size"), reverse=True)
        == TRUE_CLUSTER_SIZES
    )
    assert nearest(TRUE_CENTERS, extract_column(clusters, "center"))[1].max() < 2


def test_sweep_silhouette_peaks_at_true_k(spark, planted):
    scores = sweep.kmeans_sweep(
        create_clustering_df(spark, planted), range(4, 8), 1000
    ).collect()
    assert max(scores, key=lambda row: row.silhouette).k == 5


def test_fit_finds_all_clusters_despite_duplicate_points(spark):
    points = np.repeat([100.0**i for i in range(7)], 500)
    assert extract_column(fit(spark, points, 7), "cluster_size").tolist() == [500] * 7


def test_stats_match_returned_centers_at_max_iter(spark):
    points = np.random.default_rng(1).random((2000, 6))
    assert_cluster_stats_match(points, fit(spark, points, 7, max_iter=1, tolerance=0))


def test_fit_runs_to_convergence_unless_tolerance_is_set(spark, data_dirs):
    features = extract_column(
        read_valid_rows(data_dirs["generated"], "wide_points"), "features"
    )
    # With too few points, the fit would already be converged after initialization.
    jittered = np.random.default_rng(3).normal(
        np.resize(features, (2_000, 28)), features.std(axis=0) / 2
    )
    with PackedPoints(create_clustering_df(spark, jittered)) as packed:
        full_fits = fitting.fit_models(packed, [5], 20, range(5))
        early_stopped_fits = fitting.fit_models(
            packed, [5], 20, range(5), tolerance=0.05
        )
    assert all(
        model.max_move <= lloyd.MIN_MOVE or model.iterations == 20
        for model in full_fits
    )
    assert sum(model.iterations for model in early_stopped_fits) < sum(
        model.iterations for model in full_fits
    )


def test_sweep_attributes_elapsed_time_per_model(spark, planted, monkeypatch):
    nearest_center = lloyd.nearest_center

    def nearest_center_with_delay(points, centers):
        time.sleep(0.2 * (len(centers) == 2 and len(points) > 1_000))
        return nearest_center(points, centers)

    for module in (lloyd, scoring):
        monkeypatch.setattr(module, "nearest_center", nearest_center_with_delay)
    points = create_clustering_df(spark, planted).coalesce(1)
    slow_model, fast_model = sweep.timed_sweep(points, [2, 5], 100, max_iter=1).models
    assert slow_model.fit.seconds > fast_model.fit.seconds + 0.15
    assert slow_model.silhouette_seconds > fast_model.silhouette_seconds


def test_large_k_is_initialized_by_bisection(spark):
    centers = np.random.default_rng(4).random((300, 3)) * 1_000
    points = (
        centers.repeat(6, axis=0)
        + np.random.default_rng(5).normal(size=(1_800, 3)) / 100
    )
    assert extract_column(fit(spark, points, 300), "cluster_size").tolist() == [6] * 300


def test_center_sets_spanning_multiple_blocks_share_one_scan(
    spark, planted, tmp_path, monkeypatch
):
    monkeypatch.setattr(side_tables, "MAX_SHIPPED_ROWS", 6)
    center_sets = {
        str(size): planted[:: len(planted) // size][:size] for size in (2, 3, 4, 9)
    }
    rows = [
        (name, *center)
        for name, centers in center_sets.items()
        for center in enumerate(centers.tolist())
    ]
    center_sets_df = create_local_df(
        spark, rows, "set_name string, cluster_no int, center array<double>"
    )
    create_clustering_df(spark, planted).write.parquet(str(tmp_path / "points"))
    with measured(spark) as metrics:
        points = spark.read.parquet(str(tmp_path / "points"))
        result = selection.center_set_comparison(points, center_sets_df)
    assert metrics.rows_read < 1.2 * len(planted)
    expected = [
        (name, silhouette(planted, nearest(planted, centers)[0]))
        for name, centers in center_sets.items()
    ]
    assert_same_rows(result.select("set_name", "silhouette"), expected)


def test_mostly_zero_points_are_cached_in_sparse_format(spark):
    points = np.random.default_rng(6).random((2_000, 100))
    points[points < 0.92] = 0

    def get_cached_bytes_by_rdd():
        return {
            info.id(): info.memSize() for info in spark._jsc.sc().getRDDStorageInfo()
        }

    cached_before = get_cached_bytes_by_rdd()
    with PackedPoints(create_clustering_df(spark, points)) as packed:
        (global_stats,) = lloyd.evaluate_centers(packed, [np.zeros((1, 100))])
        cached_bytes = sum(
            n_bytes
            for rdd, n_bytes in get_cached_bytes_by_rdd().items()
            if rdd not in cached_before
        )
    assert 0 < cached_bytes < points.nbytes / 7
    assert global_stats.means[0] == pytest.approx(points.mean(axis=0))


def test_fit_is_independent_of_partitioning_and_batch_size(spark, planted, request):
    points = create_clustering_df(spark, planted)
    expected = fitting.kmeans_fit(points.coalesce(1), 7).collect()
    request.getfixturevalue("as_if_large")
    request.getfixturevalue("settings")(
        "spark.sql.execution.arrow.maxRecordsPerBatch", 100
    )
    assert_same_rows(fitting.kmeans_fit(points.repartition(11), 7), expected)


@pytest.mark.parametrize("max_iter", [0, 5])
@pytest.mark.parametrize(("points", "n_clusters"), [([0, 1, 5, 9], 3), ([4, 4, 8], 2)])
def test_fit_leaves_no_empty_clusters(spark, points, n_clusters, max_iter):
    with PackedPoints(create_clustering_df(spark, points)) as packed:
        (result,) = lloyd.fit_until_converged(
            packed, [np.array([[2.0], [2.0], [99.0]])], max_iter, 0
        )
    assert len(result.centers) == n_clusters
    assert result.sizes.all()


@pytest.mark.parametrize(("table", "k"), [("feature_points", 9), ("wide_points", 5)])
def test_cost_is_comparable_to_mllib(spark, data_dirs, table, k):
    points = inputs.load_valid_points(spark, data_dirs["generated"], table)
    cost, mllib_cost = (
        extract_column(fit_fn(points, k).collect(), "cost").sum()
        for fit_fn in (fitting.kmeans_fit, mllib.kmeans_fit_mllib)
    )
    assert cost <= 1.02 * mllib_cost


def test_silhouette_is_numerically_stable_for_distant_centers(spark):
    points = np.random.default_rng(2).normal(size=(200, 2))
    rows = [("far", 0, [-1e8, 0.0]), ("far", 1, [1e8, 0.0])]
    center_sets_df = create_local_df(
        spark, rows, "set_name string, cluster_no int, center array<double>"
    )
    (row,) = selection.center_set_comparison(
        create_clustering_df(spark, points), center_sets_df
    ).collect()
    assert row.silhouette == pytest.approx(
        silhouette(points, points[:, 0] > 0), abs=1e-9
    )


def test_lost_blocks_are_recomputed_and_cache_is_released(spark, planted):
    def get_cached_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    cached_before = get_cached_rdd_ids()
    with PackedPoints(create_clustering_df(spark, planted)) as packed:
        (rdd_id,) = get_cached_rdd_ids() - cached_before
        spark.sparkContext._jsc.sc().env().blockManager().master().removeRdd(
            rdd_id, True
        )
        assert (
            lloyd.evaluate_centers(packed, [TRUE_CENTERS])[0].sizes.tolist()
            == TRUE_CLUSTER_SIZES
        )
    assert get_cached_rdd_ids() <= cached_before


@pytest.mark.parametrize("n_partitions", [1, 2])
def test_fit_rejects_mixed_dimensions(spark, n_partitions):
    points = create_clustering_df(spark, [[1, 2], [1, 2, 3]]).coalesce(n_partitions)
    with pytest.raises(Exception, match="same number of coordinates"):
        fitting.kmeans_fit(points, 2)


def test_resumed_sweep_fits_only_missing_models(spark, planted, tmp_path, monkeypatch):
    points = create_clustering_df(spark, planted[::-20])
    path = str(tmp_path / "stopped")
    uninterrupted = selection.resumable_sweep(
        points, [2, 3, 4], 2, str(tmp_path / "unbroken")
    )
    selection.resumable_sweep(points, [2], 2, path)
    with stopping_before_publishing(), pytest.raises(OSError, match="stopped"):
        selection.resumable_sweep(points, [2, 3, 4], 2, path)

    fitted_ks, iterate = [], lloyd.iterate

    def iterate_spy(packed, initial_centers, iterations):
        fitted_ks.append(len(initial_centers))
        return iterate(packed, initial_centers, iterations)

    monkeypatch.setattr(lloyd, "iterate", iterate_spy)
    assert_same_rows(
        selection.resumable_sweep(points, [2, 3, 4], 2, path), uninterrupted
    )
    assert fitted_ks == [3, 4]
