"""Test that randomly initialized queries report metrics consistent with the centers they return."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tallywick.operators.assignment import assign_nearest_center
from tallywick.queries import inputs, kmeans
from tallywick.sources.versions import VersionedStore
from tests import brute_force
from tests.brute_force import (
    assert_cluster_stats_match,
    assert_converged,
    extract_column,
    nearest,
    scatter,
)
from tests.comparing import assert_same_rows


@pytest.fixture(params=["generated", "awkward"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


def read_features(data_dir, table):
    return extract_column(brute_force.read_valid_rows(data_dir, table), "features")


def assert_valid_candidate(points, row, k):
    labels = assert_converged(points, row.centers, k)
    assert row.n_points == len(points)
    assert row.cost == pytest.approx(nearest(points, row.centers)[1].sum())
    assert row.cost < scatter(points) / 2
    assert row.silhouette == pytest.approx(brute_force.silhouette(points, labels))


def assert_stable_clusters(points, labels, max_scatter_share, slack):
    """Assert that duplicate points share a cluster and reassignment barely reduces the cost."""
    assert len(np.unique(np.c_[points, labels], axis=0)) == len(
        np.unique(points, axis=0)
    )
    assert scatter(points, labels) < max_scatter_share * scatter(points)
    means = [points[labels == label].mean(axis=0) for label in set(labels)]
    assert (
        nearest(points, means)[1].sum() >= (1 - slack) * scatter(points, labels) - 1e-9
    )


def test_saved_centers_reproduce_reported_assignment(spark, data_dir, tmp_path):
    points = read_features(data_dir, "feature_points")
    centers_path = str(tmp_path / "centers")
    clusters = sorted(kmeans.kmeans_fit(spark, data_dir, output=centers_path).collect())
    assert_converged(points, extract_column(clusters, "center"), 9)
    assert_cluster_stats_match(points, clusters)
    assert extract_column(clusters, "cost").sum() < scatter(points) / 3

    points_df = inputs.load_valid_points(spark, data_dir, "feature_points")
    reassigned = assign_nearest_center(points_df, spark.read.parquet(centers_path))
    sizes = [(row.cluster_no, row.cluster_size) for row in clusters]
    assert_same_rows(reassigned.groupBy("cluster_no").count(), sizes)


def test_mllib_fit_reports_consistent_cluster_stats(spark, data_dir):
    points = read_features(data_dir, "feature_points")
    clusters = sorted(kmeans.kmeans_fit_mllib(spark, data_dir).collect())
    assert_converged(points, extract_column(clusters, "center"), 9)
    assert_cluster_stats_match(points, clusters)


def test_fit_on_sample_generalizes_to_all_points(spark, data_dir):
    points = read_features(data_dir, "feature_points")
    clusters = sorted(kmeans.kmeans_fit_on_sample(spark, data_dir).collect())
    assert_converged(points, extract_column(clusters, "center"), 9, slack=0.05)
    assert_cluster_stats_match(points, clusters)
    assert extract_column(clusters, "n_sampled").sum() == pytest.approx(
        min(2000, len(points)), abs=230
    )
    assert extract_column(clusters, "cost").sum() < scatter(points) / 3


def test_standardized_fit_weights_features_equally(spark, data_dir):
    points = read_features(data_dir, "wide_points")
    stddev = np.where(np.ptp(points, axis=0) > 0, points.std(axis=0), np.inf)
    clusters = sorted(kmeans.kmeans_standardized(spark, data_dir).collect())
    centers = extract_column(clusters, "center")
    assert_converged(points / stddev, centers / stddev, 5)
    assert_cluster_stats_match(points / stddev, clusters, centers / stddev)
    assert extract_column(clusters, "cost").sum() < 0.9 * scatter(points / stddev)
    assert (centers[:, np.isinf(stddev)] == points[0, np.isinf(stddev)]).all()


def test_sweep_scores_approximate_exact_scores(spark, data_dir):
    sweep = sorted(kmeans.kmeans_sweep(spark, data_dir).collect())
    exact = sorted(kmeans.kmeans_best_k(spark, data_dir, range(8, 13)).collect())
    assert extract_column(sweep, "k").tolist() == [8, 9, 10, 11, 12]
    assert extract_column(sweep, "cost") == pytest.approx(extract_column(exact, "cost"))
    assert extract_column(sweep, "silhouette") == pytest.approx(
        extract_column(exact, "silhouette"), abs=0.03
    )


def test_best_k_is_flagged_and_saved(spark, data_dir, tmp_path):
    valid_rows = brute_force.read_valid_rows(data_dir, "feature_points")
    points = extract_column(valid_rows, "features")
    rows = sorted(kmeans.kmeans_best_k(spark, data_dir, output=str(tmp_path)).collect())
    for k, row in zip([8, 9, 10], rows, strict=True):
        assert_valid_candidate(points, row, k)
    best = max(rows, key=lambda row: row.silhouette)
    assert [row for row in rows if row.is_best] == [best]

    store = VersionedStore(spark, str(tmp_path))
    assert_same_rows(
        store.read("centers").select("cluster_no", "center"), enumerate(best.centers)
    )
    labels = zip(
        extract_column(valid_rows, "point_id").tolist(),
        nearest(points, best.centers)[0].tolist(),
    )
    assert_same_rows(store.read("assignments").select("point_id", "cluster_no"), labels)


def test_lowest_cost_run_is_flagged_as_best(spark, data_dir):
    points = read_features(data_dir, "wide_points")
    rows = sorted(kmeans.kmeans_seed_stability(spark, data_dir).collect())
    assert extract_column(rows, "run_no").tolist() == [1, 2, 3, 4]
    for row in rows:
        assert_valid_candidate(points, row, 5)
    assert [row for row in rows if row.is_best] == [min(rows, key=lambda row: row.cost)]
    assert len({str(row.centers) for row in rows}) == 4


def test_label_agreement(spark, data_dir):
    valid_rows = brute_force.read_valid_rows(data_dir, "labeled_points")
    points = extract_column(valid_rows, "features")
    given_labels = extract_column(valid_rows, "cluster_no")
    (row,) = kmeans.kmeans_label_agreement(spark, data_dir).collect()
    learned_labels = assert_converged(
        points, row.centers, len(set(given_labels)), slack=0.05
    )
    n_matching = sum(
        max(Counter(given_labels[learned_labels == label]).values())
        for label in set(learned_labels)
    )
    assert (row.n_points, row.k) == (len(points), len(set(given_labels)))
    assert row.purity == pytest.approx(n_matching / len(points))
    assert row.given_silhouette == pytest.approx(
        brute_force.silhouette(points, given_labels)
    )
    assert row.learned_silhouette == pytest.approx(
        brute_force.silhouette(points, learned_labels)
    )


def test_purity_is_high_for_mostly_correct_labels(spark, data_dirs):
    assert (
        kmeans.kmeans_label_agreement(spark, data_dirs["generated"]).first().purity
        > 0.7
    )


def test_user_segments(spark, data_dir):
    ratings_by_user = defaultdict(list)
    for row in (
        inputs.load_valid_reviews(spark, data_dir).select("user_id", "rating").collect()
    ):
        ratings_by_user[row.user_id].append(row.rating)
    rows = kmeans.user_segments(spark, data_dir).collect()
    expected = [
        (user, len(ratings), np.mean(ratings), np.std(ratings))
        for user, ratings in ratings_by_user.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    points = np.array(
        [(row.mean_rating, row.rating_spread, np.log(row.n_reviews)) for row in rows]
    )
    assert set(extract_column(rows, "segment_no")) == set(range(5))
    assert_stable_clusters(
        points, extract_column(rows, "segment_no"), max_scatter_share=0.5, slack=0.03
    )


def test_document_clusters(spark, data_dir):
    lines = {
        row["line_id"]: row["line"]
        for row in brute_force.read_table_rows(data_dir, "text_lines")
    }
    counts = brute_force.count_words(lines.values())
    terms = sorted(counts.keys() - {""}, key=lambda word: (-counts[word], word))[:100]
    rows = kmeans.document_clusters(spark, data_dir).collect()
    assert sorted(extract_column(rows, "line_id")) == sorted(lines)

    counts_per_line = (brute_force.count_words([lines[row.line_id]]) for row in rows)
    vectors = np.array(
        [[term_counts[term] for term in terms] for term_counts in counts_per_line]
    )
    has_terms = vectors.any(axis=1)
    labels = extract_column(rows, "cluster_no")
    assert extract_column(rows, "n_terms").tolist() == vectors.sum(axis=1).tolist()
    assert set(labels[~has_terms]) == {None}
    assert set(labels[has_terms]) == set(range(5))
    points = vectors[has_terms] / np.linalg.norm(
        vectors[has_terms], axis=1, keepdims=True
    )
    assert_stable_clusters(
        points, labels[has_terms].astype(int), max_scatter_share=0.92, slack=0.01
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (kmeans.kmeans_fit, []),
        (kmeans.kmeans_fit_mllib, []),
        (kmeans.kmeans_fit_on_sample, []),
        (kmeans.kmeans_standardized, []),
        (kmeans.kmeans_sweep, [(k, 0.0, None) for k in range(8, 13)]),
        (kmeans.kmeans_best_k, [(k, 0, [], 0.0, None, k == 8) for k in range(8, 11)]),
        (
            kmeans.kmeans_seed_stability,
            [(i, 0, [], 0.0, None, i == 1) for i in range(1, 5)],
        ),
        (kmeans.kmeans_label_agreement, [(0, 0, [], None, None, None)]),
        (kmeans.user_segments, []),
        (kmeans.document_clusters, []),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_empty_tables(spark, data_dirs, query, expected):
    assert_same_rows(query(spark, data_dirs["empty"]), expected)
