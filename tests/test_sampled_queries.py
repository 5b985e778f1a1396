"""Tests comparing sampling- and sketch-based queries with brute-force reference results."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallywick.queries import clusters, words
from tests import brute_force
from tests.brute_force import extract_column
from tests.comparing import assert_same_rows


@pytest.fixture(params=["generated", "awkward"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


@pytest.fixture
def clustering(data_dir):
    rows = brute_force.read_valid_rows(data_dir, "labeled_points")
    return (
        extract_column(rows, "point_id"),
        extract_column(rows, "features"),
        extract_column(rows, "cluster_no"),
    )


def get_sample_mask(spark, data_dir, ids, t):
    sample = clusters.stratified_sample(spark, data_dir, t).collect()
    return np.isin(ids, extract_column(sample, "point_id"))


@pytest.mark.parametrize("t", [10, 100])
def test_stratified_sample_returns_about_t_unmodified_points_per_cluster(
    spark, data_dir, clustering, t
):
    ids, points, labels = clustering
    points_by_id = dict(zip(ids, zip(labels, points.tolist())))
    sizes = Counter(labels)
    sample = clusters.stratified_sample(spark, data_dir, t).collect()

    assert len({row.point_id for row in sample}) == len(sample)
    for row in sample:
        assert (row.cluster_no, row.features) == points_by_id[row.point_id]
        assert row.p == pytest.approx(min(t / sizes[row.cluster_no], 1))
    counts = Counter(row.cluster_no for row in sample)
    for label, size in sizes.items():
        assert counts[label] == (
            size if size <= t else pytest.approx(t, abs=4 * math.sqrt(t))
        )


def test_sample_cluster_sizes_match_sample_and_include_unsampled_clusters(
    spark, data_dir, clustering
):
    ids, _, labels = clustering
    sizes, expected = Counter(labels.tolist()), []
    for t in (1, 100):
        counts = Counter(labels[get_sample_mask(spark, data_dir, ids, t)])
        expected += [
            (t, label, size, min(t, size), counts[label])
            for label, size in sizes.items()
        ]
    assert_same_rows(clusters.sample_cluster_sizes(spark, data_dir), expected)


@pytest.mark.parametrize("t", [0.5, 20])
def test_distance_sums_match_pairwise_sums(spark, data_dir, clustering, t):
    ids, points, labels = clustering
    sample_mask = get_sample_mask(spark, data_dir, ids, t)
    sums = brute_force.distance_sums(points, labels, sample_mask)
    expected = [
        (*point, target_label, total)
        for *point, totals in zip(
            ids.tolist(), labels.tolist(), sample_mask.tolist(), sums.tolist()
        )
        for target_label, total in zip(np.unique(labels).tolist(), totals)
    ]
    assert_same_rows(clusters.cluster_distance_sums(spark, data_dir, t), expected)


def test_approximate_scores_match_pairwise_scores(spark, data_dir, clustering):
    ids, points, labels = clustering
    sample_mask = get_sample_mask(spark, data_dir, ids, 20)
    columns = (
        ids,
        labels,
        sample_mask,
        *brute_force.compute_silhouette_scores(points, labels, sample_mask, 20),
    )
    expected = zip(*(values.tolist() for values in columns))
    assert_same_rows(clusters.approx_silhouette_points(spark, data_dir), expected)


@pytest.mark.parametrize("budget", [50, 3000])
def test_sample_budget_is_split_evenly_across_clusters(
    spark, data_dir, clustering, budget
):
    ids, points, labels = clustering
    t = budget / len(set(labels))
    score = brute_force.silhouette(
        points, labels, get_sample_mask(spark, data_dir, ids, t), t
    )
    result_df = clusters.approx_silhouette(spark, data_dir, budget)
    assert_same_rows(result_df, [(len(ids), len(set(labels)), t, score)])


@pytest.mark.parametrize("t", [8, 500])
def test_approximate_and_exact_scores_use_same_sample(spark, data_dir, clustering, t):
    ids, points, labels = clustering
    sample_mask = get_sample_mask(spark, data_dir, ids, t)
    approx_score = brute_force.silhouette(points, labels, sample_mask, t)
    exact_score = brute_force.silhouette(points[sample_mask], labels[sample_mask])
    result_df = clusters.evaluate_clustering(spark, data_dir, t)
    assert_same_rows(
        result_df, [(len(ids), int(sample_mask.sum()), approx_score, exact_score)]
    )


def test_sample_size_study(spark, data_dir, clustering):
    ids, points, labels = clustering
    exact_score = brute_force.silhouette(points, labels)
    expected = []
    for t in (20, 100, 500, 2500):
        sample_mask = get_sample_mask(spark, data_dir, ids, t)
        score = brute_force.silhouette(points, labels, sample_mask, t)
        expected_size = sum(min(t, n) for n in Counter(labels).values())
        expected.append(
            (
                t,
                expected_size,
                int(sample_mask.sum()),
                score,
                exact_score,
                abs(score - exact_score),
            )
        )
        assert abs(score - exact_score) <= 1.5 / math.sqrt(t)
    assert_same_rows(clusters.silhouette_sample_size_study(spark, data_dir), expected)


def test_quantile_rank_error_is_within_one_percent(spark, data_dir, clustering):
    _, points, labels = clustering
    scores = brute_force.compute_silhouette_scores(points, labels)[2]
    rows = clusters.silhouette_quantiles(spark, data_dir).collect()
    assert {row.cluster_no: row.n_scored for row in rows} == Counter(labels)
    for label, n, *estimates in rows:
        sorted_scores = np.sort(scores[labels == label])
        assert estimates == sorted(estimates)
        for q, estimate in zip([0.05, 0.25, 0.5, 0.75, 0.95], estimates, strict=True):
            low, high = np.clip(
                [math.floor((q - 0.01) * n), math.ceil((q + 0.01) * n) + 1], 1, n
            )
            assert (
                sorted_scores[low - 1] - 1e-9
                <= estimate
                <= sorted_scores[high - 1] + 1e-9
            )


def test_plain_distance_estimate_approximates_standard_silhouette(
    spark, data_dir, clustering
):
    _, points, labels = clustering
    scores = brute_force.compute_standard_silhouette_scores(points, labels)
    rows = clusters.approx_silhouette_plain_distance(spark, data_dir).collect()
    assert {row.cluster_no: row.cluster_size for row in rows} == Counter(labels)
    for row in rows:
        exact_score = scores[labels == row.cluster_no].mean()
        assert row.mean_silhouette == pytest.approx(exact_score, abs=0.05)
        assert row.overall_silhouette == pytest.approx(scores.mean(), abs=0.02)


def test_bucket_counts_sum_to_total_without_splitting_document_counts(spark, data_dir):
    lines = [row["line"] for row in brute_force.read_table_rows(data_dir, "text_lines")]
    document_frequency = Counter(
        word for line in lines for word in set(brute_force.split_words(line))
    )
    rows = words.word_count_bucketed(spark, data_dir).collect()
    assert {row.word: row.n for row in rows} == brute_force.count_words(lines)
    for word, n, buckets in rows:
        assert len(buckets) == 8
        assert sum(buckets) == n
        assert np.count_nonzero(buckets) <= document_frequency[word]
        assert all(buckets) or document_frequency[word] < 150


def test_vocabulary_estimates(spark, data_dir):
    lines_by_file = defaultdict(list)
    for row in brute_force.read_table_rows(data_dir, "text_lines"):
        lines_by_file[row["file_name"]].append(row["line"])
        lines_by_file[None].append(row["line"])
    rows = words.approx_vocabulary_size(spark, data_dir).collect()
    assert Counter(row.file_name for row in rows) == Counter(lines_by_file.keys())
    for file_name, n_lines, n_tokens, estimate in rows:
        counts = brute_force.count_words(lines_by_file[file_name])
        assert (n_lines, n_tokens) == (len(lines_by_file[file_name]), counts.total())
        assert estimate == pytest.approx(len(counts), rel=0.05)


def test_frequent_words(spark, data_dir):
    lines = [row["line"] for row in brute_force.read_table_rows(data_dir, "text_lines")]
    counts = brute_force.count_words(lines)
    total = counts.total()
    rows = words.approx_frequent_words(spark, data_dir).collect()
    assert {row.word for row in rows} >= {
        word for word, n in counts.items() if n >= total / 1000
    }
    for word, estimate, n_tokens in rows:
        assert n_tokens == total
        assert counts[word] >= 0.0008 * total
        assert estimate == pytest.approx(counts[word], abs=0.0002 * total)


SAMPLED_QUERIES = {
    clusters.stratified_sample: [],
    clusters.sample_cluster_sizes: [],
    clusters.cluster_distance_sums: [],
    clusters.approx_silhouette_points: [],
    clusters.approx_silhouette: [(0, 0, None, None)],
    clusters.evaluate_clustering: [(0, 0, None, None)],
    clusters.silhouette_sample_size_study: [
        (t, 0, 0, None, None, None) for t in (20, 100, 500, 2500)
    ],
    clusters.silhouette_quantiles: [],
    clusters.approx_silhouette_plain_distance: [],
    words.word_count_bucketed: [],
    words.approx_vocabulary_size: [(None, 0, 0, 0)],
    words.approx_frequent_words: [],
}

parametrize_queries = pytest.mark.parametrize(
    "query", SAMPLED_QUERIES, ids=lambda query: query.__name__
)


@parametrize_queries
def test_empty_tables(spark, data_dirs, query):
    assert_same_rows(query(spark, data_dirs["empty"]), SAMPLED_QUERIES[query])


@parametrize_queries
def test_large_table_code_paths_return_same_rows(spark, data_dirs, request, query):
    expected = query(spark, data_dirs["awkward"]).collect()
    request.getfixturevalue("as_if_large")
    assert_same_rows(query(spark, data_dirs["awkward"]), expected)
