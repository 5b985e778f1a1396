"""Tests for sampling and silhouette scores on small, easily verified datasets."""

import numpy as np
import pytest
from pyspark.sql.functions import desc

from tallywick.operators import profiles, sampling, silhouette
from tallywick.operators.plain_silhouette import approx_plain_silhouette
from tallywick.operators.silhouette import REPORT_B_CAP
from tallywick.plans.side_tables import create_local_df
from tests import brute_force
from tests.brute_force import create_clustering_df, extract_column
from tests.comparing import assert_same_rows
from tests.measuring import measured

POINTS, LABELS = [0, 2, 10, 12], [0, 0, 1, 1]


def collect_a_and_b(scored_df):
    return [(row.a, row.b) for row in sorted(scored_df.collect())]


def compute_exact_score(spark, points, labels, **options):
    clustering_df = create_clustering_df(spark, points, labels)
    return (
        silhouette.compute_exact_silhouette(clustering_df, **options).first().silhouette
    )


def generate_blobs(n, seed=0):
    """Generate three overlapping clusters of unequal size with a few outliers."""
    rng = np.random.default_rng(seed)
    labels = rng.choice(3, n, p=[0.7, 0.25, 0.05])
    noise = rng.normal(size=(n, 4)) * np.where(rng.random((n, 1)) < 0.02, 12, 1)
    return noise + 2 * labels[:, None], labels


def test_exact_distances_include_self_distance(spark):
    scored_df = silhouette.with_exact_silhouette(
        create_clustering_df(spark, POINTS, LABELS)
    )
    assert collect_a_and_b(scored_df) == [(2, 122), (2, 82), (2, 82), (2, 122)]
    assert compute_exact_score(spark, POINTS, LABELS) == pytest.approx(0.979608)


def test_approximate_distances_divide_by_expected_sample_size(spark):
    sample = silhouette.SharedSample(
        create_clustering_df(spark, POINTS, LABELS, {0, 1, 2}), t=1
    )
    assert collect_a_and_b(sample.approximate_scores()) == [
        (4, 100),
        (4, 64),
        (0, 164),
        (4, 244),
    ]
    assert collect_a_and_b(sample.exact_scores_of_sample()) == [
        (2, 100),
        (2, 64),
        (0, 82),
    ]
    assert not sample.misses_a_cluster()


def test_distance_to_unsampled_cluster_is_zero(spark):
    sample = silhouette.SharedSample(
        create_clustering_df(spark, POINTS, LABELS, {0, 1}), t=1
    )
    assert collect_a_and_b(sample.approximate_scores()) == [
        (4, 0),
        (4, 0),
        (0, 164),
        (0, 244),
    ]
    assert collect_a_and_b(sample.exact_scores_of_sample()) == [(2, None), (2, None)]
    assert sample.misses_a_cluster()


def test_empty_sample_returns_null_scores(spark):
    scored_df = silhouette.with_approx_silhouette(
        create_clustering_df(spark, POINTS, LABELS, set()), 1
    )
    assert_same_rows(scored_df.select("a", "b", "silhouette"), [(0.0, 0.0, None)] * 4)


def test_single_cluster_score_is_null_unless_b_cap_is_set(spark):
    assert compute_exact_score(spark, [0, 2], [0, 0]) is None
    assert compute_exact_score(
        spark, [0, 2], [0, 0], b_cap=REPORT_B_CAP
    ) == pytest.approx(1)


def test_b_cap_makes_score_negative_for_large_coordinates(spark):
    scaled_points = np.multiply(POINTS, 100_000)
    assert compute_exact_score(spark, scaled_points, LABELS) == pytest.approx(0.979608)
    assert compute_exact_score(
        spark, scaled_points, LABELS, b_cap=REPORT_B_CAP
    ) == pytest.approx(-0.892626)


def test_singleton_cluster_scores_one(spark):
    assert compute_exact_score(spark, [0, 10], [0, 1]) == 1


def test_null_score_propagates_to_mean(spark):
    assert compute_exact_score(spark, [0.1] * 10 + [5], [0] * 3 + [1] * 7 + [2]) is None


def test_score_is_invariant_to_translation_scaling_relabeling_and_duplication(spark):
    points, labels = generate_blobs(300)
    expected = pytest.approx(brute_force.silhouette(points, labels), abs=1e-7)
    assert compute_exact_score(spark, points + 1e9, labels) == expected
    assert compute_exact_score(spark, points * 1e-7, 7 - 10 * labels) == expected
    assert (
        compute_exact_score(spark, np.tile(points, (3, 1)), np.tile(labels, 3))
        == expected
    )


def test_large_translation_changes_only_centroid(spark):
    points, labels = generate_blobs(3000)
    original, shifted = (
        sorted(
            profiles.cluster_profiles(
                create_clustering_df(spark, points + shift, labels)
            ).collect()
        )
        for shift in (0, 1e9)
    )
    assert extract_column(shifted, "centroid") - 1e9 == pytest.approx(
        extract_column(original, "centroid"), abs=3e-7
    )
    for column in ("spread", "scatter", "radius"):
        assert extract_column(shifted, column) == pytest.approx(
            extract_column(original, column), rel=1e-7
        )


@pytest.mark.parametrize("label", [0, 5])
@pytest.mark.parametrize(
    "features", [None, [], [1.0], [1.0, None], [1.0, float("nan")]]
)
def test_invalid_feature_vector_raises(spark, features, label):
    clustering_df = create_clustering_df(spark, [[0, 0], [1, 1]], [0, 1])
    invalid_df = clustering_df.union(
        create_local_df(spark, [(9, features, label, True)], clustering_df.schema)
    )
    with pytest.raises(Exception, match="same number of coordinates"):
        silhouette.compute_exact_silhouette(invalid_df).collect()


def test_unlabeled_point_raises(spark):
    with pytest.raises(ValueError, match="cluster_no"):
        compute_exact_score(spark, [0, 1, 2], [0, 1, None])


def test_sample_is_deterministic_uniform_and_grows_with_t(spark):
    single_cluster_df = spark.range(20_000).selectExpr(
        "id AS point_id", "0 AS cluster_no"
    )

    def get_sample_ids(clustering_df, t, seed=42):
        return {
            row.point_id
            for row in sampling.stratified_sample(clustering_df, t, seed).collect()
        }

    sample_ids = get_sample_ids(single_cluster_df, 1000)
    assert sample_ids == get_sample_ids(
        single_cluster_df.repartition(5).sortWithinPartitions(desc("point_id")), 1000
    )
    assert sample_ids > get_sample_ids(single_cluster_df, 200)
    assert len(sample_ids & get_sample_ids(single_cluster_df, 1000, seed=43)) < 100
    assert np.histogram(list(sample_ids), 4, (0, 20_000))[0] == pytest.approx(
        250, abs=60
    )


@pytest.mark.parametrize("t", [0, -1, float("nan")])
def test_t_must_be_positive(spark, t):
    with pytest.raises(ValueError, match="t must be above 0"):
        sampling.stratified_sample(create_clustering_df(spark, POINTS, LABELS), t)


@pytest.mark.parametrize(("t", "error"), [(3000, 1e-8), (400, 0.02)])
def test_plain_distance_estimate(spark, t, error):
    points, labels = generate_blobs(3000)
    scores = brute_force.compute_standard_silhouette_scores(points, labels)
    rows = sorted(
        approx_plain_silhouette(
            create_clustering_df(spark, points, labels), t
        ).collect()
    )
    means = [scores[labels == label].mean() for label in range(3)]
    assert extract_column(rows, "mean_silhouette") == pytest.approx(means, abs=error)
    assert extract_column(rows, "overall_silhouette") == pytest.approx(
        scores.mean(), abs=error
    )


@pytest.mark.parametrize(
    ("points", "labels", "expected"),
    [
        ([0, 2], [4, 4], [(4, 2, None, None)]),
        ([0.1] * 5, [0, 0, 0, 1, 1], [(0, 3, 0.0, 0.0), (1, 2, 0.0, 0.0)]),
        ([0, 0, 0, 9], [0, 0, 0, 1], [(0, 3, 1.0, 0.75), (1, 1, 0.0, 0.75)]),
    ],
)
def test_plain_distance_corner_cases(spark, points, labels, expected):
    assert_same_rows(
        approx_plain_silhouette(create_clustering_df(spark, points, labels), 10),
        expected,
    )


def test_many_clusters_are_scored_without_caching_points(spark, tmp_path):
    labels = np.arange(2_250) % 450
    points = np.random.default_rng(1).normal(size=(2_250, 2)) + labels[:, None]
    create_clustering_df(spark, points, labels).write.parquet(str(tmp_path / "points"))
    with measured(spark) as metrics:
        rows = approx_plain_silhouette(
            spark.read.parquet(f"{tmp_path}/points"), 1_000
        ).collect()
    scores = brute_force.compute_standard_silhouette_scores(points, labels)
    means = np.bincount(labels, scores) / 5
    assert extract_column(sorted(rows), "mean_silhouette") == pytest.approx(
        means, abs=1e-7
    )
    # One scan each for the centroids, the samples and the scores.
    assert metrics.rows_read < 4 * len(points)


@pytest.mark.parametrize("t", [0.4, 20])
def test_cached_sample_returns_same_scores_in_three_scans(spark, t):
    clustering_df = spark.range(6_000).selectExpr(
        "id AS point_id",
        "array(id % 6 + sin(id), cos(id)) AS features",
        "int(id % 6) AS cluster_no",
    )
    with measured(spark) as metrics, silhouette.cached_sample(
        clustering_df, t
    ) as sample:
        scored_dfs = sample.approximate_scores(), sample.exact_scores_of_sample()
        scores = [
            scored_df.agg(silhouette.mean_score()).first()[0]
            for scored_df in scored_dfs
        ]
    assert scores == pytest.approx(
        list(silhouette.evaluate_clustering(clustering_df, t).first()[2:])
    )
    assert sample.misses_a_cluster() == (t < 1)
    assert metrics.rows_read < 3.1 * 6_000
