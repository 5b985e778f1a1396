"""Tests for product scoring on small synthetic review datasets."""

import random
from collections import defaultdict
from statistics import fmean, median

import pytest

from tallywick.operators import rating_summaries, ratings
from tallywick.operators.rating_summaries import (
    product_rating_summary,
    user_and_product_biases,
)
from tallywick.plans import joins
from tallywick.plans.side_tables import create_local_df
from tallywick.queries.ratings import write_ranking_report, write_top_products_report
from tallywick.queries.ratings_sql import MAX_NORMALIZED_RATING
from tests.comparing import assert_same_rows, get_final_plan, run_sql
from tests.text_files import read_output_lines

REVIEWS = [
    ("p1", "u1", 5.0),
    ("p2", "u1", 1.0),
    ("p3", "u1", 1.0),
    ("p2", "u2", 4.0),
    ("p4", "u2", 2.0),
    ("p5", "u3", 3.0),
    ("p6", "u4", 5.0),
    ("p6", "u4", 3.0),
]
EXPECTED_RANKING = [
    ("p1", 8 / 3),
    ("p2", 1.0),
    ("p6", 1.0),
    ("p5", 0.0),
    ("p4", -1.0),
    ("p3", -4 / 3),
]


def create_reviews_df(spark, rows):
    return create_local_df(
        spark, rows, "product_id string, user_id string, rating double"
    )


def generate_reviews(seed, n_products):
    rng = random.Random(seed)
    products = ["best seller"] * n_products + [f"p{i}" for i in range(n_products)]
    users = ["guest"] * 100 + [f"u{i}" for i in range(200)]
    rating_values = [1.0, 2.0, 4.0, 4.5, 5.0]
    return [
        tuple(map(rng.choice, (products, users, rating_values)))
        for _ in range(900 + seed)
    ]


def reference_normalized_ratings(rows):
    by_user = defaultdict(list)
    by_product = defaultdict(list)
    for _, user, rating in rows:
        by_user[user].append(rating)
    for product, user, rating in rows:
        by_product[product].append(rating - fmean(by_user[user]))
    return by_product


def rank_scores(scores):
    sorted_scores = sorted(scores, key=lambda pair: (-round(pair[1], 6), pair[0]))
    return [(rank, *pair) for rank, pair in enumerate(sorted_scores, 1)]


@pytest.mark.parametrize("n", [0, 2, 10, 20_000])
def test_top_products(spark, n):
    assert_same_rows(
        ratings.top_products(create_reviews_df(spark, REVIEWS), n),
        rank_scores(EXPECTED_RANKING)[:n],
    )


@pytest.mark.parametrize("leading_users", [6, 40])
@pytest.mark.parametrize(("seed", "n_products"), [(1, 3), (2, 30), (3, 300)])
def test_top_products_is_exact_with_few_candidate_users(
    spark, monkeypatch, leading_users, seed, n_products
):
    monkeypatch.setattr(ratings, "LEADING_USERS", leading_users)
    rows = generate_reviews(seed, n_products)
    scores = [
        (product, max(values))
        for product, values in reference_normalized_ratings(rows).items()
    ]
    assert_same_rows(
        ratings.top_products(create_reviews_df(spark, rows), 5), rank_scores(scores)[:5]
    )


def test_top_products_avoids_sort_merge_join_when_candidates_suffice(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(ratings, "LEADING_USERS", 40)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_final_plan(
        ratings.top_products(create_reviews_df(spark, generate_reviews(3, 300)), 5)
    )
    assert "SortMergeJoin" not in plan


def test_top_products_with_evidence_keeps_ties_at_cutoff(spark, monkeypatch):
    monkeypatch.setattr(ratings, "LEADING_USERS", 5)
    rows = [(i, f"p{i}", f"u{i}", 3.0) for i in range(40)]
    schema = "review_id long, product_id string, user_id string, rating double"
    top_df = ratings.get_top_products_with_evidence(
        create_local_df(spark, rows, schema), 2
    )
    assert_same_rows(top_df.select("rank_no", "review_id"), [(1, i) for i in range(40)])


def test_normalized_ratings_sum_to_zero_per_user_and_are_shift_invariant(spark):
    rows = generate_reviews(4, 30)
    shifted_rows = [
        (product, user, rating + len(user)) for product, user, rating in rows
    ]
    original_df, shifted_df = (
        ratings.normalize_ratings(create_reviews_df(spark, dataset)).select(
            "user_id", "norm_rating"
        )
        for dataset in (rows, shifted_rows)
    )
    assert_same_rows(shifted_df, original_df)
    assert all(
        abs(total) < 1e-9 for _, total in original_df.groupBy("user_id").sum().collect()
    )


@pytest.mark.parametrize("seed", [5, 6, 7])
def test_median_is_exact_for_hot_key_product(spark, monkeypatch, seed):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    monkeypatch.setattr(rating_summaries, "BEST_SELLER_REVIEWS", 100)
    rows = generate_reviews(seed, 30)
    expected = [
        (product, median(values))
        for product, values in reference_normalized_ratings(rows).items()
    ]
    summary_df = product_rating_summary(create_reviews_df(spark, rows))
    assert_same_rows(summary_df.select("product_id", "median_norm_rating"), expected)


def test_product_bias_equals_mean_normalized_rating_after_one_iteration(spark):
    biases_df = user_and_product_biases(create_reviews_df(spark, REVIEWS), 1).filter(
        "kind = 'product'"
    )
    expected = [
        (product, fmean(values))
        for product, values in reference_normalized_ratings(REVIEWS).items()
    ]
    assert_same_rows(biases_df.select("entity_id", "bias"), expected)


@pytest.mark.parametrize("tables", ["generated", "awkward", "empty"])
def test_reports_are_written_in_rank_order(
    spark, data_dirs, tmp_path, settings, tables
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    data_dir = data_dirs[tables]
    rows = sorted(
        write_ranking_report(spark, data_dir, str(tmp_path / "all")).collect()
    )
    expected = rank_scores(run_sql(data_dir, MAX_NORMALIZED_RATING).fetchall())
    assert_same_rows([row[:3] for row in rows], expected)
    assert read_output_lines(tmp_path / "all") == [row.report_line for row in rows]
    for row in rows:
        value = row.report_line.removeprefix(f"Product {row.product_id} maxNormRating ")
        assert "." in value
        assert float(value) == pytest.approx(row.max_norm_rating, abs=1e-7)

    top_df = write_top_products_report(spark, data_dir, output=str(tmp_path / "top"))
    assert (
        read_output_lines(tmp_path / "top") == read_output_lines(tmp_path / "all")[:10]
    )
    assert_same_rows(top_df, [(row.report_line,) for row in rows[:10]])
