"""Score products by their maximum mean-centered rating (rating minus the user's mean).

A reviews DataFrame has ``product_id``, ``user_id`` and ``rating``. Duplicate rows are counted, and
ids are matched exactly. Pass stored data through :func:`filter_valid_reviews` first.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    isnotnull,
    lit,
    max_by,
    struct,
    trunc,
    xxhash64,
)

from tallywick.arguments import require_at_least
from tallywick.functions.numeric import (
    COMPARED_DECIMALS,
    round_for_comparison,
    is_finite,
)
from tallywick.plans.joins import join_skewed
from tallywick.plans.ranking import (
    collect_top,
    get_top_per_group,
    get_top_rows,
    with_rank,
)
from tallywick.plans.side_tables import SideTable, create_local_df
from tallywick.plans.workspace import cached, materialize

# Number of top users examined when trying to find the top N without scoring every product.
# This also bounds the broadcast of their means.
LEADING_USERS = 500

# Scores that differ by more than this cannot tie after rounding.
TIE_MARGIN = 2 * 10**-COMPARED_DECIMALS


def filter_valid_reviews(reviews: DataFrame) -> DataFrame:
    """Return reviews with non-null product and user ids and a finite rating."""
    return reviews.filter(
        isnotnull("product_id") & isnotnull("user_id") & is_finite("rating")
    )


def user_mean_rating(reviews: DataFrame) -> DataFrame:
    """Return ``(user_id, n_reviews, mean_rating)`` for each user."""
    return reviews.groupBy("user_id").agg(
        count("*").alias("n_reviews"),
        (F.sum("rating") / count("*")).alias("mean_rating"),
    )


def normalize_ratings(
    reviews: DataFrame, user_stats: DataFrame | None = None
) -> DataFrame:
    """Add the user's ``n_reviews`` and ``mean_rating``, and ``norm_rating`` (rating minus mean).

    ``user_stats`` supplies precomputed means; by default they are computed from ``reviews``.
    """
    user_stats = user_mean_rating(reviews) if user_stats is None else user_stats
    means = user_stats.select("user_id", "n_reviews", "mean_rating")
    return _with_norm_rating(
        join_skewed(reviews, means, "user_id", "n_reviews", ["product_id"])
    )


def compute_max_normalized_rating(
    reviews: DataFrame, user_stats: DataFrame | None = None
) -> DataFrame:
    """Return each product's score as ``(product_id, max_norm_rating)``."""
    return _aggregate_max_norm_rating(
        normalize_ratings(reviews, user_stats), "product_id"
    )


def rank_products(reviews: DataFrame) -> DataFrame:
    """Return ``(rank_no, product_id, max_norm_rating)`` for every product, in rank order."""
    ranked = with_rank(compute_max_normalized_rating(reviews), _ranking_order())
    return ranked.select("rank_no", "product_id", "max_norm_rating")


def aggregate_user_stats(reviews: DataFrame) -> DataFrame:
    """Compute the mergeable per-user statistics used to find the top products.

    These include ``n_reviews``, ``rating_sum``, the user's ``best_rating`` and ``favourite``, the
    hashed id of a product that received that rating.
    """
    return add_user_tallies(to_partial_user_stats(reviews))


def to_partial_user_stats(reviews: DataFrame) -> DataFrame:
    """Convert each review to a partial aggregate for :func:`aggregate_user_stats`."""
    return reviews.select(
        "user_id",
        "product_id",
        lit(1).alias("n_reviews"),
        col("rating").alias("rating_sum"),
        col("rating").alias("best_rating"),
        xxhash64("product_id").alias("favourite"),
    )


def add_user_tallies(tallies: DataFrame, *within: str) -> DataFrame:
    """Merge partial user statistics, grouping by ``user_id`` and any ``within`` columns."""
    return tallies.groupBy("user_id", *within).agg(
        F.sum("n_reviews").alias("n_reviews"),
        F.sum("rating_sum").alias("rating_sum"),
        F.max("best_rating").alias("best_rating"),
        max_by("favourite", "best_rating").alias("favourite"),
        (F.sum("rating_sum") / F.sum("n_reviews")).alias("mean_rating"),
    )


def best_ratings(reviews: DataFrame) -> DataFrame:
    """Return the highest rating per user and product; lower ones cannot be the product's score."""
    return reviews.groupBy("user_id", "product_id").agg(F.max("rating").alias("rating"))


def top_products(
    reviews: DataFrame, n: int, tallies: DataFrame | None = None
) -> DataFrame:
    """Return ``(rank_no, product_id, max_norm_rating)`` for the top ``n``; lower ids win ties.

    ``tallies`` is stored :func:`aggregate_user_stats` output, computed from ``reviews`` if omitted.
    """
    scores = _aggregate_max_norm_rating(
        _get_candidate_reviews(reviews, n, tallies), "product_id"
    )
    return get_top_rows(scores, n, _ranking_order()).select(
        "rank_no", "product_id", "max_norm_rating"
    )


def get_monthly_top_products(reviews: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` products per month of ``reviewed_at``, using all-time user means."""
    month = trunc(col("reviewed_at").cast("date"), "month")
    dated_reviews = reviews.filter(isnotnull("reviewed_at")).withColumn(
        "month_start", month
    )
    normalized = normalize_ratings(dated_reviews, user_mean_rating(reviews))
    scores = _aggregate_max_norm_rating(normalized, "month_start", "product_id")
    top_n = get_top_per_group(scores, n, ["month_start"], _ranking_order())
    return top_n.select("month_start", "rank_no", "product_id", "max_norm_rating")


def get_top_products_with_evidence(reviews: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` products, including ties, each with the review that set its score.

    Tied products share a ``rank_no``. If several reviews reach the score, the one with the
    lowest ``review_id`` is returned.
    """
    evidence = struct(
        (-round_for_comparison("norm_rating")).alias("shortfall"),
        "review_id",
        "user_id",
        "rating",
        col("n_reviews").alias("user_n_reviews"),
        col("mean_rating").alias("user_mean_rating"),
    )
    products = materialize(
        _get_candidate_reviews(reviews, n)
        .groupBy("product_id")
        .agg(
            F.max("norm_rating").alias("max_norm_rating"),
            F.min(evidence).alias("evidence"),
        )
        .select("product_id", "max_norm_rating", "evidence.*")
    )
    top_n = get_top_rows(products.select("shortfall"), n, ["shortfall"])
    ranks = SideTable(top_n.groupBy("shortfall").agg(F.min("rank_no").alias("rank_no")))
    rank_lookup = broadcast(ranks.frame) if ranks.is_small else ranks.frame
    output_cols = [name for name in products.columns if name != "shortfall"]
    return products.join(rank_lookup, "shortfall").select("rank_no", *output_cols)


def user_max_norm_rating() -> Column:
    """Return an expression over user statistics for the user's highest normalized rating."""
    return col("best_rating") - col("mean_rating")


def _with_norm_rating(reviews_with_means: DataFrame) -> DataFrame:
    return reviews_with_means.withColumn(
        "norm_rating", col("rating") - col("mean_rating")
    )


def _aggregate_max_norm_rating(normalized: DataFrame, *keys: str) -> DataFrame:
    return normalized.groupBy(*keys).agg(F.max("norm_rating").alias("max_norm_rating"))


def _ranking_order() -> list[Column]:
    return [round_for_comparison("max_norm_rating").desc(), asc("product_id")]


def _get_candidate_reviews(
    reviews: DataFrame, n: int, tallies: DataFrame | None = None
) -> DataFrame:
    """Return normalized reviews, including all at or above the ``n``-th highest product score.

    The top N nearly always comes from the few users with the highest normalized ratings. When
    that can be proven, only their reviews are scored and the rest are pruned without a shuffle.
    Otherwise all reviews are scored, reusing the user statistics already computed.
    """
    require_at_least(0, n=n)
    with cached(
        aggregate_user_stats(reviews) if tallies is None else tallies
    ) as user_stats:
        candidate_users = _find_candidate_users(user_stats, n)
        if candidate_users is None:
            return normalize_ratings(reviews, materialize(user_stats))
    return _with_norm_rating(reviews.join(broadcast(candidate_users), "user_id"))


def _find_candidate_users(tallies: DataFrame, n: int) -> DataFrame | None:
    """Return users whose reviews can reach the top ``n``, or ``None`` if there may be too many."""
    max_score = user_max_norm_rating().alias("lead")
    user_scores = tallies.select(
        "user_id", "n_reviews", "mean_rating", "favourite", max_score
    )
    top_users = collect_top(user_scores, LEADING_USERS, [desc("lead"), "user_id"])
    if len(top_users) == LEADING_USERS:
        lower_bound = _compute_score_lower_bound(top_users, n)
        if lower_bound is None or not top_users[-1].lead < lower_bound - TIE_MARGIN:
            return None
    means = [(user.user_id, user.n_reviews, user.mean_rating) for user in top_users]
    return create_local_df(tallies.sparkSession, means, user_scores.schema[:3])


def _compute_score_lower_bound(top_users: list[Row], n: int) -> float | None:
    """Return a lower bound on the ``n``-th highest product score, or ``None`` if unknown."""
    product_hashes = set()
    for user in top_users:
        product_hashes.add(user.favourite)
        if len(product_hashes) >= n:
            return user.lead
    return None
