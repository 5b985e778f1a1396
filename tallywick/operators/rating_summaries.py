"""Compute product rating statistics and user and product biases."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    floor,
    lit,
    row_number,
    when,
)

from tallywick.arguments import require_at_least
from tallywick.operators.ratings import normalize_ratings, user_mean_rating
from tallywick.plans import joins
from tallywick.plans.partitioning import laid_out, estimate_partition_count
from tallywick.plans.ranking import with_rank
from tallywick.plans.side_tables import SideTable
from tallywick.plans.workspace import materialize

BEST_SELLER_REVIEWS = 50_000


def product_rating_summary(reviews: DataFrame) -> DataFrame:
    """Return each product's counts, mean rating and normalized rating statistics.

    The median is exact, which requires a sort. A regular product is sorted within one partition; a
    hot key (a best seller) may be too large for that and is sorted across partitions.
    """
    reviews = reviews.select("product_id", "user_id", "rating")
    review_counts = reviews.groupBy("product_id").agg(count("*").alias("size"))
    large_products = review_counts.filter(col("size") >= BEST_SELLER_REVIEWS)
    hot_keys = SideTable(joins.get_hot_keys(large_products, "product_id", "size"))
    if hot_keys.n_rows == 0:
        return _summarize_within_partitions(normalize_ratings(reviews))
    user_means = materialize(user_mean_rating(reviews))
    regular, skewed = (
        normalize_ratings(
            reviews.join(broadcast(hot_keys.frame), "product_id", how), user_means
        )
        for how in ("left_anti", "left_semi")
    )
    return _summarize_within_partitions(regular).unionByName(
        _summarize_across_partitions(skewed)
    )


def _summarize_within_partitions(normalized: DataFrame) -> DataFrame:
    window = Window.partitionBy("product_id").orderBy("norm_rating")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    median_offset = F.abs(
        row_number().over(window) - (count("*").over(full_window) + 1) / 2
    )
    marked = normalized.withColumn(
        "middle", when(median_offset < 1, col("norm_rating"))
    )
    return _summarize(marked, median=avg("middle"))


def _summarize_across_partitions(normalized: DataFrame) -> DataFrame:
    ratings = materialize(
        normalized.select("product_id", "user_id", "rating", "norm_rating")
    )
    summary = _summarize(ratings, median=lit(None))
    with_medians = summary.drop("median_norm_rating").join(
        _medians_by_sorting(ratings), "product_id"
    )
    return with_medians.select(*summary.columns)


def _summarize(normalized: DataFrame, median: Column) -> DataFrame:
    return normalized.groupBy("product_id").agg(
        count("*").alias("n_reviews"),
        count_distinct("user_id").alias("n_users"),
        avg("rating").alias("mean_rating"),
        avg("norm_rating").alias("mean_norm_rating"),
        median.alias("median_norm_rating"),
        F.min("norm_rating").alias("min_norm_rating"),
        F.max("norm_rating").alias("max_norm_rating"),
    )


def _medians_by_sorting(ratings: DataFrame) -> DataFrame:
    """Compute exact medians with one range-partitioned sort; a product may span many partitions."""
    value_counts = ratings.groupBy("product_id", "norm_rating").agg(
        count("*").alias("n_equal")
    )
    ranked = with_rank(
        value_counts, ["product_id", "norm_rating"], {"last_place": "n_equal"}
    )
    median_ranks = ranked.groupBy("product_id").agg(
        count("*").alias("n_values"),
        (F.max("last_place") - (F.sum("n_equal") - 1) / 2).alias("middle"),
    )
    first_rank = col("last_place") - col("n_equal") + 1
    covers_median = (first_rank <= ceil("middle")) & (
        col("last_place") >= floor("middle")
    )
    return (
        SideTable(median_ranks)
        .join_to(ranked, "product_id", "n_values")
        .filter(covers_median)
        .groupBy("product_id")
        .agg(avg("norm_rating").alias("median_norm_rating"))
    )


def user_and_product_biases(reviews: DataFrame, iterations: int) -> DataFrame:
    """Estimate additive user and product rating biases by alternating least squares.

    Product biases start at 0. Each iteration sets a user's bias to the mean of their ratings
    minus the product biases, then a product's to the mean of its ratings minus the user biases.
    Returns ``(kind, entity_id, n_reviews, bias)``, where ``kind`` is ``user`` or ``product``.

    The ratings are salted and partitioned once by user and once by product. After that only
    biases and partial sums are shuffled.
    """
    require_at_least(1, iterations=iterations)
    pairs = materialize(
        reviews.groupBy("user_id", "product_id").agg(
            count("*").alias("n_reviews"), F.sum("rating").alias("rating_sum")
        )
    )
    n_partitions = estimate_partition_count(pairs)
    pairs = joins.with_salt(pairs, "user_id", "user_salt", spread_by="product_id")
    pairs = joins.with_salt(pairs, "product_id", "product_salt", spread_by="user_id")
    with (
        laid_out(pairs, n_partitions, "user_id", "user_salt") as by_user,
        laid_out(pairs, n_partitions, "product_id", "product_salt") as by_product,
    ):
        users = _mean_residuals(by_user.withColumn("bias", lit(0.0)), "user")
        for _ in range(iterations - 1):
            products = _mean_residuals(_with_biases(by_user, users, "user"), "product")
            users = _mean_residuals(
                _with_biases(by_product, products, "product"), "user"
            )
            users = materialize(users)
        products = _mean_residuals(_with_biases(by_user, users, "user"), "product")
        return materialize(
            _to_entity_biases(users, "user").unionByName(
                _to_entity_biases(products, "product")
            )
        )


def _with_biases(pairs: DataFrame, biases: DataFrame, kind: str) -> DataFrame:
    join_key, salt_col = f"{kind}_id", f"{kind}_salt"
    return joins.join_salted(
        pairs, biases.select(join_key, salt_col, "bias"), join_key, salt_col
    )


def _mean_residuals(pairs: DataFrame, kind: str) -> DataFrame:
    residual = col("rating_sum") - col("n_reviews") * col("bias")
    return pairs.groupBy(f"{kind}_id").agg(
        F.max(f"{kind}_salt").alias(f"{kind}_salt"),
        F.sum("n_reviews").alias("n_reviews"),
        (F.sum(residual) / F.sum("n_reviews")).alias("bias"),
    )


def _to_entity_biases(biases: DataFrame, kind: str) -> DataFrame:
    entity_id = col(f"{kind}_id").alias("entity_id")
    return biases.select(lit(kind).alias("kind"), entity_id, "n_reviews", "bias")
