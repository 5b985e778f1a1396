"""Rating queries over ``product_reviews`` and the new reviews in ``review_lines``.

Queries that write take an ``output`` path, defaulting to a new one under the checkpoint directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tallywick.operators import rating_summaries, ratings
from tallywick.operators.rating_stores import LatestRatings, ProductScores
from tallywick.plans.workspace import new_scratch_path
from tallywick.queries.inputs import load_valid_reviews
from tallywick.sources import writers
from tallywick.sources.tables import read_table


def user_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's review count and mean rating."""
    return ratings.user_mean_rating(load_valid_reviews(spark, data_dir))


def normalize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-center each user's ratings so they are comparable across users."""
    normalized_df = ratings.normalize_ratings(load_valid_reviews(spark, data_dir))
    return normalized_df.select(
        "review_id", "product_id", "user_id", "rating", "norm_rating"
    )


def max_normalized_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each product by its maximum normalized rating."""
    return ratings.compute_max_normalized_rating(load_valid_reviews(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The products with the highest scores."""
    return ratings.top_products(load_valid_reviews(spark, data_dir), n)


def top_products_with_evidence(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the top ``n`` products, including ties, with each score's source review and user."""
    return ratings.get_top_products_with_evidence(
        load_valid_reviews(spark, data_dir), n
    )


def monthly_top_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` products for each calendar month."""
    return ratings.get_monthly_top_products(load_valid_reviews(spark, data_dir), n)


def product_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize raw and normalized ratings per product to show whether its maximum is typical."""
    return rating_summaries.product_rating_summary(load_valid_reviews(spark, data_dir))


def user_and_product_biases(
    spark: SparkSession, data_dir: str, iterations: int = 5
) -> DataFrame:
    """Estimate the rating bias of each user and product."""
    return rating_summaries.user_and_product_biases(
        load_valid_reviews(spark, data_dir), iterations
    )


def write_ranking_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the full product ranking to text files and return it with a ``report_line`` column."""
    ranking_df = ratings.rank_products(load_valid_reviews(spark, data_dir))
    writers.write_ranking(ranking_df, output or new_scratch_path(spark, "ranking"))
    return ranking_df.withColumn("report_line", writers.format_ranking_line())


def write_top_products_report(
    spark: SparkSession, data_dir: str, n: int = 10, output: str | None = None
) -> DataFrame:
    """Write the top ``n`` products as a text report and read the lines back."""
    output = output or new_scratch_path(spark, "top-products")
    writers.write_ranking(top_products(spark, data_dir, n).orderBy("rank_no"), output)
    return spark.read.text(output).toDF("report_line")


def review_upsert_latest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the latest rating per user and product, then upsert the new reviews."""
    rating_store = LatestRatings(
        spark, output or new_scratch_path(spark, "latest-ratings")
    )
    rating_store.merge_history(load_valid_reviews(spark, data_dir))
    rating_store.merge_lines(read_table(spark, data_dir, "review_lines"))
    return rating_store.read()


def product_score_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store all product scores, merge the new reviews and return the scores that changed."""
    score_store = ProductScores(
        spark, output or new_scratch_path(spark, "product-scores")
    )
    score_store.initialize(load_valid_reviews(spark, data_dir))
    return score_store.merge_lines(read_table(spark, data_dir, "review_lines"))
