"""Incrementally update stored tables from new text files. Every job is idempotent."""

from pyspark.sql import SparkSession

from tallywick.jobs.report import Report
from tallywick.operators.rating_stores import LatestRatings, ProductScores
from tallywick.operators.word_store import WordCountStore
from tallywick.sources.readers import read_lines
from tallywick.streaming.reviews import ReviewIngest


def merge_word_counts(spark: SparkSession, path: str, store: str) -> Report:
    """Merge word counts from unprocessed files into the stored counts."""
    word_store = WordCountStore(spark, store)
    n_files = word_store.merge_lines(read_lines(spark, path))
    counts_df = word_store.read()
    return Report(
        counts_df,
        lambda: [f"New files = {n_files}", f"Stored words = {counts_df.count()}"],
    )


def merge_latest_ratings(spark: SparkSession, path: str, store: str) -> Report:
    """Upsert ratings from review files, keeping the latest per user and product."""
    rating_store = LatestRatings(spark, store)
    rating_store.merge_lines(read_lines(spark, path))
    ratings_df = rating_store.read()
    return Report(ratings_df, lambda: [f"Stored ratings = {ratings_df.count()}"])


def refresh_product_scores(spark: SparkSession, path: str, store: str) -> Report:
    """Update the stored product scores with reviews from unprocessed files."""
    changes_df = ProductScores(spark, store).merge_lines(read_lines(spark, path))
    return Report(changes_df, lambda: [f"Changed scores = {changes_df.count()}"])


def ingest_reviews(spark: SparkSession, path: str, store: str) -> Report:
    """Append the review files that arrived since the last run, quarantining malformed lines."""
    ingest = ReviewIngest(spark, store)
    ingest.catch_up(path)
    reviews_df = ingest.read()
    return Report(reviews_df, lambda: [f"Stored reviews = {reviews_df.count()}"])
