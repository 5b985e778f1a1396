"""Persistent rating tables, updated incrementally from new review files.

Merges commit atomically: a failed merge leaves the tables unchanged and can be rerun.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from tallywick.functions.numeric import epoch_seconds
from tallywick.operators import ratings
from tallywick.plans.joins import semi_join
from tallywick.plans.side_tables import create_local_df
from tallywick.plans.workspace import cached, materialize
from tallywick.sources.ledger import NewFiles
from tallywick.sources.line_formats import review_format
from tallywick.sources.versions import MAX_PARTS, DraftVersion, VersionedStore

# Score changes within this tolerance are floating-point noise from a different summation order.
SCORE_TOLERANCE = 1e-9

_CHANGES_SCHEMA = "product_id string, old_score double, new_score double"


class LatestRatings:
    """Stores each user's latest rating of each product.

    Null timestamps sort first and ties are broken by the higher rating, so merges are
    order-independent and idempotent. A merge writes only its own user-product pairs, as one of at
    most ``max_parts`` parts.
    """

    def __init__(self, spark: SparkSession, path: str, max_parts: int = MAX_PARTS):
        self.store = VersionedStore(spark, path)
        self._max_parts = max_parts

    def merge_history(self, reviews: DataFrame) -> None:
        """Merge historical reviews, whose ``reviewed_at`` is a timezone-naive UTC timestamp."""
        self._merge(
            reviews.withColumn("review_time", epoch_seconds(col("reviewed_at")))
        )

    def merge_lines(self, lines: DataFrame) -> None:
        """Merge the ``line`` rows of review files, skipping malformed ones."""
        self._merge(review_format(with_time=True).records(lines))

    def read(self) -> DataFrame:
        """Return ``(user_id, product_id, rating, review_time)``, with the time in epoch seconds."""
        return self.store.read("ratings", latest_per_pair)

    def _merge(self, reviews: DataFrame) -> None:
        with self.store.new_version() as draft:
            draft.merge(
                "ratings", latest_per_pair(reviews), latest_per_pair, self._max_parts
            )


def latest_per_pair(reviews: DataFrame) -> DataFrame:
    """Return the latest review for each user and product, breaking ties by the highest rating."""
    latest = F.max(struct("review_time", "rating")).alias("latest")
    pairs = reviews.groupBy("user_id", "product_id").agg(latest)
    return pairs.select("user_id", "product_id", "latest.rating", "latest.review_time")


class ProductScores:
    """Maintains product scores incrementally, without rereading the review history.

    The store holds each user's aggregates and highest rating of each product. A new review
    changes its user's mean, which affects every product that user has rated. A merge filters the
    stored tables to those products during the scan, and shuffles and writes only the affected rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.store = VersionedStore(spark, path)

    def initialize(self, reviews: DataFrame) -> None:
        """Backfill scores from the review history, unless the store is already initialized."""
        if self.store.latest() is None:
            with self.store.new_version() as draft:
                self._add(draft, reviews)

    def merge_lines(self, lines: DataFrame) -> DataFrame:
        """Merge the ``(file_name, line)`` rows of unprocessed files and return score changes."""
        new_files = NewFiles(lines, self.store.latest())
        if new_files.count == 0:
            return create_local_df(lines.sparkSession, [], _CHANGES_SCHEMA)
        with self.store.new_version() as draft:
            self._add(draft, review_format().records(new_files.lines))
            new_files.record(draft)
        return self.last_changes()

    def read(self) -> DataFrame:
        """Return the current scores as ``(product_id, max_norm_rating)``."""
        scores = self.store.read("scores", _get_latest_scores)
        return scores.select("product_id", col("best.score").alias("max_norm_rating"))

    def last_changes(self) -> DataFrame:
        """Return the last merge's inserts and updates as ``(product_id, old_score, new_score)``."""
        upserts = self.store.read("scores").filter(
            col("version_no") == self.store.latest().number
        )
        changes = upserts.select(
            "product_id", "old_score", col("best.score").alias("new_score")
        )
        is_changed = F.abs(col("new_score") - col("old_score")) > SCORE_TOLERANCE
        return changes.filter(isnull("old_score") | is_changed)

    @staticmethod
    def _add(draft: DraftVersion, reviews: DataFrame) -> None:
        with cached(ratings.aggregate_user_stats(reviews)) as user_updates:
            draft.merge("users", user_updates, ratings.add_user_tallies)
            draft.merge(
                "best_ratings", ratings.best_ratings(reviews), ratings.best_ratings
            )
            if "scores" in draft:
                scores = _rescore_affected_products(draft, user_updates)
            else:
                scores = _get_best_reviews(
                    draft.read("best_ratings"), draft.read("users")
                )
                scores = scores.withColumn("old_score", lit(None).cast("double"))
        draft.merge(
            "scores",
            scores.withColumn("version_no", lit(draft.number)),
            _get_latest_scores,
        )


def _rescore_affected_products(
    draft: DraftVersion, user_updates: DataFrame
) -> DataFrame:
    """Return the new ``best`` and the ``old_score`` of each product changed by ``user_updates``.

    Other users' ratings of a product are needed only if its top review's score has decreased.
    """
    pairs = draft.read("best_ratings")
    users = draft.read("users")
    affected_users = materialize(
        ratings.add_user_tallies(semi_join(users, user_updates, "user_id"))
    )
    candidates = materialize(
        _get_best_reviews(semi_join(pairs, affected_users, "user_id"), affected_users)
    )
    stored_scores = _get_latest_scores(
        semi_join(draft.read("scores"), candidates, "product_id")
    )
    old_scores = stored_scores.select(
        "product_id", col("best.score").alias("old_score"), "best.user_id"
    )
    joined = materialize(candidates.join(old_scores, "product_id", "left"))

    candidate_score = col("best.score")
    old_score = col("old_score")
    is_tied_by_other_user = (candidate_score == old_score) & (
        col("best.user_id") != col("user_id")
    )
    is_new_best = (
        isnull(old_score) | (candidate_score > old_score) | is_tied_by_other_user
    )
    new_best = joined.filter(is_new_best).drop("user_id")
    invalidated = materialize(
        semi_join(joined.filter(candidate_score < old_score), affected_users, "user_id")
    )
    rescore_pairs = materialize(semi_join(pairs, invalidated, "product_id"))
    rescore_users = ratings.add_user_tallies(semi_join(users, rescore_pairs, "user_id"))
    rescored = _get_best_reviews(rescore_pairs, rescore_users)
    return new_best.unionByName(
        rescored.join(invalidated.select("product_id", "old_score"), "product_id")
    )


def _get_best_reviews(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """Return each product's top review as a ``best`` struct of ``score`` and ``user_id``."""
    best = F.max(struct(col("norm_rating").alias("score"), "user_id")).alias("best")
    return ratings.normalize_ratings(pairs, users).groupBy("product_id").agg(best)


def _get_latest_scores(scores: DataFrame) -> DataFrame:
    latest = F.max(struct("version_no", "best", "old_score")).alias("latest")
    return scores.groupBy("product_id").agg(latest).select("product_id", "latest.*")
