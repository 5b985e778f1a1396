"""Structured Streaming jobs for review ingestion, product ranking and daily rating metrics."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from tallywick.arguments import require_at_least
from tallywick.operators import ratings
from tallywick.plans.joins import semi_join
from tallywick.plans.partitioning import deduplicate_within_batches
from tallywick.plans.ranking import collect_top
from tallywick.plans.side_tables import create_local_df
from tallywick.plans.workspace import cached, materialize
from tallywick.sources.line_formats import review_format
from tallywick.sources.versions import MAX_PARTS, DraftVersion
from tallywick.streaming.base import (
    AggregatingStreamJob,
    AppendOnlyTable,
    create_file_stream_reader,
)

_REVIEW_SCHEMA = "product_id string, user_id string, rating double"


class ReviewIngest:
    """Stream review files from an input directory into the Parquet table ``<path>/reviews``.

    Malformed lines are written unchanged to text files in ``<path>/quarantine``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._reviews = AppendOnlyTable(spark, path, "reviews", _REVIEW_SCHEMA)
        self._quarantine = AppendOnlyTable(
            spark, path, "quarantine", "line string", "text"
        )

    def start(
        self,
        input_dir: str,
        files_per_batch: int | None = None,
        trigger_interval: str | None = None,
    ) -> list[StreamingQuery]:
        """Start one streaming query per sink, resuming from checkpoints if they exist."""
        lines = (
            create_file_stream_reader(self._spark, files_per_batch)
            .text(input_dir)
            .selectExpr("value AS line")
        )
        return [
            self._reviews.start(review_format().records(lines), trigger_interval),
            self._quarantine.start(review_format().malformed(lines), trigger_interval),
        ]

    def catch_up(self, input_dir: str, files_per_batch: int | None = None) -> None:
        """Ingest all currently available files, then stop the queries."""
        queries = self.start(input_dir, files_per_batch)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def read(self) -> DataFrame:
        """Return the ingested reviews as ``(product_id, user_id, rating)``."""
        return self._reviews.read()

    def read_quarantine(self) -> DataFrame:
        """Return the malformed input lines in a single ``line`` column."""
        return self._quarantine.read()


class ProductRankingStream(AggregatingStreamJob):
    """Incrementally maintain the top ``n`` products as new reviews change users' mean ratings.

    A new review affects the score of every product its user previously rated. Spark's state store
    holds per-user aggregates and emits only those updated by a micro-batch. The ranking is computed
    from candidate users (the ``contenders`` table), whose highest rating exceeds their mean by at
    least a stored threshold (``floor``). The cost of a batch is therefore proportional to its size,
    plus a lookup of historical ratings for any new candidates. A full scan of all users is needed
    only when the lowest score in the ranking drops to the threshold.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        n: int,
        state_partitions: int | None = None,
    ):
        require_at_least(0, n=n)
        super().__init__(spark, path, state_partitions)
        self._n = n

    def prepare(self, df: DataFrame) -> DataFrame:
        """Aggregate ratings by user and product, with per-user totals under a null ``product_id``."""
        product_keys = explode(array("product_id", lit(None)))
        partial_stats = ratings.to_partial_user_stats(ratings.filter_valid_reviews(df))
        return ratings.add_user_tallies(
            partial_stats.withColumn("product_id", product_keys), "product_id"
        )

    def publish(self, batch_df: DataFrame, draft: DraftVersion) -> None:
        with cached(batch_df):
            users = batch_df.filter(isnull("product_id")).drop("product_id")
            pairs = batch_df.filter(isnotnull("product_id"))
            pairs = pairs.select(
                "user_id", "product_id", col("best_rating").alias("rating")
            )
            draft.merge("users", users, _get_latest_user_stats, MAX_PARTS)
            draft.merge(
                "best_ratings",
                pairs.sortWithinPartitions("user_id"),
                _sort_by_user,
                MAX_PARTS,
            )
            if "floor" in draft and self._rank(
                draft, *_update_candidates(draft, users, pairs)
            ):
                return
        all_users = materialize(draft.read("users", _get_latest_user_stats))
        self._rank(draft, -math.inf, all_users, draft.read("best_ratings"))

    def read(self) -> DataFrame:
        """Return the current ranking as ``(rank_no, product_id, max_norm_rating)``."""
        return self.store.read("ranking")

    def _rank(
        self, draft: DraftVersion, threshold: float, users: DataFrame, pairs: DataFrame
    ) -> bool:
        """Compute and write the product ranking from users scoring at or above ``threshold``.

        Return False without writing if a user below the threshold could change the result.
        """
        ranking = materialize(ratings.top_products(pairs, self._n, users))
        n_ranked, min_score = ranking.agg(count("*"), F.min("max_norm_rating")).first()
        cutoff_score = (
            -math.inf
            if n_ranked < self._n
            else math.inf if min_score is None else min_score
        )
        if cutoff_score - ratings.TIE_MARGIN < threshold:
            return False
        user_scores = users.select(ratings.user_max_norm_rating().alias("lead"))
        top_scores = collect_top(
            user_scores, ratings.LEADING_USERS + 2 * self._n, [desc("lead")]
        )
        if len(top_scores) == ratings.LEADING_USERS + 2 * self._n:
            threshold = min(top_scores[-1].lead, cutoff_score - ratings.TIE_MARGIN)
        draft.replace("ranking", ranking)
        draft.replace(
            "floor", create_local_df(users.sparkSession, [(threshold,)], "floor double")
        )
        draft.replace(
            "contenders", users.filter(ratings.user_max_norm_rating() >= threshold)
        )
        draft.replace(
            "contending", semi_join(pairs, draft.read("contenders"), "user_id")
        )
        return True


def _update_candidates(
    draft: DraftVersion, users: DataFrame, pairs: DataFrame
) -> tuple[float, DataFrame, DataFrame]:
    """Return the threshold, the users who meet it after the batch's updates, and their ratings."""
    (threshold,), previous_candidates = draft.read("floor").first(), draft.read(
        "contenders"
    )
    latest_stats = _get_latest_user_stats(previous_candidates.unionByName(users))
    candidates = materialize(
        latest_stats.filter(ratings.user_max_norm_rating() >= threshold)
    )
    new_candidates = materialize(
        candidates.join(previous_candidates, "user_id", "anti")
    )
    backfilled_ratings = semi_join(
        draft.read("best_ratings"), new_candidates, "user_id"
    )
    current_ratings = semi_join(
        draft.read("contending").unionByName(pairs), candidates, "user_id"
    )
    return (
        threshold,
        candidates,
        materialize(
            ratings.best_ratings(current_ratings.unionByName(backfilled_ratings))
        ),
    )


def _get_latest_user_stats(users: DataFrame) -> DataFrame:
    latest = max_by(struct("*"), "n_reviews").alias("latest")
    return users.groupBy("user_id").agg(latest).select("latest.*")


def _sort_by_user(pairs: DataFrame) -> DataFrame:
    """Return the highest rating per user and product, sorted by user within each partition.

    Sorting enables data skipping, so user lookups avoid reading most of each file.
    """
    return ratings.best_ratings(pairs).sortWithinPartitions("user_id")


class DailyRatingsStream(AggregatingStreamJob):
    """Maintain daily rating metrics from a stream with late-arriving and duplicate reviews.

    Reviews are deduplicated by ``review_id`` regardless of the delay between duplicates, and late
    data is never dropped. No watermark is set, so Spark's state store retains every ID.
    """

    def prepare(self, df: DataFrame) -> DataFrame:
        is_late = col("received_at") > col("reviewed_at") + expr("INTERVAL 24 HOURS")
        review_day = col("reviewed_at").cast("date")
        valid_reviews = ratings.filter_valid_reviews(df).select(
            "review_id",
            "rating",
            review_day.alias("review_day"),
            is_late.alias("is_late"),
        )
        return (
            deduplicate_within_batches(valid_reviews, "review_id")
            .dropDuplicates(["review_id"])
            .groupBy("review_day")
            .agg(
                count("*").alias("n_reviews"),
                avg("rating").alias("mean_rating"),
                count_if("is_late").alias("n_late"),
            )
        )

    def publish(self, batch_df: DataFrame, draft: DraftVersion) -> None:
        draft.replace("days", batch_df)

    def read(self) -> DataFrame:
        """Return daily metrics as ``(review_day, n_reviews, mean_rating, n_late)``.

        A review is late if it was received more than 24 hours after ``reviewed_at``.
        """
        return self.store.read("days")
