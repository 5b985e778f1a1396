"""Tests that streaming results match batch results after each input batch, across failures and restarts."""

import os
import time
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tallywick.operators import ratings as rating_operators
from tallywick.plans.side_tables import create_local_df
from tallywick.queries import centers, clusters, inputs, ratings, words_sql
from tallywick.sources.tables import SCHEMAS, read_table
from tallywick.streaming import points, reviews, words
from tallywick.streaming.base import create_file_stream_reader
from tests import awkward_tables, brute_force
from tests.brute_force import extract_column
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.failures import stopping_after_publishing, stopping_before_publishing
from tests.measuring import measured
from tests.text_files import write_text_file


class BatchFeeder:
    """Feeds a table to a streaming job in three batches through a dedicated data directory."""

    def __init__(self, spark, source_dir, work_dir):
        self.spark, self.source_dir = spark, source_dir
        self.data_dir = str(work_dir)
        self.job_dir = str(work_dir / "job")
        self._folder = work_dir

    def run(self, job, table_name, transform=lambda df: df):
        """Yield after each batch is processed. The second and third are retried after an injected failure."""
        input_dir = self._folder / f"{table_name}.parquet"
        input_dir.mkdir()
        source_table = pq.read_table(f"{self.source_dir}/{table_name}.parquet")
        stream_df = transform(
            self.spark.readStream.schema(SCHEMAS[table_name]).parquet(str(input_dir))
        )
        fault_injectors = [None, stopping_after_publishing, stopping_before_publishing]
        for batch_index, row_indices in enumerate(
            np.array_split(np.arange(len(source_table)), 3)
        ):
            pq.write_table(
                source_table.take(row_indices), input_dir / f"{batch_index}.parquet"
            )
            if fault_injectors[batch_index]:
                with fault_injectors[batch_index](), pytest.raises(
                    StreamingQueryException, match="stopped"
                ):
                    job.catch_up(stream_df)
            job.catch_up(stream_df)
            yield


@pytest.fixture(params=["generated", "awkward"])
def feed(request, spark, data_dirs, tmp_path):
    return BatchFeeder(spark, data_dirs[request.param], tmp_path)


def test_product_ranking(spark, feed, monkeypatch):
    monkeypatch.setattr(reviews, "MAX_PARTS", 2)
    job = reviews.ProductRankingStream(spark, feed.job_dir, n=10)
    for _ in feed.run(job, "product_reviews"):
        assert_same_rows(job.read(), ratings.top_products(spark, feed.data_dir))


def test_ranking_scans_all_users_only_when_top_user_scores_drop(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(rating_operators, "LEADING_USERS", 3)
    schema = "product_id string, user_id string, rating double"
    input_dir = str(tmp_path / "inbox")
    job = reviews.ProductRankingStream(
        spark, str(tmp_path / "job"), n=2, state_partitions=2
    )

    def ingest_and_count_shuffled_rows(rows):
        create_local_df(spark, rows, schema).write.parquet(input_dir, mode="append")
        with measured(spark) as metrics:
            job.catch_up(
                create_file_stream_reader(spark).schema(schema).parquet(input_dir)
            )
        assert_same_rows(
            job.read(), rating_operators.top_products(spark.read.parquet(input_dir), 2)
        )
        return metrics.rows_shuffled

    # User n's max normalized rating is n / 2. The guest's is 1.5 until a very low rating shifts their mean.
    history = [
        (f"p{n}-{k}", f"u{n}", float(n * k)) for n in range(5_000) for k in (0, 1)
    ]
    ingest_and_count_shuffled_rows(
        [*history, ("liked", "guest", 4.0), ("p7-1", "guest", 1.0)]
    )
    assert (
        ingest_and_count_shuffled_rows(
            [("p1-1", "u8", 3.0), ("new", "guest", -9_000.0)]
        )
        < 300
    )
    score_lowering_reviews = [
        ("new", f"u{n}", float(n)) for n in range(4_990, 5_000) for _ in range(9)
    ]
    assert (
        ingest_and_count_shuffled_rows(
            score_lowering_reviews + [("liked", "guest", 4.0)] * 90
        )
        > 5_000
    )


def test_daily_ratings_deduplicate_reviews(spark, feed):
    job = reviews.DailyRatingsStream(spark, feed.job_dir)
    for _ in feed.run(job, "product_reviews"):
        reviews_by_day = {}
        for review in set(inputs.load_valid_reviews(spark, feed.data_dir).collect()):
            event_time = review.reviewed_at
            is_late = (
                bool(event_time)
                and (review.received_at - event_time).total_seconds() > 86_400
            )
            reviews_by_day.setdefault(event_time and event_time.date(), []).append(
                (review.rating, is_late)
            )
        expected = [
            (
                day,
                len(day_reviews),
                np.mean(day_reviews, axis=0)[0],
                sum(is_late for _, is_late in day_reviews),
            )
            for day, day_reviews in reviews_by_day.items()
        ]
        assert_same_rows(job.read(), expected)
    assert any(Path(feed.job_dir).glob("checkpoint/state/**/*.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_word_count(spark, feed, monkeypatch):
    monkeypatch.setattr(words, "MAX_PARTS", 2)
    job = words.WordCountStream(spark, feed.job_dir)
    for _ in feed.run(
        job, "text_lines", lambda df: df.withColumnRenamed("line", "text")
    ):
        assert_matches_sql(job.read(), feed.data_dir, words_sql.WORD_AND_LINE_COUNT)


def test_cluster_profiles(spark, feed):
    job = points.ClusterProfilesStream(spark, feed.job_dir, dimension=6)
    for _ in feed.run(job, "labeled_points"):
        profiles_df = clusters.cluster_profiles(spark, feed.data_dir)
        assert_same_rows(job.read(), profiles_df.drop("spread", "radius"))


def test_stratified_sample(spark, feed):
    job = points.StratifiedSampleStream(spark, feed.job_dir, dimension=6, t=6)
    for _ in feed.run(job, "labeled_points"):
        sample_df = clusters.stratified_sample(spark, feed.data_dir, t=6)
        expected_df = sample_df.join(
            clusters.cluster_sizes(spark, feed.data_dir), "cluster_no"
        )
        assert_same_rows(job.read(), expected_df.select(job.read().columns))


def test_daily_cluster_load(spark, feed):
    centers_df = inputs.centers(spark, feed.source_dir, "current")
    job = points.DailyClusterLoadStream(spark, feed.job_dir, centers_df)
    assignments_df = centers.assign_nearest_center(spark, feed.source_dir).dropna()
    for _ in feed.run(job, "feature_points"):
        ingested_df = read_table(spark, feed.data_dir, "feature_points")
        point_days_df = ingested_df.select(
            "point_id", col("observed_at").cast("date").alias("day")
        )
        expected_df = point_days_df.join(assignments_df, "point_id")
        agg_exprs = count("*"), avg("sq_distance"), F.max("sq_distance")
        assert_same_rows(job.read_assignments(), expected_df)
        assert_same_rows(
            job.read(), expected_df.groupBy("day", "cluster_no").agg(*agg_exprs)
        )


def test_daily_cluster_load_with_processing_time_trigger(spark, data_dirs, tmp_path):
    data_dir = data_dirs["awkward"]
    input_dir = str(tmp_path / "inbox")
    read_table(spark, data_dir, "feature_points").write.parquet(input_dir)
    centers_df = inputs.centers(spark, data_dir, "current")
    job = points.DailyClusterLoadStream(spark, str(tmp_path / "job"), centers_df)
    stream_df = spark.readStream.schema(SCHEMAS["feature_points"]).parquet(input_dir)
    for query in job.start(stream_df, "0.1 seconds"):
        query.processAllAvailable()
        query.stop()
    n_points = extract_column(job.read().collect(), "n_points").sum()
    assert n_points == len(brute_force.read_valid_rows(data_dir, "feature_points"))


def test_kmeans_updates_centers_to_running_mean_of_assigned_points(spark, feed):
    initial_centers_df = inputs.centers(spark, feed.source_dir, "current")
    cluster_ids, centroids = map(list, zip(*sorted(initial_centers_df.collect())))
    cluster_points = [[] for _ in cluster_ids]
    seen_ids = set()
    job = points.KMeansStream(spark, feed.job_dir, initial_centers_df)
    for _ in feed.run(job, "feature_points"):
        ingested_rows = brute_force.read_valid_rows(feed.data_dir, "feature_points")
        batch = extract_column(
            [row for row in ingested_rows if row["point_id"] not in seen_ids],
            "features",
        )
        seen_ids.update(extract_column(ingested_rows, "point_id"))
        for point, label in zip(batch, brute_force.nearest(batch, centroids)[0]):
            cluster_points[label].append(point)
        centroids = [
            np.mean(members or [prev], axis=0).tolist()
            for members, prev in zip(cluster_points, centroids)
        ]
        assert_same_rows(
            job.read(), zip(cluster_ids, centroids, map(len, cluster_points))
        )


def test_running_stream_picks_up_new_files(spark, tmp_path):
    write_text_file(tmp_path / "inbox/1", ["a b"])
    job = words.WordCountStream(spark, str(tmp_path / "job"))
    query = job.start(
        spark.readStream.text(str(tmp_path / "inbox")).toDF("text"), "0.1 seconds"
    )
    try:
        query.processAllAvailable()
        write_text_file(tmp_path / "2", ["a a"])
        (tmp_path / "2").rename(tmp_path / "inbox/2")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.read(), [("a", 3, 2), ("b", 1, 1)])


def test_ingest_processes_each_line_exactly_once_on_batch_replay(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    lines = awkward_tables.REVIEW_LINES
    ingest = reviews.ReviewIngest(spark, str(tmp_path / "job"))
    write_text_file(input_dir / "1.csv", lines)
    ingest.catch_up(str(input_dir))
    commits = [
        path for path in tmp_path.glob("job/checkpoint/*/commits/*") if path.is_file()
    ]
    assert commits
    for commit in commits:
        commit.unlink()
    write_text_file(input_dir / "2.csv", lines)
    write_text_file(input_dir / "3.csv", lines)
    ingest.catch_up(str(input_dir), files_per_batch=1)

    valid_rows = [line.split(",")[:3] for line in lines[:13]]
    assert_same_rows(
        ingest.read(), [(*ids, float(rating)) for *ids, rating in valid_rows] * 3
    )
    assert_same_rows(ingest.read_quarantine(), [(line,) for line in lines[13:]] * 3)


def test_ingest_processes_backfill_exactly_once_regardless_of_file_age(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    ingest = reviews.ReviewIngest(spark, str(tmp_path / "job"))
    write_text_file(input_dir / "today.csv", ["p1,u1,5"])
    ingest.catch_up(str(input_dir))
    for name, mtime in [("month.csv", time.time() - 30 * 86_400), ("ancient.csv", 0)]:
        os.utime(write_text_file(input_dir / name, [f"{name},u1,1"]), (mtime, mtime))
    for _ in range(2):
        ingest.catch_up(str(input_dir))
        products = sorted(row.product_id for row in ingest.read().collect())
        assert products == ["ancient.csv", "month.csv", "p1"]
