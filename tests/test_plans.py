"""Tests for the query plan utilities: skew handling, side tables, ranking and checkpointing."""

from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    spark_partition_id,
)

from tallywick.plans import joins, partitioning, ranking, side_tables, workspace
from tallywick.plans.side_tables import SideTable
from tallywick.queries import centers, clusters, ratings, words
from tests.comparing import assert_same_rows, get_final_plan
from tests.measuring import measured

N_ROWS = 12_000


@pytest.fixture
def skewed(spark, monkeypatch, settings):
    """Return a DataFrame where half the rows have key 0; disable auto-broadcast and coalescing."""
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    return spark.range(0, N_ROWS, 1, 48).withColumn(
        "key", expr("if(id % 2 = 0, 0, id div 8)")
    )


def max_partition_size(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_skew_join_spreads_hot_key_across_partitions(skewed):
    key_counts = skewed.groupBy("key").agg(count("*").alias("n")).filter("key <> 5")
    baseline = skewed.join(key_counts, "key").select("id", "key", "n")
    joined = joins.join_skewed(skewed, key_counts, "key", "n")
    assert_same_rows(joined, baseline)
    assert max_partition_size(baseline) > N_ROWS / 2
    assert max_partition_size(joined) < N_ROWS / 4


def test_salting_spreads_only_hot_keys_and_preserves_matches(skewed):
    salted = joins.with_salt(skewed, "key", "salt", spread_by="id")
    lookup = salted.groupBy("key").agg(F.max("salt").alias("salt"))
    assert salted.filter("key <> 0 AND salt <> 0").isEmpty()
    assert max_partition_size(salted.repartition("key", "salt")) < N_ROWS / 4
    assert_same_rows(
        joins.join_salted(salted, lookup, "key", "salt").select("id", "key"), skewed
    )


def test_salted_join_preserves_existing_partitioning(skewed, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "10MB")
    salted = workspace.materialize(
        joins.with_salt(skewed, "key", "salt", spread_by="id")
    )
    lookup = workspace.materialize(
        salted.groupBy("key").agg(F.max("salt").alias("salt"))
    )
    with partitioning.laid_out(salted, 5, "key", "salt") as partitioned:
        with_partition_id = partitioned.withColumn("before", spark_partition_id())
        joined = joins.join_salted(with_partition_id, lookup, "key", "salt")
        partition_pairs = joined.select("before", spark_partition_id()).collect()
        assert set(partition_pairs) == {(i, i) for i in range(5)}


@pytest.mark.parametrize("max_rows", [100, 5000])
def test_side_table_joins_and_yields_all_rows_at_any_size(skewed, max_rows):
    key_counts = skewed.groupBy("key").agg(count("*").alias("n"))
    table = SideTable(key_counts, max_rows)
    blocks = list(table.blocks())
    assert table.is_small == (max_rows == 5000)
    assert table.n_rows == 1500
    assert max(map(len, blocks)) <= max_rows
    assert_same_rows([row for block in blocks for row in block], key_counts)
    joined = table.join_to(skewed, "key", "n")
    assert_same_rows(joined.select("key", "id", "n"), skewed.join(key_counts, "key"))


def test_deduplicates_within_batches_before_shuffle(skewed):
    deduplicated = partitioning.deduplicate_within_batches(skewed, "key")
    assert deduplicated.filter("key = 0").count() == skewed.rdd.getNumPartitions()
    assert_same_rows(
        deduplicated.select("key").distinct(), skewed.select("key").distinct()
    )


def test_ranks_and_running_totals_span_partitions(skewed):
    ranked = ranking.with_rank(skewed, ["key", desc("id")], {"total": "id"})
    ids = [
        row.id for row in sorted(skewed.collect(), key=lambda row: (row.key, -row.id))
    ]
    expected = zip(ids, range(1, N_ROWS + 1), accumulate(ids))
    assert_same_rows(ranked.select("id", "rank_no", "total"), expected)
    assert "SinglePartition" not in get_final_plan(ranked)


@pytest.mark.parametrize("n", [3, 1500])
def test_top_per_group(skewed, n):
    top = ranking.get_top_per_group(skewed, n, ["key"], ["id"])
    hot_ids = sorted(row.id for row in skewed.filter("key = 0").collect())
    assert_same_rows(
        top.filter("key = 0").select("rank_no", "id"), enumerate(hot_ids[:n], 1)
    )


def test_top_per_group_applies_partial_limit_before_shuffle(skewed):
    plan = get_final_plan(ranking.get_top_per_group(skewed, 3, ["key"], ["id"]))
    assert "Partial" in plan[plan.index("Exchange") :]


def test_top_per_group_merges_in_two_stages(skewed, monkeypatch):
    monkeypatch.setattr(ranking, "PARTITIONS_PER_MERGE", 8)
    with measured(skewed.sparkSession) as metrics:
        top = ranking.get_top_per_group(
            skewed.filter("key = 0"), 3, ["key"], ["id"]
        ).collect()
    assert sorted((row.rank_no, row.id) for row in top) == [(1, 0), (2, 1), (3, 2)]
    # Partial merges that land in the same task share a limit, so the final task may get fewer rows.
    assert 0 < metrics.rows_shuffled - 3 * 48 <= 3 * 48 // 8


def test_workspace_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    checkpointed = workspace.materialize(spark.range(5))
    assert (
        checkpoint_dir
        in checkpointed._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    assert workspace.new_scratch_path(spark, "output").startswith(checkpoint_dir)


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_stub_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert workspace.get_checkpoint_dir(make_stub_session("local[2]")).startswith(
        "file:"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(make_stub_session("yarn"))


@pytest.mark.parametrize(
    "query",
    [
        words.tokenize_documents,
        words.document_term_counts,
        clusters.stratified_sample,
        clusters.cluster_distance_sums,
        clusters.approx_silhouette_points,
        clusters.exact_silhouette_points,
        clusters.relabel_suggestions,
        centers.assign_nearest_center,
    ],
)
def test_plan_has_no_shuffle_and_at_most_one_arrow_operator(spark, data_dirs, query):
    plan = get_final_plan(query(spark, data_dirs["generated"]))
    assert "ShuffleQueryStage" not in plan
    assert plan.count("ArrowEvalPython") + plan.count("MapInArrow") <= 1


@pytest.mark.parametrize(
    ("query", "n_scans"),
    [
        (ratings.max_normalized_rating, 2),
        (ratings.monthly_top_products, 2),
        (words.word_count_by_file, 1),
        (words.top_words_by_language, 1),
        (words.vocabulary_statistics_by_source, 1),
    ],
)
def test_plan_has_no_redundant_scans(spark, data_dirs, as_if_large, query, n_scans):
    assert (
        get_final_plan(query(spark, data_dirs["generated"])).count("FileScan")
        == n_scans
    )


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, data_dirs, settings):
    settings("spark.sql.maxMetadataStringLength", 1000)
    plan = get_final_plan(ratings.max_normalized_rating(spark, data_dirs["generated"]))
    assert "ReadSchema: struct<product_id:string,user_id:string,rating:double>" in plan
    assert "IsNotNull(user_id)" in plan


def test_side_table_over_byte_limit_is_split_and_computed_once(spark, monkeypatch):
    monkeypatch.setattr(side_tables, "MAX_SHIPPED_BYTES", 10_000)
    summary = spark.range(N_ROWS).groupBy(col("id") % 10).agg(collect_list("id"))
    with measured(spark) as metrics:
        table = SideTable(summary)
    assert not table.is_small and metrics.rows_read == N_ROWS
    assert [len(block) for block in table.blocks()] == [2] * 5
