"""Helpers for partitioning DataFrames."""

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, spark_partition_id

from tallywick.plans.workspace import cached

_TASKS_PER_GROUP = 256
_SALT_BUCKETS_PER_PARTITION = 8


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_salt_bucket_count(df: DataFrame) -> int:
    """Return the number of salt buckets needed to spread a hot key over all shuffle partitions."""
    return _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(df)


def ensure_min_partitions(df: DataFrame, min_partitions: int | None) -> DataFrame:
    """Repartition ``df`` only if it is below ``min_partitions``, so large inputs avoid a shuffle."""
    if min_partitions is None or df.rdd.getNumPartitions() >= min_partitions:
        return df
    return df.repartition(min_partitions)


def estimate_partition_count(df: DataFrame) -> int:
    """Choose a partition count for a shuffle of ``df`` that adaptive execution cannot resize."""
    desired_partitions = max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )
    return min(desired_partitions, get_shuffle_partitions(df))


@contextmanager
def laid_out(rows: DataFrame, n_partitions: int, *keys: str) -> Iterator[DataFrame]:
    """Cache rows partitioned and sorted by ``keys``, so joins on those keys do not reshuffle them."""
    with cached(
        rows.repartition(n_partitions, *keys).sortWithinPartitions(*keys)
    ) as partitioned:
        # The planner only knows a cache's partitioning once it has been materialized.
        partitioned.count()
        yield partitioned


def task_group_key() -> Column:
    """Return a grouping key shared by a few hundred tasks.

    Use it for tree aggregation, so that no single task merges every partial result of a large job.
    """
    return floor(spark_partition_id() / _TASKS_PER_GROUP)


def deduplicate_within_batches(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key`` within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` does no partial aggregation before its shuffle, so without this
    step all duplicates of a hot key would go to the same task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), value_set=batch[key]))

    return rows.mapInArrow(deduplicate_batches, rows.schema)
