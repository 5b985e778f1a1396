"""Surrogate keys for text lines, which have no natural key and are often duplicated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    first,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sha2,
    substring,
)

from tallywick.plans.partitioning import get_salt_bucket_count, get_shuffle_partitions

# Duplicates of a line are numbered in runs of this size, which can be distributed across tasks.
COPIES_PER_RUN = 10_000


def with_content_ids(
    lines: DataFrame, name: str, keep: Sequence[str] = ("line",)
) -> DataFrame:
    """Assign each ``line`` the deterministic ID ``<line hash>-<occurrence number>``.

    IDs depend only on line content, not on source files or row order. This requires one shuffle,
    with duplicates pre-aggregated to a count. Only the ``keep`` columns are retained, and they
    must be functionally dependent on the line.
    """
    line_counts = lines.groupBy(_digest("line").alias("digest")).agg(
        count("*").alias("n_copies"), *(first(column).alias(column) for column in keep)
    )
    first_runs = line_counts.withColumn("start", lit(1).cast("long"))
    run_end = least(col("start") + (COPIES_PER_RUN - 1), "n_copies")
    return (
        first_runs.unionByName(_get_remaining_run_starts(line_counts))
        .withColumn("copy_no", explode(sequence("start", run_end)))
        .select(concat_ws("-", "digest", "copy_no").alias(name), *keep)
    )


def with_position_ids(lines: DataFrame, name: str) -> DataFrame:
    """Assign each ``line`` an ID based on its scan position, without a shuffle.

    Apply this directly to a file scan: a retried task reads its split in the same order and so
    generates the same IDs. The IDs change if the files are split differently.
    """
    return lines.select(monotonically_increasing_id().alias(name), "line")


def _get_remaining_run_starts(line_counts: DataFrame) -> DataFrame:
    """Return the ``start`` of each run after a line's first, repartitioned to avoid skew."""
    stride = lit(get_salt_bucket_count(line_counts) * COPIES_PER_RUN).cast("long")
    bucket_starts = sequence(
        lit(COPIES_PER_RUN + 1), least("n_copies", stride + 1), lit(COPIES_PER_RUN)
    )
    return (
        line_counts.filter(col("n_copies") > COPIES_PER_RUN)
        .withColumn("start", explode(bucket_starts))
        .repartition(get_shuffle_partitions(line_counts), "digest", "start")
        .withColumn("start", explode(sequence("start", "n_copies", stride)))
    )


def _digest(line: str) -> Column:
    """Return the first 128 bits of the column's SHA-256 hash as a hex string."""
    return substring(sha2(line, 256), 1, 32)
