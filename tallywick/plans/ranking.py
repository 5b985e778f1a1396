"""Distributed ranking that avoids moving an entire table or group into a single task.

Every function adds a 1-based ``rank_no`` column. The sort order should break all ties.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallywick.arguments import require_at_least
from tallywick.plans.workspace import materialize

SortOrder = Sequence[Column | str]

MAX_ROWS_IN_ONE_TASK = 10_000
# Number of input partitions per intermediate merge of a group's top rows.
PARTITIONS_PER_MERGE = 512

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def get_top_rows(df: DataFrame, n: int, order_by: SortOrder) -> DataFrame:
    """Return the top ``n`` rows. Each task emits only its local top ``n``."""
    require_at_least(0, n=n)
    if n > MAX_ROWS_IN_ONE_TASK:
        ranked_df = with_rank(df, order_by).filter(col("rank_no") <= n)
        return ranked_df.withColumn("rank_no", col("rank_no").cast("int"))
    top_df = df.orderBy(*order_by).limit(n).coalesce(1).sortWithinPartitions(*order_by)
    return top_df.withColumn("rank_no", _row_number_in_partition().cast("int"))


def collect_top(df: DataFrame, n: int, order_by: SortOrder) -> list[Row]:
    """Collect the top ``n`` rows in rank order. ``take`` would collect ``n`` rows per task."""
    return sorted(get_top_rows(df, n, order_by).collect(), key=lambda row: row.rank_no)


def get_top_per_group(
    df: DataFrame, n: int, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the top ``n`` rows of each group.

    Up to ``windowGroupLimitThreshold``, Spark limits each group to ``n`` rows per task before the
    shuffle. For larger ``n``, the limit is first applied explicitly per input partition. The
    remaining rows are merged in two stages so no task reads from every partition of a large table.
    """
    require_at_least(0, n=n)

    def limit_per_group(input_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return input_df.withColumn("rank_no", row_number).filter(col("rank_no") <= n)

    candidates_df = df.withColumn("_piece", spark_partition_id())
    if n >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        candidates_df = limit_per_group(candidates_df, [*group_cols, "_piece"])
    bucketed_df = candidates_df.withColumn(
        "_piece", expr(f"_piece div {PARTITIONS_PER_MERGE}")
    )
    return limit_per_group(
        limit_per_group(bucketed_df, [*group_cols, "_piece"]).drop("_piece"), group_cols
    )


def with_rank(
    df: DataFrame, order_by: SortOrder, running_totals: Mapping[str, str] | None = None
) -> DataFrame:
    """Add a global rank by range partitioning and offsetting by preceding partitions' row counts.

    ``running_totals`` maps output column names to the integer columns to sum cumulatively. If no
    running totals are requested, the output is in rank order across and within partitions.
    """
    running_totals = running_totals or {}
    position_cols = {
        "_range": spark_partition_id(),
        "_place": _row_number_in_partition(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(position_cols))
    sum_exprs = [
        F.sum(input_col).alias(name) for name, input_col in running_totals.items()
    ]
    partition_totals = (
        sorted_df.groupBy("_range")
        .agg(count("*").alias("rank_no"), *sum_exprs)
        .collect()
    )

    window = Window.partitionBy("_range").orderBy("_place")
    local_totals = {
        name: F.sum(input_col).over(window)
        for name, input_col in running_totals.items()
    }
    local_totals["rank_no"] = col("_place")
    return sorted_df.withColumns(
        {
            name: _range_offset(partition_totals, name) + value
            for name, value in local_totals.items()
        }
    ).drop("_range", "_place")


def _row_number_in_partition() -> Column:
    return monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) + 1


def _range_offset(partition_totals: list[Row], name: str) -> Column:
    """Return the sum of ``name`` over all range partitions preceding the row's partition."""
    totals = {row["_range"]: row[name] for row in partition_totals}
    offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    return expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]")
