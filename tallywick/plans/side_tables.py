"""Size-aware handling of summary tables that are usually small, such as one row per cluster."""

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallywick.plans.joins import join_skewed
from tallywick.plans.workspace import materialize

MAX_SHIPPED_ROWS = 10_000
MAX_SHIPPED_BYTES = 32 << 20


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow so Spark can read it without starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


class SideTable:
    """A summary table that is computed once and size-checked before being broadcast.

    A table within ``max_rows`` and ``MAX_SHIPPED_BYTES`` is held in driver memory and broadcast.
    A larger one stays distributed: joins shuffle, and tasks process it in ``block_rows`` batches.
    """

    def __init__(self, summary_df: DataFrame, max_rows: int | None = None):
        self.block_rows = max_rows or MAX_SHIPPED_ROWS
        self.is_small = True
        self._head, n_bytes = [], 0
        # Unlike take(), this executes the original plan, so a checkpoint can reuse its shuffles.
        for row in summary_df.toLocalIterator():
            self._head.append(row)
            n_bytes += len(pickle.dumps(tuple(row)))
            if len(self._head) > self.block_rows or n_bytes > MAX_SHIPPED_BYTES:
                self.block_rows = max(len(self._head) - 1, 1)
                self.is_small = False
                break
        self._summary = summary_df if self.is_small else materialize(summary_df)

    @cached_property
    def frame(self) -> DataFrame:
        """Return the summary as a DataFrame without recomputing it."""
        if self.is_small:
            return create_local_df(
                self._summary.sparkSession, self._head, self._summary.schema
            )
        return self._summary

    @cached_property
    def n_rows(self) -> int:
        return len(self._head) if self.is_small else self._summary.count()

    @property
    def first(self) -> Row | None:
        """Return an arbitrary row, or ``None`` if the table is empty."""
        return self._head[0] if self._head else None

    def join_to(self, rows: DataFrame, key: str, count_col: str) -> DataFrame:
        """Inner join on ``key``. ``count_col`` holds the per-key row count of ``rows``."""
        if self.is_small:
            return rows.join(broadcast(self.frame), key)
        return join_skewed(rows, self.frame, key, count_col)

    def sorted_rows(self, sort_col: str) -> Iterable[Row]:
        """Return rows in ascending ``sort_col`` order, fetching large tables incrementally."""
        if self.is_small:
            return sorted(self._head, key=lambda row: row[sort_col])
        return self._summary.orderBy(sort_col).toLocalIterator()

    def blocks(self) -> Iterator[list[Row]]:
        """Yield each row once, in batches of at most ``block_rows``."""
        if self.is_small:
            rows = iter(self._head)
        else:
            n_blocks = math.ceil(self.n_rows / self.block_rows)
            rows = self._summary.repartition(n_blocks).toLocalIterator()
        while block := list(islice(rows, self.block_rows)):
            yield block
