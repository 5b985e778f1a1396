"""Intermediate tables in shared storage, which survive executor loss and have known sizes."""

from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tallywick.plans.workspace import new_scratch_path, temporarily

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_FILE_BYTES = 8 << 20

# Delete shuffle files as soon as a write finishes instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ZSTD_LEVEL = 3


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``frame`` to a new table that is retained so lazy results can read it later."""
    return _write_and_read(
        frame, new_scratch_path(frame.sparkSession, purpose), _ZSTD_LEVEL
    )


class ScratchDirectory:
    """A temporary directory for one computation's intermediate tables, deleted on context exit."""

    def __init__(self, spark: SparkSession, zstd_level: int = _ZSTD_LEVEL):
        self._spark, self._zstd_level = spark, zstd_level
        self._folder = new_scratch_path(spark, "scratch")
        self._numbers = count()

    def store(self, frame: DataFrame) -> DataFrame:
        """Materialize ``frame`` and truncate its lineage."""
        return _write_and_read(
            frame, f"{self._folder}/{next(self._numbers)}", self._zstd_level
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is within the row and file size limits.

    Larger tables use a shuffle join, where adaptive query execution handles skewed keys.
    """
    file_bytes = int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    is_small = (
        file_bytes <= MAX_BROADCAST_FILE_BYTES and table.count() <= MAX_BROADCAST_ROWS
    )
    return broadcast(table) if is_small else table


def _write_and_read(frame: DataFrame, path: str, zstd_level: int) -> DataFrame:
    with temporarily(frame.sparkSession, _SHUFFLE_CLEANUP_CONF):
        writer = frame.write.option("parquet.compression.codec.zstd.level", zstd_level)
        writer.parquet(path, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
