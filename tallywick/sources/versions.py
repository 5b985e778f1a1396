"""Versioned Parquet tables with atomic multi-table commits.

Each version is written to a new directory and is committed once its numbered manifest exists.
Nothing is overwritten or deleted, so an interrupted job leaves the previous version readable and
can safely be retried. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallywick.sources.folders import Folder

# Reduces the rows for each key to a single row with the same columns.
CombineFn = Callable[[DataFrame], DataFrame]

# When a table reaches this many parts, its small parts are compacted into one.
MAX_PARTS = 16

_MANIFEST_PATH_TEMPLATE = "_manifests/{:010d}.json"
_VERSION_FOLDER_PATTERN = re.compile(r"v(\d+)-[0-9a-f]{32}")


class Version:
    """A snapshot of the tables as of one commit."""

    def __init__(
        self, spark: SparkSession, root: Folder, number: int, tables: dict[str, dict]
    ):
        self.number = number
        self.tables = tables
        self._spark = spark
        self._root = root

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def parts(self, table: str) -> dict[str, int]:
        """Map a table's Parquet directories, relative to the store, to their sizes in bytes."""
        return self.tables[table]["parts"] if table in self else {}

    def read(self, table: str, combine: CombineFn | None = None) -> DataFrame:
        """Read a table, merging rows with the optional ``combine`` if it has multiple parts."""
        df = self._read_parts(table, self.parts(table))
        return combine(df) if combine and len(self.parts(table)) > 1 else df

    def _read_parts(self, table: str, parts: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(self.tables[table]["schema"])
        return self._spark.read.schema(schema).parquet(*map(self._root.path_of, parts))


class DraftVersion(Version):
    """An uncommitted version, initialized with the tables of the latest version."""

    def __init__(
        self, spark: SparkSession, root: Folder, number: int, tables: dict[str, dict]
    ):
        super().__init__(spark, root, number, dict(tables))
        self.folder = f"v{number:010d}-{uuid.uuid4().hex}"

    def replace(self, table: str, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self._write(table, df, kept_parts={})

    def merge(
        self, table: str, df: DataFrame, combine: CombineFn, max_parts: int = MAX_PARTS
    ) -> None:
        """Upsert ``df``, which must have one row per key.

        This is merge-on-read: only the new rows are written, and :meth:`read` combines them with
        existing parts. At ``max_parts`` parts, the write also compacts the smallest part, then each
        next smallest that is at most twice the total size selected so far. A large part is thus
        rewritten only after a comparable amount has been added, limiting write amplification.
        """
        kept_parts = dict(self.parts(table))
        parts_to_compact = {}
        if len(kept_parts) >= max_parts:
            for part in sorted(kept_parts, key=kept_parts.get):
                if len(kept_parts) >= max_parts or kept_parts[part] <= 2 * sum(
                    parts_to_compact.values()
                ):
                    parts_to_compact[part] = kept_parts.pop(part)
            df = combine(self._read_parts(table, parts_to_compact).unionByName(df))
        self._write(table, df, kept_parts)

    def _write(self, table: str, df: DataFrame, kept_parts: dict[str, int]) -> None:
        part = f"{self.folder}/{table}"
        df.write.parquet(self._root.path_of(part))
        parts = kept_parts | {part: self._root.size_of(part)}
        self.tables[table] = {"schema": df.schema.jsonValue(), "parts": parts}


class VersionedStore:
    """A directory of versions, numbered consecutively from 0."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = Folder(spark, path)

    def versions(self) -> Iterator[Version]:
        """Iterate over the committed versions, newest first."""
        return map(self._load, reversed(range(self._n_versions())))

    def latest(self) -> Version | None:
        return next(self.versions(), None)

    def read(self, table: str, combine: CombineFn | None = None) -> DataFrame:
        """Read a table from the latest version."""
        latest = self.latest()
        if latest is None or table not in latest:
            raise FileNotFoundError(
                f"no table {table!r} has been written to {self._root.path}"
            )
        return latest.read(table, combine)

    @contextmanager
    def new_version(self, number: int | None = None) -> Iterator[DraftVersion]:
        """Yield a draft of the next version and commit it if the block exits without an error.

        If given, ``number`` must match the next version number.
        """
        latest = self.latest()
        next_number = latest.number + 1 if latest else 0
        if number not in (None, next_number):
            raise ValueError(
                f"the next version of {self._root.path} is {next_number}, not {number}"
            )
        draft = DraftVersion(
            self._spark, self._root, next_number, latest.tables if latest else {}
        )
        yield draft
        self._root.write_lines(
            _MANIFEST_PATH_TEMPLATE.format(next_number), [json.dumps(draft.tables)]
        )

    def is_finished(self, number: int) -> bool:
        return self._root.exists(_MANIFEST_PATH_TEMPLATE.format(number))

    def superseded_folders(self) -> list[str]:
        """List older directories the latest version doesn't reference, for retention cleanup."""
        latest = self.latest()
        if latest is None:
            return []
        referenced = {
            part.split("/")[0]
            for table in latest.tables
            for part in latest.parts(table)
        }
        return [
            self._root.path_of(folder)
            for folder, number in self._attempts()
            if number < latest.number and folder not in referenced
        ]

    def _n_versions(self) -> int:
        """Find the first missing manifest by exponential search, avoiding a directory listing."""
        upper_bound = 1
        while self.is_finished(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2,
            key=lambda n: not self.is_finished(n),
        )

    def _load(self, number: int) -> Version:
        tables = json.loads(
            self._root.read_text(_MANIFEST_PATH_TEMPLATE.format(number))
        )
        return Version(self._spark, self._root, number, tables)

    def _attempts(self) -> list[tuple[str, int]]:
        matches = filter(
            None, map(_VERSION_FOLDER_PATTERN.fullmatch, self._root.names())
        )
        return [(match[0], int(match[1])) for match in matches]
