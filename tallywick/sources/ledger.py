"""Track the files a store has ingested to make ingestion idempotent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from tallywick.plans.side_tables import SideTable
from tallywick.sources.versions import DraftVersion, Version

MERGED_FILES = "merged_files"

_FILE_KEY_COLUMNS = ["file_name", "n_lines", "checksum"]


class NewFiles:
    """A batch's ``(file_name, line)`` rows, filtered to files not yet ingested in ``version``.

    Files are deduplicated by name and content: a known name with different lines is a new file,
    while a copy in another directory is not. An optional ``file_path`` column distinguishes
    files with the same name within a batch.
    """

    def __init__(self, lines: DataFrame, version: Version | None):
        if "file_path" not in lines.columns:
            lines = lines.withColumn("file_path", col("file_name"))
        checksum = F.sum(xxhash64("line").cast("decimal(28, 0)")).alias("checksum")
        by_file = lines.groupBy("file_path", "file_name")
        batch_files = SideTable(by_file.agg(count("*").alias("n_lines"), checksum))
        new_files = batch_files.frame.groupBy(*_FILE_KEY_COLUMNS).agg(
            F.min("file_path").alias("file_path")
        )
        if version is not None and MERGED_FILES in version:
            new_files = new_files.join(
                version.read(MERGED_FILES), _FILE_KEY_COLUMNS, "left_anti"
            )
        self._files = SideTable(new_files)
        self.count = self._files.n_rows
        if self.count < batch_files.n_rows:
            lines = self._files.join_to(lines.drop("file_name"), "file_path", "n_lines")
        self.lines = lines.select("file_path", "line")

    def record(self, draft: DraftVersion) -> None:
        """Mark the files as ingested in ``draft``, so they commit atomically with their data."""
        draft.merge(MERGED_FILES, self._files.frame, lambda files: files.distinct())
