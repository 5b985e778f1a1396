"""A persistent word-count table, updated incrementally from batches of files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallywick.operators.words import add_counts, count_words
from tallywick.sources.ledger import MERGED_FILES, NewFiles
from tallywick.sources.versions import MAX_PARTS, VersionedStore


class WordCountStore:
    """A word-count store with idempotent merges: each file is counted once, even if redelivered.

    The counts and the list of merged files are committed together, so an interrupted merge can be
    retried. A merge writes only its own words' counts, as one of at most ``max_parts`` parts.
    """

    def __init__(self, spark: SparkSession, path: str, max_parts: int = MAX_PARTS):
        self.store = VersionedStore(spark, path)
        self._max_parts = max_parts

    def merge_lines(self, lines: DataFrame) -> int:
        """Merge ``(file_name, line)`` rows from new files and return the number of new files."""
        latest_version = self.store.latest()
        new_files = NewFiles(lines, latest_version)
        if new_files.count or latest_version is None:
            counts_by_file = count_words(
                new_files.lines.withColumnRenamed("line", "text"), ["file_path"]
            )
            counts = add_counts(
                counts_by_file.select("word", "n", lit(1).alias("n_files"))
            )
            with self.store.new_version() as pending_version:
                pending_version.merge("counts", counts, add_counts, self._max_parts)
                new_files.record(pending_version)
        return new_files.count

    def read(self) -> DataFrame:
        """Return the stored counts as ``(word, n, n_files)``."""
        return self.store.read("counts", add_counts)

    def merged_files(self) -> DataFrame:
        """Return ``(file_name, n_lines)`` for every merged file."""
        return self.store.read(MERGED_FILES).select("file_name", "n_lines")
