"""Compute the document count, distinct word count and average word length of text files."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tallywick.arguments import require_at_least
from tallywick.jobs.report import Report, format_value
from tallywick.operators.vocabulary import compute_vocabulary_statistics
from tallywick.plans.side_tables import SideTable
from tallywick.sources.line_ids import with_position_ids
from tallywick.sources.readers import read_documents


def count_words_in_files(spark: SparkSession, min_partitions: int, path: str) -> Report:
    """Report word statistics for the files at ``path``, treating each line as a document."""
    require_at_least(1, min_partitions=min_partitions)
    documents = read_documents(
        spark, path, ids=with_position_ids, min_partitions=min_partitions
    )
    statistics = SideTable(
        compute_vocabulary_statistics(documents).select(
            col("n_lines").alias("n_documents"),
            "n_words",
            "total_length",
            "avg_word_length",
        )
    )
    stats_row = statistics.first
    lines = [
        f"Number of documents = {stats_row.n_documents}",
        f"Number of distinct words in the documents = {stats_row.n_words}",
        f"Average word length = {format_value(stats_row.avg_word_length)}",
    ]
    return Report(statistics.frame, lambda: lines)
