"""Data quality checks for input files before a run."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from tallywick.sources.line_formats import LineFormat


def audit_files(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Count total, distinct, empty and malformed ``(file_name, line_id, line)`` rows per file.

    ``first_bad_line_id`` identifies the first line that would fail a strict read.
    """
    distinct_lines = lines.groupBy("file_name", "line").agg(
        count("*").alias("n_copies"), F.min("line_id").alias("line_id")
    )
    return _aggregate_by_file(distinct_lines, line_format)


def audit_text_files(
    spark: SparkSession, path: str, line_format: LineFormat
) -> DataFrame:
    """Compute the :func:`audit_files` metrics in one scan of text files, keyed by full path.

    Line numbers are 1-based. Large files are read in multiple splits, so lines are also counted
    per split. A line's number is its position in its split plus the line counts of earlier splits.
    """
    position = monotonically_increasing_id().alias("place")
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        struct(col("_metadata.file_block_start").alias("split"), position).alias(
            "line_id"
        ),
        col("value").alias("line"),
    )
    grouped_counts = lines.groupingSets(
        [["file_name", "line"], ["file_name", "split"]], "file_name", "line", "split"
    ).agg(count("*").alias("n_copies"), F.min("line_id").alias("line_id"))
    splits = collect_list(when(isnull("line"), struct("line_id.*", "n_copies")))
    first_bad_id = col("first_bad_line_id")

    def add_split_lines(acc: Column, split: Column) -> Column:
        return acc + (
            when(split["split"] < first_bad_id["split"], split["n_copies"])
            .when(
                split["split"] == first_bad_id["split"],
                first_bad_id["place"] - split["place"] + 1,
            )
            .when(split["split"] > first_bad_id["split"], 0)
        )

    line_number = aggregate("splits", lit(0).cast("bigint"), add_split_lines)
    audits = _aggregate_by_file(grouped_counts, line_format, splits.alias("splits"))
    return audits.withColumn("first_bad_line_id", line_number).drop("splits")


def _aggregate_by_file(
    distinct_lines: DataFrame, line_format: LineFormat, *extra_aggs: Column
) -> DataFrame:
    """Aggregate line counts per file. Rows with a null ``line`` only affect ``extra_aggs``."""
    n_copies = when(isnotnull("line"), col("n_copies"))
    is_malformed = isnotnull("line") & ~col("well_formed")
    return (
        line_format.parse(distinct_lines)
        .groupBy("file_name")
        .agg(
            F.sum(n_copies).alias("n_lines"),
            count("line").alias("n_distinct"),
            F.sum(when(col("line") == "", n_copies).otherwise(0)).alias("n_empty"),
            F.sum(when(is_malformed, n_copies).otherwise(0)).alias("n_malformed"),
            F.min(when(is_malformed, col("line_id"))).alias("first_bad_line_id"),
            *extra_aggs,
        )
    )
