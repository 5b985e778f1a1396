"""Load text files into Parquet tables, quarantining malformed lines.

Each function writes a new ``table`` directory and returns its rows. Malformed lines are written
unchanged to text files in a new ``quarantine`` directory. Without a quarantine, the load is strict
and fails on a malformed line. Existing directories are never overwritten. The input is read and
parsed once for both outputs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallywick.plans.workspace import cached
from tallywick.sources import readers
from tallywick.sources.line_formats import (
    LineFormat,
    labeled_point_format,
    point_format,
    review_format,
)
from tallywick.sources.line_ids import with_content_ids
from tallywick.sources.writers import write_table


def load_documents(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Load one document per line. Every line is considered valid."""
    return write_table(readers.read_documents(spark, path), table)


def load_reviews(
    spark: SparkSession, path: str, table: str, quarantine: str | None = None
) -> DataFrame:
    """Load ``product,user,rating[,...]`` lines."""
    return _load(readers.read_lines(spark, path), review_format(), table, quarantine)


def load_labeled_points(
    spark: SparkSession,
    path: str,
    table: str,
    quarantine: str | None = None,
    *,
    dimension: int | None = None,
) -> DataFrame:
    """Load ``x1,...,xd,label`` lines. ``dimension`` defaults to the most common in the input."""
    lines = readers.read_lines(spark, path)
    if dimension is None:
        dimension = readers.infer_dimension(lines, labeled_point_format(None))
    return _load(lines, labeled_point_format(dimension), table, quarantine, "point_id")


def load_points(
    spark: SparkSession,
    path: str,
    table: str,
    quarantine: str | None = None,
    *,
    dimension: int | None = None,
    drop_last: bool = False,
) -> DataFrame:
    """Load space-separated points. ``dimension`` defaults to the most common in the input."""
    lines = readers.read_lines(spark, path)
    if dimension is None:
        dimension = readers.infer_dimension(lines, point_format(None, drop_last))
    return _load(
        lines, point_format(dimension, drop_last), table, quarantine, "point_id"
    )


def _load(
    lines: DataFrame,
    line_format: LineFormat,
    table: str,
    quarantine: str | None,
    id_column: str | None = None,
) -> DataFrame:
    def write_valid_rows(parsed: DataFrame) -> DataFrame:
        typed_columns = parsed.drop("line", "fault", "well_formed").columns
        valid_df = line_format.well_formed(parsed, strict=quarantine is None)
        valid_df = (
            with_content_ids(valid_df, id_column, typed_columns)
            if id_column
            else valid_df.select(typed_columns)
        )
        return write_table(valid_df, table)

    parsed = line_format.parse(lines.select("line"))
    if quarantine is None:
        return write_valid_rows(parsed)
    with cached(parsed):
        parsed.filter(~col("well_formed")).select("line").write.text(quarantine)
        return write_valid_rows(parsed)
