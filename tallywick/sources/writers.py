"""Sinks for tables and text reports. Each writes a new directory and fails if it already exists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, format_string

# Format of each product's line in a ranking report.
RANKING_TEMPLATE = "Product %s maxNormRating %s"
_RANKING_DECIMALS = 7


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_report(
    df: DataFrame, path: str, template: str, columns: Sequence[Column | str]
) -> None:
    """Write one text line per row, formatting ``columns`` with a printf-style ``template``.

    If ``df`` is sorted, reading the output files in name order preserves the sort order.
    """
    df.select(format_string(template, *columns)).write.text(path)


def ranking_fields() -> list[Column]:
    """Return the ``RANKING_TEMPLATE`` arguments: ``product_id`` and rounded ``max_norm_rating``."""
    return [col("product_id"), F.round("max_norm_rating", _RANKING_DECIMALS)]


def format_ranking_line() -> Column:
    return format_string(RANKING_TEMPLATE, *ranking_fields())


def write_ranking(ranking: DataFrame, path: str) -> None:
    """Write a line such as ``Product p1 maxNormRating 2.6666667`` for each row, in row order."""
    write_report(ranking, path, RANKING_TEMPLATE, ranking_fields())


def write_labeled_points(clustering: DataFrame, path: str) -> None:
    """Write ``x1,...,xd,label`` lines whose coordinates round-trip exactly."""
    coordinates = col("features").cast("array<string>")
    clustering.select(concat_ws(",", coordinates, "cluster_no")).write.text(path)


def write_points(points: DataFrame, path: str) -> None:
    """Write ``x1 x2 ... xd`` lines whose coordinates round-trip exactly."""
    points.select(concat_ws(" ", col("features").cast("array<string>"))).write.text(
        path
    )
