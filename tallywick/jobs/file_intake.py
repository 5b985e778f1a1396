"""Audit input files and load them into tables."""

from collections.abc import Iterator

from pyspark.sql import SparkSession

from tallywick.jobs.report import Report
from tallywick.plans.side_tables import SideTable
from tallywick.sources import loading, readers
from tallywick.sources.audit import audit_text_files
from tallywick.sources.line_formats import (
    labeled_point_format,
    point_format,
    review_format,
)

LOADERS = {
    "documents": loading.load_documents,
    "reviews": loading.load_reviews,
    "labeled-points": loading.load_labeled_points,
    "points": loading.load_points,
}

_POINT_FORMATS = {"labeled-points": labeled_point_format, "points": point_format}
AUDITED_KINDS = ["reviews", *_POINT_FORMATS]


def load_files(
    spark: SparkSession, kind: str, path: str, table: str, **options
) -> Report:
    """Load files of one ``kind`` into a new Parquet table, passing ``options`` to the loader."""
    loaded_df = LOADERS[kind](spark, path, table, **options)
    return Report(loaded_df, lambda: [f"Loaded {loaded_df.count()} rows into {table}"])


def audit_input(
    spark: SparkSession, kind: str, path: str, dimension: int | None = None
) -> Report:
    """Report line counts and the first malformed line number for each file at ``path``."""
    if kind == "reviews":
        line_format = review_format()
    else:
        if dimension is None:
            lines = readers.read_lines(spark, path)
            dimension = readers.infer_dimension(lines, _POINT_FORMATS[kind](None))
        line_format = _POINT_FORMATS[kind](dimension)
    audit = SideTable(audit_text_files(spark, path, line_format))

    def format_report_lines() -> Iterator[str]:
        for row in audit.sorted_rows("file_name"):
            suffix = (
                f", the first in line {row.first_bad_line_id}"
                if row.n_malformed
                else ""
            )
            yield (
                f"{row.file_name}: {row.n_lines} lines, {row.n_distinct} distinct,"
                f" {row.n_empty} empty, {row.n_malformed} malformed{suffix}"
            )

    return Report(audit.frame, format_report_lines)
