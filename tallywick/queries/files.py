"""Data quality checks for raw input lines."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallywick.sources.audit import audit_files
from tallywick.sources.line_formats import (
    labeled_point_format,
    point_format,
    review_format,
)
from tallywick.sources.tables import DIMENSIONS, read_table


def input_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, empty and malformed lines in each review and point file."""
    formats = {
        "review_lines": review_format(),
        "labeled_lines": labeled_point_format(DIMENSIONS["labeled_lines"]),
        "point_lines": point_format(DIMENSIONS["point_lines"]),
    }
    audit_dfs = (
        audit_files(read_table(spark, data_dir, table), line_format).select(
            lit(table).alias("table_name"), "*"
        )
        for table, line_format in formats.items()
    )
    return reduce(DataFrame.unionByName, audit_dfs)
