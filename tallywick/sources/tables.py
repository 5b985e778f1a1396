"""Schemas and a reader for the Parquet tables used by the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

_LINES_SCHEMA = "line_id bigint, file_name string, line string"

SCHEMAS = {
    "product_reviews": (
        "review_id bigint, product_id string, user_id string, rating double,"
        " reviewed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "review_lines": _LINES_SCHEMA,
    "text_lines": _LINES_SCHEMA,
    "labeled_lines": _LINES_SCHEMA,
    "point_lines": _LINES_SCHEMA,
    "labeled_points": "point_id bigint, features array<double>, cluster_no int",
    "feature_points": (
        "point_id bigint, source_id string, observed_at timestamp_ntz, features array<double>"
    ),
    "wide_points": "point_id bigint, features array<double>",
    "center_sets": "set_name string, cluster_no int, center array<double>",
    "documents": "doc_id bigint, text string, lang string, source string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Number of coordinates per point in each table.
DIMENSIONS = {
    "labeled_lines": 2,
    "point_lines": 5,
    "labeled_points": 6,
    "feature_points": 8,
    "wide_points": 28,
    "embeddings": 64,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
