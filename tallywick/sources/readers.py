"""Read headerless text files into typed DataFrames.

``path`` is a file, a directory or a glob. With ``strict``, a malformed line fails the job;
otherwise it is skipped, and an optional ``counter`` records the error type. ``min_partitions``
repartitions an input that has too few splits.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, desc

from tallywick.plans.partitioning import ensure_min_partitions
from tallywick.sources.line_counts import LineCounter
from tallywick.sources.line_formats import (
    LineFormat,
    labeled_point_format,
    point_format,
    review_format,
)
from tallywick.sources.line_ids import with_content_ids

LineIdAssigner = Callable[[DataFrame, str], DataFrame]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line as ``(file_name, file_path, line)``, including blank lines."""
    metadata_columns = "_metadata.file_name", "_metadata.file_path"
    return spark.read.text(path).select(*metadata_columns, col("value").alias("line"))


def read_documents(
    spark: SparkSession,
    path: str,
    *,
    ids: LineIdAssigner = with_content_ids,
    min_partitions: int | None = None,
) -> DataFrame:
    """Read one document per line as ``(doc_id, text)``."""
    documents = ids(read_lines(spark, path), "doc_id").withColumnRenamed("line", "text")
    return ensure_min_partitions(documents, min_partitions)


def read_reviews(
    spark: SparkSession,
    path: str,
    *,
    strict: bool = True,
    counter: LineCounter | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """``(product_id, user_id, rating)`` from ``product,user,rating[,...]`` lines."""
    lines = ensure_min_partitions(
        read_lines(spark, path).select("line"), min_partitions
    )
    return review_format().records(lines, strict, counter)


def read_labeled_points(
    spark: SparkSession,
    path: str,
    dimension: int | None = None,
    *,
    n_labels: int | None = None,
    strict: bool = True,
    counter: LineCounter | None = None,
    ids: LineIdAssigner = with_content_ids,
    min_partitions: int | None = None,
) -> DataFrame:
    """Read ``x1,...,xd,label`` lines as ``(point_id, features, cluster_no)``.

    If ``n_labels`` is given, a line with a label outside ``[0, n_labels)`` is malformed. If
    ``dimension`` is omitted, an extra scan infers the most common one.
    """
    lines = read_lines(spark, path)
    if dimension is None:
        dimension = infer_dimension(lines, labeled_point_format(None))
    lines_with_ids = ensure_min_partitions(ids(lines, "point_id"), min_partitions)
    return labeled_point_format(dimension, n_labels).records(
        lines_with_ids, strict, counter
    )


def read_points(
    spark: SparkSession,
    path: str,
    dimension: int | None = None,
    *,
    drop_last: bool = False,
    strict: bool = True,
    counter: LineCounter | None = None,
    ids: LineIdAssigner = with_content_ids,
    min_partitions: int | None = None,
) -> DataFrame:
    """Read space-separated coordinates as ``(point_id, features)``.

    With ``drop_last``, each line has an extra trailing field, such as a tag, that is ignored. If
    ``dimension`` is omitted, an extra scan infers the most common one.
    """
    lines = read_lines(spark, path)
    if dimension is None:
        dimension = infer_dimension(lines, point_format(None, drop_last))
    lines_with_ids = ensure_min_partitions(ids(lines, "point_id"), min_partitions)
    return point_format(dimension, drop_last).records(lines_with_ids, strict, counter)


def infer_dimension(lines: DataFrame, line_format: LineFormat) -> int:
    """The number of coordinates that most lines have: the lesser on a tie, 1 without any point."""
    size_counts = (
        line_format.records(lines).groupBy(array_size("features").alias("size")).count()
    )
    most_common = size_counts.orderBy(desc("count"), "size").first()
    return most_common["size"] if most_common else 1
