"""Load source tables with the schemas that the operators expect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tallywick.functions.vectors import is_valid_vector
from tallywick.operators.assignment import filter_valid_points
from tallywick.operators.ratings import filter_valid_reviews
from tallywick.operators.words import split_into_lines
from tallywick.plans.partitioning import ensure_min_partitions
from tallywick.sources.tables import DIMENSIONS, read_table


def load_valid_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of ``product_reviews``."""
    return filter_valid_reviews(read_table(spark, data_dir, "product_reviews"))


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``text_lines`` as ``(line_id, file_name, text)``."""
    return read_table(spark, data_dir, "text_lines").withColumnRenamed("line", "text")


def load_corpus_lines(spark: SparkSession, data_dir: str, group_col: str) -> DataFrame:
    """Load the multi-line ``documents`` as one ``(group_col, text)`` row per line."""
    documents_df = read_table(spark, data_dir, "documents").select(group_col, "text")
    return split_into_lines(
        ensure_min_partitions(documents_df, spark.sparkContext.defaultParallelism)
    )


def load_valid_points(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load the points in ``table`` whose feature vectors are complete and finite."""
    return filter_valid_points(read_table(spark, data_dir, table), DIMENSIONS[table])


def load_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of ``labeled_points`` that have a non-null cluster label."""
    return load_valid_points(spark, data_dir, "labeled_points").filter(
        isnotnull("cluster_no")
    )


def load_labeled_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid, labeled rows of ``embeddings`` as ``(point_id, features, cluster_no)``."""
    points_df = read_table(spark, data_dir, "embeddings").select(
        col("vec_id").alias("point_id"),
        col("embedding").cast("array<double>").alias("features"),
        col("label").alias("cluster_no"),
    )
    return filter_valid_points(points_df, DIMENSIONS["embeddings"]).filter(
        isnotnull("cluster_no")
    )


def center_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``center_sets`` rows with valid vectors of the ``feature_points`` dimension."""
    is_valid = is_valid_vector("center", DIMENSIONS["feature_points"])
    return read_table(spark, data_dir, "center_sets").filter(is_valid)


def centers(spark: SparkSession, data_dir: str, set_name: str) -> DataFrame:
    """Load the named set from ``center_sets`` as ``(cluster_no, center)``."""
    return (
        center_sets(spark, data_dir)
        .filter(col("set_name") == set_name)
        .drop("set_name")
    )
