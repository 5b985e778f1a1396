"""Row counts as DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count


def count_rows(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows``, the number of documents, points or reviews."""
    return df.agg(count("*").alias("n_rows"))
