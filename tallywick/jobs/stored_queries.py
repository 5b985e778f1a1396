"""Run predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallywick.jobs.report import Report
from tallywick.queries import centers, clusters, files, kmeans, ratings, words
from tallywick.sources.writers import write_table

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (files, ratings, words, clusters, centers, kmeans)
    for name, query in vars(module).items()
    if inspect.isfunction(query) and query.__module__ == module.__name__
}


def describe_queries() -> str:
    """Format each query's name and docstring as help text."""
    return "\n".join(
        f"  {name}\n      {inspect.getdoc(query)}" for name, query in QUERIES.items()
    )


def run_query(spark: SparkSession, name: str, data_dir: str, table: str) -> Report:
    """Run a query on the tables in ``data_dir`` and write its result to a new Parquet ``table``."""
    result_df = write_table(QUERIES[name](spark, data_dir), table)
    return Report(result_df, lambda: [f"Wrote {result_df.count()} rows to {table}"])
