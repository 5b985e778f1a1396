"""Prevent expensive expressions from being evaluated more than once per row."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, using a one-row generator to block predicate pushdown.

    When the optimizer pushes a filter below a projection, it duplicates every expression the
    filter references. It cannot do that with a generator's output.
    """
    columns_struct = struct(*(expr.alias(name) for name, expr in columns.items()))
    passthrough_cols = (name for name in df.columns if name not in columns)
    return df.select(*passthrough_cols, inline(array(columns_struct)))
