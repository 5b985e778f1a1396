"""Key and order documents, and join results back to the input rows, preserving their columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, struct, xxhash64

from tallywick.llm.scratch import broadcast_if_small

# Composite key that identifies a document and orders it in the corpus. Both columns are non-null.
KEY = ["doc_order", "text_hash"]
KEY_SCHEMA = "doc_order bigint, text_hash bigint"

_NULL_ID_ORDER = (1 << 63) - 1


def with_document_key(docs_df: DataFrame) -> DataFrame:
    """Return the ``KEY`` columns, ``doc_id``, ``text``, and the input row as the struct ``row``.

    Nesting the caller's columns prevents name collisions with an operator's internal columns.
    """
    return docs_df.select(
        coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_ORDER)).alias("doc_order"),
        xxhash64("text").alias("text_hash"),
        col("doc_id").cast("bigint").alias("doc_id"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
        struct("*").alias("row"),
    )


def doc_id_from_order(doc_order: Column | str) -> Column:
    """Convert a ``doc_order`` back to its nullable ``doc_id``."""
    return nullif(doc_order, lit(_NULL_ID_ORDER))


def join_results(
    docs_df: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Key the documents and join materialized results that have at most one row per ``KEY``."""
    return with_document_key(docs_df).join(broadcast_if_small(results_df), KEY, how)


def restore_columns(
    keyed_df: DataFrame, result_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Undo :func:`with_document_key`, then overwrite or append ``result_columns`` by name."""
    remaining = dict(result_columns or {})
    columns = [
        (
            remaining.pop(name.lower()).alias(name.lower())
            if name.lower() in remaining
            else col("row")[name].alias(name)
        )
        for name in keyed_df.schema["row"].dataType.names
    ]
    return keyed_df.select(
        *columns, *(value.alias(name) for name, value in remaining.items())
    )
