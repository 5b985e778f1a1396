"""Approximate word statistics using fixed-size sketches to avoid shuffling individual words."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from tallywick.arguments import require_positive
from tallywick.operators.vocabulary import tokenize_with_line_starts
from tallywick.operators.words import tokenize
from tallywick.plans.partitioning import task_group_key

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
_LOG_REGISTERS = 14

# A frequent-items sketch that tracks m words has a count error below 3 / m of all tokens.
_SKETCH_ERROR_FACTOR = 3


def build_vocabulary_sketches(documents: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch per file: ``(file_name, n_lines, n_tokens, sketch)``."""
    # Hash the words first, because the sketch ignores empty strings.
    word_hash = when(isnotnull("word"), xxhash64("word"))
    return (
        tokenize_with_line_starts(documents, ["file_name"])
        .groupBy("file_name")
        .agg(
            count_if("starts_line").alias("n_lines"),
            count("word").alias("n_tokens"),
            hll_sketch_agg(word_hash, _LOG_REGISTERS).alias("sketch"),
        )
    )


def approx_vocabulary_size(sketches: DataFrame) -> DataFrame:
    """Estimate distinct word counts per file, plus an overall row with a null ``file_name``."""
    zero = lit(0).cast("long")
    agg_exprs = [
        coalesce(F.sum("n_lines"), zero).alias("n_lines"),
        coalesce(F.sum("n_tokens"), zero).alias("n_tokens"),
        coalesce(hll_sketch_estimate(hll_union_agg("sketch")), zero).alias(
            "approx_n_words"
        ),
    ]
    per_file = sketches.groupBy("file_name").agg(*agg_exprs)
    return per_file.unionByName(sketches.agg(*agg_exprs), allowMissingColumns=True)


def approx_frequent_words(
    documents: DataFrame, min_share: float, max_error: float
) -> DataFrame:
    """Return ``(word, approx_n, n_tokens)`` for words with at least ``min_share`` of all tokens.

    There are no false negatives. Counts may be overestimated by up to ``max_error * n_tokens``,
    so words within that margin below the threshold may also be returned.
    """
    require_positive(min_share=min_share, max_error=max_error)
    if 2 * max_error >= min_share:
        raise ValueError("max_error must be less than half of min_share")
    max_items_tracked = math.ceil(_SKETCH_ERROR_FACTOR / max_error)
    max_results = math.ceil(1 / (min_share - max_error))

    sketches = (
        tokenize(
            documents.withColumn("_neighbourhood", task_group_key()), ["_neighbourhood"]
        )
        .groupBy("_neighbourhood")
        .agg(
            count("*").alias("n_tokens"),
            expr(f"approx_top_k_accumulate(word, {max_items_tracked})").alias("sketch"),
        )
    )
    # Group by a constant so that an empty corpus, which has no sketch to read, produces no rows.
    merged = sketches.groupBy(lit(0).alias("_corpus")).agg(
        F.sum("n_tokens").alias("n_tokens"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    top_words = inline(expr(f"approx_top_k_estimate(sketch, {max_results})"))
    estimates = merged.select(top_words.alias("word", "approx_n"), "n_tokens")
    return estimates.filter(col("approx_n") / col("n_tokens") >= min_share)
