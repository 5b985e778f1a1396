"""Vocabulary statistics for a corpus.

Lengths are in UTF-16 code units. The average length is computed over distinct words, not their
occurrences, and is rounded down; it is null if there are no words.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    posexplode_outer,
)

from tallywick.functions.numeric import safe_int_divide
from tallywick.functions.text import utf16_length, split_words
from tallywick.operators.words import count_words_and_lines
from tallywick.plans.ranking import with_rank
from tallywick.plans.workspace import materialize


def count_distinct_words(counts: DataFrame) -> DataFrame:
    """Return one row with ``n_words``, given a table with one row per ``word``."""
    return compute_average_word_length(counts).select("n_words")


def compute_average_word_length(counts: DataFrame) -> DataFrame:
    """Return ``(n_words, total_length, avg_word_length)``, given one row per ``word``."""
    return counts.agg(*_length_statistics())


def compute_word_length_distribution(counts: DataFrame) -> DataFrame:
    """Aggregate ``(word, n)`` counts into ``(word_length, n_words, n_tokens)``."""
    return counts.groupBy(utf16_length("word").alias("word_length")).agg(
        count("*").alias("n_words"), F.sum("n").alias("n_tokens")
    )


def compute_vocabulary_statistics(
    documents: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute vocabulary statistics in a single scan.

    Returns ``(*group_cols, n_lines, n_tokens, n_words, total_length, avg_word_length)``.
    """
    return (
        _count_tokens_and_lines(documents, group_cols)
        .groupBy(*group_cols)
        .agg(_sum_or_zero("n_lines"), _sum_or_zero("n_tokens"), *_length_statistics())
    )


def compute_vocabulary_coverage(documents: DataFrame) -> DataFrame:
    """Rank all words by frequency, then by word: ``(word, n, n_lines, rank_no, coverage)``.

    ``coverage`` is the cumulative fraction of all tokens up to and including this rank.
    """
    ranked = with_rank(
        count_words_and_lines(documents), [desc("n"), "word"], {"covered": "n"}
    )
    coverage = col("covered") / ranked.agg(F.sum("n")).scalar()
    return ranked.select("word", "n", "n_lines", "rank_no", coverage.alias("coverage"))


def compute_vocabulary_growth(documents: DataFrame) -> DataFrame:
    """Compute vocabulary growth over files in ``file_name`` order, with one row per file.

    ``n_new_words`` counts words not seen in any earlier file. ``vocabulary_size`` and
    ``avg_word_length`` are cumulative, including the current file.
    """
    counts_by_file = materialize(_count_tokens_and_lines(documents, ["file_name"]))
    first_occurrences = (
        counts_by_file.filter(isnotnull("word"))
        .groupBy("word")
        .agg(F.min("file_name").alias("file_name"))
        .select(
            "file_name",
            lit(1).alias("n_new_words"),
            utf16_length("word").alias("length"),
        )
    )
    file_stats = (
        counts_by_file.drop("word")
        .unionByName(first_occurrences, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(*map(_sum_or_zero, ["n_lines", "n_tokens", "n_new_words", "length"]))
    )
    running_totals = {"vocabulary_size": "n_new_words", "total_length": "length"}
    avg_length = safe_int_divide(col("total_length"), col("vocabulary_size"))
    return with_rank(file_stats, ["file_name"], running_totals).select(
        "file_name",
        "n_lines",
        "n_tokens",
        "n_new_words",
        "vocabulary_size",
        avg_length.alias("avg_word_length"),
    )


def tokenize_with_line_starts(
    documents: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return ``(*group_cols, word, starts_line)`` for counting words and documents in one pass.

    A document with no words produces one row with a null ``word``.
    """
    tokens = documents.select(
        *group_cols, posexplode_outer(split_words("text")).alias("_place", "word")
    )
    starts_line = coalesce("_place", lit(0)) == 0
    return tokens.select(*group_cols, "word", starts_line.alias("starts_line"))


def _count_tokens_and_lines(
    documents: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count each word's occurrences and the documents that start with it."""
    return (
        tokenize_with_line_starts(documents, group_cols)
        .groupBy(*group_cols, "word")
        .agg(count("word").alias("n_tokens"), count_if("starts_line").alias("n_lines"))
    )


def _sum_or_zero(name: str) -> Column:
    return coalesce(F.sum(name), lit(0)).alias(name)


def _length_statistics() -> list[Column]:
    n_words = count("word")
    total_length = coalesce(F.sum(utf16_length("word")), lit(0))
    return [
        n_words.alias("n_words"),
        total_length.alias("total_length"),
        safe_int_divide(total_length, n_words).alias("avg_word_length"),
    ]
