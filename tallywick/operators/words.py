"""Count words.

Each document has a single-line ``text``. Words are split on single spaces and matched exactly;
see :func:`tallywick.functions.text.split_fields` for how empty words are handled. All counts are
partially aggregated within each task before the shuffle, so frequent words do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode_outer,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from tallywick.arguments import require_at_least
from tallywick.functions.draws import DEFAULT_SEED, hash_bucket
from tallywick.functions.text import split_lines, split_words
from tallywick.plans.joins import join_skewed
from tallywick.plans.ranking import get_top_per_group


def split_into_lines(texts: DataFrame) -> DataFrame:
    """Split each multi-line ``text`` into one document per line, keeping the other columns."""
    with_lines = texts.withColumn("text", split_lines(col("text")))
    return with_lines.withColumn("text", explode_outer("text")).filter(
        isnotnull("text")
    )


def tokenize(documents: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``(*keys, word_no, word)`` for every word, numbered from 1 within its document."""
    tokens = documents.select(
        *keys, posexplode(split_words("text")).alias("word_no", "word")
    )
    return tokens.withColumn("word_no", col("word_no") + 1)


def count_document_terms(documents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return per-document term frequencies as ``(*keys, word, n)``, without a shuffle.

    Each document's words are sorted and run-length encoded, producing one row per run.
    """
    words, ends = col("_words"), col("_ends")
    run_ends = transform(
        words,
        lambda word, i: when(~word.eqNullSafe(get(words, i + 1)), i + 1).otherwise(0),
    )
    runs = transform(
        ends,
        lambda end, i: struct(
            words[end - 1].alias("word"),
            (end - coalesce(get(ends, i - 1), lit(0))).cast("long").alias("n"),
        ),
    )
    return (
        documents.withColumn("_words", sort_array(split_words("text")))
        .withColumn("_ends", array_remove(run_ends, 0))
        .select(*keys, inline(runs))
    )


def count_words(documents: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return word counts as ``(*group_cols, word, n)``, overall or per group of documents."""
    return (
        tokenize(documents, group_cols)
        .groupBy(*group_cols, "word")
        .agg(count("*").alias("n"))
    )


def count_words_and_lines(documents: DataFrame) -> DataFrame:
    """Return each word's total count and document frequency as ``(word, n, n_lines)``."""
    # Append each document's distinct words to its word list, so one explode gives both counts.
    exploded = documents.select(split_words("text").alias("words")).select(
        array_size("words").alias("n_words"),
        posexplode(concat("words", array_distinct("words"))).alias("place", "word"),
    )
    is_occurrence = col("place") < col("n_words")
    return exploded.groupBy("word").agg(
        count_if(is_occurrence).alias("n"), count_if(~is_occurrence).alias("n_lines")
    )


def add_counts(counts: DataFrame) -> DataFrame:
    """Merge partial counts by grouping on ``word`` and summing all other columns."""
    sums = (F.sum(name).alias(name) for name in counts.columns if name != "word")
    return counts.groupBy("word").agg(*sums)


def count_words_bucketed(
    documents: DataFrame, keys: Sequence[str], n_buckets: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``(word, n, bucket_counts)``, aggregating per hash bucket and then globally.

    All occurrences of a word in a document go to the same bucket. ``keys`` identify the document.
    """
    require_at_least(1, n_buckets=n_buckets)
    bucket = hash_bucket(n_buckets, seed, *keys, "word").alias("bucket")
    partial_counts = (
        tokenize(documents, keys).groupBy(bucket, "word").agg(count("*").alias("n"))
    )
    sums = [expr(f"sum(if(bucket = {i}, n, 0))") for i in range(n_buckets)]
    return partial_counts.groupBy("word").agg(
        F.sum("n").alias("n"), array(*sums).alias("bucket_counts")
    )


def count_words_salted(
    documents: DataFrame, keys: Sequence[str], n_buckets: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``(word, n)`` using salted aggregation. Equivalent to :func:`count_words`."""
    return count_words_bucketed(documents, keys, n_buckets, seed).select("word", "n")


def count_words_partitioned(documents: DataFrame) -> DataFrame:
    """Return ``(word, n)`` as :func:`count_words` does, pre-aggregating per input partition."""
    with_partition_id = documents.withColumn("_partition", spark_partition_id())
    return add_counts(count_words(with_partition_id, ["_partition"]).drop("_partition"))


def count_words_by_file(documents: DataFrame) -> DataFrame:
    """Return per-file and total word counts as ``(file_name, word, n_in_file, n)``."""
    counts_by_file = count_words(documents, ["file_name"]).withColumnRenamed(
        "n", "n_in_file"
    )
    totals = counts_by_file.groupBy("word").agg(
        F.sum("n_in_file").alias("n"), count("*").alias("n_files")
    )
    return join_skewed(counts_by_file, totals, "word", "n_files", ["file_name"]).drop(
        "n_files"
    )


def get_top_words(documents: DataFrame, group_col: str, n: int) -> DataFrame:
    """Return the ``n`` most frequent words per group, with their share of the group's tokens.

    Ties are broken by word in ascending order, and null is treated as its own group.
    """
    counts = count_words(documents, [group_col])
    totals = counts.groupBy(col(group_col).alias("_group")).agg(
        F.sum("n").alias("_total")
    )
    top_n = get_top_per_group(counts, n, [group_col], [desc("n"), "word"])
    share = (col("n") / col("_total")).alias("token_share")
    with_totals = top_n.join(totals, col(group_col).eqNullSafe(col("_group")))
    return with_totals.select(group_col, "rank_no", "word", "n", share)
