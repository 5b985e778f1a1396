"""Word statistics for ``text_lines`` (one document per line) and the multi-line ``documents``."""

from pyspark.sql import DataFrame, SparkSession

from tallywick.operators import counting, vocabulary, word_sketches, words
from tallywick.plans.workspace import new_scratch_path
from tallywick.queries.inputs import load_corpus_lines, load_documents
from tallywick.sources.writers import write_table


def count_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents, including blank ones."""
    return counting.count_rows(load_documents(spark, data_dir))


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per token, with its position in the document."""
    return words.tokenize(load_documents(spark, data_dir), ["line_id"])


def document_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word per document."""
    return words.count_document_terms(load_documents(spark, data_dir), ["line_id"])


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word across all documents."""
    return words.count_words(load_documents(spark, data_dir))


def word_count_bucketed(
    spark: SparkSession, data_dir: str, n_buckets: int = 8
) -> DataFrame:
    """Return word counts along with the partial counts from each random bucket."""
    return words.count_words_bucketed(
        load_documents(spark, data_dir), ["line_id"], n_buckets
    )


def word_count_salted(
    spark: SparkSession, data_dir: str, n_buckets: int = 8
) -> DataFrame:
    """Count words, pre-aggregating within random salt buckets."""
    return words.count_words_salted(
        load_documents(spark, data_dir), ["line_id"], n_buckets
    )


def word_count_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words, pre-aggregating within input partitions."""
    return words.count_words_partitioned(load_documents(spark, data_dir))


def word_count_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's count per file and its total across all files."""
    return words.count_words_by_file(load_documents(spark, data_dir))


def distinct_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact vocabulary size."""
    return vocabulary.count_distinct_words(word_count(spark, data_dir))


def average_word_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, total length and average length of the distinct words."""
    return vocabulary.compute_average_word_length(word_count(spark, data_dir))


def word_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct words and tokens by word length."""
    return vocabulary.compute_word_length_distribution(word_count(spark, data_dir))


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words by frequency, with the cumulative share of tokens at each rank."""
    return vocabulary.compute_vocabulary_coverage(load_documents(spark, data_dir))


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative vocabulary size and average word length after each file."""
    return vocabulary.compute_vocabulary_growth(load_documents(spark, data_dir))


def vocabulary_statistics_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line, word and word length statistics per source in the multi-line corpus."""
    return vocabulary.compute_vocabulary_statistics(
        load_corpus_lines(spark, data_dir, "source"), ["source"]
    )


def top_words_by_language(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the ``n`` most frequent words per language in the multi-line corpus."""
    return words.get_top_words(load_corpus_lines(spark, data_dir, "lang"), "lang", n)


def approx_vocabulary_size(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a vocabulary sketch per file and estimate vocabulary sizes from the sketches."""
    sketches = word_sketches.build_vocabulary_sketches(load_documents(spark, data_dir))
    stored_sketches = write_table(
        sketches, output or new_scratch_path(spark, "vocabulary-sketches")
    )
    return word_sketches.approx_vocabulary_size(stored_sketches)


def approx_frequent_words(
    spark: SparkSession,
    data_dir: str,
    min_share: float = 0.001,
    max_error: float = 0.0002,
) -> DataFrame:
    """Return approximate counts of the words that make up at least ``min_share`` of all tokens."""
    return word_sketches.approx_frequent_words(
        load_documents(spark, data_dir), min_share, max_error
    )
