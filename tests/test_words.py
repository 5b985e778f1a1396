"""Tests for word statistics on synthetic documents."""

import io
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import expr

from tallywick.operators import vocabulary, word_sketches, words
from tallywick.plans.side_tables import create_local_df
from tests.brute_force import split_words
from tests.comparing import assert_same_rows

TEXTS = ["to be or not to be", " a  b  ", "", "  ", "a😀"]


def create_documents_df(spark, texts):
    return create_local_df(spark, enumerate(texts), "doc_id long, text string")


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for n in range(max_length + 1)
        for chars in product(alphabet, repeat=n)
    ]


def test_statistics_count_empty_words_and_utf16_code_units(spark):
    statistics = vocabulary.compute_vocabulary_statistics(
        create_documents_df(spark, TEXTS)
    )
    assert_same_rows(statistics, [(5, 12, 8, 14, 1)])


def test_average_word_length_is_null_without_words(spark):
    statistics = vocabulary.compute_vocabulary_statistics(
        create_documents_df(spark, [" ", "  "])
    )
    assert_same_rows(statistics, [(2, 0, 0, 0, None)])


def test_tokens_and_term_counts_match_reference_for_all_short_lines(spark):
    texts = generate_all_strings("ab ", 6)
    documents = create_documents_df(spark, texts)
    tokenized_docs = list(enumerate(map(split_words, texts)))
    tokens = [
        (i, *token)
        for i, doc_words in tokenized_docs
        for token in enumerate(doc_words, 1)
    ]
    counts = [
        (i, *item)
        for i, doc_words in tokenized_docs
        for item in Counter(doc_words).items()
    ]
    assert_same_rows(words.tokenize(documents, ["doc_id"]), tokens)
    assert_same_rows(words.count_document_terms(documents, ["doc_id"]), counts)


def test_split_into_lines_matches_universal_newlines(spark):
    texts = generate_all_strings("a\r\n", 5)
    expected = [
        (i, line.removesuffix("\n"))
        for i, text in enumerate(texts)
        for line in io.StringIO(text, newline=None)
    ]
    assert_same_rows(
        words.split_into_lines(create_documents_df(spark, [*texts, None])), expected
    )


def test_counts_all_words_in_long_document(spark):
    text = " ".join(f"w{i % 50_000}" for i in range(150_000))
    counts = words.count_words_and_lines(
        create_documents_df(spark, [text]).repartition(1)
    )
    assert_same_rows(counts.groupBy("n", "n_lines").count(), [(3, 1, 50_000)])


@pytest.mark.parametrize("n_buckets", [1, 3, 50])
def test_salted_and_partitioned_counts_match_count_words(spark, n_buckets):
    documents = create_documents_df(spark, TEXTS * 7).repartition(3)
    expected = words.count_words(documents).collect()
    assert_same_rows(
        words.count_words_salted(documents, ["doc_id"], n_buckets), expected
    )
    assert_same_rows(words.count_words_partitioned(documents), expected)


@pytest.fixture
def long_tailed(spark):
    """300,000 one-word documents: a few frequent words and a long tail far over sketch capacity."""
    word = expr(
        "CASE WHEN id % 3 = 0 THEN repeat('x', log2(1 + id % 5000)) ELSE string(id) END"
    )
    return spark.range(0, 300_000, 1, 6).select(
        expr("string(id % 2)").alias("file_name"), word.alias("text")
    )


def test_finds_frequent_words_when_sketch_capacity_is_exceeded(long_tailed):
    exact_counts = dict(words.count_words(long_tailed).filter("n > 1").collect())
    estimates = word_sketches.approx_frequent_words(
        long_tailed, 0.001, 0.0002
    ).collect()
    assert {row.word for row in estimates} >= {
        word for word, n in exact_counts.items() if n >= 300
    }
    assert all(0 <= row.approx_n - exact_counts[row.word] <= 60 for row in estimates)


def test_vocabulary_sketches_are_compact_and_mergeable(long_tailed):
    sketches = word_sketches.build_vocabulary_sketches(long_tailed)
    total_row = (
        word_sketches.approx_vocabulary_size(sketches)
        .filter("file_name IS NULL")
        .first()
    )
    assert all(len(row.sketch) < 20_000 for row in sketches.collect())
    assert total_row.approx_n_words == pytest.approx(200_000, rel=0.03)
