"""Test the predefined queries and the corpus pipeline on generated tables."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallywick.llm import queries, queries_sql
from tallywick.llm.scratch import stored
from tallywick.llm.tables import read_table
from tallywick.llm.tokenizing import resolve_tokenizer_path
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm import test_line_dedup, test_paragraph_dedup, test_simhash
from tests.llm.corpora import make_shingles, words_of


@pytest.fixture
def folder(data_dirs):
    return data_dirs["generated"]


@pytest.fixture
def docs(folder):
    return sorted(read_rows(folder, "documents", "doc_id", "text"))


def read_rows(folder, table_name, *columns):
    rows = pq.read_table(f"{folder}/{table_name}.parquet").select(columns).to_pylist()
    return [tuple(row.values()) for row in rows]


def encode_docs(docs, tokenizer_name, end_id):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, end_id]
        for doc_id, text in docs
    }


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def find_contaminated_ids(folder, docs):
    def extract_ngrams(text):
        return set(
            make_shingles([word.strip(".,").lower() for word in words_of(text)], 13)
        )

    benchmark_ngrams = set().union(
        *(extract_ngrams(text) for (text,) in read_rows(folder, "benchmark", "text"))
    )
    return {doc_id for doc_id, text in docs if extract_ngrams(text) & benchmark_ngrams}


def assert_valid_packing(segments, docs):
    tokens_by_doc = encode_docs(docs, "word_bpe_49k.json", 1)
    sequence_lengths = Counter()
    packed_doc_lengths = Counter()
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sequence_lengths[segment.sequence_id]
        assert segment.ids_crc32 == checksum(
            tokens_by_doc[segment.doc_id][segment.start :][: segment.length]
        )
        assert segment.doc_tokens == len(tokens_by_doc[segment.doc_id])
        sequence_lengths[segment.sequence_id] += segment.length
        packed_doc_lengths[segment.doc_id] += segment.length
    assert packed_doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(
        sequence_lengths.values()
    ) <= 2048 and sequence_lengths.total() > 0.93 * 2048 * len(sequence_lengths)


def test_benchmark_contamination(spark, folder, docs):
    rows = queries.benchmark_contamination(spark, folder).collect()
    assert len(rows) == len(docs)
    assert (
        {row.doc_id for row in rows if row.contaminated}
        == find_contaminated_ids(folder, docs)
        != set()
    )


def test_packed_pieces(spark, folder, docs):
    assert_valid_packing(queries.packed_pieces(spark, folder).collect(), docs)


def test_near_copy_groups(spark, folder, docs):
    groups = test_simhash.reference_groups(docs, 3, 2)
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in groups
    ]
    assert_same_rows(queries.near_copy_groups(spark, folder), expected)


def test_quality_scores(spark, folder, docs):
    rows = queries.quality_scores(spark, folder).collect()
    labels = dict(read_rows(folder, "labels", "doc_id", "quality"))
    assert len(rows) == len(docs)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) >= 0.9


def test_repetition_verdicts(spark, folder):
    result_df = queries.repetition_verdicts(spark, folder)
    assert_matches_sql(
        result_df.select(result_df.columns[:7]), folder, queries_sql.BASIC_TEXT_COUNTS
    )
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_texts_without_repeated_paragraphs(spark, folder, docs):
    result_df = queries.texts_without_repeated_paragraphs(spark, folder)
    expected = test_paragraph_dedup.plain_dedup(docs, with_passages=True)
    assert_same_rows(test_paragraph_dedup.collect_retained_words(result_df), expected)


def test_texts_without_repeated_lines(spark, folder, docs):
    result_df = queries.texts_without_repeated_lines(spark, folder).drop(
        "n_removed_lines"
    )
    assert_same_rows(result_df, test_line_dedup.reference_dedup(docs, 0.8))


def test_token_stream_checksums(spark, folder, docs):
    tokens_by_doc = encode_docs(docs, "byte_bpe_50k.json", 0)
    token_counts = list(map(len, tokens_by_doc.values()))
    expected = zip(
        tokens_by_doc,
        accumulate(token_counts, initial=0),
        token_counts,
        map(checksum, tokens_by_doc.values()),
    )
    assert_same_rows(queries.token_stream_checksums(spark, folder), expected)


def test_each_pipeline_stage_consumes_previous_stage_output(
    spark, folder, docs, monkeypatch
):
    stage_outputs = []

    def store_and_record(df, name):
        stage_outputs.append(stored(df, name))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "stored", store_and_record)
    segments = corpus_pipeline.run(spark, folder).collect()
    for stage_df in stage_outputs[:-1]:
        assert stage_df.dtypes == read_table(spark, folder, "documents").dtypes
        assert stage_df.filter("n_chars != length(text)").isEmpty()
    quality_filtered, line_deduped, doc_deduped, decontaminated = (
        [row[:2] for row in stage_df.collect()] for stage_df in stage_outputs[:-1]
    )

    labels = dict(read_rows(folder, "labels", "doc_id", "quality"))
    assert set(quality_filtered) < set(docs)
    assert (
        np.mean(
            [
                (doc_id in dict(quality_filtered)) == label
                for doc_id, label in labels.items()
            ]
        )
        >= 0.95
    )
    assert set(line_deduped) == {
        row[:2]
        for row in test_line_dedup.reference_dedup(quality_filtered, 0.8)
        if row[1]
    }
    representative_ids = {
        group_id for _, _, group_id in test_simhash.reference_groups(line_deduped, 3, 2)
    }
    assert set(doc_deduped) == {
        doc for doc in line_deduped if doc[0] in representative_ids
    }
    assert dict(doc_deduped).keys() - dict(
        decontaminated
    ).keys() == find_contaminated_ids(folder, doc_deduped)
    assert_valid_packing(segments, decontaminated)
