from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallywick.llm.packing import karmarkar_karp_partition, pack_windows, pack_documents
from tallywick.llm.tokenizing import resolve_tokenizer_path
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_DOCS, frame, generate_text

TOKENIZER = "word_bpe_49k.json"
DOCS = [(n, generate_text(1 + n * 37 % 90, n)) for n in range(150)]


def reference_differencing(sizes, n_windows):
    partitions = [[size] + [0] * (n_windows - 1) for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: max(loads) - min(loads))
        ascending, descending = sorted(partitions.pop()), sorted(
            partitions.pop(), reverse=True
        )
        partitions.append([a + b for a, b in zip(ascending, descending)])
    return sorted(partitions[0])


def compute_window_loads(sizes, n_windows):
    return sorted(
        load for load, _ in karmarkar_karp_partition(dict(enumerate(sizes)), n_windows)
    )


def test_karmarkar_karp_matches_textbook_example():
    assert compute_window_loads([8, 7, 6, 5, 4], 2) == [14, 16]
    assert compute_window_loads([8, 7, 6, 5, 4], 3) == [8, 11, 11]


@pytest.mark.parametrize("n_windows", [1, 2, 7, 40])
def test_heap_based_partitioning_matches_reference(n_windows):
    sizes = np.random.default_rng(n_windows).integers(1, 10**9, 120).tolist()
    assert compute_window_loads(sizes, n_windows) == reference_differencing(
        sizes, n_windows
    )


@given(st.lists(st.integers(1, 16), max_size=50))
def test_packs_each_item_exactly_once_within_capacity(sizes):
    windows = pack_windows(sizes, 16)
    assert sorted(index for window in windows for index in window) == list(
        range(len(sizes))
    )
    assert all(0 < sum(sizes[index] for index in window) <= 16 for window in windows)


def test_adds_windows_until_all_items_fit():
    assert len(pack_windows([9] * 10, 16)) == 10
    assert len(pack_windows([8, 7, 6, 5, 4], 15)) == 3


@pytest.mark.usefixtures("any_size")
def test_sequences_contain_each_token_exactly_once(spark):
    docs = [*DOCS, *EDGE_CASE_DOCS]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    options = {"end_id": 1, "capacity": 256, "pad_id": 7, "min_filler": 256}
    packed_df = pack_documents(
        frame(spark, docs), resolve_tokenizer_path(TOKENIZER), **options
    )
    rows = packed_df.collect()
    actual = Counter()
    expected = Counter()
    for row in rows:
        token_ids, offset = np.frombuffer(row.ids, "<u4").tolist(), 0
        for segment in row.pieces:
            assert segment.offset == offset
            offset += segment.length
            actual[
                segment.doc_id,
                segment.start,
                segment.doc_tokens,
                *token_ids[segment.offset : offset],
            ] += 1
        assert offset == row.n_tokens and token_ids[offset:] == [7] * (256 - offset)
    for doc_id, text in docs:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, n, len(token_ids), *token_ids[n : n + 256])
            for n in range(0, len(token_ids), 256)
        )
    assert actual == expected
    assert len({row.sequence_id for row in rows}) == len(rows)
    assert sum(row.n_tokens for row in rows) > 0.93 * 256 * len(rows)


def test_splits_only_oversized_documents_and_halves_remainders(spark):
    docs = [(n_tokens, "a " * (n_tokens - 1)) for n_tokens in (99, 100, 200, 201, 285)]
    packed_df = pack_documents(
        frame(spark, docs), resolve_tokenizer_path(TOKENIZER), 1, 100, min_filler=10
    )
    segments = sorted(segment for row in packed_df.collect() for segment in row.pieces)
    lengths = {
        n: [segment.length for segment in segments if segment.doc_id == n]
        for n, _ in docs
    }
    assert lengths.pop(285) == [100, 100, 43, 21, 11, 10]
    assert lengths == {99: [99], 100: [100], 200: [100, 100], 201: [100, 100, 1]}
    assert [segment.start for segment in segments[-6:]] == [0, 100, 200, 243, 264, 275]


def test_result_does_not_depend_on_partitioning(spark):
    original_df = frame(spark, DOCS)
    repartitioned_df = frame(spark, DOCS[::-1]).repartition(2)
    assert_same_rows(
        *(
            pack_documents(df, resolve_tokenizer_path(TOKENIZER), 1)
            for df in (original_df, repartitioned_df)
        )
    )
