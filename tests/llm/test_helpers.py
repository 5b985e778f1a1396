import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tallywick.llm import scratch
from tallywick.llm.components import EDGE_SCHEMA, connected_components
from tallywick.llm.tokenizing import Vocabulary, resolve_tokenizer_path
from tallywick.llm.words import Words, window_hashes
from tallywick.plans.side_tables import create_local_df
from tallywick.plans.workspace import get_checkpoint_dir
from tests.comparing import get_final_plan
from tests.llm.corpora import find_connected_components, make_shingles, words_of

TEXT_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\u00a0\u2003\u3000aZé\u0301Σ1.,'!<|\x01\x02😀",
    "'s",
    "<|endoftext|>",
]
EDGE_CASE_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
TEXTS = st.lists(st.none() | st.text() | EDGE_CASE_TEXT)


@given(TEXTS)
@settings(deadline=None)
def test_words_are_split_on_ascii_whitespace(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    decoded_words = [word.decode() for word in words.encoded().to_pylist()]
    words_per_text = [
        decoded_words[start:stop] for start, stop in pairwise(words.bounds)
    ]
    assert words_per_text == list(map(words_of, texts))


@given(st.lists(st.sampled_from("ab"), max_size=40), st.integers(1, 11))
@settings(deadline=None)
def test_window_hashes_match_only_for_equal_shingles(letters, shingle_size):
    hashes = window_hashes(
        Words(pa.array([" ".join(letters)])).hashes(), shingle_size
    ).tolist()
    shingles = make_shingles(letters, shingle_size)
    assert len(hashes) == len(shingles)
    assert len(set(hashes)) == len(set(shingles)) == len(set(zip(hashes, shingles)))


def assert_matches_tokenizer(encoder, tokenizer, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    assert [
        token_ids[start:stop].tolist() for start, stop in pairwise(offsets)
    ] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_chunk_encoding_matches_full_text_encoding(spark, name):
    encoder = Vocabulary(spark, resolve_tokenizer_path(name), end_id=1).encoder()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    assert encoder._cache is not None

    @given(TEXTS)
    @settings(deadline=None, max_examples=400)
    def check_encoding(texts):
        assert_matches_tokenizer(encoder, tokenizer, texts)

    check_encoding()


def test_encodes_full_text_when_tokens_span_chunk_boundaries(spark, tmp_path):
    tokenizer = Tokenizer(
        models.WordLevel({"?": 0, "end": 1, "a": 2, "a.": 70_000}, unk_token="?")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    (tmp_path / "words.json").write_text(tokenizer.to_str())
    vocabulary = Vocabulary(spark, str(tmp_path / "words.json"), end_id=1)
    assert vocabulary.dtype == np.uint32
    assert_matches_tokenizer(vocabulary.encoder(), tokenizer, ["a a. b", None, ""])


@pytest.mark.usefixtures("any_size")
def test_connected_components_on_shuffled_chain_star_and_pair(spark):
    chain = random.Random(1).sample(range(-300, 300), 150)
    edges = [
        *pairwise(chain),
        *((2000, n) for n in range(1000, 1100)),
        (5000, 5001),
        (5001, 5000),
    ]
    edges_df = create_local_df(
        spark, [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA
    )
    with scratch.ScratchDirectory(spark) as scratch_dir:
        actual = dict(connected_components(edges_df, scratch_dir).collect())
    assert actual == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_scratch_removes_only_its_own_tables(spark):
    external_df = scratch.stored(spark.range(3), "staying")
    paths_before = set(Path(get_checkpoint_dir(spark)).iterdir())
    with scratch.ScratchDirectory(spark) as scratch_dir:
        assert scratch_dir.store(external_df).count() == 3
    assert set(Path(get_checkpoint_dir(spark)).iterdir()) == paths_before
    assert external_df.count() == 3


def test_broadcasts_only_small_tables(spark, request, monkeypatch):
    request.getfixturevalue("settings")("spark.sql.autoBroadcastJoinThreshold", -1)
    lookup_df = scratch.stored(spark.range(10), "side")
    assert "Broadcast" in get_final_plan(
        spark.range(99).join(scratch.broadcast_if_small(lookup_df), "id")
    )
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 9)
    oversized_df = scratch.broadcast_if_small(lookup_df)
    assert "Broadcast" not in get_final_plan(spark.range(99).join(oversized_df, "id"))
