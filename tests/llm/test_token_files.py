from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from tallywick.llm.huffman import HuffmanCode, code_lengths
from tallywick.llm.token_files import read_token_files, write_token_files
from tallywick.llm.tokenizing import resolve_tokenizer_path
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_DOCS, frame, generate_text

TOKENIZER = "byte_bpe_50k.json"


def read_token_ids(spark, path, *bounds):
    rows = sorted(
        read_token_files(spark, str(path), *bounds).collect(), key=lambda row: row.start
    )
    return rows, [np.frombuffer(row.ids, "<u4").tolist() for row in rows]


@given(st.lists(st.integers(1, 200), min_size=2, max_size=6), st.integers(3, 4))
@settings(deadline=None)
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    candidates = np.array(list(product(range(1, max_bits + 1), repeat=len(counts))))
    min_cost = (candidates[(0.5**candidates).sum(axis=1) <= 1] @ counts).min()
    lengths = code_lengths(np.array([0, *counts]), max_bits)
    assert (
        lengths[0] == 0
        and lengths.max() <= max_bits
        and (0.5 ** lengths[1:]).sum() == 1
    )
    assert lengths[1:] @ counts == min_cost


def test_codes_are_canonical():
    code = HuffmanCode(np.array([3, 3, 3, 3, 3, 2, 4, 4], np.uint8))
    assert code.codes.tolist() == [
        0b010,
        0b011,
        0b100,
        0b101,
        0b110,
        0b00,
        0b1110,
        0b1111,
    ]
    bits, checkpoints = code.encode(np.array([5, 7, 0]), block_ids=2)
    assert (bits, checkpoints.tolist()) == (bytes([0b00111101, 0]), [0, 6, 9])


@given(
    st.lists(st.integers(0, 39), min_size=1, max_size=300),
    st.integers(1, 40),
    st.integers(6, 24),
)
@settings(deadline=None, max_examples=60)
def test_blocks_decode_independently(ids, block_size, max_bits):
    counts = np.where(np.isin(np.arange(40), ids), 2 ** np.arange(40), 0)
    code = HuffmanCode(code_lengths(counts, max_bits))
    bits, checkpoints = code.encode(np.array(ids), block_size)
    assert code.decode(bits, checkpoints, len(ids), block_size).tolist() == ids
    for n, start in enumerate(range(0, len(ids), block_size)):
        block = ids[start : start + block_size]
        assert (
            code.decode(bits, checkpoints[n : n + 2], len(block), block_size).tolist()
            == block
        )


def test_code_lengths_rejects_too_many_ids_for_max_bits():
    with pytest.raises(ValueError, match="more than 2 bits"):
        code_lengths(np.ones(5, int), 2)


@pytest.mark.usefixtures("any_size")
def test_round_trip_in_doc_id_order(spark, tmp_path):
    docs = [
        *((n * 7 % 100, generate_text(n, n) + "!") for n in range(100)),
        *EDGE_CASE_DOCS,
    ]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    write_token_files(
        frame(spark, docs),
        str(tmp_path),
        resolve_tokenizer_path(TOKENIZER),
        0,
        block_ids=64,
    )
    rows, ids = read_token_ids(spark, tmp_path)
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in docs], add_special_tokens=False
    )
    expected = [[*encoding.ids, 0] for encoding in encodings]
    doc_ids = [doc_id for doc_id, _ in docs]
    assert_same_rows(zip((row.doc_id for row in rows), ids), zip(doc_ids, expected))
    assert [row.doc_id for row in rows] == sorted(
        doc_ids, key=lambda n: (n is None, n or 0)
    )
    assert [row.start for row in rows] == np.cumsum([0, *map(len, ids)])[:-1].tolist()
    assert [row.n_tokens for row in rows] == list(map(len, ids))

    stream = sum(ids, [])
    for start, stop in [(70, 71), (100, 9_000), (len(stream) - 3, 10**9), (50, 50)]:
        assert (
            sum(read_token_ids(spark, tmp_path, start, stop)[1], [])
            == stream[start:stop]
        )
    segments = pa.concat_tables(
        map(pq.read_table, sorted(tmp_path.glob("segments/*.parquet")))
    )
    assert segments["start"][1:].to_pylist() == segments["stop"][:-1].to_pylist()
    assert sum(map(len, segments["bits"].to_pylist())) < len(stream)


def test_detects_corruption_and_refuses_to_overwrite(spark, tmp_path):
    docs = frame(spark, [(1, generate_text(50, 1))])
    valid_dir = tmp_path / "good"
    corrupt_dir = tmp_path / "bad"
    write_token_files(docs, str(valid_dir), resolve_tokenizer_path(TOKENIZER), 0)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs, str(valid_dir), resolve_tokenizer_path(TOKENIZER), 0)

    # Deliberately corrupt each segment by dropping its first byte.
    segments = spark.read.parquet(f"{valid_dir}/segments")
    segments.withColumn("bits", segments.bits.substr(2, 10**6)).write.parquet(
        f"{corrupt_dir}/segments"
    )
    spark.read.parquet(f"{valid_dir}/code").write.parquet(f"{corrupt_dir}/code")
    with pytest.raises(PythonException, match="damaged"):
        read_token_ids(spark, corrupt_dir)


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_round_trip_with_zero_or_one_token(spark, tmp_path, docs):
    write_token_files(
        frame(spark, docs), str(tmp_path), resolve_tokenizer_path(TOKENIZER), end_id=9
    )
    assert read_token_ids(spark, tmp_path)[1] == [[9]] * len(docs)
