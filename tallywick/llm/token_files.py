"""Store a corpus as a single Huffman-coded stream of token ids with random access.

The output directory holds two Parquet tables, so Spark can commit them on any file system:

- ``code``: the code length ``n_bits`` of each ``token_id`` in use, defining the canonical code.
- ``segments``: ordered runs of whole documents. Each segment has its ``start`` and ``stop`` token
  offsets in the stream, its ``doc_ids`` and their ``doc_tokens`` counts, the encoded ``bits`` and
  their ``bits_crc32`` checksum, and ``checkpoints``: the bit offset of each block of ``block_ids``
  ids, followed by the end offset. Each block can be decoded independently.
"""

import zlib
from collections.abc import Iterator
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from tallywick.arguments import require_at_least
from tallywick.llm.documents import KEY, with_document_key
from tallywick.llm.huffman import MAX_CODE_BITS, HuffmanCode, code_lengths
from tallywick.llm.scratch import ScratchDirectory
from tallywick.llm.tokenizing import Vocabulary
from tallywick.llm.words import (
    to_binary_array,
    sizes_to_bounds,
    raw_bytes,
    run_bounds,
    rebatch_by_text_size,
)
from tallywick.plans.side_tables import create_local_df

# A segment ends with the document that reaches or crosses a multiple of this many ids.
SEGMENT_IDS = 1 << 18
FILE_IDS = 1 << 24

_CODE_SCHEMA = "token_id bigint, n_bits int"
_SEGMENT_SCHEMA = pa.schema(
    {
        "start": pa.int64(),
        "stop": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_tokens": pa.list_(pa.int64()),
        "block_ids": pa.int32(),
        "checkpoints": pa.list_(pa.int64()),
        "bits": pa.binary(),
        "bits_crc32": pa.int64(),
    }
)
# Segments are large rows, so row groups are kept small and their size is checked at every row.
_FILE_OPTIONS = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    max_bits: int = 18,
    block_ids: int = 256,
) -> None:
    """Tokenize the documents in order and write them to the new directory ``path``.

    Every row, even with a null or duplicate id, is written as its tokens followed by ``end_id``.
    A null or empty text produces only ``end_id``. The code is optimal for the corpus-wide token
    counts, with code lengths limited to ``max_bits``. Empty input produces empty tables.
    """
    require_at_least(1, max_bits=max_bits, block_ids=block_ids)
    require_at_least(0, end_id=end_id)
    if max_bits > MAX_CODE_BITS:
        raise ValueError(f"max_bits must be at most {MAX_CODE_BITS}, not {max_bits}")
    spark = docs.sparkSession
    vocabulary = Vocabulary(spark, tokenizer_path, end_id)
    dtype = vocabulary.dtype
    with ScratchDirectory(spark) as scratch:
        tokens = scratch.store(_tokenize_in_order(docs, vocabulary))
        lengths = code_lengths(_count_ids(tokens, vocabulary.size, dtype), max_bits)
        partition_sizes = dict(
            sorted(tokens.groupBy("range_no").agg(F.max("stop")).collect())
        )
        partition_starts = dict(
            zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
        )

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            code = HuffmanCode(lengths)
            for rows in _iter_segments(batches):
                id_bytes, bounds = raw_bytes(rows["ids"])
                bits, checkpoints = code.encode(id_bytes.view(dtype), block_ids)
                start = (
                    partition_starts[rows["range_no"][0].as_py()]
                    + rows["start"][0].as_py()
                )
                segment = {
                    "start": start,
                    "stop": start + len(id_bytes) // dtype.itemsize,
                    "doc_ids": rows["doc_id"].to_pylist(),
                    "doc_tokens": np.diff(bounds) // dtype.itemsize,
                    "block_ids": block_ids,
                    "checkpoints": checkpoints,
                    "bits": bits,
                    "bits_crc32": zlib.crc32(bits),
                }
                yield pa.RecordBatch.from_pylist([segment], _SEGMENT_SCHEMA)

        segments = tokens.mapInArrow(encode, from_arrow_schema(_SEGMENT_SCHEMA))
        _write_in_order(segments, sum(partition_sizes.values()), f"{path}/segments")
    code_rows = [
        (token_id, n_bits) for token_id, n_bits in enumerate(lengths.tolist()) if n_bits
    ]
    create_local_df(spark, code_rows, _CODE_SCHEMA).coalesce(1).write.parquet(
        f"{path}/code"
    )


def read_token_files(
    spark: SparkSession, path: str, start: int = 0, stop: int = (1 << 63) - 1
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each document in the stream.

    ``ids`` holds little-endian unsigned 32-bit integers. Only the range from ``start`` to ``stop``
    is decoded, and documents that cross its boundaries are truncated. A checksum mismatch fails
    the job.
    """
    require_at_least(0, start=start, stop=stop)
    code_table = spark.read.schema(_CODE_SCHEMA).parquet(f"{path}/code").toArrow()
    token_ids = code_table["token_id"].to_numpy()
    lengths = np.zeros(token_ids.max(initial=0) + 1, np.uint8)
    lengths[token_ids] = code_table["n_bits"].to_numpy()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(lengths)
        for batch in batches:
            for segment in batch.to_struct_array():
                yield _decode_segment(segment, code, start, stop)

    segments = spark.read.schema(from_arrow_schema(_SEGMENT_SCHEMA)).parquet(
        f"{path}/segments"
    )
    overlaps = (col("stop") > start) & (col("start") < stop) & lit(start < stop)
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return segments.where(overlaps).mapInArrow(decode, schema)


def _tokenize_in_order(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Sort and tokenize the documents, recording token offsets within each range partition."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, offset = vocabulary.encoder(), 0
        for batch in rebatch_by_text_size(batches):
            ids, bounds = encoder.encode(batch["text"])
            yield pa.record_batch(
                {
                    "range_no": batch["range_no"],
                    "doc_id": batch["doc_id"],
                    "start": offset + bounds[:-1],
                    "stop": offset + bounds[1:],
                    "ids": to_binary_array(ids, bounds).cast(pa.binary()),
                }
            )
            offset += len(ids)

    # Break ties by input partition so heavily duplicated rows can span several range partitions.
    sorted_docs = (
        with_document_key(docs)
        .withColumn("origin", spark_partition_id())
        .orderBy(*KEY, "origin")
    )
    texts = sorted_docs.select(spark_partition_id().alias("range_no"), "doc_id", "text")
    schema = "range_no int, doc_id bigint, start bigint, stop bigint, ids binary"
    return texts.mapInArrow(tokenize, schema)


def _count_ids(tokens: DataFrame, vocab_size: int, dtype: np.dtype) -> np.ndarray:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            ids = raw_bytes(batch["ids"])[0].view(dtype)
            for offset in range(0, len(ids), SEGMENT_IDS):
                counts += np.bincount(
                    ids[offset : offset + SEGMENT_IDS], minlength=vocab_size
                )
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = tokens.select("ids").mapInArrow(
        count_tokens, "token_id bigint, n bigint"
    )
    totals = partial_counts.groupBy("token_id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["token_id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _write_in_order(segments: DataFrame, n_tokens: int, path: str) -> None:
    """Write segments in order, partitioned into files by stream offset.

    A global sort would encode them twice, because it samples its input to find partition bounds.
    """
    partition_id = expr(f"CAST(start DIV {FILE_IDS} AS int)")
    partitioned = segments.repartitionById(
        n_tokens // FILE_IDS + 1, partition_id
    ).sortWithinPartitions("start")
    partitioned.write.options(**_FILE_OPTIONS).parquet(path, compression="none")


def _iter_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield segments of rows contiguous in the stream, regardless of how the scan split them."""

    def iter_segment_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        segment_id, prev_row = 0, (-1, -1, -1)
        for batch in filter(len, batches):
            partition_ids, starts, stops = (
                np.append(prev_value, batch[name])
                for prev_value, name in zip(prev_row, ("range_no", "start", "stop"))
            )
            is_run_start = (np.diff(partition_ids) != 0) | (starts[1:] != stops[:-1])
            segment_ids = segment_id + np.cumsum(
                is_run_start | (np.diff(starts // SEGMENT_IDS) != 0)
            )
            for row_start, row_stop in pairwise(run_bounds(segment_ids)):
                yield segment_ids[row_start], batch[row_start:row_stop]
            segment_id, prev_row = segment_ids[-1], (
                partition_ids[-1],
                starts[-1],
                stops[-1],
            )

    for _, slices in groupby(iter_segment_slices(), itemgetter(0)):
        yield pa.concat_batches([batch_slice for _, batch_slice in slices])


def _decode_segment(
    segment: pa.StructScalar, code: HuffmanCode, start: int, stop: int
) -> pa.RecordBatch:
    segment_start, block_ids, bits = (
        segment[name].as_py() for name in ("start", "block_ids", "bits")
    )
    if zlib.crc32(bits) != segment["bits_crc32"].as_py():
        raise ValueError(f"the segment at id {segment_start} is damaged")
    n_tokens = segment["stop"].as_py() - segment_start
    start = max(start - segment_start, 0)
    stop = min(stop - segment_start, n_tokens)
    first_block = start // block_ids
    end_block = -(-stop // block_ids)
    n_skipped = first_block * block_ids
    checkpoints = segment["checkpoints"].values.to_numpy()[first_block : end_block + 1]
    ids = code.decode(
        bits, checkpoints, min(end_block * block_ids, n_tokens) - n_skipped, block_ids
    )

    bounds = sizes_to_bounds(segment["doc_tokens"].values.to_numpy()).clip(start, stop)
    docs = {
        "doc_id": segment["doc_ids"].values,
        "start": segment_start + bounds[:-1],
        "n_tokens": np.diff(bounds),
        "ids": to_binary_array(ids, bounds - n_skipped).cast(pa.binary()),
    }
    return pa.record_batch(docs).filter(docs["n_tokens"] > 0)
