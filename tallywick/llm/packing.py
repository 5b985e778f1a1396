"""Pack documents into balanced training sequences using Karmarkar-Karp multiway partitioning."""

import heapq
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from tallywick.arguments import require_at_least
from tallywick.llm.documents import with_document_key
from tallywick.llm.scratch import stored
from tallywick.llm.tokenizing import Vocabulary
from tallywick.llm.words import (
    to_binary_array,
    sizes_to_bounds,
    bounds_to_run_ids,
    raw_bytes,
    rebatch_by_text_size,
)

# Target number of pieces per shard, reduced if a shard could exceed MAX_SHARD_IDS token ids.
PIECES_PER_SHARD = 2_000
MAX_SHARD_IDS = 1 << 24

_PIECE_FIELDS = ["doc_id", "start", "length", "doc_tokens"]
_PIECE_SCHEMA = ", ".join(f"{name} bigint" for name in _PIECE_FIELDS)
_SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, ids binary,"
    f" pieces array<struct<{_PIECE_SCHEMA}, offset bigint>>"
)

Window = tuple[int, list[int]]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    pad_id: int = 0,
    min_filler: int = 32,
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, ``n_tokens``, ``ids`` and ``pieces``.

    Each input row is a separate document, even with a null or duplicate id, encoded as its tokens
    followed by ``end_id``. Null or empty text yields only ``end_id``. ``ids`` holds ``capacity``
    little-endian uint32 values, padded with ``pad_id`` after the first ``n_tokens``. Each entry in
    ``pieces`` has a ``doc_id``, a ``start`` and ``length`` within that document's ``doc_tokens``,
    and an ``offset`` in the sequence. Sequence ids are unique but not consecutive.

    Only documents longer than ``capacity`` are split: into full sequences, plus a remainder that is
    repeatedly halved down to ``min_filler`` tokens. Karmarkar-Karp needs these small pieces to
    balance its windows. Pass ``min_filler=capacity`` to keep remainders intact, at the cost of a
    few percent of padding.

    Pieces are hash-partitioned into bounded-size shards regardless of source or content, and each
    shard is packed by :func:`pack_windows`. Ties in piece length are broken by document order.
    """
    require_at_least(1, capacity=capacity, min_filler=min_filler)
    require_at_least(0, end_id=end_id, pad_id=pad_id)
    vocabulary = Vocabulary(docs.sparkSession, tokenizer_path, end_id)
    dtype = vocabulary.dtype

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.encoder()
        for batch in rebatch_by_text_size(batches):
            ids, bounds = encoder.encode(batch["text"])
            lengths = [
                _piece_lengths(n, capacity, min_filler)
                for n in np.diff(bounds).tolist()
            ]
            yield _split_documents(batch, ids, bounds, lengths)

    texts = with_document_key(docs).select("doc_order", "doc_id", "text")
    split_docs = texts.mapInArrow(
        tokenize_and_split, f"{_PIECE_SCHEMA}, ids binary, shares_id boolean"
    )
    salt = when(col("shares_id"), monotonically_increasing_id())
    pieces = stored(
        split_docs.withColumn("draw", xxhash64("doc_id", "start", salt)), "pieces"
    )
    shard_size = min(PIECES_PER_SHARD, math.ceil(MAX_SHARD_IDS / capacity))
    n_shards = max(1, math.ceil(pieces.count() / shard_size))

    def pack(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        sequences = _pack_shard(shard, dtype, capacity, pad_id)
        sequence_ids = np.arange(len(sequences)) * n_shards + key[0].as_py()
        return sequences.add_column(0, "sequence_id", pa.array(sequence_ids))

    shards = pieces.select(
        pmod("draw", lit(n_shards)).alias("shard"), *_PIECE_FIELDS, "ids"
    )
    return shards.groupBy("shard").applyInArrow(pack, _SEQUENCE_SCHEMA)


def pack_windows(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Bin-pack ``sizes`` into balanced windows and return the item indices in each window.

    No size may exceed ``capacity``. Partitioning starts from the lower bound on the window count.
    While any window overflows, it retries with enough extra windows to hold the total overflow.
    """
    full_windows = [[index] for index, size in enumerate(sizes) if size == capacity]
    remaining = {index: size for index, size in enumerate(sizes) if size < capacity}
    windows, n_windows, overflow = [], 0, sum(remaining.values())
    while overflow:
        n_windows += math.ceil(overflow / capacity)
        windows = karmarkar_karp_partition(remaining, n_windows)
        overflow = sum(max(load - capacity, 0) for load, _ in windows)
    return full_windows + [sorted(items) for _, items in windows]


def karmarkar_karp_partition(sizes: dict[int, int], n_windows: int) -> list[Window]:
    """Partition items with Karmarkar-Karp and return ``(load, items)`` for each non-empty window.

    Each item starts as its own partial partition. The two with the largest load spread are merged,
    pairing the heaviest window of one with the lightest of the other, until one remains. A
    partition is a heap of only its non-empty windows, so merge cost scales with the smaller one.
    """
    partitions = [(-size, item, size, [(size, [item])]) for item, size in sizes.items()]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, tiebreaker, max_load, windows = heapq.heappop(partitions)
        _, _, other_max_load, other_windows = heapq.heappop(partitions)
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        other_windows.sort(reverse=True)
        for index in range(n_windows - len(windows), len(other_windows)):
            load, items = heapq.heappop(windows)
            other_windows[index] = (
                load + other_windows[index][0],
                items + other_windows[index][1],
            )
        for window in other_windows:
            heapq.heappush(windows, window)
        max_load = max(max_load, other_max_load, max(other_windows)[0])
        min_load = windows[0][0] if len(windows) == n_windows else 0
        heapq.heappush(partitions, (min_load - max_load, tiebreaker, max_load, windows))
    return partitions[0][3] if partitions else []


def _piece_lengths(n_tokens: int, capacity: int, min_filler: int) -> list[int]:
    n_full, remainder = divmod(n_tokens, capacity)
    lengths = [capacity] * n_full
    while n_full and remainder >= 2 * min_filler:
        lengths.append(remainder - remainder // 2)
        remainder //= 2
    return [*lengths, remainder] if remainder else lengths


def _split_documents(
    docs: pa.RecordBatch,
    ids: np.ndarray,
    bounds: np.ndarray,
    piece_lengths: list[list[int]],
) -> pa.RecordBatch:
    doc_indices = bounds_to_run_ids(
        sizes_to_bounds([len(doc_pieces) for doc_pieces in piece_lengths])
    )
    lengths = np.concatenate(piece_lengths)
    _, key_indices, key_counts = np.unique(
        docs["doc_order"], return_inverse=True, return_counts=True
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": sizes_to_bounds(lengths)[:-1] - bounds[doc_indices],
            "length": lengths,
            "doc_tokens": np.diff(bounds)[doc_indices],
            "ids": to_binary_array(ids, sizes_to_bounds(lengths)).cast(pa.binary()),
            "shares_id": key_counts[key_indices[doc_indices]] > 1,
        }
    )


def _pack_shard(
    shard: pa.Table, dtype: np.dtype, capacity: int, pad_id: int
) -> pa.Table:
    shard = shard.sort_by([(name, "ascending") for name in (*_PIECE_FIELDS, "ids")])
    windows = pack_windows(shard["length"].to_pylist(), capacity)
    packed = shard.take(np.concatenate(windows))
    bounds = sizes_to_bounds([len(items) for items in windows])
    token_offsets = sizes_to_bounds(packed["length"].to_numpy())
    n_tokens = np.diff(token_offsets[bounds])

    padded = np.full((len(windows), capacity), pad_id, "<u4")
    tokens = raw_bytes(packed["ids"].combine_chunks())[0].view(dtype)
    padded[np.arange(capacity) < n_tokens[:, None]] = tokens
    offsets = token_offsets[:-1] - token_offsets[bounds[bounds_to_run_ids(bounds)]]
    pieces = packed.select(_PIECE_FIELDS).append_column("offset", pa.array(offsets))
    return pa.table(
        {
            "n_tokens": n_tokens,
            "ids": to_binary_array(
                padded.ravel(), np.arange(len(bounds)) * capacity
            ).cast(pa.binary()),
            "pieces": pa.ListArray.from_arrays(
                bounds, pieces.to_struct_array().combine_chunks()
            ),
        }
    )
