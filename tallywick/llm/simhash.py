"""Near-duplicate detection using SimHash (Charikar, 2002) and a binary trie self-join."""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_list,
    count,
    explode,
    greatest,
    shiftrightunsigned,
    struct,
)

from tallywick.arguments import require_at_least
from tallywick.llm.components import (
    EDGE_SCHEMA,
    Edges,
    with_component_leaders,
    contract_to_stars,
)
from tallywick.llm.documents import (
    KEY,
    KEY_SCHEMA,
    doc_id_from_order,
    with_document_key,
    restore_columns,
    join_results,
)
from tallywick.llm.scratch import ScratchDirectory, broadcast_if_small, stored
from tallywick.llm.words import (
    Words,
    sizes_to_bounds,
    is_space,
    bounds_to_run_ids,
    concat_ranges,
    run_bounds,
    rebatch_by_text_size,
)
from tallywick.plans.side_tables import create_local_df

SEED = 42
BITS = 64
# Spark traverses this many trie levels per step, until both nodes of a pair fit in one task.
LEVELS_PER_STEP = 4
MAX_NODE_SIZE = 32_768

_SHINGLE_BATCH_SIZE = 1 << 16
_PAIR_BATCH_SIZE = 1 << 16


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Each text is ASCII-lowercased and split into shingles of ``shingle_words`` words, including
    duplicates; a shorter text is a single shingle. A bit of the 64-bit fingerprint is set if it is
    set in more than half of the shingles' XXH64 hashes, so ties give 0, as do null texts and texts
    with no words. Fingerprints within Hamming distance ``max_distance`` share an edge.
    ``component_id`` is the minimum ``doc_id`` in the connected component, or null if all are null.
    """
    groups = _group_near_duplicates(docs, shingle_words, max_distance)
    return groups.select(
        "doc_id",
        "fingerprint",
        doc_id_from_order("leader.doc_order").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one copy of the earliest row in each group from :func:`simhash_groups`."""
    groups = _group_near_duplicates(docs, shingle_words, max_distance)
    leader_counts = groups.filter(struct(*KEY) == col("leader")).groupBy(*KEY).count()
    leaders = stored(leader_counts, "simhash-leaders")
    unique_docs, duplicated_docs = (
        join_results(docs, leaders.filter(condition).select(*KEY), "semi")
        for condition in (col("count") == 1, col("count") > 1)
    )
    return restore_columns(unique_docs).union(
        restore_columns(duplicated_docs.dropDuplicates(KEY))
    )


def find_hamming_edges(
    nodes: DataFrame, max_distance: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return edges connecting distinct ``node`` values within Hamming distance ``max_distance``.

    The 64-bit values are the leaves of a binary trie. A pair of trie nodes is pruned once their
    prefixes differ in more than ``max_distance`` bits. The upper levels are traversed with joins.
    A pair is processed in one task once both nodes are small, so dense subtries take more joins.
    """
    pairs = create_local_df(nodes.sparkSession, [(0, 0)], "left bigint, right bigint")
    edge_dfs = []
    for depth in range(LEVELS_PER_STEP, BITS + 1, LEVELS_PER_STEP):
        leaves = nodes.select(
            "node", shiftrightunsigned("node", BITS - depth).alias("path")
        )
        sizes = scratch.store(leaves.groupBy("path").agg(count("*").alias("size")))
        children = scratch.store(_expand_child_pairs(pairs, sizes, max_distance))
        fits_values = {row.fits for row in children.select("fits").distinct().collect()}
        if True in fits_values:
            walk = partial(_walk_pairs, depth=depth, max_distance=max_distance)
            edge_dfs.append(
                _with_leaves(children.filter("fits"), leaves).mapInArrow(
                    walk, EDGE_SCHEMA
                )
            )
        if False not in fits_values:
            break
        pairs = children.filter(~col("fits"))
        nodes = scratch.store(
            leaves.join(_distinct_paths(pairs), "path", "semi").select("node")
        )
    return reduce(
        DataFrame.union, edge_dfs, create_local_df(nodes.sparkSession, [], EDGE_SCHEMA)
    )


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Return the SimHash fingerprint of each text as a signed integer."""
    words = Words(pc.ascii_lower(texts))
    normalized = words.data.copy()
    keep_mask = ~is_space(words.data)
    normalized[words.stops], keep_mask[words.stops] = ord(" "), True
    joined = normalized[keep_mask].tobytes()
    offsets = sizes_to_bounds(words.stops - words.starts + 1)

    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_indices = bounds_to_run_ids(sizes_to_bounds(n_shingles))
    first_words = concat_ranges(words.bounds[:-1], n_shingles)
    stops = (
        offsets[np.minimum(first_words + shingle_words, words.bounds[text_indices + 1])]
        - 1
    )

    bit_counts = np.zeros((len(texts), BITS), np.int64)
    for batch_start in range(0, len(first_words), _SHINGLE_BATCH_SIZE):
        batch_slice = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        spans = zip(
            offsets[first_words[batch_slice]].tolist(), stops[batch_slice].tolist()
        )
        shingles = [joined[start:stop] for start, stop in spans]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        _accumulate_bit_counts(bit_counts, text_indices[batch_slice], hashes)
    return np.packbits(2 * bit_counts > n_shingles[:, None], bitorder="little").view(
        "<i8"
    )


def _accumulate_bit_counts(
    bit_counts: np.ndarray, text_indices: np.ndarray, hashes: np.ndarray
) -> None:
    """Count set bits using eight byte lanes per uint64, in runs short enough to avoid overflow."""
    lanes = (
        np.unpackbits(hashes.view(np.uint8), bitorder="little")
        .view(np.uint64)
        .reshape(-1, 8)
    )
    run_starts = run_bounds(text_indices + np.arange(len(hashes)) // 255)[:-1]
    np.add.at(
        bit_counts,
        text_indices[run_starts],
        np.add.reduceat(lanes, run_starts).view(np.uint8),
    )


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    require_at_least(1, shingle_words=shingle_words)
    require_at_least(0, max_distance=max_distance)

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            fingerprints = pa.array(compute_fingerprints(batch["text"], shingle_words))
            yield batch.drop_columns("text").append_column("node", fingerprints)

    texts = with_document_key(docs).select(*KEY, "doc_id", "text")
    with ScratchDirectory(docs.sparkSession) as scratch:
        schema = f"{KEY_SCHEMA}, doc_id bigint, node bigint"
        hashed_docs = scratch.store(texts.mapInArrow(add_fingerprints, schema))
        nodes = scratch.store(
            hashed_docs.groupBy("node").agg(F.min(struct(*KEY)).alias("first"))
        )
        edges = find_hamming_edges(nodes, max_distance, scratch)
        leaders = scratch.store(
            with_component_leaders(nodes, edges, scratch).drop("first")
        )
        grouped = hashed_docs.join(broadcast_if_small(leaders), "node")
        return stored(
            grouped.withColumnRenamed("node", "fingerprint"), "simhash-groups"
        )


def _expand_child_pairs(
    pairs: DataFrame, sizes: DataFrame, max_distance: int
) -> DataFrame:
    """Expand node pairs by one step, keeping child pairs within ``max_distance`` bits."""
    hinted_sizes = broadcast_if_small(sizes)
    parent_path = shiftrightunsigned("path", LEVELS_PER_STEP)
    for side in ("left", "right"):
        children = hinted_sizes.select(
            parent_path.alias(side), struct("path", "size").alias(f"{side}_child")
        )
        pairs = pairs.join(children, side)
    left = col("left_child")
    right = col("right_child")
    is_symmetric_duplicate = (col("left") == col("right")) & (
        left["path"] > right["path"]
    )
    distance = bit_count(left["path"].bitwiseXOR(right["path"]))
    return pairs.filter(~is_symmetric_duplicate & (distance <= max_distance)).select(
        left["path"].alias("left"),
        right["path"].alias("right"),
        (greatest(left["size"], right["size"]) <= MAX_NODE_SIZE).alias("fits"),
    )


def _distinct_paths(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array("left", "right")).alias("path")).distinct()


def _with_leaves(pairs: DataFrame, leaves: DataFrame) -> DataFrame:
    matched_leaves = leaves.join(_distinct_paths(pairs), "path", "semi")
    subtries = matched_leaves.groupBy("path").agg(collect_list("node"))
    for side in ("left", "right"):
        pairs = pairs.join(subtries.toDF(side, f"{side}_leaves"), side)
    return pairs.select("left_leaves", "right_leaves")


def _walk_pairs(
    batches: Iterator[pa.RecordBatch], depth: int, max_distance: int
) -> Iterator[pa.RecordBatch]:
    def iter_edges() -> Iterator[Edges]:
        for batch in batches:
            for pair in zip(*batch.columns):
                left, right = (
                    np.sort(side.values.to_numpy().view(np.uint64)) for side in pair
                )
                yield from _walk_subtries(left, right, depth, max_distance)

    return contract_to_stars(iter_edges())


def _walk_subtries(
    left: np.ndarray, right: np.ndarray, depth: int, max_distance: int
) -> Iterator[Edges]:
    """Traverse two subtries together, yielding edges between leaves within ``max_distance`` bits.

    A node is an index range into the sorted leaves. Each column of ``pairs`` holds the ranges of
    two nodes and the Hamming distance between their prefixes.
    """
    is_self_join = left[0] == right[0]
    distance = (int(left[0] ^ right[0]) >> (BITS - depth)).bit_count()
    stack = [(depth, np.array([[0], [len(left)], [0], [len(right)], [distance]]))]
    while stack:
        depth, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left_leaves = left[pairs[0, is_leaf_pair]]
        right_leaves = right[pairs[2, is_leaf_pair]]
        is_match = (left_leaves != right_leaves) & (
            np.bitwise_count(left_leaves ^ right_leaves) <= max_distance
        )
        if is_match.any():
            yield left_leaves[is_match].view(np.int64), right_leaves[is_match].view(
                np.int64
            )
        if is_leaf_pair.all():
            continue

        left_start, left_stop, right_start, right_stop, distance = pairs.compress(
            ~is_leaf_pair, axis=1
        )
        left_split = _find_split_index(left, left_start, left_stop, depth)
        right_split = _find_split_index(right, right_start, right_stop, depth)
        # Skip the symmetric duplicate child pair when a node is paired with itself.
        deduped_stop = np.where(
            is_self_join & (left_start == right_start), left_split, left_stop
        )
        children = [
            [left_start, left_split, right_start, right_split, distance],
            [left_split, left_stop, right_split, right_stop, distance],
            [left_start, left_split, right_split, right_stop, distance + 1],
            [left_split, deduped_stop, right_start, right_split, distance + 1],
        ]
        pairs = np.concatenate(children, axis=1)
        is_candidate = (
            (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (pairs[4] <= max_distance)
        )
        pairs = pairs.compress(is_candidate, axis=1)
        for batch_start in range(0, pairs.shape[1], _PAIR_BATCH_SIZE):
            stack.append(
                (depth + 1, pairs[:, batch_start : batch_start + _PAIR_BATCH_SIZE])
            )


def _find_split_index(
    leaves: np.ndarray, start: np.ndarray, stop: np.ndarray, depth: int
) -> np.ndarray:
    """Return the leaf index that separates the two children of each node at ``depth``."""
    cumulative_ones = sizes_to_bounds((leaves >> (BITS - 1 - depth)) & 1)
    return stop - (cumulative_ones[stop] - cumulative_ones[start])
