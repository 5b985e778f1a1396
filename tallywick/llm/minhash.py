"""Find near-duplicate texts with MinHash LSH on word shingles, verified by exact Jaccard."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallywick.llm.components import (
    EDGE_SCHEMA,
    Edges,
    connected_components,
    contract_to_stars,
)
from tallywick.llm.scratch import ScratchDirectory, broadcast_if_small
from tallywick.llm.words import (
    Words,
    bounds_to_run_ids,
    run_bounds,
    mix_hashes,
    rebatch_by_text_size,
    window_hashes,
    window_starts,
)

# Target block weight when splitting a bucket. A text's weight is its word count plus _TEXT_WEIGHT.
BLOCK_WEIGHT = 100_000

_TEXT_WEIGHT = 50
_SHINGLE_BATCH_SIZE = 2_048
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Banding:
    """LSH banding: texts collide if all ``n_rows`` MinHashes match in any of ``n_bands`` bands."""

    shingle_words: int
    threshold: float
    n_bands: int
    n_rows: int

    @classmethod
    def tuned(
        cls, shingle_words: int, threshold: float, recall: float, max_hashes: int
    ) -> "Banding":
        """Return the banding with the most rows per band that meets ``recall`` at the threshold."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        for n_rows in range(max_hashes, 0, -1):
            for n_bands in range(1, max_hashes // n_rows + 1):
                banding = cls(shingle_words, threshold, n_bands, n_rows)
                if banding.collision_chance(threshold) >= recall:
                    return banding
        raise ValueError(f"{max_hashes} hashes can't reach a recall of {recall}")

    def collision_chance(self, similarity: float) -> float:
        return 1 - math.pow(1 - similarity**self.n_rows, self.n_bands)

    def buckets(self, hashes: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
        """Compute each text's bucket per band from its word hashes. Each needs a full shingle."""
        shingles, bounds = self._shingles(hashes, bounds)
        hashes32 = (mix_hashes(shingles) >> 32).astype(np.uint32)
        shape = (self.n_bands, self.n_rows)
        multipliers = (
            np.random.default_rng(0).integers(1 << 32, size=shape, dtype=np.uint32) | 1
        )
        buckets = np.empty((len(bounds) - 1, self.n_bands), np.uint64)
        for band_index, band in enumerate(multipliers):
            bucket = np.full(len(buckets), band_index << 32, np.uint64)
            for multiplier in band:
                bucket = mix_hashes(
                    bucket ^ np.minimum.reduceat(hashes32 * multiplier, bounds[:-1])
                )
            buckets[:, band_index] = bucket
        offsets = np.arange(len(buckets) + 1) * self.n_bands
        return pa.ListArray.from_arrays(offsets, buckets.ravel().view(np.int64))

    def verify_tiles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield edges connecting the similar texts in each tile. Rows must be sorted by ``tile``."""

        def generate_edges() -> Iterator[Edges]:
            for batch in _rebatch_by_tile(batches):
                words = Words(batch["text"])
                nodes = batch["node"].to_numpy()
                shingles, bounds = self._shingles(words.hashes(), words.bounds)
                text_indices = bounds_to_run_ids(bounds)
                for start, end in pairwise(run_bounds(batch["tile"].to_numpy())):
                    tile_slice = slice(bounds[start], bounds[end])
                    left, right = self._similar_pairs(
                        shingles[tile_slice], text_indices[tile_slice] - start
                    )
                    yield nodes[start + left], nodes[start + right]

        return contract_to_stars(generate_edges())

    def _shingles(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts, shingle_bounds = window_starts(bounds, self.shingle_words)
        return window_hashes(hashes, self.shingle_words)[starts], shingle_bounds

    def _similar_pairs(self, shingles: np.ndarray, text_indices: np.ndarray) -> Edges:
        """Return pairs that meet the threshold, counting shared shingles with a matrix product."""
        n_texts = text_indices[-1] + 1
        order = np.argsort(shingles, kind="stable")
        shingles = shingles[order]
        text_indices = text_indices[order]
        is_first = np.append(
            True, (np.diff(shingles) != 0) | (np.diff(text_indices) != 0)
        )
        text_indices = text_indices[is_first]
        doc_freqs = np.diff(run_bounds(shingles[is_first]))
        set_sizes = np.bincount(text_indices)
        row_indices = text_indices[np.repeat(doc_freqs > 1, doc_freqs)]
        doc_freqs = doc_freqs[doc_freqs > 1]
        shingle_indices = np.repeat(np.arange(len(doc_freqs)), doc_freqs)

        overlaps = np.zeros((n_texts, n_texts), np.int32)
        for start, end in pairwise(run_bounds(shingle_indices // _SHINGLE_BATCH_SIZE)):
            column_indices = shingle_indices[start:end] % _SHINGLE_BATCH_SIZE
            incidence = np.zeros((n_texts, column_indices[-1] + 1), np.float32)
            incidence[row_indices[start:end], column_indices] = 1
            np.add(overlaps, incidence @ incidence.T, out=overlaps, casting="unsafe")
        scaled_sizes = (
            set_sizes * (self.threshold / (1 + self.threshold)) - _ROUNDING_TOLERANCE
        )
        return np.nonzero(np.triu(overlaps >= scaled_sizes + scaled_sizes[:, None], 1))


def find_similarity_edges(
    texts_df: DataFrame, banding: Banding, scratch: ScratchDirectory
) -> DataFrame:
    """Return edges that connect all colliding texts whose similarity meets the threshold.

    ``texts_df`` must be materialized, with columns ``node``, ``text``, ``n_words`` and ``buckets``.
    Each bucket is verified in one task, which emits at most one edge per text. Oversized buckets
    are split into blocks with one pivot text replicated to each, which connects a near-duplicate
    group in linear time. Only texts left unconnected are then compared with all other blocks.
    """
    members_df = scratch.store(_bucket_members(texts_df, scratch))
    nodes_df = broadcast_if_small(scratch.store(members_df.select("node").distinct()))
    candidates_df = scratch.store(
        texts_df.join(nodes_df, "node", "semi").select("node", "text")
    )

    def verify_candidates(assignments_df: DataFrame) -> DataFrame:
        tiles_df = assignments_df.select(
            xxhash64("bucket", "row", "column").alias("tile"), "node"
        )
        partitioned_df = (
            tiles_df.join(candidates_df, "node")
            .repartition("tile")
            .sortWithinPartitions("tile")
        )
        return scratch.store(
            partitioned_df.mapInArrow(banding.verify_tiles, EDGE_SCHEMA)
        )

    block_id = pmod(xxhash64("node"), "n_blocks")
    all_blocks = sequence(lit(0), col("n_blocks") - 1)
    target_blocks = when(col("is_common"), all_blocks).otherwise(array(block_id))
    edges_df = verify_candidates(
        members_df.withColumns({"row": lit(0), "column": explode(target_blocks)})
    )
    oversized_df = members_df.filter(col("n_blocks") > 1)
    if oversized_df.isEmpty():
        return edges_df

    unresolved_df = scratch.store(
        _members_outside_largest_component(
            oversized_df, connected_components(edges_df, scratch), scratch
        )
    )
    grid_sizes_df = scratch.store(
        unresolved_df.groupBy("bucket").agg(_n_blocks().alias("n_rows"))
    )
    grid_sizes_df = broadcast_if_small(grid_sizes_df)
    row_tiles = {"row": pmod(xxhash64("node"), "n_rows"), "column": explode(all_blocks)}
    column_tiles = {
        "row": explode(sequence(lit(0), col("n_rows") - 1)),
        "column": block_id,
    }
    grid_df = unresolved_df.join(grid_sizes_df, "bucket").withColumns(row_tiles)
    grid_df = grid_df.unionByName(
        oversized_df.join(grid_sizes_df, "bucket").withColumns(column_tiles)
    )
    return edges_df.union(verify_candidates(grid_df))


def _bucket_members(texts_df: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Return the members of non-singleton buckets, deduplicating buckets with the same members."""
    postings_df = texts_df.select("node", "n_words", explode("buckets").alias("bucket"))
    buckets_df = (
        postings_df.groupBy("bucket")
        .agg(
            F.min("node").alias("least"),
            F.max("node").alias("most"),
            bit_xor(xxhash64("node")).alias("membership"),
            _n_blocks().alias("n_blocks"),
        )
        .filter(col("least") < col("most"))
        .groupBy("least", "most", "membership", "n_blocks")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "least", "n_blocks")
    )
    members_df = postings_df.join(scratch.store(buckets_df), "bucket")
    return members_df.withColumn("is_common", col("node") == col("least")).drop("least")


def _members_outside_largest_component(
    members: DataFrame, components_df: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Return the members outside the largest connected component of their bucket."""
    labeled_df = members.join(broadcast_if_small(components_df), "node", "left")
    labeled_df = labeled_df.withColumn("component", coalesce("component", "node"))
    sizes_df = labeled_df.groupBy("bucket", "component").count()
    largest_df = sizes_df.groupBy("bucket").agg(
        max_by("component", "count").alias("component")
    )
    largest_df = broadcast_if_small(scratch.store(largest_df))
    remaining_df = labeled_df.join(largest_df, ["bucket", "component"], "anti")
    return remaining_df.select(*members.columns)


def _n_blocks() -> Column:
    """Compute the block count, capping text weights so that any two texts fit in a block."""
    weight = least(col("n_words") + _TEXT_WEIGHT, lit(BLOCK_WEIGHT // 2))
    return ceil(F.sum(weight) / BLOCK_WEIGHT)


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by tile into small batches without splitting a tile."""
    pending = []
    for batch in rebatch_by_text_size(batches):
        combined = pa.concat_batches([*pending, batch])
        last_tile_start = run_bounds(combined["tile"].to_numpy())[-2]
        if last_tile_start:
            yield combined[:last_tile_start]
        pending = [combined[last_tile_start:]]
    yield from pending
