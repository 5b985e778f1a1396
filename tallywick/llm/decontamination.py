"""Find documents that contain a benchmark item, even with its numbers, names and units changed."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    expr,
    flatten,
    isnotnull,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tallywick.arguments import require_at_least
from tallywick.llm.documents import (
    KEY,
    KEY_SCHEMA,
    with_document_key,
    restore_columns,
    join_results,
)
from tallywick.llm.scratch import ScratchDirectory, broadcast_if_small, stored
from tallywick.llm.templates import KIND_MASK, NAME, Canonicalizer, TokenView
from tallywick.llm.words import (
    sizes_to_bounds,
    concat_ranges,
    mix_hashes,
    rebatch_by_text_size,
    window_hashes,
    window_starts,
)

# Maximum number of 64-bit cells in the broadcast Bloom filter of benchmark windows. With a larger
# benchmark, the only effect is that more false positives reach the join.
MAX_FILTER_CELLS = 1 << 22
# A template window with fewer non-placeholder words is too generic to identify its source.
MIN_TEMPLATE_WORDS = 2

_BLOOM_FILTER_SHIFTS = (58, 52, 46)
_ITEM_VIEW_KEY = ["item_hash", "is_template"]
_WINDOW_KEY = ["window", "is_template"]
_WINDOW_SCHEMA = "is_template boolean, place bigint, window bigint, slots array<bigint>"


def mark_contaminated(
    docs_df: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_item: int = 5,
) -> DataFrame:
    """Add a ``contaminated`` flag and the matching ``item_ids`` and ``verbatim_item_ids``.

    Documents and benchmark items (``item_id``, ``text``) are tokenized verbatim and as templates,
    then joined on hashes of ``window`` tokens. A document contains an item if matching windows at
    the same relative offset cover ``min_tokens`` of the item's tokens, or all of them, and fill its
    slots consistently: a repeated value always gets the same replacement, and distinct names stay
    distinct.

    An item shorter than a window must appear verbatim and in full. Items with fewer than
    ``min_item`` tokens, including null or empty ones, never match, and neither do null or empty
    documents. Items with a null or duplicate id are treated like any other.

    To avoid a join explosion, a common phrase that is too short to be a match by itself is looked
    up only where another window of the item has already matched.
    """
    item_ids_df = _hash_items(benchmark).select("item_hash", "item_id").distinct()
    id_array = array("item_id")
    with ScratchDirectory(docs_df.sparkSession) as scratch:
        matches_df = _find_matches(
            docs_df, benchmark, window, min_tokens, min_item, scratch
        )
        doc_matches_df = (
            matches_df.join(broadcast_if_small(scratch.store(item_ids_df)), "item_hash")
            .groupBy(*KEY)
            .agg(
                sort_array(_collect_array_union(id_array)).alias("item_ids"),
                sort_array(
                    _collect_array_union(when(~col("is_template"), id_array))
                ).alias("verbatim_ids"),
            )
        )
        results_df = stored(doc_matches_df, "contamination")
    result_columns = {
        "contaminated": isnotnull("item_ids"),
        "item_ids": coalesce("item_ids", array()),
        "verbatim_item_ids": coalesce("verbatim_ids", array()),
    }
    return restore_columns(join_results(docs_df, results_df), result_columns)


def drop_contaminated(
    docs_df: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_item: int = 5,
) -> DataFrame:
    """Drop the rows that :func:`mark_contaminated` would flag and return the rest unchanged."""
    with ScratchDirectory(docs_df.sparkSession) as scratch:
        matches_df = _find_matches(
            docs_df, benchmark, window, min_tokens, min_item, scratch
        )
        contaminated_keys_df = stored(
            matches_df.select(*KEY).distinct(), "contamination"
        )
    return restore_columns(join_results(docs_df, contaminated_keys_df, "anti"))


def _find_matches(
    docs_df: DataFrame,
    benchmark: DataFrame,
    window: int,
    min_tokens: int,
    min_item: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return one row per matching document, distinct item, view (verbatim/template) and offset."""
    require_at_least(1, min_tokens=min_tokens, min_item=min_item)
    require_at_least(min_item, window=window)
    benchmark_windows_df = scratch.store(_item_windows(benchmark, window, min_item))
    doc_windows_df = scratch.store(_document_windows(docs_df, benchmark_windows_df))
    item_windows_df = benchmark_windows_df.withColumnsRenamed(
        {"place": "item_place", "slots": "item_slots"}
    )
    item_windows_df = item_windows_df.withColumn(
        "n_needed", least("n_tokens", lit(min_tokens))
    )
    substitutions = zip_with(
        "item_slots",
        "slots",
        lambda old, new: struct(old.alias("old"), new.alias("new")),
    )
    alignments_df = (
        _find_shared_windows(
            doc_windows_df,
            scratch.store(_flag_common_windows(item_windows_df, min_tokens)),
            scratch,
        )
        .groupBy(*KEY, *_ITEM_VIEW_KEY, "n_needed", "offset")
        .agg(
            _collect_array_union(_item_positions()).alias("covered"),
            _collect_array_union(
                F.filter(substitutions, lambda pair: pair["old"] != 0)
            ).alias("fillings"),
        )
    )
    has_min_coverage = size("covered") >= col("n_needed")
    return alignments_df.filter(has_min_coverage & _is_consistent(col("fillings")))


def _flag_common_windows(item_windows_df: DataFrame, min_tokens: int) -> DataFrame:
    """Set ``is_stock`` on each item's most frequent windows, stopping before they form a match."""
    counts_df = item_windows_df.groupBy(*_WINDOW_KEY).count()
    window_spec = Window.partitionBy(*_ITEM_VIEW_KEY).orderBy(
        desc("count"), "item_place"
    )
    # min_tokens windows always reach the required coverage, so a wider frame gives the same flags.
    positions = collect_list(_item_positions()).over(
        window_spec.rowsBetween(-min_tokens, 0)
    )
    below_min_coverage = size(array_distinct(flatten(positions))) < col("n_needed")
    is_common = (col("count") > 1) & below_min_coverage
    return item_windows_df.join(counts_df, _WINDOW_KEY).select(
        *item_windows_df.columns, is_common.alias("is_stock")
    )


def _find_shared_windows(
    doc_windows_df: DataFrame, item_windows_df: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Join document and item windows at each ``offset`` where a non-``is_stock`` window matches."""
    lookup_df = broadcast_if_small(item_windows_df)
    offset = col("place") - col("item_place")
    seed_matches_df = doc_windows_df.join(
        lookup_df.filter(~col("is_stock")), _WINDOW_KEY
    ).withColumn("offset", offset)
    candidates_df = (
        seed_matches_df.select(*KEY, *_ITEM_VIEW_KEY, "offset")
        .distinct()
        .join(lookup_df.filter("is_stock"), _ITEM_VIEW_KEY)
        .withColumn("place", col("item_place") + col("offset"))
    )
    common_matches_df = doc_windows_df.join(
        broadcast_if_small(scratch.store(candidates_df)), [*KEY, *_WINDOW_KEY, "place"]
    )
    return seed_matches_df.unionByName(common_matches_df)


def _item_positions() -> Column:
    return sequence("item_place", col("item_place") + size("item_slots") - 1)


def _collect_array_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _is_consistent(substitutions: Column) -> Column:
    def all_distinct(values: Column) -> Column:
        return size(array_distinct(values)) == size(values)

    name_substitutions = F.filter(
        substitutions, lambda pair: pair["old"].bitwiseAND(KIND_MASK) == NAME
    )
    return all_distinct(substitutions["old"]) & all_distinct(name_substitutions["new"])


def _item_windows(benchmark: DataFrame, window: int, min_item: int) -> DataFrame:
    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        canonicalizer = Canonicalizer()
        for batch in rebatch_by_text_size(batches):
            for is_template, view in enumerate(canonicalizer.views(batch["text"])):
                n_tokens, cumulative_words = np.diff(view.bounds), sizes_to_bounds(
                    view.slots == 0
                )
                items = batch.drop_columns("text").append_column(
                    "n_tokens", pa.array(n_tokens)
                )
                starts_by_width = {window: window_starts(view.bounds, window)[0]}
                if is_template:
                    n_words = (
                        cumulative_words[starts_by_width[window] + window]
                        - cumulative_words[starts_by_width[window]]
                    )
                    starts_by_width[window] = starts_by_width[window][
                        n_words >= MIN_TEMPLATE_WORDS
                    ]
                else:
                    starts_by_width |= {
                        n: view.bounds[:-1][n_tokens == n]
                        for n in range(min_item, window)
                    }
                for width, starts in starts_by_width.items():
                    hashes = mix_hashes(window_hashes(view.symbols, width)[starts])
                    yield _build_window_batch(
                        items, view, bool(is_template), width, starts, hashes
                    )

    texts_df = _hash_items(benchmark).drop("item_id").distinct()
    return texts_df.mapInArrow(
        extract_windows, f"item_hash bigint, n_tokens bigint, {_WINDOW_SCHEMA}"
    )


def _hash_items(benchmark: DataFrame) -> DataFrame:
    text = col("text").cast("string")
    return benchmark.select(
        col("item_id").cast("bigint"),
        xxhash64(text).alias("item_hash"),
        text.alias("text"),
    )


def _document_windows(docs_df: DataFrame, benchmark_windows_df: DataFrame) -> DataFrame:
    """Return the windows that pass the benchmark's Bloom filter, dropping the rest map-side."""
    window_shapes = list(
        map(
            tuple,
            benchmark_windows_df.select("is_template", size("slots"))
            .distinct()
            .collect(),
        )
    )
    bloom_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(benchmark_windows_df)
    )

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        canonicalizer = Canonicalizer()
        bloom_filter = bloom_broadcast.value
        for batch in rebatch_by_text_size(batches):
            views = canonicalizer.views(batch["text"])
            for is_template, width in window_shapes:
                view = views[is_template]
                hashes = mix_hashes(window_hashes(view.symbols, width))
                cells = bloom_filter[hashes.view(np.int64) & (len(bloom_filter) - 1)]
                starts = np.flatnonzero(cells)
                for shift in _BLOOM_FILTER_SHIFTS:
                    starts = starts[
                        (cells[starts] >> ((hashes[starts] >> shift) & 63)) & 1 == 1
                    ]
                doc_ends = view.bounds[
                    np.searchsorted(view.bounds, starts, side="right")
                ]
                starts = starts[starts + width <= doc_ends]
                keys = batch.select(KEY)
                yield _build_window_batch(
                    keys, view, is_template, width, starts, hashes[starts]
                )

    texts_df = with_document_key(docs_df).select(*KEY, "text")
    return texts_df.mapInArrow(extract_windows, f"{KEY_SCHEMA}, {_WINDOW_SCHEMA}")


def _build_bloom_filter(windows_df: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter in which each window sets a few bits of one 64-bit cell."""
    cells = np.zeros(
        min(MAX_FILTER_CELLS, 4 << windows_df.count().bit_length()), np.int64
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(window, {n}) & 63))"
        for n in _BLOOM_FILTER_SHIFTS
    )
    cell_index = col("window").bitwiseAND(len(cells) - 1).alias("cell")
    nonzero_cells = (
        windows_df.groupBy(cell_index)
        .agg(bit_or(expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return cells.view(np.uint64)


def _build_window_batch(
    metadata: pa.RecordBatch,
    view: TokenView,
    is_template: bool,
    width: int,
    starts: np.ndarray,
    hashes: np.ndarray,
) -> pa.RecordBatch:
    text_indices = np.searchsorted(view.bounds, starts, side="right") - 1
    widths = np.full(len(starts), width)
    slots = view.slots[concat_ranges(starts, widths)].view(np.int64)
    window_columns = {
        "is_template": np.full(len(starts), is_template),
        "place": starts - view.bounds[text_indices],
        "window": hashes.view(np.int64),
        "slots": pa.ListArray.from_arrays(sizes_to_bounds(widths), slots),
    }
    return pa.record_batch(
        dict(zip(metadata.schema.names, metadata.take(text_indices).columns))
        | window_columns
    )
