"""Measure repetition within each text using a word-level suffix array, and flag excessive cases."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tallywick.arguments import require_at_least
from tallywick.llm.documents import with_document_key, restore_columns
from tallywick.llm.words import (
    Words,
    sizes_to_bounds,
    bounds_to_run_ids,
    run_bounds,
    slice_bounds,
)
from tallywick.plans.evaluation import with_columns_no_pushdown

_COUNT_FIELDS = ["n_words", "n_repeat_words", "longest_repeat"]
_REPETITION_SCHEMA = (
    ", ".join(f"{name} bigint" for name in _COUNT_FIELDS)
    + ", covered_fraction double, repeat_spans array<struct<start bigint, stop bigint>>"
)


def check_repetition(
    docs: DataFrame,
    min_words: int = 8,
    max_covered: float = 0.3,
    max_longest: int = 200,
) -> DataFrame:
    """Add metrics for repeats of at least ``min_words`` words in each text, and a ``kept`` flag.

    A repeat is a maximal run of words that occurs at least twice in the text, possibly overlapping.
    ``repeat_spans`` is the union of all occurrences, including the first, as ``start`` and ``stop``
    word offsets. It covers ``n_repeat_words`` of the ``n_words`` words and ``covered_fraction`` of
    the word bytes. ``longest_repeat`` is measured in words, and is 0 if there are no repeats.
    ``kept`` is false if ``covered_fraction`` exceeds ``max_covered`` or ``longest_repeat`` exceeds
    ``max_longest``. Null or blank text has all-zero metrics and is kept.

    Rows are processed independently, without a shuffle. Task memory scales only with the longest
    text.
    """
    require_at_least(1, min_words=min_words)

    @arrow_udf(_REPETITION_SCHEMA)
    def compute_stats_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_bounds(texts):
                yield _compute_repetition_stats(texts[row_slice], min_words)

    stats_df = with_columns_no_pushdown(
        with_document_key(docs), {"found": compute_stats_udf("text")}
    )
    stats = {
        name: col("found")[name]
        for name in [*_COUNT_FIELDS, "covered_fraction", "repeat_spans"]
    }
    within_limits = (stats["covered_fraction"] <= max_covered) & (
        stats["longest_repeat"] <= max_longest
    )
    return restore_columns(stats_df, stats | {"kept": within_limits})


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's longest common prefix (LCP) with its predecessor.

    The last symbol must be unique. Prefix doubling (Manber and Myers, 1993) re-sorts only the
    suffixes that are still tied, and the LCP lengths are derived from the ranks of each pass.
    """
    order = np.argsort(symbols)
    tied = np.arange(len(symbols))
    keys = symbols[order]
    ranks_by_level = []
    ranks = np.empty(len(symbols), np.int32)
    while True:
        bounds = run_bounds(keys)
        sizes = np.diff(bounds)
        ranks[order[tied]] = np.repeat(tied[bounds[:-1]], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        if not len(tied):
            break
        suffixes = order[tied]
        keys = (ranks[suffixes].astype(np.int64) << 32) | ranks[
            suffixes + (1 << len(ranks_by_level))
        ]
        ranks_by_level.append(ranks.copy())
        by_key = np.argsort(keys)
        order[tied], keys = suffixes[by_key], keys[by_key]

    match_indices = np.flatnonzero(symbols[order[1:]] == symbols[order[:-1]]) + 1
    current = order[match_indices]
    previous = order[match_indices - 1]
    for level, ranks in reversed(list(enumerate(ranks_by_level))):
        step = (ranks[current] == ranks[previous]).astype(np.int64) << level
        current = current + step
        previous = previous + step
    lcp = np.zeros(len(symbols), np.int64)
    lcp[match_indices] = current - order[match_indices]
    return order, lcp


def _find_maximal_repeats(
    words: Words, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop of each maximal repeat occurrence not contained in another.

    All texts share one suffix array: each uses a disjoint alphabet and ends in a unique sentinel.
    """
    text_indices = bounds_to_run_ids(words.bounds)
    n_texts = len(words.bounds) - 1
    codes = (text_indices << 32) | (words.encoded().indices.to_numpy() + 1)
    order, lcp = suffix_array(
        np.insert(codes, words.bounds[1:], np.arange(n_texts) << 32)
    )
    # The innermost LCP interval containing a suffix gives the longest repeat starting there.
    depths = np.empty(len(order), np.int64)
    depths[order] = np.maximum(lcp, np.append(lcp[1:], 0))
    lengths = depths[np.arange(len(codes)) + text_indices]
    extends_left = np.append(0, lengths)[:-1] > lengths
    starts = np.flatnonzero((lengths >= min_words) & ~extends_left)
    return starts, starts + lengths[starts]


def _compute_repetition_stats(texts: pa.Array, min_words: int) -> pa.StructArray:
    words = Words(texts)
    starts, stops = _find_maximal_repeats(words, min_words)
    text_indices = np.searchsorted(words.bounds, starts, side="right") - 1
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, text_indices, stops - starts)

    after_gap = starts > np.append(0, stops)[:-1]
    merged_bounds = run_bounds(np.cumsum(after_gap) + text_indices)
    starts = starts[merged_bounds[:-1]]
    stops = stops[merged_bounds[1:] - 1]
    span_bounds = np.searchsorted(starts, words.bounds)
    cumulative_bytes = sizes_to_bounds(words.stops - words.starts)
    covered_bytes = np.diff(
        sizes_to_bounds(cumulative_bytes[stops] - cumulative_bytes[starts])[span_bounds]
    )
    text_starts = words.bounds[bounds_to_run_ids(span_bounds)]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, stops - text_starts], ["start", "stop"]
    )
    columns = {
        "n_words": np.diff(words.bounds),
        "n_repeat_words": np.diff(sizes_to_bounds(stops - starts)[span_bounds]),
        "longest_repeat": longest,
        "covered_fraction": covered_bytes
        / np.maximum(np.diff(cumulative_bytes[words.bounds]), 1),
        "repeat_spans": pa.ListArray.from_arrays(span_bounds, spans),
    }
    return pa.record_batch(columns).to_struct_array()
