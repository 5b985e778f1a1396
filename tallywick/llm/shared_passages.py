"""Detect duplicate passages inside paragraphs, which paragraph-level matching misses.

Identical word windows have the same minimum shingle hash, and adjacent windows usually do too
(winnowing; Schleimer et al., 2003). The first pass collects this small set of local MinHashes, and
the second compares only the windows whose MinHash occurs in multiple documents.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, explode, lag, lit

from tallywick.llm.documents import KEY, KEY_SCHEMA, with_document_key, join_results
from tallywick.llm.scratch import ScratchDirectory, broadcast_if_small
from tallywick.llm.words import (
    Words,
    sizes_to_bounds,
    mix_hashes,
    rebatch_by_text_size,
    window_hashes,
    window_starts,
)

SPAN_SCHEMA = f"{KEY_SCHEMA}, start bigint, stop bigint"


def find_repeated_passages(
    docs: DataFrame, min_words: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return spans covering every ``min_words``-word window that occurs in an earlier document.

    Each span has its document's ``KEY``, ``start`` and ``stop`` byte offsets, and a ``source``: the
    ``doc_order`` of an earlier document containing it. Windows are compared by a 64-bit hash.
    Each later duplicate of an entire text yields one span, without enumerating its windows.
    """
    sketches = scratch.store(_build_text_sketches(docs, min_words))
    text_key_cols = ["text_hash", "start", "stop"]
    originals = broadcast_if_small(
        scratch.store(_find_earliest_sources(sketches, text_key_cols))
    )
    sketches = sketches.join(originals, text_key_cols, "left")
    is_duplicate = coalesce(col("source") < col("doc_order"), lit(False))
    duplicate_text_spans = sketches.filter(is_duplicate).select(
        *KEY, "start", "stop", "source"
    )
    windows = scratch.store(
        _find_candidate_windows(
            docs, sketches.filter(~is_duplicate), min_words, scratch
        )
    )
    sources = scratch.store(_find_earliest_sources(windows, ["window"]))
    duplicate_windows = windows.join(sources, "window").filter("source < doc_order")

    window_spec = Window.partitionBy(*KEY).orderBy("start")
    is_span_start = col("start") > lag("stop", default=-1).over(window_spec)
    return (
        duplicate_windows.withColumn("after_gap", is_span_start.cast("int"))
        .withColumn("span_no", F.sum("after_gap").over(window_spec))
        .groupBy(*KEY, "span_no")
        .agg(
            F.min("start").alias("start"),
            F.max("stop").alias("stop"),
            F.min("source").alias("source"),
        )
        .drop("span_no")
        .unionByName(duplicate_text_spans)
    )


def byte_spans(
    docs: pa.RecordBatch, words: Words, word_starts: np.ndarray, word_stops: np.ndarray
) -> pa.RecordBatch:
    """Convert word index ranges to a document ``KEY`` and ``start``/``stop`` byte offsets in it."""
    text_indices = np.searchsorted(words.bounds, word_starts, side="right") - 1
    text_starts = words.text_starts[text_indices]
    byte_offsets = {
        "start": words.starts[word_starts] - text_starts,
        "stop": words.stops[word_stops - 1] - text_starts,
    }
    return pa.record_batch(
        {name: docs[name].take(text_indices) for name in KEY} | byte_offsets
    )


def _find_earliest_sources(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return keys shared by multiple documents, with the earliest ``doc_order`` as ``source``."""
    aggs = F.min("doc_order").alias("source"), F.max("doc_order").alias("last")
    return (
        df.groupBy(*key_cols)
        .agg(*aggs)
        .filter(col("source") < col("last"))
        .drop("last")
    )


def _build_text_sketches(docs: DataFrame, window_size: int) -> DataFrame:
    """Return each text's word span in bytes and its ``minima``, skipping texts with no window."""

    def compute_minima(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words = Words(batch["text"])
            starts, bounds = window_starts(words.bounds, window_size)
            minima = _window_minima(words.hashes(), window_size)[starts]
            is_run_start = np.ones(len(minima) + 1, bool)
            is_run_start[1:-1] = minima[1:] != minima[:-1]
            is_run_start[bounds] = True
            sketches = pa.ListArray.from_arrays(
                sizes_to_bounds(is_run_start)[bounds], minima[is_run_start[:-1]]
            )
            text_indices = np.flatnonzero(np.diff(bounds))
            word_ranges = words.bounds[text_indices], words.bounds[text_indices + 1]
            yield byte_spans(batch, words, *word_ranges).append_column(
                "minima", sketches.take(text_indices)
            )

    texts = with_document_key(docs).select(*KEY, "text")
    return texts.mapInArrow(compute_minima, f"{SPAN_SCHEMA}, minima array<bigint>")


def _find_candidate_windows(
    docs: DataFrame, sketches: DataFrame, window_size: int, scratch: ScratchDirectory
) -> DataFrame:
    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words = Words(batch["text"])
            hashes = words.hashes()
            starts = window_starts(words.bounds, window_size)[0]
            shared_minima = batch["minima"].flatten().to_numpy()
            starts = starts[
                np.isin(_window_minima(hashes, window_size)[starts], shared_minima)
            ]
            candidate_hashes = pa.array(
                window_hashes(hashes, window_size)[starts].view(np.int64)
            )
            yield byte_spans(batch, words, starts, starts + window_size).append_column(
                "window", candidate_hashes
            )

    minima = sketches.select(*KEY, explode("minima").alias("minimum"))
    shared_minima = scratch.store(
        _find_earliest_sources(minima, ["minimum"]).select("minimum")
    )
    matches = minima.join(shared_minima, "minimum", "semi")
    candidates = scratch.store(
        matches.groupBy(*KEY).agg(collect_set("minimum").alias("minima"))
    )
    texts = join_results(docs, scratch.store(candidates.select(*KEY)), "semi").select(
        *KEY, "text"
    )
    candidate_docs = texts.dropDuplicates(KEY).join(candidates, KEY)
    return candidate_docs.mapInArrow(extract_windows, f"{SPAN_SCHEMA}, window bigint")


def _window_minima(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum shingle hash in each window, using shingles of half the window size."""
    shingle_words = (window_size + 1) // 2
    minima = mix_hashes(window_hashes(hashes, shingle_words)).view(np.int64)
    n_covered = 1
    while step := min(n_covered, window_size - shingle_words + 1 - n_covered):
        minima = np.minimum(minima[:-step], minima[step:])
        n_covered = n_covered + step
    return minima
