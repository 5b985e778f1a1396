"""Tokenize Arrow text arrays into NumPy arrays, in size-bounded slices of each batch."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20
MAX_CACHED_WORDS = 500_000

_HASH_BASE = 0x9E3779B97F4A7C15


def slice_bounds(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about ``SLICE_BYTES`` of text each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return (
        slice(*run)
        for run in pairwise(run_bounds(sizes_to_bounds(sizes)[:-1] // SLICE_BYTES))
    )


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``SLICE_BYTES`` of ``text``."""
    return (batch[rows] for batch in batches for rows in slice_bounds(batch["text"]))


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive runs to their start offsets plus the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, plus the final end offset."""
    changes = np.flatnonzero(values[1:] != values[:-1]) + 1
    return (
        np.concatenate([[0], changes, [len(values)]])
        if len(values)
        else np.zeros(1, np.int64)
    )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def bounds_to_run_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per run of ``values``."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class Words:
    """The whitespace-delimited words of a text array, in order.

    ``data`` holds the texts' bytes, each text followed by a line feed and starting at its offset in
    ``text_starts``. Word ``i`` is ``data[starts[i]:stops[i]]``, and text ``t`` has the words from
    ``bounds[t]`` up to ``bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.data, self.text_starts = raw_bytes(terminated)
        self._in_word = ~is_space(self.data)
        edges = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.starts = edges[::2].copy()
        self.stops = edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    def encoded(self) -> pa.DictionaryArray:
        """Return the words as a dictionary-encoded array."""
        word_bytes = self.data[self._in_word]
        return to_binary_array(
            word_bytes, sizes_to_bounds(self.stops - self.starts)
        ).dictionary_encode()

    def hashes(self) -> np.ndarray:
        words = self.encoded()
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocab_hashes, np.uint64)[words.indices.to_numpy()]


def window_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts of the sliding windows that fit within a run, and their bounds per run."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return concat_ranges(bounds[:-1], counts), sizes_to_bounds(counts)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial rolling hash over every ``width`` consecutive 64-bit hashes."""
    if width == 1:
        return hashes
    half = width // 2
    half_hashes = window_hashes(hashes, half)
    combined = (
        half_hashes[:-half] * np.uint64(pow(_HASH_BASE, half, 1 << 64))
        + half_hashes[half:]
    )
    return (
        combined[:-1] * np.uint64(_HASH_BASE) + hashes[width - 1 :]
        if width % 2
        else combined
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply an avalanche mix so that every output bit depends on all input bits."""
    mixed = (hashes ^ (hashes >> 32)) * np.uint64(_HASH_BASE)
    return mixed ^ (mixed >> 29)


class WordCache:
    """Maps words to numeric sequences, calling ``convert`` only for cache misses.

    ``convert`` returns the concatenated sequences of its words and their lengths. The cache is
    cleared once it exceeds ``MAX_CACHED_WORDS``.
    """

    def __init__(self, convert: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]):
        self._convert = convert
        self._clear()

    def expand(
        self, words: pa.DictionaryArray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the words' concatenated sequences and the word ``bounds`` as offsets into them."""
        if len(self._entries) > MAX_CACHED_WORDS:
            self._clear()
        vocab = words.dictionary.to_numpy(zero_copy_only=False)
        entries = np.fromiter(
            map(self._entries.get, vocab, repeat(-1)), np.int64, len(vocab)
        )
        cache_misses = np.flatnonzero(entries < 0)
        entries[cache_misses] = self._add(vocab[cache_misses].tolist())

        indices = words.indices.to_numpy()
        starts = self._bounds[entries]
        sizes = (self._bounds[entries + 1] - starts)[indices]
        return (
            self._numbers[concat_ranges(starts[indices], sizes)],
            sizes_to_bounds(sizes)[bounds],
        )

    def _add(self, words: list[bytes]) -> np.ndarray:
        entries = np.arange(len(self._entries), len(self._entries) + len(words))
        values, sizes = self._convert(words)
        self._entries.update(zip(words, entries.tolist()))
        self._bounds = np.concatenate(
            [self._bounds, len(self._numbers) + sizes_to_bounds(sizes)[1:]]
        )
        self._numbers = np.concatenate([self._numbers, values])
        return entries

    def _clear(self) -> None:
        self._entries: dict[bytes, int] = {}
        self._numbers, self._bounds = self._convert([])[0], np.zeros(1, np.int64)
