"""Canonical, length-limited Huffman coding for NumPy arrays of token ids."""

from functools import cached_property

import numpy as np

from tallywick.llm.words import sizes_to_bounds, run_bounds

# A code must fit in 32 bits, including an offset of up to 7 bits within its first byte.
MAX_CODE_BITS = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return each id's length in an optimal prefix code limited to ``max_bits``, or 0 if unused.

    Uses package-merge (Larmore and Hirschberg, 1990). If ids with equal counts get different
    lengths, the smaller id gets the longer code. If only one id is used, it gets a one-bit code.
    """
    used_ids = np.flatnonzero(counts)
    if len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"{len(used_ids)} distinct ids need codes of more than {max_bits} bits"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids].astype(np.int64)
    packages = np.empty(0, np.int64)
    levels = []
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(leaves))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, 1)
    for is_leaf in reversed(levels):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code built from code lengths: ordered by length, then id, and MSB-first."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self._longest = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._in_order = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        padding_bits = self._longest - lengths[self._in_order].astype(np.int64)
        self._n_entries = 1 << padding_bits
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[self._in_order] = (
            sizes_to_bounds(self._n_entries)[:-1] >> padding_bits
        )

    def encode(self, ids: np.ndarray, block_ids: int) -> tuple[bytes, np.ndarray]:
        """Encode ids and return the bitstream with the bit offsets of each block and of the end."""
        lengths = self.lengths[ids]
        if not lengths.all():
            raise ValueError("an id has no code")
        offsets = sizes_to_bounds(lengths)
        word_indices = offsets[:-1] >> 5
        # Shift each code into a 64-bit window aligned with the 32-bit word it starts in.
        shifted_codes = self.codes[ids] << (64 - (offsets[:-1] & 31) - lengths).view(
            np.uint64
        )
        word_pairs = np.add.reduceat(shifted_codes, run_bounds(word_indices)[:-1])
        words = np.zeros(len(word_pairs) + 1, np.uint64)
        words[:-1] = word_pairs >> 32
        words[1:] |= word_pairs & 0xFFFFFFFF
        bitstream = words.astype(">u4").tobytes()[: (offsets[-1] + 7) // 8]
        return bitstream, np.append(offsets[:-1:block_ids], offsets[-1])

    def decode(
        self, bitstream: bytes, checkpoints: np.ndarray, n_ids: int, block_ids: int
    ) -> np.ndarray:
        """Decode ``n_ids`` ids from the blocks between consecutive ``checkpoints``.

        Blocks are independent, so decoding is vectorized across them, with one table lookup per id.
        Raises ``ValueError`` if a block doesn't end at the next checkpoint.
        """
        table_ids, table_lengths = self._table
        first_byte = checkpoints[0] >> 3
        padded = bitstream[first_byte : (checkpoints[-1] + 7) >> 3] + bytes(4)
        word_at_byte = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.int64
        )
        offsets = checkpoints[:-1] - 8 * first_byte
        last_block_size = (n_ids - 1) % block_ids + 1
        ids = np.empty((min(block_ids, n_ids), len(offsets)), "<u4")
        for step, decoded in enumerate(ids):
            active_offsets = offsets if step < last_block_size else offsets[:-1]
            lookahead = word_at_byte.take(active_offsets >> 3, mode="clip") >> (
                32 - self._longest - (active_offsets & 7)
            )
            lookahead &= len(table_ids) - 1
            decoded[: len(active_offsets)] = table_ids[lookahead]
            active_offsets += table_lengths[lookahead]
        if not np.array_equal(offsets + 8 * first_byte, checkpoints[1:]):
            raise ValueError("a block doesn't end at its checkpoint")
        return ids.T.ravel()[:n_ids]

    @cached_property
    def _table(self) -> tuple[np.ndarray, np.ndarray]:
        """Decoding table that maps each lookahead bit pattern to its id and code length."""
        ids = np.zeros(1 << self._longest, np.uint32)
        ids[: self._n_entries.sum()] = np.repeat(self._in_order, self._n_entries)
        return ids, self.lengths[ids]
