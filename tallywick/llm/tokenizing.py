"""Encode texts as token ids using a ``tokenizers`` file that is read once and broadcast."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from tallywick.llm.words import (
    WordCache,
    to_binary_array,
    sizes_to_bounds,
    is_space,
    raw_bytes,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Punctuation that ends a word when it follows an ASCII letter.
_ENDS_WORD = np.isin(np.arange(256), list(b'!"#$%&)*,.:;?'))
_IS_LETTER = np.array([bytes([code]).isalpha() for code in range(256)])
# Second-to-last bytes in the UTF-8 encodings of non-ASCII whitespace.
_IS_UNICODE_SPACE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])

# This cannot occur inside a chunk, because the text would have been split at the space.
_SEPARATOR = "\x01 \x02"
_CHUNKS_PER_CALL = 64
_PROBE_TEXT = "Don't stop,  OK? x.\n\n  It's 12.5%\tnaïve\u00a0 \u00a0Σ!\r\n e\u0301 \u0301 日本 a.b "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name))


class Vocabulary:
    """A broadcast tokenizer definition and the end-of-document token id.

    No other tokens are added to a text. Special token strings in the text are encoded as their
    special ids, which is the ``tokenizers`` default.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = _load(definition)
        self.end_id = end_id
        self.size = max(end_id, *tokenizer.get_vocab().values()) + 1
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self._by_chunks = _is_chunking_safe(tokenizer)
        self._definition = spark.sparkContext.broadcast(definition)

    def encoder(self) -> "Encoder":
        """Create an encoder for use within a single task."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Encoder(
            _load(self._definition.value), self.end_id, self.dtype, self._by_chunks
        )


class Encoder:
    """Tokenizes texts, caching the ids of each distinct chunk if no token can span two chunks."""

    def __init__(
        self, tokenizer: Tokenizer, end_id: int, dtype: np.dtype, use_chunking: bool
    ):
        self._tokenizer = tokenizer
        self._end_id = end_id
        self._dtype = dtype
        self._cache = None
        if use_chunking:
            tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
            self._cache = WordCache(self._tokenize_chunks)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids, with the end id after each text, and per-text bounds."""
        if self._cache:
            chunks, bounds = _split_into_chunks(texts)
            ids, bounds = self._cache.expand(chunks.dictionary_encode(), bounds)
        else:
            ids_per_text = [
                _encode_text(self._tokenizer, text or "") for text in texts.to_pylist()
            ]
            ids = np.array(
                [token for tokens in ids_per_text for token in tokens], self._dtype
            )
            bounds = sizes_to_bounds([len(tokens) for tokens in ids_per_text])
        return np.insert(ids, bounds[1:], self._end_id), bounds + np.arange(len(bounds))

    def _tokenize_chunks(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        token_ids = []
        for offset in range(0, len(chunks), _CHUNKS_PER_CALL):
            joined = (
                _SEPARATOR.encode()
                .join(chunks[offset : offset + _CHUNKS_PER_CALL])
                .decode()
            )
            token_ids += _encode_text(self._tokenizer, joined + _SEPARATOR)
        ids = np.array(token_ids, np.int64)
        is_separator = ids == self._tokenizer.token_to_id(_SEPARATOR)
        return (
            ids[~is_separator].astype(self._dtype),
            np.diff(np.flatnonzero(is_separator), prepend=-1) - 1,
        )


def _load(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each run of whitespace and before word-ending punctuation."""
    data, text_bounds = raw_bytes(texts)
    space_mask = is_space(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    word_ends = np.flatnonzero(space_mask[1:] & ~space_mask[:-1])
    may_be_space = (data[word_ends] >= 0x80) & _IS_UNICODE_SPACE_BYTE[
        data[word_ends - 1]
    ]
    is_boundary[word_ends[~may_be_space] + 1] = True
    punct_candidates = np.flatnonzero((data > ord(" ")) & (data < ord("A")))
    is_boundary[
        punct_candidates[
            _ENDS_WORD[data[punct_candidates]] & _IS_LETTER[data[punct_candidates - 1]]
        ]
    ] = True
    is_boundary[text_bounds] = True
    bounds = np.flatnonzero(is_boundary)
    return to_binary_array(data, bounds), np.searchsorted(bounds, text_bounds)


def _is_chunking_safe(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer itself splits a probe text at every chunk boundary.

    The probe includes all of the tokenizer's added tokens.
    """
    if tokenizer.pre_tokenizer is None:
        return False

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    probe = " ".join([*added_tokens, _PROBE_TEXT])
    chunks = [
        chunk.decode() for chunk in _split_into_chunks(pa.array([probe]))[0].to_pylist()
    ]
    pieces_match = pre_tokenize(probe) == [
        piece for chunk in chunks for piece in pre_tokenize(chunk)
    ]
    chunked_ids = [
        token for chunk in chunks for token in _encode_text(tokenizer, chunk)
    ]
    return pieces_match and chunked_ids == _encode_text(tokenizer, probe)
