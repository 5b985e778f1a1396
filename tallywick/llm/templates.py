"""Normalize texts to templates by replacing numbers, names and units with typed placeholders."""

import re
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tallywick.llm.words import WordCache, Words, sizes_to_bounds

# A token is encoded as the hash of its case-folded value, with its kind in the lowest bits.
WORD, NUMBER, NAME, UNIT, _UNIT_AFTER_NUMBER = range(5)
KIND_MASK = 0b111

# English number words.
NUMBER_WORDS = frozenset(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen""".split()
)

# Singular forms of units of length, mass, volume, time, currency, etc.
UNIT_WORDS = frozenset(
    """millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch foot yard
    mile milligram gram kilogram ounce pound ton tonne milliliter liter millilitre litre cup pint
    quart gallon second minute hour day week month year cent dollar euro yen rupee degree percent
    $ € £ ¥ ° %""".split()
)

# Unit abbreviations. These can also be ordinary words, so they count as units only after a number.
UNIT_SYMBOLS = frozenset(
    "mm cm m km ft yd mi mg g kg oz lb lbs ml l s min h hr hrs mph kph".split()
)

# Common sentence-initial English words, which are not treated as names when capitalized.
OPENING_WORDS = frozenset(
    """a an the this that these those each every all some i you he she it we they his her its our
    their there what which who when where why how if and but or so then after before at by for from
    in of on to with is are was were do does did can will find calculate compute solve suppose let
    given""".split()
)

# Gendered pronouns vary with the name they refer to, so they are normalized to a single token.
PRONOUNS = frozenset("he she him her his hers himself herself".split())

_IRREGULAR_PLURALS = {"inches": "inch", "feet": "foot"}
_IDEOGRAPHS = "\u3040-\u30ff\u3400-\u9fff"
_TOKEN = re.compile(rf"[^\W\d_{_IDEOGRAPHS}]+|\d+(?:[.,:/]\d+)*|[{_IDEOGRAPHS}$€£¥°%]")
_PLACEHOLDERS = np.array(
    [xxhash.xxh3_64_intdigest(f"<{kind}>") for kind in range(4)], np.uint64
)


class TokenView(NamedTuple):
    """Tokenized texts: ``symbols`` to match, slot values (0 for non-slots) and per-text bounds."""

    symbols: np.ndarray
    slots: np.ndarray
    bounds: np.ndarray


class Canonicalizer:
    """Builds verbatim and template views, ignoring case, punctuation and spacing between words."""

    def __init__(self):
        self._cache = WordCache(_tokenize)

    def views(self, texts: pa.Array) -> tuple[TokenView, TokenView]:
        """Return the verbatim and template views of ``texts``.

        Capitalized words are treated as names. Consecutive names or consecutive numbers collapse
        into one slot with the first token's value, so "Mary Ann" fills the same slot as "Tom".
        """
        words = Words(texts)
        tokens, bounds = self._cache.expand(words.encoded(), words.bounds)
        kinds = tokens.astype(np.uint8) & KIND_MASK
        values = tokens - kinds
        verbatim = TokenView(values, np.zeros_like(values), bounds)

        prev_kinds = np.append(np.uint8(WORD), kinds)
        prev_kinds[bounds] = WORD
        prev_kinds = prev_kinds[:-1]
        unit_symbol_indices = np.flatnonzero(kinds == _UNIT_AFTER_NUMBER)
        kinds[unit_symbol_indices] = np.where(
            prev_kinds[unit_symbol_indices] == NUMBER, UNIT, WORD
        )
        keep_mask = (kinds != prev_kinds) | (kinds == WORD) | (kinds == UNIT)
        kinds = kinds[keep_mask]
        template = values[keep_mask]
        slots = np.zeros_like(template)
        slot_indices = np.flatnonzero(kinds)
        slots[slot_indices] = template[slot_indices] + kinds[slot_indices]
        template[slot_indices] = _PLACEHOLDERS[kinds[slot_indices]]
        return verbatim, TokenView(template, slots, sizes_to_bounds(keep_mask)[bounds])


def _tokenize(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    tokens_per_word = [
        _TOKEN.findall(unicodedata.normalize("NFKC", word.decode())) for word in words
    ]
    hashes = np.fromiter(
        (_hash_typed_token(token) for tokens in tokens_per_word for token in tokens),
        np.uint64,
    )
    return hashes, np.fromiter(map(len, tokens_per_word), np.int64)


def _hash_typed_token(token: str) -> int:
    value = token.casefold()
    singular = _IRREGULAR_PLURALS.get(value) or value.removesuffix("s")
    if value in NUMBER_WORDS or value[0].isdigit():
        kind = NUMBER
    elif singular in UNIT_WORDS:
        kind, value = UNIT, singular
    elif value in PRONOUNS:
        kind, value = WORD, "he"
    elif token[0].isupper() and value not in OPENING_WORDS:
        kind = NAME
    else:
        kind = _UNIT_AFTER_NUMBER if value in UNIT_SYMBOLS else WORD
    return xxhash.xxh3_64_intdigest(value) & ~KIND_MASK | kind
