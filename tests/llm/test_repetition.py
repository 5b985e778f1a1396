import random
from collections import Counter
from itertools import count, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallywick.llm.repetition import check_repetition, suffix_array
from tests.comparing import get_final_plan
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    frame,
    generate_text,
    make_shingles,
    words_of,
)


def find_repeated_ngram_starts(words, ngram_size):
    ngrams = make_shingles(words, ngram_size)
    counts = Counter(ngrams)
    return [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]


@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_array_matches_naive_sort(symbols):
    symbols = [*symbols, 0]
    suffix_starts, lcp = suffix_array(np.array(symbols))
    assert suffix_starts.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    prefixes = (
        commonprefix([symbols[a:], symbols[b:]]) for a, b in pairwise(suffix_starts)
    )
    assert lcp.tolist() == [0, *map(len, prefixes)]


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("min_words", [1, 8])
def test_matches_brute_force(spark, min_words):
    rng = random.Random(min_words)
    docs = [(n, " ".join(rng.choices(["a", "bé"], k=n))) for n in range(90)]
    docs += [(100, "la " * 40), (101, "la\n" * 9), (102, "la " * 8), *EDGE_CASE_DOCS]
    rows = check_repetition(frame(spark, docs), min_words).collect()
    assert len(rows) == len(docs)
    for row in rows:
        words = words_of(row.text)
        covered_positions = {
            n + offset
            for n in find_repeated_ngram_starts(words, min_words)
            for offset in range(min_words)
        }
        longest_repeat = next(
            n for n in count() if not find_repeated_ngram_starts(words, n + 1)
        )
        byte_lengths = [len(word.encode()) for word in words]
        assert (row.n_words, row.n_repeat_words) == (len(words), len(covered_positions))
        assert row.longest_repeat == (longest_repeat if covered_positions else 0)
        assert [n for span in row.repeat_spans for n in range(*span)] == sorted(
            covered_positions
        )
        assert all(
            span.stop < next_span.start
            for span, next_span in pairwise(row.repeat_spans)
        )
        assert row.covered_fraction * sum(byte_lengths) == pytest.approx(
            sum(byte_lengths[n] for n in covered_positions)
        )


def test_rejects_text_exceeding_coverage_or_repeat_length_limit(spark):
    def make_repeated_text(n_repeated, n_filler):
        return f"{generate_text(n_repeated, 1)} and {generate_text(n_filler, 2)} or {generate_text(n_repeated, 1)}"

    texts = [
        make_repeated_text(10, 200),
        make_repeated_text(60, 200),
        make_repeated_text(200, 4_000),
        make_repeated_text(201, 4_000),
        None,
    ]
    result_df = check_repetition(frame(spark, enumerate(texts)))
    assert {row.doc_id for row in result_df.collect() if not row.kept} == {1, 3}
    plan = get_final_plan(result_df.filter("kept"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
