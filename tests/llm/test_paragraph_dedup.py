from itertools import combinations

import pyarrow as pa
import pytest

from tallywick.llm.minhash import Banding
from tallywick.llm.paragraph_dedup import dedup_paragraphs
from tallywick.llm.words import Words
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    frame,
    deduplicate_and_sort,
    find_connected_components,
    generate_text,
    make_shingles,
    mutate_text,
    words_of,
)


def build_corpus():
    variants = [mutate_text(generate_text(120, n % 3), n % 4, n) for n in range(70)]
    passages = [
        generate_text(49, 11),
        generate_text(50, 12),
        f"{generate_text(30, 13)}\n{generate_text(45, 14)}",
        "la " * 90,
    ]
    return [
        *(
            (n, f"{generate_text(8, 5)}\n{variants[n]}\n{variants[-n]}")
            for n in range(35)
        ),
        *(
            (
                n,
                f"{generate_text(n, n)} {passages[n % 4]} {generate_text(70, -n - 500)}",
            )
            for n in range(100, 112)
        ),
        *EDGE_CASE_DOCS,
    ]


def plain_dedup(docs, with_passages):
    """Deduplicate by brute force and return (doc_id, retained words, removed word count) tuples."""
    paragraphs = {}
    removed_positions = {doc: set() for doc in docs}
    first_doc_by_shingle = {}
    for doc_index, doc in enumerate(deduplicate_and_sort(docs)):
        start = 0
        for words in map(words_of, (doc[1] or "").split("\n")):
            if len(words) >= 50:
                paragraphs[doc_index, start, len(words)] = set(make_shingles(words, 5))
            start += len(words)
        for start, shingle in enumerate(make_shingles(words_of(doc[1]), 50)):
            if (
                with_passages
                and first_doc_by_shingle.setdefault(shingle, doc[0]) != doc[0]
            ):
                removed_positions[doc].update(range(start, start + 50))
    pairs = combinations(paragraphs.items(), 2)
    edges = [
        (key_a, key_b)
        for (key_a, a), (key_b, b) in pairs
        if 5 * len(a & b) >= 4 * len(a | b)
    ]
    for (doc_index, start, size), representative in find_connected_components(
        paragraphs, edges
    ).items():
        if representative != (doc_index, start, size):
            removed_positions[deduplicate_and_sort(docs)[doc_index]].update(
                range(start, start + size)
            )
    return [
        (
            doc[0],
            [
                w
                for n, w in enumerate(words_of(doc[1]))
                if n not in removed_positions[doc]
            ],
            len(removed_positions[doc]),
        )
        for doc in docs
    ]


def collect_retained_words(result_df):
    return [
        (row.doc_id, words_of(row.text), row.n_removed_words)
        for row in result_df.collect()
    ]


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("with_passages", [False, True])
def test_matches_brute_force(spark, with_passages):
    docs_df = frame(spark, build_corpus())
    result_df = dedup_paragraphs(
        docs_df, recall=1 - 1e-7, pasted_passages=with_passages
    )
    assert_same_rows(
        collect_retained_words(result_df), plain_dedup(build_corpus(), with_passages)
    )


def test_removed_spans_leave_no_extra_whitespace_and_reference_source_doc(spark):
    shared_text = generate_text(60, 1)
    n_bytes = len(shared_text.encode())
    docs = [(7, shared_text), (8, f"é\n{shared_text}\nb"), (9, f" a {shared_text} c\n")]
    docs += [(None, shared_text), (1, None)]
    expected = [
        (7, shared_text, 0, []),
        (8, "é\nb", 60, [(3, 3 + n_bytes, 7)]),
        (9, " a c\n", 60, [(3, 3 + n_bytes, 7)]),
        (None, "", 60, [(0, n_bytes, 7)]),
        (1, None, 0, []),
    ]
    assert_same_rows(dedup_paragraphs(frame(spark, docs), threshold=0.99), expected)


def test_tuned_banding_meets_target_recall_at_threshold():
    banding = Banding.tuned(shingle_words=5, threshold=0.8, recall=0.99, max_hashes=100)
    assert (banding.n_bands, banding.n_rows) == (16, 6)
    # Truncating 104 words to 84 keeps 80 of 100 shingles, a Jaccard similarity of 0.8.
    texts = [
        " ".join(generate_text(104, n).split()[:size])
        for n in range(3_000)
        for size in (104, 84)
    ]
    words = Words(pa.array(texts))
    buckets = list(map(set, banding.buckets(words.hashes(), words.bounds).to_pylist()))
    assert (
        sum(bool(a & b) for a, b in zip(buckets[::2], buckets[1::2])) >= 0.985 * 3_000
    )
    assert not any(a & b for a, b in zip(buckets[1::2], buckets[2::2]))


def test_rejects_unachievable_recall():
    with pytest.raises(ValueError, match="recall"):
        Banding.tuned(5, 0.1, 0.999, 4)
