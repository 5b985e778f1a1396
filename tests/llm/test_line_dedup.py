import random
from fractions import Fraction

import pytest

from tallywick.llm import line_dedup, scratch
from tallywick.llm.line_dedup import dedup_lines
from tests.comparing import assert_same_rows, get_final_plan
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    frame,
    deduplicate_and_sort,
    generate_text,
    mutate_text,
    words_of,
)


def generate_mutated_lines(seed):
    """Generate documents made of near-duplicate lines of varying lengths."""
    rng = random.Random(seed)
    vocabulary = [f"w{n}" for n in range(600)]
    lines = [
        rng.sample(vocabulary[: 3 * size], size)
        for size in (1, 2, 4, 5, 9, 20, 60, 66, 190)
    ]
    for _ in range(350):
        words = rng.choice(lines)
        max_edits = len(words) // 5 + 1
        retained_words = rng.sample(
            words, max(1, len(words) - rng.randint(0, max_edits))
        )
        lines.append(
            retained_words + rng.choices(vocabulary, k=rng.randint(0, max_edits))
        )
    rng.shuffle(lines)
    return [(n, "\n".join(map(" ".join, lines[n::90]))) for n in range(90)]


def reference_dedup(docs, threshold):
    seen_word_sets = []
    results = {}
    min_jaccard = Fraction(str(threshold))
    for doc_id, text in deduplicate_and_sort(docs):
        lines, removed = (text or "").split("\n"), []
        for line_no, words in enumerate(map(set, map(words_of, lines))):
            if words and any(
                len(words & other) >= min_jaccard * len(words | other)
                for other in seen_word_sets
            ):
                removed.append(line_no)
            seen_word_sets.append(words)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results[doc_id, text] = (doc_id, deduped_text if removed else text, removed)
    return [results[doc] for doc in docs]


@pytest.fixture
def stored_frames(monkeypatch):
    """Record the columns, final plan and row count of every materialized DataFrame."""
    writes = []
    write_and_read = scratch._write_and_read

    def record_write(df, *args):
        writes.append((df.columns, get_final_plan(df), df.count()))
        return write_and_read(df, *args)

    monkeypatch.setattr(scratch, "_write_and_read", record_write)
    return writes


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_matches_brute_force(spark, threshold):
    docs = [*generate_mutated_lines(1), *EDGE_CASE_DOCS]
    assert_same_rows(
        dedup_lines(frame(spark, docs), threshold), reference_dedup(docs, threshold)
    )


def test_threshold_is_inclusive_and_removed_lines_still_match(spark):
    docs = [
        (3, "a b c d e f\n\nx"),
        (1, "a b c d"),
        (2, "e d c b a\r"),
        (None, "x\ny\n y\t"),
    ]
    expected = [(1, "a b c d", []), (2, "", [0]), (3, "\nx", [0]), (None, "y", [0, 2])]
    assert_same_rows(dedup_lines(frame(spark, docs)), expected)


def test_near_duplicate_cluster_needs_few_candidate_pairs_and_no_python_udfs(
    spark, stored_frames
):
    docs = [(n, mutate_text(generate_text(60, 1), 1, n)) for n in range(600)]
    result_df = dedup_lines(frame(spark, docs))
    assert [row.doc_id for row in result_df.collect() if row.text] == [0]
    assert (
        sum(n_rows for columns, _, n_rows in stored_frames if "one_id" in columns)
        < 10 * 600
    )
    plans = "".join(
        [get_final_plan(result_df), *(plan for _, plan, _ in stored_frames)]
    )
    for operator_name in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop"):
        assert operator_name not in plans


def test_word_frequency_lookup_is_not_copied_to_each_row(spark):
    with scratch.ScratchDirectory(spark) as scratch_dir:
        lines_df = scratch_dir.store(
            line_dedup._get_distinct_lines(frame(spark, [(1, "a b")]))
        )
        plan = get_final_plan(
            line_dedup._SimilarityJoin(lines_df, 0.8, scratch_dir)._prefixed_sets()
        )
    assert " AS levels" not in plan


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        dedup_lines(frame(spark, []), 0)
