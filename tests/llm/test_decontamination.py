import pytest

from tallywick.llm import decontamination
from tallywick.llm.decontamination import drop_contaminated, mark_contaminated
from tallywick.plans.side_tables import create_local_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_DOCS, frame, generate_text
from tests.measuring import measured

# These questions are synthetic and do not come from any real benchmark.
WORD_PROBLEM_TEMPLATE = (
    "{0} runs {3} {5} every morning and {1} runs {4} {5} after work. "
    "How many more {6} does {2} run than {7} friend?"
)
ORIGINAL_PROBLEM = WORD_PROBLEM_TEMPLATE.format(
    "Tom", "Ann", "Tom", 5, 3, "miles", "miles", "his"
)
LONG_ITEM_TEXT = generate_text(60, 1)
BOILERPLATE_PREFIX = (
    "which of the following statements about this passage is most accurate"
)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_PROBLEM),
    (1, ORIGINAL_PROBLEM),
    (2, LONG_ITEM_TEXT),
    (3, "name the seven hills of Rome"),
    (4, "A 12kg sack of flour costs $7.50 at the mill, so what do 3 such sacks cost?"),
    (None, generate_text(20, 2)),
    (5, "one"),
    (6, None),
    (7, ""),
]

# Each case is (document text, matched item IDs, exactly matched item IDs).
CASES = [
    (f"{generate_text(30, 3)} {ORIGINAL_PROBLEM} {generate_text(9, 4)}", [1], [1]),
    (ORIGINAL_PROBLEM.upper().replace(" ", " \n "), [1], [1]),
    (
        WORD_PROBLEM_TEMPLATE.format(
            "Mary Lou", "Émile", "Mary", "1,200", "twenty five", "km", "km", "her"
        ),
        [1],
        [],
    ),
    (
        WORD_PROBLEM_TEMPLATE.format("Bo", "Cy", "Bo", 9, 9, "meters", "meters", "his"),
        [1],
        [],
    ),
    (
        WORD_PROBLEM_TEMPLATE.format("Bo", "Cy", "Di", 8, 2, "meters", "meters", "his"),
        [],
        [],
    ),
    (
        WORD_PROBLEM_TEMPLATE.format("Bo", "Bo", "Bo", 8, 2, "meters", "meters", "his"),
        [],
        [],
    ),
    (
        WORD_PROBLEM_TEMPLATE.format("Bo", "Cy", "Bo", 8, 2, "meters", "hours", "his"),
        [],
        [],
    ),
    (
        "A 5 lb sack of flour costs €2 at the mill, so what do eleven such sacks cost?",
        [4],
        [],
    ),
    (" ".join(LONG_ITEM_TEXT.split()[10:23]), [2], [2]),
    (" ".join(LONG_ITEM_TEXT.split()[10:22]), [], []),
    (" ".join(LONG_ITEM_TEXT.split()[22:30]), [], []),
    (f"Quiz: Name the seven hills of Rome! {LONG_ITEM_TEXT}", [2, 3], [2, 3]),
    ("name the two hills of Lyon", [], []),
    (f"{generate_text(30_000, 5)} {generate_text(20, 2)}", [None], [None]),
    ("Tom Ann 5 miles " * 40, [], []),
]


def items(spark, rows):
    return create_local_df(spark, rows, "item_id bigint, text string")


def expected_rows():
    case_rows = [
        (n, text, bool(item_ids), item_ids, exact_ids)
        for n, (text, item_ids, exact_ids) in enumerate(CASES)
    ]
    return [*case_rows, *((*doc, False, [], []) for doc in EDGE_CASE_DOCS)]


@pytest.mark.usefixtures("any_size")
def test_flags_only_exact_matches_and_consistent_substitutions(spark):
    docs_df = frame(spark, [row[:2] for row in expected_rows()])
    assert_same_rows(
        mark_contaminated(docs_df, items(spark, BENCHMARK_ITEMS)), expected_rows()
    )


def test_saturated_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", 1)
    docs_df = frame(spark, [row[:2] for row in expected_rows()])
    assert_same_rows(
        mark_contaminated(docs_df, items(spark, BENCHMARK_ITEMS)), expected_rows()
    )


def test_drops_rows_by_text_regardless_of_doc_id(spark):
    docs_df = frame(
        spark,
        [
            (1, LONG_ITEM_TEXT),
            (1, "clean"),
            (None, LONG_ITEM_TEXT),
            (None, None),
            (2, "x"),
            (2, "x"),
        ],
    )
    expected = [(1, "clean"), (None, None), (2, "x"), (2, "x")]
    assert_same_rows(
        drop_contaminated(docs_df, items(spark, BENCHMARK_ITEMS)), expected
    )
    assert drop_contaminated(docs_df, items(spark, [])).count() == 6


def make_boilerplate_items(n_items):
    return [
        (n, f"{BOILERPLATE_PREFIX} {generate_text(10, 100 + n)}")
        for n in range(n_items)
    ]


@pytest.mark.usefixtures("any_size")
def test_boilerplate_prefix_counts_toward_item_with_matching_continuation(spark):
    benchmark = make_boilerplate_items(5)
    words = benchmark[3][1].split()
    texts = map(" ".join, [words[:13], words[:12], [*words[:11], "x", *words[11:19]]])
    marked_df = mark_contaminated(
        frame(spark, list(enumerate(texts))),
        items(spark, [*benchmark, (9, benchmark[3][1])]),
    )
    assert_same_rows(
        marked_df.select("doc_id", "item_ids"), [(0, [3, 9]), (1, []), (2, [])]
    )


def test_boilerplate_prefix_does_not_cause_join_explosion(spark):
    docs_df = frame(
        spark, [(n, f"{generate_text(5, n)} {BOILERPLATE_PREFIX}") for n in range(400)]
    )
    with measured(spark) as metrics:
        assert (
            drop_contaminated(
                docs_df, items(spark, make_boilerplate_items(400))
            ).count()
            == 400
        )
    assert metrics.rows_shuffled + metrics.rows_written < 400 * 400 / 2
