import random

import pytest
from pyspark.sql.functions import lit

from tallywick.llm.chat import (
    parse_turns,
    build_prefix_target_examples,
    extract_target_text,
)
from tallywick.plans.side_tables import create_local_df
from tests.comparing import assert_same_rows, get_final_plan

# All chat turns in these tests are synthetic.
TEXT_FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<|nl|>",
    "assistant",
    *"<|\\\n $😀",
    "<\\|",
]


def create_turns_df(spark, rows):
    return create_local_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def parse_examples(examples):
    return examples.select(
        "conv_id", "n_turns", parse_turns("text"), extract_target_text(), "is_whole"
    )


def test_builds_one_example_per_reply_with_all_prior_turns(spark):
    rows = [(1, 3, "assistant", "Bye"), (1, 0, "user", "Hi"), (1, 1, "assistant", "Yo")]
    first_text = "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nYo<|im_end|>\n"
    second_text = f"{first_text}<|im_start|>assistant\nBye<|im_end|>\n"
    expected = [
        (1, 2, first_text, first_text.index("Yo"), 2, False),
        (1, 3, second_text, second_text.index("Bye"), 3, False),
    ]
    unanswered = [(1, 4, "user", "?"), (2, 0, "user", "")]
    examples = build_prefix_target_examples(create_turns_df(spark, rows + unanswered))
    assert_same_rows(examples, expected)
    targets_with_end_token = build_prefix_target_examples(
        create_turns_df(spark, rows), train_on_end=True
    ).select(extract_target_text())
    assert_same_rows(targets_with_end_token, [("Yo<|im_end|>",), ("Bye<|im_end|>",)])


def test_special_tokens_in_content_cannot_inject_turns(spark):
    rng = random.Random(1)

    def generate_adversarial_text():
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(6)))

    conversations = [
        [
            (
                rng.choice(["assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(1 + conv_id % 5)
        ]
        for conv_id in range(300)
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    expected = [
        (
            conv_id,
            n_turns,
            turns[:n_turns],
            text if role == "assistant" else "",
            n_turns == len(turns),
        )
        for conv_id, turns in enumerate(conversations)
        for n_turns, (role, text) in enumerate(turns, start=1)
        if role == "assistant" or n_turns == len(turns)
    ]
    examples = build_prefix_target_examples(
        create_turns_df(spark, rows[::-1]), keep_unanswered=True
    )
    assert_same_rows(parse_examples(examples), expected)


def test_handles_nulls_ties_duplicates_long_text_and_extra_columns(spark):
    long_text = "word " * 200_000
    rows = [
        (None, None, "assistant", long_text),
        (None, 1, "user", None),
        (None, 1, None, "b"),
    ]
    conflicting_columns = dict.fromkeys(
        ["all", "rendered", "n_turns", "loss_start"], lit("x")
    )
    examples = build_prefix_target_examples(
        create_turns_df(spark, [*rows, rows[-1]]).withColumns(conflicting_columns)
    )
    expected_turns = [("", "b"), ("", "b"), ("user", ""), ("assistant", long_text)]
    assert_same_rows(
        parse_examples(examples), [(None, 4, expected_turns, long_text, True)]
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, 0, "assistant", "ok"), (2, 0, "assistant", "ok")]]
)
def test_plan_has_at_most_one_shuffle_and_no_python_udfs(spark, rows):
    examples = build_prefix_target_examples(create_turns_df(spark, rows))
    plan = get_final_plan(examples)
    assert examples.count() == len(rows)
    assert plan.count("Exchange") <= 1 and "Python" not in plan and "Arrow" not in plan
