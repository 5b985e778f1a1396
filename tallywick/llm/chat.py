"""Convert conversations into one training example per assistant reply, using only Spark SQL.

A turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. Roles and texts are escaped by
inserting a backslash after every ``<`` followed by ``|`` or a backslash, which prevents special
token injection and is fully reversible. A newline within a role is encoded as ``<|nl|>``.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    inline,
    isnull,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
_NEWLINE_TOKEN = "<|nl|>"


def build_prefix_target_examples(
    turns_df: DataFrame,
    target_role: str = "assistant",
    train_on_end: bool = False,
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one example per reply from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    An example's ``text`` contains the first ``n_turns`` turns of conversation ``conv_id``, ending
    with a ``target_role`` turn. The loss mask covers only that reply: ``loss_length`` code points
    from the zero-based offset ``loss_start``, including the end marker if ``train_on_end`` is set.
    ``is_whole`` is true if no turn follows. With ``keep_unanswered``, a conversation that ends
    with another role gets a final example with all its turns and an empty mask.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces no examples.

    Each turn is shuffled once, and examples are generated one at a time after that shuffle. A
    conversation must fit in a single row, because its last example contains all of it.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    sortable_turn = struct(
        isnull("turn"), "turn", role.alias("role"), text.alias("text")
    )
    sorted_turns = sort_array(collect_list(sortable_turn))
    conversations_df = turns_df.groupBy("conv_id").agg(sorted_turns.alias("all"))

    def build_turn_metadata(turn: Column, index: Column) -> Column:
        return struct(
            (index + 1).alias("n_turns"),
            (turn["role"] == target_role).alias("is_reply"),
            length(escape(turn["text"])).alias("n_chars"),
        )

    prefixes_df = conversations_df.select(
        "conv_id",
        transform("all", _render_turn).alias("rendered"),
        transform("all", build_turn_metadata).alias("endings"),
    ).select("conv_id", "rendered", inline("endings"))
    is_reply = col("is_reply")
    is_last_turn = col("n_turns") == size("rendered")
    examples_df = prefixes_df.filter(
        is_reply | (is_last_turn & lit(keep_unanswered))
    ).withColumn("text", concat_ws("", F.slice("rendered", 1, col("n_turns"))))
    loss_length = col("n_chars") + (len(TURN_END) if train_on_end else 0)
    return examples_df.select(
        "conv_id",
        "n_turns",
        "text",
        (length("text") - col("n_chars") - len(f"{TURN_END}\n")).alias("loss_start"),
        when(is_reply, loss_length).otherwise(0).alias("loss_length"),
        is_last_turn.alias("is_whole"),
    )


def parse_turns(example: Column | str) -> Column:
    """Parse a rendered example into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        body = substring_index(turn, TURN_END, 1)
        role = substring_index(body, "\n", 1)
        return struct(
            unescape(replace(role, lit(_NEWLINE_TOKEN), lit("\n"))).alias("role"),
            unescape(substr(body, length(role) + 2)).alias("text"),
        )

    segments = split(example, re.escape(TURN_START))
    return transform(F.filter(segments, lambda _, index: index > 0), parse_turn)


def extract_target_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(substr("text", col("loss_start") + 1, col("loss_length")))


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(?=[|\\])", r"<\\")


def unescape(text: Column) -> Column:
    return replace(text, lit("<\\"), lit("<"))


def _render_turn(turn: Column) -> Column:
    role = replace(escape(turn["role"]), lit("\n"), lit(_NEWLINE_TOKEN))
    parts = lit(TURN_START), role, lit("\n"), escape(turn["text"]), lit(f"{TURN_END}\n")
    return concat(*parts)
