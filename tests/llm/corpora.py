"""Small synthetic corpora and pure Python reference implementations for the operator tests."""

import random
import re
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallywick.plans.side_tables import create_local_df

Docs = list[tuple[int | None, str | None]]

_SYLLABLES = "ka lo mi ne su ta ri vo ün çe".split()


def generate_text(n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def mutate_text(text: str, n_changes: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_DOCS: Docs = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "one"),
    (9005, "Two  WORDS\n\n"),
    (9006, "no\u00a0break \u2028 😀 İstanbul \x00 日本語 e\u0301"),
    (9007, generate_text(30, 9007)),
    (9007, generate_text(30, 9007)),
    (9008, generate_text(12, 9008)),
    (9008, generate_text(14, 9009)),
    (None, generate_text(25, 9010)),
    (None, None),
    (-(2**63), generate_text(9, 9011)),
    (9012, generate_text(25_000, 9012)),
]


def frame(spark: SparkSession, docs: Iterable[Sequence]) -> DataFrame:
    return create_local_df(spark, docs, "doc_id bigint, text string").coalesce(3)


def words_of(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def make_shingles(words: Sequence[str], shingle_size: int) -> list[tuple[str, ...]]:
    return list(zip(*(words[offset:] for offset in range(shingle_size))))


def deduplicate_and_sort(docs: Docs) -> Docs:
    """Return the distinct documents sorted by ID, with null IDs last."""
    return sorted(dict.fromkeys(docs), key=lambda doc: (doc[0] is None, doc[0] or 0))


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
