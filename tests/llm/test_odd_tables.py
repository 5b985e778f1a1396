"""Test every document operator and pipeline stage with extra columns and empty input."""

import pytest
from pyspark.sql.functions import create_map, lit

import corpus_pipeline
from tallywick.llm.decontamination import mark_contaminated
from tallywick.llm.paragraph_dedup import dedup_paragraphs
from tallywick.llm.quality import RuleEnsemble, score_quality
from tallywick.llm.repetition import check_repetition
from tallywick.llm.tables import read_table
from tests.llm.corpora import EDGE_CASE_DOCS, frame

STEPS = dict(corpus_pipeline.STAGES) | {
    "paragraphs": lambda spark, docs_df, data_dir: dedup_paragraphs(docs_df),
    "repetition": lambda spark, docs_df, data_dir: check_repetition(docs_df),
    "score": lambda spark, docs_df, data_dir: score_quality(
        docs_df, RuleEnsemble(0.0, {})
    ),
    "marks": lambda spark, docs_df, data_dir: mark_contaminated(
        docs_df, read_table(spark, data_dir, "benchmark")
    ),
}
OVERWRITTEN_COLUMNS = {
    "repetition": {"kept"},
    "score": {"score"},
    "marks": {"item_ids"},
}
CONFLICTING_COLUMNS = """row doc_order text_hash node count first leader line lines kept cut spans found words
    statistics score item_ids removed_lines start ids shard a.b""".split()


@pytest.mark.parametrize("name", STEPS)
def test_extra_columns_pass_through_despite_name_conflicts(spark, data_dirs, name):
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, lit("own")) | {
        "tags": create_map(lit(1), lit(2))
    }
    docs_df = frame(spark, EDGE_CASE_DOCS).withColumns(
        extra_columns | {"n_chars": lit(None).cast("bigint")}
    )
    result_df = STEPS[name](spark, docs_df, data_dirs["generated"])
    rows = result_df.collect()
    assert rows
    if name == "packing":
        assert sum(row.start == 0 for row in rows) == len(EDGE_CASE_DOCS)
        return
    assert result_df.columns[: len(docs_df.columns)] == docs_df.columns
    assert {(row.doc_id, row.text) for row in rows} <= set(EDGE_CASE_DOCS)
    changed_columns = {
        column for row in rows for column in CONFLICTING_COLUMNS if row[column] != "own"
    }
    assert changed_columns == OVERWRITTEN_COLUMNS.get(name, set())


@pytest.mark.parametrize("name", STEPS)
def test_empty_input_returns_no_rows(spark, data_dirs, name):
    assert STEPS[name](spark, frame(spark, []), data_dirs["generated"]).collect() == []
