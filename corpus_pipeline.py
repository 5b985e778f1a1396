"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR NEW_TABLE

Each stage takes the previous stage's output and the data directory containing the labels and the
benchmark. All stages except the last preserve the input columns, including extra ones. Null text
is treated as empty, rows with a null id sort last, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tallywick.jobs.cli import create_session
from tallywick.llm.decontamination import drop_contaminated
from tallywick.llm.documents import with_document_key, restore_columns
from tallywick.llm.line_dedup import dedup_lines
from tallywick.llm.quality import drop_low_quality
from tallywick.llm.queries import MIN_QUALITY_SCORE, pack_and_list_pieces, quality_model
from tallywick.llm.scratch import stored
from tallywick.llm.simhash import drop_near_duplicates
from tallywick.llm.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows below the quality threshold, using a model trained on the labels in ``sf_dir``."""
    return drop_low_quality(docs, quality_model(spark, sf_dir), MIN_QUALITY_SCORE)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents this leaves blank.

    ``n_chars`` is recomputed when the text changes. Duplicate rows are treated identically.
    """
    deduped_df = dedup_lines(
        with_document_key(docs).select("doc_id", "row.text", "row"), threshold=0.8
    )
    is_changed = size("removed_lines") > 0
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = when(is_changed, length("text")).otherwise(
            col("row.n_chars")
        )
    return restore_columns(
        deduped_df.filter(~is_changed | col("text").rlike(r"\S")), updated_columns
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest row per SimHash near-duplicate group. Texts with no words share a group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing a benchmark item from ``sf_dir``, even with its values changed."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return their segments with their ids."""
    return pack_and_list_pieces(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack documents."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("table", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(create_session(), arguments.data_dir).write.parquet(arguments.table)
