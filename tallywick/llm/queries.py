"""Queries that run the text operators with production settings on tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    crc32,
    format_string,
    inline,
    length,
    lit,
    regexp_replace,
    size,
    split,
    substr,
)

from tallywick.llm.decontamination import mark_contaminated
from tallywick.llm.line_dedup import dedup_lines
from tallywick.llm.packing import pack_documents
from tallywick.llm.paragraph_dedup import dedup_paragraphs
from tallywick.llm.quality import RuleEnsemble, fit_quality_rules, score_quality
from tallywick.llm.repetition import check_repetition
from tallywick.llm.simhash import simhash_groups
from tallywick.llm.tables import read_table
from tallywick.llm.token_files import read_token_files, write_token_files
from tallywick.llm.tokenizing import resolve_tokenizer_path
from tallywick.plans.workspace import new_scratch_path

MIN_QUALITY_SCORE = 0.3


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document, verbatim or with different values."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return mark_contaminated(_read_texts(spark, data_dir), benchmark).drop("text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2048-token sequences."""
    return pack_and_list_pieces(_read_texts(spark, data_dir)).drop("ids")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups = simhash_groups(
        _read_texts(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality, predicted label and holdout flag."""
    scored = score_quality(_read_texts(spark, data_dir), quality_model(spark, data_dir))
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's length and repetition metrics, and whether it passes their filters."""
    checked = check_repetition(_read_texts(spark, data_dir), min_words=8)
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    counts = {
        "word_chars": length(regexp_replace(text, r"\s+", "")),
        "n_symbols": length(text) - length(regexp_replace(text, "[#*$%&|<>]+", "")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
    }
    failed = (col("n_words") < 20) | (100 * col("n_repeat_words") > 30 * col("n_words"))
    return checked.select(
        "doc_id",
        "n_words",
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & col("kept")).alias("kept"),
        "covered_fraction",
        "longest_repeat",
    )


def texts_without_repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long paragraphs and passages that duplicate earlier ones from each document."""
    deduped = dedup_paragraphs(_read_texts(spark, data_dir))
    return deduped.withColumn("has_repeats", col("n_removed_words") > 0)


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that have at least 80% word overlap with an earlier line from each document."""
    deduped = dedup_lines(_read_texts(spark, data_dir), threshold=0.8)
    return deduped.withColumn("n_removed_lines", size("removed_lines"))


def token_stream_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to Huffman-coded files, read them back, and checksum each document."""
    path = new_scratch_path(spark, "token-files")
    write_token_files(
        _read_texts(spark, data_dir),
        path,
        resolve_tokenizer_path("byte_bpe_50k.json"),
        end_id=0,
    )
    return (
        read_token_files(spark, path).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Fit quality rules on the labels in ``data_dir``, holding out 20% of them."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_quality_rules(_read_texts(spark, data_dir), labels)


def pack_and_list_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents and return one row per piece, with its slice of the sequence's ``ids``."""
    sequences = pack_documents(
        docs, resolve_tokenizer_path("word_bpe_49k.json"), end_id=1, capacity=2048
    )
    ids = substr(
        "ids", (4 * col("offset") + 1).cast("int"), (4 * col("length")).cast("int")
    )
    return sequences.select("sequence_id", "ids", inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        crc32(ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        ids.alias("ids"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
