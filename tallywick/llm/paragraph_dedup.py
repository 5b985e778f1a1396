"""Remove long paragraphs that are near-duplicates of an earlier paragraph."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from tallywick.arguments import require_at_least
from tallywick.llm.components import with_component_leaders
from tallywick.llm.documents import (
    KEY,
    doc_id_from_order,
    with_document_key,
    restore_columns,
    join_results,
)
from tallywick.llm.minhash import Banding, find_similarity_edges
from tallywick.llm.scratch import ScratchDirectory, broadcast_if_small, stored
from tallywick.llm.shared_passages import (
    SPAN_SCHEMA,
    byte_spans,
    find_repeated_passages,
)
from tallywick.llm.words import (
    Words,
    sizes_to_bounds,
    concat_ranges,
    rebatch_by_text_size,
)
from tallywick.plans.evaluation import with_columns_no_pushdown

_POSITION_KEY = [*KEY, "start"]
_PARAGRAPH_SCHEMA = (
    f"{SPAN_SCHEMA}, n_words bigint, digest binary, buckets array<bigint>, text string"
)
_SPANS_TYPE = "array<struct<start bigint, stop bigint, source_id bigint>>"


def dedup_paragraphs(
    docs: DataFrame,
    min_words: int = 50,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    max_hashes: int = 100,
    pasted_passages: bool = True,
) -> DataFrame:
    """Deduplicate paragraphs in ``text``, and add ``n_removed_words`` and ``removed_spans``.

    A paragraph is a line with at least ``min_words`` words. Two paragraphs match if their shingles
    have a Jaccard similarity of at least ``threshold``. MinHash LSH finds each such pair with
    probability at least ``recall``, and every candidate pair is verified exactly. Only the earliest
    paragraph of each connected component is kept, ordered by document and then by position.

    Paragraph matching misses passages embedded in other text. With ``pasted_passages``, every run
    of at least ``min_words`` words that appears verbatim in an earlier document is also removed.

    Each span has ``start`` and ``stop`` byte offsets into the original text, and the ``source_id``
    of the document with the first occurrence; spans may overlap. Text without duplicates, including
    null or empty text, is unchanged. Every row is returned, even if all of its text is removed.
    """
    require_at_least(1, shingle_words=shingle_words)
    require_at_least(shingle_words, min_words=min_words)
    banding = Banding.tuned(shingle_words, threshold, recall, max_hashes)
    with ScratchDirectory(docs.sparkSession) as scratch:
        with ScratchDirectory(docs.sparkSession) as inner_scratch:
            spans = scratch.store(
                _find_duplicate_paragraphs(docs, banding, min_words, inner_scratch)
            )
        if pasted_passages:
            spans = spans.unionByName(find_repeated_passages(docs, min_words, scratch))
        span = struct("start", "stop", doc_id_from_order("source").alias("source_id"))
        spans_by_doc = spans.groupBy(*KEY).agg(
            sort_array(collect_set(span)).alias("spans")
        )
        stored_spans = stored(spans_by_doc, "repeated-spans")

    @arrow_udf("text string, n_removed_words bigint")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        deduped = [
            doc_spans and _remove_spans(text.as_py(), doc_spans)
            for text, doc_spans in zip(texts, spans.tolist())
        ]
        return pa.array(
            deduped, pa.struct({"text": pa.string(), "n_removed_words": pa.int64()})
        )

    affected_text = when(isnotnull("spans"), col("text"))
    deduped_docs = with_columns_no_pushdown(
        join_results(docs, stored_spans),
        {"cut": remove_spans_udf(affected_text, "spans")},
    )
    output_columns = {
        "text": coalesce("cut.text", "row.text"),
        "n_removed_words": coalesce("cut.n_removed_words", lit(0)),
        "removed_spans": coalesce("spans", array().cast(_SPANS_TYPE)),
    }
    return restore_columns(deduped_docs, output_columns)


def _find_duplicate_paragraphs(
    docs: DataFrame, banding: Banding, min_words: int, scratch: ScratchDirectory
) -> DataFrame:
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _extract_paragraphs(batch, banding, min_words)
            for batch in rebatch_by_text_size(batches)
        )

    extracted = (
        with_document_key(docs)
        .select(*KEY, "text")
        .mapInArrow(extract, _PARAGRAPH_SCHEMA)
    )
    paragraphs = scratch.store(
        extracted.withColumn("node", monotonically_increasing_id())
    )
    # Represent each group of exact duplicates by its earliest paragraph.
    earliest = F.min(struct(struct(*_POSITION_KEY).alias("first"), "node")).alias(
        "earliest"
    )
    nodes = scratch.store(
        paragraphs.groupBy("digest").agg(earliest).select("digest", "earliest.*")
    )
    exact_duplicates = scratch.store(
        paragraphs.select("node").join(nodes, "node", "anti")
    )
    distinct = paragraphs.join(broadcast_if_small(exact_duplicates), "node", "anti")

    leaders = with_component_leaders(
        nodes, find_similarity_edges(distinct, banding, scratch), scratch
    )
    return (
        paragraphs.join(scratch.store(leaders.select("digest", "leader")), "digest")
        .filter(struct(*_POSITION_KEY) != col("leader"))
        .select(*_POSITION_KEY, "stop", col("leader.doc_order").alias("source"))
    )


def _extract_paragraphs(
    docs: pa.RecordBatch, banding: Banding, min_words: int
) -> pa.RecordBatch:
    words = Words(docs["text"])
    line_ends = np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    n_words = np.diff(line_ends, prepend=0)
    ends = line_ends[n_words >= min_words]
    n_words = n_words[n_words >= min_words]
    starts = words.starts[ends - n_words]
    stops = words.stops[ends - 1]
    hashes = words.hashes()[concat_ranges(ends - n_words, n_words)]
    bounds = sizes_to_bounds(n_words)
    digests = [
        xxhash.xxh3_128_digest(hashes[start:stop]) for start, stop in pairwise(bounds)
    ]
    texts = [words.data[start:stop].tobytes() for start, stop in zip(starts, stops)]
    columns = {
        "n_words": n_words,
        "digest": pa.array(digests, pa.binary()),
        "buckets": banding.buckets(hashes, bounds),
        "text": pa.array(texts, pa.string()),
    }
    spans = byte_spans(docs, words, ends - n_words, ends)
    return pa.record_batch(dict(zip(spans.column_names, spans.columns)) | columns)


def _remove_spans(text: str, spans: list[dict[str, int]]) -> tuple[str, int]:
    """Return the text with ``spans`` removed, and the number of words removed.

    The remaining segments are joined by a newline if the gap contained one, otherwise by a space.
    """
    data, bounds = text.encode(), [0]
    for span in spans:
        if len(bounds) > 1 and not data[bounds[-1] : span["start"]].strip():
            bounds[-1] = max(bounds[-1], span["stop"])
        else:
            bounds += [span["start"], span["stop"]]
    parts = [data[start:stop] for start, stop in pairwise([*bounds, len(data)])]
    output = [parts[0]]
    for gap, next_part in zip(parts[1::2], parts[2::2]):
        left = output[-1].rstrip()
        right = next_part.lstrip()
        gap = output[-1][len(left) :] + gap + next_part[: len(next_part) - len(right)]
        separator = b"\n" if b"\n" in gap else b" "
        output[-1:] = [left, separator if left and right else b"", right]
    return b"".join(output).decode(), sum(len(gap.split()) for gap in parts[1::2])
