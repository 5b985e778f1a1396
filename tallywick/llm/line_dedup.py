"""Remove near-duplicate lines with an exact set-similarity join, using only Spark SQL.

The join is PPJoin (Xiao et al., 2008). With words sorted rarest first, two lines can reach the
threshold only if their prefixes share a word, so only prefix words are joined. Candidate pairs
are pruned by length, positional and bitmap filters (the last from Sandes et al., 2020), then
verified against the full word sets. None of the filters produces false negatives.
"""

from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_position,
    array_remove,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    element_at,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    log2,
    ltrim,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallywick.llm.documents import (
    KEY,
    with_document_key,
    restore_columns,
    join_results,
)
from tallywick.llm.scratch import ScratchDirectory, broadcast_if_small, stored
from tallywick.plans.evaluation import with_columns_no_pushdown

# Number of hash buckets for word counts, which bounds the frequency table sent to each task.
# Any word order gives the same result; a better one only produces fewer candidate pairs.
RARITY_CELLS = 1 << 20
# Minimum size of a group of similar-length lines whose prefixes end in the same word. Its earliest
# line is compared with all others first, which resolves large near-duplicate groups in linear time.
CROWD = 12
# For each multiple of this many words, the prefix and the required prefix overlap grow by one.
WORDS_PER_EXTRA = 64

_HASH_BITS = 56
_LEVELS_PER_DOUBLING = 2.5
_SIZE_CLASS_RATIO = 1.25
_WIDE_BITMAP_FROM = 88
_OTHER_SPACES = "\t\v\f\r"


def dedup_lines(docs_df: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove lines that match an earlier line from ``text``, and list them in ``removed_lines``.

    Two lines match if their word sets have a Jaccard similarity of at least ``threshold``. The
    earlier line may be in a preceding document or the same one, and counts even if it is itself
    removed. Line numbers are zero-based. Blank lines are kept, and a text with no duplicates,
    including a null or empty one, is unchanged. Every row is returned, even if no lines remain.

    Exact duplicates are merged before the join, and large near-duplicate groups are compared with
    one representative each, so neither causes a quadratic number of pairs.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold!r}")
    with ScratchDirectory(docs_df.sparkSession, zstd_level=1) as scratch:
        lines_df = scratch.store(_get_distinct_lines(docs_df))
        duplicate_ids_df = _SimilarityJoin(lines_df, threshold, scratch).later_matches()
        retained_df = lines_df.join(
            broadcast_if_small(duplicate_ids_df), "line_id", "anti"
        ).select("first.*")
        retained_by_doc_df = stored(
            retained_df.groupBy(*KEY).agg(collect_list("line_no").alias("kept")),
            "lines",
        )

    joined_df = with_columns_no_pushdown(
        join_results(docs_df, retained_by_doc_df), {"lines": split("text", "\n")}
    )
    line_indices = sequence(lit(0), F.size("lines") - 1)
    nonblank_indices = F.filter(
        line_indices, lambda index: _has_word(get("lines", index))
    )
    joined_df = with_columns_no_pushdown(
        joined_df, {"cut": array_except(nonblank_indices, coalesce("kept", array()))}
    )
    retained_lines = transform(
        array_except(line_indices, "cut"), lambda index: get("lines", index)
    )
    text = when(F.size("cut") > 0, concat_ws("\n", retained_lines)).otherwise(
        col("row.text")
    )
    return restore_columns(joined_df, {"text": text, "removed_lines": col("cut")})


class _SimilarityJoin:
    """Self-join of materialized distinct lines. Integer bounds keep threshold ties exact."""

    def __init__(self, lines: DataFrame, threshold: float, scratch: ScratchDirectory):
        self._lines, self._scratch = lines, scratch
        self._shared, self._all = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )

    def later_matches(self) -> DataFrame:
        """Return the ``line_id`` of every line that matches an earlier one."""
        materialize = self._scratch.store
        sets_df = materialize(self._prefixed_sets())
        representative_ids_df = broadcast_if_small(
            materialize(_get_group_representatives(sets_df))
        )
        representative_postings_df = materialize(
            _build_postings(
                sets_df.join(representative_ids_df, "line_id", "semi"), col("prefix")
            )
        )
        duplicate_ids_df = self._verified(
            self._hits_with_earlier(sets_df, representative_postings_df)
        )

        # Skip pairs of known duplicates, but index them: one may be an unresolved line's only match.
        duplicate_lookup_df = broadcast_if_small(duplicate_ids_df)
        duplicate_postings_df = materialize(
            _build_postings(
                sets_df.join(duplicate_lookup_df, "line_id", "semi"), col("prefix")
            )
        )
        unresolved_df = sets_df.join(duplicate_lookup_df, "line_id", "anti")
        candidates_df = self._hits_within(unresolved_df).union(
            self._hits_with_earlier(unresolved_df, duplicate_postings_df)
        )
        return duplicate_ids_df.union(self._verified(candidates_df))

    def _prefixed_sets(self) -> DataFrame:
        """Compute each line's set ``size``, its bitmaps, and the ``prefix`` of its rarest words.

        Each word is encoded as an integer: its bucket's frequency level, followed by its hash.
        """

        def to_sort_key(word_hash: Column) -> Column:
            level = coalesce(
                col("levels")[_rarity_cell(word_hash)].cast("bigint"), lit(0)
            )
            truncated_hash = shiftrightunsigned(word_hash, 64 - _HASH_BITS)
            return shiftleft(level, _HASH_BITS).bitwiseOR(truncated_hash)

        # Higher-order functions are interpreted, so keep the other steps separate to allow codegen.
        hashes = transform(split("line", " "), lambda word: xxhash64(word))
        words_df = self._lines.select(
            "line_id", "first.doc_order", hashes.alias("words")
        )
        nonempty_words = array_remove("words", xxhash64(lit("")))
        words_df = with_columns_no_pushdown(
            words_df, {"words": array_distinct(nonempty_words)}
        )
        # The scalar subquery is inlined into the one expression that uses it, not copied to rows.
        levels = self._scratch.store(_compute_rarity_levels(self._lines)).scalar()
        words_df = words_df.withColumn("levels", levels).withColumn(
            "words", transform("words", to_sort_key)
        )
        sorted_words_df = with_columns_no_pushdown(
            words_df.drop("levels"), {"words": sort_array("words")}
        )
        size = F.size("words").cast("bigint")
        prefix_length = (
            size
            - _ceil_div(size * self._shared, self._all)
            + 1
            + _extra_prefix_length(size)
        )
        upper_bitmap_words = F.filter("words", lambda word: word.bitwiseAND(64) != 0)
        return sorted_words_df.select(
            "line_id",
            "doc_order",
            size.alias("size"),
            _parity_bitmap(col("words")).alias("bits"),
            when(size >= _WIDE_BITMAP_FROM, _parity_bitmap(upper_bitmap_words)).alias(
                "upper_bits"
            ),
            F.slice("words", 1, prefix_length.cast("int")).alias("prefix"),
        )

    def _hits_within(self, sets_df: DataFrame) -> DataFrame:
        """Find candidates by self-join; a pair's smaller line needs only a shorter index prefix."""
        size, prefix = col("size"), col("prefix")
        min_overlap = _ceil_div(2 * size * self._shared, self._shared + self._all)
        head_length = (size - min_overlap + 1 + _extra_prefix_length(size)).cast("int")
        heads_df = _build_postings(sets_df, F.slice(prefix, 1, head_length))
        tails_df = _build_postings(
            sets_df, F.slice(prefix, head_length + 1, F.size(prefix))
        )
        head_candidates_df = self._hits(
            heads_df, heads_df, col("a.line_id") < col("b.line_id")
        )
        return head_candidates_df.union(
            self._hits(tails_df, heads_df, col("a.size") > col("b.size"))
        )

    def _hits_with_earlier(
        self, sets_df: DataFrame, postings_df: DataFrame
    ) -> DataFrame:
        may_be_later = col("a.doc_order") >= col("b.doc_order")
        probes_df = _build_postings(sets_df, col("prefix"))
        return self._hits(probes_df, broadcast_if_small(postings_df), may_be_later)

    def _hits(
        self, probes_df: DataFrame, postings_df: DataFrame, join_condition: Column
    ) -> DataFrame:
        """Return a row per shared word of pairs passing the length, position and bitmap filters."""
        min_size = least("a.size", "b.size")
        max_size = greatest("a.size", "b.size")
        total_size = col("a.size") + col("b.size")
        xor_bits = col("a.bits").bitwiseXOR(col("b.bits"))
        xor_upper_bits = coalesce(
            col("a.upper_bits").bitwiseXOR(col("b.upper_bits")), lit(0)
        )
        hamming_distance = bit_count(xor_bits.bitwiseXOR(xor_upper_bits)) + bit_count(
            xor_upper_bits
        )
        passes_filters = (
            (min_size * self._all >= max_size * self._shared)
            & self._is_enough(
                least("a.n_left", "b.n_left") + _extra_prefix_length(min_size),
                total_size,
            )
            & self._is_enough(total_size - hamming_distance, 2 * total_size)
        )
        same_word = expr("a.word = b.word AND a.line_id != b.line_id")
        min_overlap = least(
            1 + _extra_prefix_length(min_size),
            _ceil_div(max_size * self._shared, self._all),
        )
        return (
            probes_df.alias("a")
            .join(postings_df.alias("b"), same_word & join_condition & passes_filters)
            .select(
                least("a.line_id", "b.line_id").alias("one_id"),
                greatest("a.line_id", "b.line_id").alias("other_id"),
                total_size.alias("sizes"),
                min_overlap.alias("n_needed"),
            )
        )

    def _verified(self, candidates_df: DataFrame) -> DataFrame:
        """Verify pairs with enough prefix overlap and return each match's later ``line_id``."""
        materialize = self._scratch.store
        counts_df = candidates_df.groupBy(*candidates_df.columns).count()
        pairs_df = materialize(
            counts_df.filter("count >= n_needed").select("one_id", "other_id", "sizes")
        )
        ids_df = materialize(
            pairs_df.selectExpr(
                "explode(array(one_id, other_id)) AS line_id"
            ).distinct()
        )
        candidate_lines_df = materialize(
            self._lines.join(broadcast_if_small(ids_df), "line_id", "semi")
        )
        for side in ("one", "other"):
            side_df = candidate_lines_df.select(
                col("line_id").alias(f"{side}_id"), struct("*").alias(side)
            )
            pairs_df = pairs_df.join(side_df, f"{side}_id")
        shared_words = array_intersect(split("one.line", " "), split("other.line", " "))
        overlap = F.size(array_remove(shared_words, "")).cast("bigint")
        matches_df = pairs_df.filter(self._is_enough(overlap, col("sizes")))
        later_id = when(col("one.first") > col("other.first"), col("one_id"))
        return materialize(
            matches_df.select(
                later_id.otherwise(col("other_id")).alias("line_id")
            ).distinct()
        )

    def _is_enough(self, overlap: Column, sizes: Column) -> Column:
        return overlap * (self._shared + self._all) >= sizes * self._shared


def _get_distinct_lines(docs_df: DataFrame) -> DataFrame:
    """Return each distinct space-separated ``line``, its ``first`` occurrence and a ``line_id``."""
    lines_df = with_document_key(docs_df).select(
        *KEY, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    line = col("line")
    has_other_whitespace = reduce(or_, map(line.contains, _OTHER_SPACES))
    normalized_line = when(
        has_other_whitespace, regexp_replace(line, r"\s", " ")
    ).otherwise(line)
    return (
        lines_df.filter(_has_word(line))
        .groupBy(normalized_line.alias("line"))
        .agg(F.min(struct(*KEY, "line_no")).alias("first"))
        .withColumn("line_id", monotonically_increasing_id())
    )


def _compute_rarity_levels(lines: DataFrame) -> DataFrame:
    """Return one row with an array of log-scaled word counts, indexed by hash bucket."""
    words_df = lines.select(explode(split("line", " ")).alias("word"))
    buckets_df = lines.sparkSession.range(RARITY_CELLS).toDF("cell")
    nonzero_counts_df = words_df.groupBy(
        _rarity_cell(xxhash64("word")).alias("cell")
    ).count()
    counts_df = buckets_df.join(nonzero_counts_df, "cell", "left")
    level = coalesce(floor(log2("count") * _LEVELS_PER_DOUBLING), lit(0))
    packed_levels = sort_array(collect_list(shiftleft("cell", 8) + level))
    levels = transform(
        packed_levels, lambda packed: packed.bitwiseAND(0xFF).cast("tinyint")
    )
    return counts_df.agg(levels.alias("levels"))


def _get_group_representatives(sets_df: DataFrame) -> DataFrame:
    """Return a ``line_id`` from the earliest document in each group of at least ``CROWD`` lines."""
    size_class = floor(log(_SIZE_CLASS_RATIO, "size"))
    return (
        sets_df.groupBy(element_at("prefix", -1), size_class)
        .agg(
            count("*").alias("n_lines"), min_by("line_id", "doc_order").alias("line_id")
        )
        .filter(col("n_lines") >= CROWD)
        .select("line_id")
        .distinct()
    )


def _build_postings(sets_df: DataFrame, words: Column) -> DataFrame:
    """Explode a prefix slice into one row per ``word``; ``n_left`` counts it and all later words."""
    slice_offset = array_position("prefix", get(words, 0)) - 1
    slices_df = sets_df.withColumns(
        {"part": words, "n_left": col("size") - slice_offset}
    )
    return (
        slices_df.select("*", posexplode("part").alias("place", "word"))
        .withColumn("n_left", col("n_left") - col("place"))
        .drop("prefix", "part", "place")
    )


def _parity_bitmap(words: Column) -> Column:
    """Build a 64-bit XOR bitmap. Hamming distance is a lower bound on how many words differ."""

    def flip_bit(bitmap: Column, word: Column) -> Column:
        bit_index = word.bitwiseAND(63).cast("int")
        return bitmap.bitwiseXOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit_index)
        )

    return aggregate(words, lit(0).cast("bigint"), flip_bit)


def _has_word(line: Column) -> Column:
    return ltrim(line, lit(f" {_OTHER_SPACES}")) != ""


def _rarity_cell(word_hash: Column) -> Column:
    return word_hash.bitwiseAND(RARITY_CELLS - 1)


def _extra_prefix_length(size: Column) -> Column:
    return call_function("div", size, lit(WORDS_PER_EXTRA))


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend + divisor - 1, lit(divisor))
