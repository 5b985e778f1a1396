"""Score text quality with a sparse rule ensemble compiled into Spark column expressions."""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    avg,
    broadcast,
    col,
    exp,
    greatest,
    length,
    lit,
    log1p,
    regexp_count,
    regexp_replace,
    size,
    split,
    struct,
    when,
)

from tallywick.arguments import require_at_least, require_positive
from tallywick.functions.draws import hashed_draw
from tallywick.llm.documents import with_document_key, restore_columns
from tallywick.llm.rule_learning import Rule, fit_rules
from tallywick.plans.evaluation import with_columns_no_pushdown


@dataclass(frozen=True)
class RuleEnsemble:
    """Model of the log odds of good quality: an intercept plus the weight of each matching rule."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, statistics: Column) -> Column:
        """Return the probability of good quality, given a struct of text statistics."""
        log_odds = lit(self.intercept)
        for rule, weight in self.weights.items():
            is_match = reduce(
                operator.and_, (condition.holds(statistics) for condition in rule)
            )
            log_odds += when(is_match, weight).otherwise(0.0)
        return 1 / (1 + exp(-log_odds))

    def __str__(self) -> str:
        by_magnitude = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        rules = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in by_magnitude
        )
        return "\n".join([f"{self.intercept:+.3f}", *rules])


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    n_trees: int = 40,
    max_depth: int = 3,
    penalty: float = 0.001,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble on the documents whose ``quality`` in ``labels`` is 0 or 1.

    Every path in ``n_trees`` boosted trees over the :func:`with_statistics` features is a candidate
    rule, and logistic regression with an L1 ``penalty`` selects a sparse subset. Training uses at
    most ``max_examples`` documents, sampled by id hash. Rows with a null id or any other label, and
    ids with conflicting labels, are excluded; duplicate ids count once. With no examples every text
    scores 0.5, and with a single class all texts get the same score.
    """
    require_at_least(1, max_examples=max_examples, n_trees=n_trees, max_depth=max_depth)
    require_positive(penalty=penalty)
    texts = with_document_key(docs).select("doc_id", "text")
    labeled = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .filter(col("quality").isin(0, 1))
        .join(texts.select("doc_id").distinct(), "doc_id")
    )
    # Downsample first so that, on a large table, each task doesn't send max_examples rows.
    sample_key = hashed_draw("doc_id", seed)
    downsampled = labeled.filter(sample_key * labeled.count() <= 2 * max_examples)
    sampled = downsampled.orderBy(sample_key, "doc_id").limit(max_examples)
    examples = (
        with_statistics(texts.join(broadcast(sampled), "doc_id"))
        .groupBy("doc_id", "quality")
        .agg(F.min("statistics").alias("statistics"))
        .select("doc_id", "quality", "statistics.*")
        .toArrow()
        .sort_by("doc_id")
    )
    features = {name: examples[name].to_numpy() for name in examples.column_names[2:]}
    quality = examples["quality"].to_numpy()
    return RuleEnsemble(
        *fit_rules(features, quality, n_trees, max_depth, penalty, seed)
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add a ``score`` between 0 and 1 to each row, computed from its text alone without a shuffle.

    Null or empty text is scored with all statistics equal to 0.
    """
    return restore_columns(_with_quality_score(docs, model), {"score": col("score")})


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float
) -> DataFrame:
    """Return the rows whose :func:`score_quality` score is at least ``min_score``, unchanged."""
    return restore_columns(
        _with_quality_score(docs, model).filter(col("score") >= min_score)
    )


def with_statistics(texts: DataFrame) -> DataFrame:
    """Add a ``statistics`` struct of language-agnostic features computed over the full ``text``."""
    temp_columns = {
        "words": array_remove(split("text", r"\s+"), ""),
        "lines": array_remove(split("text", "\n"), ""),
        "n_chars": length("text"),
    }
    n_words = size("words")
    n_lines = size("lines")
    n_chars = col("n_chars")

    def safe_ratio(count: Column, total: Column) -> Column:
        return count / greatest(total, lit(1))

    def count_matches(pattern: str) -> Column:
        return regexp_count("text", lit(pattern))

    def char_fraction(char_class: str) -> Column:
        return safe_ratio(
            n_chars - length(regexp_replace("text", f"{char_class}+", "")), n_chars
        )

    n_distinct = size(array_distinct("words"))
    statistics = {
        "n_words": n_words.cast("double"),
        "chars_per_word": safe_ratio(n_chars, n_words),
        "words_per_line": safe_ratio(n_words, n_lines),
        # Unlike the plain type-token ratio, the log ratio barely decreases with text length.
        "word_variety": log1p(n_distinct) / log1p(greatest(n_words, lit(1))),
        "repeated_line_share": safe_ratio(
            n_lines - size(array_distinct("lines")), n_lines
        ),
        "sentences_per_word": safe_ratio(count_matches(r"[.!?](?!\S)"), n_words),
        "upper_case_share": char_fraction(r"\p{Lu}"),
        "digit_share": char_fraction("[0-9]"),
        "symbol_share": char_fraction(r"[!#$%&*+<=>@\\^_{|}~]"),
    }
    stats_struct = struct(*(value.alias(name) for name, value in statistics.items()))
    stats_df = with_columns_no_pushdown(
        with_columns_no_pushdown(texts, temp_columns), {"statistics": stats_struct}
    )
    return stats_df.drop(*temp_columns)


def _with_quality_score(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    return with_statistics(with_document_key(docs)).withColumn(
        "score", model.score(col("statistics"))
    )
