import numpy as np
import pytest

from tallywick.llm import quality
from tallywick.llm.quality import drop_low_quality, fit_quality_rules, score_quality
from tallywick.llm.rule_learning import fit_rules, fit_lasso_logistic
from tallywick.plans.side_tables import create_local_df
from tests.comparing import get_final_plan
from tests.llm.corpora import EDGE_CASE_DOCS, frame, generate_text


def generate_labeled_text(doc_id):
    """Return (text, label): prose (1), or one of three low-quality variants (0) for every third ID."""
    sentences = (
        generate_text(5 + (doc_id + k) % 9, 50 * doc_id + k)
        for k in range(2 + doc_id % 20)
    )
    text = " ".join(f"{sentence.capitalize()}." for sentence in sentences)
    low_quality_texts = [
        text.upper(),
        text.replace(" ", "### "),
        f"{text.split()[1]} " * 60,
    ]
    return (text, 1) if doc_id % 3 else (low_quality_texts[doc_id // 3 % 3], 0)


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, quality int")


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(1)
    features = rng.random((2_000, 12)) < 0.4
    targets = (
        rng.logistic(size=2_000) < 2 * features[:, 0] - 3 * features[:, 1]
    ).astype(float)
    intercept, weights = fit_lasso_logistic(features, targets, 0.02)
    residuals = 1 / (1 + np.exp(-intercept - features @ weights)) - targets
    gradient = residuals @ features / 2_000
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert residuals.mean() == pytest.approx(0, abs=1e-5)
    assert gradient[:2] == pytest.approx([-0.02, 0.02], abs=1e-5)
    assert np.abs(gradient[2:]).max() <= 0.02


def test_learns_conjunction_and_spark_scores_match_numpy(spark):
    features = dict(zip("abcd", np.random.default_rng(1).random((4, 1_500))))
    targets = ((features["a"] > 0.5) & (features["b"] <= 0.6)).astype(float)
    model = quality.RuleEnsemble(*fit_rules(features, targets, 40, 3, 0.005, seed=0))
    top_rule = max(model.weights, key=lambda rule: abs(model.weights[rule]))
    assert {condition[:2] for condition in top_rule} == {("a", True), ("b", False)}
    assert len(model.weights) < 15 and " and " in str(model)

    rule_masks = [
        np.all([condition.holds(features) for condition in rule], 0)
        for rule in model.weights
    ]
    log_odds = model.intercept + np.dot(list(model.weights.values()), rule_masks)
    features_df = create_local_df(
        spark, zip(*features.values()), "a double, b double, c double, d double"
    )
    scores = [
        score for (score,) in features_df.select(model.score(features_df)).collect()
    ]
    assert scores == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_model_trained_on_capped_sample_classifies_held_out_docs(spark, monkeypatch):
    sample_sizes = []

    def fit_rules_spy(features, targets, *args):
        sample_sizes.append(len(targets))
        return fit_rules(features, targets, *args)

    monkeypatch.setattr(quality, "fit_rules", fit_rules_spy)
    docs_df = frame(
        spark,
        [
            *((n, generate_labeled_text(n)[0]) for n in [*range(600), 1, 1]),
            *EDGE_CASE_DOCS,
        ],
    )
    label_rows = [
        *((n, generate_labeled_text(n)[1]) for n in range(400)),
        (None, 1),
        (1, None),
        (2, 0),
        (4, 7),
    ]
    model = fit_quality_rules(docs_df, labels(spark, label_rows), max_examples=250)
    assert sample_sizes == [250]
    assert model == fit_quality_rules(
        docs_df.repartition(5), labels(spark, label_rows), max_examples=250
    )

    scored_df = score_quality(docs_df, model)
    assert all(0 <= row.score <= 1 for row in scored_df.collect())
    assert "Exchange" not in get_final_plan(
        scored_df
    ) and "Python" not in get_final_plan(scored_df)
    filtered_df = drop_low_quality(
        docs_df.filter("doc_id BETWEEN 400 AND 599"), model, 0.3
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(400, 600) if n % 3
    ]


@pytest.mark.parametrize(
    ("marks", "score"), [([], 0.5), ([(9001, 1), (9007, 1)], 0.75)]
)
def test_empty_or_single_class_labels_give_constant_score(spark, marks, score):
    docs_df = frame(spark, EDGE_CASE_DOCS)
    scored_df = score_quality(docs_df, fit_quality_rules(docs_df, labels(spark, marks)))
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [score] * len(EDGE_CASE_DOCS)
    )
