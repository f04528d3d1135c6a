"""Activations, validation and labels of classifier outputs.

The model configurations and logits here are made up for the tests.
"""

import math

import pytest

from mentionflow.operators.scoring import (
    USAGE_CLASSES, all_class_scores, apply_activation, invalid_logits, prediction_class_counts, top_class_score,
)

LABEL_SCHEMA = "model_name string, label_index int, label string, problem_type string, max_length int, activation string"
LOGIT_SCHEMA = "instance_id string, model_name string, logits array<float>"


def labels(spark):
    rows = [("usage", i, c, "single_label_classification", 512, None) for i, c in enumerate(USAGE_CLASSES)]
    rows += [("multi", i, c, "multi_label_classification", 512, None) for i, c in enumerate(USAGE_CLASSES)]
    rows += [("plain", i, c, None, 512, None) for i, c in enumerate(USAGE_CLASSES)]
    rows += [("binary", 0, "ends-mention", None, 128, None)]
    return spark.createDataFrame(rows, LABEL_SCHEMA)


def logits(spark, rows):
    return spark.createDataFrame(rows, LOGIT_SCHEMA)


def test_default_activations(spark):
    x = [2.0, 1.0, 0.0, 0.0, -1.0]
    lg = logits(spark, [("a", "usage", x), ("a", "multi", x), ("a", "plain", x), ("b", "binary", [0.0])])
    got = {r.model_name: (r.activation, r.scores) for r in apply_activation(lg, labels(spark)).collect()}
    assert got["usage"][0] == "softmax"
    assert [round(v, 6) for v in got["usage"][1]] == [0.592299, 0.217895, 0.080159, 0.080159, 0.029489]
    assert got["multi"][0] == "sigmoid"
    assert [round(v, 6) for v in got["multi"][1]] == [0.880797, 0.731059, 0.5, 0.5, 0.268941]
    assert got["plain"][0] == "softmax"
    assert got["binary"] == ("sigmoid", [0.5])


def test_explicit_none_and_unknown(spark):
    lg = logits(spark, [("a", "usage", [2.0, 1.0, 0.0, 0.0, -1.0])])
    r = apply_activation(lg, labels(spark), "none").first()
    assert r.scores == [2.0, 1.0, 0.0, 0.0, -1.0]
    assert top_class_score(apply_activation(lg, labels(spark), "none")).first().score == 2.0
    with pytest.raises(ValueError):
        apply_activation(lg, labels(spark), "relu")


def test_no_overflow_and_first_label_wins_ties(spark):
    lg = logits(spark, [("a", "usage", [1000.0] * 5), ("b", "multi", [-1000.0, 1000.0, 0.0, 0.0, 0.0])])
    scored = apply_activation(lg, labels(spark))
    got = {r.instance_id: r.scores for r in scored.collect()}
    assert got["a"] == pytest.approx([0.2] * 5)
    assert got["b"][:2] == [0.0, 1.0]
    top = {r.instance_id: r.prediction for r in top_class_score(scored).collect()}
    assert top["a"] == "active-user" and top["b"] == "usage-unknown"


def test_all_class_scores_only_for_usage_models(spark):
    lg = logits(spark, [("a", "usage", [0.0, 3.0, 0.0, 0.0, 0.0]), ("a", "usage", [0.0, 3.0, 0.0, 0.0, 0.0]),
                        ("b", "binary", [1.0])])
    rows = all_class_scores(apply_activation(lg, labels(spark))).collect()
    assert len(rows) == 1
    r = rows[0]
    probs = [r.prob_active_user, r.prob_usage_unknown, r.prob_non_user, r.prob_irrelevant, r.prob_former_user]
    assert r.prediction == "usage-unknown" and max(probs) == r.prob_usage_unknown
    assert math.isclose(sum(probs), 1.0)


def test_invalid_logits_reasons(spark):
    rows = [("a", "missing", [1.0]), ("b", "usage", None), ("c", "usage", [1.0, 2.0]),
            ("d", "usage", [1.0, None, 0.0, 0.0, 0.0]), ("e", "usage", [1.0, float("nan"), 0.0, 0.0, 0.0]),
            ("f", "usage", [1.0, float("inf"), 0.0, 0.0, 0.0]), ("g", "usage", [1.0, 2.0, 0.0, 0.0, 0.0])]
    got = {r.instance_id: (r.reason, r.n_values) for r in invalid_logits(logits(spark, rows), labels(spark)).collect()}
    assert got == {"a": ("unknown_model", 1), "b": ("null_logits", None), "c": ("wrong_length", 2),
                   "d": ("null_element", 5), "e": ("non_finite", 5), "f": ("non_finite", 5)}


def test_prediction_class_counts_include_zero_labels(spark):
    lg = logits(spark, [("a", "usage", [5.0, 0.0, 0.0, 0.0, 0.0]), ("b", "usage", [0.0, 0.0, 5.0, 0.0, 0.0])])
    got = {(r.model_name, r.label): (r.n_rows, r.share) for r in prediction_class_counts(lg, labels(spark)).collect()}
    assert got[("usage", "active-user")] == (1, 0.5)
    assert got[("usage", "former-user")] == (0, 0.0)
    assert got[("binary", "ends-mention")] == (0, None)


def test_prediction_class_counts_skip_rows_with_too_many_logits(spark):
    # the greatest value stands where the model has no label
    lg = logits(spark, [("a", "usage", [5.0, 0.0, 0.0, 0.0, 0.0]), ("b", "usage", [0.0, 0.0, 0.0, 0.0, 0.0, 9.0])])
    got = {r.label: (r.n_rows, r.share) for r in prediction_class_counts(lg, labels(spark)).collect() if r.model_name == "usage"}
    assert got == {c: (1, 1.0) if c == "active-user" else (0, 0.0) for c in USAGE_CLASSES}
