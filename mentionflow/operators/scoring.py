"""Classifier outputs: validation, activation, labels and class-score columns.

Model configurations (one row per model and label) are small and joined to the
logits by model name; the activation choice, validation and arg-max are column
expressions evaluated where the logits are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionflow.functions.scores import ACTIVATIONS, apply_named, argmax

# Usage classes in the order of the class-score columns.
USAGE_CLASSES = ["active-user", "usage-unknown", "non-user", "irrelevant", "former-user"]


def prob_column(label: str) -> str:
    return "prob_" + label.replace("-", "_")


def model_configs(model_labels: DataFrame) -> DataFrame:
    """Per model: ordered labels, label count, problem type and own activation setting."""
    rows = model_labels.dropDuplicates(["model_name", "label_index"])
    return rows.groupBy("model_name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("label_index", "label"))), lambda s: s["label"]).alias("labels"),
        F.count(F.lit(1)).cast("int").alias("n_labels"),
        F.max("problem_type").alias("problem_type"),
        F.max("activation").alias("model_activation"),
    )


def check_activation(function_to_apply: str | None) -> None:
    if function_to_apply is not None and function_to_apply not in ACTIVATIONS:
        raise ValueError(f"unknown activation {function_to_apply!r}; use one of {', '.join(ACTIVATIONS)}")


def _with_config(logits: DataFrame, model_labels: DataFrame, how: str = "left") -> DataFrame:
    return logits.join(model_configs(model_labels), "model_name", how)


def invalid_reason():
    """First reason a logits row cannot be scored, or null when it is valid."""
    x = F.col("logits")
    return (
        F.when(F.col("n_labels").isNull(), F.lit("unknown_model"))
        .when(x.isNull(), F.lit("null_logits"))
        .when(F.size(x) != F.col("n_labels"), F.lit("wrong_length"))
        .when(F.exists(x, lambda v: v.isNull()), F.lit("null_element"))
        .when(F.exists(x, lambda v: F.isnan(v) | (F.abs(v) == F.lit(float("inf")))), F.lit("non_finite"))
    )


def valid_logits(logits: DataFrame, model_labels: DataFrame) -> DataFrame:
    """Distinct logits rows that can be scored, with their model configuration attached."""
    rows = logits.select("instance_id", "model_name", "logits").dropDuplicates()
    return _with_config(rows, model_labels, "inner").where(invalid_reason().isNull())


def invalid_logits(logits: DataFrame, model_labels: DataFrame) -> DataFrame:
    """Distinct logits rows that cannot be scored, with the reason and the array length."""
    rows = logits.select("instance_id", "model_name", "logits").dropDuplicates()
    flagged = _with_config(rows, model_labels).withColumn("reason", invalid_reason())
    n_values = F.when(F.col("logits").isNotNull(), F.size("logits")).cast("int")
    return flagged.where(F.col("reason").isNotNull()).select(
        "instance_id", "model_name", "reason", n_values.alias("n_values")
    )


def activation_for(function_to_apply: str | None = None):
    """The activation each model's configuration calls for (first rule that applies).

    An explicit argument wins; then sigmoid for multi-label problems or one label;
    then softmax for single-label problems or several labels; then the model's own
    setting, and none when it has none.
    """
    check_activation(function_to_apply)
    if function_to_apply is not None:
        return F.lit(function_to_apply)
    p, n = F.col("problem_type"), F.col("n_labels")
    return (
        F.when((p == "multi_label_classification") | (n == 1), F.lit("sigmoid"))
        .when((p == "single_label_classification") | (n > 1), F.lit("softmax"))
        .otherwise(F.coalesce(F.col("model_activation"), F.lit("none")))
    )


def apply_activation(logits: DataFrame, model_labels: DataFrame, function_to_apply: str | None = None) -> DataFrame:
    """(instance_id, model_name, activation, scores) for every valid distinct logits row."""
    act = activation_for(function_to_apply)
    valid = valid_logits(logits, model_labels).withColumn("activation", act)
    return valid.select(
        "instance_id", "model_name", "activation", apply_named(F.col("logits"), F.col("activation")).alias("scores"),
        "labels",
    )


def softmax_scores(logits: DataFrame, model_labels: DataFrame) -> DataFrame:
    return apply_activation(logits, model_labels, "softmax").select("instance_id", "model_name", "scores")


def sigmoid_scores(logits: DataFrame, model_labels: DataFrame) -> DataFrame:
    return apply_activation(logits, model_labels, "sigmoid").select("instance_id", "model_name", "scores")


def top_class_score(scored: DataFrame) -> DataFrame:
    """Best label and its score per scored row; the lowest label index wins a tie."""
    pos = argmax(F.col("scores"))
    return scored.select(
        "instance_id", "model_name",
        # get() gives null past the end: Spark may work out the label of a row before it drops the row as invalid
        F.get("labels", pos - 1).alias("prediction"),
        F.get("scores", pos - 1).alias("score"),
    )


def all_class_scores(scored: DataFrame, classes: list[str] = USAGE_CLASSES) -> DataFrame:
    """Predicted label and one probability column per class, for models whose labels are ``classes``."""
    want = F.array(*[F.lit(c) for c in classes])
    rows = scored.where(F.col("labels") == want)
    pos = argmax(F.col("scores"))
    return rows.select(
        "instance_id", "model_name",
        F.get("labels", pos - 1).alias("prediction"),
        *[F.get("scores", F.lit(i)).alias(prob_column(c)) for i, c in enumerate(classes)],
    )


def prediction_class_counts(logits: DataFrame, model_labels: DataFrame) -> DataFrame:
    """Per model and label: predictions with that label and their share of the model's predictions."""
    preds = top_class_score(apply_activation(logits, model_labels))
    counts = preds.groupBy("model_name", "prediction").agg(F.count(F.lit(1)).alias("n"))
    labels = model_labels.select("model_name", "label").distinct()
    out = labels.join(counts, (labels["model_name"] == counts["model_name"]) & (labels["label"] == counts["prediction"]), "left")
    out = out.select(labels["model_name"], "label", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy("model_name"))
    return out.select("model_name", "label", "n_rows",
                      F.when(total > 0, F.col("n_rows") / total).cast("double").alias("share"))
