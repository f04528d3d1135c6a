"""Gold labels and model comparison: per-class metrics, confusion matrices, leaderboard, ensembles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionflow.functions.scores import argmax
from mentionflow.functions.text import lower_text, trim_ws
from mentionflow.operators.scoring import USAGE_CLASSES


def _class_array(classes: list[str]):
    return F.array(*[F.lit(c) for c in classes])


def valid_annotations(examples: DataFrame, classes: list[str] = USAGE_CLASSES) -> DataFrame:
    """Annotations with a known label, trimmed and lower-cased; exact repeats count once."""
    return examples.dropDuplicates().withColumn("label", lower_text(trim_ws(F.col("label")))).where(F.col("label").isin(*classes))


def annotator_agreement(examples: DataFrame, classes: list[str] = USAGE_CLASSES) -> DataFrame:
    """Per pair of annotators: instances both labelled, those they agree on, and Cohen's kappa.

    An instance that an annotator gave two labels is left out for that annotator.  Kappa is null where chance alone gives full agreement.
    """
    labels = valid_annotations(examples, classes).groupBy("instance_id", "annotator").agg(
        F.min("label").alias("label"), F.max("label").alias("other")).where("label = other")
    a, b = (labels.select("instance_id", F.col("annotator").alias(f"annotator_{x}"), F.col("label").alias(x)) for x in "ab")
    by_chance = sum((F.count_if(F.col("a") == c) * F.count_if(F.col("b") == c) for c in classes), F.lit(0))
    n, agreed, s = F.col("n_shared"), F.col("n_agreed"), F.col("s")
    return (
        a.join(b, "instance_id").where("annotator_a < annotator_b").groupBy("annotator_a", "annotator_b")
        .agg(F.count("*").alias("n_shared"), F.count_if(F.col("a") == F.col("b")).alias("n_agreed"), by_chance.alias("s"))
        .select("annotator_a", "annotator_b", "n_shared", "n_agreed", F.when(n * n != s, (n * agreed - s) / (n * n - s)).alias("kappa"))
    )


def gold_labels(examples: DataFrame, classes: list[str] = USAGE_CLASSES) -> DataFrame:
    """One clean label and one representative row per annotated instance.

    Labels are trimmed and lower-cased; other labels and nulls are dropped and exact
    repeats count once.  The label is the majority vote; a tie goes to the label of
    the latest annotation (then greatest annotator, then greatest label).  term,
    template_title, embedding and context come from the latest annotation.
    """
    rows = valid_annotations(examples, classes)
    latest = F.struct("annotated_ts", "annotator", "label")
    per_label = rows.groupBy("instance_id", "label").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(latest).alias("latest"),
        F.max(F.struct("annotated_ts", "annotator", "label", "term", "template_title", "context", "embedding")).alias("rep"),
    )
    per_inst = per_label.groupBy("instance_id").agg(
        F.max(F.struct("n", "latest", "label")).alias("win"),
        F.sum("n").alias("n_votes"),
        F.count(F.lit(1)).alias("n_labels"),
        F.max(F.struct(F.col("rep.annotated_ts"), F.col("rep.annotator"), F.col("rep.label"), "rep")).alias("rep"),
    )
    return per_inst.select(
        "instance_id",
        F.col("win.label").alias("label"),
        F.col("n_votes").cast("bigint"),
        (F.col("n_labels") == 1).alias("agreed"),
        F.col("rep.rep.term").alias("term"),
        F.col("rep.rep.template_title").alias("template_title"),
        F.col("rep.rep.embedding").alias("embedding"),
        F.col("rep.rep.context").alias("context"),
    )


def stored_predictions(model_runs: DataFrame, classes: list[str] = USAGE_CLASSES) -> DataFrame:
    """(model, feature_set, instance_id, scores, prediction) from stored class scores.

    Null scores are dropped and exact repeats count once; a triple with two different
    score rows is ambiguous and left out.  The prediction is the class of the highest
    score, the first class winning a tie.
    """
    rows = model_runs.where(F.col("scores").isNotNull()).dropDuplicates(["model", "feature_set", "instance_id", "scores"])
    one = rows.groupBy("model", "feature_set", "instance_id").agg(
        F.count(F.lit(1)).alias("n"), F.first("scores").alias("scores")
    ).where(F.col("n") == 1)
    return one.select(
        "model", "feature_set", "instance_id", "scores",
        F.element_at(_class_array(classes), argmax(F.col("scores"))).alias("prediction"),
    )


def evaluated(model_runs: DataFrame, examples: DataFrame, classes: list[str] = USAGE_CLASSES) -> DataFrame:
    """Stored predictions joined to gold labels; instances without a gold label are dropped."""
    gold = gold_labels(examples, classes).select("instance_id", "label")
    return stored_predictions(model_runs, classes).join(gold, "instance_id")


def class_metrics(pairs: DataFrame, classes: list[str] = USAGE_CLASSES,
                  keys: tuple[str, ...] = ("model", "feature_set")) -> DataFrame:
    """Per key and class: support, tp, fp, fn, precision, recall and F1 of (label, prediction) rows."""
    per_class = pairs.select(*keys, "label", "prediction", F.explode(_class_array(classes)).alias("cls"))
    is_gold = F.col("label") == F.col("cls")
    is_pred = F.col("prediction") == F.col("cls")
    agg = per_class.groupBy(*keys, "cls").agg(
        F.count_if(is_gold).alias("support"),
        F.count_if(is_gold & is_pred).alias("tp"),
        F.count_if(~is_gold & is_pred).alias("fp"),
        F.count_if(is_gold & ~is_pred).alias("fn"),
    )
    p = F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp")))
    r = F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn")))
    out = agg.select(*keys, F.col("cls").alias("label"), "support", "tp", "fp", "fn",
                     p.cast("double").alias("precision"), r.cast("double").alias("recall"))
    f1 = F.when(F.col("precision").isNull() | F.col("recall").isNull(), F.lit(None)).when(
        F.col("precision") + F.col("recall") == 0, F.lit(0.0)
    ).otherwise(2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    return out.select(
        *keys, "label", *[F.col(c).cast("bigint") for c in ("support", "tp", "fp", "fn")],
        "precision", "recall", f1.cast("double").alias("f1"),
    )


def compare_models(model_runs: DataFrame, examples: DataFrame, classes: list[str] = USAGE_CLASSES) -> DataFrame:
    """Per model, feature set and class: support, tp, fp, fn, precision, recall and F1."""
    return class_metrics(evaluated(model_runs, examples, classes), classes)


def confusion_counts(model_runs: DataFrame, examples: DataFrame, classes: list[str] = USAGE_CLASSES) -> DataFrame:
    """Per model and feature set: counts of gold label against predicted label."""
    ev = evaluated(model_runs, examples, classes)
    return ev.groupBy("model", "feature_set", "label", "prediction").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def model_leaderboard(model_runs: DataFrame, examples: DataFrame, classes: list[str] = USAGE_CLASSES) -> DataFrame:
    """Model and feature-set pairs ranked by macro F1 (null F1 as 0), then accuracy, then name."""
    ev = evaluated(model_runs, examples, classes)
    overall = ev.groupBy("model", "feature_set").agg(
        F.count(F.lit(1)).alias("n_eval"), F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy")
    )
    macro = class_metrics(ev, classes).groupBy("model", "feature_set").agg(
        (F.sum(F.coalesce(F.col("f1"), F.lit(0.0))) / F.lit(len(classes))).alias("macro_f1")
    )
    board = overall.join(macro, ["model", "feature_set"])
    # one row per model pair: a small table, so a single ordered window is fine
    w = Window.orderBy(F.desc("macro_f1"), F.desc("accuracy"), F.asc("model"), F.asc("feature_set"))
    return board.select(
        "model", "feature_set", F.col("n_eval").cast("bigint"), F.col("accuracy").cast("double"),
        F.col("macro_f1").cast("double"), F.row_number().over(w).cast("int").alias("rank"),
    )


def ensemble_scores(model_runs: DataFrame, model_a: str = "bert_svm", model_b: str = "w2v_dnn",
                    weight: float = 0.5, classes: list[str] = USAGE_CLASSES) -> DataFrame:
    """Weighted mean of two models' class probabilities per feature set and instance."""
    if not 0.0 <= weight <= 1.0:
        raise ValueError("weight must lie in [0, 1]")
    preds = stored_predictions(model_runs, classes)
    a = preds.where(F.col("model") == model_a).select("feature_set", "instance_id", F.col("scores").alias("a"))
    b = preds.where(F.col("model") == model_b).select("feature_set", "instance_id", F.col("scores").alias("b"))
    both = a.join(b, ["feature_set", "instance_id"])
    mixed = F.zip_with("a", "b", lambda x, y: F.lit(weight) * x + F.lit(1.0 - weight) * y)
    out = both.select("feature_set", "instance_id", mixed.alias("scores"))
    return out.select("feature_set", "instance_id", "scores",
                      F.element_at(_class_array(classes), argmax(F.col("scores"))).alias("prediction"))
