"""Train the usage classifiers on shared features and predict the same held-out instances with all of them.

Word vectors are learned from the training contexts, encoder vectors come from a stored model, and both are built
once with the one-hot blocks of terms and templates; each feature set is a part of that array.  Held-out labels take no
part in training.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionflow.functions.scores import argmax, softmax
from mentionflow.operators.evaluation import class_metrics
from mentionflow.operators.features import FEATURE_SETS, assemble_features, encoder_features, word2vec_features
from mentionflow.operators.networks import NetworkClassifier
from mentionflow.operators.scoring import USAGE_CLASSES
from mentionflow.operators.training import (
    cached_for_training, label_index, materialized, one_vs_rest, split, tfidf_pipeline, with_tokens,
)

# word vectors for classifiers need more passes than a look at the features does
WORD_VECTORS = {"vector_size": 100, "max_iter": 10}
PREDICTION_COLUMNS = ["model", "feature_set", "instance_id", "label", "prediction"]


def _scores(margins_or_probabilities: str, classes: list[str]) -> Column:
    """One probability per class; a class that no training row has gets 0."""
    values = vector_to_array(margins_or_probabilities)
    known = softmax(values) if margins_or_probabilities == "rawPrediction" else values
    return F.array(*[F.coalesce(F.get(known, F.lit(i)), F.lit(0.0)) for i in range(len(classes))])


def _held_out_scores(estimator, output: str, data: DataFrame, classes: list[str]) -> DataFrame:
    """(instance_id, label, scores) of the held-out rows, from a model fitted on the others."""
    train, test = split(data)
    train = cached_for_training(train.withColumn("y", label_index(F.col("label"), classes)))
    try:
        model = estimator.fit(train)
    finally:
        train.unpersist()
    return model.transform(test).select("instance_id", "label", _scores(output, classes).alias("scores"))


def _with_blocks(gold: DataFrame, base: DataFrame) -> tuple[DataFrame, dict[str, Column], dict[str, int]]:
    """All features of each instance, the part of them that each feature set takes, and their number by set."""
    rows = materialized(gold.drop("embedding").join(base.select("instance_id", F.col("features").alias("embedding")), "instance_id"))
    full = materialized(assemble_features(rows, "embedding_term_template"))
    sizes = rows.agg(F.max(F.size("embedding")), F.count_distinct("term"), F.count_distinct("template_title")).first()
    vector, terms, templates = (n or 0 for n in sizes)
    parts = {"embedding": (1, vector), "term": (vector + 1, terms), "template": (vector + terms + 1, templates)}
    taken, widths = {}, {}
    for name in FEATURE_SETS:
        chosen = [parts[p] for p in name.split("_")]
        taken[name] = F.concat(*[F.slice("features", start, size) for start, size in chosen])
        widths[name] = sum(size for _, size in chosen)
    return full, taken, widths


def train_compared_models(gold: DataFrame, encoder, predictions_path: str, metrics_path: str, max_iter: int = 100,
                          hidden: int = 200, parallelism: int = 4, classes: list[str] = USAGE_CLASSES) -> DataFrame:
    """Predictions of every model and feature set for the held-out instances.

    Models: linear support-vector classifiers on word weights (tfidf_svm), on mean word vectors (w2v_svm) and on encoder
    vectors (bert_svm); networks with one hidden layer on the latter two (w2v_dnn, bert_dnn); and the mean of the class
    probabilities of bert_svm and w2v_dnn (ensemble_3_4), where margins become probabilities by softmax.

    ``predictions_path`` receives the predictions and ``metrics_path`` precision, recall and F1 per model, feature
    set and class.  ``parallelism`` fits run at a time.
    """
    gold = materialized(gold)
    train, _ = split(gold)
    bases = {"w2v": word2vec_features(gold, train=train, **WORD_VECTORS), "bert": encoder_features(gold, encoder)}
    svm = lambda: one_vs_rest(0.01, max_iter, len(classes))
    fits = {("tfidf_svm", "embedding"): (tfidf_pipeline(svm()), "rawPrediction", with_tokens(gold))}
    for base, features in bases.items():
        full, taken, widths = _with_blocks(gold, features)
        for name in FEATURE_SETS:
            data = full.select("instance_id", "label", array_to_vector(taken[name]).alias("features"))
            network = NetworkClassifier([widths[name], hidden, len(classes)], max_iter)
            fits[f"{base}_svm", name] = svm(), "rawPrediction", data
            fits[f"{base}_dnn", name] = network, "probability", data
    with ThreadPoolExecutor(parallelism) as pool:
        scored = dict(zip(fits, pool.map(lambda fit: _held_out_scores(*fit, classes), fits.values())))
    for name in FEATURE_SETS:
        other = scored["w2v_dnn", name].select("instance_id", F.col("scores").alias("other"))
        mean = F.zip_with("scores", "other", lambda a, b: (a + b) / 2)
        scored["ensemble_3_4", name] = scored["bert_svm", name].join(other, "instance_id").select("instance_id", "label", mean.alias("scores"))
    label = F.element_at(F.array(*[F.lit(c) for c in classes]), argmax(F.col("scores")))
    for (model, name), rows in scored.items():
        (rows.select(F.lit(model).alias("model"), F.lit(name).alias("feature_set"), "instance_id", "label", label.alias("prediction"))
         .write.mode("append").parquet(predictions_path))
    predictions = gold.sparkSession.read.parquet(predictions_path).select(*PREDICTION_COLUMNS)
    class_metrics(predictions, classes).write.parquet(metrics_path)
    return predictions
