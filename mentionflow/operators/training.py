"""Usage classifiers compared on held-out annotated instances (Spark MLlib).

The held-out split is a rule on the instance id: an instance is held out when the
note number before the '_' is divisible by 5, so every instance of a note falls on
the same side.  Training data is cached for the iterative optimisers and released
after fitting.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LinearSVC, LogisticRegression, OneVsRest
from pyspark.ml.feature import IDF, CountVectorizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionflow.functions.text import instance_doc_number
from mentionflow.operators.features import assemble_features, tokens
from mentionflow.operators.networks import NetworkClassifier
from mentionflow.operators.scoring import USAGE_CLASSES


def is_held_out(instance_id) -> "F.Column":
    return F.coalesce(instance_doc_number(instance_id) % 5 == 0, F.lit(False))


def label_index(label, classes: list[str] = USAGE_CLASSES) -> "F.Column":
    return (F.array_position(F.array(*[F.lit(c) for c in classes]), label) - 1).cast("double")


def index_label(index, classes: list[str] = USAGE_CLASSES) -> "F.Column":
    return F.element_at(F.array(*[F.lit(c) for c in classes]), index.cast("int") + 1)


def materialized(gold: DataFrame) -> DataFrame:
    """Write the resolved gold labels once (reliable checkpoint in the shared work folder).

    Feature building and every optimiser pass read them again; without this each
    pass would redo the label-resolution shuffles.
    """
    from mentionflow.session import work_dir

    work_dir(gold.sparkSession)
    return gold.checkpoint()


def split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return df.where(~is_held_out(F.col("instance_id"))), df.where(is_held_out(F.col("instance_id")))


# Rows per partition of cached training data: each optimiser iteration is one Spark
# job, so small training sets run fastest in few partitions.
ROWS_PER_PARTITION = 50_000


def cached_for_training(df: DataFrame) -> DataFrame:
    """Cache ``df`` in about one partition per ROWS_PER_PARTITION rows."""
    n = df.count()
    parts = max(1, -(-n // ROWS_PER_PARTITION))
    return df.coalesce(parts).cache() if parts < df.rdd.getNumPartitions() else df.cache()


def _fit_predict(estimator, features: DataFrame, classes: list[str]) -> DataFrame:
    data = features.withColumn("y", label_index(F.col("label"), classes))
    train, test = split(data)
    train = cached_for_training(train)
    try:
        model = estimator.fit(train)
    finally:
        train.unpersist()
    pred = model.transform(test)
    return pred.select("instance_id", "label", index_label(F.col("pred"), classes).alias("prediction"))


def one_vs_rest(reg_param: float, max_iter: int, n_classes: int) -> OneVsRest:
    """Linear SVMs, one per class against the rest, trained concurrently."""
    svc = LinearSVC(featuresCol="features", labelCol="y", maxIter=max_iter, regParam=reg_param, tol=1e-4)
    return OneVsRest(classifier=svc, featuresCol="features", labelCol="y", predictionCol="pred",
                     parallelism=n_classes)


def svm_classifier(gold: DataFrame, feature_set: str = "embedding_term_template", reg_param: float = 0.01,
                   max_iter: int = 50, classes: list[str] = USAGE_CLASSES) -> DataFrame:
    """One-against-rest linear SVMs on an assembled feature set; the largest margin wins."""
    feats = assemble_features(materialized(gold), feature_set).withColumn("features", array_to_vector("features"))
    return _fit_predict(one_vs_rest(reg_param, max_iter, len(classes)), feats, classes)


def mlp_classifier(gold: DataFrame, feature_set: str = "embedding_term_template", hidden: int = 200,
                   max_iter: int = 200, seed: int = 11, classes: list[str] = USAGE_CLASSES) -> DataFrame:
    """A feed-forward network with one hidden layer of ``hidden`` units; the largest output wins."""
    feats = assemble_features(materialized(gold), feature_set)
    width = len(feats.select("features").first()[0]) if feats.take(1) else 0
    feats = feats.withColumn("features", array_to_vector("features"))
    return _fit_predict(NetworkClassifier([width, hidden, len(classes)], max_iter, seed), feats, classes)


def tfidf_pipeline(estimator, text_col: str = "context") -> Pipeline:
    """Tokens -> counts -> IDF weights ln((N + 1) / (df + 1)) -> ``estimator``, fitted on training rows only.

    Every token of the training rows gets a place: the vocabulary size is the largest that Spark accepts.
    """
    cv = CountVectorizer(inputCol="_tokens", outputCol="_tf", minDF=1.0, vocabSize=2**31 - 1)
    idf = IDF(inputCol="_tf", outputCol="features")
    return Pipeline(stages=[cv, idf, estimator])


def with_tokens(df: DataFrame, text_col: str = "context") -> DataFrame:
    return df.withColumn("_tokens", tokens(F.col(text_col)))


def tfidf_svm_classifier(gold: DataFrame, reg_param: float = 0.01, max_iter: int = 50,
                         classes: list[str] = USAGE_CLASSES) -> DataFrame:
    """One-against-rest linear SVMs on TF-IDF weights of the context tokens."""
    ovr = one_vs_rest(reg_param, max_iter, len(classes))
    return _fit_predict(tfidf_pipeline(ovr), with_tokens(materialized(gold)), classes)


def train_context_classifier(gold: DataFrame, reg_param: float = 0.01, max_iter: int = 100,
                             classes: list[str] = USAGE_CLASSES):
    """A multinomial logistic regression on TF-IDF context features, trained on every gold instance.

    Its raw output per class is a logit, so the usual activation and label steps
    apply to it like to any other sequence classifier's output.
    """
    lr = LogisticRegression(featuresCol="features", labelCol="y", predictionCol="pred", family="multinomial",
                            regParam=reg_param, maxIter=max_iter)
    data = cached_for_training(with_tokens(materialized(gold)).withColumn("y", label_index(F.col("label"), classes)))
    try:
        return tfidf_pipeline(lr).fit(data)
    finally:
        data.unpersist()
