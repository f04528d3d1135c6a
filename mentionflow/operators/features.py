"""Features of annotated contexts: TF-IDF weights, word vectors, encoder embeddings and assembled sets.

Everything is a Spark job over the examples: token counts and document frequencies
are aggregations, word vectors come from MLlib's distributed Word2Vec, and one-hot
blocks are built from vocabularies ranked by an aggregation.
"""

from __future__ import annotations

from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionflow.functions.text import lower_text

# Tokens are maximal runs of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
FEATURE_SETS = ("embedding", "embedding_term", "embedding_template", "embedding_term_template")


def tokens(text) -> "F.Column":
    """Maximal runs of letters and digits of the lower-cased text (empty for null)."""
    return F.regexp_extract_all(F.coalesce(lower_text(text), F.lit("")), F.lit(TOKEN_PATTERN), F.lit(0))


def tfidf_features(docs: DataFrame, id_col: str = "instance_id", text_col: str = "context",
                   df_docs: DataFrame | None = None) -> DataFrame:
    """(id, token, tf, df, idf, tfidf) with idf = ln((N + 1) / (df + 1)).

    ``df_docs`` (default: ``docs``) gives N and the document frequencies, so they can
    come from a training split alone.  A document without tokens counts in N.
    """
    basis = docs if df_docs is None else df_docs
    n_docs = basis.count()
    basis_tokens = basis.select(id_col, F.explode(tokens(F.col(text_col))).alias("token")).distinct()
    dfs = basis_tokens.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    tf = docs.select(id_col, F.explode(tokens(F.col(text_col))).alias("token")).groupBy(id_col, "token").agg(
        F.count(F.lit(1)).cast("int").alias("tf")
    )
    out = tf.join(dfs, "token", "left")
    df_val = F.coalesce(F.col("df"), F.lit(0))
    idf = F.log(F.lit(float(n_docs + 1)) / (df_val + 1))
    return out.select(id_col, "token", "tf", df_val.cast("bigint").alias("df"), idf.alias("idf"),
                      (F.col("tf") * idf).alias("tfidf"))


def one_hot_slots(gold: DataFrame, col: str) -> DataFrame:
    """Slots of a one-hot block: distinct non-null values by descending instance count, then code point."""
    counts = gold.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.desc("n"), F.asc(col))
    return counts.select(col, (F.row_number().over(w) - 1).cast("int").alias("slot"))


def assemble_features(gold: DataFrame, feature_set: str = "embedding_term_template") -> DataFrame:
    """(instance_id, label, features array<double>): embedding values, then one-hot term and template blocks.

    Rows are gold instances with a non-null embedding.  The vocabularies are ranked
    by an aggregation (one row per distinct value) and joined back by value.
    """
    if feature_set not in FEATURE_SETS:
        raise ValueError(f"feature_set must be one of {FEATURE_SETS}")
    rows = gold.where(F.col("embedding").isNotNull())
    parts = [F.transform("embedding", lambda v: v.cast("double"))]
    for col, flag in (("term", "term" in feature_set), ("template_title", "template" in feature_set)):
        if not flag:
            continue
        slots = one_hot_slots(rows, col)
        width = slots.agg(F.count(F.lit(1))).first()[0]
        rows = rows.join(slots.withColumnRenamed(col, f"_{col}"), F.col(col) == F.col(f"_{col}"), "left").drop(f"_{col}")
        rows = rows.withColumnRenamed("slot", f"_slot_{col}")
        block = F.transform(F.sequence(F.lit(0), F.lit(max(width - 1, 0))),
                            lambda i: F.when(i == F.col(f"_slot_{col}"), F.lit(1.0)).otherwise(F.lit(0.0)))
        parts.append(block if width > 0 else F.array().cast("array<double>"))
    return rows.select("instance_id", "label", F.concat(*parts).alias("features"))


def word2vec_features(gold: DataFrame, vector_size: int = 50, min_count: int = 1, seed: int = 7, max_iter: int = 1,
                      train: DataFrame | None = None, partition_rows: int = 20_000) -> DataFrame:
    """(instance_id, label, features array<double>): the mean learned word vector of each context.

    MLlib's Word2Vec trains on the executors, on the contexts of ``train`` (default: all); its transform averages the word
    vectors of a document.  Each task trains on about ``partition_rows`` contexts, and the tasks' vectors are averaged after each
    pass, so this number affects the vectors.
    """
    words = tokens(F.col("context")).alias("words")
    docs = gold.select("instance_id", "label", words)
    basis = docs if train is None else train.select(words)
    parts = max(1, -(-basis.count() // partition_rows))
    w2v = Word2Vec(numPartitions=parts, vectorSize=vector_size, minCount=min_count, seed=seed, maxIter=max_iter,
                   inputCol="words", outputCol="vec")
    model = w2v.fit(basis)
    return model.transform(docs).select("instance_id", "label", vector_to_array("vec").alias("features"))


def encoder_features(gold: DataFrame, encoder) -> DataFrame:
    """(instance_id, label, features array<double>): each context's vector from a text encoder.

    ``encoder`` is an ``inference.OnnxScorer`` whose model has an output named embedding.
    """
    contexts = gold.select("instance_id", "label", "context")
    return encoder.outputs(contexts, "features", "embedding").select(
        "instance_id", "label", F.col("features").cast("array<double>").alias("features"))


def as_vector(df: DataFrame, col: str = "features") -> DataFrame:
    return df.withColumn(col, array_to_vector(col))
