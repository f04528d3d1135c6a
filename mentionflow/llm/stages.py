"""Pipeline stages: functions of (spark, docs, tables_dir) that return the documents to go on with.

A stage keeps the columns of its input, the last one adds token ids.  A doc_id can repeat or be null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.llm import bpe_codec, exact_dedup, quality_model, shingle_join, source_mixing
from mentionflow.llm.queries import tokenizer_definition
from mentionflow.llm.storage import Workspace


def _numbered(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with an id of each row, and the name of that column, which no document column has.

    They are written, since Spark could number them anew on each read.
    """
    row = "_row"
    while row in docs.columns:
        row += "_"
    return Workspace(spark, "numbered-documents").save(docs.withColumn(row, F.monotonically_increasing_id()), "rows"), row


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality network, trained on the labels table, calls junk."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", F.col("quality").alias("good"))
    network = quality_model.train_on_labels(docs.select("doc_id", "text"), labels)
    return docs.where(quality_model.quality(F.col("text"), network) >= 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with equal texts the one with the greatest doc_id stays."""
    rows, row = _numbered(spark, docs)
    keyed = rows.select(F.struct("doc_id", F.col(row).alias("row")).alias("key"), "text")
    kept = exact_dedup.mark_duplicates(keyed, "key", "text").where("kept").select(F.col("key.row").alias(row))
    return rows.join(kept, row, "left_semi").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest doc_id stays."""
    rows, row = _numbered(spark, docs)
    keyed = rows.select(F.col(row).alias("row"), "doc_id", "text")
    groups = shingle_join.group_similar_texts(keyed, "row", "text").join(keyed.drop("text"), "row")
    # a null doc_id comes after all others
    order = F.struct(F.col("doc_id").isNull().alias("absent"), "doc_id", "row")
    kept = groups.groupBy("component_id").agg(F.min(order)["row"].alias(row))
    return rows.join(kept, row, "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have weights 1, 2, 3 in turn."""
    size = source_mixing.word_count(F.col("text"))
    mix = source_mixing.mix_sources(docs, "doc_id", "source", size, [1, 2, 3])
    # rows that agree in these three are taken equally often
    same = ["doc_id", "source", "size"]
    copies = mix.where("copies > 0").groupBy(*[F.col(c).alias(f"_{c}") for c in same]).agg(F.max("copies").alias("_copies"))
    matched = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & F.col("source").eqNullSafe(F.col("_source")) & (size == F.col("_size"))
    return (
        docs.join(copies, matched)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)
    )


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    words = tokenizer_definition("word_bpe_49k.json")
    return docs.withColumn("token_ids", bpe_codec.encode(F.col("text"), words, space_splits=True))
