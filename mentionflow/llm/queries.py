"""Each operator over its whole table, as functions of (spark, tables_dir).

``tables_dir`` is a folder with one Parquet table per name.  Results hold one row per document (or vector), with
digests in place of long texts, so that two runs can be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.llm import (bpe_codec, exact_dedup, filter_audit, line_dedup, personal_data, quality_model, secret_scan, sharding,
                             shingle_join, source_divergence, source_mixing, token_packing, vector_links)

# how the rank files of byte-level vocabularies split texts
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in one of 8 equal shards by its id, with its number in the shard and its shard among 9."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), sharding.rendezvous_shard(F.col("doc_id"), [1.0] * 8).alias("shard"),
        sharding.rendezvous_shard(F.col("doc_id"), [1.0] * 9).alias("grown_shard"))
    return sharding.number_rows(rows, "shard", ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the sources of all documents with weights 1, 2, 3 in turn to the corpus's own number of words."""
    return source_mixing.mix_sources(
        _table(spark, tables_dir, "documents"), "doc_id", "source", source_mixing.word_count(F.col("text")), [1, 2, 3]
    ).select("doc_id", "size", "source_size", "target", "taken", "source")


def deduplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts among all documents, and the document that stays of each."""
    return exact_dedup.mark_duplicates(_table(spark, tables_dir, "documents"), "doc_id", "text").withColumnRenamed("keep_key", "keep_id").withColumnRenamed("key", "doc_id")


def drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop lines of 40 characters or more that 5 or more documents share, but for one document."""
    return line_dedup.drop_shared_lines(_table(spark, tables_dir, "documents"), "doc_id", "text").select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, their places, and a digest of the well-known kinds' places."""
    spans = secret_scan.find_secrets(F.coalesce("text", F.lit("")))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("found", lambda s: s["kind"] != "literal")
    return _table(spark, tables_dir, "documents").select("doc_id", spans.alias("found")).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(secret_scan.joined(known), 256).alias("base_sha256"), secret_scan.joined(F.col("found")).alias("spans"))


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as a count and digests."""
    words = tokenizer_definition("word_bpe_49k.json")
    return (
        _table(spark, tables_dir, "documents").select("doc_id", bpe_codec.encode(F.col("text"), words, space_splits=True).alias("ids"))
        .withColumn("decoded", bpe_codec.decode(F.col("ids"), words, space_splits=True))
        .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                F.sha2("decoded", 256).alias("decoded_sha256"))
    )


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is good.  A third of all ids is held out from training, to measure accuracy."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    labels = _table(spark, tables_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("good"))
    network = quality_model.train_on_labels(docs.select("doc_id", "text"), labels)
    return docs.select("doc_id", held_out.alias("held_out"), quality_model.quality(F.col("text"), network).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose 5-word shingles agree by 75 percent or more, directly or through others."""
    return shingle_join.group_similar_texts(_table(spark, tables_dir, "documents"), "doc_id", "text")


def link_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate embeddings: links with cosine 0.95 or more, and the groups they form."""
    return vector_links.link_vectors(_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of all documents packed into rows of 2048."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    return token_packing.pack_tokens(_table(spark, tables_dir, "documents"), "doc_id", "text", ranks, SPLIT_PATTERN)


def compare_document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language and source of all documents: its difference from the other sources, and the words that set it apart."""
    return source_divergence.compare_sources(_table(spark, tables_dir, "documents"), "lang", "source", "text")


def scan_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, their places, and a digest of the base kinds' places."""
    spans = personal_data.find_personal_data(F.coalesce("text", F.lit("")))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("found", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    joined = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return _table(spark, tables_dir, "documents").select("doc_id", spans.alias("found")).select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in personal_data.BASE_KINDS],
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def audit_document_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language, what each of five filters removes from all documents at each step of every order."""
    labels = _table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("good"), "toxic")
    counts = filter_audit.failure_counts(_table(spark, tables_dir, "documents"), "doc_id", "text", "lang", labels)
    return filter_audit.audit_orders(counts)
