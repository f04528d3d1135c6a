"""Prepare a text collection: stages that each keep, drop or repeat whole documents.

``run(spark, tables_dir)`` applies STAGES to the documents table.  Each stage's result is written as
Parquet in the shared work folder and read again by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mentionflow.llm import stages
from mentionflow.llm.storage import Workspace

STAGES = [
    ("quality", stages.keep_good_texts),
    ("exact duplicates", stages.drop_exact_copies),
    ("near duplicates", stages.drop_near_copies),
    ("source mix", stages.mix_sources),
    ("token ids", stages.encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``tables_dir``/documents.parquet."""
    work = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        docs = work.save(stage(spark, docs, tables_dir), f"stage-{i}")
        if i:
            work.drop(f"stage-{i - 1}")
    return docs
