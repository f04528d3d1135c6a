"""Declared schemas of the input tables and a reader that applies them.

Declaring the schema avoids inference, fixes column types across files, and lets
Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "notes": (
        "doc_id bigint, patient_id bigint, template_id bigint, station string, "
        "reference_ts timestamp, entry_ts timestamp, text string"
    ),
    "cohort": "doc_id bigint, row_id bigint",
    "note_templates": "template_id bigint, title string, note_class string, status string",
    "key_terms": "term_id int, term string",
    "rule_lines": "line_no int, line string",
    "run_log": "job string, lo bigint, hi bigint, logged_ts timestamp",
    "examples": (
        "instance_id string, context string, term string, template_title string, label string, "
        "annotator string, embedding array<float>, annotated_ts timestamp"
    ),
    "logits": "instance_id string, model_name string, logits array<float>",
    "model_labels": (
        "model_name string, label_index int, label string, problem_type string, "
        "max_length int, activation string"
    ),
    "model_files": "file_id bigint, model_name string, file_name string, content binary",
    "model_runs": "model string, feature_set string, instance_id string, scores array<double>",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, path).notes``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
