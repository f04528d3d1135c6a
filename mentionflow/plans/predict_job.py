"""Predict job: instances of filtered notes, scored by a usage classifier, written per batch.

For each pending batch of the work list (doc_id, row_id), the job extracts the
instances of the current note versions, scores their contexts, and writes the
stored fields (row_id, instance_id, doc_id, span, term, prediction and one
probability per class) partitioned by ``batch_lo``.  A batch's partition is
replaced when it is written again, and every batch, empty ones included, is then
logged in the ledger under job ``classify``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.operators.batches import BATCH_SIZE, cohort_instances
from mentionflow.operators.matching import may_match_in_sentences
from mentionflow.operators.notes import restrict_to_ids, screened_current_notes
from mentionflow.operators.rules import parse_rules
from mentionflow.operators.scoring import USAGE_CLASSES, prob_column
from mentionflow.plans.batch_run import BATCHES_PER_COMMIT, run_batches
from mentionflow.sources.ledger import read_batches

JOB = "classify"
STORED = ["row_id", "instance_id", "doc_id", "span_start", "span_end", "term", "prediction"]


def prediction_schema(classes: list[str] = USAGE_CLASSES) -> str:
    probs = ", ".join(f"{prob_column(c)} double" for c in classes)
    return ("row_id bigint, instance_id string, doc_id bigint, span_start int, span_end int, term string, "
            f"prediction string, {probs}, batch_lo bigint")


def prediction_rows(scored: DataFrame, classes: list[str] = USAGE_CLASSES) -> DataFrame:
    """The stored fields of scored instances; the context is not stored."""
    return scored.select(*STORED, *[F.col(prob_column(c)).cast("double") for c in classes], "batch_lo")


def run_predict_job(spark: SparkSession, cohort: DataFrame, notes: DataFrame, rule_lines: DataFrame,
                    score: Callable[[DataFrame], DataFrame], ledger_path: str, output_path: str,
                    size: int = BATCH_SIZE, batches_per_commit: int = BATCHES_PER_COMMIT,
                    classes: list[str] = USAGE_CLASSES) -> DataFrame:
    """Run the pending batches; ``score`` adds prediction and ``prob_*`` columns to instance rows.

    Returns every prediction written to ``output_path``.
    """
    rules, _ = parse_rules(rule_lines)

    @cache
    def current() -> DataFrame:
        """Texts that can hold a mention; the note store is read once for all commits."""
        screened = screened_current_notes(restrict_to_ids(notes, cohort), lambda t: may_match_in_sentences(t, rules))
        return screened.where("text is not null").checkpoint()

    def build(work: DataFrame) -> DataFrame:
        return prediction_rows(score(cohort_instances(work, notes, rules, size, current=current())), classes)

    schema = prediction_schema(classes)
    run_batches(cohort, JOB, build, output_path, ledger_path, schema, size, batches_per_commit)
    return read_batches(spark, output_path, schema)


def stored_scores(class_scores: DataFrame, model_name: str) -> Callable[[DataFrame], DataFrame]:
    """A ``score`` step that joins instances to one model's stored class scores (distinct rows)."""
    scores = class_scores.where(F.col("model_name") == model_name).drop("model_name").distinct()
    return lambda instances: instances.join(scores, "instance_id")


def model_scores(scorer, problem_type: str = "single_label_classification",
                 classes: list[str] = USAGE_CLASSES) -> Callable[[DataFrame], DataFrame]:
    """A ``score`` step that runs a context scorer and turns its logits into labelled probabilities."""
    from mentionflow.operators.inference import label_scores

    return lambda instances: label_scores(scorer.logits(instances), scorer.labels, problem_type, classes=classes)


def main(argv: list[str] | None = None) -> None:
    """``python -m mentionflow.plans.predict_job``: score a numbered work list batch by batch."""
    import argparse
    import logging

    from mentionflow.operators.inference import OnnxScorer
    from mentionflow.operators.scoring import all_class_scores, apply_activation
    from mentionflow.session import local_session
    from mentionflow.sources.tables import SCHEMAS

    p = argparse.ArgumentParser(description="Extract and classify instances of a work list, per row-id batch.")
    p.add_argument("--cohort", required=True, help="Parquet work list (doc_id, row_id)")
    p.add_argument("--notes", required=True, help="Parquet note store")
    p.add_argument("--rules", required=True, help="Parquet rule lines or a text rule file")
    p.add_argument("--ledger", required=True)
    p.add_argument("--output", required=True, help="prediction table location (partitioned by batch_lo)")
    p.add_argument("--onnx-model", help="ONNX sequence classifier whose first output is the logits")
    p.add_argument("--tokenizer", help="tokenizer JSON file of the ONNX model")
    p.add_argument("--max-length", type=int, default=512)
    p.add_argument("--logits", help="instead of a model: Parquet logits table with stored outputs")
    p.add_argument("--model-labels", help="Parquet model label table (with --logits)")
    p.add_argument("--model-name", default="ends_usage_v3", help="model whose stored outputs are used")
    p.add_argument("--batch-size", type=int, default=BATCH_SIZE)
    p.add_argument("--batches-per-commit", type=int, default=BATCHES_PER_COMMIT)
    p.add_argument("--master", default=None, help="run locally with this many cores")
    a = p.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = local_session(cores=a.master) if a.master else SparkSession.builder.getOrCreate()
    cohort = spark.read.schema(SCHEMAS["cohort"]).parquet(a.cohort)
    notes = spark.read.schema(SCHEMAS["notes"]).parquet(a.notes)
    from mentionflow.plans.filter_job import _read_rules

    rule_lines = _read_rules(spark, a.rules)
    if a.onnx_model:
        scorer = OnnxScorer(a.onnx_model, a.tokenizer, USAGE_CLASSES, a.max_length)
        score = model_scores(scorer)
    elif a.logits and a.model_labels:
        logits = spark.read.schema(SCHEMAS["logits"]).parquet(a.logits)
        labels = spark.read.schema(SCHEMAS["model_labels"]).parquet(a.model_labels)
        score = stored_scores(all_class_scores(apply_activation(logits, labels)), a.model_name)
    else:
        raise SystemExit("give --onnx-model and --tokenizer, or --logits and --model-labels")
    out = run_predict_job(spark, cohort, notes, rule_lines, score, a.ledger, a.output, a.batch_size,
                          a.batches_per_commit)
    logging.getLogger(__name__).info("predictions in output: %d", out.count())


if __name__ == "__main__":
    main()
