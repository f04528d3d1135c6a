"""Filter job: keep work-list notes whose lower-cased text matches a rule, per row-id batch.

Run it as ``python -m mentionflow.plans.filter_job --cohort ... --notes ... --rules ...
--ledger ... --output ...``.  Batches already in the ledger for job ``screen`` (equal
lo and hi) are skipped; each processed batch's matched ids replace any earlier write
of that batch, and the batch is then logged, empty batches included.
"""

from __future__ import annotations

import argparse
import logging
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.operators.batches import BATCH_SIZE, batch_lo, doc_match_flags
from mentionflow.operators.notes import restrict_to_ids
from mentionflow.operators.rules import invalid_rule_lines, parse_rules, read_rule_file
from mentionflow.plans.batch_run import BATCHES_PER_COMMIT, run_batches
from mentionflow.sources.ledger import read_batches
from mentionflow.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

MATCHED_IDS_SCHEMA = "doc_id bigint, row_id bigint, batch_lo bigint"
JOB = "screen"


def matched_notes(cohort: DataFrame, notes: DataFrame, rules) -> DataFrame:
    """Ids of the notes with a matching version.

    Rules are tested where the notes are read, so only (doc_id, flag) pairs are shuffled, never text.
    """
    return doc_match_flags(restrict_to_ids(notes, cohort), rules).where("matched").select("doc_id")


def matched_ids(work: DataFrame, matched: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """(doc_id, row_id, batch_lo) of work-list rows whose note matched."""
    rows = work.select("doc_id", "row_id", batch_lo(F.col("row_id"), size).alias("batch_lo")).distinct()
    return rows.join(matched, "doc_id").select("doc_id", "row_id", "batch_lo")


def run_filter_job(spark: SparkSession, cohort: DataFrame, notes: DataFrame, rule_lines: DataFrame,
                   ledger_path: str, output_path: str, size: int = BATCH_SIZE,
                   batches_per_commit: int = BATCHES_PER_COMMIT, invalid_rules_path: str | None = None) -> DataFrame:
    """Run the filter job over the pending batches; return every id written to ``output_path``."""
    rules, invalid = parse_rules(rule_lines)
    for line_no, line, reason in invalid:
        log.warning("rule line %s set aside (%s): %r", line_no, reason, line)
    if invalid_rules_path is not None:
        invalid_rule_lines(rule_lines).coalesce(1).write.mode("overwrite").parquet(invalid_rules_path)
    # the note store is read once for all commits, and only if there is one
    matched = cache(lambda: matched_notes(cohort, notes, rules).checkpoint())
    run_batches(cohort, JOB, lambda work: matched_ids(work, matched(), size),
                output_path, ledger_path, MATCHED_IDS_SCHEMA, size, batches_per_commit)
    return read_batches(spark, output_path, MATCHED_IDS_SCHEMA)


def _read_rules(spark: SparkSession, path: str) -> DataFrame:
    if path.endswith(".parquet"):
        return spark.read.schema(SCHEMAS["rule_lines"]).parquet(path)
    return read_rule_file(spark, path)


def main(argv: list[str] | None = None) -> None:
    from mentionflow.session import local_session

    p = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    p.add_argument("--cohort", required=True, help="Parquet work list (doc_id, row_id)")
    p.add_argument("--notes", required=True, help="Parquet note store")
    p.add_argument("--rules", required=True, help="rule file: Parquet rule lines or text, one pattern,category per line")
    p.add_argument("--ledger", required=True, help="ledger table location")
    p.add_argument("--output", required=True, help="matched-id table location (partitioned by batch_lo)")
    p.add_argument("--invalid-rules", default=None, help="where to write the rule lines set aside")
    p.add_argument("--batch-size", type=int, default=BATCH_SIZE)
    p.add_argument("--batches-per-commit", type=int, default=BATCHES_PER_COMMIT)
    p.add_argument("--master", default=None, help="run locally with this many cores, e.g. 8 (default: spark-submit's)")
    a = p.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = local_session(cores=a.master) if a.master else SparkSession.builder.getOrCreate()
    cohort = spark.read.schema(SCHEMAS["cohort"]).parquet(a.cohort)
    notes = spark.read.schema(SCHEMAS["notes"]).parquet(a.notes)
    out = run_filter_job(spark, cohort, notes, _read_rules(spark, a.rules), a.ledger, a.output,
                         a.batch_size, a.batches_per_commit, a.invalid_rules)
    log.info("matched ids in output: %d", out.count())


if __name__ == "__main__":
    main()
