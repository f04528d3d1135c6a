"""Resumable batch runs: process the planned ranges the ledger does not record, write, then log.

The pending ranges stay a table that the work list is joined to.  They are processed in commits of
``batches_per_commit`` ranges, each one Spark job that is written and logged before the next starts, so a
stopped run loses one commit at most.  Only a commit's first and last range travel to the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionflow.operators.batches import BATCH_SIZE, batch_lo, pending_batches
from mentionflow.session import work_dir
from mentionflow.sources.ledger import append_ledger, read_batches, read_ledger, write_batches

log = logging.getLogger(__name__)

BATCHES_PER_COMMIT = 1_000


def run_batches(cohort: DataFrame, job: str, build: Callable[[DataFrame], DataFrame], output_path: str, ledger_path: str,
                schema: str, size: int = BATCH_SIZE, batches_per_commit: int = BATCHES_PER_COMMIT) -> None:
    """Per commit: ``build`` rows (with ``batch_lo``) from the work-list rows of its batches, replace their output, log them.

    A batch without rows loses its earlier output too; it is logged with ``n_rows = 0`` and is not rerun.
    """
    spark = cohort.sparkSession
    work_dir(spark)
    pending = pending_batches(cohort, read_ledger(spark, ledger_path), job, size).checkpoint()
    done = 0
    while True:
        group = pending.where(F.col("lo") > done).orderBy("lo").limit(batches_per_commit)
        first, last = group.agg(F.min("lo"), F.max("lo")).first()
        if first is None:
            return
        batches = pending.where(F.col("lo").between(first, last))
        # the row-id range reaches the scan of the work list
        work = cohort.where((F.col("row_id") >= first) & (F.col("row_id") < last + size)).join(
            batches.select("lo"), batch_lo(F.col("row_id"), size) == F.col("lo"), "left_semi")
        write_batches(build(work), output_path, batches)
        counts = (
            read_batches(spark, output_path, schema).where(F.col("batch_lo").between(first, last))
            .groupBy(F.col("batch_lo").alias("lo")).agg(F.count("*").alias("n_rows"))
        )
        append_ledger(batches.join(counts, "lo", "left").fillna(0, ["n_rows"]), ledger_path, job)
        log.info("%s: logged the batches from %d to %d", job, first, last)
        done = last
