"""Work-list batches: half-open row-id ranges, the ledger of finished ones, and row numbering.

A cohort is a work list of (doc_id, row_id).  Jobs process it in ranges
[lo, lo + size) with lo = 1, 1 + size, ...; a ledger records finished ranges so a
stopped run resumes where it left off.  A row's batch is a column expression
(``batch_lo``), so batch membership needs no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mentionflow.functions.text import lower_text
from mentionflow.operators.instances import extract_instances
from mentionflow.operators.matching import any_rule_matches
from mentionflow.operators.notes import current_lower_notes, restrict_to_ids
from mentionflow.operators.rules import Rule
from mentionflow.session import work_dir

BATCH_SIZE = 10_000
LEDGER_SCHEMA = "job string, lo bigint, hi bigint, n_rows bigint, logged_ts timestamp"


def batch_lo(row_id: Column, size: int = BATCH_SIZE) -> Column:
    """Start of the batch holding ``row_id``: 1 + floor((row_id - 1) / size) * size (null below 1)."""
    return F.when(row_id >= 1, F.lit(1) + F.floor((row_id - 1) / F.lit(size)) * F.lit(size)).cast("bigint")


def plan_batches(cohort: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """(lo, hi, n_rows): every range up to the largest row_id, with its distinct row ids (0 if none)."""
    if size <= 0:
        raise ValueError("batch size must be positive")
    top = cohort.agg(F.max("row_id").alias("m"))
    last_k = F.floor((F.col("m") - 1) / F.lit(size))
    ks = top.where(F.col("m") >= 1).select(F.explode(F.sequence(F.lit(0).cast("bigint"), last_k.cast("bigint"))).alias("k"))
    planned = ks.select((F.lit(1) + F.col("k") * F.lit(size)).cast("bigint").alias("lo"))
    rows = cohort.where(F.col("row_id") >= 1).select("row_id").distinct()
    counts = rows.groupBy(batch_lo(F.col("row_id"), size).alias("lo")).agg(F.count(F.lit(1)).alias("n_rows"))
    out = planned.join(counts, "lo", "left")
    return out.select(
        "lo", (F.col("lo") + F.lit(size)).cast("bigint").alias("hi"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
    )


def finished_ranges(ledger: DataFrame, job: str) -> DataFrame:
    """Distinct (lo, hi) ranges the ledger records as finished for ``job``."""
    return ledger.where(F.col("job") == job).select("lo", "hi").distinct()


def pending_batches(cohort: DataFrame, ledger: DataFrame, job: str = "screen", size: int = BATCH_SIZE) -> DataFrame:
    """Planned batches not yet finished: a range counts as finished only with equal lo and hi."""
    planned = plan_batches(cohort, size).select("lo", "hi")
    return planned.join(finished_ranges(ledger, job), ["lo", "hi"], "left_anti")


def doc_match_flags(notes: DataFrame, rules: list[Rule]) -> DataFrame:
    """(doc_id, matched): whether any lower-cased version of the note matches a rule.

    Each version is tested where it is read; only (doc_id, flag) is shuffled.
    """
    lowered = notes.select("doc_id", lower_text(F.col("text")).alias("text"))
    flags = lowered.select("doc_id", any_rule_matches(F.col("text"), rules).alias("m"))
    return flags.groupBy("doc_id").agg(F.max("m").alias("matched"))


def batch_counts(cohort: DataFrame, notes: DataFrame, rules: list[Rule], size: int = BATCH_SIZE) -> DataFrame:
    """Per planned batch: distinct cohort notes that exist (candidates) and that match a rule (matched)."""
    pairs = cohort.where(F.col("row_id") >= 1).select("doc_id", batch_lo(F.col("row_id"), size).alias("lo")).distinct()
    joined = pairs.join(doc_match_flags(restrict_to_ids(notes, pairs), rules), "doc_id")
    counts = joined.groupBy("lo").agg(F.count(F.lit(1)).alias("candidates"), F.count_if("matched").alias("matched"))
    planned = plan_batches(cohort, size).select("lo", "hi")
    out = planned.join(counts, "lo", "left")
    return out.select(
        "lo", "hi",
        F.coalesce(F.col("candidates"), F.lit(0)).cast("bigint").alias("candidates"),
        F.coalesce(F.col("matched"), F.lit(0)).cast("bigint").alias("matched"),
    )


def global_row_number(df: DataFrame, order_col: str, name: str = "row_id", n_ranges: int | None = None) -> DataFrame:
    """Number rows 1..n in ascending ``order_col`` (unique values) without a single-task window.

    Rows are range-partitioned on the key, numbered inside each range, and shifted by
    the sizes of the ranges before it.  The ranges come from a sample, which may differ
    when it is taken again, so the ranged rows are written once.  Only one row per range
    travels to compute the offsets.
    """
    spark = df.sparkSession
    work_dir(spark)
    n = n_ranges or max(1, spark.sparkContext.defaultParallelism)
    ranged = df.repartitionByRange(n, order_col).withColumn("_range", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(order_col)))
    sizes = local.groupBy("_range").agg(F.max("_local").alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = local.join(F.broadcast(offsets), "_range")
    return numbered.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop("_range", "_local", "_offset")


def filtered_doc_ids(cohort: DataFrame, notes: DataFrame, rules: list[Rule]) -> DataFrame:
    """Distinct cohort doc_ids with at least one lower-cased note version matching a rule."""
    ids = cohort.select("doc_id").distinct()
    matched = doc_match_flags(restrict_to_ids(notes, ids), rules).where("matched").select("doc_id")
    return ids.join(matched, "doc_id")


def assign_row_ids(cohort: DataFrame, notes: DataFrame, rules: list[Rule]) -> DataFrame:
    """Number the rule-matching cohort notes from 1 in doc_id order, dense and without gaps."""
    ids = filtered_doc_ids(cohort, notes, rules)
    return global_row_number(ids, "doc_id").select("doc_id", "row_id")


def row_range_filter(df: DataFrame, lo: int, hi: int, column: str = "row_id") -> DataFrame:
    """Rows with lo <= column < hi; the predicate reaches a Parquet or JDBC scan."""
    return df.where((F.col(column) >= lo) & (F.col(column) < hi))


def cohort_range_read(cohort: DataFrame, notes: DataFrame, lo: int, hi: int) -> DataFrame:
    """Cohort rows with lo <= row_id < hi joined to their notes' lower-cased texts, de-duplicated.

    The range predicate reaches the cohort scan; the join and the distinct share one
    partitioning on doc_id.
    """
    rows = row_range_filter(cohort, lo, hi).select("doc_id", "row_id").distinct()
    texts = restrict_to_ids(notes, rows).select("doc_id", lower_text(F.col("text")).alias("text"))
    return rows.join(texts, "doc_id").select("doc_id", "row_id", "text").distinct()


def cohort_instances(cohort: DataFrame, notes: DataFrame, rules: list[Rule], size: int = BATCH_SIZE,
                     current: DataFrame | None = None) -> DataFrame:
    """Instances of the cohort's current notes, one row per cohort row_id, with its batch.

    ``current`` (doc_id, lower-cased text) may be given, for example screened current
    notes that keep only texts that can hold a mention.
    """
    pairs = cohort.select("doc_id", "row_id").distinct()
    cur = (current if current is not None else current_lower_notes(notes)).join(
        pairs.select("doc_id").distinct(), "doc_id", "left_semi")
    inst = extract_instances(cur, rules)
    out = inst.join(pairs, "doc_id")
    return out.select(
        "row_id", batch_lo(F.col("row_id"), size).alias("batch_lo"),
        "instance_id", "doc_id", "sent_idx", "span_start", "span_end", "term", "context",
    )


def stale_batches(cohort: DataFrame, notes: DataFrame, ledger: DataFrame, job: str = "screen",
                  size: int = BATCH_SIZE) -> DataFrame:
    """Finished batches with a cohort note that received a version entered after the batch was logged."""
    done = (
        ledger.where((F.col("job") == job) & (F.col("hi") == F.col("lo") + F.lit(size)) & (F.col("lo") >= 1)
                     & (((F.col("lo") - 1) % F.lit(size)) == 0))
        .groupBy("lo", "hi").agg(F.max("logged_ts").alias("logged_ts"))
    )
    members = cohort.where(F.col("row_id") >= 1).select("doc_id", batch_lo(F.col("row_id"), size).alias("lo")).distinct()
    members = members.join(done.select("lo"), "lo", "left_semi")
    newest = restrict_to_ids(notes.select("doc_id", "entry_ts"), members).groupBy("doc_id").agg(
        F.max("entry_ts").alias("newest_entry"))
    joined = members.join(done, "lo").join(newest, "doc_id")
    late = joined.where(F.col("newest_entry") > F.col("logged_ts"))
    out = late.groupBy("lo", "hi", "logged_ts").agg(F.count_distinct("doc_id").alias("n_late"))
    return out.select("lo", "hi", "logged_ts", F.col("n_late").cast("bigint"))
