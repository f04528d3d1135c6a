"""Note-store hygiene: current versions, lower-casing, conflicts and late entries.

The note store is append-only: repeated loads copy rows and amendments add a row
with the same ``doc_id`` and a later ``entry_ts``.  Everything downstream works on
one *current* row per note, so that instance ids cannot collide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionflow.functions.text import lower_text
from mentionflow.functions.time import utc_year

NOTE_COLUMNS = ["doc_id", "patient_id", "template_id", "station", "reference_ts", "entry_ts", "text"]


def spread_by_doc(notes: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Hash-partition a small input on ``doc_id`` when the scan gives too few tasks.

    A large store is read in many splits and needs no extra shuffle; a single small
    file is read by one task, so regex work would run on one core.  Partitioning on
    ``doc_id`` also serves every later per-note aggregation and window without
    another exchange.
    """
    spark = notes.sparkSession
    want = min_partitions or spark.sparkContext.defaultParallelism
    if notes.rdd.getNumPartitions() < want:
        return notes.repartition(want, "doc_id")
    return notes


# Work lists with up to this many distinct note ids are broadcast to the note scan (8 bytes
# per id, about 40 MB).
MAX_BROADCAST_IDS = 5_000_000


def restrict_to_ids(notes: DataFrame, ids: DataFrame, max_broadcast: int = MAX_BROADCAST_IDS) -> DataFrame:
    """Spare the work on notes whose doc_id is not in ``ids``, without moving any text.

    The distinct ids are counted first; up to ``max_broadcast`` of them are broadcast to a semi-join.  Beyond that all notes
    stay, since a join on large lists would shuffle every text.  Callers join what they derive from the notes to the ids.
    """
    distinct_ids = ids.select("doc_id").distinct()
    if distinct_ids.count() > max_broadcast:
        return notes
    return notes.join(F.broadcast(distinct_ids), "doc_id", "left_semi")


def current_notes(notes: DataFrame, with_versions: bool = False) -> DataFrame:
    """One current row per ``doc_id``.

    The current row has the latest ``entry_ts`` (null counts as oldest), then the
    greatest text in code-point order (null lowest), then the greatest values of the
    remaining columns in table order.  Columns are returned unchanged; ``versions``
    (optional) counts the distinct rows of the note.

    One aggregation on ``doc_id``: map-side partial aggregation collapses exact copies
    before the shuffle, and the result stays partitioned on ``doc_id`` for the
    sentence and match steps that follow.
    """
    cols = notes.columns
    rest = [c for c in cols if c not in ("doc_id", "entry_ts", "text")]
    order_key = F.struct(*[F.col(c) for c in ["entry_ts", "text", *rest]])
    aggs = [F.max(order_key).alias("_best")]
    if with_versions:
        aggs.append(F.count_distinct(F.struct(*[F.col(c) for c in cols if c != "doc_id"])).alias("versions"))
    out = notes.groupBy("doc_id").agg(*aggs)
    select = [F.col("doc_id")] + [F.col(f"_best.{c}").alias(c) for c in cols if c != "doc_id"]
    if with_versions:
        select.append(F.col("versions").cast("bigint"))
    return out.select(*select)


def current_lower_notes(notes: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current notes with their text lower-cased, restricted to ``columns`` plus doc_id and text.

    The lower-casing is part of the aggregation's result, so it runs once per note;
    filters on the text that follow cannot be pushed below it and repeat it per test.
    """
    src = spread_by_doc(notes)
    keep = [c for c in (columns or []) if c not in ("doc_id", "text")]
    rest = [c for c in src.columns if c not in ("doc_id", "entry_ts", "text")]
    best = F.max(F.struct(*[F.col(c) for c in ["entry_ts", "text", *rest]]))
    return src.groupBy("doc_id").agg(*[best[c].alias(c) for c in keep], lower_text(best["text"]).alias("text"))


def normalize_notes(notes: DataFrame) -> DataFrame:
    """Every notes row with its text lower-cased and its code-point length; nothing else changes."""
    text = lower_text(F.col("text"))
    return notes.select("doc_id", text.alias("text"), F.length(text).cast("int").alias("n_chars"))


def conflicting_note_versions(notes: DataFrame) -> DataFrame:
    """Note ids carrying two or more distinct non-null texts, with their entry-time range.

    Texts are compared by their SHA-256 digest so that only fixed-size keys are shuffled.
    """
    per_doc = notes.groupBy("doc_id").agg(
        F.count_distinct(F.when(F.col("text").isNotNull(), F.unhex(F.sha2(F.col("text"), 256)))).alias("n_texts"),
        F.min("entry_ts").alias("first_entry_ts"),
        F.max("entry_ts").alias("last_entry_ts"),
    )
    return per_doc.where(F.col("n_texts") >= 2).select(
        "doc_id", F.col("n_texts").cast("bigint"), "first_entry_ts", "last_entry_ts"
    )


def late_entry_counts(notes: DataFrame, late_seconds: int = 30 * 86400) -> DataFrame:
    """Per UTC year of care: rows, late entries, missing entry times and the largest lag in days.

    Exact repeats count once; rows are compared with the text replaced by its SHA-256
    digest, so the de-duplication shuffles fixed-size keys instead of note text.
    """
    rows = notes.select(
        *[c for c in notes.columns if c != "text"], F.unhex(F.sha2(F.col("text"), 256)).alias("_text_digest")
    ).dropDuplicates()
    lag = F.unix_micros("entry_ts") - F.unix_micros("reference_ts")
    return (
        rows.groupBy(utc_year(F.col("reference_ts"), notes.sparkSession).alias("year"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(lag > F.lit(late_seconds * 1_000_000)).alias("n_late"),
            F.count_if(F.col("entry_ts").isNull()).alias("n_null_entry"),
            F.max(F.floor(lag / F.lit(86_400_000_000))).alias("max_lag_days"),
        )
        .select(
            F.col("year").cast("int"),
            F.col("n_rows").cast("bigint"),
            F.col("n_late").cast("bigint"),
            F.col("n_null_entry").cast("bigint"),
            F.col("max_lag_days").cast("bigint"),
        )
    )


# Notes whose latest entry time holds several distinct texts are looked up again in the
# note store; up to this many ids are broadcast to that lookup, more are shuffled.
MAX_BROADCAST_TIED_IDS = 2_000_000


def screened_current_notes(notes: DataFrame, keep_text, derived: dict | None = None,
                           columns: list[str] | None = None) -> DataFrame:
    """Current notes where only texts that pass ``keep_text`` travel through the shuffle.

    ``keep_text`` and each entry of ``derived`` are functions of the lower-cased text
    column, evaluated on every version where it is read.  The result has doc_id, the
    requested ``columns``, each derived column and ``text`` (lower-cased; null unless the
    current version passed ``keep_text``), for every note.

    The current version is the greatest (entry_ts, text, other columns), nulls lowest.
    Per note, one aggregation carries the version order with a SHA-256 digest in place
    of the text; when the latest entry time holds a single distinct text, it already
    has the current row.  That per-note table is checkpointed in the shared work
    folder.  Only notes whose latest entry time holds several distinct texts are looked
    up again in the note store (broadcast ids below a size bound), so at scale only
    texts that pass the screen, and those rare ties, are shuffled.
    """
    from mentionflow.session import work_dir

    derived = derived or {}
    spark = notes.sparkSession
    work_dir(spark)
    src = spread_by_doc(notes)
    rest = [c for c in src.columns if c not in ("doc_id", "entry_ts", "text")]
    keep = [c for c in (columns or []) if c not in ("doc_id", "text")]
    lowered = src.select(*src.columns, lower_text(F.col("text")).alias("_low"))
    prepared = lowered.select(
        "doc_id", "entry_ts", *rest,
        F.unhex(F.sha2(F.col("text"), 256)).alias("_digest"),
        *[fn(F.col("_low")).alias(name) for name, fn in derived.items()],
        F.when(keep_text(F.col("_low")), F.col("_low")).alias("_kept"),
    )
    top = F.max(F.struct("entry_ts", "_digest", *derived, "_kept", *rest)).alias("_top")
    desc_ts = F.coalesce(-F.unix_micros("entry_ts"), F.lit(2**63 - 1))
    bottom = F.min(F.struct(desc_ts.alias("_t"), F.col("_digest").alias("_d"))).alias("_bottom")
    per_note = prepared.groupBy("doc_id").agg(top, bottom).select(
        "doc_id", "_top", F.col("_top._digest").eqNullSafe(F.col("_bottom._d")).alias("_unique")
    ).checkpoint()
    out_cols = [*keep, *derived]
    fast = per_note.where("_unique").select(
        "doc_id", *[F.col(f"_top.{c}").alias(c) for c in out_cols], F.col("_top._kept").alias("text")
    )
    tied = per_note.where(~F.col("_unique")).select("doc_id")
    n_tied = tied.count()
    if n_tied == 0:
        return fast
    lookup = F.broadcast(tied) if n_tied <= MAX_BROADCAST_TIED_IDS else tied
    exact = current_notes(src.join(lookup, "doc_id", "left_semi"))
    exact_low = exact.select("doc_id", *keep, lower_text(F.col("text")).alias("_low"))
    slow = exact_low.select(
        "doc_id", *keep, *[fn(F.col("_low")).alias(name) for name, fn in derived.items()],
        F.when(keep_text(F.col("_low")), F.col("_low")).alias("text"),
    )
    return fast.unionByName(slow)
