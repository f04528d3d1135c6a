"""Streaming jobs over notes arriving in any order and grouping.

* ``stream_rule_filter``: matching note ids, each written once to an append-only
  table, and the smallest entry time of their matching versions.
* ``stream_mentions_by_day``: per day of care, notes and rule-matching notes; late
  rows update the counts of their (earlier) day, and no row is dropped for lateness.
* ``stream_extract_instances``: instances of each note's current version, merged into
  a table whenever a newer version arrives.

Every job keeps its progress in a checkpoint folder and resumes after a stop; the
sinks are idempotent per micro-batch, so a replayed batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mentionflow.functions.text import lower_text
from mentionflow.functions.time import utc_date
from mentionflow.operators.matching import any_rule_matches, matched_rule_ids
from mentionflow.operators.rules import Rule
from mentionflow.sources.ledger import read_or_empty
from mentionflow.sources.tables import SCHEMAS
from mentionflow.streaming.upsert import InstanceTable

DAY_DOCS_SCHEMA = "day date, doc_id bigint, matched boolean, month date"


def read_note_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                     file_glob: str | None = None) -> DataFrame:
    """A stream of notes rows from Parquet files arriving in the folder ``path``.

    ``file_glob`` keeps only matching file names, for a folder shared with other tables.
    """
    reader = spark.readStream.schema(SCHEMAS["notes"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        exc = query.exception()
        if exc is not None:
            raise RuntimeError(str(exc))
    return query


# --- matching note ids -------------------------------------------------------------------------

IDS_SCHEMA = "doc_id bigint"
FIRST_ENTRY_SCHEMA = "doc_id bigint, first_entry_ts timestamp, batch_id bigint"


def _matching_versions(notes_stream: DataFrame, rules: list[Rule]) -> DataFrame:
    lowered = notes_stream.select("doc_id", "entry_ts", lower_text(F.col("text")).alias("text"))
    # one row per matching rule; the text is lower-cased once, before the rule tests
    hits = lowered.select("doc_id", "entry_ts", F.explode(matched_rule_ids(F.col("text"), rules)).alias("rule_id"))
    return hits.select("doc_id", "entry_ts")


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def start_rule_filter(notes_stream: DataFrame, rules: list[Rule], ids_path: str, first_entry_path: str,
                      checkpoint_path: str, available_now: bool = True) -> list[StreamingQuery]:
    """Two queries over the same stream of notes, each with its own checkpoint folder.

    * ids: every note id with a matching version, appended once to a Parquet table; the
      state store remembers the ids already written, and the file sink commits each
      micro-batch exactly once, so a restart neither loses nor repeats ids.
    * first entry: the running minimum entry time of each id's matching versions,
      written per micro-batch as changed rows (a replayed batch overwrites its own
      partition), because an earlier version may arrive after the id was written.

    State grows with the number of matching notes; use the RocksDB state store at scale.
    """
    matched = _matching_versions(notes_stream, rules)
    ids = matched.select("doc_id").dropDuplicates(["doc_id"])
    q_ids = _trigger(ids.writeStream.format("parquet").outputMode("append")
                     .option("checkpointLocation", f"{checkpoint_path.rstrip('/')}/ids"), available_now).start(ids_path)

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(first_entry_path))

    first = matched.groupBy("doc_id").agg(F.min("entry_ts").alias("first_entry_ts"))
    q_first = _trigger(first.writeStream.outputMode("update")
                       .option("checkpointLocation", f"{checkpoint_path.rstrip('/')}/first-entry")
                       .foreachBatch(write_changes), available_now).start()
    return [q_ids, q_first]


def matching_ids(spark: SparkSession, ids_path: str, first_entry_path: str) -> DataFrame:
    """(doc_id, first_entry_ts): every id with a matching version and its smallest non-null entry time."""
    ids = read_or_empty(spark, ids_path, IDS_SCHEMA)
    first = read_or_empty(spark, first_entry_path, FIRST_ENTRY_SCHEMA).groupBy("doc_id").agg(
        F.min("first_entry_ts").alias("first_entry_ts"))
    return ids.join(first, "doc_id", "left")


# --- daily counts ------------------------------------------------------------------------------

def _merge_day_docs(batch: DataFrame, rules: list[Rule], day_docs_path: str) -> None:
    spark = batch.sparkSession
    lowered = batch.select("doc_id", "reference_ts", lower_text(F.col("text")).alias("text"))
    day = utc_date(F.col("reference_ts"), spark)
    rows = lowered.select(
        day.alias("day"), "doc_id", any_rule_matches(F.col("text"), rules).alias("matched"),
        F.trunc(day, "month").alias("month"),
    )
    months = rows.select("month").distinct()
    old = read_or_empty(spark, day_docs_path, DAY_DOCS_SCHEMA).join(months, "month", "left_semi")
    merged = old.unionByName(rows).groupBy("month", "day", "doc_id").agg(F.max("matched").alias("matched"))
    merged = merged.checkpoint()  # the partitions read above are overwritten below
    (merged.select("day", "doc_id", "matched", "month").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(day_docs_path))


def start_mentions_by_day(notes_stream: DataFrame, rules: list[Rule], day_docs_path: str, checkpoint_path: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep, per day of care, the distinct notes and whether any of their versions matches.

    The table is partitioned by month of care; each micro-batch rewrites only the
    months it touches, however old they are, so late rows update their own day.
    """
    writer = (notes_stream.writeStream.option("checkpointLocation", checkpoint_path)
              .foreachBatch(lambda df, _: _merge_day_docs(df, rules, day_docs_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def daily_counts(spark: SparkSession, day_docs_path: str) -> DataFrame:
    """(day, n_notes, n_matching) from the per-day note table."""
    docs = read_or_empty(spark, day_docs_path, DAY_DOCS_SCHEMA)
    return docs.groupBy("day").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_notes"), F.count_if("matched").cast("bigint").alias("n_matching")
    )


# --- instances ---------------------------------------------------------------------------------

def start_extract_instances(notes_stream: DataFrame, rules: list[Rule], table_path: str, checkpoint_path: str,
                            history: Callable[[SparkSession], DataFrame], available_now: bool = True) -> StreamingQuery:
    """Keep the instances of each note's current version as notes arrive, in any order.

    Every micro-batch is merged into an ``upsert.InstanceTable``, which then holds the instances of current
    versions only.  A replayed batch changes nothing.  ``history`` reads all notes that have arrived, to compare two texts
    of one entry time; neither the table nor the stream's state keeps texts.
    """
    def merge(batch: DataFrame, _: int) -> None:
        InstanceTable(batch.sparkSession, table_path).merge(batch, rules, history(batch.sparkSession))

    writer = notes_stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(merge)
    return _trigger(writer, available_now).start()


def run_to_end(query):
    """Wait for ``availableNow`` queries to process everything present, raising an error if any."""
    for one in (query if isinstance(query, list) else [query]):
        _run(one, True)
    return query
