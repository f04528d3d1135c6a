"""An instance table kept current by merges that write only the notes they change.

The table is a folder of numbered generations, each written once and never changed:

* ``base-N`` has one row for every note merged so far;
* ``change-N`` has one row for every note that merge N added or changed.

A row holds the version that the note is at (entry time and a digest of its text) and all of the
version's instances.  A changed note without instances is a delete marker: its row hides the instances
of earlier generations.  Reading takes each note's newest row.  Now and then the changes are
compacted into a new base.

A generation counts once Spark has marked it as finished, so a stopped merge leaves the table as it was,
and merging the same rows again changes nothing.  One job at a time may write to a table.  Generations older
than the newest base stay until their owner deletes them, so that running readers can finish.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.functions.text import lower_text
from mentionflow.operators.instances import INSTANCE_COLUMNS, extract_instances
from mentionflow.operators.matching import may_match_in_sentences
from mentionflow.operators.notes import restrict_to_ids, screened_current_notes
from mentionflow.operators.rules import Rule

INSTANCE_FIELDS = [c for c in INSTANCE_COLUMNS if c != "doc_id"]
ROW_SCHEMA = ("doc_id bigint, merge_id bigint, entry_ts timestamp, digest binary, instances array<struct<instance_id: string, "
              "sent_idx: int, span_start: int, span_end: int, term: string, terms: array<string>, context: string>>")


class Generation(NamedTuple):
    number: int
    kind: str
    path: str
    finished: bool


def _digest(lowered: Column) -> Column:
    return F.unhex(F.sha2(lowered, 256))


def _time(entry_ts: Column) -> Column:
    """Entry time to compare by; a missing one is the oldest."""
    return F.coalesce(F.unix_micros(entry_ts), F.lit(1 - 2**63))


class InstanceTable:
    """The instances of each note's current version, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str, compact_after: int = 20):
        self.spark = spark
        self.path = path.rstrip("/")
        self.compact_after = compact_after

    def generations(self) -> list[Generation]:
        """All generations by number, unfinished ones included."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        root = hadoop.Path(self.path)
        files = root.getFileSystem(self.spark._jsc.hadoopConfiguration())
        found = []
        for status in files.listStatus(root) if files.exists(root) else []:
            kind, _, number = status.getPath().getName().partition("-")
            if kind in ("base", "change"):
                path = f"{self.path}/{kind}-{number}"
                found.append(Generation(int(number), kind, path, files.exists(hadoop.Path(path, "_SUCCESS"))))
        return sorted(found)

    def _current(self) -> list[Generation]:
        """The newest base and the changes since."""
        done = [g for g in self.generations() if g.finished]
        start = max((i for i, g in enumerate(done) if g.kind == "base"), default=0)
        return done[start:]

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(ROW_SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], ROW_SCHEMA)

    def notes(self, columns: list[str], where: Column | None = None) -> DataFrame:
        """doc_id and ``columns`` of each note's newest row, for the notes that ``where`` (on doc_id) selects.

        Only the changes are grouped; the base is read as it lies, less the changed notes.
        """
        where = F.lit(True) if where is None else where
        current = self._current()
        base = self._read([g.path for g in current if g.kind == "base"]).where(where).select("doc_id", *columns)
        changes = [g.path for g in current if g.kind == "change"]
        if not changes:
            return base
        latest = self._read(changes).where(where).groupBy("doc_id").agg(F.max_by(F.struct(*columns), "merge_id").alias("row"))
        latest = latest.select("doc_id", "row.*")
        return base.join(latest.select("doc_id"), "doc_id", "left_anti").unionByName(latest)

    def instances(self) -> DataFrame:
        """The instances of all current versions."""
        return self.notes(["instances"]).select("doc_id", F.inline("instances")).select(*INSTANCE_COLUMNS)

    def _write(self, rows: DataFrame, kind: str) -> None:
        number = max((g.number for g in self.generations()), default=0) + 1
        # ranges of doc_id let later merges skip the files that hold none of their notes
        (rows.withColumn("merge_id", F.lit(number).cast("bigint")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
         .write.parquet(f"{self.path}/{kind}-{number}"))

    def compact(self) -> None:
        """Write a new base from each note's newest row."""
        self._write(self.notes(["entry_ts", "digest", "instances"]), "base")

    def merge(self, rows: DataFrame, rules: list[Rule], history: DataFrame) -> None:
        """Bring the table up to date with newly arrived notes rows.

        A note changes when the rows hold a later version of it: a later entry time, or the same one and a greater
        text.  ``history`` is a notes table that holds all rows merged so far.  It is read only for notes that have two texts of one
        entry time, since the table keeps no texts.
        """
        arrived = rows.select("doc_id", "entry_ts", "text")
        new = screened_current_notes(arrived, lambda text: may_match_in_sentences(text, rules), {"digest": _digest}, ["entry_ts"])
        low, high = new.agg(F.min("doc_id"), F.max("doc_id")).first()
        if low is None:
            return
        stored = restrict_to_ids(self.notes(["entry_ts", "digest"], F.col("doc_id").between(low, high)), new)
        pairs = new.join(stored.select("doc_id", F.struct("entry_ts", "digest").alias("old")), "doc_id", "left")
        then, now = _time(F.col("old.entry_ts")), _time(F.col("entry_ts"))
        tied = F.col("old").isNotNull() & (then == now) & ~F.col("digest").eqNullSafe(F.col("old.digest"))
        pairs = pairs.withColumn("tied", tied).where(F.col("old").isNull() | (now > then) | F.col("tied")).checkpoint()
        ties = pairs.where("tied")
        changed = pairs.where("not tied")
        if not ties.isEmpty():
            changed = changed.unionByName(ties.join(self._greater_texts(ties, history.select(*arrived.columns).unionByName(arrived)), "doc_id", "left_semi"))
        if changed.isEmpty():
            return
        found = extract_instances(changed.select("doc_id", "text"), rules).groupBy("doc_id").agg(
            F.collect_list(F.struct(*INSTANCE_FIELDS)).alias("instances"))
        first = not self._current()
        self._write(changed.select("doc_id", "entry_ts", "digest").join(found, "doc_id", "left"), "base" if first else "change")
        if len(self._current()) > self.compact_after:
            self.compact()

    @staticmethod
    def _greater_texts(ties: DataFrame, history: DataFrame) -> DataFrame:
        """doc_id of the ties whose new text is greater than the stored one."""
        texts = restrict_to_ids(history, ties).select(
            "doc_id", _time(F.col("entry_ts")).alias("at"), "text", _digest(lower_text(F.col("text"))).alias("seen"))
        both = ties.select("doc_id", _time(F.col("entry_ts")).alias("at"), "digest", F.col("old.digest").alias("old_digest"))
        return (
            texts.join(both, ["doc_id", "at"])
            .where(F.col("seen").eqNullSafe(F.col("digest")) | F.col("seen").eqNullSafe(F.col("old_digest")))
            .groupBy("doc_id", "digest").agg(F.max(F.struct("text", "seen")).alias("greatest"))
            .where(F.col("greatest.seen").eqNullSafe(F.col("digest"))).select("doc_id")
        )
