"""Lines that many documents share, found with levelled sorted runs.

A run is a table of line digests, sorted by digest: for each line, how many documents held it and which document
may keep it.  Documents arrive in batches.  Each batch merge-anti-joins the runs: a line that no run knows is
new, and the batch's greatest document becomes its holder; a line that is known only adds to its count.
The batch then adds its own run.  When a level has FAN_OUT runs they are compacted into one run of the next
level, so a line is rewritten about log(batches) times.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionflow.llm.storage import Workspace

FAN_OUT = 4
BLANKS = b" \t\n\x0b\x0c\r"
LINES_TYPE = "key long, lines array<binary>"
KEPT_TYPE = "key long, n_lines long, n_dropped long, kept string"


def line_digests(text: str | None, min_chars: int) -> list[bytes]:
    """16-byte digest of each line's key, or b"" for a line whose key is shorter than ``min_chars``.

    The key is the line without ASCII white space at both ends, A-Z in lower case.
    """
    out = []
    for line in (text or "").encode("utf-8", "surrogatepass").split(b"\n"):
        line = line.strip(BLANKS)
        # a code point has 1 to 4 bytes
        if len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode("utf-8", "surrogatepass")) < min_chars:
            out.append(b"")
        else:
            out.append(hashlib.blake2b(line.lower(), digest_size=16).digest())
    return out


class LineRuns:
    """An index of line digests in levels of sorted runs: columns line, documents, holder."""

    def __init__(self, work: Workspace):
        self.work = work
        self.levels: list[list[str]] = []
        self.tables: dict[str, DataFrame] = {}
        self.count = 0

    def _add(self, run: DataFrame, level: int) -> None:
        name = f"run-{level}-{self.count}"
        self.count += 1
        self.tables[name] = self.work.save(run.repartition("line").sortWithinPartitions("line"), name)
        if len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(name)
        if len(self.levels[level]) == FAN_OUT:
            merged, self.levels[level] = self.levels[level], []
            self._add(self._merged(merged), level + 1)
            self.work.drop(*merged)
            for old in merged:
                del self.tables[old]

    def _merged(self, names: list[str]) -> DataFrame:
        rows = self.tables[names[0]]
        for name in names[1:]:
            rows = rows.unionByName(self.tables[name])
        return rows.groupBy("line").agg(F.sum("documents").alias("documents"), F.max("holder").alias("holder"))

    def add_batch(self, lines: DataFrame) -> None:
        """Add a batch of distinct (key, line) rows.  Lines seen in earlier batches keep their holder."""
        batch = lines.groupBy("line").agg(F.count("*").alias("documents"), F.max("key").alias("holder"))
        for name in list(self.tables):
            known = self.tables[name].select("line", F.lit(True).alias("known"))
            batch = batch.join(known, "line", "left").select(
                "line", "documents", F.when(F.col("known").isNull(), F.col("holder")).alias("holder"))
        self._add(batch, 0)

    def totals(self) -> DataFrame:
        return self._merged(list(self.tables))


def drop_shared_lines(df: DataFrame, key: str, text: str, min_chars: int = 40, min_documents: int = 5,
                      batches: int = 4) -> DataFrame:
    """Per row: key, n_lines, n_dropped and the ``kept`` text.

    A line whose key has ``min_chars`` or more and occurs in ``min_documents`` or more documents stays only in
    the document with the greatest key that holds it, every time it occurs there.  Batches go from the greatest keys down, so the first batch
    with a line has its holder.  A null text is one empty line.  Rows are documents: repeated rows
    count separately and, sharing a key, keep or lose the same lines.  A null key counts as the smallest.
    """
    work = Workspace(df.sparkSession, "line-dedup")
    rows = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))

    def digests(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [list(set(line_digests(t.as_py(), min_chars)) - {b""}) for t in part.column("text")]
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(found, pa.list_(pa.binary()))], ["key", "lines"])

    low, high = rows.agg(F.min("key"), F.max("key")).first()
    width = ((high or 0) - (low or 0)) // batches + 1
    # keys can be hashes of 64 bits, whose differences no long holds
    exact = lambda n: F.lit(n).cast("decimal(20,0)")
    # the quotient is rounded, which can take the last key one batch too far; a null key belongs to the last batch
    batch = F.least(F.floor((exact(high) - F.col("key")) / exact(str(width))), F.lit(batches - 1)).cast("int")
    held = work.save(
        rows.mapInArrow(digests, LINES_TYPE)
        .select(batch.alias("batch"), F.coalesce("key", F.lit(-(2**63))).alias("key"), F.explode("lines").alias("line")), "lines")
    runs = LineRuns(work)
    for i in range(batches):
        runs.add_batch(held.where(F.col("batch") == i))
    shared = runs.totals().where(F.col("documents") >= min_documents)
    # the lines each document loses; bounded by its own number of lines
    losses = (
        held.join(shared, "line").where("key < holder")
        .groupBy("key").agg(F.collect_set("line").alias("lines"))
    )

    def rewrite(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            out = []
            for t, gone in zip(part.column("text"), part.column("lines")):
                t, gone = t.as_py() or "", set(gone.as_py() or ())
                lines = t.split("\n")
                kept = [x for x, d in zip(lines, line_digests(t, min_chars)) if d not in gone] if gone else lines
                out.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
            n, dropped, kept = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(n, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.string())],
                ["key", "n_lines", "n_dropped", "kept"])

    cleaned = (
        rows.alias("r").join(losses.alias("l"), F.coalesce("r.key", F.lit(-(2**63))) == F.col("l.key"), "left")
        .select("r.key", "r.text", "l.lines").mapInArrow(rewrite, KEPT_TYPE)
    )
    return cleaned.withColumnRenamed("key", key)
