"""Near-duplicate vectors by Euclidean p-stable hashing.

Vectors are scaled to length one and projected on random directions; the projections, cut into steps of
BUCKET_WIDTH, name a bucket in each of several tables.  Vectors that share a bucket are compared exactly.  The number of
directions grows with the logarithm of the number of vectors, and the number of tables follows from the recall asked for.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionflow.llm.components import connected
from mentionflow.llm.storage import Workspace

BUCKET_WIDTH = 1.0
# vectors expected by chance in a bucket, and the most compared at a time
EXPECTED, BLOCK = 64, 1024


def _same_step(distance: float) -> float:
    """Chance that one projection puts two vectors at this distance in one step."""
    r = BUCKET_WIDTH / distance
    return math.erf(r / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def table_sizes(vectors: int, cosine: float, recall: float) -> tuple[int, int]:
    """(directions per table, tables) so that a pair at the threshold meets with probability ``recall``."""
    near, far = _same_step(math.sqrt(2 - 2 * cosine)), _same_step(math.sqrt(2))
    directions = max(2, math.ceil(math.log(max(2.0, vectors / EXPECTED)) / -math.log(far)))
    return directions, math.ceil(math.log(1 - recall) / math.log(1 - near**directions))


def _buckets(units: np.ndarray, directions: int, tables: int) -> np.ndarray:
    """A 64-bit bucket name per vector and table."""
    rng = np.random.default_rng(units.shape[1])
    lines = rng.normal(size=(units.shape[1], tables * directions))
    steps = np.floor((units @ lines + rng.uniform(0, BUCKET_WIDTH, tables * directions)) / BUCKET_WIDTH).astype(np.int64)
    mix = rng.integers(1, 2**62, directions) * 2 + 1
    return (steps.reshape(len(units), tables, directions) * mix).sum(2)


def _units(column: pa.Array) -> np.ndarray:
    x = np.array(column.to_pylist(), float)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _compare(rows: pa.Table, cosine: float, directions: int, tables: int) -> list[tuple[int, int, int]]:
    """Links in one bucket that no earlier table has found: (node, linked rows, smallest linked node)."""
    node, size, table = rows["node"].to_numpy(), rows["size"].to_numpy(), rows["table"][0].as_py()
    block, (one, two) = rows["block"].to_numpy(), (rows["one"][0].as_py(), rows["two"][0].as_py())
    x = _units(rows["vector"])
    a, b = (np.arange(len(x)),) * 2 if one == two else (np.flatnonzero(block == one), np.flatnonzero(block == two))
    i, j = np.nonzero(x[a] @ x[b].T >= cosine)
    i, j = a[i], b[j]
    if one == two:
        i, j = i[i < j], j[i < j]
    if len(i) and table:
        earlier = _buckets(x, directions, tables)[:, :table]
        fresh = np.array([not (earlier[p] == earlier[q]).any() for p, q in zip(i, j)], bool)
        i, j = i[fresh], j[fresh]
    if not len(i):
        return []
    linked, least = np.zeros(len(x), np.int64), node.copy()
    np.add.at(linked, i, size[j])
    np.add.at(linked, j, size[i])
    np.minimum.at(least, i, node[j])
    np.minimum.at(least, j, node[i])
    # every link is kept in the components: both ends, or the two smallest nodes they know
    out = [(int(node[k]), int(linked[k]), int(least[k])) for k in np.flatnonzero(linked)]
    joins = {(int(max(p, q)), int(min(p, q))) for p, q in zip(least[i], least[j]) if p != q}
    return out + [(p, 0, q) for p, q in joins]


def link_vectors(df: DataFrame, key: str, vector: str, cosine: float = 0.95, recall: float = 0.99) -> DataFrame:
    """Per row: key, n_links, component_id and kept.

    Rows link when the cosine of their vectors is at least ``cosine``.  Null, empty and zero vectors and those with null or
    non-finite components link with nothing; vectors of different lengths don't link.  Equal vectors are compared once, as a class.
    ``component_id`` is the smallest key reachable by links, and ``kept`` marks its row.
    """
    work = Workspace(df.sparkSession, "vector-links")
    rows = df.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    usable = F.coalesce(
        F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("vector", lambda v: v != 0), F.lit(False))
    classes = work.save(
        rows.where(usable).groupBy("vector").agg(F.count("*").alias("size"), F.min("key").alias("least"))
        .withColumn("node", F.monotonically_increasing_id()), "classes")
    directions, tables = table_sizes(classes.count(), cosine, recall)

    def hashed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for dims in set(map(len, part.column("vector"))):
                same = part.filter(pa.array([len(v) == dims for v in part.column("vector")]))
                names = _buckets(_units(same.column("vector")), directions, tables)
                yield pa.RecordBatch.from_arrays(
                    [same.column("node"), pa.array([dims] * len(names), pa.int32()), pa.array(list(names), pa.list_(pa.int64()))], ["node", "dims", "buckets"])

    entries = work.save(
        classes.select("node", "vector").mapInArrow(hashed, "node long, dims int, buckets array<long>")
        .select("node", "dims", F.posexplode("buckets").alias("table", "bucket")), "buckets")
    bucket = ["table", "dims", "bucket"]
    # a large bucket is compared block by block
    blocks = entries.groupBy(*bucket).agg(F.count("*").alias("members")).where("members > 1").select(
        *bucket, F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    met = (
        entries.join(blocks, bucket).withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"one": F.least("block", "other"), "two": F.greatest("block", "other")})
        .join(classes.select("node", "size", "vector"), "node")
    )
    group = [*bucket, "one", "two"]

    def compared(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(found: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else ((), (), ()))], ["node", "linked", "other"])

        # rows arrive sorted by group; the last group of a batch may go on in the next one
        rest = None
        for part in parts:
            rows = pa.Table.from_batches([part])
            rows = pa.concat_tables([rest, rows]) if rest is not None else rows
            if not len(rows):
                continue
            names = np.column_stack([rows[c].to_numpy() for c in group])
            starts = np.flatnonzero(np.r_[True, (names[1:] != names[:-1]).any(1)])
            found = []
            for a, b in zip(starts, starts[1:]):
                if b - a > 1:
                    found += _compare(rows.slice(a, b - a), cosine, directions, tables)
            rest = rows.slice(starts[-1])
            yield result(found)
        if rest is not None and len(rest) > 1:
            yield result(_compare(rest, cosine, directions, tables))

    links = work.save(
        met.select(*group, "block", "node", "size", "vector").repartition(*group).sortWithinPartitions(*group)
        .mapInArrow(compared, "node long, linked long, other long"), "links")
    counts = links.groupBy("node").agg(F.sum("linked").alias("linked"))
    groups = connected(links.select(F.col("node").alias("a"), F.col("other").alias("b")), work, "groups")
    named = (
        classes.join(counts, "node", "left").join(groups, "node", "left")
        .select("vector", "least", (F.coalesce("linked", F.lit(0)) + F.col("size") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    )
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    known = named.join(smallest, "component").select("vector", "n_links", "component_id")
    return work.finish(
        rows.withColumn("vector", F.when(usable, F.col("vector"))).join(known, "vector", "left")
        .select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "key").alias("component_id"))
        .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))))
