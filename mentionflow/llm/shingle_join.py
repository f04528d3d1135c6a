"""Groups of near-duplicate texts: a similarity join of their sets of word shingles.

Two sets with Jaccard similarity t or more share a fixed part of their shingles, so they meet among the first few
shingles of both in any common order; rare shingles come first here.  The join is size-aware:

- light (small) sets are entered under every pair of their first shared shingles: two light sets meet there;
- heavy (large) sets scan the inverted lists of their first single shingles.  Light sets close to the
  boundary are listed there too, to meet their heavy partners.

The boundary is the size at which the two kinds of entries cost least together.

Groups need links, not all pairs.  In each list all members are compared with one of them, a few times with another
one; after that only members that are still in different groups are compared: pairwise in small lists.  Lists that stay
large hold texts which all resemble each other, linked or not.  There the members outside the largest group are looked up in an
index of the others' shingles, block by block, so that no pairs are written.  Similarities are computed on whole sets.

To save work only some shingles of a set are put in order by their frequency, so a passage that many unlike texts
quote can be among the first.  Sets that are still to be compared in large lists are entered anew with all their shingles in
order, which puts the passage last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mentionflow.llm.components import connected
from mentionflow.llm.storage import Workspace, release_unused_memory

SHINGLE_WORDS = 5
PERCENT = 75
# share of the hash range in which shingles are counted
COUNTED = 0.28
# shingles are counted in this many parts, one after the other, so that only one part's shuffle files are on the disks
COUNTING_PARTS = 2
# texts are dealt to the sets to be compared in this many parts, for the same reason
TEXT_PARTS = 2
# texts turned into sets at a time in a task
TEXTS_AT_ONCE = 1000
STAR_ROUNDS = 3
# lists with more members are replaced, and looked up in blocks where they stay large
LARGE_LIST = 50
# shingles of the sets that one task holds as an index, and of those it looks up
BLOCK_SHINGLES = 4_000_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_set(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word shingles.

    Words are runs of characters other than ASCII white space, A-Z in lower case.  A shorter text is one shingle; without words the set is empty.
    """
    from xxhash import xxh3_64_intdigest

    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(h))
    out = np.full(len(h) - size + 1, size, np.uint64)
    for i in range(size):
        out = out * FACTOR + h[i:len(h) - size + 1 + i]
    out = np.sort(_mixed(out))
    return out[np.append(True, out[1:] != out[:-1])]


def _sets(df: DataFrame, percent: int) -> DataFrame:
    """(key, text) -> key, n, digest of the set, and its first shingles by hash: counted ones and the rest."""
    limit = np.uint64(int(COUNTED * 2**64))

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p.slice(i, TEXTS_AT_ONCE) for p in parts for i in range(0, p.num_rows, TEXTS_AT_ONCE)):
            n, digests, counted, rest = [], [], [], []
            for t in part.column("text"):
                s = shingle_set(t.as_py())
                # one more than the first shingles among which a similar set must have one
                first = len(s) + percent * len(s) // -100 + 2 if len(s) else 0
                cut = int(np.searchsorted(s, limit))
                n.append(len(s))
                digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
                counted.append(s[:cut].view(np.int64))
                rest.append(s[cut:max(cut, first)].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(n, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(counted, pa.list_(pa.int64())), pa.array(rest, pa.list_(pa.int64()))],
                ["key", "n", "digest", "counted", "rest"])
        release_unused_memory()

    return df.mapInArrow(run, "key long, n long, digest binary, counted array<long>, rest array<long>")


def _first_shared(sets: DataFrame, work: Workspace, percent: int, name: str = "shared") -> DataFrame:
    """Per set, its first shingles that other sets hold too: row, n, shingles (with their counts) and ``first``."""
    entries = sets.where("n > 2").select("row", F.explode("counted").alias("shingle"), F.lit(False).alias("late")).unionByName(
        sets.where("n > 2 and size(rest) > 0").select("row", F.explode("rest").alias("shingle"), F.lit(True).alias("late")))
    found = []
    for i in range(COUNTING_PARTS):
        some = entries.where(F.pmod("shingle", F.lit(COUNTING_PARTS)) == i)
        # saved first, so that the shuffle files of one step are gone when the next one writes its own
        shared = work.save(some.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1"), f"{name}-counts")
        found.append(work.save(some.join(shared, "shingle"), f"{name}-{i}"))
        work.drop(f"{name}-counts")
    found = reduce(DataFrame.unionByName, found)
    sizes = sets.select("row", "n", F.size("counted").alias("counted"))
    early = F.when(F.col("late"), 0).otherwise(1)
    in_order = Window.partitionBy("row").orderBy("late", "sets", "shingle")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # shingles of no other set come first; then the others by their number of sets
    rank = F.col("counted") - F.sum(early).over(whole) + F.row_number().over(in_order)
    return (
        found.join(sizes, "row").withColumn("rank", rank)
        .withColumn("needed", F.col("n") - F.ceil(F.col("n") * percent / 100) + 1)
        .where(F.col("late") | (F.col("rank") <= F.col("needed") + 1))
        .groupBy("row", "n").agg(
            F.sort_array(F.collect_list("shingle")).alias("pairable"),
            F.collect_list(F.when(F.col("late") | (F.col("rank") <= F.col("needed")), F.struct(
                F.col("shingle").alias("list"), F.when(F.col("late"), 0).otherwise(F.col("rank")).alias("rank")))).alias("single"),
            # a list costs its entry and the comparisons with a few of its members
            F.sum(F.least(F.col("sets"), F.lit(STAR_ROUNDS + 2))).alias("scanned"))
    )


def light_limit(firsts: DataFrame, percent: int) -> int:
    """The largest size of a light set, so that pairs entered and lists scanned cost least.

    One row per distinct set size is compared here.
    """
    k = F.size("pairable")
    sizes = firsts.groupBy("n").agg(F.sum(k * (k - 1) / 2).alias("pairs"), F.sum("scanned").alias("scans"))
    # a limit of n adds the pairs of sets of size n, and spares the lists of sets that have no heavy partner any more
    spared = F.ceil(F.col("n") * 100 / percent)
    steps = sizes.select("n", F.col("pairs").alias("cost")).unionByName(sizes.select(spared.alias("n"), (-F.col("scans")).alias("cost")))
    best = (
        steps.groupBy("n").agg(F.sum("cost").alias("cost"))
        .withColumn("cost", F.sum("cost").over(Window.orderBy("n"))).orderBy("cost", "n").first()
    )
    return best.n if best and best.cost < 0 else 0


def _lists(firsts: DataFrame, limit: int, percent: int) -> DataFrame:
    """Entries (list, row, n, rank) under which similar sets meet; rank 0 where the place in the set isn't known."""
    pairs = F.flatten(F.transform("pairable", lambda a, i: F.transform(
        F.slice("pairable", i + 2, F.size("pairable")), lambda b: F.xxhash64(a, b))))
    light = firsts.where(F.col("n") <= limit).select(F.explode(pairs).alias("list"), F.lit(0).cast("long").alias("rank"), "row", "n")
    heavy = firsts.where(F.col("n") * 100 > limit * percent).select(F.inline("single"), "row", "n")
    return light.unionByName(heavy)


def _shared_lists(firsts: DataFrame, percent: int) -> DataFrame:
    """The entries of all lists with several members."""
    entries = _lists(firsts, light_limit(firsts, percent), percent)
    several = entries.groupBy("list").agg(F.count("*").alias("members")).where("members > 1").select("list")
    return entries.join(several, "list")


def split_large_lists(lists: DataFrame, sets: DataFrame, work: Workspace, percent: int) -> DataFrame:
    """Replace large lists (list, rank, row, n) by lists in which their members meet by their rarest shingles of all.

    Similar sets that met in a large list are both entered anew, so they meet again.
    """

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            shingles = [np.frombuffer(s.as_py(), np.int64) for s in part.column("set")]
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), pa.array(map(len, shingles), pa.int64()), pa.array(shingles, pa.list_(pa.int64())),
                 pa.array([[]] * len(shingles), pa.list_(pa.int64()))], ["row", "n", "counted", "rest"])

    large = work.save(lists.groupBy("list").agg(F.count("*").alias("members")).where(F.col("members") > LARGE_LIST).select("list"), "large")
    if large.isEmpty():
        return lists
    crowded = lists.join(large, "list", "left_semi").select("row").distinct()
    whole = sets.join(crowded, "row", "left_semi").dropDuplicates(["row"]).select("row", "set").mapInArrow(
        run, "row long, n long, counted array<long>, rest array<long>")
    whole = work.save(whole, "crowded")
    firsts = work.save(_first_shared(whole, work, percent, "shared-by-crowded"), "firsts-of-crowded")
    work.drop("crowded", *[name for name in work.paths if name.startswith("shared-by-crowded-")])
    anew = _shared_lists(firsts, percent).withColumn("list", F.xxhash64("list", F.lit("anew")))
    return lists.join(large, "list", "left_anti").select("list", "rank", "row", "n").unionByName(anew)


def _near(percent: int) -> Column:
    """Whether two entries of a list, the second one's columns ending in 2, leave room for enough common shingles."""
    # shingles that similar sets of these sizes share; the first of them leaves room for the others in both
    common = F.ceil((F.col("n") + F.col("n2")) * percent / (100 + percent))
    return (F.col("rank") + common <= F.col("n") + 1) & (F.col("rank2") + common <= F.col("n2") + 1)


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components (a, b) of the pairs (row_a, row_b) whose whole sets are similar enough."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            keep = []
            for x, y in zip(part.column("one"), part.column("two")):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                merged = np.sort(np.concatenate((x, y)))
                both = np.count_nonzero(merged[1:] == merged[:-1])
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    # later rounds compare few sets: the others stay where they are
    compared = sets.join(pairs.select(F.explode(F.array("row_a", "row_b")).alias("row")), "row", "left_semi")
    one, two = (compared.select(F.col("row").alias(k), F.col("set").alias(s)) for k, s in (("row_a", "one"), ("row_b", "two")))
    return pairs.join(one, "row_a").join(two, "row_b").select("a", "b", "one", "two").mapInArrow(run, "a long, b long")


def find_links(table: pa.Table, percent: int) -> pa.Table:
    """Components (a, b) of looked-up sets and indexed sets that are similar enough: component, set, looked_up -> a, b."""
    component, looked_up = (table.column(c).to_numpy() for c in ("component", "looked_up"))
    sets = [np.frombuffer(s.as_py(), np.uint64) for s in table.column("set")]
    indexed = np.flatnonzero(~looked_up)
    links = set()
    if len(indexed):
        size = np.array([len(sets[i]) for i in indexed])
        shingles = np.concatenate([sets[i] for i in indexed])
        order = np.argsort(shingles)
        shingles, owner = shingles[order], np.repeat(np.arange(len(indexed)), size)[order]
        for i in np.flatnonzero(looked_up):
            start, end = (np.searchsorted(shingles, sets[i], side) for side in ("left", "right"))
            n = end - start
            both = np.bincount(owner[np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())], minlength=len(indexed))
            similar = 100 * both >= percent * (size + len(sets[i]) - both)
            links.update((component[i], c) for c in component[indexed[similar]] if c != component[i])
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _crowd_links(lists: DataFrame, sets: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """Components (a, b) linked in large lists (list, row, component).

    Lists with common members form a crowd, in which each set stands once.  Sets outside the crowd's largest component are
    looked up among all of the crowd.  Both are dealt to blocks of bounded size, and every block of one meets every block of the other.
    """
    first = lists.groupBy("list").agg(F.min("row").alias("b"))
    crowds = connected(lists.join(first, "list").select(F.col("row").alias("a"), "b"), work, "crowds").select(
        F.col("node").alias("row"), F.col("component").alias("crowd"))
    of_row = lists.select("row", "component").distinct()
    members = work.save(
        crowds.join(of_row, "row").join(sets, "row").dropDuplicates(["row"]).withColumn("n", F.length("set") / 8), "crowd-members")
    parts = members.groupBy("crowd", "component").agg(F.sum("n").alias("n"))
    largest = parts.groupBy("crowd").agg(F.max(F.struct("n", "component")).alias("most"), F.sum("n").alias("n"))
    blocks = lambda n: F.greatest(F.ceil(n / BLOCK_SHINGLES), F.lit(1)).cast("int")
    members = members.drop("n").join(largest.select(
        "crowd", F.col("most.component").alias("largest"), blocks(F.col("n")).alias("blocks"),
        blocks(F.col("n") - F.col("most.n")).alias("query_blocks")), "crowd")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    one = lambda count: F.pmod(F.xxhash64("row"), F.col(count)).cast("int")
    columns = ["crowd", "component", "set"]
    dealt = (
        members.select(*columns, F.lit(False).alias("looked_up"), one("blocks").alias("block"), every("query_blocks").alias("query_block"))
        .unionByName(members.where("component != largest").select(
            *columns, F.lit(True).alias("looked_up"), one("query_blocks").alias("query_block"), every("blocks").alias("block")))
    )
    return dealt.groupBy("crowd", "block", "query_block").applyInArrow(lambda t: find_links(t, percent), "a long, b long")


def _whole_sets(texts: DataFrame, needed: DataFrame, work: Workspace) -> DataFrame:
    """(row, set) of the needed rows, from their texts.  Keys may repeat: the digest tells which text is meant.

    Repeated rows meet in one task and give one set there; a key split over tasks may give a few equal ones.
    """

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = set()
        for part in parts:
            rows, sets = [], []
            for row, digest, text in zip(part.column("row").to_pylist(), part.column("digest"), part.column("text")):
                if row not in found:
                    s = shingle_set(text.as_py()).tobytes()
                    if hashlib.blake2b(s, digest_size=16).digest() == digest.as_py():
                        found.add(row)
                        rows.append(row)
                        sets.append(s)
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(sets, pa.binary())], ["row", "set"])
        release_unused_memory()

    part = lambda df, i: df.where(F.pmod(F.xxhash64("key"), F.lit(TEXT_PARTS)) == i)
    found = []
    for i in range(TEXT_PARTS):
        wanted = part(needed, i).withColumnRenamed("key", "wanted")
        found.append(work.save(part(texts, i).join(wanted, F.col("key").eqNullSafe(F.col("wanted"))).select(
            "row", "digest", "text").mapInArrow(run, "row long, set binary"), f"whole-sets-{i}"))
    return reduce(DataFrame.unionByName, found)


def _merged(df: DataFrame, merged: DataFrame) -> DataFrame:
    """Replace ``component`` by the one it was merged into."""
    into = merged.withColumnRenamed("component", "into")
    return df.join(into, F.col("component") == F.col("node"), "left").withColumn(
        "component", F.coalesce("into", "component")).drop("node", "into")


def _candidates(df: DataFrame, key: str, text: str, percent: int, work: Workspace) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Rows with their set's size and digest, one row per distinct set, lists in which similar sets meet, and their whole sets."""
    if percent * 3 <= 200:
        raise ValueError("similar texts must share more than two thirds of their shingles")
    texts = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    first = work.save(_sets(texts, percent).withColumn("row", F.monotonically_increasing_id()), "sets")
    rows = work.save(first.select("key", "row", "n", "digest"), "rows")
    # one set stands for all equal ones
    classes = work.save(
        rows.where("n > 0").groupBy("digest").agg(F.min("row").alias("row"), F.min("key").alias("least")), "classes")
    firsts = work.save(
        _first_shared(first, work, percent).join(classes.select("row"), "row", "left_semi"), "firsts")
    work.drop("sets", *[name for name in work.paths if name.startswith("shared-")])
    lists = work.save(_shared_lists(firsts, percent), "lists-0")
    work.drop("firsts")
    needed = rows.join(lists.select("row").distinct(), "row", "left_semi").select("row", "key", "digest")
    return rows, classes, lists, _whole_sets(texts, needed, work)


def group_similar_texts(df: DataFrame, key: str, text: str, percent: int = PERCENT) -> DataFrame:
    """Per row: key, n_shingles and component_id, the smallest key reachable by links.

    Texts link when their shingle sets have ``percent`` (67 at least) or more of their union in common.  Empty texts and nulls link with
    nothing.  Repeated rows are equal texts; a null key has no order and names a group only if all its keys are null.
    """
    work = Workspace(df.sparkSession, "shingle-join")
    rows, classes, lists, sets = _candidates(df, key, text, percent, work)

    # a component is named by its smallest row; each round merges components and goes on with the lists that hold several
    open_lists = lists.withColumn("component", F.col("row"))
    named = classes.select("digest", "least", F.col("row").alias("component"))
    for i in range(STAR_ROUNDS + 1):
        if i < STAR_ROUNDS:
            order = F.struct(F.xxhash64("row", F.lit(i)).alias("order"), "row", "n", "rank", "component")
            other = open_lists.groupBy("list").agg(F.min(order).alias("o")).select("list", "o.*")
        else:
            of_row = open_lists.select("row", "component").distinct()
            open_lists = work.save(split_large_lists(open_lists.drop("component"), sets, work, percent).join(of_row, "row"), "last-lists")
            large = open_lists.groupBy("list").agg(F.count("*").alias("members")).where(F.col("members") > LARGE_LIST).select("list")
            links = work.save(_crowd_links(open_lists.join(large, "list", "left_semi"), sets, percent, work), "crowd-links")
            open_lists = open_lists.join(large, "list", "left_anti")
            # of two members in different components one is outside the list's largest component
            largest = open_lists.groupBy("list", "component").agg(F.count("*").alias("members")).groupBy("list").agg(
                F.max(F.struct("members", "component"))["component"].alias("largest"))
            other = open_lists.join(largest, "list").where("component != largest")
        other = other.select("list", *[F.col(c).alias(f"{c}2") for c in ("row", "n", "rank", "component")])
        near = (F.col("component") != F.col("component2")) & _near(percent)
        ends = F.array_sort(F.array(F.struct("row", "component"), F.struct(F.col("row2").alias("row"), F.col("component2").alias("component"))))
        pairs = work.save(
            open_lists.join(other, "list").where(near).select(ends.alias("e")).select(
                F.col("e")[0]["row"].alias("row_a"), F.col("e")[1]["row"].alias("row_b"),
                F.col("e")[0]["component"].alias("a"), F.col("e")[1]["component"].alias("b")).distinct(), f"pairs-{i}")
        similar = _similar(pairs, sets, percent)
        merged = work.save(connected(similar if i < STAR_ROUNDS else similar.unionByName(links), work, f"groups-{i}"), f"components-{i}")
        work.drop(f"pairs-{i}", *[name for name in work.paths if name.startswith(f"groups-{i}-")])
        named = _merged(named, merged)
        if i < STAR_ROUNDS:
            moved = _merged(open_lists, merged)
            mixed = moved.groupBy("list").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
            open_lists = work.save(moved.join(mixed.select("list"), "list", "left_semi"), f"lists-{i + 1}")
            work.drop(f"lists-{i}")
            if open_lists.isEmpty():
                break

    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    by_set = named.join(smallest, "component").select("digest", "component_id")
    return work.finish(
        rows.select("key", "n", "digest").join(by_set, "digest", "left")
        .select(F.col("key").alias(key), F.col("n").alias("n_shingles"),
                F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id")))


def link_similar_texts(df: DataFrame, key: str, text: str, percent: int = PERCENT) -> DataFrame:
    """All links between different shingle sets, as ``low`` and ``high``: the smallest key of each set's texts.

    Texts with equal sets are not linked here.  A set whose keys are all null has a null key, which comes last.
    """
    work = Workspace(df.sparkSession, "shingle-links")
    _, classes, lists, sets = _candidates(df, key, text, percent, work)
    lists = work.save(split_large_lists(lists, sets, work, percent), "small-lists")
    other = lists.select("list", *[F.col(c).alias(f"{c}2") for c in ("row", "n", "rank")])
    pairs = work.save(
        lists.join(other, "list").where((F.col("row") < F.col("row2")) & _near(percent)).select(
            F.col("row").alias("row_a"), F.col("row2").alias("row_b"), F.col("row").alias("a"), F.col("row2").alias("b")).distinct(), "pairs")
    one, two = (classes.select(F.col("row").alias(c), F.col("least").alias(f"key_{c}")) for c in "ab")
    keys = F.array_sort(F.array("key_a", "key_b"))
    return work.finish(
        _similar(pairs, sets, percent).distinct().join(one, "a").join(two, "b").select(keys[0].alias("low"), keys[1].alias("high")))
