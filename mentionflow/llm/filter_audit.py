"""How document filters interact: what each removes in every order, and what it removes alone.

Four filters look at a text by itself; the fifth finds repeats of an earlier document with a semi-join on hash, exact text
and smaller key.  Repeats join the other failures, documents are counted by the combination of filters they fail,
and every order of the filters is worked out from those few counts.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mentionflow.llm.storage import Workspace

LETTERS = "ABCDE"
REPEATED = "E"
ORDERS = ["".join(p) for p in permutations(LETTERS)]
# copies of one text that are compared in one task
COPIES_PER_TASK = 2000


def text_failures(text: Column) -> Column:
    """Letters of the filters that a text fails by itself.

    A: fewer than 100 words; B: under 80 % of the words are distinct; C: over 10 % of the characters are capitals A-Z;
    D: holds one of ``#$%&*|``.  Words are runs of characters other than ASCII white space.
    """
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    counts = F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))[0]
    letter = lambda failed, name: F.when(failed, name).otherwise("")
    return F.transform(F.array(counts), lambda c: F.concat(
        letter(c["all"] < 100, "A"), letter(100 * c["distinct"] < 80 * c["all"], "B"),
        letter(100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text), "C"), letter(text.rlike("[#$%&*|]"), "D")))[0]


def repeats(docs: DataFrame, hashes: DataFrame) -> DataFrame:
    """Rows of ``docs`` (key, text, hash, ...) whose text a row with a smaller key has too.

    ``hashes`` (hash, copies) holds the hashes of several rows.  The smallest key of each text stands for all its
    rows.  Copies of a frequent text are dealt to several tasks, each with its own row of that smallest key.
    """
    parts = F.ceil(F.col("copies") / COPIES_PER_TASK).cast("long")
    candidates = docs.join(hashes, "hash").withColumn("parts", parts)
    smallest = (
        candidates.groupBy("hash", "text", "parts").agg(F.min("key").alias("smallest"))
        .select("hash", "text", "smallest", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part_of_copies"))
    )
    dealt = candidates.withColumn("part_of_copies", F.pmod(F.xxhash64("key"), F.col("parts")))
    same = [F.col(f"d.{c}") == F.col(f"s.{c}") for c in ("hash", "part_of_copies", "text")]
    return dealt.alias("d").join(
        smallest.alias("s"), same[0] & same[1] & same[2] & (F.col("s.smallest") < F.col("d.key")), "left_semi").select(docs.columns)


def failure_counts(docs: DataFrame, key: str, text: str, part: str, labels: DataFrame) -> DataFrame:
    """Documents per ``part`` and combination of failed filters: part, failed (letters), n, n_good, n_toxic.

    ``labels``: key, good and toxic (1 for yes).  A null text is empty, a null part is the empty string; rows with a null key repeat nothing
    and are repeated by nothing.
    """
    work = Workspace(docs.sparkSession, "filter-audit")
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(part), F.lit("")).alias("part"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = texts.withColumn("hash", F.xxhash64("text"))
    rows = work.save(texts.select("key", "part", "hash", text_failures(F.col("text")).alias("failed")), "rows")
    hashes = work.save(rows.groupBy("hash").agg(F.count("key").alias("copies")).where("copies > 1"), "hashes")
    again = work.save(repeats(texts, hashes).select("key", "part", text_failures(F.col("text")).alias("failed")), "repeats")
    # each repeat moves one document from its combination to the same one with E
    failures = (
        rows.select("key", "part", "failed", F.lit(1).alias("n"))
        .unionByName(again.withColumn("n", F.lit(-1)))
        .unionByName(again.select("key", "part", F.concat("failed", F.lit(REPEATED)).alias("failed"), F.lit(1).alias("n")))
    )
    marks = labels.groupBy(F.col(key).alias("key")).agg(F.max("good").alias("good"), F.max("toxic").alias("toxic"))
    count = lambda mark: F.sum(F.when(F.col(mark) == 1, F.col("n")).otherwise(0))
    return work.finish(
        failures.join(marks, "key", "left").groupBy("part", "failed")
        .agg(F.sum("n").alias("n"), count("good").alias("n_good"), count("toxic").alias("n_toxic")).where("n > 0"))


def audit_orders(counts: DataFrame) -> DataFrame:
    """One row per part, order of all filters and step, with what the step's filter does there.

    kept: documents left after the step; removed: by it; redundant: failing its filter but removed earlier; unique_fails: failing no other
    filter; good_lost and toxic_lost: labelled ones among the removed; shapley: removed by this filter, summed over all orders.
    """
    letters = F.split("filter_order", "")
    steps = (
        counts.withColumn("filter_order", F.explode(F.array(*map(F.lit, ORDERS))))
        .select("*", F.posexplode(letters).alias("earlier", "letter"))
        .withColumn("fails", F.contains("failed", "letter"))
        .withColumn("gone", F.arrays_overlap(F.split("failed", ""), F.slice(letters, F.lit(1), F.col("earlier"))))
    )
    total = lambda condition, n="n": F.sum(F.when(condition, F.col(n)).otherwise(0))
    removed = F.col("fails") & ~F.col("gone")
    return (
        steps.groupBy("part", "filter_order", (F.col("earlier") + 1).alias("step"), "letter").agg(
            total(~F.col("fails") & ~F.col("gone")).alias("kept"), total(removed).alias("removed"),
            total(F.col("fails") & F.col("gone")).alias("redundant"), total(F.col("failed") == F.col("letter")).alias("unique_fails"),
            total(removed, "n_good").alias("good_lost"), total(removed, "n_toxic").alias("toxic_lost"))
        .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "letter"))).drop("letter")
    )
