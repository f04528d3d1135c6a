"""Mix sources to target weights without sorting the rows.

Each source gets a target size.  Whole multiples of the source are taken by repeating every row; the
remaining budget is met by the rows whose hash lies below a threshold of the source.  The threshold comes
from histograms of size by leading hash digit: the digit at which the budget runs out is refined by the next
digit, and so on, until the boundary holds about one row.  Thresholds are nested: a larger budget reaches
further along the same order.  What a long row at the boundary leaves open is filled in the same way from
the rows that still fit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mentionflow.llm.storage import Workspace

DIGIT_BITS = 12
DIGITS = 3
# the first threshold, then the gaps it leaves
PASSES = 3


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """Target size of each source: (source, source_size) -> the same plus ``target``.

    Sources in code-point order, null last, take ``weights`` in turn and share the total size by
    weight.  A target stops at ``max_repeats`` times its source; what exceeds that is shared by
    weight among the others, until no target exceeds its limit.

    One row per source is handled here, in one task.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    # sources reach their limits in this order as the common level (size per weight) rises
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("position"))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    left_size = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    left_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        sizes.withColumn("position", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(cycle, (F.col("position") % len(weights) + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("level", left_size / left_weight)
        .withColumn("open", F.col("limit") > F.col("level") * F.col("weight"))
        .withColumn("common", F.min(F.when(F.col("open"), F.struct(F.col("limit") / F.col("weight"), "position", "level"))).over(everything)["level"])
        .withColumn("target", F.when(F.col("open"), F.col("common") * F.col("weight")).otherwise(F.col("limit")))
        .select("source", "source_size", "target")
    )


def _digit(level: int) -> Column:
    shift = 64 - DIGIT_BITS * (level + 1)
    return F.shiftrightunsigned("hash", shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))


def hash_thresholds(rows: DataFrame, budgets: DataFrame, work: Workspace, name: str) -> DataFrame:
    """Threshold per source: rows with a smaller hash prefix fit the budget, the next one would not.

    ``rows``: source, hash, size.  ``budgets``: source, budget.  Returns source and ``threshold``,
    to compare with the first DIGITS * DIGIT_BITS bits of the hash.  The thresholds of each level are saved
    in ``work``: Spark then knows how small they are and sends them to the rows, so that a large source is not shuffled.
    """
    state = budgets.select("source", "budget", F.lit(0).cast("long").alias("threshold"))
    running = Window.partitionBy("source").orderBy("digit")
    for level in range(DIGITS):
        at_boundary = F.shiftrightunsigned("r.hash", 64 - DIGIT_BITS * level) == F.col("s.threshold") if level else F.lit(True)
        histogram = (
            rows.alias("r").join(state.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source")) & at_boundary)
            .groupBy("s.source", "s.budget", "s.threshold", _digit(level).alias("digit"))
            .agg(F.sum("r.size").alias("mass"))
        )
        below = F.sum("mass").over(running) - F.col("mass")
        # the boundary: the last digit whose earlier digits fit the budget
        step = (
            histogram.withColumn("below", below).where(F.col("below") <= F.col("budget"))
            .groupBy("source", "budget", "threshold")
            .agg(F.max(F.struct("digit", "below", "mass")).alias("b"))
        )
        # where all rows fit, the last of them belongs to the mix too
        last = (F.col("b.below") + F.col("b.mass") <= F.col("budget")).cast("long") if level == DIGITS - 1 else F.lit(0)
        state = work.save(step.select(
            "source", (F.col("budget") - F.col("b.below")).alias("budget"),
            (F.col("threshold") * (1 << DIGIT_BITS) + F.col("b.digit") + last).alias("threshold")), f"{name}-{level}")
    return state.select("source", "threshold")


def mix_sources(df: DataFrame, key: str, source: str, size: Column, weights: Sequence[float],
                max_repeats: int = 3) -> DataFrame:
    """Per row: key, size, source_size, target, copies and taken (= copies * size).

    Rows are chosen by a hash of key and size, so reruns agree, and rows that repeat both are
    taken together.  Null keys and null sources are values like any other; rows of size 0 are taken at no cost.
    An empty table gives an empty mix.
    """
    work = Workspace(df.sparkSession, "source-mixing")
    rows = work.save(
        df.select(F.col(key).alias("key"), F.col(source).alias("source"), size.cast("long").alias("size"))
        .withColumn("hash", F.xxhash64("key", "size")), "sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    # a target is whole repeats of the source plus a part of it
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = source_targets(sizes, weights, max_repeats).withColumn("whole", F.least(whole, F.lit(max_repeats)).cast("long"))
    targets = work.save(targets, "targets")
    mix = work.save(
        rows.alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
        .select("r.*", "t.source_size", "t.target", "t.whole", F.lit(False).alias("more")), "mix-0")
    prefix = F.shiftrightunsigned("m.hash", 64 - DIGITS * DIGIT_BITS)
    for i in range(1, PASSES + 1):
        copies = F.col("whole") + F.col("more").cast("long")
        budgets = work.save(
            mix.groupBy("source").agg((F.max("target") - F.sum(copies * F.col("size"))).alias("budget")), f"budgets-{i}")
        fitting = (
            mix.alias("m").join(budgets.alias("b"), F.col("m.source").eqNullSafe(F.col("b.source")))
            .where(~F.col("more") & (F.col("whole") < max_repeats) & F.col("size").between(F.lit(1), F.col("budget")))
            .select("m.source", "m.hash", "m.size")
        )
        cuts = work.save(
            budgets.alias("b").join(hash_thresholds(fitting, budgets, work, f"levels-{i}").alias("h"), F.col("b.source").eqNullSafe(F.col("h.source")))
            .select("b.source", "b.budget", "h.threshold"), f"thresholds-{i}")
        taken = (F.col("m.whole") < max_repeats) & F.col("m.size").between(F.lit(1), F.col("c.budget")) & (prefix < F.col("c.threshold"))
        mix = work.save(
            mix.alias("m").join(cuts.alias("c"), F.col("m.source").eqNullSafe(F.col("c.source")), "left")
            .select("m.key", "m.source", "m.size", "m.hash", "m.source_size", "m.target", "m.whole",
                    (F.col("m.more") | F.coalesce(taken, F.lit(False))).alias("more")), f"mix-{i}")
    return work.finish(
        mix.withColumn("copies", F.col("whole") + F.col("more").cast("long"))
        .select(F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target", "copies",
                (F.col("copies") * F.col("size")).alias("taken")))
