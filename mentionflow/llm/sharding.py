"""Weighted rendezvous sharding.

Every shard draws a pseudo-random arrival time for a record key, exponentially distributed with the
shard's weight as its rate; the record belongs to the shard that comes first.  A shard holds a share of the
keys in proportion to its weight.  Adding a shard changes no other shard's time, so records only
ever move into the new shard; removing one moves only its own records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# groups per shard in which rows are numbered side by side
NUMBERING_BLOCKS = 4096


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0-based) of ``key`` among shards with the given positive weights.

    Equal keys share a shard; a null key is a key like any other.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")

    def arrival(shard: int, weight: float) -> Column:
        # 52 bits of the hash as a number strictly between 0 and 1
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12) + F.lit(0.5)) / F.lit(2.0**52)
        return F.struct((-F.log(uniform) / F.lit(float(weight))).alias("time"), F.lit(shard).alias("shard"))

    return F.array_min(F.array(*[arrival(i, w) for i, w in enumerate(weights)]))["shard"]


def number_rows(df: DataFrame, shard: str, order: Sequence[str], column: str = "slot") -> DataFrame:
    """Add ``column``: a gapless number from 0 within each shard, the same in every run.

    Rows are numbered in hash blocks of the ``order`` columns, each offset by the rows of earlier
    blocks, so no task has to hold a whole shard.  Identical rows get adjacent numbers.
    """
    block = F.pmod(F.xxhash64(*order), F.lit(NUMBERING_BLOCKS)).cast("int")
    rows = df.withColumn("_block", block)
    earlier = Window.partitionBy(shard).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # at most NUMBERING_BLOCKS rows per shard
    offsets = (
        rows.groupBy(shard, "_block").agg(F.count("*").alias("_rows"))
        .withColumn("_offset", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
        .drop("_rows")
    )
    within = F.row_number().over(Window.partitionBy(shard, "_block").orderBy(*order))
    return (
        rows.withColumn("_number", within).join(offsets, [shard, "_block"])
        .withColumn(column, F.col("_offset") + F.col("_number") - 1)
        .drop("_block", "_offset", "_number")
    )
