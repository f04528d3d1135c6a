"""Exact duplicates by naming blocks.

Texts are cut into blocks of fixed size.  Equal blocks get the same integer name and different blocks different
names; then adjacent pairs of names are named in the same way, again and again, until one name is left of each
text.  Two texts have the same final name exactly when they are equal: no digest is trusted.

Most texts differ from all others in their length or first bytes.  That first block is named for all
texts; a text whose name no other text has needs no more names.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionflow.llm.storage import Workspace

FIRST_BYTES = 64
BLOCK_BYTES = 1024


def _named(items: DataFrame, content: list[str]) -> DataFrame:
    """Add ``name``: the smallest ``place`` among the rows with equal ``content``."""
    names = items.groupBy(*content).agg(F.min("place").alias("name"))
    same = [F.col(f"i.{c}").eqNullSafe(F.col(f"n.{c}")) for c in content]
    matched = same[0]
    for s in same[1:]:
        matched = matched & s
    return items.alias("i").join(names.alias("n"), matched).select("i.*", "n.name")


def name_texts(texts: DataFrame, work: Workspace, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(row, text as binary) -> (row, length, name); equal (length, name) means equal texts.

    ``row`` must be a unique integer from 0 to 2^40.  Needs about log2 of the number of blocks in the longest text
    rounds; a text leaves the rounds when one name is left.
    """
    blocks = F.greatest(F.ceil(F.length("text") / block_bytes), F.lit(1)).cast("int")
    cut = F.transform(F.sequence(F.lit(0), blocks - 1),
                      lambda i: F.substring(F.col("text"), i * block_bytes + 1, F.lit(block_bytes)))
    longest = texts.agg(F.max(F.length("text"))).first()[0] or 0
    # a place is an integer of its own: row number and block number
    place = F.shiftleft(F.col("row"), 23) + F.col("at")
    items = (
        texts.select("row", F.length("text").alias("length"), blocks.alias("blocks"), F.posexplode(cut).alias("at", "block"))
        .withColumn("place", place)
    )
    level = work.save(_named(items, ["block"]).drop("block", "place"), "names-0")
    done = [level.where("blocks = 1").select("row", "length", "name")]
    for k in range(1, ceil(log2(max(1, ceil(longest / block_bytes)))) + 1):
        pairs = (
            level.where("blocks > 1")
            .groupBy("row", "length", ((F.col("blocks") + 1) / 2).cast("int").alias("blocks"), F.floor(F.col("at") / 2).cast("int").alias("at"))
            .agg(F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"),
                 F.max(F.when(F.col("at") % 2 == 1, F.col("name"))).alias("right"))
            .withColumn("place", place)
        )
        level = work.save(_named(pairs, ["left", "right"]).drop("left", "right", "place"), f"names-{k}")
        done.append(level.where("blocks = 1").select("row", "length", "name"))
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    return out


def _with_row_numbers(df: DataFrame) -> DataFrame:
    """Replace ``row``, Spark's partition number and position, by a number without gaps."""
    part, position = F.shiftright("row", 33), F.col("row").bitwiseAND(F.lit((1 << 33) - 1))
    # one row per partition of the saved table
    starts = (
        df.groupBy(part.alias("part")).agg((F.max(position) + 1).alias("rows"))
        .withColumn("start", F.sum("rows").over(Window.orderBy("part")) - F.col("rows"))
        .drop("rows")
    )
    return df.withColumn("part", part).join(starts, "part").withColumn("row", F.col("start") + position).drop("part", "start")


def mark_duplicates(df: DataFrame, key: str, text: str) -> DataFrame:
    """Per row: key, keep_key, group_size, kept and text_sha256.

    Of equal texts the row with the greatest key stays; a null key comes before all others, and of
    rows that repeat both key and text one stays.  A null text equals an empty one.  An empty table
    gives an empty result.
    """
    work = Workspace(df.sparkSession, "exact-dedup")
    rows = df.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    rows = rows.withColumns({"length": F.length("text"), "first": F.substring("text", F.lit(1), F.lit(FIRST_BYTES))})
    shared = rows.groupBy("length", "first").agg(F.count("*").alias("sharing")).where("sharing > 1")
    # texts that may have an equal are kept whole in this table, of the others only the digest
    marked = work.save(
        rows.join(shared, ["length", "first"], "left")
        .select("key", F.sha2("text", 256).alias("text_sha256"), F.when(F.col("sharing") > 1, F.col("text")).alias("text"))
        .withColumn("row", F.monotonically_increasing_id()), "rows")
    alone = marked.where("text is null").select(
        "key", F.col("key").alias("keep_key"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256")
    numbered = _with_row_numbers(marked.where("text is not null"))
    names = name_texts(numbered.select("row", "text"), work).join(numbered.drop("text"), "row")
    groups = names.groupBy("length", "name").agg(
        F.count("*").alias("group_size"), F.max(F.struct("key", "row")).alias("stays"))
    compared = names.join(groups, ["length", "name"]).select(
        "key", F.col("stays.key").alias("keep_key"), "group_size", (F.col("row") == F.col("stays.row")).alias("kept"), "text_sha256")
    return work.finish(alone.unionByName(compared))
