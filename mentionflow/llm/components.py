"""Connected components of an edge table, by alternating star operations.

Every step replaces edges by edges to smaller neighbours, so components become stars around their smallest
node in about log(size) rounds.  Joins and aggregations only; a hub's edges are never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionflow.llm.storage import Workspace


def _towards_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them (the larger ones only if ``both_ways``)."""
    seen = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))) if both_ways else edges
    least = seen.groupBy("high").agg(F.min("low").alias("least")).withColumn("least", F.least("least", "high"))
    linked = seen.join(least, "high")
    if both_ways:
        out = linked.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        out = linked.select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(
            least.select("high", F.col("least").alias("low")))
    return out.where("high > low").distinct()


def connected(edges: DataFrame, work: Workspace, name: str) -> DataFrame:
    """(a, b) integer pairs -> (node, component), the component being its smallest node.

    Nodes without edges are not listed.
    """
    state = work.save(
        edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct(), f"{name}-0")
    print_of = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    before, step = print_of(state), 0
    while before[0]:
        step += 1
        state = work.save(_towards_smallest(_towards_smallest(state, True), False), f"{name}-{step}")
        work.drop(f"{name}-{step - 1}")
        now = print_of(state)
        if now == before:
            break
        before = now
    roots = state.select(F.col("low").alias("node")).distinct()
    return state.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        roots.withColumn("component", F.col("node")))
