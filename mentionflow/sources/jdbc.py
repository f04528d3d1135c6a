"""JDBC sources and sinks: partitioned range reads of a work list, and appends of results.

A range read sends one query per partition, each bounded on a numeric column, so a
large range is read in parallel.  The bounds only spread the partitions; the range
predicate itself is part of the query, so rows outside [lo, hi) never arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_range_scan(spark: SparkSession, url: str, query: str, column: str, lo: int, hi: int,
                    num_partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Rows of ``query`` with lo <= column < hi, read in ``num_partitions`` parallel range queries.

    ``query`` is a SELECT (joins, DISTINCT and lower-casing may run in the database);
    it is wrapped as a derived table and filtered on ``column``.
    """
    if hi <= lo:
        raise ValueError("empty range")
    bounded = f"(SELECT * FROM ({query}) q WHERE q.{column} >= {int(lo)} AND q.{column} < {int(hi)}) r"
    reader = (
        spark.read.format("jdbc").option("url", url).option("dbtable", bounded)
        .option("partitionColumn", column).option("lowerBound", str(int(lo))).option("upperBound", str(int(hi)))
        .option("numPartitions", str(max(1, int(num_partitions))))
    )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                column_types: str | None = None) -> None:
    """Append rows to a database table (created if missing).

    ``column_types`` (for example ``"instance_id VARCHAR(64)"``) sets the created column
    types, which some databases need for strings used in DISTINCT or keys.  A JDBC
    append is at-least-once: rerunning a batch appends it again, so pair it with a
    ledger and delete-by-batch on the database side when exactly-once is needed.
    """
    writer = df.write.mode("append").format("jdbc").option("url", url).option("dbtable", table)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
