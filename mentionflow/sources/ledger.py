"""The batch ledger and per-batch Parquet output.

The ledger is an append-only Parquet table (job, lo, hi, n_rows, logged_ts) of
finished ranges.  Output tables are partitioned by ``batch_lo`` and written with
dynamic partition overwrite, so writing a batch again replaces it: a run that
stops between writing a batch and logging it leaves nothing of it when rerun.
Every written batch holds one marker row of nulls, so that a batch without rows
replaces its partition too; ``read_batches`` leaves the markers out.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEDGER_SCHEMA = "job string, lo bigint, hi bigint, n_rows bigint, logged_ts timestamp"


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``; a ledger that does not exist yet is empty."""
    return read_or_empty(spark, path, LEDGER_SCHEMA)


def append_ledger(batches: DataFrame, path: str, job: str) -> None:
    """Record finished batches (lo, hi, n_rows) of ``job``."""
    batches.select(F.lit(job).alias("job"), "lo", "hi", "n_rows", F.current_timestamp().alias("logged_ts")).coalesce(
        1).write.mode("append").parquet(path)


def seed_ledger(ledger: DataFrame, path: str) -> None:
    """Write an existing ledger table (job, lo, hi, logged_ts[, n_rows]) to ``path``."""
    cols = ledger.columns
    n_rows = F.col("n_rows").cast("bigint") if "n_rows" in cols else F.lit(None).cast("bigint")
    ledger.select("job", "lo", "hi", n_rows.alias("n_rows"), "logged_ts").write.mode("append").parquet(path)


def write_batches(df: DataFrame, path: str, batches: DataFrame) -> None:
    """Write the rows of ``batches`` (lo), replacing all that was written of them before.

    Rows are gathered by batch first, large batches split, so that each has few files.
    """
    markers = batches.select(F.col("lo").alias("batch_lo"))
    (df.unionByName(markers, allowMissingColumns=True).hint("rebalance", "batch_lo")
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_lo").parquet(path))


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of a per-batch output table (none if nothing was written)."""
    return read_or_empty(spark, path, schema).where(F.col("row_id").isNotNull())


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table with its declared schema; one that does not exist yet is empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
