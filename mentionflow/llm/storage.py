"""Intermediate tables of one run, kept in the folder that all executors share."""

from __future__ import annotations

import gc

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from mentionflow.session import new_work_path


def release_unused_memory() -> None:
    """Give back what Arrow keeps of freed batches: a worker process lives on while later stages need the memory."""
    pa.default_memory_pool().release_unused()


class Workspace:
    """Writes intermediate results as Parquet and reads them back.

    A saved table cuts the lineage: a lost executor costs only the tasks it ran.  ``drop``
    removes tables that this workspace wrote and nothing else.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = new_work_path(spark, name)
        self.paths: dict[str, str] = {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{len(self.paths)}-{name}"
        # right after a write Spark's listeners can still hold its plan, so the last step's files are released here
        self._release_shuffles()
        df.write.parquet(path)
        self.paths[name] = path
        self._release_shuffles()
        return self.spark.read.schema(df.schema).parquet(path)

    def _release_shuffles(self) -> None:
        """Spark deletes shuffle files once the driver's garbage collector finds their plans unused, which can take
        until the disks are full."""
        gc.collect()
        self.spark._jvm.System.gc()

    def finish(self, df: DataFrame) -> DataFrame:
        """Save the run's result and drop the tables it was made from."""
        steps = list(self.paths)
        result = self.save(df, "result")
        self.drop(*steps)
        return result

    def drop(self, *names: str) -> None:
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.paths.pop(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
