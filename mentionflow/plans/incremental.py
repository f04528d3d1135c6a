"""Incremental instance table: a first load up to a cutoff, then merges of later entries.

The first load writes the instances of notes entered up to the cutoff (or with no
entry time).  Each later merge writes only the notes whose current version changed;
the rows of all other notes stay as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.operators.rules import Rule
from mentionflow.streaming.upsert import InstanceTable


def incremental_instances(spark: SparkSession, notes: DataFrame, rules: list[Rule], cutoff: dt.datetime, path: str) -> DataFrame:
    """First load, then one merge into the table at ``path``; returns the merged instances."""
    table = InstanceTable(spark, path)
    later = F.col("entry_ts") > F.lit(cutoff)
    table.merge(notes.where(F.col("entry_ts").isNull() | ~later), rules, notes)
    table.merge(notes.where(later), rules, notes)
    return table.instances()
