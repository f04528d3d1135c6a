"""Merges into the instance table.  The notes are made up for the test."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from mentionflow.operators.instances import extract_instances
from mentionflow.operators.notes import current_lower_notes
from mentionflow.operators.rules import Rule
from mentionflow.sources.tables import SCHEMAS
from mentionflow.streaming.upsert import InstanceTable

RULES = [Rule(1, "vape", "noun")]


def notes(spark, *rows):
    """Notes rows of (doc_id, year of entry or None, text)."""
    start = dt.datetime(2010, 1, 1)
    return spark.createDataFrame([(d, 1, 1, "s", start, y and dt.datetime(y, 1, 1), t) for d, y, t in rows], SCHEMAS["notes"])


@pytest.fixture
def table(spark):
    return InstanceTable(spark, os.path.join(tempfile.mkdtemp(prefix="mentionflow-test-"), "instances"), compact_after=3)


def contexts(table):
    return sorted((r.doc_id, r.context) for r in table.instances().collect())


def written(spark, table):
    """Notes in the newest generation."""
    return {r.doc_id for r in spark.read.parquet(table.generations()[-1].path).collect()}


def test_merge_writes_only_changed_notes(spark, table):
    first = notes(spark, *[(i, 2020, f"Vape {i}.") for i in range(50)])
    table.merge(first, RULES, first)
    later = notes(spark, (3, 2021, "Quit."), (4, 2021, "Two. Vape. More vape."), (5, 2019, "Old vape."), (6, 2020, "Vape 6."), (99, None, "A vape."))
    table.merge(later, RULES, first)
    assert written(spark, table) == {3, 4, 99}
    every = first.unionByName(later)
    assert sorted(tuple(r) for r in table.instances().collect()) == sorted(
        tuple(r) for r in extract_instances(current_lower_notes(every), RULES).collect())
    # the same rows again change nothing
    before = table.generations()
    table.merge(later, RULES, every)
    table.merge(later.limit(0), RULES, every)
    assert table.generations() == before


def test_texts_of_one_entry_time(spark, table):
    first = notes(spark, (1, 2020, "b vape"), (2, 2020, "b vape"), (3, 2020, None), (4, None, "a vape"), (5, 2020, "Z vape"))
    table.merge(first, RULES, first)
    later = notes(spark, (1, 2020, "a vape"), (2, 2020, "c vape"), (3, 2020, "vape"), (4, None, "b"), (5, 2020, "a vape"))
    table.merge(later, RULES, first)
    assert contexts(table) == [(1, "b vape"), (2, "c vape"), (3, "vape"), (5, "a vape")]


def test_compaction_and_stopped_merges(spark, table):
    seen = notes(spark, (1, 2000, "vape 0"), (2, 2000, "a vape"))
    table.merge(seen, RULES, seen)
    for i in range(1, 6):
        table.merge(notes(spark, (1, 2000 + i, f"vape {i}")), RULES, seen)
        assert contexts(table) == [(1, f"vape {i}"), (2, "a vape")]
    assert [g.kind for g in table.generations()].count("base") == 2
    # a merge that was stopped while writing leaves files without the mark of a finished write
    number = table.generations()[-1].number + 1
    stopped = spark.read.parquet(table.generations()[-1].path).withColumn("merge_id", F.lit(number))
    stopped.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table.path}/change-{number}")
    assert not table.generations()[-1].finished
    table.merge(notes(spark, (2, 2001, "none")), RULES, seen)
    assert contexts(table) == [(1, "vape 5")]
