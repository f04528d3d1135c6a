"""Batch jobs, streaming jobs and incremental merges: results, restarts and arrival order."""

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from mentionflow import queries as q
from mentionflow.operators.batches import cohort_instances
from mentionflow.operators.instances import extract_instances
from mentionflow.operators.notes import current_lower_notes
from mentionflow.operators.rules import parse_rules
from mentionflow.operators.scoring import all_class_scores, apply_activation
from mentionflow.plans.filter_job import JOB, matched_ids, matched_notes, run_filter_job
from mentionflow.plans.incremental import incremental_instances
from mentionflow.plans.predict_job import run_predict_job, stored_scores
from mentionflow.sources.ledger import read_ledger, write_batches
from mentionflow.sources.tables import SCHEMAS, Tables
from mentionflow.streaming import jobs
from mentionflow.streaming.upsert import InstanceTable
from tests import brute


def fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="mentionflow-test-"), name)


@pytest.fixture(scope="module")
def t(spark, sf001):
    return Tables(spark, sf001)


def expected_filter_ids(t):
    rules = [(r.rule_id, r.pattern, r.category) for r in parse_rules(t.rule_lines)[0]]
    matching = {r.doc_id for r in t.notes.collect() if r.text and brute.matches(r.text.lower(), rules)}
    return {(r.doc_id, r.row_id, 1 + (r.row_id - 1) // 10000 * 10000) for r in t.cohort.collect()
            if r.doc_id in matching and r.row_id >= 1}


def test_filter_job_result_restart_and_ledger(spark, t):
    ledger, out = fresh("ledger"), fresh("out")
    rules = parse_rules(t.rule_lines)[0]
    # a stop after writing a batch but before logging it: the rerun must not duplicate ids
    write_batches(matched_ids(t.cohort, matched_notes(t.cohort, t.notes, rules)), out, spark.createDataFrame([(1,)], "lo long"))
    got = run_filter_job(spark, t.cohort, t.notes, t.rule_lines, ledger, out)
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == expected_filter_ids(t)
    logged = read_ledger(spark, ledger).where(F.col("job") == JOB).collect()
    assert [(r.lo, r.hi) for r in logged] == [(1, 10001)]
    # everything is logged now: a second run writes nothing and keeps the result
    again = run_filter_job(spark, t.cohort, t.notes, t.rule_lines, ledger, out)
    assert sorted(tuple(r) for r in again.collect()) == sorted(rows)
    assert read_ledger(spark, ledger).count() == 1


def test_filter_job_skips_logged_batches_and_logs_empty_ones(spark):
    # made-up work list: rows in the first and third batch, none in the second
    cohort = spark.createDataFrame([(1, 5), (2, 25000)], "doc_id bigint, row_id bigint")
    from tests.conftest import notes_frame

    notes = notes_frame(spark, [(1, "Uses a vape pen."), (2, "No mention.")])
    rules = spark.createDataFrame([(1, r"\bvape\b,noun")], "line_no int, line string")
    ledger, out = fresh("ledger"), fresh("out")
    spark.createDataFrame([("screen", 1, 10001, 3, dt.datetime(2022, 1, 1))],
                          "job string, lo bigint, hi bigint, n_rows bigint, logged_ts timestamp").write.parquet(ledger)
    got = run_filter_job(spark, cohort, notes, rules, ledger, out)
    assert got.count() == 0  # batch 1 was logged, batch 3 has no match
    logged = sorted((r.lo, r.n_rows) for r in read_ledger(spark, ledger).collect())
    assert logged == [(1, 3), (10001, 0), (20001, 0)]


def test_filter_job_rerun_replaces_batches_that_lost_their_rows(spark):
    # made-up notes: the corrected rule matches in the second of three batches only
    from tests.conftest import notes_frame

    cohort = spark.createDataFrame([(1, 5), (2, 10005), (3, 20005)], "doc_id bigint, row_id bigint")
    notes = notes_frame(spark, [(1, "Uses a vape pen."), (2, "A vape, a juul."), (3, "None.")])
    rules = lambda line: spark.createDataFrame([(1, line)], "line_no int, line string")
    out = fresh("out")
    assert run_filter_job(spark, cohort, notes, rules("vape,noun"), fresh("ledger"), out).count() == 2
    # the first run's ledger is lost, as after a stop before logging
    ledger = fresh("ledger")
    got = run_filter_job(spark, cohort, notes, rules("juul,brand"), ledger, out, batches_per_commit=2)
    assert [tuple(r) for r in got.collect()] == [(2, 10005, 10001)]
    assert sorted((r.lo, r.hi, r.n_rows) for r in read_ledger(spark, ledger).collect()) == [
        (1, 10001, 0), (10001, 20001, 1), (20001, 30001, 0)]


def test_write_predictions_sink(spark, t):
    rules = parse_rules(t.rule_lines)[0]
    scores = all_class_scores(apply_activation(t.logits, t.model_labels))
    ledger, out = fresh("ledger"), fresh("out")
    got = run_predict_job(spark, t.cohort, t.notes, t.rule_lines, stored_scores(scores, "ends_usage_v3"), ledger, out)
    exp = cohort_instances(t.cohort, t.notes, rules).join(
        scores.where(F.col("model_name") == "ends_usage_v3").drop("model_name").distinct(), "instance_id")
    cols = ["row_id", "instance_id", "prediction", "batch_lo"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == sorted(tuple(r) for r in exp.select(*cols).collect())
    assert {(r.job, r.lo) for r in read_ledger(spark, ledger).collect()} == {("classify", 1)}
    rerun = run_predict_job(spark, t.cohort, t.notes, t.rule_lines, stored_scores(scores, "ends_usage_v3"), ledger, out)
    assert rerun.count() == got.count()


def split_notes(spark, notes, n_files, seed):
    """Write the notes rows into n_files Parquet files in a shuffled order; return the folder."""
    rows = notes.collect()
    random.Random(seed).shuffle(rows)
    folder = tempfile.mkdtemp(prefix="mentionflow-stream-")
    for i in range(n_files):
        part = rows[i::n_files]
        spark.createDataFrame(part, notes.schema).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return folder


def part_paths(folder):
    return sorted(os.path.join(folder, p) for p in os.listdir(folder))


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    return Tables(spark, odd_dir)


def test_stream_extract_instances_any_order_and_restart(spark, odd):
    rules = parse_rules(odd.rule_lines)[0]
    expected = sorted(tuple(r) for r in extract_instances(current_lower_notes(odd.notes), rules).collect())
    folder = split_notes(spark, odd.notes, 3, seed=5)
    table, ckpt = fresh("instances"), fresh("c")
    src = tempfile.mkdtemp(prefix="mentionflow-src-")
    arrived = lambda session: session.read.schema(SCHEMAS["notes"]).parquet(src + "/*")
    parts = part_paths(folder)
    # first run sees two files, then stops; the third arrives and the job resumes
    for p in parts[:2]:
        os.symlink(p, os.path.join(src, os.path.basename(p)))
    stream = jobs.read_note_stream(spark, src + "/*", max_files_per_trigger=1)
    jobs.run_to_end(jobs.start_extract_instances(stream, rules, table, ckpt, arrived))
    os.symlink(parts[2], os.path.join(src, os.path.basename(parts[2])))
    stream = jobs.read_note_stream(spark, src + "/*", max_files_per_trigger=1)
    jobs.run_to_end(jobs.start_extract_instances(stream, rules, table, ckpt, arrived))
    got = sorted(tuple(r) for r in InstanceTable(spark, table).instances().collect())
    assert got == expected


def test_stream_rule_filter_and_daily_counts(spark, odd):
    rules = parse_rules(odd.rule_lines)[0]
    brules = [(r.rule_id, r.pattern, r.category) for r in rules]
    notes = odd.notes.collect()
    first, days = {}, {}
    for r in notes:
        m = bool(r.text) and bool(brute.matches(r.text.lower(), brules))
        if m:
            cur = first.get(r.doc_id, "none")
            if cur == "none" or (r.entry_ts is not None and (cur is None or r.entry_ts < cur)):
                first[r.doc_id] = r.entry_ts if cur == "none" or r.entry_ts is not None else cur
        d = days.setdefault(r.reference_ts.date(), {})
        d[r.doc_id] = d.get(r.doc_id, False) or m
    folder = split_notes(spark, odd.notes, 4, seed=9)
    ids, first_path, ckpt = fresh("i"), fresh("f"), fresh("c")
    src = tempfile.mkdtemp(prefix="mentionflow-src-")
    parts = part_paths(folder)
    # the first run sees three files and stops; the fourth arrives and the job resumes
    for p in parts[:3]:
        os.symlink(p, os.path.join(src, os.path.basename(p)))
    stream = jobs.read_note_stream(spark, src + "/*", max_files_per_trigger=1)
    jobs.run_to_end(jobs.start_rule_filter(stream, rules, ids, first_path, ckpt))
    os.symlink(parts[3], os.path.join(src, os.path.basename(parts[3])))
    jobs.run_to_end(jobs.start_rule_filter(jobs.read_note_stream(spark, src + "/*"), rules, ids, first_path, ckpt))
    written = [r.doc_id for r in spark.read.parquet(ids).collect()]
    assert len(written) == len(set(written))  # each id once in the append-only table
    got = {r.doc_id: r.first_entry_ts for r in jobs.matching_ids(spark, ids, first_path).collect()}
    assert got == first
    day_out, ckpt2 = fresh("d"), fresh("c2")
    stream = jobs.read_note_stream(spark, folder + "/*", max_files_per_trigger=1)
    jobs.run_to_end(jobs.start_mentions_by_day(stream, rules, day_out, ckpt2))
    got = {r.day: (r.n_notes, r.n_matching) for r in jobs.daily_counts(spark, day_out).collect()}
    assert got == {k: (len(v), sum(v.values())) for k, v in days.items()}


def test_incremental_merge_equals_full_extraction(spark, odd):
    rules = parse_rules(odd.rule_lines)[0]
    expected = sorted(tuple(r) for r in extract_instances(current_lower_notes(odd.notes), rules).collect())
    got = incremental_instances(spark, odd.notes, rules, dt.datetime(2015, 1, 1), fresh("i"))
    assert sorted(tuple(r) for r in got.collect()) == expected


def test_funnel_instances_equal_extraction(spark, sf001):
    assert sorted(tuple(r) for r in q.funnel_instances(spark, sf001).collect()) == sorted(
        tuple(r) for r in q.extract_instances(spark, sf001).collect())


def test_large_work_lists_move_no_note_text(spark, odd_dir, monkeypatch):
    from mentionflow.operators import notes as notes_ops
    from mentionflow.operators.rules import parse_rules
    from mentionflow.sources.tables import Tables

    t = Tables(spark, odd_dir)
    rules = parse_rules(t.rule_lines)[0]
    few = {r.doc_id for r in matched_notes(t.cohort, t.notes, rules).join(t.cohort, "doc_id", "left_semi").collect()}
    monkeypatch.setattr(notes_ops.restrict_to_ids, "__defaults__", (0,))
    matched = matched_notes(t.cohort, t.notes, rules)
    plan = matched._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
    assert {r.doc_id for r in matched.join(t.cohort, "doc_id", "left_semi").collect()} == few
