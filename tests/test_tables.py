"""Batches, key terms, note hygiene and model comparison against plain-Python counts at sf0.01."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from mentionflow import queries as q
from mentionflow.operators.batches import global_row_number
from mentionflow.operators.evaluation import gold_labels
from mentionflow.operators.rules import parse_rules
from mentionflow.sources.tables import Tables
from tests import brute

CLASSES = ["active-user", "usage-unknown", "non-user", "irrelevant", "former-user"]


@pytest.fixture(scope="module")
def t(spark, sf001):
    return Tables(spark, sf001)


def test_plan_and_pending_batches(spark, t, sf001):
    rows = t.cohort.collect()
    top = max(r.row_id for r in rows)
    los = list(range(1, top + 1, 10000))
    ids = {r.row_id for r in rows if r.row_id >= 1}
    exp = {(lo, lo + 10000, sum(1 for i in ids if lo <= i < lo + 10000)) for lo in los}
    assert {tuple(r) for r in q.plan_batches(spark, sf001).collect()} == exp
    done = {(r.lo, r.hi) for r in t.run_log.collect() if r.job == "screen"}
    assert {tuple(r) for r in q.pending_batches(spark, sf001).collect()} == {
        (lo, lo + 10000) for lo in los if (lo, lo + 10000) not in done}


def test_global_row_number_is_dense_and_ordered(spark):
    df = spark.range(0, 5000, 7).withColumnRenamed("id", "doc_id").repartition(13)
    got = sorted((r.doc_id, r.row_id) for r in global_row_number(df, "doc_id", n_ranges=6).collect())
    assert got == [(d, i + 1) for i, d in enumerate(range(0, 5000, 7))]


def test_global_row_number_of_many_rows_with_other_columns(spark):
    n = 1_000_000
    df = spark.range(n).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("other")).repartition(7, "other")
    wrong = global_row_number(df, "doc_id", n_ranges=6).where("row_id != doc_id + 1")
    assert wrong.count() == 0


def test_assign_row_ids(spark, t, sf001):
    rules = [(r.rule_id, r.pattern, r.category) for r in parse_rules(t.rule_lines)[0]]
    matching = {r.doc_id for r in t.notes.collect() if r.text and brute.matches(r.text.lower(), rules)}
    ids = sorted({r.doc_id for r in t.cohort.collect()} & matching)
    assert sorted(tuple(r) for r in q.assign_row_ids(spark, sf001).collect()) == [(d, i + 1) for i, d in enumerate(ids)]


def test_keyword_prefilter_and_clean_terms(spark, t, sf001):
    terms = sorted({x.strip(" \t\r\n").lower() for x in (r.term for r in t.key_terms.collect()) if x and x.strip(" \t\r\n")})
    assert sorted(r.term for r in q.clean_key_terms(spark, sf001).collect()) == terms
    exp = defaultdict(set)
    for r in t.notes.collect():
        if r.text:
            exp[r.doc_id] |= {k for k in terms if k in r.text.lower()}
    exp = {k: sorted(v) for k, v in exp.items() if v}
    assert {r.doc_id: r.terms for r in q.keyword_prefilter(spark, sf001).collect()} == exp


def test_late_entries_and_conflicts(spark, t, sf001):
    rows = {tuple(r) for r in t.notes.collect()}
    per_year = defaultdict(lambda: [0, 0, 0, None])
    for r in rows:
        y = per_year[r[4].year]
        y[0] += 1
        if r[5] is None:
            y[2] += 1
        else:
            lag = r[5] - r[4]
            y[1] += lag > dt.timedelta(days=30)
            days = lag // dt.timedelta(days=1)
            y[3] = days if y[3] is None else max(y[3], days)
    got = {r.year: (r.n_rows, r.n_late, r.n_null_entry, r.max_lag_days) for r in q.late_entry_counts(spark, sf001).collect()}
    assert got == {k: tuple(v) for k, v in per_year.items()}
    texts = defaultdict(set)
    for r in rows:
        if r[6] is not None:
            texts[r[0]].add(r[6])
    assert {r.doc_id for r in q.conflicting_note_versions(spark, sf001).collect()} == {k for k, v in texts.items() if len(v) > 1}


def brute_gold(examples):
    def frozen(r):
        d = r.asDict()
        d["embedding"] = tuple(d["embedding"]) if d["embedding"] is not None else None
        return tuple(sorted(d.items(), key=lambda kv: kv[0]))

    rows = {frozen(r) for r in examples}
    by_inst = defaultdict(list)
    for row in rows:
        r = dict(row)
        lab = r["label"].strip(" \t\r\n").lower() if r["label"] is not None else None
        if lab in CLASSES:
            r["label"] = lab
            by_inst[r["instance_id"]].append(r)
    out = {}
    for k, rs in by_inst.items():
        votes = Counter(r["label"] for r in rs)
        best = max(votes.values())
        tied = [r for r in rs if votes[r["label"]] == best]
        win = max(tied, key=lambda r: (r["annotated_ts"], r["annotator"], r["label"]))["label"]
        out[k] = (win, len(rs), len(votes) == 1)
    return out


def test_gold_labels(spark, t):
    exp = brute_gold(t.examples.collect())
    got = {r.instance_id: (r.label, r.n_votes, r.agreed) for r in gold_labels(t.examples).collect()}
    assert got == exp


def test_compare_models_and_confusion(spark, t, sf001):
    gold = {k: v[0] for k, v in brute_gold(t.examples.collect()).items()}
    runs = defaultdict(set)
    for r in t.model_runs.collect():
        if r.scores is not None:
            runs[(r.model, r.feature_set, r.instance_id)].add(tuple(r.scores))
    conf = Counter()
    for (m, fs, i), s in runs.items():
        if len(s) == 1 and i in gold:
            sc = list(next(iter(s)))
            conf[(m, fs, gold[i], CLASSES[sc.index(max(sc))])] += 1
    assert {tuple(r[:4]): r.n for r in q.confusion_counts(spark, sf001).collect()} == dict(conf)
    metrics = {(r.model, r.feature_set, r.label): r for r in q.compare_models(spark, sf001).collect()}
    for (m, fs, lab, pred), n in conf.items():
        assert metrics[(m, fs, lab)].support >= n
    for (m, fs, lab), r in metrics.items():
        tp = conf[(m, fs, lab, lab)]
        fp = sum(v for (a, b, g, p), v in conf.items() if (a, b) == (m, fs) and p == lab and g != lab)
        fn = sum(v for (a, b, g, p), v in conf.items() if (a, b) == (m, fs) and g == lab and p != lab)
        assert (r.tp, r.fp, r.fn) == (tp, fp, fn)
        assert r.precision == (tp / (tp + fp) if tp + fp else None)
    board = q.model_leaderboard(spark, sf001).orderBy("rank").collect()
    assert [r.rank for r in board] == list(range(1, len(board) + 1))
    assert all(a.macro_f1 >= b.macro_f1 for a, b in zip(board, board[1:]))


def test_stale_batches(spark, data_root):
    import os

    d = os.path.join(data_root, "sf0.1")
    t = Tables(spark, d)
    done = {}
    for r in t.run_log.collect():
        if r.job == "screen" and r.hi == r.lo + 10000 and r.lo >= 1 and (r.lo - 1) % 10000 == 0:
            done[(r.lo, r.hi)] = max(done.get((r.lo, r.hi), r.logged_ts), r.logged_ts)
    newest = defaultdict(lambda: None)
    for r in t.notes.collect():
        if r.entry_ts is not None and (newest[r.doc_id] is None or r.entry_ts > newest[r.doc_id]):
            newest[r.doc_id] = r.entry_ts
    exp = {}
    for (lo, hi), ts in done.items():
        docs = {r.doc_id for r in t.cohort.collect() if lo <= r.row_id < hi}
        n = sum(1 for dd in docs if newest[dd] is not None and newest[dd] > ts)
        if n:
            exp[lo] = (hi, ts, n)
    got = {r.lo: (r.hi, r.logged_ts, r.n_late) for r in q.stale_batches(spark, d).collect()}
    assert got == exp
