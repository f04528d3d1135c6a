"""Whole-table results compared with the plain-Python versions in tests/brute.py."""

import pytest

from mentionflow import queries as q
from mentionflow.operators.rules import parse_rules
from mentionflow.sources.tables import Tables
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    import os

    d = os.path.join(data_root, request.param)
    t = Tables(spark, d)
    rules = [(r.rule_id, r.pattern, r.category) for r in parse_rules(t.rule_lines)[0]]
    rows = [r.asDict() for r in t.notes.collect()]
    cur = {k: (v["text"].lower() if v["text"] is not None else None) for k, v in brute.current_rows(rows).items()}
    return d, rules, rows, cur


def test_split_sentences(spark, case):
    d, _, _, cur = case
    exp = {(k, *s) for k, txt in cur.items() for s in brute.sentences(txt)}
    assert {tuple(r) for r in q.split_sentences(spark, d).collect()} == exp


def test_match_documents(spark, case):
    d, rules, _, cur = case
    exp = {(k, *m) for k, txt in cur.items() for m in brute.matches(txt, rules)}
    assert {tuple(r) for r in q.match_documents(spark, d).collect()} == exp


def test_match_sentences(spark, case):
    d, rules, _, cur = case
    exp = set()
    for k, txt in cur.items():
        for idx, b, _, s in brute.sentences(txt):
            for rid, cat, mb, me, mt in brute.matches(s, rules):
                exp.add((k, idx, rid, cat, b + mb, b + me, mt, mt.strip(" ")))
    assert {tuple(r) for r in q.match_sentences(spark, d).collect()} == exp


def test_extract_instances(spark, case):
    d, rules, _, cur = case
    exp = {i["instance_id"]: i for k, txt in cur.items() for i in brute.instances(k, txt, rules)}
    got = {r.instance_id: r.asDict() for r in q.extract_instances(spark, d).collect()}
    assert got == exp


def test_instance_context_window(spark, case):
    d, rules, _, cur = case
    exp = {i["instance_id"]: i["context"] for k, txt in cur.items() for i in brute.instances(k, txt, rules, 2, 2)}
    got = {r.instance_id: r.context for r in q.instance_context(spark, d).collect()}
    assert got == exp


def test_regex_doc_filter_all_versions(spark, case):
    d, rules, rows, _ = case
    exp = {}
    for r in rows:
        txt = r["text"].lower() if r["text"] else r["text"]
        ids = {m[0] for m in brute.matches(txt, rules)}
        if ids:
            exp.setdefault(r["doc_id"], set()).update(ids)
    assert {tuple(r) for r in q.regex_doc_filter(spark, d).collect()} == {(k, len(v)) for k, v in exp.items()}


def test_rule_overlaps(spark, case):
    d, rules, _, cur = case
    exp = {}
    for k, txt in cur.items():
        ms = brute.matches(txt, rules)
        for a in ms:
            for b in ms:
                if a[0] < b[0] and a[2] <= b[3] and b[2] <= a[3]:
                    key = (a[0], b[0])
                    same, over = exp.get(key, (0, 0))
                    exp[key] = (same + 1, over) if (a[2], a[3]) == (b[2], b[3]) else (same, over + 1)
    got = {(r.rule_a, r.rule_b): (r.n_same, r.n_overlap) for r in q.rule_overlaps(spark, d).collect()}
    assert got == exp


def test_current_notes(spark, case):
    d, _, rows, _ = case
    best = brute.current_rows(rows)
    got = {r.doc_id: r.asDict() for r in q.current_notes(spark, d).collect()}
    assert set(got) == set(best)
    for k, v in best.items():
        g = dict(got[k])
        versions = g.pop("versions")
        assert g == v
        assert versions == len({tuple(r.values()) for r in rows if r["doc_id"] == k})
