"""Reports over current notes compared with plain-Python counts (sf0.01 and the odd tables)."""

import os
from collections import defaultdict

import pytest

from mentionflow import queries as q
from mentionflow.operators.rules import parse_rules
from mentionflow.sources.tables import Tables
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    d = os.path.join(data_root, request.param)
    t = Tables(spark, d)
    rules = [(r.rule_id, r.pattern, r.category) for r in parse_rules(t.rule_lines)[0]]
    rows = [r.asDict() for r in t.notes.collect()]
    cur = brute.current_rows(rows)
    low = {k: (v["text"].lower() if v["text"] is not None else None) for k, v in cur.items()}
    terms = sorted({x.strip(" \t\r\n").lower() for x in (r.term for r in t.key_terms.collect())
                    if x and x.strip(" \t\r\n")})
    inst = {k: brute.instances(k, txt, rules) for k, txt in low.items()}
    match = {k: bool(brute.matches(txt, rules)) for k, txt in low.items()}
    return d, t, rules, cur, low, terms, inst, match


def test_term_frequencies(spark, case):
    d, _, rules, cur, low, *_ = case
    agg = defaultdict(lambda: [0, set(), set(), set()])
    for k, txt in low.items():
        for idx, b, _, s in brute.sentences(txt):
            for *_, mt in brute.matches(s, rules):
                a = agg[mt.strip(" ")]
                a[0] += 1
                a[1].add((k, idx))
                a[2].add(k)
                a[3].add(cur[k]["patient_id"])
    exp = {t: (a[0], len(a[1]), len(a[2]), len(a[3])) for t, a in agg.items()}
    got = {r.term: (r.n_mentions, r.n_instances, r.n_notes, r.n_patients) for r in q.term_frequencies(spark, d).collect()}
    assert got == exp
    top = q.top_terms(spark, d).collect()
    order = sorted(exp, key=lambda t: (-exp[t][2], -exp[t][0], t))[:20]
    assert [r.term for r in top] == order and [r.rank for r in top] == list(range(1, len(order) + 1))


def test_rule_hit_counts(spark, case):
    d, _, rules, _, low, *_ = case
    exp = {}
    for rid, pat, cat in rules:
        whole = [(k, m) for k, txt in low.items() for m in brute.matches(txt, [(rid, pat, cat)])]
        inst = {(k, idx) for k, txt in low.items() for idx, _, _, s in brute.sentences(txt)
                if brute.matches(s, [(rid, pat, cat)])}
        exp[rid] = (cat, len(whole), len({k for k, _ in whole}), len(inst))
    got = {r.rule_id: (r.category, r.n_matches, r.n_notes, r.n_instances) for r in q.rule_hit_counts(spark, d).collect()}
    assert got == exp


def test_keyword_counts_and_funnel(spark, case):
    d, _, rules, cur, low, terms, inst, match = case
    exp = {}
    for term in terms:
        docs = [k for k, txt in low.items() if txt and term in txt]
        exp[term] = (len(docs), len({cur[k]["patient_id"] for k in docs}), sum(match[k] for k in docs))
    got = {r.term: (r.n_notes, r.n_patients, r.n_rule_notes) for r in q.keyword_hit_counts(spark, d).collect()}
    assert got == exp
    s_text = {k for k, txt in low.items() if txt is not None and txt.strip(" \t\r\n")}
    s_kw = {k for k in s_text if any(t in low[k] for t in terms)}
    s_rule = {k for k in s_kw if match[k]}
    s_inst = {k for k in s_rule if inst[k]}
    got = {r.stage: (r.stage_order, r.n_notes) for r in q.funnel_counts(spark, d).collect()}
    assert got == {"all": (1, len(low)), "text": (2, len(s_text)), "keyword": (3, len(s_kw)),
                   "rule": (4, len(s_rule)), "instance": (5, len(s_inst))}
    misses = {(k, rid) for k, txt in low.items() if txt and not any(t in txt for t in terms)
              for rid in {m[0] for m in brute.matches(txt, rules)}}
    assert {tuple(r) for r in q.keyword_misses(spark, d).collect()} == misses


def test_mentions_by_template_year_station_patient(spark, case):
    d, t, rules, cur, low, terms, inst, match = case
    titles = {r.template_id: r.title for r in t.note_templates.collect()}
    by_t = defaultdict(lambda: [0, 0, 0])
    for k, row in cur.items():
        a = by_t[row["template_id"]]
        a[0] += 1
        a[1] += match[k]
        a[2] += len(inst[k])
    got = {r.template_id: (r.title, r.n_notes, r.n_matching, r.n_instances, r.share)
           for r in q.mentions_by_template(spark, d).collect()}
    assert got == {tid: (titles.get(tid), a[0], a[1], a[2], a[1] / a[0]) for tid, a in by_t.items()}
    by_y = defaultdict(lambda: [0, 0, set(), set()])
    for k, row in cur.items():
        a = by_y[row["reference_ts"].year]
        a[0] += 1
        a[1] += match[k]
        a[2].add(row["patient_id"])
        if match[k]:
            a[3].add(row["patient_id"])
    got = {r.year: (r.n_notes, r.n_matching, r.n_patients, r.n_patients_matching) for r in q.mentions_by_year(spark, d).collect()}
    assert got == {y: (a[0], a[1], len(a[2]), len(a[3])) for y, a in by_y.items()}
    by_s = defaultdict(lambda: [set(), set()])
    for k, row in cur.items():
        by_s[row["station"]][0].add(row["patient_id"])
        if match[k]:
            by_s[row["station"]][1].add(row["patient_id"])
    got = {r.station: (r.n_patients, r.n_patients_matching) for r in q.station_mention_rates(spark, d).collect()}
    assert got == {s: (len(a[0]), len(a[1])) for s, a in by_s.items()}
    first = {}
    for k, row in cur.items():
        if match[k]:
            p = row["patient_id"]
            key = (row["reference_ts"], k)
            f = first.setdefault(p, [key, row["reference_ts"], 0])
            f[0] = min(f[0], key)
            f[1] = max(f[1], row["reference_ts"])
            f[2] += 1
    got = {r.patient_id: (r.first_ts, r.first_doc_id, r.last_ts, r.n_notes) for r in q.patient_first_mention(spark, d).collect()}
    assert got == {p: (f[0][0], f[0][1], f[1], f[2]) for p, f in first.items()}


def test_batch_counts_and_cohort_rows(spark, case):
    d, t, rules, cur, low, *_ = case
    notes = t.notes.collect()
    has_note = {r.doc_id for r in notes}
    versions_match = {r.doc_id for r in notes if r.text and brute.matches(r.text.lower(), rules)}
    pairs = {(r.doc_id, 1 + (r.row_id - 1) // 10000 * 10000) for r in t.cohort.collect() if r.row_id >= 1}
    top = max(r.row_id for r in t.cohort.collect())
    exp = {}
    for lo in range(1, top + 1, 10000):
        docs = {dd for dd, b in pairs if b == lo and dd in has_note}
        exp[lo] = (lo + 10000, len(docs), len(docs & versions_match))
    assert {r.lo: (r.hi, r.candidates, r.matched) for r in q.batch_counts(spark, d).collect()} == exp
    rows = {(r.doc_id, r.row_id) for r in t.cohort.collect() if 1 <= r.row_id < 10001}
    texts = defaultdict(set)
    for r in notes:
        texts[r.doc_id].add(r.text.lower() if r.text is not None else None)
    exp = {(dd, rid, tx) for dd, rid in rows for tx in texts.get(dd, ())}
    assert {tuple(r) for r in q.cohort_range_read(spark, d).collect()} == exp


def test_rule_category_counts(spark, case):
    d, _, rules, _, low, *_ = case
    agg = {cat: [0, set(), set()] for _, _, cat in rules}
    for k, txt in low.items():
        for idx, _, _, s in brute.sentences(txt):
            for rid, cat, *_ in brute.matches(s, rules):
                a = agg[cat]
                a[0] += 1
                a[1].add((k, idx))
                a[2].add(k)
    got = {r.category: (r.n_mentions, r.n_instances, r.n_notes) for r in q.rule_category_counts(spark, d).collect()}
    assert got == {c: (a[0], len(a[1]), len(a[2])) for c, a in agg.items()}


def test_approximate_reports_within_bounds(spark, case):
    d, _, rules, cur, low, *_ = case
    patients = defaultdict(set)
    for k, txt in low.items():
        for _, _, _, s in brute.sentences(txt):
            for *_, mt in brute.matches(s, rules):
                patients[mt.strip(" ")].add(cur[k]["patient_id"])
    got = {r.term: r.n_patients_approx for r in q.approx_patients_by_term(spark, d).collect()}
    assert got.keys() == patients.keys()
    for term, ps in patients.items():
        exact = len(ps)
        assert abs(got[term] - exact) <= (2 if exact < 40 else 0.05 * exact), term
    pops = {"all": sorted(len(t) for t in low.values() if t is not None)}
    pops["matching"] = sorted(len(t) for t in low.values() if t and brute.matches(t, rules))
    for r in q.approx_note_length_quantiles(spark, d).collect():
        values = pops[r.population]
        n = len(values)
        assert r.n_notes == n and r.length in values
        ranks = [i + 1 for i, v in enumerate(values) if v == r.length]
        assert any(abs(rank - r.q * n) <= 0.01 * n + 1 for rank in ranks), (r.population, r.q)
