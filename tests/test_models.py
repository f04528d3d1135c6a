"""Features and compared models: exact feature values, ensembles, and held-out accuracy floors."""

import math
import os
from collections import Counter, defaultdict

import pytest
import regex

from mentionflow import queries as q
from mentionflow.operators.evaluation import gold_labels
from mentionflow.sources.tables import Tables

CLASSES = ["active-user", "usage-unknown", "non-user", "irrelevant", "former-user"]


def test_tfidf_features(spark, sf001):
    gold = gold_labels(Tables(spark, sf001).examples).collect()
    docs = {g.instance_id: regex.findall(r"[\p{L}\p{N}]+", (g.context or "").lower()) for g in gold}
    n = len(docs)
    df = Counter(t for toks in docs.values() for t in set(toks))
    exp = {}
    for i, toks in docs.items():
        for tok, tf in Counter(toks).items():
            idf = math.log((n + 1) / (df[tok] + 1))
            exp[(i, tok)] = (tf, df[tok], round(idf, 9), round(tf * idf, 9))
    got = {(r.instance_id, r.token): (r.tf, r.df, round(r.idf, 9), round(r.tfidf, 9))
           for r in q.tfidf_features(spark, sf001).collect()}
    assert got == exp


def test_assemble_features(spark, sf001):
    gold = [g for g in gold_labels(Tables(spark, sf001).examples).collect() if g.embedding is not None]

    def slots(col):
        counts = Counter(getattr(g, col) for g in gold if getattr(g, col) is not None)
        return [v for v, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))]

    terms, temps = slots("term"), slots("template_title")
    exp = {g.instance_id: (g.label, [float(x) for x in g.embedding] + [1.0 if g.term == v else 0.0 for v in terms]
                           + [1.0 if g.template_title == v else 0.0 for v in temps]) for g in gold}
    got = {r.instance_id: (r.label, r.features) for r in q.assemble_features(spark, sf001).collect()}
    assert got.keys() == exp.keys()
    for k, (lab, f) in exp.items():
        assert got[k][0] == lab and got[k][1] == pytest.approx(f)


def test_ensemble_scores(spark, sf001):
    runs = defaultdict(set)
    for r in Tables(spark, sf001).model_runs.collect():
        if r.scores is not None:
            runs[(r.model, r.feature_set, r.instance_id)].add(tuple(r.scores))
    one = {k: list(next(iter(v))) for k, v in runs.items() if len(v) == 1}
    exp = {}
    for (m, fs, i), a in one.items():
        b = one.get(("w2v_dnn", fs, i))
        if m == "bert_svm" and b is not None:
            s = [0.5 * x + 0.5 * y for x, y in zip(a, b)]
            exp[(fs, i)] = (s, CLASSES[s.index(max(s))])
    got = {(r.feature_set, r.instance_id): (r.scores, r.prediction) for r in q.ensemble_scores(spark, sf001).collect()}
    assert got.keys() == exp.keys()
    for k, (s, p) in exp.items():
        assert got[k][0] == pytest.approx(s) and got[k][1] == p


@pytest.mark.parametrize("name,floor", [("svm_classifier", 0.70), ("mlp_classifier", 0.70), ("tfidf_svm_classifier", 0.60)])
def test_held_out_accuracy(spark, data_root, name, floor):
    d = os.path.join(data_root, "sf0.1")
    rows = getattr(q, name)(spark, d).collect()
    test_ids = {g.instance_id for g in gold_labels(Tables(spark, d).examples).collect()
                if int(g.instance_id.split("_")[0]) % 5 == 0}
    assert {r.instance_id for r in rows} <= test_ids
    assert len(rows) >= 200
    assert sum(r.label == r.prediction for r in rows) / len(rows) >= floor
    assert {r.prediction for r in rows} <= set(CLASSES)


def test_word2vec_features(spark, sf001):
    gold = gold_labels(Tables(spark, sf001).examples).collect()
    w2v = q.word2vec_features(spark, sf001).collect()
    assert {r.instance_id for r in w2v} == {g.instance_id for g in gold}
    assert {len(r.features) for r in w2v} == {50}
