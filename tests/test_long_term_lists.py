"""Long lists of key terms find what a substring test of each term finds.  Terms and notes are made up for the test."""

import random

from mentionflow.operators.keywords import any_term, key_term_list, keyword_misses, keyword_prefilter
from mentionflow.operators.rules import Rule
from pyspark.sql import functions as F
from tests.conftest import notes_frame


def test_hundred_thousand_terms(spark):
    rng = random.Random(4)
    word = lambda n: "".join(rng.choice("abcdeé😀 ") for _ in range(n))
    terms = sorted({t.strip() for t in (word(rng.randint(7, 12)) for _ in range(120_000))} - {""})[:100_000]
    assert len(terms) == 100_000
    rows = [(i, word(300)) for i in range(40)] + [(100, None), (101, ""), (102, "xyz"), (103, terms[7]), (104, terms[7].upper())]
    listed = key_term_list(spark.createDataFrame([(i, f" {t}\r") for i, t in enumerate(terms)], "term_id long, term string"))
    assert listed == terms
    expected = {d: [t for t in terms if t in (text or "").lower()] for d, text in rows}
    notes = notes_frame(spark, rows)
    assert {r.doc_id: r.terms for r in keyword_prefilter(notes, listed).collect()} == {d: f for d, f in expected.items() if f}
    found = notes.select("doc_id", any_term(F.lower("text"), listed).alias("any")).collect()
    assert {r.doc_id: r.any for r in found} == {d: bool(f) for d, f in expected.items()}
    missed = keyword_misses(notes.select("doc_id", F.lower("text").alias("text")), listed, [Rule(1, "xyz", "noun")])
    assert [tuple(r) for r in missed.collect()] == [(102, 1)]


def test_both_ways_find_the_same_words(spark):
    notes = notes_frame(spark, [(1, "A cigar, e-cig and vapes"), (2, "cig"), (3, None)])
    few = ["cig", "vape", "vapes"]
    many = sorted(few + [f"unused{i}" for i in range(300)])
    for mode in ("substring", "word"):
        a, b = (sorted(tuple(r) for r in keyword_prefilter(notes, terms, mode).collect()) for terms in (few, many))
        assert a == b and a
