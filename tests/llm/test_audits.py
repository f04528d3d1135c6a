"""Personal data, source divergence and filter interaction against plain Python, on made-up rows."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from mentionflow.llm import filter_audit, personal_data, source_divergence

# made up for these tests: none of these people, numbers or accounts exist
PERSONAL = [
    "mail joe.b+x@mail.example.org_or@b.co, not a@b or @c.d", "🙂 é 10.0.0.256 10.0.0.25.7 001.2.3.4", "4111 1111 1111 1111 and 4111-1111-1111-1112 4",
    "+1 (017) 555-7713, +49 30 1234, +", "IBAN DE89 3704 0044 0532 0130 00 IS MINE; GB82WEST12345698765432, GB83WEST12345698765432",
    "call 555-123-4567 or 555.123.4568; code 555-123-4569", "ssn: 123-45-6789. " + "filler " * 20 + "123-45-6780", "", None,
    "x@y.zz " * 700, "1.2.3.4.5.6.7.8 " * 300, "a" * 200_000, "1" * 100_000,
]
BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(number):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def base_spans(text):
    number = lambda m: re.sub("[^0-9]", "", m)
    valid = {
        "email": lambda m: True, "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
        "card": lambda m: 13 <= len(number(m)) <= 19 and luhn(number(m)), "phone": lambda m: 9 <= len(number(m)) <= 15,
    }
    # one long run of a single character takes plain Python too long
    short = text if len(text) < 50_000 else ""
    return [(k, m.start(), m.end()) for k, p in BASE.items() for m in re.finditer(p, short) if valid[k](m[0])]


def test_personal_data(spark):
    rng = random.Random(3)
    mixed = ["".join(rng.choice("ab1.2-+@ (4_%\n") for _ in range(300)) for _ in range(200)]
    texts = PERSONAL + mixed
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = {r.i: r.s for r in df.select("i", personal_data.find_personal_data(F.col("text")).alias("s")).collect()}
    for i, text in enumerate(texts):
        assert [(s.kind, s.start, s.end) for s in found[i] or [] if s.kind in BASE] == base_spans(text or ""), (text or "")[:80]
    more = lambda i: [(s.kind, texts[i][s.start:s.end]) for s in found[i] if s.kind not in BASE]
    assert more(4) == [("account", "DE89 3704 0044 0532 0130 00"), ("account", "GB82WEST12345698765432")]
    assert more(5) == [("local_phone", "555-123-4567"), ("local_phone", "555.123.4568"), ("local_phone", "555-123-4569")]
    assert more(6) == [("social_security", "123-45-6789")]
    by_place = {s.start: s.score for s in found[3]}
    assert by_place[0] == personal_data.KINDS[3].score


def test_no_rows_give_no_personal_data(spark):
    df = spark.createDataFrame([], "text string, found int")
    assert df.select(personal_data.find_personal_data(F.col("text"))).collect() == []


def failed_filters(text, is_repeat):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    failed = {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": re.search(r"[#$%&*|]", text), "E": is_repeat,
    }
    return "".join(k for k, v in failed.items() if v)


def test_filters_in_every_order(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "COPIES_PER_TASK", 7)
    rng = random.Random(5)
    long_text = " ".join(f"w{i}" for i in range(120))
    texts = [long_text, long_text + " #", long_text.upper(), "w " * 150, "short", "", None, "SHORT $"]
    # made up: many copies, among them of empty texts; null parts; ids that repeat; columns with names used inside
    rows = [(i // 2 if i > 150 else i, rng.choice(texts), rng.choice(["x", "y", None]), "n", 1) for i in range(160)]
    docs = spark.createDataFrame(rows, "id long, body string, lang string, failed string, hash int")
    marks = {i: (i % 2, int(i % 3 == 0)) for i in range(0, 160, 3)}
    labels = spark.createDataFrame([(i, *m) for i, m in marks.items()] + [(3, *marks[3])], "id long, good int, toxic int")

    smallest = {}
    for i, t, *_ in rows:
        smallest[t or ""] = min(i, smallest.get(t or "", i))
    parts = defaultdict(list)
    for i, t, part, *_ in rows:
        parts[part or ""].append((failed_filters(t or "", smallest[t or ""] < i), *marks.get(i, (0, 0))))
    want = {}
    for part, documents in parts.items():
        by_filter = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = documents
            for step, f in enumerate(order, 1):
                removed = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                by_filter[f] += len(removed)
                want[part, order, step] = [
                    len(left), len(removed), sum(f in d[0] for d in documents) - len(removed), sum(d[0] == f for d in documents),
                    sum(d[1] for d in removed), sum(d[2] for d in removed)]
        for (p, order, step), values in want.items():
            if p == part:
                values.append(by_filter[order[step - 1]])
    out = filter_audit.audit_orders(filter_audit.failure_counts(docs, "id", "body", "lang", labels)).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in out} == want and len(out) == len(want) == 3 * 600


def test_no_documents_to_filter(spark):
    docs = spark.createDataFrame([], "id long, text string, lang string")
    labels = spark.createDataFrame([], "id long, good int, toxic int")
    assert filter_audit.audit_orders(filter_audit.failure_counts(docs, "id", "text", "lang", labels)).collect() == []


def plain_divergence(rows, least, shown):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    difference = lambda p, q: (p - q) ** 2 // (p + q)
    out = []
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= least]
        sources = {s: c for (g, s), c in counts.items() if g == lang}
        smooth = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for t in kept}
        p, whole = {s: smooth(c) for s, c in sources.items()}, smooth(sum(sources.values(), Counter()))
        for s in sources:
            pairs = [("pair", o, sum(difference(p[s][t], p[o][t]) for t in kept)) for o in sources if o != s]
            terms = [("term", t, difference(p[s][t], whole[t])) for t in kept if sources[s][t] and p[s][t] > whole[t]]
            for ranked in (sorted(pairs, key=lambda r: (-r[2], r[1].encode())), sorted(terms, key=lambda r: (-r[2], r[1].encode()))[:shown]):
                out += [(lang, s, *r, i) for i, r in enumerate(ranked, 1)]
    return sorted(out)


@pytest.mark.parametrize("block, held, slab", [(1_000_000, 300_000, 1 << 20), (20, 5, 30)])
def test_source_divergence(spark, monkeypatch, block, held, slab):
    for name, value in (("BLOCK_ENTRIES", block), ("HELD_TERMS", held), ("SLAB_BYTES", slab)):
        monkeypatch.setattr(source_divergence, name, value)
    rng = random.Random(11)
    words = ["Oak", "elm", "über", "Éa", "naïve", "x1y", "box", "漢字", "fig", "k"]
    text = lambda: " ".join(rng.choice(words[:rng.randrange(1, 11)]) for _ in range(rng.randrange(40)))
    # made up: a source without terms, a language with one source, one without frequent terms, nulls and repeats
    rows = [(rng.choice(["en", "de"]), f"s{rng.randrange(5)}", text()) for _ in range(120)]
    rows += [("en", "none", ""), ("en", "none", None), ("fr", "alone", "oak"), (None, None, "elm"), (None, "b", None)] + rows[:20]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, place int")
    out = source_divergence.compare_sources(docs, "lang", "source", "text", least_documents=10, shown_terms=3).collect()
    assert sorted(map(tuple, out)) == plain_divergence(rows, 10, 3)
    assert source_divergence.compare_sources(docs.limit(0), "lang", "source", "text").collect() == []
