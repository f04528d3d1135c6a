"""Word index, spelling candidates, patient reports and annotator agreement against plain Python."""

import os
from collections import Counter, defaultdict

import pytest
import regex

from mentionflow import queries
from mentionflow.operators import evaluation, patients, word_index
from mentionflow.operators.scoring import USAGE_CLASSES

from tests.brute import current_rows, matches, sentences


@pytest.fixture(scope="module")
def current(spark, odd_dir):
    rows = [r.asDict() for r in spark.read.parquet(os.path.join(odd_dir, "notes.parquet")).collect()]
    # Java and Python agree on the lower case of all characters in these notes
    return {d: r | {"text": (r["text"] or "").lower()} for d, r in current_rows(rows).items()}


@pytest.fixture(scope="module")
def rules(spark, odd_dir):
    return [tuple(r) for r in queries.load_rules(spark, odd_dir).collect()]


def words(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", text)


def test_index_holds_every_word_of_the_notes(spark, odd_dir, current):
    want = defaultdict(list)
    for d, r in current.items():
        for i, w in enumerate(words(r["text"])):
            want[w, d].append(i)
    got = queries.fulltext_index(spark, odd_dir).collect()
    assert len(got) == len(want) and {(r.word, r.doc_id): r.positions for r in got} == want


def test_looking_up_words_and_phrases(spark, tmp_path):
    # made up: a frequent word, accents, repeats, and notes without words
    notes = [(1, "a vape pen, a vape"), (2, "pen vape pen"), (3, "éa über"), (4, None), (5, " .. ")] + [(i, "the a") for i in range(6, 300)]
    word_index.write_index(spark.createDataFrame(notes, "doc_id long, text string"), str(tmp_path / "index"), slots=8)
    index = word_index.read_index(spark, str(tmp_path / "index"))
    found = word_index.look_up(index, "Vape", slots=8)
    assert {r.doc_id: r.positions for r in found.collect()} == {1: [1, 4], 2: [1]}
    # only one folder is read, and of its files only what can hold the word
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert regex.search(r"PartitionFilters: \[[^\]]*slot#\d+ = \d", plan) and "EqualTo(word,vape)" in plan
    phrase = lambda p: {r.doc_id: r.positions for r in word_index.look_up_phrase(index, p, slots=8).collect()}
    assert phrase("vape pen") == {1: [1], 2: [1]} and phrase("a vape") == {1: [0, 3]} and phrase("pen a vape") == {1: [2]}
    assert phrase("über éa") == {} and len(phrase("the")) == 294


def test_words_are_grouped_where_their_note_is_read(spark, monkeypatch):
    monkeypatch.setattr(word_index, "NOTES_AT_ONCE", 2)
    # made up: repeats within and between notes, and notes without words
    notes = [(1, "a vape, a pen"), (2, None), (3, "pen a"), (4, "..."), (5, "a")]
    found = word_index.word_positions(spark.createDataFrame(notes, "doc_id long, text string").coalesce(1))
    assert sorted(map(tuple, found.collect())) == [
        ("a", 1, [0, 2]), ("a", 3, [1]), ("a", 5, [0]), ("pen", 1, [3]), ("pen", 3, [0]), ("vape", 1, [1])]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not regex.search("Aggregate|Sort|Exchange", plan)


def distance_is_one(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_spelling_candidates(spark, odd_dir, current, rules):
    known = {w for r in queries.term_frequencies(spark, odd_dir).collect() for w in words(r.term)}
    docs = defaultdict(set)
    for d, r in current.items():
        for w in words(r["text"]):
            docs[w].add(d)
    want = {}
    for w, ids in docs.items():
        similar = sorted(k for k in known if len(k) >= 5 and distance_is_one(w, k)) if len(w) >= 5 and w not in known else []
        if similar and not matches(w, rules):
            want[w] = (similar, len(ids), len({current[d]["patient_id"] for d in ids}))
    got = {r.word: (r.similar_to, r.n_notes, r.n_patients) for r in queries.spelling_candidates(spark, odd_dir).collect()}
    assert got == want and want


def test_patient_evidence(spark, odd_dir, current, rules):
    found = defaultdict(list)
    for d, r in current.items():
        for i, _, _, s in sentences(r["text"]):
            if matches(s, rules):
                found[r["patient_id"], regex.sub("[ \t\r\n]+", " ", s)].append((r["reference_ts"], d, i))
    want = {k: (len({d for _, d, _ in v}), min(v)[0], max(v)[0], "{1}_{2}".format(*min(v))) for k, v in found.items()}
    got = queries.patient_evidence(spark, odd_dir).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == want and len(got) == len(want)


def test_status_history(spark):
    # made up: ties of time and note, statuses that repeat, and predictions that say nothing
    rows = [("9_10", 9, 10, 1, 5, "non-user"), ("9_2", 9, 2, 1, 5, "active-user"), ("8_0", 8, 0, 1, 6, "irrelevant"), ("7_0", 7, 0, 1, 7, "non-user"),
            ("6_0", 6, 0, 1, 8, "former-user"), ("5_0", 5, 0, 2, 1, "usage-unknown"), ("4_0", 4, 0, 3, 1, "non-user")]
    df = spark.createDataFrame(rows, "instance_id string, doc_id long, sent_idx int, patient_id long, reference_ts int, prediction string")
    got = patients.status_history(df).collect()
    assert len(got) == 4 and {tuple(r) for r in got} == {
        (1, 5, "9_2", None, "active-user"), (1, 5, "9_10", "active-user", "non-user"), (1, 8, "6_0", "non-user", "former-user"),
        (3, 1, "4_0", None, "non-user")}


def test_status_history_follows_the_stored_classifier(spark, odd_dir, current):
    labels = {r.instance_id: r.prediction for r in queries.onnx_usage_scores(spark, odd_dir).collect()}
    by_patient = defaultdict(list)
    for i, label in labels.items():
        d, s = map(int, i.split("_"))
        if label not in patients.NO_STATUS:
            by_patient[current[d]["patient_id"]].append((current[d]["reference_ts"], d, s, label))
    want = set()
    for p, found in by_patient.items():
        before = None
        for ts, d, s, label in sorted(found):
            if label != before:
                want.add((p, ts, f"{d}_{s}", before, label))
            before = label
    assert {tuple(r) for r in queries.patient_status_history(spark, odd_dir).collect()} == want and want


def test_annotator_agreement(spark, odd_dir):
    labels = defaultdict(set)
    for r in spark.read.parquet(os.path.join(odd_dir, "examples.parquet")).collect():
        label = (r.label or "").strip(" \t\r\n").lower()
        if label in USAGE_CLASSES:
            labels[r.instance_id, r.annotator].add(label)
    by_instance = defaultdict(dict)
    for (i, a), found in labels.items():
        if len(found) == 1:
            by_instance[i][a] = min(found)
    pairs = defaultdict(list)
    for found in by_instance.values():
        for a in found:
            for b in found:
                if a < b:
                    pairs[a, b].append((found[a], found[b]))
    want = {}
    for pair, both in pairs.items():
        n, agreed = len(both), sum(a == b for a, b in both)
        first, second = Counter(a for a, _ in both), Counter(b for _, b in both)
        s = sum(first[c] * second[c] for c in USAGE_CLASSES)
        want[pair] = (n, agreed, None if n * n == s else pytest.approx((n * agreed - s) / (n * n - s)))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in queries.annotator_agreement(spark, odd_dir).collect()}
    assert got == want and want


def test_agreement_by_chance_alone_has_no_kappa(spark):
    schema = "instance_id string, annotator string, label string"
    rows = [("1", "a", "non-user"), ("1", "b", " Non-user"), ("1", "c", "irrelevant"), ("1", "c", "non-user"), ("2", "a", None)]
    assert [tuple(r) for r in evaluation.annotator_agreement(spark.createDataFrame(rows, schema)).collect()] == [("a", "b", 1, 1, None)]
