"""Near-duplicates among many texts that all resemble one another, against brute force on made-up texts."""

import random

import pytest

from mentionflow.llm import shingle_join


def resembling(n, words, least, most):
    """Copies of one made-up text with ``least`` to ``most`` words changed in each."""
    rng = random.Random(n)
    original = [f"w{i}" for i in range(words)]
    out = []
    for i in range(n):
        text = list(original)
        for at in rng.sample(range(words), rng.randint(least, most)):
            text[at] = f"x{i}-{at}"
        out.append(" ".join(text))
    return out


def groups(texts, percent=75):
    sets = [set(shingle_join.shingle_set(t).tolist()) for t in texts]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if component[i] != component[j] and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    return dict(enumerate(component))


@pytest.mark.parametrize("block", [4_000_000, 3_000])
def test_groups_in_crowded_lists(spark, monkeypatch, block):
    monkeypatch.setattr(shingle_join, "LARGE_LIST", 5)
    monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", block)
    texts = resembling(120, 200, 2, 12)
    want = groups(texts)
    assert 20 < len(set(want.values())) < 110
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    assert {r.id: r.component_id for r in shingle_join.group_similar_texts(df, "id", "text").collect()} == want


def test_shingles_are_counted_in_parts(spark, monkeypatch):
    rows, save = {}, shingle_join.Workspace.save

    def counted(self, df, name):
        saved = save(self, df, name)
        if name.startswith("shared") and "counts" not in name:
            rows[name] = saved.count()
        return saved

    monkeypatch.setattr(shingle_join.Workspace, "save", counted)
    texts = resembling(20, 200, 2, 12)
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    assert {r.id: r.component_id for r in shingle_join.group_similar_texts(df, "id", "text").collect()} == groups(texts)
    assert max(rows.values()) < 0.8 * sum(rows.values())


def test_whole_sets_are_made_in_parts(spark, monkeypatch):
    rows, save = {}, shingle_join.Workspace.save

    def counted(self, df, name):
        saved = save(self, df, name)
        if name.startswith("whole-sets"):
            rows[name] = saved.count()
        return saved

    monkeypatch.setattr(shingle_join.Workspace, "save", counted)
    texts = resembling(20, 50, 1, 2)
    df = spark.createDataFrame([*enumerate(texts[1:]), (None, texts[0])], "id long, text string")
    *_, sets = shingle_join._candidates(df, "id", "text", 75, shingle_join.Workspace(spark, "parts"))
    assert sorted(bytes(r.set) for r in sets.collect()) == sorted(shingle_join.shingle_set(t).tobytes() for t in texts)
    assert sum(rows.values()) == 20 and max(rows.values()) < 16


def test_sets_are_made_of_a_few_texts_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "TEXTS_AT_ONCE", 3)
    texts = resembling(20, 50, 1, 4)
    df = spark.createDataFrame(list(enumerate(texts)), "key long, text string").coalesce(1)
    got = {r.key: r.n for r in shingle_join._sets(df, 75).collect()}
    assert got == {i: len(shingle_join.shingle_set(t)) for i, t in enumerate(texts)}


def test_low_similarities_are_rejected(spark):
    df = spark.createDataFrame([(1, "a b c d e f")], "id long, text string")
    with pytest.raises(ValueError):
        shingle_join.group_similar_texts(df, "id", "text", percent=50)
