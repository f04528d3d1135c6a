"""Each operator on small made-up rows, against plain Python; nulls, empty texts, repeats and empty tables included."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mentionflow.llm import (bpe_codec, exact_dedup, line_dedup, quality_model, queries, secret_scan, sharding, shingle_join,
                             source_mixing, stages, token_packing, vector_links)
from mentionflow.llm.storage import Workspace

WORDS = "oak elm fir ash yew box bay fig gum tea sal koa".split()


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


LONG = prose(1, 4000)
# made up for these tests: copies, a near copy, nulls, repeats and odd characters
TEXTS = [(1, "a b"), (2, "a b"), (3, None), (4, ""), (5, LONG), (6, LONG + " end"), (6, LONG + " end"), (None, "a b"), (7, "é 🙂\n" + prose(2, 30))]


def docs(spark, rows=TEXTS):
    return spark.createDataFrame([(i, t, "s", 0) for i, t in rows], "doc_id long, text string, row string, n int")


def test_exact_duplicates(spark):
    out = exact_dedup.mark_duplicates(docs(spark), "doc_id", "text").collect()
    sizes = Counter(t or "" for _, t in TEXTS)
    assert sorted(r.group_size for r in out) == sorted(sizes[t or ""] for _, t in TEXTS)
    assert sum(r.kept for r in out) == len(sizes)
    assert {r.keep_key for r in out if r.group_size == 3} == {2}


def test_near_duplicates(spark):
    out = shingle_join.group_similar_texts(docs(spark), "doc_id", "text").collect()
    groups = {r.doc_id: r.component_id for r in out if r.doc_id}
    assert len(out) == len(TEXTS)
    assert groups == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7}


def quoting(n, own, shared):
    """Made-up texts that quote one passage; every fifth one is a near copy of the one before."""
    rows = [(i, f"{prose(100 + i, own)} {prose(99, shared)}") for i in range(n)]
    return [(i, rows[i - 1][1] + " end" if i % 5 == 4 else t) for i, t in rows]


def test_a_common_passage_gives_no_large_lists(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "LARGE_LIST", 10)
    work = Workspace(spark, "test-lists")
    _, _, lists, sets = shingle_join._candidates(docs(spark, quoting(60, 80, 40)), "doc_id", "text", 75, work)
    largest = lambda df: df.groupBy("list").count().agg(F.max("count")).first()[0]
    assert largest(lists) > 40
    assert largest(shingle_join.split_large_lists(lists, sets, work, 75)) <= 10


@pytest.mark.parametrize("own, shared", [(80, 40), (30, 90)])
def test_near_duplicates_that_quote_one_passage(spark, monkeypatch, own, shared):
    monkeypatch.setattr(shingle_join, "LARGE_LIST", 10)
    out = shingle_join.group_similar_texts(docs(spark, quoting(60, own, shared)), "doc_id", "text").collect()
    assert {r.doc_id: r.component_id for r in out} == {i: i - (i % 5 == 4) for i in range(60)}


def test_links_are_all_similar_pairs(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "LARGE_LIST", 10)
    # made up: each text differs from the next by a few words, so a group holds linked and unlinked pairs
    words = prose(7, 90).split()
    rows = quoting(30, 60, 40) + [(100 + i, " ".join(words[4 * i:] + prose(50 + i, 4 * i).split())) for i in range(8)]
    rows += [(200, rows[0][1]), (201, ""), (202, None)]
    sets = {i: set(shingle_join.shingle_set(t).tolist()) for i, t in rows[:-3]}
    want = {(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    out = shingle_join.link_similar_texts(docs(spark, rows), "doc_id", "text").collect()
    assert len(out) == len(want) > 10 and {(r.low, r.high) for r in out} == want


def test_shared_lines(spark):
    line = "x" * 40
    rows = [(i, f" {line.upper()}\nown {i}") for i in range(6)] + [(9, None), (None, line)]
    out = {r.doc_id: (r.n_lines, r.n_dropped, r.kept) for r in line_dedup.drop_shared_lines(docs(spark, rows), "doc_id", "text").collect()}
    assert out[5] == (2, 0, f" {line.upper()}\nown 5") and out[0] == (2, 1, "own 0")
    assert out[9] == (1, 0, "") and out[None] == (1, 1, "")


def test_shared_lines_with_keys_of_64_bits(spark):
    line = "y" * 40
    rows = [(i, line) for i in (-(2**63), -5, 0, 7, 2**63 - 1)]
    out = {r.doc_id: r.n_dropped for r in line_dedup.drop_shared_lines(docs(spark, rows), "doc_id", "text").collect()}
    assert out == {i: int(i != 2**63 - 1) for i, _ in rows}


def test_source_mix(spark):
    rows = [(i, "w " * (i % 9 + 1), "ab"[i % 2] if i % 5 else None) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = source_mixing.mix_sources(df, "doc_id", "source", source_mixing.word_count(F.col("text")), [1, 2, 3]).collect()
    total = sum(r.size for r in out)
    for place, source in enumerate(("a", "b", None)):
        mine = [r for r in out if r.source == source]
        assert mine[0].target == pytest.approx(total * (place + 1) / 6)
        assert abs(sum(r.taken for r in mine) - mine[0].target) < 10


def test_shards_move_only_into_the_new_one(spark):
    df = spark.range(2000).select("id", sharding.rendezvous_shard(F.col("id"), [1, 1, 2]).alias("old"),
                                  sharding.rendezvous_shard(F.col("id"), [1, 1, 2, 1]).alias("new"))
    out = sharding.number_rows(df, "old", ["id"]).collect()
    assert all(r.new in (r.old, 3) for r in out)
    for shard, share in enumerate((0.25, 0.25, 0.5)):
        slots = sorted(r.slot for r in out if r.old == shard)
        assert slots == list(range(len(slots))) and abs(len(slots) / 2000 - share) < 0.05


def test_vector_links(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(20, 16))
    vectors = [*base.tolist(), *(base + rng.normal(scale=0.1, size=base.shape)).tolist(), base[0].tolist(), None, [0.0] * 16, [float("nan")] * 16, []]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, v array<double>")
    out = vector_links.link_vectors(df, "vec_id", "v").orderBy("vec_id").collect()
    x = np.array(vectors[:41])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    assert [r.n_links for r in out] == [*((x @ x.T >= 0.95).sum(1) - 1), 0, 0, 0, 0]
    assert out[40].component_id == 0 and all(r.kept for r in out[41:])


def test_secret_spans():
    # invented credentials
    text = 'db_pwd = "Zx91kQp0s8Lm"\nK = "aB3dE5gH7jK9"\nclient_secret_key = K\nname: "hello world"\nauthToken: "${TOKEN}"\npassword=abcdef'
    assert secret_scan.secret_spans(text) == [("literal", 10, 22), ("literal", 29, 41), ("assign", len(text) - 15, len(text))]
    assert secret_scan.secret_spans("") == []


@pytest.mark.parametrize("text", [
    # invented credentials; the bar signs enclose what must be found
    'db_password: str = "|Zx91kQp0s8Lm|"', "const dbPwd: string = '|Zx91kQp0s8Lm|'", 'settings: db_pwd = "|Zx91kQp0s8Lm|"',
    'db_pwd: Optional[str] = "|Zx91kQp0s8Lm|"', "const DB_PWD: &'static str = \"|Zx91kQp0s8Lm|\"", 'var dbPwd string = "|Zx91kQp0s8Lm|"',
    'K = "|Zx91kQp0s8Lm|"\ndb_pwd: str = K', 'db_pwd = x = "|Zx91kQp0s8Lm|"', "--set=db_pwd=|Zx91kQp0s8Lm|", "db_pwd=|Pa55=word12x|",
    'passphrase = "|four plain words here|"', 'db_pwd = "|$ecr3tPa55word|"',
    'db_pwd = """|Zx91kQp0s8Lm|"""', "db_pwd=|Zx91.kQp0.s8Lm|", 'auth = request.headers.get("x")', 'db_pwd = os.environ["DB_PWD"]',
    "private_key = load_private_key(path)", "db_pwd = settings.DATABASE_PHRASE", 'K = "Zx91kQp0s8Lm"\nK = read(path)\ndb_pwd = K',
    'db_pwd = "|Zx91" + "kQp0s8Lm|"', 'K = "|Zx91k" +\n  "Qp0" + "s8Lm|"\ndb_pwd = K', 'db_pwd = "Zx91" + word', 'db_pwd = "" + ""',
    "app:\n  db_pwd: >-\n    |Zx91kQp0\n    s8Lm|\n  port: 80", "app:\n  db_pwd: >\n  region: Zx91kQp0s8Lm",
    "<db_pwd>|Zx91kQp0s8Lm|</db_pwd>", '<entry name="db.pwd" final="1"> |Zx91kQp0s8Lm| </entry>', "<region>Zx91kQp0s8Lm</region>", "<db_pwd>Zx91kQp0s8Lm",
    'db_pwd = "$DB_PWD"', 'db_pwd = "${user}:${word}"', 'f(x: str = "Zx91kQp0s8Lm", db_pwd: str)',
])
def test_secrets_in_declarations_and_phrases(text):
    parts = text.split("|")
    want = [("literal", len(parts[0]), len(parts[0] + parts[1]))] if len(parts) > 1 else []
    assert secret_scan.secret_spans("".join(parts)) == want


def test_tree_concatenation_equals_the_library():
    from tokenizers import Tokenizer

    definition = queries.tokenizer_definition("word_bpe_49k.json")
    whole, codec = Tokenizer.from_str(definition), bpe_codec.Codec(definition, True, leaf_chars=64)
    rng = random.Random(4)
    parts = ["the", "re", " ", "'re", "É", "́", "12", "!!", "\n", "<|endoftext|>", "日本", "🙂", "xy"]
    texts = ["", "a" * 3000, *("".join(rng.choices(parts, k=200)) for _ in range(200))]
    ids = codec.encode(texts)
    want = [whole.encode(t, add_special_tokens=False).ids for t in texts]
    assert ids.to_pylist() == want
    assert codec.decode(ids).to_pylist() == [whole.decode(i, skip_special_tokens=False) for i in want]


def test_odd_words_equal_the_library():
    from tokenizers import Tokenizer

    definition = queries.tokenizer_definition("word_bpe_49k.json")
    whole, codec = Tokenizer.from_str(definition), bpe_codec.Codec(definition, space_splits=True)
    rng = random.Random(5)
    parts = [*"aEsSt'.,|<>$ \t7éÀßªşİ\u0301\u0338_-", "<|endoftext|>", "'ll", "|>", "endoftext", "日"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]
    assert codec.encode(texts).to_pylist() == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_rare_words_are_forgotten(monkeypatch):
    monkeypatch.setattr(bpe_codec, "KNOWN_WORDS", 20)
    definition = queries.tokenizer_definition("word_bpe_49k.json")
    codec = bpe_codec.Codec(definition, space_splits=True)
    texts = [prose(i, 60) + " oak elm fir" for i in range(30)]
    assert [codec.encode([t]).to_pylist()[0] for t in texts] == bpe_codec.Codec(definition, space_splits=False).encode(texts).to_pylist()
    assert len(codec.known) <= 20 and {"oak", "elm", "fir"} <= set(codec.known)


def test_packing_is_lossless():
    rng = np.random.default_rng(1)
    made = [(i, rng.integers(0, 99, n).astype(np.uint32)) for i, n in enumerate(rng.integers(1, 300, 200))]
    back, rows = {}, 0
    for ids, keys, starts, ends, positions in token_packing.pack_block(made, 128, 99):
        rows += 1
        ids, positions = np.frombuffer(ids, "<u4"), np.frombuffer(positions, "<u4")
        for key, start, a, b in zip(keys, starts, ends, ends[1:]):
            back.setdefault(key, {})[start] = ids[a:b]
            assert positions[a:b].tolist() == list(range(b - a))
    assert all(np.array_equal(np.concatenate([back[i][s] for s in sorted(back[i])]), t) for i, t in made)
    assert rows < 1.05 * sum(len(t) for _, t in made) / 128 + 1


def test_quality_network_learns_junk():
    texts = [prose(i, 60).encode() for i in range(150)] + [(WORDS[i % 12] + "$$$ ").encode() * 60 for i in range(150)]
    good = np.repeat([1.0, 0.0], 150).astype(np.float32)
    network = quality_model.train([*texts[:100], *texts[150:250]], np.r_[good[:100], good[150:250]])
    held_out = quality_model.score_texts(network, [*texts[100:150], *texts[250:], b""])
    assert ((held_out[:100] >= 0.5) == np.repeat([True, False], 50)).mean() > 0.95 and 0 <= held_out[100] <= 1


def test_stages_tell_repeated_and_null_ids_apart(spark):
    # made up: repeated rows, null ids and one id with two texts
    rows = [(1, "a b"), (1, "a b"), (None, "a b"), (None, "c d"), (None, "c d"), (2, "e f"), (2, "g h"), (None, LONG), (3, LONG), (3, LONG)]
    found = lambda df: Counter((r.doc_id, r.text) for r in df.collect())
    want = Counter([(1, "a b"), (None, "c d"), (2, "e f"), (2, "g h"), (3, LONG)])
    assert found(stages.drop_exact_copies(spark, docs(spark, rows), "")) == want
    assert found(stages.drop_near_copies(spark, docs(spark, rows), "")) == want


def test_mixed_documents_are_those_of_the_mix(spark):
    # made up: ids repeat with texts of different lengths, or are null
    rows = [(i % 20 or None, "w " * (i % 7 + 1), "ab"[i % 2]) for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = source_mixing.mix_sources(df, "doc_id", "source", source_mixing.word_count(F.col("text")), [1, 2, 3]).collect()
    taken = sum((Counter({(r.doc_id, r.source, r.size): r.copies}) for r in mix), Counter())
    out = stages.mix_sources(spark, df, "").collect()
    assert Counter((r.doc_id, r.source, len(r.text.split())) for r in out) == taken


def test_empty_tables(spark):
    none = docs(spark, [])
    assert exact_dedup.mark_duplicates(none, "doc_id", "text").count() == 0
    assert shingle_join.group_similar_texts(none, "doc_id", "text").count() == 0
    assert line_dedup.drop_shared_lines(none, "doc_id", "text").count() == 0
    assert source_mixing.mix_sources(none, "doc_id", "row", F.col("n"), [1]).count() == 0
    assert vector_links.link_vectors(spark.createDataFrame([], "a long, v array<float>"), "a", "v").count() == 0
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        assert token_packing.pack_tokens(none, "doc_id", "text", f.read(), queries.SPLIT_PATTERN).count() == 0
