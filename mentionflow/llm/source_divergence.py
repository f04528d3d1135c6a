"""How far the sources of one language differ in their words, and which words set a source apart.

Term counts of a group (language and source) give smoothed probabilities, and two groups differ by the sum of
(p - q)^2 / (p + q) over all terms.  Most groups lack most terms, so the sum is built as a sparse matrix product is, row by
row: each group scatters its terms through an index from terms to groups into one accumulator with a place for each
peer.  Pairs of groups that share a term are added where they are found and never become rows.  A term that a
group lacks still has a small probability; the accumulators start from those.

Terms are dealt to blocks, so a task holds a part of the index and one accumulator at a time.  All numbers are integers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionflow.llm.storage import Workspace

LEAST_DOCUMENTS = 10
SHOWN_TERMS = 10
SCALE = 1_000_000_000
# entries of the index that one task holds
BLOCK_ENTRIES = 1_000_000
# distinct terms that a task counts before it passes them on
HELD_TERMS = 300_000
SLAB_BYTES = 1 << 20
# terms are runs of ASCII letters and of all characters beyond ASCII; A-Z become a-z, all else a blank
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """Terms of a text in lists of bounded size."""
    plain = text.translate(TERM_BYTES)
    at = 0
    while at < len(plain):
        end = plain.find(b" ", at + SLAB_BYTES)
        end = len(plain) if end < 0 else end
        yield plain[at:end].split()
        at = end


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, text) -> lang, source, term, n (occurrences) and docs (documents that hold it), in parts still to be summed."""

    def counted(counts: dict, docs: dict) -> pa.RecordBatch:
        rows = [(lang, source, term, n, docs[lang, source][term]) for (lang, source), c in counts.items() for term, n in c.items()]
        columns = list(zip(*rows)) or [()] * 5
        types = (pa.binary(), pa.binary(), pa.binary(), pa.int64(), pa.int64())
        arrays = [pa.array(c, t) for c, t in zip(columns, types)]
        return pa.RecordBatch.from_arrays([a.view(pa.string()) for a in arrays[:3]] + arrays[3:], ["lang", "source", "term", "n", "docs"])

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, docs = defaultdict(Counter), defaultdict(Counter)
        for part in parts:
            for lang, source, text in zip(*(part.column(c).cast(pa.binary()).to_pylist() for c in ("lang", "source", "text"))):
                seen = set()
                for terms in _terms(text):
                    counts[lang, source].update(terms)
                    seen.update(terms)
                docs[lang, source].update(seen)
            if sum(map(len, counts.values())) > HELD_TERMS:
                yield counted(counts, docs)
                counts, docs = defaultdict(Counter), defaultdict(Counter)
        yield counted(counts, docs)

    return docs.mapInArrow(run, "lang string, source string, term string, n long, docs long")


def _difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def peer_differences(table: pa.Table) -> pa.Table:
    """Differences of all groups of one language over one block of terms.

    ``table``: place (number of the group, from 0), term and p; the row without a term holds the p of terms that the group
    lacks.  Gives per place the arrays ``there``, to add to (place, peer), and ``back``, to add to (peer, place).
    """
    place, p = (table.column(c).to_numpy() for c in ("place", "p"))
    has_term = table.column("term").is_valid().to_numpy()
    absent = np.empty(int(place.max()) + 1, np.int64)
    absent[place[~has_term]] = p[~has_term]
    term = table.column("term").filter(pa.array(has_term)).combine_chunks().dictionary_encode().indices.to_numpy()
    place, p = place[has_term], p[has_term]
    # the index: groups and probabilities by term
    by_term = np.argsort(term, kind="stable")
    peers, theirs = place[by_term], p[by_term]
    length = np.bincount(term)
    start = np.cumsum(length) - length
    by_place = np.argsort(place, kind="stable")
    rows = np.searchsorted(place[by_place], np.arange(len(absent) + 1))
    there, back = [], []
    for i, own_absent in enumerate(absent):
        mine = by_place[rows[i]:rows[i + 1]]
        both_absent = _difference(own_absent, absent)
        # own terms, as if every peer lacked them
        own = np.zeros(len(absent), np.int64)
        for value, times in zip(*np.unique(p[mine], return_counts=True)):
            own += times * (_difference(value, absent) - both_absent)
        # peers that do have them
        n = length[term[mine]]
        entries = np.repeat(start[term[mine]] - np.cumsum(n) + n, n) + np.arange(n.sum())
        peer, q, value = peers[entries], theirs[entries], np.repeat(p[mine], n)
        row = len(length) * both_absent + own
        np.add.at(row, peer, _difference(value, q) - _difference(value, absent[peer]) - _difference(own_absent, q) + both_absent[peer])
        there.append(row)
        back.append(own)
    lists = pa.list_(pa.int64())
    return pa.table({"place": pa.array(range(len(absent)), pa.int32()), "there": pa.array(there, lists), "back": pa.array(back, lists)})


def compare_sources(docs: DataFrame, lang: str, source: str, text: str, least_documents: int = LEAST_DOCUMENTS,
                    shown_terms: int = SHOWN_TERMS) -> DataFrame:
    """Rows of (lang, source, part, item, value, rank): part ``pair`` ranks the other sources of the language by their difference,
    part ``term`` the words that the source uses more than its language does.

    Terms of fewer than ``least_documents`` documents of a language don't count.  Nulls are empty strings.  A language without
    terms has differences of 0, a source without peers no pairs, an empty table no rows.  A source takes memory for one number per peer.
    """
    work = Workspace(docs.sparkSession, "source-divergence")
    texts = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))])
    counts = work.save(count_terms(texts).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("total")).where(F.col("docs") >= least_documents)
    kept = work.save(counts.drop("docs").join(kept.drop("docs"), ["lang", "term"]), "kept")
    work.drop("counts")

    in_lang = Window.partitionBy("lang")
    vocabulary = kept.groupBy("lang").agg(F.count_distinct("term").alias("terms"))
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("size"), F.count("*").alias("entries"))
    groups = work.save(
        texts.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(vocabulary, "lang", "left")
        .fillna(0, ["size", "entries", "terms"])
        .withColumn("place", F.row_number().over(in_lang.orderBy("source")) - 1)
        .withColumn("lang_size", F.sum("size").over(in_lang))
        .withColumn("blocks", F.greatest(F.ceil(F.sum("entries").over(in_lang) / BLOCK_ENTRIES), F.lit(1)).cast("int")), "groups")
    # without terms there is nothing to divide by
    probability = lambda n, size: F.expr(f"1 + cast({SCALE} as decimal(38,0)) * ({n} + 2) div greatest({size} + 2 * terms, 1)")
    entries = kept.join(groups, ["lang", "source"]).withColumn("p", probability("n", "size"))

    block = F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int")
    absent = groups.select(
        "lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "place",
        F.lit(None).cast("string").alias("term"), probability("0", "size").alias("p"))
    rows = entries.select("lang", block.alias("block"), "place", "term", "p").unionByName(absent)

    def run(key: tuple, table: pa.Table) -> pa.Table:
        out = peer_differences(table)
        return out.add_column(0, "lang", pa.array([key[0].as_py()] * len(out), pa.string()))

    parts = rows.groupBy("lang", "block").applyInArrow(run, "lang string, place int, there array<long>, back array<long>")
    added = parts.select("lang", "place", F.posexplode(F.arrays_zip("there", "back")).alias("peer", "v")).select(
        "lang", F.inline(F.array(F.struct("place", "peer", F.col("v.there").alias("value")),
                                 F.struct(F.col("peer").alias("place"), F.col("place").alias("peer"), F.col("v.back").alias("value")))))
    names = groups.select("lang", "place", "source")
    pairs = (
        added.where("place != peer").groupBy("lang", "place", "peer").agg(F.sum("value").alias("value"))
        .join(names, ["lang", "place"]).join(names.select("lang", F.col("place").alias("peer"), F.col("source").alias("item")), ["lang", "peer"])
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    )
    terms = (
        entries.withColumn("q", probability("total", "lang_size")).where("n > 0 and p > q")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return work.finish(
        pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= shown_terms)))
