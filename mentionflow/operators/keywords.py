"""The cheap first filter: broad key terms found as plain substrings.

Key terms stand in for a full-text index search: any note containing one of them
is a candidate for the (more expensive) regular-expression rules.  The term list is
configuration; it is cleaned and read to the driver.  Each term of a short list is a literal
``contains`` test evaluated where the notes are read; the terms of a long one are found together, in one
pass over each text, by an Aho-Corasick automaton in Arrow batches.  Both find the same terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionflow.functions.text import lower_text, trim_ws
from mentionflow.operators.matching import any_rule_matches, matched_rule_ids
from mentionflow.operators.rules import Rule

# Up to this many terms are literal tests in the plan.
LITERAL_TERMS = 200
# Characters of all terms together: an automaton takes some 50 bytes for each in every Python worker.
MAX_TERM_CHARS = 20_000_000


def clean_key_terms(key_terms: DataFrame) -> DataFrame:
    """One row per distinct cleaned term: trimmed of space/tab/CR/LF, lower-cased, blanks dropped."""
    cleaned = lower_text(trim_ws(F.col("term")))
    return key_terms.select(cleaned.alias("term")).where(F.length("term") > 0).distinct()


def key_term_list(key_terms: DataFrame) -> list[str]:
    """The cleaned terms, sorted, as a driver-side list for literal expressions."""
    cleaned = clean_key_terms(key_terms)
    size = cleaned.agg(F.sum(F.length("term"))).first()[0] or 0
    if size > MAX_TERM_CHARS:
        raise ValueError(f"key terms of {size} characters do not fit in a worker's memory")
    return sorted(r.term for r in cleaned.collect())


def _search_together(text: Column, terms: list[str]) -> Column:
    """``found_terms`` for long lists."""

    @F.arrow_udf("array<string>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for i, term in enumerate(terms):
            automaton.add_word(term, i)
        automaton.make_automaton()
        for texts in batches:
            hits = (sorted({i for _, i in automaton.iter(t)}) if t else [] for t in texts.to_pylist())
            yield pa.array([[terms[i] for i in found] for found in hits], pa.list_(pa.string()))

    return search(text)


def found_terms(text: Column, terms: list[str]) -> Column:
    """Array of the terms that occur in ``text`` as substrings, in the order of ``terms``."""
    if not terms:
        return F.array().cast("array<string>")
    if len(terms) > LITERAL_TERMS:
        return _search_together(text, terms)
    hits = F.array(*[F.when(text.contains(t), F.lit(t)) for t in terms])
    return F.filter(hits, lambda x: x.isNotNull())


def any_term(text: Column, terms: list[str]) -> Column:
    """True when some term occurs in ``text``; false for null text."""
    if not terms:
        return F.lit(False)
    if len(terms) > LITERAL_TERMS:
        return F.size(_search_together(text, terms)) > 0
    hit = F.lit(False)
    for t in terms:
        hit = hit | text.contains(t)
    return F.coalesce(hit, F.lit(False))


def found_words(text: Column, terms: list[str]) -> Column:
    """Array of the terms that occur in ``text`` as whole words (runs of letters and digits)."""
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    # a word of the text is a substring of it, so only terms found as substrings can be words
    return F.array_intersect(found_terms(text, terms), words)


def keyword_prefilter(notes: DataFrame, terms: list[str], mode: str = "substring") -> DataFrame:
    """(doc_id, terms): notes with a version containing a key term, and the distinct terms found.

    ``mode="substring"`` finds terms anywhere ('cig' inside 'cigar'); ``mode="word"``
    only as whole words.  Every version is judged where it is read; only
    (doc_id, term) pairs are shuffled.
    """
    if mode not in ("substring", "word"):
        raise ValueError("mode must be 'substring' or 'word'")
    lowered = notes.select("doc_id", lower_text(F.col("text")).alias("text"))
    finder = found_terms if mode == "substring" else found_words
    found = lowered.select("doc_id", F.explode(finder(F.col("text"), terms)).alias("term"))
    return found.groupBy("doc_id").agg(F.array_sort(F.collect_set("term")).alias("terms"))


def keyword_hit_counts(current: DataFrame, terms: list[str], rules: list[Rule]) -> DataFrame:
    """Per cleaned term: current notes and patients containing it, and those notes that also match a rule.

    ``current`` holds current notes with lower-cased text and patient_id.  Terms
    with no hits appear with zeros.
    """
    spark = current.sparkSession
    # screened current notes carry the per-version results as ``found`` and ``rule_hit``
    found = F.col("found") if "found" in current.columns else found_terms(F.col("text"), terms)
    rule_hit = F.col("rule_hit") if "rule_hit" in current.columns else any_rule_matches(F.col("text"), rules)
    hits = current.select("doc_id", "patient_id", rule_hit.alias("rule_hit"), F.explode(found).alias("term"))
    counts = hits.groupBy("term").agg(
        F.count(F.lit(1)).alias("n_notes"),
        F.count_distinct("patient_id").alias("n_patients"),
        F.count_if("rule_hit").alias("n_rule_notes"),
    )
    all_terms = spark.createDataFrame([(t,) for t in terms], "term string")
    out = all_terms.join(counts, "term", "left")
    return out.select(
        "term",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_notes", "n_patients", "n_rule_notes")],
    )


def keyword_misses(current: DataFrame, terms: list[str], rules: list[Rule]) -> DataFrame:
    """(doc_id, rule_id) where a rule matches a current note that holds no key term.

    Such notes would be dropped by the key-term filter although a rule finds them.
    """
    if "missed_rules" in current.columns:
        return current.select("doc_id", F.explode("missed_rules").alias("rule_id"))
    missed = current.where(~any_term(F.col("text"), terms))
    return missed.select("doc_id", F.explode(matched_rule_ids(F.col("text"), rules)).alias("rule_id"))


def missed_rules(text: Column, terms: list[str], rules: list[Rule]) -> Column:
    """Ids of the rules matching ``text`` when it holds no key term (empty otherwise)."""
    return F.when(~any_term(text, terms), matched_rule_ids(text, rules)).otherwise(F.array().cast("array<int>"))
