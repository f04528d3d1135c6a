"""Regular-expression rule matching over note text, with code-point offsets.

Every rule is a literal Java regular expression (Perl-style), matched left to right
with non-overlapping matches, as ``java.util.regex.Matcher.find`` does.  Spark gives
the matched texts (``regexp_extract_all``) and the text between them (``split``) in
one pass each; the offset of the k-th match is the running total of the lengths
before it, computed by a window that reuses the ``doc_id`` partitioning.  Offsets are
0-based, end-inclusive code points of the text that was matched.
"""

from __future__ import annotations

from functools import reduce

import regex

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mentionflow.functions.text import lower_text, normalize_term
from mentionflow.operators.rules import Rule

MATCH_STRUCT = "struct<rule_id:int,category:string,hits:array<string>,gaps:array<int>>"


# Tokens whose meaning depends on what lies outside a sentence: anchors and look-around.
_EDGE_SENSITIVE = regex.compile(r"(?<!\\)(?:\\\\)*(?:\^|\$|\\[AZzG]|\(\?<?[=!])")

# an escaped character, or a character class, in which ^ and $ are no anchors
_ESCAPE_OR_CLASS = regex.compile(r"\\.|\[\^?\]?(?:\\.|[^\]\\])*\]")


def edge_sensitive(pattern: str) -> bool:
    """True when a pattern may match inside a sentence but not inside the whole note.

    Word boundaries behave alike, because sentences are cut at white space; anchors
    and look-around do not.
    """
    outside = _ESCAPE_OR_CLASS.sub(lambda m: m[0] if m[0][0] == "\\" else "x", pattern)
    return _EDGE_SENSITIVE.search(outside) is not None


def may_match_in_sentences(text: Column, rules: list[Rule]) -> Column:
    """A note-level test implied by any sentence-level match, used to skip notes early."""
    sensitive = [r for r in rules if edge_sensitive(r.pattern)]
    found = any_rule_matches(text, [r for r in rules if r not in sensitive])
    for r in sensitive:
        # an anchor can match in more places of a sentence, but the plain text that the rule needs stays the same
        found = found | (F.lit(True) if r.literals is None else F.coalesce(_any_literal(text, r), F.lit(False)))
    return found


def rule_occurs(text: Column, rule: Rule) -> Column:
    """True when the rule's pattern occurs in ``text``.

    A plain ``contains`` test of a substring every match needs runs first; the
    regular expression runs only on texts that pass it.
    """
    found = text.rlike(rule.expression)
    return found if rule.literals is None else _any_literal(text, rule) & found


def _any_literal(text: Column, rule: Rule) -> Column:
    """True when the text holds a substring that every match of the rule needs."""
    return reduce(lambda a, b: a | b, [text.contains(x) for x in rule.literals])


def any_rule_matches(text: Column, rules: list[Rule]) -> Column:
    """True when some rule's pattern occurs in ``text``; false for null text or no rules.

    ``rlike`` stops at the first hit, and the OR stops at the first matching rule.
    """
    if not rules:
        return F.lit(False)
    hit = reduce(lambda a, b: a | b, [rule_occurs(text, r) for r in rules])
    return F.coalesce(hit, F.lit(False))


def matched_rule_ids(text: Column, rules: list[Rule]) -> Column:
    """Array of the ids of the rules whose pattern occurs in ``text`` (empty for null text)."""
    if not rules:
        return F.array().cast("array<int>")
    ids = F.array(*[F.when(rule_occurs(text, r), F.lit(r.rule_id)) for r in rules])
    return F.filter(ids, lambda x: x.isNotNull())


def rule_hits(text: Column, rules: list[Rule]) -> Column:
    """Per matching rule: its id, category, matched texts and the lengths of the gaps between.

    For a text cut as gap0 hit0 gap1 hit1 ... gapN, ``hits`` has N entries and
    ``gaps`` N + 1.  Rules that do not occur are skipped after one ``rlike`` pass.
    """
    if not rules:
        return F.array().cast(f"array<{MATCH_STRUCT}>")
    items = []
    for r in rules:
        found = F.struct(
            F.lit(r.rule_id).cast("int").alias("rule_id"),
            F.lit(r.category).alias("category"),
            F.regexp_extract_all(text, F.lit(r.expression), F.lit(0)).alias("hits"),
            F.transform(F.split(text, r.expression, -1), lambda g: F.length(g)).alias("gaps"),
        )
        items.append(F.when(rule_occurs(text, r), found))
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def find_matches(df: DataFrame, text_col: str, rules: list[Rule], keys: list[str],
                 carry: list[str] | None = None) -> DataFrame:
    """One row per rule match in ``df[text_col]``: keys, carry, rule_id, category, begin, end, matched.

    ``keys`` must identify the text (for example doc_id, or doc_id and sent_idx);
    ``begin``/``end`` are offsets within that text.  The running-sum window is
    partitioned by the keys and the rule, so an input already partitioned on the
    first key needs no exchange.
    """
    carry = carry or []
    per_rule = df.select(*keys, *carry, F.inline(rule_hits(F.col(text_col), rules)))
    pieces = per_rule.select(
        *keys, *carry, "rule_id", "category",
        F.posexplode(F.arrays_zip(F.col("hits").alias("hit"), F.col("gaps").alias("gap"))).alias("k", "z"),
    ).where(F.col("z.hit").isNotNull())
    w = Window.partitionBy(*keys, "rule_id").orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hit_len = F.length("z.hit")
    end_excl = F.sum(F.col("z.gap") + hit_len).over(w)
    return pieces.select(
        *keys, *carry, "rule_id", "category",
        (end_excl - hit_len).cast("int").alias("begin"),
        (end_excl - 1).cast("int").alias("end"),
        F.col("z.hit").alias("matched"),
    )


def match_documents(current: DataFrame, rules: list[Rule]) -> DataFrame:
    """Every match of every rule in each (lower-cased) note: doc_id, rule_id, category, begin, end, matched."""
    candidates = current.where(any_rule_matches(F.col("text"), rules))
    return find_matches(candidates, "text", rules, ["doc_id"])


def match_sentences(sentences: DataFrame, rules: list[Rule]) -> DataFrame:
    """Every rule match inside each sentence on its own, with note-level offsets and the term.

    Input: split sentences (doc_id, sent_idx, begin, sentence).  A match that would
    need characters of two sentences is not found.  ``term`` is the match with
    leading and trailing spaces removed.
    """
    candidates = sentences.where(any_rule_matches(F.col("sentence"), rules)).select(
        "doc_id", "sent_idx", F.col("begin").alias("s_begin"), "sentence"
    )
    m = find_matches(candidates, "sentence", rules, ["doc_id", "sent_idx"], carry=["s_begin"])
    return m.select(
        "doc_id", "sent_idx", "rule_id", "category",
        (F.col("s_begin") + F.col("begin")).cast("int").alias("begin"),
        (F.col("s_begin") + F.col("end")).cast("int").alias("end"),
        "matched",
        normalize_term(F.col("matched")).alias("term"),
    )


def regex_doc_filter(notes: DataFrame, rules: list[Rule]) -> DataFrame:
    """Note ids with a version whose lower-cased text matches a rule, and how many rules hit.

    Each version is tested where it is read; only (doc_id, rule_id) pairs are shuffled.
    The text is lower-cased once, in its own projection, before the rule tests.
    """
    lowered = notes.select("doc_id", lower_text(F.col("text")).alias("text"))
    ids = lowered.select("doc_id", F.explode(matched_rule_ids(F.col("text"), rules)).alias("rule_id"))
    return ids.groupBy("doc_id").agg(F.size(F.collect_set("rule_id")).cast("int").alias("n_rules"))
