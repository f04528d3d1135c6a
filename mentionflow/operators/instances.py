"""Instances: sentences that mention a rule term, with span, terms and surrounding context.

An *instance* is one sentence holding at least one mention; three terms in one
sentence give one instance.  Its context is the window of sentences around it,
taken over *all* sentences of the note (not only the matching ones), so the
window runs before the matching sentences are kept.

The whole extraction is one plan on current notes partitioned by ``doc_id``: the
sentence offsets, the context window, the match offsets and the per-instance
aggregation all reuse that partitioning, with no join and no further exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionflow.functions.text import instance_id, strip_cr
from mentionflow.operators.matching import any_rule_matches, find_matches, may_match_in_sentences
from mentionflow.operators.rules import Rule
from mentionflow.operators.sentences import SENTENCE_PIECE, split_sentences

INSTANCE_COLUMNS = ["instance_id", "doc_id", "sent_idx", "span_start", "span_end", "term", "terms", "context"]


def candidate_sentences(current: DataFrame, rules: list[Rule], piece_pattern: str = SENTENCE_PIECE,
                        carry: list[str] | None = None) -> DataFrame:
    """Sentences of the notes that can hold a mention (cheap note-level test first)."""
    notes = current.where(may_match_in_sentences(F.col("text"), rules))
    return split_sentences(notes, piece_pattern, carry=carry, keep_pos=True)


def _window(before: int, after: int):
    # piece position orders sentences like sent_idx and is what the splitter sorted by
    return Window.partitionBy("doc_id").orderBy("pos").rowsBetween(-before, after)


def sentence_mentions(sentences: DataFrame, rules: list[Rule], carry: list[str] | None = None) -> DataFrame:
    """Rule matches inside the sentences that hold one, with note offsets and the trimmed term."""
    carry = carry or []
    holding = sentences.where(any_rule_matches(F.col("sentence"), rules)).select(
        "doc_id", "sent_idx", F.col("begin").alias("s_begin"), "sentence", *carry
    )
    m = find_matches(holding, "sentence", rules, ["doc_id", "sent_idx"], carry=["s_begin", *carry])
    return m.select(
        "doc_id", "sent_idx", *carry, "rule_id", "category",
        (F.col("s_begin") + F.col("begin")).cast("int").alias("begin"),
        (F.col("s_begin") + F.col("end")).cast("int").alias("end"),
        "matched",
        F.trim(F.col("matched")).alias("term"),
    )


def with_context(sentences: DataFrame, before: int = 1, after: int = 1) -> DataFrame:
    """Add ``context``: sentences i-before .. i+after that exist, CRs removed, joined by spaces."""
    ctx = F.collect_list(strip_cr(F.col("sentence"))).over(_window(before, after))
    return sentences.withColumn("context", F.array_join(ctx, " ")).withColumn(
        "n_sentences", F.size(ctx).cast("int")
    )


def summarize_mentions(mentions: DataFrame, carry: list[str] | None = None, terms: str = "all") -> DataFrame:
    """One row per (doc_id, sent_idx): earliest mention span, rule, mention count and terms.

    The chosen mention has the smallest begin, then rule_id, then end; its raw span is
    kept even when the match starts with a separator.  ``terms="all"`` lists every
    distinct term in code-point order; ``terms="first"`` only the chosen mention's.
    """
    carry = carry or []
    first = F.min(F.struct("begin", "rule_id", "end", "term")).alias("_first")
    aggs = [first, F.count(F.lit(1)).cast("int").alias("n_mentions"),
            F.array_sort(F.collect_set("term")).alias("_terms")]
    aggs += [F.first(c).alias(c) for c in carry]
    g = mentions.groupBy("doc_id", "sent_idx").agg(*aggs)
    term_list = F.col("_terms") if terms == "all" else F.array(F.col("_first.term"))
    if terms not in ("all", "first"):
        raise ValueError("terms must be 'all' or 'first'")
    return g.select(
        instance_id(F.col("doc_id"), F.col("sent_idx")).alias("instance_id"),
        "doc_id", "sent_idx",
        F.col("_first.begin").alias("span_start"),
        F.col("_first.end").alias("span_end"),
        F.col("_first.rule_id").alias("rule_id"),
        "n_mentions",
        F.array_join(term_list, " ").alias("term"),
        term_list.alias("terms"),
        *carry,
    )


def extract_instances(current: DataFrame, rules: list[Rule], before: int = 1, after: int = 1,
                      terms: str = "all", piece_pattern: str = SENTENCE_PIECE,
                      carry: list[str] | None = None) -> DataFrame:
    """Instances of current, lower-cased notes (doc_id, text, optional ``carry`` columns).

    Columns: instance_id, doc_id, sent_idx, span_start, span_end, term, terms, context
    (plus ``carry``).  Null or blank text gives nothing.
    """
    carry = carry or []
    sents = with_context(candidate_sentences(current, rules, piece_pattern, carry=carry), before, after)
    mentions = sentence_mentions(sents, rules, carry=["context", *carry])
    inst = summarize_mentions(mentions, carry=["context", *carry], terms=terms)
    return inst.select(*INSTANCE_COLUMNS, *carry)


def context_rows(current: DataFrame, rules: list[Rule], before: int = 1, after: int = 1) -> DataFrame:
    """One row per (matching sentence i, existing sentence j within the window): the band join.

    Columns: instance_id, doc_id, sent_idx (= i), nb_idx (= j), sentence (j's text, CRs removed).
    """
    sents = candidate_sentences(current, rules)
    nb = F.collect_list(F.struct(F.col("sent_idx").alias("nb_idx"), strip_cr(F.col("sentence")).alias("s")))
    banded = sents.withColumn("_nb", nb.over(_window(before, after)))
    holding = banded.where(any_rule_matches(F.col("sentence"), rules))
    return holding.select(
        instance_id(F.col("doc_id"), F.col("sent_idx")).alias("instance_id"),
        "doc_id", "sent_idx", F.inline("_nb"),
    ).select("instance_id", "doc_id", "sent_idx", F.col("nb_idx").cast("int"), F.col("s").alias("sentence"))


def instance_context(current: DataFrame, rules: list[Rule], before: int = 2, after: int = 2) -> DataFrame:
    """Classifier input text per instance for a window of ``before``/``after`` sentences."""
    if before < 0 or after < 0:
        raise ValueError("window widths must not be negative")
    sents = with_context(candidate_sentences(current, rules), before, after)
    holding = sents.where(any_rule_matches(F.col("sentence"), rules))
    return holding.select(
        instance_id(F.col("doc_id"), F.col("sent_idx")).alias("instance_id"), "context", "n_sentences"
    )


def instance_spans(current: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per instance: span of its earliest mention, that mention's rule and the number of mentions."""
    inst = summarize_mentions(sentence_mentions(candidate_sentences(current, rules), rules))
    return inst.select("instance_id", "doc_id", "sent_idx", "span_start", "span_end", "rule_id", "n_mentions")


def instance_terms(current: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per instance: distinct trimmed terms (sorted array), their space-joined string and count."""
    inst = summarize_mentions(sentence_mentions(candidate_sentences(current, rules), rules))
    return inst.select("instance_id", "terms", "term", F.size("terms").cast("int").alias("n_terms"))
