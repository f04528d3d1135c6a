"""Misspelled terms: words of the notes one typing error away from a known term word that no rule catches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionflow.operators.matching import any_rule_matches
from mentionflow.operators.rules import Rule
from mentionflow.operators.word_index import words

MIN_LENGTH = 5


def deletion_keys(word: Column) -> Column:
    """The word and every word left when one character is deleted.

    Two words at edit distance 1 share a key: a replaced character is deleted from both, an inserted one from the longer word.
    """
    shorter = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(
        F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))
    return F.array_distinct(F.concat(F.array(word), shorter))


def spelling_candidates(index: DataFrame, patients: DataFrame, terms: DataFrame, rules: list[Rule],
                        min_length: int = MIN_LENGTH) -> DataFrame:
    """Per candidate: word, similar_to (known words at distance 1), n_notes and n_patients.

    ``index``: word, doc_id.  ``patients``: doc_id, patient_id.  ``terms``: term; the words of all terms are known.
    """
    known = terms.select(F.explode(words(F.col("term"))).alias("known")).distinct()
    longest = known.agg(F.max(F.length("known"))).first()[0] or 0
    unknown = (
        index.select("word").where(F.length("word").between(min_length, longest + 1)).distinct()
        .join(known, F.col("word") == F.col("known"), "left_anti").where(~any_rule_matches(F.col("word"), rules))
    )
    keyed = known.where(F.length("known") >= min_length).select("known", F.explode(deletion_keys(F.col("known"))).alias("key"))
    similar = (
        unknown.select("word", F.explode(deletion_keys(F.col("word"))).alias("key")).join(keyed, "key")
        .where(F.levenshtein("word", "known") == 1)
        .groupBy("word").agg(F.sort_array(F.collect_set("known")).alias("similar_to"))
    )
    return (
        index.select("word", "doc_id").join(similar, "word").join(patients, "doc_id")
        .groupBy("word", "similar_to").agg(F.count_distinct("doc_id").alias("n_notes"), F.count_distinct("patient_id").alias("n_patients"))
    )
