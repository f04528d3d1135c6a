"""The extraction steps as ``pyspark.ml`` transformers, for use in an ML ``Pipeline``.

Each stage wraps one operator and holds its configuration (rule lines, window
widths); ``Pipeline(stages=[...]).fit(df)`` needs no data because nothing is learned.
"""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionflow.functions.text import lower_text
from mentionflow.operators.instances import extract_instances
from mentionflow.operators.matching import any_rule_matches
from mentionflow.operators.notes import current_notes
from mentionflow.operators.rules import Rule


class CurrentLowerNotes(Transformer):
    """Notes rows -> one current row per doc_id with lower-cased text."""

    def _transform(self, df: DataFrame) -> DataFrame:
        cur = current_notes(df)
        return cur.select(*[c for c in cur.columns if c != "text"], lower_text(F.col("text")).alias("text"))


class RuleFilter(Transformer):
    """Keep rows whose ``text`` matches any rule."""

    def __init__(self, rules: list[Rule]):
        super().__init__()
        self.rules = list(rules)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.where(any_rule_matches(F.col("text"), self.rules))


class InstanceExtractor(Transformer):
    """Current, lower-cased notes -> instances with span, terms and context."""

    def __init__(self, rules: list[Rule], before: int = 1, after: int = 1, terms: str = "all"):
        super().__init__()
        self.rules, self.before, self.after, self.terms = list(rules), before, after, terms

    def _transform(self, df: DataFrame) -> DataFrame:
        return extract_instances(df.select("doc_id", "text"), self.rules, self.before, self.after, self.terms)
