"""The whole screening funnel as one plan: key terms, rules, instances and (optionally) scores.

The cheap substring test runs first, then the regular-expression rules, both where
the notes are read and partitioned on ``doc_id``; only notes passing both are split
into sentences.  Run ``python -m mentionflow.plans.funnel --notes ... --key-terms ...
--rules ... --output ...`` to write the instance table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.operators.instances import extract_instances
from mentionflow.operators.keywords import any_term, key_term_list
from mentionflow.operators.matching import any_rule_matches, may_match_in_sentences
from mentionflow.operators.notes import screened_current_notes
from mentionflow.operators.rules import parse_rules, read_rule_file
from mentionflow.sources.tables import SCHEMAS


def funnel_instances(notes: DataFrame, key_terms: DataFrame, rule_lines: DataFrame,
                     carry: list[str] | None = None) -> DataFrame:
    """Instances of current notes that pass the key-term filter and then the rule filter."""
    terms = key_term_list(key_terms)
    rules, _ = parse_rules(rule_lines)
    # only texts with a key term and a possible rule match travel to the extraction
    cur = screened_current_notes(
        notes, lambda t: any_term(t, terms) & may_match_in_sentences(t, rules), columns=carry)
    kept = cur.where(any_term(F.col("text"), terms)).where(any_rule_matches(F.col("text"), rules))
    return extract_instances(kept, rules, carry=carry)


def end_to_end_predictions(notes: DataFrame, key_terms: DataFrame, rule_lines: DataFrame, score) -> DataFrame:
    """Instances of the funnel scored by ``score`` (which adds prediction and class probabilities)."""
    return score(funnel_instances(notes, key_terms, rule_lines))


def write_funnel_instances(spark: SparkSession, notes_path: str, key_terms_path: str, rules_path: str,
                           output_path: str) -> DataFrame:
    """Run the funnel from table locations and write the instance table; return it as written."""
    notes = spark.read.schema(SCHEMAS["notes"]).parquet(notes_path)
    key_terms = spark.read.schema(SCHEMAS["key_terms"]).parquet(key_terms_path)
    if rules_path.endswith(".parquet"):
        rule_lines = spark.read.schema(SCHEMAS["rule_lines"]).parquet(rules_path)
    else:
        rule_lines = read_rule_file(spark, rules_path)
    funnel_instances(notes, key_terms, rule_lines).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def main(argv: list[str] | None = None) -> None:
    from mentionflow.session import local_session

    p = argparse.ArgumentParser(description="Write the instance table of the screening funnel.")
    p.add_argument("--notes", required=True)
    p.add_argument("--key-terms", required=True)
    p.add_argument("--rules", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--master", default=None, help="run locally with this many cores")
    a = p.parse_args(argv)
    spark = local_session(cores=a.master) if a.master else SparkSession.builder.getOrCreate()
    out = write_funnel_instances(spark, a.notes, a.key_terms, a.rules, a.output)
    print(f"instances written: {out.count()}")


if __name__ == "__main__":
    main()
