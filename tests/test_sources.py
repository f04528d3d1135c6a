"""Sources and stages: rule files, JDBC range reads and appends on embedded Derby, ML pipeline stages.

The notes, rules and work-list rows here are made up for the tests.
"""

import os
import tempfile
import uuid

from pyspark.ml import Pipeline

from mentionflow.operators.instances import extract_instances
from mentionflow.operators.keywords import keyword_prefilter
from mentionflow.operators.notes import current_lower_notes
from mentionflow.operators.rules import load_rules, parse_rules, read_rule_file
from mentionflow.operators.stages import CurrentLowerNotes, InstanceExtractor, RuleFilter
from mentionflow.sources.jdbc import jdbc_append, jdbc_range_scan
from tests.conftest import notes_frame


def test_read_rule_file(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="mentionflow-rules-"), "rules.txt")
    with open(path, "w") as f:
        f.write("\\bvape\\b,noun\n# comment\n\n\\bpuff \\d{1,3} times\\b,verb\t\n(x)?,bad")
    lines = read_rule_file(spark, path)
    got = [tuple(r) for r in load_rules(lines).orderBy("rule_id").collect()]
    assert got == [(1, r"\bvape\b", "noun"), (4, r"\bpuff \d{1,3} times\b", "verb")]


def test_jdbc_round_trip_on_embedded_derby(spark):
    url = f"jdbc:derby:memory:mf{uuid.uuid4().hex[:8]};create=true"
    # upper-case names: Derby folds unquoted identifiers to upper case
    rows = spark.createDataFrame([(i, i * 3, f"Note {i}") for i in range(1, 101)], "ROW_ID bigint, DOC_ID bigint, TEXT string")
    jdbc_append(rows, url, "WORKLIST", column_types="TEXT VARCHAR(200)")
    got = jdbc_range_scan(spark, url, "SELECT ROW_ID, DOC_ID, LOWER(TEXT) AS TEXT FROM WORKLIST", "ROW_ID", 11, 41, 4)
    assert got.rdd.getNumPartitions() == 4
    rows = got.collect()
    assert sorted(r.ROW_ID for r in rows) == list(range(11, 41))
    assert all(r.TEXT == f"note {r.ROW_ID}" for r in rows)


def test_pipeline_stages_equal_functions(spark):
    notes = notes_frame(spark, [(1, "Seen. Patient vapes daily. Bye."), (2, "Nothing here."), (2, "Now uses a vape.")])
    rules, _ = parse_rules(spark.createDataFrame([(1, r"\bvap(e|es)\b,noun")], "line_no int, line string"))
    model = Pipeline(stages=[CurrentLowerNotes(), RuleFilter(rules), InstanceExtractor(rules)]).fit(notes)
    got = sorted(tuple(r) for r in model.transform(notes).collect())
    exp = sorted(tuple(r) for r in extract_instances(current_lower_notes(notes), rules).collect())
    assert got == exp and len(got) == 2


def test_keyword_word_mode(spark):
    notes = notes_frame(spark, [(1, "Smokes a cigar."), (2, "E-cig use, CIG daily.")])
    sub = {r.doc_id: r.terms for r in keyword_prefilter(notes, ["cig"]).collect()}
    word = {r.doc_id: r.terms for r in keyword_prefilter(notes, ["cig"], mode="word").collect()}
    assert sub == {1: ["cig"], 2: ["cig"]} and word == {2: ["cig"]}
