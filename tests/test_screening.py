"""Screened current notes equal plain current-version resolution, ties included.

The notes rows here are made up for the test.
"""

import datetime as dt

from pyspark.sql import functions as F

from mentionflow.functions.text import lower_text
from mentionflow.operators.matching import any_rule_matches
from mentionflow.operators.notes import current_notes, screened_current_notes
from mentionflow.operators.rules import Rule
from mentionflow.sources.tables import SCHEMAS

RULES = [Rule(1, r"\bvape\b", "noun")]
T1, T2 = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)


def test_ties_nulls_and_copies(spark):
    rows = [
        # same latest entry time, two texts: the greater text ("zz ...") wins and does not match
        (1, 10, 1, "a", T1, T2, "Uses a vape."), (1, 10, 1, "a", T1, T2, "zz no mention"),
        # same latest entry time, the greater text matches
        (2, 10, 1, "a", T1, T2, "Nothing."), (2, 10, 1, "a", T1, T2, "Vape daily."),
        # null entry times count as oldest
        (3, 11, 2, None, T1, None, "Vape."), (3, 11, 2, None, T1, T1, "Quit."),
        (4, 11, 2, None, T1, None, "Vape."), (4, 12, 2, None, T1, None, "Vape."),
        # exact copies and a null text
        (5, 13, None, "b", T2, T1, "A vape pen."), (5, 13, None, "b", T2, T1, "A vape pen."),
        (6, 14, 3, "c", T2, T2, None), (6, 14, 3, "c", T2, T1, "vape"),
    ]
    notes = spark.createDataFrame(rows, SCHEMAS["notes"])
    got = screened_current_notes(notes, lambda t: any_rule_matches(t, RULES), {"n": F.length},
                                 ["patient_id", "station"])
    cur = current_notes(notes)
    exp = cur.select("doc_id", "patient_id", "station", F.length(lower_text(F.col("text"))).alias("n"),
                     F.when(any_rule_matches(lower_text(F.col("text")), RULES), lower_text(F.col("text"))).alias("text"))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in exp.collect())
    by_doc = {r.doc_id: r for r in got.collect()}
    assert by_doc[1].text is None and by_doc[2].text == "vape daily."
    assert by_doc[3].text is None and by_doc[4].patient_id == 12 and by_doc[6].text is None
