"""Golden cases of sentence splitting, matching and instance extraction on small built rows.

All note texts here are made up for the tests.
"""

import pytest

from mentionflow.operators.instances import context_rows, extract_instances, instance_context
from mentionflow.operators.matching import match_documents
from mentionflow.operators.notes import current_lower_notes
from mentionflow.operators.rules import Rule
from mentionflow.operators.sentences import split_sentences
from tests.conftest import notes_frame

RULES = [
    Rule(1, r"\bvap(e|es|ed|ing)\b", "noun"),
    Rule(2, r"\bjuul\b", "brand"),
    Rule(3, r"\bvape pens?\b", "noun"),
    Rule(4, r"\bvaporized tobacco\b", "noun"),
    Rule(5, r"\bvaporized (tobacco|nicotine)\b", "noun"),
    Rule(6, r"[ -]vaping\b", "noun"),
]


def instances_of(spark, text, rules=RULES, **kw):
    cur = current_lower_notes(notes_frame(spark, [(7, text)]))
    return {r.instance_id: r.asDict() for r in extract_instances(cur, rules, **kw).collect()}


def test_middle_sentence(spark):
    got = instances_of(spark, "Seen today. Patient vapes daily. Denies alcohol. Follow up soon.")
    assert list(got) == ["7_1"]
    row = got["7_1"]
    assert (row["span_start"], row["span_end"], row["term"]) == (20, 24, "vapes")
    assert row["context"] == "seen today. patient vapes daily. denies alcohol."


def test_only_sentence(spark):
    got = instances_of(spark, "JUUL")
    assert got["7_0"]["span_start"] == 0 and got["7_0"]["span_end"] == 3 and got["7_0"]["context"] == "juul"


def test_several_terms_one_instance(spark):
    got = instances_of(spark, "Uses a JUUL and a vape pen every evening.")
    assert list(got) == ["7_0"]
    row = got["7_0"]
    assert row["terms"] == ["juul", "vape", "vape pen"]
    assert row["term"] == "juul vape vape pen"
    assert (row["span_start"], row["span_end"]) == (7, 10)
    first = instances_of(spark, "Uses a JUUL and a vape pen every evening.", terms="first")["7_0"]
    assert first["term"] == "juul"


def test_same_span_two_rules_one_instance(spark):
    got = instances_of(spark, "Asked about vaporized tobacco today.")
    assert list(got) == ["7_0"] and got["7_0"]["terms"] == ["vaporized tobacco"]
    cur = current_lower_notes(notes_frame(spark, [(7, "Asked about vaporized tobacco today.")]))
    assert match_documents(cur, RULES).count() == 2


def test_adjacent_matching_sentences(spark):
    got = instances_of(spark, "Has a juul. Quit vaping.")
    assert set(got) == {"7_0", "7_1"}
    assert got["7_0"]["context"] == got["7_1"]["context"] == "has a juul. quit vaping."


def test_numeric_sentence_order(spark):
    text = " ".join(f"Line {i}." for i in range(12)).replace("Line 10.", "Uses juul.")
    row = instances_of(spark, text)["7_10"]
    assert row["context"] == "line 9. uses juul. line 11."


def test_separator_kept_in_span_trimmed_in_term(spark):
    row = instances_of(spark, "non-vaping")["7_0"]
    assert row["terms"] == ["-vaping", "vaping"] and (row["span_start"], row["span_end"]) == (3, 9)
    row = instances_of(spark, "patient quit vaping")["7_0"]
    assert row["terms"] == ["vaping"] and row["span_start"] == 12


def test_carriage_return(spark):
    row = instances_of(spark, "Seen.\r\nJUUL")["7_1"]
    assert (row["span_start"], row["span_end"]) == (7, 10)
    assert "\r" not in row["context"] and row["context"] == "seen. juul"


def test_boundary_cut_gives_no_instance(spark):
    rules = [Rule(1, r"hot\. tea", "x")]
    cur = current_lower_notes(notes_frame(spark, [(7, "Hot. Tea.")]))
    assert match_documents(cur, rules).count() == 1
    assert extract_instances(cur, rules).count() == 0


@pytest.mark.parametrize("text", ["evaporate", "enjoy", "vaporizers", "inhaled nicotine"])
def test_near_misses(spark, text):
    assert instances_of(spark, text) == {}


@pytest.mark.parametrize("text", [None, "", "   \n\t "])
def test_no_text_gives_no_rows(spark, text):
    assert instances_of(spark, text) == {}
    cur = current_lower_notes(notes_frame(spark, [(7, text)]))
    assert split_sentences(cur).count() == 0


def test_unicode_offsets_are_code_points(spark):
    # İ lower-cases to two code points; the emoji is one code point above U+FFFF
    text = "İ 😀 vape."
    row = instances_of(spark, text)["7_0"]
    lowered = text.lower()
    assert lowered[row["span_start"]:row["span_end"] + 1] == "vape"


def test_context_rows_and_wider_windows(spark):
    cur = current_lower_notes(notes_frame(spark, [(7, "A. B. Uses juul. C. D. E.")]))
    rows = sorted((r.sent_idx, r.nb_idx, r.sentence) for r in context_rows(cur, RULES).collect())
    assert rows == [(2, 1, "b."), (2, 2, "uses juul."), (2, 3, "c.")]
    ctx = instance_context(cur, RULES, before=2, after=5).collect()
    assert [(r.context, r.n_sentences) for r in ctx] == [("a. b. uses juul. c. d. e.", 6)]


def test_sentences_tile_and_slice_back(spark):
    text = "First line\nSecond one!  Third?\r\n\r\nlast. "
    cur = current_lower_notes(notes_frame(spark, [(1, text)]))
    rows = split_sentences(cur).orderBy("sent_idx").collect()
    low = text.lower()
    assert [r.sentence for r in rows] == ["first line", "second one!", "third?", "last."]
    for r in rows:
        assert low[r.begin:r.end + 1] == r.sentence
