import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from mentionflow.operators.rules import Rule, java_expression, parse_rule_line, required_literals


def test_split_at_last_comma_and_trim_category(spark):
    rule, reason = parse_rule_line(spark, 3, "\\bpuff \\d{1,3} (times|x)\\b,use_verb \t")
    assert reason is None
    assert rule.pattern == "\\bpuff \\d{1,3} (times|x)\\b"
    assert rule.category == "use_verb"
    assert rule.rule_id == 3


def test_invalid_reasons(spark):
    assert parse_rule_line(spark, 1, "")[1] == "blank"
    assert parse_rule_line(spark, 1, "  \t ")[1] == "blank"
    assert parse_rule_line(spark, 1, None)[1] == "blank"
    assert parse_rule_line(spark, 1, "# comment")[1] == "no_delimiter"
    assert parse_rule_line(spark, 1, ",brand")[1] == "empty_pattern"
    assert parse_rule_line(spark, 1, "(vapor)?,noun")[1] == "matches_empty"
    assert parse_rule_line(spark, 1, "(unclosed,noun")[1] == "bad_pattern"
    # a named group as Perl and Python write it too
    assert parse_rule_line(spark, 1, "(?P<b>juul),brand")[0].expression == "(?<b>juul)"
    assert parse_rule_line(spark, 1, "(?<b>juul),brand")[1] is None


def test_required_literals_examples():
    assert required_literals(r"\bvap(e|es)\b") == ("vap",)
    assert required_literals(r"\b(e|electronic)[ -]?(liquid|juice)s?\b") == ("liquid", "juice")
    assert required_literals(r"ab|cd") is None
    assert required_literals(r"(?i)vape") is None
    assert required_literals(r"(ab|cd)?x") == ("x",)
    assert required_literals(r"x{2,3}yz") == ("yz",)


PIECES = st.sampled_from(["vap", "e", "pen", "(e|es)", "[ -]?", "s?", r"\b", " ", r"\d{1,2}", "(ab|cd)", "x+", "."])


@settings(max_examples=300, deadline=None)
@given(st.lists(PIECES, min_size=1, max_size=6), st.text(alphabet="vapenscdbx -12", max_size=40))
def test_every_match_contains_a_required_literal(parts, text):
    pattern = "".join(parts)
    lits = required_literals(pattern)
    if lits is None:
        return
    for m in regex.finditer(pattern, text):
        if m.group(0):
            assert any(x in m.group(0) for x in lits), (pattern, text, m.group(0), lits)


CLASSES = st.sampled_from([
    "[[:alpha:]]", "[a-z&&[^s]]", "[[ab]c]", "[ [-]]", "[^[:digit:]]", "[]x]", r"\[[:alpha:]]", "([[:space:]]|x)", "vap", "e", "(pen|s)", " "])


@settings(max_examples=60, deadline=None)
@given(st.lists(CLASSES, min_size=1, max_size=4), st.lists(st.text(alphabet="vapensx[]: -1", max_size=25), min_size=20, max_size=20))
def test_rules_with_nested_and_named_classes_lose_no_match(spark, parts, texts):
    """The plain substring tested first changes nothing."""
    rule = Rule(1, "".join(parts), "c")
    compiled = spark._jvm.java.util.regex.Pattern.compile(rule.expression)
    for text in texts:
        if compiled.matcher(text).find():
            assert rule.literals is None or any(x in text for x in rule.literals), (rule.pattern, text)


def test_named_classes_and_groups():
    assert java_expression("[[:alpha:]_]x[^[:^digit:]]") == r"[\p{Alpha}_]x[^\P{Digit}]"
    assert java_expression(r"\[[:foo:] (?P<a>b) \(?P<a>") == r"\[[:foo:] (?<a>b) \(?P<a>"


def test_load_rules_reports_lines_set_aside(spark, caplog):
    import logging

    from mentionflow.operators.rules import load_rules

    lines = spark.createDataFrame([(1, r"\bvape\b,noun"), (2, "# comment"), (3, "(x)?,noun")], "line_no int, line string")
    with caplog.at_level(logging.WARNING, logger="mentionflow.operators.rules"):
        got = [tuple(r) for r in load_rules(lines).collect()]
    assert got == [(1, r"\bvape\b", "noun")]
    assert "no_delimiter" in caplog.text and "matches_empty" in caplog.text
