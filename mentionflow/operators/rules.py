"""Rule packs: parse ``pattern,category`` lines into validated regular-expression rules.

A rule pack is configuration, a few dozen lines, so it is read to the driver (with
its comments) and each pattern becomes a *literal* in the query plan.  Literal
patterns are compiled once per task by the JVM instead of once per row.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import regex
from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

RULE_SCHEMA = "rule_id int, pattern string, category string"
INVALID_SCHEMA = "line_no int, line string, reason string"


@dataclass(frozen=True)
class Rule:
    rule_id: int
    pattern: str
    category: str

    @property
    def expression(self) -> str:
        """The pattern as Spark's regular expressions write it."""
        return java_expression(self.pattern)

    @property
    def literals(self) -> tuple[str, ...] | None:
        """Plain substrings one of which every match contains, if they can be read off the pattern."""
        return required_literals(self.pattern)


# character classes of the form [:alpha:], which stand inside brackets, and their names in Java
_NAMED_CLASSES = {
    "alpha": "Alpha", "digit": "Digit", "alnum": "Alnum", "upper": "Upper", "lower": "Lower", "punct": "Punct", "space": "Space",
    "blank": "Blank", "cntrl": "Cntrl", "graph": "Graph", "print": "Print", "xdigit": "XDigit",
}
_PERL_ONLY = regex.compile(r"(?P<escaped>\\.)|\(\?P<(?P<group>\w+>)|(?<=\[(?:[^\]\\]|\\.|\[:\^?\w+:\])*)\[:(?P<no>\^?)(?P<name>\w+):\]", regex.S)


def java_expression(pattern: str) -> str:
    """Write named groups ``(?P<x>`` and classes like ``[[:alpha:]]`` as Java does; all else stays."""

    def rewrite(m: regex.Match) -> str:
        if m["group"]:
            return f"(?<{m['group']}"
        if m["name"] in _NAMED_CLASSES:
            return rf"\{'P' if m['no'] else 'p'}{{{_NAMED_CLASSES[m['name']]}}}"
        return m[0]

    return _PERL_ONLY.sub(rewrite, pattern)


# a class that holds another one or an intersection
_NESTED_CLASS = regex.compile(r"\[\^?\]?[^\]]*(?:\[|&&)")

_QUANTIFIERS = "?*+{"
_ZERO_WIDTH_OR_CLASS = set("bBAzZGdDwWsSpPhHvVRXNkQE0123456789")


_PLAIN = regex.compile(r"[^\\.^$|?*+()\[\]{}]+")

# letters that are a whole escape on their own
_LONE_ESCAPES = set("dDwWsSbBAzZGhHvVRtnrfae")


def required_literals(pattern: str) -> tuple[str, ...] | None:
    """Plain substrings of which every match of ``pattern`` must contain at least one.

    Candidates are top-level runs of plain characters (one required string) and
    top-level, non-optional groups whose alternatives are all plain (any one of
    them).  Groups, classes, escapes such as ``\\d``, zero-width assertions and
    quantified characters end a run.  The candidate with the longest shortest
    string wins.  Returns None for a top-level alternation, inline flags, nested classes, or when
    nothing is found.  Used as a cheap ``contains`` test before the expression runs.
    """
    if _NESTED_CLASS.search(regex.sub(r"(?s)\\.", "x", pattern)):
        return None
    runs: list[tuple[str, ...]] = []
    run = ""
    i, n = 0, len(pattern)

    def close():
        nonlocal run
        if run:
            runs.append((run,))
        run = ""

    while i < n:
        c = pattern[i]
        if c == "\\" and i + 1 < n:
            nxt = pattern[i + 1]
            i += 2
            if nxt.isalnum() and nxt not in _LONE_ESCAPES:
                return None  # more characters belong to this escape, such as \x76, \k<name> or \pL
            if nxt.isalnum() or nxt in _ZERO_WIDTH_OR_CLASS:
                close()
                continue
            atom = nxt
        elif c == "(":
            if pattern.startswith("(?", i) and i + 2 < n and pattern[i + 2] not in ":=!<>":
                return None  # inline flags may change how text is compared
            depth, j, in_class = 0, i, False
            while j < n:
                ch = pattern[j]
                if ch == "\\":
                    j += 2
                    continue
                if in_class:
                    in_class = ch != "]"
                elif ch == "[":
                    in_class = True
                elif ch == "(":
                    depth += 1
                elif ch == ")":
                    depth -= 1
                    if depth == 0:
                        break
                j += 1
            body = pattern[i + 1:j]
            body = body[2:] if body.startswith("?:") else body
            i = j + 1
            close()
            optional = i < n and (pattern[i] in "?*" or pattern.startswith("{0", i))
            alts = body.split("|")
            if not optional and j < n and all(a and _PLAIN.fullmatch(a) for a in alts):
                runs.append(tuple(alts))
            continue
        elif c == "[":
            j = i + 1
            if j < n and pattern[j] == "^":
                j += 1
            if j < n and pattern[j] == "]":
                j += 1
            while j < n and pattern[j] != "]":
                j += 2 if pattern[j] == "\\" else 1
            i = j + 1
            close()
            continue
        elif c == "|":
            return None
        elif c in ".^$":
            i += 1
            close()
            continue
        elif c in _QUANTIFIERS:
            # a quantifier makes the previous atom optional or repeated: drop it from the run
            run = run[:-1]
            close()
            if c == "{":
                j = pattern.find("}", i)
                i = n if j < 0 else j + 1
            else:
                i += 1
            while i < n and pattern[i] in "?+":
                i += 1
            continue
        else:
            atom = c
            i += 1
        run += atom
    close()
    if not runs:
        return None
    return max(runs, key=lambda alts: min(len(a) for a in alts))


def matches_empty(spark: SparkSession, pattern: str) -> bool | None:
    """Whether the pattern matches the empty string; None if Spark's regular expressions do not accept it."""
    try:
        return spark._jvm.java.util.regex.Pattern.compile(pattern).matcher("").find()
    except IllegalArgumentException:
        return None


def parse_rule_line(spark: SparkSession, line_no: int, line: str | None) -> tuple[Rule | None, str | None]:
    """Parse one raw line; return (rule, None) or (None, reason).

    The line is split at its *last* comma, because patterns may contain commas
    (``\\d{1,3}``).  The category is trimmed of spaces and tabs; the pattern is kept
    unchanged.
    """
    if line is None or line.strip() == "":
        return None, "blank"
    cut = line.rfind(",")
    if cut < 0:
        return None, "no_delimiter"
    pattern, category = line[:cut], line[cut + 1:].strip(" \t")
    if pattern == "":
        return None, "empty_pattern"
    empty = matches_empty(spark, java_expression(pattern))
    if empty is None:
        return None, "bad_pattern"
    if empty:
        return None, "matches_empty"
    return Rule(int(line_no), pattern, category), None


def _collect_lines(rule_lines: DataFrame) -> list[tuple[int, str | None]]:
    rows = rule_lines.select("line_no", "line").collect()
    return sorted((int(r.line_no), r.line) for r in rows)


def parse_rules(rule_lines: DataFrame) -> tuple[list[Rule], list[tuple[int, str | None, str]]]:
    """All valid rules and all set-aside lines (line_no, line, reason) of a rule file."""
    rules, invalid = [], []
    for line_no, line in _collect_lines(rule_lines):
        rule, reason = parse_rule_line(rule_lines.sparkSession, line_no, line)
        if rule is not None:
            rules.append(rule)
        else:
            invalid.append((line_no, line, reason))
    return rules, invalid


def rules_frame(spark: SparkSession, rules: list[Rule]) -> DataFrame:
    return spark.createDataFrame([(r.rule_id, r.pattern, r.category) for r in rules], RULE_SCHEMA)


def load_rules(rule_lines: DataFrame) -> DataFrame:
    """Valid rules of a rule file: (rule_id, pattern, category), rule_id = line number.

    Lines set aside are reported as warnings (``invalid_rule_lines`` returns them as a table).
    """
    rules, invalid = parse_rules(rule_lines)
    for line_no, line, reason in invalid:
        log.warning("rule line %s set aside (%s): %r", line_no, reason, line)
    return rules_frame(rule_lines.sparkSession, rules)


def invalid_rule_lines(rule_lines: DataFrame) -> DataFrame:
    """Lines that give no usable rule, with the first reason that applies.

    Reasons, in order: blank, no_delimiter, empty_pattern, matches_empty (the pattern
    matches the empty string) and bad_pattern (the pattern does not compile; such a
    pattern cannot be tested for the empty match, so it is reported as bad).
    """
    _, invalid = parse_rules(rule_lines)
    return rule_lines.sparkSession.createDataFrame(invalid, INVALID_SCHEMA)


def read_rule_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain-text rule file, one ``pattern,category`` per line, as rule lines.

    Line numbers come from the line's position in the file; a file is read whole by
    one task, which is fine for configuration of this size.
    """
    text = spark.read.text(path, wholetext=True)
    return text.select(F.posexplode(F.split("value", "\r?\n", -1)).alias("pos", "line")).select(
        (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )
