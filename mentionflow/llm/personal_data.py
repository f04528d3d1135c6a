"""Personal data in texts: patterns propose spans, checksums confirm them, words nearby raise their score.

Each kind has a pattern and a first score.  A checksum (Luhn for cards, mod 97 for bank accounts) or another test
of the match rejects what only looks alike.  Words such as "call" or "ssn" shortly before a match add to its score,
and spans that reach LEAST_SCORE are reported: a number like 123-45-6789 counts only next to such a word.

Everything is a column expression: texts are read once and nothing is shuffled.  The patterns start a match only where one can
begin and never step back into a run, so their time grows with the length of a text, whatever it holds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,end:int,score:double>"
LEAST_SCORE = 0.5
CONTEXT_SCORE = 0.3
# characters before a match in which context words count
CONTEXT_CHARS = 60
# matches whose places are added up in one go
CHUNK = 128


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _ip_parts(match: Column) -> Column:
    # leading zeros don't count, so that long parts need no large integers
    return F.forall(F.split(match, r"\."), lambda p: F.regexp_like(p, F.lit("^0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")))


def _card(match: Column) -> Column:
    return F.length(digits(match)).between(13, 19) & F.call_function("luhn_check", digits(match))


def _account(match: Column) -> Column:
    """The mod-97 test of international account numbers: letters count from 10, the first four characters come last."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")
    step = lambda rest, c: F.when(c >= "A", rest * 100 + F.ascii(c) - 55).otherwise(rest * 10 + F.ascii(c) - 48) % 97
    return F.aggregate(moved, F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``holds`` is a character that every match holds; texts without it are skipped.
    """

    name: str
    pattern: str
    score: float
    valid: Callable[[Column], Column] = lambda match: F.lit(True)
    context: str | None = None
    holds: str = ""


KINDS = (
    # a run of address characters is tried from its start, or from where the last match ended
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9, holds="@"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", 0.6, _ip_parts, "address|server|host|login", "."),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", 0.8, _card, "card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.7, lambda m: F.length(digits(m)).between(9, 15), "call|phone|tel|fax|mobile", "+"),
    Kind("account", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[0-9]{1,3})?)(?![A-Za-z0-9])",
         0.7, _account, "iban|account|konto|bank"),
    Kind("local_phone", r"(?<![0-9(.+-])(?<![0-9][\x20.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9]|[\x20.-][0-9])",
         0.3, context="call|phone|tel|fax|mobile"),
    Kind("social_security", r"(?<![0-9.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9]|[.-][0-9])", 0.3, context="ssn|social security", holds="-"),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _placed(pieces: Column) -> Column:
    """Places of matches: array of (gap, match) in order -> array of (start, end, match, near).

    ``gap`` is the text between a match and the one before it, ``near`` the text shortly before a match, other matches left out.  Lengths
    are added up within chunks, then over chunks, so that a text with very many matches does not take their number squared.
    """
    found = "array<struct<start:int,end:int,match:string,near:string>>"

    def step(at: Column, p: Column) -> Column:
        start = at["end"] + F.length(p["gap"])
        near = F.right(F.concat(at["near"], F.right(p["gap"], F.lit(CONTEXT_CHARS))), F.lit(CONTEXT_CHARS))
        return _once(F.struct(start.alias("start"), (start + F.length(p["match"])).alias("end"), p["match"].alias("match"), near.alias("near")),
                     lambda m: F.struct(m["end"].alias("end"), m["near"].alias("near"), F.concat(at["found"], F.array(m)).alias("found")))

    def moved(chunk: Column, by: Column) -> Column:
        return F.transform(chunk["found"], lambda m: F.struct(
            (m["start"] + by).alias("start"), (m["end"] + by).alias("end"), m["match"].alias("match"), m["near"].alias("near")))

    first = F.struct(F.lit(0).alias("end"), F.lit("").alias("near"), F.array().cast(found).alias("found"))
    chunks = F.transform(F.sequence(F.lit(1), F.size(pieces), F.lit(CHUNK)),
                         lambda i: F.aggregate(F.slice(pieces, i, F.lit(CHUNK)), first, step))
    return _once(chunks, lambda cs: F.flatten(F.zip_with(cs, _starts(F.transform(cs, lambda c: c["end"])), moved)))


def _starts(lengths: Column) -> Column:
    """Where each of several parts starts that follow one another."""
    ends = F.aggregate(lengths, F.array(F.lit(0)).cast("array<int>"), lambda e, n: F.concat(e, F.array(F.element_at(e, -1) + n)))
    return F.slice(ends, F.lit(1), F.size(lengths))


def _spans(text: Column, kind: Kind) -> Column:
    """Reported spans of one kind."""

    def scored(m: Column) -> Column:
        nearby = F.lit(0.0) if kind.context is None else F.when(
            F.lower(m["near"]).rlike(rf"\b(?:{kind.context})"), CONTEXT_SCORE).otherwise(0.0)
        score = F.least(F.when(kind.valid(m["match"]), F.lit(kind.score) + nearby).otherwise(0.0), F.lit(1.0))
        return F.struct(F.lit(kind.name).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), score.alias("score"))

    def spans(matches: Column) -> Column:
        pieces = F.slice(F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), matches.alias("match")), 1, F.size(matches))
        return F.filter(F.transform(_once(pieces, _placed), scored), lambda s: s["score"] >= LEAST_SCORE)

    found = _once(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), lambda m: F.when(F.size(m) > 0, spans(m)))
    return F.coalesce(F.when(text.contains(kind.holds), found) if kind.holds else found, F.array().cast(f"array<{SPAN}>"))


def find_personal_data(text: Column, kinds: Sequence[Kind] = KINDS) -> Column:
    """Array of spans (kind, start, end, score) in code points, ``end`` exclusive, in the order of ``kinds`` and then by start.

    Within a kind matches are leftmost and don't overlap; a match that fails its test is dropped and not tried again in parts.
    Spans of different kinds may overlap.  Null and empty texts have none.
    """
    return F.concat(*[_spans(text, k) for k in kinds])
