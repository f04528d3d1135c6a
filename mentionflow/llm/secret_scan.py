"""Secrets in texts: well-known shapes, and literals assigned to names that sound secret.

The second part lexes assignments as source code and configuration files write them
(``name = "literal"``, ``name: type = "literal"``, ``"name": "literal"``, ``name: literal``, ``name = "lit" + "eral"``, ``name = OTHER``,
indented blocks after ``name: |`` and ``<name>literal</name>``) into names and value.  A value that
is a name stands for the literal assigned to that name earlier in the text.  A literal counts
as a secret when the name's words and the literal's look score high enough together.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "literal")
SPAN = "array<struct<kind:string,start:int,end:int>>"

# shapes and the least length of each match (for assign: of its value)
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
LEAST_VALUE, LEAST_ACCESS = 6, 20

# a name and the sign after it; ``var name type =`` has the name before the type
TARGET = re.compile(
    r"""(?:\b(?i:var|const|declare)\x20+@?(?P<declared>\w{1,80})\x20+)?(?P<q>["']?)(?P<name>[A-Za-z_][\w.\-]{0,80})(?P=q)"""
    r"""(?:\[\w*\]|\(\d+\))?\x20*(?P<sign>:=|=>|[:=])(?!=)\x20*""")
# a type, or another name of the same value, and the sign after it
_TYPE = r"""(?:[\w.&*?!\]>]+|::|'\w+\x20|[\[<][^\]>=\n]{0,80}){1,12}"""
MORE = re.compile(rf"""(?=(?P<more>{_TYPE}(?:\x20*\|\x20*{_TYPE}){{0,12}}))(?P=more)(?:\x20+:?=(?![=>])\x20*|:?=(?=["']))""")
QUOTED = re.compile(r"""\"{3}((?s:.*?))\"{3}|'{3}((?s:.*?))'{3}|"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'""")
# the sign between parts of one literal
PLUS = re.compile(r"\s*[+.]\s*")
# an indented block of lines: its indentation and text
BLOCK = re.compile(r"[|>][+\-\d]{0,2}\x20*\n(\x20+)(\S[^\n]*(?:\n\1[^\n]*)*)")
# an element: its tag, its name if an attribute gives one, and its text
ELEMENT = re.compile(
    r"""<([A-Za-z_][\w.:\-]{0,80})(?:\s[^<>]{0,200}?\b(?:name|key)=["']([^"'<>]{1,80})["'])?[^<>]{0,200}>([^<>]*)</\1>""")
BARE = re.compile(r"""[^\s,;(){}\[\]"'<>]+""")
NAME = re.compile(r"[A-Za-z_][\w.]*")
# a call, an element or an attribute: code that yields the value elsewhere
CODE = re.compile(r"[A-Za-z_][\w.]*[(\[]|[A-Za-z_]+(?:\.[A-Za-z_]+)+(?![^\s,;)}\]])")
WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
PLACEHOLDER = re.compile(r"(?i)(.)\1*$|%\(|change.?me|example|placeholder|your.|dummy|redacted|null$|none$|true$|false$|https?://")
# nothing but variables to fill in: $NAME, ${name}, $(command)
REFERENCES = re.compile(r"(?:\$(?:\{[^}]*\}|\([^)]*\)|(?:[A-Z_][A-Z0-9_]*|[A-Za-z_]+[0-9]*)(?!\w))[^\w$]*)+")

# how strongly a word of a name suggests a secret; pairs such as "private key" count as one word
NAME_SCORES = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "pass": 0.7, "secret": 1.0, "token": 0.9,
    "apikey": 1.0, "credential": 0.9, "credentials": 0.9, "auth": 0.6, "signature": 0.5,
    "api key": 1.0, "access key": 1.0, "private key": 1.0, "signing key": 1.0, "encryption key": 1.0, "client key": 0.8,
}
LEAST_SCORE = 1.2


def name_score(name: str) -> float:
    words = [w.lower() for w in WORDS.findall(name)]
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
    return max((NAME_SCORES.get(w, 0.0) for w in words + pairs), default=0.0)


def literal_score(value: str, quoted: bool = True) -> float:
    """0 for placeholders, variables and short values, up to 1 for long mixed ones.  Without quotes, ``$`` starts an expression."""
    if len(value) < 8 or PLACEHOLDER.match(value) or (REFERENCES.fullmatch(value) if quoted else value[0] == "$"):
        return 0.0
    kinds = sum(bool(re.search(p, value)) for p in ("[a-z]", "[A-Z]", "[0-9]", r"[^\w\s]"))
    return min(1.0, 0.2 * (kinds - 1) + len(set(value)) / 24 + len(value) / 80)


def assigned_literals(text: str) -> list[tuple[int, int]]:
    """Spans of secret literals by the names they are assigned to, directly or through a constant.

    In ``a: b = "literal"`` b can be a type or a name, so both count.  Of nested spans the outermost is given.
    """
    # span, value and whether it is quoted; between the parts of a joined literal the text has signs that its value lacks
    constants: dict[str, tuple[tuple[int, int], str, bool]] = {}
    types = set()
    found = set()
    at = bare_end = 0
    last = (0, 0)
    while m := TARGET.search(text, at):
        names, sign, at = [m["name"]], m["sign"], m.end()
        if m["declared"]:
            names.insert(0, m["declared"])
        while more := MORE.match(text, at):
            names.append(more["more"])
            if sign == ":":
                types.add(more["more"])
            sign, at = "=", more.end()
        if value := QUOTED.match(text, at):
            span, literal, quoted = value.span(value.lastindex), value[value.lastindex], True
            at = value.end()
            while (plus := PLUS.match(text, at)) and (value := QUOTED.match(text, plus.end())):
                span, literal = (span[0], value.end(value.lastindex)), literal + value[value.lastindex]
                at = value.end()
        elif sign == ":" and (block := BLOCK.match(text, at)) and len(block[1]) > m.start() - text.rfind("\n", 0, m.start()) - 1:
            span, literal, quoted = block.span(2), block[2], True
            at = block.end()
        else:
            # the search goes on at the start of a bare value, which can hold assignments too
            if at >= bare_end:
                bare = BARE.match(text, at)
                if not bare:
                    continue
                bare_end = bare.end()
                if CODE.match(text, at):
                    for name in names:
                        constants.pop(name, None)
                    continue
            span, literal, quoted = (at, bare_end), text[at:bare_end], False
            if NAME.fullmatch(text, *span) and literal in constants and not (sign == ":" and literal in types):
                span, literal, quoted = constants[literal]
        constants.update(dict.fromkeys(names, (span, literal, quoted)))
        score = max(map(name_score, names))
        if last[0] <= span[0] and span[1] <= last[1]:
            continue
        if score and (value := literal_score(literal, quoted)) and score + value >= LEAST_SCORE:
            found.add(span)
            last = span
    for m in ELEMENT.finditer(text) if "</" in text else ():
        literal = m[3].strip()
        score = max(map(name_score, filter(None, m.groups()[:2])))
        if score and (value := literal_score(literal)) and score + value >= LEAST_SCORE:
            start = text.index(literal, m.start(3))
            found.add((start, start + len(literal)))
    outer, end = [], 0
    for span in sorted(found, key=lambda s: (s[0], -s[1])):
        if span[1] > end:
            outer.append(span)
            end = span[1]
    return outer


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start and kind.

    ``literal`` spans are those that lie in no other span.
    """
    spans = [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= LEAST_ACCESS]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    if "=" in text or ":" in text or "</" in text:
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= LEAST_VALUE]
        spans += [("literal", a, b) for a, b in assigned_literals(text) if not any(s <= a and b <= e for _, s, e in spans)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(text: Column) -> Column:
    """Spans of all secrets in a text: an array of (kind, start, end), empty for null or clean texts."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf(SPAN)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t.as_py() or "")] for t in texts], kind)

    return scan(text)


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
