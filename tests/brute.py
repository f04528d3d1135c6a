"""Plain-Python versions of the core steps, used as the expected results in tests.

They loop over rows on the test process and are only suitable for small inputs.
"""

from __future__ import annotations

import regex

SENTENCE_PIECE_PY = r"(?s).+?(?:[.!?]+[ \t\r\n]+|\n[ \t\r\n]*|\Z)"
WS = " \t\r\n"


def current_rows(rows: list[dict]) -> dict[int, dict]:
    """doc_id -> current row (latest entry_ts, null oldest; then greatest text; then other columns)."""
    def key(r):
        def k(v):
            return (v is not None, v if v is not None else 0)
        return (k(r["entry_ts"]), k(r["text"]), k(r["patient_id"]), k(r["template_id"]), k(r["station"]),
                k(r["reference_ts"]))
    best: dict[int, dict] = {}
    for r in rows:
        d = r["doc_id"]
        if d not in best or key(r) > key(best[d]):
            best[d] = r
    return best


def sentences(text: str | None) -> list[tuple[int, int, int, str]]:
    """(sent_idx, begin, end, sentence) of a lower-cased text."""
    out = []
    if not text:
        return out
    for m in regex.finditer(SENTENCE_PIECE_PY, text):
        piece = m.group(0)
        s = piece.strip(WS)
        if not s:
            continue
        lead = len(piece) - len(piece.lstrip(WS))
        b = m.start() + lead
        out.append((len(out), b, b + len(s) - 1, s))
    return out


def matches(text: str | None, rules: list[tuple[int, str, str]]) -> list[tuple[int, str, int, int, str]]:
    """(rule_id, category, begin, end, matched) of every rule match in ``text``."""
    out = []
    if not text:
        return out
    for rid, pat, cat in rules:
        for m in regex.finditer(pat, text):
            out.append((rid, cat, m.start(), m.end() - 1, m.group(0)))
    return out


def instances(doc_id: int, text: str | None, rules, before: int = 1, after: int = 1) -> list[dict]:
    sents = sentences(text)
    out = []
    for idx, b, e, s in sents:
        ms = matches(s, rules)
        if not ms:
            continue
        first = min((b + mb, rid, b + me) for rid, _, mb, me, _ in ms)
        terms = sorted({mt.strip(" ") for *_, mt in ms})
        ctx = [x[3].replace("\r", "") for x in sents if idx - before <= x[0] <= idx + after]
        out.append({
            "instance_id": f"{doc_id}_{idx}", "doc_id": doc_id, "sent_idx": idx,
            "span_start": first[0], "span_end": first[2], "term": " ".join(terms), "terms": terms,
            "context": " ".join(ctx),
        })
    return out
