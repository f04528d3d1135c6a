"""Sentence splitting with offsets that slice back into the note.

A note is cut into the successive matches of ``SENTENCE_PIECE``: the shortest run of
characters that ends with sentence punctuation followed by white space, with a line
break, or at the end of the text.  The pieces tile the note.  Each piece is trimmed of
space, tab, CR and LF, empty pieces are dropped, and the rest are numbered from 0.
The splitter is a parameter, so a caller can pass another piece pattern.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionflow.functions.text import ltrim_ws, trim_ws

# Successive matches of this pattern tile a text into sentence pieces.
SENTENCE_PIECE = r"(?s).+?(?:[.!?]+[ \t\r\n]+|\n[ \t\r\n]*|\z)"


def split_sentences(notes: DataFrame, piece_pattern: str = SENTENCE_PIECE,
                    carry: list[str] | None = None, keep_pos: bool = False) -> DataFrame:
    """(doc_id, sent_idx, begin, end, sentence) for each non-blank sentence of each note.

    ``begin``/``end`` are 0-based, end-inclusive code-point offsets into ``text``;
    the sentence keeps inner CRs.  Null, empty or blank text gives no rows.  The
    offset running sum is a window on ``doc_id`` and needs no exchange when the input
    is already partitioned on ``doc_id`` (as current notes are).  ``keep_pos`` keeps the
    piece position ``pos``, whose order equals sentence order: later windows ordered by
    it reuse this sort.
    """
    carry = carry or []
    pieces = notes.select(
        "doc_id", *carry,
        F.posexplode(F.regexp_extract_all(F.col("text"), F.lit(piece_pattern), F.lit(0))).alias("pos", "piece"),
    )
    w = Window.partitionBy("doc_id").orderBy("pos")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    plen = F.length("piece")
    sentence = trim_ws(F.col("piece"))
    begin = F.sum(plen).over(running) - plen + (plen - F.length(ltrim_ws(F.col("piece"))))
    kept = pieces.select(
        "doc_id", *carry, "pos", begin.cast("int").alias("begin"), sentence.alias("sentence")
    ).where(F.length("sentence") > 0)
    return kept.select(
        "doc_id", *carry,
        (F.row_number().over(w) - 1).cast("int").alias("sent_idx"),
        "begin",
        (F.col("begin") + F.length("sentence") - 1).cast("int").alias("end"),
        "sentence",
        *(["pos"] if keep_pos else []),
    )
