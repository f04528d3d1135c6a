"""Text column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed around sentences, key terms and labels: space, tab, CR and LF.
WHITESPACE = " \t\r\n"


def lower_text(col: Column) -> Column:
    """Lower-case with the full Unicode mapping ('İ' becomes 'i' + U+0307); nothing else changes."""
    return F.lower(col)


def trim_ws(col: Column) -> Column:
    """Trim space, tab, CR and LF at both ends."""
    return F.trim(col, F.lit(WHITESPACE))


def ltrim_ws(col: Column) -> Column:
    return F.ltrim(col, F.lit(WHITESPACE))


def is_blank(col: Column) -> Column:
    """True for null, empty or whitespace-only text."""
    return col.isNull() | (F.length(trim_ws(col)) == 0)


def strip_cr(col: Column) -> Column:
    """Delete carriage returns and keep line feeds."""
    return F.regexp_replace(col, F.lit("\r"), F.lit(""))


def normalize_term(col: Column) -> Column:
    """A matched term with leading and trailing spaces removed (spaces only)."""
    return F.trim(col)


def instance_id(doc_id: Column, sent_idx: Column) -> Column:
    """``<doc_id>_<sent_idx>`` in decimal."""
    return F.concat(doc_id.cast("string"), F.lit("_"), sent_idx.cast("string"))


def instance_doc_number(instance: Column) -> Column:
    """The number before the '_' of an instance id, as a long (null if not numeric)."""
    return F.substring_index(instance, "_", 1).try_cast("bigint")
