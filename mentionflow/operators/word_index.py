"""A full-text index of notes: which notes hold a word, and where, without reading the notes.

The index is a table laid out by word: words are dealt to folders by a hash and sorted within, so looking up a word reads
one folder, and of its files only the parts that can hold the word.  A frequent word may fill several files.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

INDEX_SCHEMA = "word string, doc_id bigint, positions array<int>, slot int"
SLOTS = 64
# notes whose words are grouped at a time
NOTES_AT_ONCE = 1000


def words(text: Column) -> Column:
    """The text's words in order: runs of letters, marks and numbers.  Case is the caller's matter."""
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))


def _grouped(notes: pa.RecordBatch) -> pa.RecordBatch:
    """(doc_id, words) -> word, doc_id, positions: the places of each distinct word of each note, ascending."""
    sizes = pc.fill_null(pc.list_value_length(notes.column("words")), 0).to_numpy(zero_copy_only=False)
    note = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(note)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    coded = notes.column("words").flatten().dictionary_encode()
    key = note * len(coded.dictionary) + coded.indices.to_numpy(zero_copy_only=False)
    order = np.argsort(key, kind="stable")
    starts = np.flatnonzero(np.diff(key[order], prepend=-1))
    first = order[starts]
    positions = pa.ListArray.from_arrays(pa.array(np.append(starts, len(order)), pa.int32()), pa.array(at[order], pa.int32()))
    return pa.RecordBatch.from_arrays(
        [coded.dictionary.take(coded.indices.take(pa.array(first))), notes.column("doc_id").take(pa.array(note[first])), positions],
        ["word", "doc_id", "positions"])


def word_positions(current: DataFrame) -> DataFrame:
    """(word, doc_id, positions) of current, lower-cased notes (doc_id, text); words are numbered from 0 in each note.

    A note is one row, so its words are grouped where it is read: no word is sorted or shuffled for it.
    """

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for start in range(0, part.num_rows, NOTES_AT_ONCE):
                yield _grouped(part.slice(start, NOTES_AT_ONCE))

    return current.select("doc_id", words(F.col("text")).alias("words")).mapInArrow(run, "word string, doc_id bigint, positions array<int>")


def _slot(word: Column, slots: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(slots)).cast("int")


def write_index(current: DataFrame, path: str, slots: int = SLOTS) -> None:
    """Write the index of current, lower-cased notes to ``path``."""
    (
        word_positions(current).withColumn("slot", _slot(F.col("word"), slots))
        .repartitionByRange("slot", "word", "doc_id").sortWithinPartitions("slot", "word", "doc_id")
        .write.partitionBy("slot").parquet(path)
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(path)


def look_up(index: DataFrame, word: str, slots: int = SLOTS) -> DataFrame:
    """(doc_id, positions) of the notes that hold ``word``, which is lower-cased.  ``slots`` is that of the written index."""
    # Spark works out the folder before it reads
    return index.where((F.col("slot") == _slot(F.lower(F.lit(word)), slots)) & (F.col("word") == F.lower(F.lit(word)))).select("doc_id", "positions")


def look_up_phrase(index: DataFrame, phrase: str, slots: int = SLOTS) -> DataFrame:
    """(doc_id, positions) of the notes in which the phrase's words follow one another, with the places of its first word."""
    parts = index.sparkSession.range(1).select(words(F.lit(phrase))).first()[0]
    if not parts:
        raise ValueError("a phrase needs a word")
    # where the phrase would start, by each of its words
    start = lambda i: F.transform("positions", lambda p: p - i).alias("positions")
    starts = [look_up(index, w, slots).select("doc_id", start(i)) for i, w in enumerate(parts)]
    both = lambda a, b: a.join(b.withColumnRenamed("positions", "more"), "doc_id").select(
        "doc_id", F.array_intersect("positions", "more").alias("positions"))
    return reduce(both, starts).where(F.size("positions") > 0)
