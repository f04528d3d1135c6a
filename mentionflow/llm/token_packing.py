"""Pack token ids into rows of one length, with little padding.

Texts are tokenized where they are read, an end token after each, and cut into pieces of at most one row.
Pieces of one block of texts are packed by best fit, longest first: a segment tree over free capacities finds the fullest row
that still has room.  Every piece carries its text's id and its place there, so texts can be put together again.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

# tokens packed together in one task
BLOCK_TOKENS = 2_000_000
PACK_TYPE = ("pack long, ids binary, doc_ids array<long>, piece_starts array<int>, cumulative_lengths array<int>, "
             "positions binary")


class FreeRows:
    """Open rows by free capacity, with the least sufficient capacity found in a segment tree."""

    def __init__(self, length: int):
        self.size = 1 << length.bit_length()
        self.open = [0] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def _count(self, capacity: int, change: int) -> None:
        i = capacity + self.size
        while i:
            self.open[i] += change
            i >>= 1

    def add(self, capacity: int, row: int) -> None:
        self.rows[capacity].append(row)
        self._count(capacity, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (capacity, row) of the least capacity of at least ``need``."""
        i = need + self.size
        while not self.open[i]:
            # to the next subtree on the right
            while i & 1:
                i >>= 1
            if not i:
                return None
            i += 1
        while i < self.size:
            i = 2 * i if self.open[2 * i] else 2 * i + 1
        capacity = i - self.size
        self._count(capacity, -1)
        return capacity, self.rows[capacity].pop()


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Rows of item numbers; the sizes in a row add up to at most ``length``."""
    free, rows = FreeRows(length), []
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        capacity, row = free.take(sizes[item]) or (length, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(item)
        free.add(capacity - sizes[item], row)
    return rows


def pack_block(docs: list[tuple[int | None, np.ndarray]], length: int, end_token: int) -> Iterator[tuple]:
    """Packed rows of some (id, tokens): ids, doc_ids, piece_starts, cumulative lengths and positions."""
    pieces = [(i, start, tokens[start:start + length]) for i, tokens in docs for start in range(0, len(tokens), length)]
    for row in best_fit([len(p[2]) for p in pieces], length):
        ids, positions = np.full(length, end_token, "<u4"), np.zeros(length, "<u4")
        ends = np.cumsum([0, *(len(pieces[k][2]) for k in row)])
        for k, a, b in zip(row, ends, ends[1:]):
            ids[a:b], positions[a:b] = pieces[k][2], np.arange(b - a)
        yield ids.tobytes(), [pieces[k][0] for k in row], [pieces[k][1] for k in row], ends.tolist(), positions.tobytes()


def pack_tokens(df: DataFrame, key: str, text: str, ranks: bytes, pattern: str, length: int = 2048) -> DataFrame:
    """One row per packed sequence of ``length`` tokens.

    ``ranks`` is the content of a rank file and ``pattern`` its split pattern; the id after the last rank ends every text
    and fills up rows.  ``ids`` and ``positions`` are little-endian 32-bit numbers, so the joined
    column is an id matrix; positions start at 0 in every piece.  Null and empty texts are an end token only.  Nothing is shuffled:
    each task packs the texts that it reads, BLOCK_TOKENS at a time.
    """

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        encoder = tiktoken.Encoding("packing", pat_str=pattern, mergeable_ranks=table, special_tokens={})
        end_token, number = len(table), TaskContext.get().partitionId() << 33

        def packed(docs: list) -> pa.RecordBatch:
            nonlocal number
            rows = list(pack_block(docs, length, end_token))
            ids = np.arange(number, number + len(rows))
            number += len(rows)
            kinds = [pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                ["pack", "ids", "doc_ids", "piece_starts", "cumulative_lengths", "positions"])

        docs, tokens = [], 0
        for part in parts:
            for i, t in zip(part.column("key"), part.column("text")):
                docs.append((i.as_py(), np.array([*encoder.encode_ordinary(t.as_py() or ""), end_token], np.uint32)))
                tokens += len(docs[-1][1])
                if tokens >= BLOCK_TOKENS:
                    yield packed(docs)
                    docs, tokens = [], 0
        if docs:
            yield packed(docs)

    return df.selectExpr(f"cast(`{key}` as long) as key", f"`{text}` as text").mapInArrow(run, PACK_TYPE)
