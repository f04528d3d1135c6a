"""Encode and decode texts with a byte-pair tokenizer file, long texts by tree concatenation.

A text longer than LEAF_CHARS is halved until its parts are short; all parts of a batch are encoded together, and
neighbours are joined up the tree.  A cut may fall inside a word, so a window around each join is encoded anew:
it replaces the ends of both sides from where its tokens agree with theirs, and it grows until they do.
Tokens of a pair are final once they agree on both sides, because a byte-pair encoding is determined by its
adjacent pairs.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from mentionflow.llm.storage import release_unused_memory

LEAF_CHARS = 8192
WINDOW_CHARS = 48
LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
# between a letter and ASCII punctuation
WORD_END = re.compile(r"(?<=[A-Za-zÀ-ÖØ-öø-ÿ])(?=[!-/:-@\[-`{-~])")
# tokens on which a window and a side must agree
AGREEING = 2
# distinct words remembered by one worker, about 130 bytes each, and the places in which their uses are counted
KNOWN_WORDS = 250_000
COUNTERS = 1 << 22
# characters encoded at a time
SLICE_CHARS = 1_000_000
ID_BYTES = 4


def _common(a: array, b: array) -> int:
    """Length of the common prefix."""
    n = min(len(a), len(b))
    return next((i for i in range(n) if a[i] != b[i]), n)


class Codec:
    """Encoder and decoder of one tokenizer definition (the JSON text of a ``tokenizers`` file).

    Token ids are kept as bytes, four for each id.  ``space_splits`` says that the tokenizer drops white space and cuts
    words where letters meet punctuation after them, so that no token spans either; frequent words are then encoded
    once and remembered.
    """

    def __init__(self, definition: str, space_splits: bool, leaf_chars: int = LEAF_CHARS):
        from tokenizers import Tokenizer

        if space_splits:
            # single words are too short for the library's threads, which would take the cores of other tasks
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.space_splits = space_splits
        self.leaf_chars = leaf_chars
        self.known: dict[str, bytes] = {}
        self.uses = np.zeros(COUNTERS, np.uint8)
        if space_splits:
            self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
            # what the model reads for each letter, and the model without the steps that prepare a text for it
            self.symbols = str.maketrans({c: self._prepared(c) for c in map(chr, range(256)) if LETTERS.fullmatch(c)})
            self.model = Tokenizer.from_str(json.dumps(json.loads(definition) | {"normalizer": None, "pre_tokenizer": None}))
        self.names = None
        if self.tokenizer.decoder is None:
            names = {i: t for t, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
            self.names = pa.array([names.get(i) for i in range(max(names, default=-1) + 1)], pa.string())

    def _prepared(self, text: str) -> str:
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        if self.tokenizer.pre_tokenizer:
            text = "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))
        return text

    def _library(self, texts: list[str], tokenizer=None) -> list[bytes]:
        found = (tokenizer or self.tokenizer).encode_batch_fast(texts, add_special_tokens=False)
        return [array("i", e.ids).tobytes() for e in found]

    def _words(self, words: list[str]) -> list[bytes]:
        """Encode words without blanks.  Those of letters alone go straight to the model, which takes half the time."""
        plain = [LETTERS.fullmatch(w) is not None for w in words]
        if not any(plain):
            return self._library(words)
        letters = "\n".join(compress(words, plain)).translate(self.symbols).split("\n")
        found = iter(self._library(letters, self.model))
        others = iter(self._library([w for w, p in zip(words, plain) if not p]))
        return [next(found if p else others) for p in plain]

    def _pieces(self, text: str) -> list[str]:
        """Cut a text at blanks and after words, unless it holds a special token, whose name would be cut too."""
        if not any(t in text for t in self.special):
            text = WORD_END.sub(" ", text)
        return text.replace("\n", " ").split(" ")

    def _plain(self, texts: list[str]) -> list[bytes]:
        """Encode short texts as they are."""
        if not self.space_splits:
            return self._library(texts)
        pieces = [self._pieces(t) for t in texts]
        words = list(set(chain.from_iterable(pieces)))
        new = [w for w in words if w not in self.known]
        self.known.update(zip(new, self._words(new)))
        ids = [b"".join(map(self.known.__getitem__, p)) for p in pieces]
        self._forget_rare(words)
        return ids

    def _counters(self, words: Iterable[str]) -> np.ndarray:
        """Each word's counter; words may share one."""
        return np.fromiter(map(hash, words), np.int64) & (COUNTERS - 1)

    def _forget_rare(self, words: list[str]) -> None:
        """Count the uses of ``words`` and keep those used before; of too many known words the more frequent half stays."""
        at = self._counters(words)
        self.uses[at] = np.minimum(self.uses[at], 254) + 1
        for w in compress(words, self.uses[at] < 2):
            del self.known[w]
        if len(self.known) > KNOWN_WORDS:
            uses = self.uses[self._counters(self.known)]
            self.known = dict(compress(self.known.items(), uses > np.median(uses)))
            self.uses >>= 1

    def _join(self, text: str, low: int, cut: int, high: int, left: bytes, right: bytes) -> bytes:
        """Tokens of text[low:high] from those of its parts before and after ``cut``."""
        width = WINDOW_CHARS
        while True:
            a, b = max(low, cut - width), min(high, cut + width)
            before, after, window = (array("i", x) for x in self._plain([text[a:cut], text[cut:b], text[a:b]]))
            head = tail = None
            if a == low:
                head, start = b"", 0
            else:
                # the window's tokens agree with the left side's from ``first`` up to ``last``
                end_of_left = array("i", left[-ID_BYTES * len(before):] if before else b"")
                first, last = len(before) - _common(before[::-1], end_of_left[::-1]), _common(before, window)
                if last - first >= AGREEING:
                    start = (first + last) // 2
                    head = left[:len(left) - ID_BYTES * (len(before) - start)]
            if b == high:
                tail, end = b"", len(window)
            else:
                start_of_right = array("i", right[:ID_BYTES * len(after)])
                first, last = len(after) - _common(after[::-1], window[::-1]), _common(after, start_of_right)
                if last - first >= AGREEING:
                    at = (first + last) // 2
                    tail, end = right[ID_BYTES * at:], len(window) - len(after) + at
            if head is not None and tail is not None and start <= end:
                return head + window[start:end].tobytes() + tail
            width *= 2

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Token ids of each text."""
        leaves: list[str] = []

        def plan(text: str, low: int, high: int):
            if high - low <= self.leaf_chars:
                leaves.append(text[low:high])
                return len(leaves) - 1
            cut = (low + high) // 2
            return plan(text, low, cut), cut, plan(text, cut, high)

        trees = [plan(t, 0, len(t)) for t in texts]
        encoded = self._plain(leaves)

        def build(text: str, low: int, high: int, tree) -> bytes:
            if isinstance(tree, int):
                return encoded[tree]
            left, cut, right = tree
            return self._join(text, low, cut, high, build(text, low, cut, left), build(text, cut, high, right))

        ids = [build(t, 0, len(t), tree) for t, tree in zip(texts, trees)]
        ends = np.cumsum([0, *(len(x) // ID_BYTES for x in ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        if self.names is None:
            return pa.array(self.tokenizer.decode_batch([x or [] for x in ids.to_pylist()], skip_special_tokens=False), pa.string())
        # without a decoder the library joins tokens by blanks
        lengths = pc.fill_null(pc.list_value_length(ids), 0)
        ends = np.cumsum([0, *lengths.to_numpy(zero_copy_only=False)], dtype=np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), self.names.take(ids.flatten())), " ")


_codecs: dict[tuple, Codec] = {}


def _codec(definition: str, space_splits: bool) -> Codec:
    """One codec per worker process."""
    key = (hash(definition), space_splits)
    if key not in _codecs:
        _codecs[key] = Codec(definition, space_splits)
    return _codecs[key]


def _slices(sizes: pa.Array) -> list[tuple[int, int]]:
    """Ranges of rows with about SLICE_CHARS each."""
    out, start, total = [], 0, 0
    for i, n in enumerate(pc.fill_null(sizes, 0).to_pylist()):
        if total and total + n > SLICE_CHARS:
            out.append((start, i))
            start, total = i, 0
        total += n
    return [*out, (start, len(sizes))]


def encode(text: Column, definition: str, space_splits: bool) -> Column:
    """Token ids of a text, without special tokens around it.  Null and empty texts have none."""

    @F.arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        codec = _codec(definition, space_splits)
        ids = pa.concat_arrays([
            codec.encode(texts[a:b].fill_null("").to_pylist()) for a, b in _slices(pc.binary_length(texts))])
        release_unused_memory()
        return ids

    return run(text)


def decode(ids: Column, definition: str, space_splits: bool) -> Column:
    """The text that token ids stand for, special tokens included.  Null is decoded as no tokens."""

    @F.arrow_udf("string")
    def run(rows: pa.Array) -> pa.Array:
        codec = _codec(definition, space_splits)
        texts = pa.concat_arrays([codec.decode(rows[a:b]) for a, b in _slices(pc.list_value_length(rows))])
        release_unused_memory()
        return texts

    return run(ids)
