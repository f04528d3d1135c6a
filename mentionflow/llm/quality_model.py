"""A byte-level convolutional network that tells good texts from junk.

Filters of WIDTH bytes slide over the whole text.  Each filter's greatest response is taken in overlapping
chunks of two blocks, a small layer judges every chunk, and the strongest judgements of all chunks make one
probability.  Chunks see what is there as well as what is missing: repeated words excite few
filters.  Everything is numpy; the network is trained on a bounded sample of labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WIDTH, STRIDE, FILTERS, HIDDEN = 6, 2, 24, 16
BLOCK = 128
# labelled texts used for training at most, their bytes at most, and passes over them
TRAINING_ROWS = 3000
TRAINING_BYTES = 100_000_000
EPOCHS = 12


def _byte_codes() -> np.ndarray:
    """Fixed features of each byte: its character class and a random code for its identity."""
    b = np.arange(256)
    upper, lower, digit = (b >= 65) & (b <= 90), (b >= 97) & (b <= 122), (b >= 48) & (b <= 57)
    space, line, high = b == 32, b == 10, b >= 128
    other = (b > 32) & (b < 128) & ~(upper | lower | digit)
    codes = np.random.default_rng(7).normal(0, 0.5, (256, 6))
    codes[65:91] = codes[97:123]
    out = np.column_stack([upper, lower, digit, space, line, high, other, codes]).astype(np.float32)
    out[0] = 0
    return out


CODES = _byte_codes()


@dataclass
class Network:
    filters: np.ndarray
    filter_bias: np.ndarray
    chunk: np.ndarray
    chunk_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def fresh(cls, seed: int = 1) -> Network:
        rng, size = np.random.default_rng(seed), WIDTH * CODES.shape[1]
        draw = lambda *shape: (rng.normal(0, 1, shape) / np.sqrt(shape[0])).astype(np.float32)
        zeros = lambda n: np.zeros(n, np.float32)
        return cls(draw(size, FILTERS), zeros(FILTERS), draw(FILTERS, HIDDEN), zeros(HIDDEN), draw(HIDDEN), zeros(1))


def _stream(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in whole blocks, each followed by at least WIDTH zero bytes, and each text's first block."""
    blocks = [(len(t) + WIDTH) // BLOCK + 1 for t in texts]
    data = b"".join(t.ljust(n * BLOCK, b"\0") for t, n in zip(texts, blocks)) + bytes(WIDTH)
    return np.frombuffer(data, np.uint8), np.cumsum([0, *blocks[:-1]])


def _windows(stream: np.ndarray, low: int, high: int) -> np.ndarray:
    """Byte codes under the filters at every STRIDE-th position of blocks low to high."""
    seen = np.lib.stride_tricks.sliding_window_view(stream[low * BLOCK:high * BLOCK + WIDTH - 1], WIDTH)[::STRIDE]
    return CODES[seen].reshape(len(seen), -1)


def _pooled(net: Network, stream: np.ndarray, slab: int = 512) -> np.ndarray:
    """Greatest response of each filter in each block."""
    count = (len(stream) - WIDTH) // BLOCK
    out = np.empty((count, FILTERS), np.float32)
    for low in range(0, count, slab):
        high = min(count, low + slab)
        out[low:high] = (_windows(stream, low, high) @ net.filters).reshape(high - low, -1, FILTERS).max(1)
    return out + net.filter_bias


def _chunks(pooled: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each block the block it is paired with: the next one of the same text, else itself."""
    after = np.arange(1, len(pooled) + 1)
    after[np.append(starts[1:], len(pooled)) - 1] -= 1
    return after


def score_texts(net: Network, texts: list[bytes]) -> np.ndarray:
    """Probability that each text is good."""
    if not texts:
        return np.empty(0)
    stream, starts = _stream(texts)
    pooled = _pooled(net, stream)
    chunk = np.maximum(0, np.maximum(pooled, pooled[_chunks(pooled, starts)]))
    judged = np.maximum.reduceat(np.maximum(0, chunk @ net.chunk + net.chunk_bias), starts)
    return 1 / (1 + np.exp(-np.clip((judged @ net.out + net.out_bias).astype(float), -30, 30)))


def _strongest(net: Network, stream: np.ndarray, slab: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """Greatest response of each filter in each block, and the byte at which it begins."""
    count = (len(stream) - WIDTH) // BLOCK
    pooled, where = np.empty((count, FILTERS), np.float32), np.empty((count, FILTERS), np.int64)
    for low in range(0, count, slab):
        high = min(count, low + slab)
        responses = (_windows(stream, low, high) @ net.filters).reshape(high - low, -1, FILTERS)
        where[low:high] = responses.argmax(1)
        pooled[low:high] = np.take_along_axis(responses, where[low:high, None], 1)[:, 0]
    return pooled + net.filter_bias, where * STRIDE + np.arange(count)[:, None] * BLOCK


def _gradients(net: Network, texts: list[bytes], good: np.ndarray) -> list[np.ndarray]:
    stream, starts = _stream(texts)
    count = (len(stream) - WIDTH) // BLOCK
    pooled, where = _strongest(net, stream)
    after = _chunks(pooled, starts)
    second = pooled[after] > pooled
    chunk = np.maximum(0, np.where(second, pooled[after], pooled))
    hidden = np.maximum(0, chunk @ net.chunk + net.chunk_bias)
    judged = np.maximum.reduceat(hidden, starts)
    error = (1 / (1 + np.exp(-np.clip(judged @ net.out + net.out_bias, -30, 30))) - good) / len(texts)
    text_of = np.repeat(np.arange(len(texts)), np.diff(np.append(starts, count)))
    to_hidden = (np.outer(error, net.out)[text_of] * ((hidden == judged[text_of]) & (hidden > 0))).astype(np.float32)
    to_chunk = (to_hidden @ net.chunk.T) * (chunk > 0)
    to_pooled = np.where(second, 0, to_chunk)
    np.add.at(to_pooled, after, np.where(second, to_chunk, 0))
    seen = lambda f: CODES[stream[where[:, f, None] + np.arange(WIDTH)]].reshape(count, -1)
    filters = np.column_stack([seen(f).T @ to_pooled[:, f] for f in range(FILTERS)])
    return [filters, to_pooled.sum(0), chunk.T @ to_hidden, to_hidden.sum(0), judged.T @ error, error.sum(keepdims=True)]


def train(texts: list[bytes], good: np.ndarray, epochs: int = EPOCHS, batch: int = 16, rate: float = 0.004) -> Network:
    """Fit a network with Adam.  Without texts the fresh network is returned."""
    net, rng = Network.fresh(), np.random.default_rng(3)
    names = [f.name for f in fields(net)]
    mean, square, step = [0.0] * len(names), [0.0] * len(names), 0
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for i in range(0, len(order), batch):
            pick = order[i:i + batch]
            step += 1
            for k, g in enumerate(_gradients(net, [texts[j] for j in pick], good[pick])):
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                change = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
                setattr(net, names[k], (getattr(net, names[k]) - rate * (1 - epoch / epochs) * change).astype(np.float32))
    return net


def train_on_labels(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, max_bytes: int = TRAINING_BYTES) -> Network:
    """Fit on at most ``rows`` labelled texts of ``max_bytes`` bytes together, chosen by a hash of the id.

    ``docs``: doc_id, text.  ``labels``: doc_id, good (0 or 1).  Rows with nulls are left out; an id with several
    labels counts by their mean, one with several texts by one of them.
    """
    by_hash = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = labels.dropna(subset=["doc_id", "good"]).groupBy("doc_id").agg(F.avg("good").alias("good")).orderBy(*by_hash).limit(rows)
    # the labels are few by the limit, so texts need not move
    sizes = docs.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "good").agg(F.max(F.octet_length("text")).alias("size"))
    total = F.sum(F.coalesce("size", F.lit(0))).over(Window.orderBy(*by_hash))
    fitting = sizes.withColumn("total", total).where(F.col("total") <= max_bytes).select("doc_id", "good")
    sample = docs.join(F.broadcast(fitting), "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id").collect()
    return train([(r.text or "").encode("utf-8", "surrogatepass") for r in sample], np.array([r.good for r in sample], np.float32))


def quality(text: Column, net: Network) -> Column:
    """Probability that a text is good; null counts as empty."""

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        out, batch, size = [], [], 0
        for t in texts:
            t = (t.as_py() or "").encode("utf-8", "surrogatepass")
            batch.append(t)
            size += len(t)
            if size > 1 << 20:
                out.append(score_texts(net, batch))
                batch, size = [], 0
        return pa.array(np.concatenate([*out, score_texts(net, batch)]), pa.float64())

    return run(text)
