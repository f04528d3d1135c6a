"""A tiny ONNX sequence classifier, encoded directly as protobuf, for scoring tests.

The model maps int64 ``input_ids`` [batch, length] to ``logits`` [batch, n_labels] by
looking up one row of a weight table per token (Gather) and averaging over the
sequence (ReduceMean).  The weights are made up for the test.
"""

from __future__ import annotations

import json
import struct


def _varint(n: int) -> bytes:
    out = bytearray()
    n &= (1 << 64) - 1
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _key(field: int, wire: int) -> bytes:
    return _varint((field << 3) | wire)


def _int(field: int, n: int) -> bytes:
    return _key(field, 0) + _varint(n)


def _bytes(field: int, data: bytes) -> bytes:
    return _key(field, 2) + _varint(len(data)) + data


def _str(field: int, s: str) -> bytes:
    return _bytes(field, s.encode())


def _tensor_type(elem_type: int, dims: list) -> bytes:
    shape = b"".join(_bytes(1, _str(2, d) if isinstance(d, str) else _int(1, d)) for d in dims)
    return _bytes(1, _int(1, elem_type) + _bytes(2, shape))


def _value_info(name: str, elem_type: int, dims: list) -> bytes:
    return _str(1, name) + _bytes(2, _tensor_type(elem_type, dims))


FLOAT, INT64 = 1, 7


def mean_embedding_classifier(weights: list[list[float]]) -> bytes:
    """Serialized ONNX model: logits = mean over tokens of weights[token]."""
    vocab, k = len(weights), len(weights[0])
    raw = b"".join(struct.pack("<f", v) for row in weights for v in row)
    init = _int(1, vocab) + _int(1, k) + _int(2, FLOAT) + _str(8, "emb") + _bytes(9, raw)
    gather = _str(1, "emb") + _str(1, "input_ids") + _str(2, "g") + _str(3, "lookup") + _str(4, "Gather")
    axes = _str(1, "axes") + _int(8, 1) + _int(20, 7)
    keep = _str(1, "keepdims") + _int(3, 0) + _int(20, 2)
    mean = _str(1, "g") + _str(2, "logits") + _str(3, "mean") + _str(4, "ReduceMean") + _bytes(5, axes) + _bytes(5, keep)
    graph = (_bytes(1, gather) + _bytes(1, mean) + _str(2, "classifier") + _bytes(5, init)
             + _bytes(11, _value_info("input_ids", INT64, ["batch", "length"]))
             + _bytes(12, _value_info("logits", FLOAT, ["batch", k])))
    opset = _str(1, "") + _int(2, 13)
    return _int(1, 7) + _str(2, "tests") + _bytes(7, graph) + _bytes(8, opset)


def word_tokenizer_json(vocabulary: list[str], unk: str = "[UNK]", pad: str = "[PAD]") -> str:
    """A word-level tokenizer (lower-case, split on non-letters) over ``vocabulary``, as JSON."""
    vocab = {pad: 0, unk: 1}
    for w in vocabulary:
        vocab.setdefault(w, len(vocab))
    spec = {
        "version": "1.0", "truncation": None, "padding": None, "added_tokens": [],
        "normalizer": {"type": "Lowercase"},
        "pre_tokenizer": {"type": "Split", "pattern": {"Regex": r"[^\p{L}\p{N}]+"}, "behavior": "Removed", "invert": False},
        "post_processor": None, "decoder": None,
        "model": {"type": "WordLevel", "vocab": vocab, "unk_token": unk},
    }
    return json.dumps(spec)
