"""Scoring instance contexts with a classifier on the executors.

A scorer turns a frame of contexts into raw logits (one value per label, in label
order); the activation and label steps of ``scoring`` then apply to any scorer
alike.  Two kinds are provided:

* ``SparkModelScorer``: a fitted Spark ML pipeline whose ``rawPrediction`` is the
  logits; it runs inside the JVM.
* ``OnnxScorer``: a user-supplied ONNX sequence classifier and its tokenizer file
  (``tokenizers`` JSON).  It runs in Arrow batches through ``mapInPandas``; each
  Python worker loads the model once and reuses it for all its batches.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mentionflow.functions.scores import apply_named, argmax
from mentionflow.operators.scoring import USAGE_CLASSES, activation_for, prob_column

LOGITS_TYPE = "array<float>"

# Functions of this module run inside Python workers; ship them by value so the
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class SparkModelScorer:
    """Logits from a fitted Spark ML model whose ``rawPrediction`` holds one value per label."""

    def __init__(self, model, labels: list[str] = USAGE_CLASSES, text_col: str = "context"):
        self.model = model
        self.labels = list(labels)
        self.text_col = text_col

    def logits(self, df: DataFrame) -> DataFrame:
        from mentionflow.operators.training import with_tokens

        prepared = with_tokens(df, self.text_col)
        out = self.model.transform(prepared)
        keep = [c for c in df.columns]
        return out.select(*keep, vector_to_array("rawPrediction", "float32").alias("logits"))


def _worker_cache() -> dict:
    """A per-process store that outlives one task, so a reused Python worker loads a model once."""
    mod = sys.modules.get("mentionflow_worker_cache")
    if mod is None:
        mod = types.ModuleType("mentionflow_worker_cache")
        mod.store = {}
        sys.modules["mentionflow_worker_cache"] = mod
    return mod.store


def _onnx_session(model: str | bytes):
    cache = _worker_cache()
    key = ("onnx", model)
    if key not in cache:
        import onnxruntime as ort

        opts = ort.SessionOptions()
        opts.graph_optimization_level = ort.GraphOptimizationLevel.ORT_ENABLE_ALL
        opts.intra_op_num_threads = 1
        cache[key] = ort.InferenceSession(model, sess_options=opts, providers=["CPUExecutionProvider"])
    return cache[key]


def _tokenizer(spec: str):
    cache = _worker_cache()
    key = ("tokenizer", spec)
    if key not in cache:
        from tokenizers import Tokenizer

        cache[key] = Tokenizer.from_str(spec) if spec.lstrip().startswith("{") else Tokenizer.from_file(spec)
        cache[key].no_padding()
    return cache[key]


def encode_batch(tokenizer_spec: str, texts: list[str], max_length: int) -> list[list[int]]:
    """Token ids of each text, truncated as the tokenizer defines, and to ``max_length`` when it is positive."""
    tok = _tokenizer(tokenizer_spec)
    encs = tok.encode_batch([t if t is not None else "" for t in texts])
    ids = [e.ids for e in encs]
    return [x[:max_length] for x in ids] if max_length and max_length > 0 else ids


def tokenize_contexts(df: DataFrame, tokenizer_spec: str, max_length: int, text_col: str = "context") -> DataFrame:
    """Add ``input_ids``: the tokenizer's ids of each context, truncated to ``max_length`` when it is positive.

    ``tokenizer_spec`` is a tokenizer JSON string or a path readable by every worker.
    """
    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def ids(texts: pd.Series) -> pd.Series:
        return pd.Series(encode_batch(tokenizer_spec, texts.tolist(), max_length))

    return df.withColumn("input_ids", ids(F.col(text_col)))


class OnnxScorer:
    """Logits of an ONNX sequence classifier, scored in Arrow batches on the executors.

    The model takes ``input_ids`` (and ``attention_mask`` when it declares one), int64
    of shape [batch, length], and its first output is the logits [batch, n_labels].  A model that also
    returns a context vector serves as an encoder through ``outputs``.  The model is a path that
    every worker can read, or the file's bytes.
    Each Arrow batch is scored in chunks of ``batch_size`` rows, each padded to its own
    longest sequence, which bounds the model's memory per call.
    """

    def __init__(self, model: str | bytes, tokenizer_spec: str, labels: list[str], max_length: int,
                 text_col: str = "context", pad_id: int = 0, batch_size: int = 64):
        self.model = model
        self.tokenizer_spec = tokenizer_spec
        self.labels = list(labels)
        self.max_length = max_length
        self.text_col = text_col
        self.pad_id = pad_id
        self.batch_size = batch_size

    def logits(self, df: DataFrame) -> DataFrame:
        return self.outputs(df, "logits")

    def outputs(self, df: DataFrame, column: str, output: str | None = None) -> DataFrame:
        """Add ``column``: the model's output of the name ``output``, by default its first."""
        model, spec, max_len, col, pad = self.model, self.tokenizer_spec, self.max_length, self.text_col, self.pad_id
        chunk = max(1, int(self.batch_size))
        schema = T.StructType(df.schema.fields + [T.StructField(column, T.ArrayType(T.FloatType()))])

        def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sess = _onnx_session(model)
            names = {i.name for i in sess.get_inputs()}
            for pdf in batches:
                if pdf.empty:
                    yield pdf.assign(**{column: pd.Series([], dtype=object)})
                    continue
                ids = encode_batch(spec, pdf[col].tolist(), max_len)
                outs = []
                for start in range(0, len(ids), chunk):
                    part = ids[start:start + chunk]
                    width = max(1, max(len(x) for x in part))
                    arr = np.full((len(part), width), pad, dtype=np.int64)
                    mask = np.zeros((len(part), width), dtype=np.int64)
                    for i, x in enumerate(part):
                        arr[i, :len(x)] = x
                        mask[i, :len(x)] = 1
                    feed = {"input_ids": arr}
                    if "attention_mask" in names:
                        feed["attention_mask"] = mask
                    outs.extend(sess.run([output] if output else None, feed)[0].astype(np.float32))
                yield pdf.assign(**{column: outs})

        return df.mapInPandas(score, schema)


def stored_model(files: DataFrame, model_name: str) -> OnnxScorer:
    """The classifier kept in a table of model files as model.onnx and tokenizer.json.

    One model's two files are read here; the tokenizer's own truncation applies.
    """
    rows = files.where(F.col("model_name") == model_name).select("file_name", "content").collect()
    found = {r.file_name: bytes(r.content) for r in rows}
    missing = {"model.onnx", "tokenizer.json"} - found.keys()
    if missing:
        raise ValueError(f"model {model_name} lacks {', '.join(sorted(missing))}")
    return OnnxScorer(found["model.onnx"], found["tokenizer.json"].decode("utf-8"), USAGE_CLASSES, max_length=0)


def label_scores(df: DataFrame, labels: list[str], problem_type: str | None = "single_label_classification",
                 function_to_apply: str | None = None, classes: list[str] | None = None) -> DataFrame:
    """Add ``scores``, ``prediction`` and one ``prob_*`` column per class from the ``logits`` column."""
    n = len(labels)
    act = activation_for(function_to_apply)
    cfg = df.withColumn("n_labels", F.lit(n)).withColumn("problem_type", F.lit(problem_type)).withColumn(
        "model_activation", F.lit(None).cast("string"))
    scored = cfg.withColumn("scores", apply_named(F.col("logits"), act)).drop("n_labels", "problem_type", "model_activation")
    lab = F.array(*[F.lit(x) for x in labels])
    scored = scored.withColumn("prediction", F.element_at(lab, argmax(F.col("scores"))))
    for i, c in enumerate(classes or labels):
        scored = scored.withColumn(prob_column(c), F.element_at("scores", i + 1))
    return scored
