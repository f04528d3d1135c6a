"""Context scoring on the executors: tokenizer, ONNX classifier and labelled probabilities.

The contexts and model weights here are made up for the tests.
"""

import os
import tempfile

import numpy as np
import pytest

from mentionflow import queries as q
from mentionflow.operators.evaluation import gold_labels
from mentionflow.operators.inference import OnnxScorer, label_scores, tokenize_contexts
from mentionflow.operators.scoring import USAGE_CLASSES
from mentionflow.sources.tables import Tables
from tests.onnx_model import mean_embedding_classifier, word_tokenizer_json

VOCAB = ["vapes", "daily", "quit", "denies", "never"]
# made-up weights: one row per token id ([PAD], [UNK], then VOCAB), one column per class
WEIGHTS = [[0, 0, 0, 0, 0], [0, 0.1, 0, 0.2, 0], [3, 0, 0, 0, 0], [1, 0, 0, 0, 0],
           [0, 0, 0, 0, 3], [0, 0, 3, 0, 0], [0, 0, 2, 0, 0]]


@pytest.fixture(scope="module")
def model_path():
    path = os.path.join(tempfile.mkdtemp(prefix="mentionflow-onnx-"), "model.onnx")
    with open(path, "wb") as f:
        f.write(mean_embedding_classifier(WEIGHTS))
    return path


def contexts(spark):
    rows = [("1_0", "Patient vapes daily."), ("2_3", "Quit two years ago."), ("3_1", "Denies, never."), ("4_0", "")]
    return spark.createDataFrame(rows, "instance_id string, context string")


def test_tokenize_truncates(spark):
    spec = word_tokenizer_json(VOCAB)
    got = {r.instance_id: r.input_ids for r in tokenize_contexts(contexts(spark), spec, 2).collect()}
    assert got == {"1_0": [1, 2], "2_3": [4, 1], "3_1": [5, 6], "4_0": []}


def test_onnx_scores_match_numpy(spark, model_path):
    spec = word_tokenizer_json(VOCAB)
    scorer = OnnxScorer(model_path, spec, USAGE_CLASSES, max_length=16, batch_size=2)
    got = {r.instance_id: r.logits for r in scorer.logits(contexts(spark).repartition(3)).collect()}
    w = np.array(WEIGHTS, dtype=np.float32)
    ids = {"1_0": [1, 2, 3], "2_3": [4, 1, 1, 1], "3_1": [5, 6], "4_0": [0]}
    for k, toks in ids.items():
        assert np.allclose(got[k], w[toks].mean(axis=0), atol=1e-6), k
    labelled = {r.instance_id: r.prediction for r in label_scores(scorer.logits(contexts(spark)), USAGE_CLASSES).collect()}
    assert labelled["1_0"] == "active-user" and labelled["2_3"] == "former-user" and labelled["3_1"] == "non-user"


@pytest.fixture(scope="module")
def run_alone(spark, sf001):
    """The stored model on one context at a time, without padding: (ids, logits, embedding)."""
    import onnxruntime
    from tokenizers import Tokenizer

    files = {r.file_name: bytes(r.content) for r in Tables(spark, sf001).model_files.collect()}
    tokenizer = Tokenizer.from_str(files["tokenizer.json"].decode())
    session = onnxruntime.InferenceSession(files["model.onnx"])

    def run(text):
        ids = tokenizer.encode(text or "").ids
        feed = {"input_ids": np.array([ids]), "attention_mask": np.ones((1, len(ids)), np.int64)}
        logits, embedding = session.run(["logits", "embedding"], feed)
        return ids, logits[0].astype(float), embedding[0]

    return run


def test_stored_classifier(spark, sf001, run_alone):
    contexts = {r.instance_id: r.context for r in q.extract_instances(spark, sf001).collect()}
    scored = {r.instance_id: r for r in q.onnx_usage_scores(spark, sf001).collect()}
    tokens = {r.instance_id: r.input_ids for r in q.tokenize_contexts(spark, sf001).collect()}
    assert contexts and scored.keys() == tokens.keys() == contexts.keys()
    for key, text in contexts.items():
        ids, logits, _ = run_alone(text)
        exp = np.exp(logits - logits.max())
        assert tokens[key] == ids
        assert np.allclose(scored[key][2:], exp / exp.sum(), atol=1e-5)
        assert scored[key].prediction == USAGE_CLASSES[int(logits.argmax())]


def test_stored_encoder(spark, sf001, run_alone):
    gold = {r.instance_id: r for r in gold_labels(Tables(spark, sf001).examples).collect()}
    got = {r.instance_id: r for r in q.encoder_features(spark, sf001).collect()}
    assert got.keys() == gold.keys()
    for key, row in gold.items():
        assert got[key].label == row.label and np.allclose(got[key].features, run_alone(row.context)[2], atol=1e-5)
