"""The model comparison: every pair predicts the held-out instances, and the written metrics describe the predictions."""

import os
import tempfile

from mentionflow.operators.comparison import train_compared_models
from mentionflow.operators.evaluation import gold_labels
from mentionflow.operators.inference import stored_model
from mentionflow.queries import STORED_MODEL
from mentionflow.sources.tables import Tables

SETS = {"embedding", "embedding_term", "embedding_template", "embedding_term_template"}


def test_all_pairs_predict_the_held_out_instances(spark, sf001):
    t = Tables(spark, sf001)
    folder = tempfile.mkdtemp(prefix="mentionflow-test-")
    metrics_path = os.path.join(folder, "metrics")
    rows = train_compared_models(gold_labels(t.examples), stored_model(t.model_files, STORED_MODEL),
                                 os.path.join(folder, "predictions"), metrics_path, max_iter=5, hidden=8).collect()
    held_out = {(g.instance_id, g.label) for g in gold_labels(t.examples).collect() if int(g.instance_id.split("_")[0]) % 5 == 0}
    models = {"w2v_svm", "w2v_dnn", "bert_svm", "bert_dnn", "ensemble_3_4"}
    pairs = {(m, s) for m in models for s in SETS} | {("tfidf_svm", "embedding")}
    assert {(r.model, r.feature_set) for r in rows} == pairs
    for pair in pairs:
        found = [(r.instance_id, r.label) for r in rows if (r.model, r.feature_set) == pair]
        assert set(found) == held_out and len(found) == len(held_out)
    for m in spark.read.parquet(metrics_path).collect():
        of_pair = [r for r in rows if (r.model, r.feature_set) == (m.model, m.feature_set)]
        hits = sum(r.label == r.prediction == m.label for r in of_pair)
        predicted = sum(r.prediction == m.label for r in of_pair)
        assert m.precision == (hits / predicted if predicted else None)
        assert m.support == sum(r.label == m.label for r in of_pair)
