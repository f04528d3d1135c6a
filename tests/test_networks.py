"""Networks trained on the executors: exact gradients, and a fit as good as that of MLlib's own trainer."""

import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from mentionflow.operators.networks import NetworkClassifier, _loss_and_gradient

LAYERS = [4, 6, 3]


@pytest.fixture(scope="module")
def points(spark):
    """Invented points in three partitions; the class depends on products of features."""
    x = [F.sin(F.col("id") * k) for k in (1.3, 2.1, 3.7, 5.9)]
    y = F.when(x[0] * x[1] > 0.1, 0.0).when(x[2] > x[3], 1.0).otherwise(2.0)
    return spark.range(0, 3000, 1, 3).select(array_to_vector(F.array(*x)).alias("features"), y.alias("y")).cache()


def test_gradient_is_the_slope_of_the_loss():
    rng = np.random.default_rng(5)
    blocks = [(np.hstack([rng.normal(size=(n, 4)), np.ones((n, 1))]).astype(np.float32), rng.integers(0, 3, n)) for n in (50, 7)]
    weights, way = rng.normal(size=5 * 6 + 7 * 3), rng.normal(size=5 * 6 + 7 * 3)
    loss = lambda w: next(_loss_and_gradient(blocks, w, LAYERS))
    slope = (loss(weights + 0.01 * way)[0] - loss(weights - 0.01 * way)[0]) / 0.02
    assert loss(weights)[1:] @ way == pytest.approx(slope, rel=1e-2)


def test_fit_is_as_good_as_mllib(points):
    def loss(estimator):
        of_class = F.get(vector_to_array("probability"), F.col("y").cast("int"))
        return estimator.fit(points).transform(points).agg(F.avg(-F.log(of_class))).first()[0]

    usual = loss(MultilayerPerceptronClassifier(labelCol="y", layers=LAYERS, maxIter=60, seed=11))
    assert loss(NetworkClassifier(LAYERS, 60)) <= usual * 1.1 + 0.01


def test_label_outside_the_classes_is_refused(points):
    one_wrong = points.withColumn("y", F.when(F.monotonically_increasing_id() == 999, 3.0).otherwise(F.col("y")))
    with pytest.raises(Exception, match="labels whole numbers from 0 to 2"):
        NetworkClassifier(LAYERS, 5).fit(one_wrong)
