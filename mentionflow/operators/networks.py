"""Networks with one hidden layer, trained on all rows of a table.

Each step of the optimiser (L-BFGS) is one Spark job: every partition sums the loss and the gradient of its rows as products of
numpy matrices, and only these sums reach the driver.  Matrices are in single precision, sums over blocks of rows in double.
The result is an MLlib model, so predictions run as with any other classifier.
"""

from __future__ import annotations

import sys
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame

# rows per matrix: the hidden layer's values of a block stay in the processor's cache
BLOCK_ROWS = 2048

# The gradients run inside Python workers, which need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _row_blocks(batches: Iterable[pa.RecordBatch], width: int, n_classes: int) -> Iterator[pa.RecordBatch]:
    """(x, y) of up to BLOCK_ROWS rows each: features followed by a 1 for the bias, and class numbers."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            features, label = batch.slice(start, BLOCK_ROWS).columns
            x = np.ones((len(label), width + 1), np.float32)
            x[:, :-1] = features.flatten().to_numpy(zero_copy_only=False).reshape(len(label), width)
            y = label.to_numpy(zero_copy_only=False)
            if not (np.isfinite(x).all() and np.isin(y, np.arange(n_classes)).all()):
                raise ValueError(f"features must be finite, and labels whole numbers from 0 to {n_classes - 1}")
            yield pa.RecordBatch.from_pydict({"x": [x.tobytes()], "y": [y.astype(np.int64).tobytes()]})


def _loss_and_gradient(blocks: Iterable, weights: np.ndarray, layers: list[int]) -> Iterator[np.ndarray]:
    """The cross-entropy summed over all rows of ``blocks``, followed by its gradient."""
    width, hidden, n_classes = layers
    cut = (width + 1) * hidden
    first = weights[:cut].astype(np.float32).reshape(width + 1, hidden)
    last = weights[cut:].astype(np.float32).reshape(hidden + 1, n_classes)
    total = np.zeros(1 + weights.size)
    for x, y in blocks:
        h = x @ first
        with np.errstate(over="ignore"):  # exp of a large value is infinite, and the unit's value then 0
            np.exp(np.negative(h, out=h), out=h)
        h += 1
        np.reciprocal(h, out=h)
        out = h @ last[:-1] + last[-1]
        out -= out.max(axis=1, keepdims=True)
        error = np.exp(out)
        sums = error.sum(axis=1, keepdims=True)
        rows = np.arange(len(y))
        total[0] += (np.log(sums[:, 0]) - out[rows, y]).sum(dtype=np.float64)
        error /= sums
        error[rows, y] -= 1
        back = error @ last[:-1].T
        back *= h
        back *= np.subtract(1, h)
        total[1:cut + 1] += (x.T @ back).ravel()
        total[cut + 1:-n_classes] += (h.T @ error).ravel()
        total[-n_classes:] += error.sum(axis=0)
    yield total


def _direction(gradient: np.ndarray, pairs: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The L-BFGS direction from the last changes of the point and of the gradient."""
    d, seen = -gradient, []
    for s, g in reversed(pairs):
        a = (s @ d) / (s @ g)
        d = d - a * g
        seen.append(a)
    if pairs:
        s, g = pairs[-1]
        d = d * ((s @ g) / (g @ g))
    for (s, g), a in zip(pairs, reversed(seen)):
        d = d + (a - (g @ d) / (s @ g)) * s
    return d


def minimize(evaluate: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray, max_iter: int, tol: float) -> np.ndarray:
    """A point of low value by L-BFGS; ``evaluate`` gives the value and the gradient at a point.

    It ends after ``max_iter`` steps, or when the last ten lowered the value by no more than ``tol`` of the first one.
    """
    value, gradient = evaluate(point)
    least, values, pairs = tol * abs(value), deque([value], maxlen=10), deque(maxlen=10)
    for _ in range(max_iter):
        if np.linalg.norm(gradient) <= max(tol * abs(value), 1e-8):
            break
        d = _direction(gradient, pairs)
        slope, step = gradient @ d, 1.0 if pairs else 1 / np.linalg.norm(gradient)
        for _ in range(20):
            new_value, new_gradient = evaluate(point + step * d)
            if new_value <= value + 1e-4 * step * slope:
                break
            # the lowest point of the parabola through both values, within bounds
            step *= min(max(-slope * step / (2 * (new_value - value - slope * step)), 0.1), 0.5)
        else:
            if not pairs:
                break
            pairs.clear()
            continue
        s, g = step * d, new_gradient - gradient
        if s @ g > 1e-10 * (g @ g):
            pairs.append((s, g))
        point, value, gradient = point + s, new_value, new_gradient
        if len(values) == values.maxlen and max(values) - value <= least:
            break
        values.append(value)
    return point


@dataclass(frozen=True)
class NetworkClassifier:
    """A network of sigmoid units between ``layers[0]`` features and ``layers[2]`` classes, fitted to columns features and y."""

    layers: list[int]
    max_iter: int = 100
    seed: int = 11
    tol: float = 1e-6

    def _model(self, row: DataFrame, **weights) -> MultilayerPerceptronClassificationModel:
        """MLlib's model with the given weights, or with the random ones of the seed."""
        return MultilayerPerceptronClassifier(labelCol="y", predictionCol="pred", layers=self.layers, maxIter=0, seed=self.seed,
                                              **weights).fit(row)

    def fit(self, train: DataFrame) -> MultilayerPerceptronClassificationModel:
        layers, row = self.layers, train.limit(1)
        arrays = train.select(vector_to_array("features", "float32").alias("features"), "y")
        packed = arrays.mapInArrow(lambda batches: _row_blocks(batches, layers[0], layers[-1]), "x binary, y binary")
        # kept as numpy arrays: Spark's own pickles of binary columns are slow to read again at each step
        blocks = packed.rdd.map(lambda b: (np.frombuffer(b.x, np.float32).reshape(-1, layers[0] + 1), np.frombuffer(b.y, np.int64)))
        blocks.persist(StorageLevel.MEMORY_AND_DISK)
        n = train.count()

        def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray]:
            total = blocks.mapPartitions(lambda rows: _loss_and_gradient(rows, weights, layers)).reduce(add) / n
            return total[0], total[1:]

        try:
            weights = minimize(evaluate, self._model(row).weights.toArray(), self.max_iter, self.tol)
        finally:
            blocks.unpersist()
        return self._model(row, initialWeights=Vectors.dense(weights))
