"""Activation functions and arg-max over array columns, in double precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ACTIVATIONS = ("sigmoid", "softmax", "none")


def as_doubles(x: Column) -> Column:
    return F.transform(x, lambda v: v.cast("double"))


def sigmoid(x: Column) -> Column:
    """Element-wise 1 / (1 + exp(-x)); -1000 gives 0 and 1000 gives 1 without error."""
    return F.transform(x, lambda v: F.lit(1.0) / (F.lit(1.0) + F.exp(-v.cast("double"))))


def softmax(x: Column) -> Column:
    """Numerically stable softmax: exp(x - max) / sum(exp(x - max))."""
    xd = as_doubles(x)
    m = F.array_max(xd)
    e = F.transform(xd, lambda v: F.exp(v - m))
    total = F.aggregate(e, F.lit(0.0), lambda acc, v: acc + v)
    return F.transform(e, lambda v: v / total)


def apply_named(x: Column, name: Column) -> Column:
    """Apply the activation named by a string column; an unknown name raises at run time."""
    return (
        F.when(name == "sigmoid", sigmoid(x))
        .when(name == "softmax", softmax(x))
        .when(name == "none", as_doubles(x))
        .otherwise(F.raise_error(F.concat(F.lit("unknown activation: "), F.coalesce(name, F.lit("null")))))
    )


def argmax(scores: Column) -> Column:
    """1-based position of the largest score; the first wins a tie."""
    return F.array_position(scores, F.array_max(scores)).cast("int")
