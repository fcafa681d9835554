"""Dense-vector arithmetic on ARRAY<DOUBLE> columns against a small weight vector.

The weight vector has one entry per feature and travels inside the plan as an array literal, so
each row is scored where it lives, with no join or shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def weights_literal(weights: Sequence[float]) -> Column:
    """The weights as one ARRAY<DOUBLE> literal."""
    return F.array(*[F.lit(float(w)) for w in weights]).cast("array<double>")


def dot(features: Column, weights: Sequence[float]) -> Column:
    """Dot product of a feature array with the weights (arrays of equal length)."""
    products = F.zip_with(features, weights_literal(weights), lambda x, w: x * w)
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def logistic_factor(label: Column, margin: Column) -> Column:
    """(1 / (1 + exp(-y * m)) - 1) * y, the per-point scale of the logistic-loss gradient.

    exp overflows to infinity for a large argument, which makes the factor -y; it underflows
    to 0 for a very negative one, which makes the factor 0. Neither raises.
    """
    return (F.lit(1.0) / (F.lit(1.0) + F.exp(-label * margin)) - F.lit(1.0)) * label


def log1p_exp(z: Column) -> Column:
    """log(1 + exp(z)) without overflow: z + log1p(exp(-z)) for positive z."""
    return F.when(z > 0, z + F.log1p(F.exp(-z))).otherwise(F.log1p(F.exp(z)))


def all_finite(values: Column) -> Column:
    """True when no element of the array is null, NaN or infinite."""
    return ~F.exists(
        values,
        lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf"))),
    )
