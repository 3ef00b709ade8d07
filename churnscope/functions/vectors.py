"""Dense-vector arithmetic on ``array<float>`` columns, evaluated in double."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _d(x: Column) -> Column:
    return x.cast("double")


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: _d(x) * _d(y)), F.lit(0.0), lambda acc, v: acc + v)


def squared_norm(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + _d(x) * _d(x))


def squared_distance(a: Column, b: Column) -> Column:
    """Squared Euclidean distance; arrays of unequal length give null."""
    diff = F.zip_with(a, b, lambda x, y: (_d(x) - _d(y)) * (_d(x) - _d(y)))
    return F.when(F.size(a) == F.size(b), F.aggregate(diff, F.lit(0.0), lambda acc, v: acc + v))


def cosine(a: Column, b: Column) -> Column:
    """Dot product over the product of norms; null when either norm is zero."""
    denom = F.sqrt(squared_norm(a)) * F.sqrt(squared_norm(b))
    return F.when(denom > 0, dot(a, b) / denom)


def l2_normalize(a: Column) -> Column:
    """Unit-length copy of a vector; the zero vector stays zero."""
    n = F.sqrt(squared_norm(a))
    return F.transform(a, lambda x: F.when(n > 0, (_d(x) / n)).otherwise(F.lit(0.0)).cast("float"))
