"""Dense-vector arithmetic on array columns, as JVM-side higher-order functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0), lambda acc, x: acc + x)


def norm(a: Column) -> Column:
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def cosine(a: Column, b: Column) -> Column:
    """Cosine similarity; 0 when either vector is zero."""
    na, nb = norm(a), norm(b)
    return F.when((na == 0) | (nb == 0), F.lit(0.0)).otherwise(dot(a, b) / (na * nb))


def scale(a: Column, factor: Column, to_float: bool = False) -> Column:
    return F.transform(a, lambda x: (x.cast("double") * factor).cast("float") if to_float
                       else x.cast("double") * factor)


def unit(a: Column) -> Column:
    """``a`` divided by its length, or zeros for a zero vector."""
    n = norm(a)
    return F.transform(a, lambda x: F.when(n == 0, F.lit(0.0)).otherwise(x.cast("double") / n))


def zeros(dim: int, dtype: str = "double") -> Column:
    return F.array_repeat(F.lit(0.0).cast(dtype), dim)


def sum_arrays(list_col: Column, dim: int) -> Column:
    """Element-wise sum of a list of equal-length arrays (the list of one group)."""
    return F.aggregate(list_col, zeros(dim),
                       lambda acc, v: F.zip_with(acc, v, lambda x, y: x + y.cast("double")))
