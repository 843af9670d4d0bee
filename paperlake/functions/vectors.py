"""Vector arithmetic on ``array<float>`` / ``array<double>`` columns, evaluated in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    """Inner product; null when the lengths differ."""
    prod = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.when(F.size(a) == F.size(b), F.aggregate(prod, F.lit(0.0).cast("double"), lambda s, x: s + x))


def norm(a: Column) -> Column:
    """Euclidean norm."""
    return F.sqrt(F.aggregate(a, F.lit(0.0).cast("double"), lambda s, x: s + x.cast("double") * x.cast("double")))


def is_zero(a: Column) -> Column:
    """True when every value is 0 (an empty vector counts as zero)."""
    return F.forall(a, lambda x: x == 0)


def per_element(a: Column, value: Column) -> Column:
    """``value`` repeated once per element of ``a``.

    Lambdas should read per-row values through ``zip_with`` with this array: an outer
    expression used inside a lambda is evaluated again for every element.
    """
    return F.array_repeat(value, F.size(a))


def unit(a: Column) -> Column:
    """Scale to unit length as ``array<double>``; null for a zero vector."""
    n = norm(a)
    return F.when(n > 0, F.zip_with(a, per_element(a, n), lambda x, d: x.cast("double") / d))


def normalize(a: Column) -> Column:
    """Scale to unit length as ``array<float>``; null for a zero vector."""
    return unit(a).cast("array<float>")
