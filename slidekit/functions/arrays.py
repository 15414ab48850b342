"""Column expressions over feature arrays.  All are built-in Spark expressions, so they stay inside
whole-stage code generation.  NaN and NULL elements are both treated as missing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(v: Column) -> Column:
    """True for a NULL or NaN value."""
    return v.isNull() | F.isnan(v)


def valid_array(c, length: int) -> Column:
    """A non-null array holding exactly ``length`` values (NaN and NULL elements allowed)."""
    c = _col(c)
    return c.isNotNull() & (F.size(c) == F.lit(length))


def has_missing(c) -> Column:
    """True when any element is NULL or NaN.  ``df.dropna()`` does not look inside arrays."""
    return F.exists(_col(c), lambda v: v.isNull() | F.isnan(v))


def has_negative(c) -> Column:
    return F.exists(_col(c), lambda v: v < F.lit(0.0))


def count_missing(c) -> Column:
    return F.size(F.filter(_col(c), lambda v: v.isNull() | F.isnan(v)))


def as_doubles(c) -> Column:
    """Casts every element to double, keeping NaN."""
    return F.transform(_col(c), lambda v: v.cast("double"))


def array_log1p(c) -> Column:
    """ln(1 + v) per element; NaN stays NaN and values at or below -1 become NaN (missing)."""
    return F.transform(
        _col(c),
        lambda v: F.when(v.isNull(), F.lit(None).cast("double"))
        .when(F.isnan(v) | (v <= F.lit(-1.0)), F.lit(float("nan")))
        .otherwise(F.log1p(v.cast("double"))))


def array_sum(c) -> Column:
    """Sum of the elements as a double, left to right."""
    return F.aggregate(_col(c), F.lit(0.0).cast("double"), lambda acc, v: acc + v.cast("double"))


def gather(c, positions: list[int]) -> Column:
    """The elements at the given 0-based positions, in the given order."""
    c = _col(c)
    return F.array(*[c[int(p)] for p in positions]) if positions else F.array().cast("array<double>")
