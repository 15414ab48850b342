"""Target transforms, their inverses and thresholding, as column expressions.

Spark gives NULL for ``sqrt`` and ``log1p`` of out-of-domain values and treats NaN as larger than
every number, so each function guards NaN explicitly to keep NaN as NaN and never as a bound."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRANSFORMS = ("sqrt", "log", "none")


def _nan() -> Column:
    return F.lit(float("nan"))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def transform_target(c, kind: str) -> Column:
    """``sqrt``, ``log`` (meaning ln(1 + y)) or ``none``.  Any other name is an error."""
    c = _col(c)
    if kind == "sqrt":
        return F.when(F.isnan(c), _nan()).otherwise(F.sqrt(c))
    if kind == "log":
        return F.when(F.isnan(c), _nan()).otherwise(F.log1p(c))
    if kind == "none":
        return c
    raise ValueError(f"unknown target transform {kind!r}; expected one of {TRANSFORMS}")


def clip_unit(c) -> Column:
    """Clips to [0, 1]; NULL stays NULL and NaN stays NaN (``least/greatest`` would map NaN to 1)."""
    c = _col(c)
    return (F.when(c.isNull(), F.lit(None).cast("double"))
            .when(F.isnan(c), _nan())
            .when(c < 0, F.lit(0.0))
            .when(c > 1, F.lit(1.0))
            .otherwise(c))


def inverse_target(c, kind: str, clip: bool = False) -> Column:
    """Returns predictions to target units: square for ``sqrt``, e^v - 1 for ``log``, identity for
    ``none``; with ``clip`` the value is first clipped to [0, 1]."""
    c = _col(c)
    if clip:
        c = clip_unit(c)
    if kind == "sqrt":
        return c * c
    if kind == "log":
        return F.when(F.isnan(c), _nan()).otherwise(F.expm1(c))
    if kind == "none":
        return c
    raise ValueError(f"unknown target transform {kind!r}; expected one of {TRANSFORMS}")


def binarize(c, threshold: float) -> Column:
    """1 when the value is strictly above ``threshold``, else 0; NULL for NULL or NaN."""
    c = _col(c)
    return (F.when(c.isNull() | F.isnan(c), F.lit(None).cast("int"))
            .when(c > F.lit(threshold), F.lit(1)).otherwise(F.lit(0)))
