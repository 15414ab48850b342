"""Reproducible splits and mini-batch assignment.

Membership is a function of a seed and the row key alone (a 64-bit hash), so a split does not
depend on partitioning, and sizes are exact: the k-th smallest hash is found with the bucketed
running count of :mod:`slidekit.operators.ranks` over the two narrow key columns, and rows are
then flagged by comparison with it, without a join back.  The key columns are stored once, as
ranking reads them several times."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slidekit.operators.ranks import running_totals


def seeded_hash(seed: int, *cols) -> "F.Column":
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def validation_size(n: int, fraction: float, rounding: str) -> int:
    if rounding == "floor":
        return int(math.floor(fraction * n + 1e-9))
    if rounding == "ceil":
        return int(math.ceil(fraction * n - 1e-9))
    raise ValueError(f"rounding must be 'floor' or 'ceil', not {rounding!r}")


def split_rows(df: DataFrame, fraction: float = 0.1, seed: int = 42, rounding: str = "floor",
               key: str = "pixel_id", out: str = "is_validation") -> DataFrame:
    """Flags exactly floor (or ceil) of ``fraction * n`` rows as validation: those with the
    smallest ``(hash(seed, key), key)``."""
    keyed = df.select(key, seeded_hash(seed, key).alias("_h")).checkpoint()
    n = keyed.count()
    k = validation_size(n, fraction, rounding)
    if k <= 0:
        return df.withColumn(out, F.lit(False))
    ranked = running_totals(keyed, "_h", tiebreak=[key], n_rows=n)
    cut = ranked.filter(F.col("_index") == k - 1).select("_h", key).first()
    h = seeded_hash(seed, key)
    return df.withColumn(out, (h < F.lit(cut["_h"]))
                         | ((h == F.lit(cut["_h"])) & (F.col(key) <= F.lit(cut[key]))))


def split_groups(df: DataFrame, fraction: float = 0.1, seed: int = 42, group: str = "slide_id",
                 out: str = "is_validation") -> DataFrame:
    """Holds out whole groups: ceil(fraction * g) of the g distinct groups, those with the smallest
    ``hash(seed, group)``; every row of a group shares its flag."""
    groups = df.select(group).distinct().filter(F.col(group).isNotNull())
    flagged = split_rows(groups, fraction, seed, "ceil", key=group, out=out)
    return df.join(flagged, group, "left").withColumn(out, F.coalesce(F.col(out), F.lit(False)))


def assign_batches(df: DataFrame, batch_size: int, epoch: int, seed: int = 42,
                   key: str = "pixel_id", out: str = "batch") -> DataFrame:
    """Assigns each row to a 0-based mini-batch of ``batch_size`` rows for one epoch; the order is
    a hash of ``(seed, epoch, key)`` and the last batch keeps the remainder.  Returns
    ``key, batch``."""
    keyed = df.select(key, seeded_hash(seed, F.lit(int(epoch)), key).alias("_h")).checkpoint()
    ranked = running_totals(keyed, "_h", tiebreak=[key])
    return ranked.select(key, F.floor(F.col("_index") / F.lit(batch_size)).cast("int").alias(out))
