"""Exact global positions and running sums without a single-task window.

An ``orderBy`` window with no ``partitionBy`` runs in one task.  Instead, rows are range-bucketed
on the ordering column with boundaries from ``approxQuantile`` (a bounded sketch), the window runs
inside each bucket, and each bucket is shifted by the totals of the buckets before it (a table of
``groups x buckets`` rows).  Equal values always share a bucket, so ties stay together and the
result is exact whatever the boundaries; the boundaries only balance the work.

Callers that rank values with heavy ties (many exact zeros) first aggregate to one row per distinct
value with a count, so a hot value costs one row, then join the positions back.  They store those rows
with ``checkpoint``, because sizes, boundaries, windows and totals each read them."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 20_000


def _bucket_boundaries(df: DataFrame, order_col: str, n_rows: int,
                       rows_per_bucket: int) -> list[float]:
    n_buckets = max(1, min(MAX_BUCKETS, math.ceil(n_rows / rows_per_bucket)))
    if n_buckets == 1:
        return []
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = df.select(F.col(order_col).cast("double").alias("_o")).filter(~F.isnan("_o")) \
        .approxQuantile("_o", probs, 1.0 / (4 * n_buckets))
    return sorted(set(b for b in bounds if b is not None and not math.isnan(b)))


def join_same(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on equal keys, where null equals null."""
    renamed = right.withColumnsRenamed({k: "_same_" + k for k in keys})
    same = [F.col(k).eqNullSafe(F.col("_same_" + k)) for k in keys]
    return left.join(renamed, same).drop(*["_same_" + k for k in keys])


def running_totals(df: DataFrame, order_col: str, sum_cols=(), partition_cols=(),
                   descending: bool = False, tiebreak=(), n_rows: int | None = None,
                   rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Adds ``_index`` (0-based position of the row within ``partition_cols`` in the order of
    ``order_col`` then ``tiebreak``) and ``cum_<c>`` (inclusive running sum) for each of
    ``sum_cols``.  ``order_col`` must be numeric and non-null; NaN sorts last ascending."""
    partition_cols = list(partition_cols)
    sum_cols = list(sum_cols)
    if n_rows is None:
        n_rows = df.count()
    bounds = _bucket_boundaries(df, order_col, n_rows, rows_per_bucket)
    splits = [-math.inf, *bounds, math.inf]
    n_b = len(splits)  # buckets 0 .. n_b - 2 plus the NaN bucket n_b - 1
    if bounds:
        tmp = df.withColumn("_ord_d", F.col(order_col).cast("double"))
        bucketed = Bucketizer(splits=splits, inputCol="_ord_d", outputCol="_bkt",
                              handleInvalid="keep").transform(tmp).drop("_ord_d")
    else:
        bucketed = df.withColumn("_bkt", F.when(F.isnan(F.col(order_col).cast("double")), 1)
                                 .otherwise(0))
    bucket = F.col("_bkt").cast("int")
    bucketed = bucketed.withColumn("_bkt", (F.lit(n_b - 1) - bucket) if descending else bucket)

    def key(c):
        return F.col(c).desc() if descending else F.col(c).asc()

    order = [key(order_col), *[F.col(c).asc() for c in tiebreak]]
    w = (Window.partitionBy(*partition_cols, "_bkt").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = bucketed.withColumn("_lidx", F.row_number().over(w) - 1)
    for c in sum_cols:
        local = local.withColumn(f"_lcum_{c}", F.sum(c).over(w))

    totals = bucketed.groupBy(*partition_cols, "_bkt").agg(
        F.count(F.lit(1)).alias("_bn"), *[F.sum(c).alias(f"_bs_{c}") for c in sum_cols])
    wt = (Window.partitionBy(*partition_cols).orderBy("_bkt")
          .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        *partition_cols, "_bkt",
        F.coalesce(F.sum("_bn").over(wt), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_bs_{c}").over(wt), F.lit(0)).alias(f"_off_{c}") for c in sum_cols])

    out = join_same(local, offsets, [*partition_cols, "_bkt"])
    out = out.withColumn("_index", F.col("_off_n") + F.col("_lidx"))
    for c in sum_cols:
        out = out.withColumn(f"cum_{c}", F.col(f"_off_{c}") + F.col(f"_lcum_{c}"))
    drop = ["_bkt", "_lidx", "_off_n", *[f"_lcum_{c}" for c in sum_cols],
            *[f"_off_{c}" for c in sum_cols]]
    return out.drop(*drop)


def average_ranks(df: DataFrame, value_col: str, group_cols=(), out: str = "rank") -> DataFrame:
    """Adds the 1-based rank of ``value_col`` within ``group_cols``, tied values taking the mean of
    their ranks.  Values are first reduced to distinct ``(group, value, count)`` rows."""
    group_cols = list(group_cols)
    counts = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_cnt")).checkpoint()
    ranked = running_totals(counts, value_col, ["_cnt"], group_cols)
    ranked = ranked.select(*group_cols, value_col,
                           (F.col("cum__cnt") - (F.col("_cnt") - 1) / 2.0).alias(out))
    return join_same(df, ranked, [*group_cols, value_col])
