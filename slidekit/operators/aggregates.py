"""Aggregates over observation frames: profiles, class balance, histograms, quantiles and grids.

Per-group statistics use ``groupBy``/``rollup`` with partial (map-side) aggregation, so shuffles
carry one row per group and task.  Exact order statistics never gather a group into one task: they
go through distinct values and the bucketed running count of :mod:`slidekit.operators.ranks`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slidekit.functions.arrays import count_missing, has_missing
from slidekit.functions.arrays import is_missing as missing
from slidekit.operators.ranks import running_totals


def profile(df: DataFrame, by: str = "slide_id", features: str = "features",
            target: str = "target") -> DataFrame:
    """Per group and overall (group NULL): rows, features per row, missing cells, incomplete rows,
    missing and zero targets."""
    t = F.col(target)
    return (df.rollup(by).agg(
        F.count(F.lit(1)).alias("n_pixels"),
        F.max(F.size(features)).cast("int").alias("n_features"),
        F.sum(count_missing(features)).cast("long").alias("n_missing_cells"),
        F.count_if(has_missing(features)).alias("n_incomplete_rows"),
        F.count_if(missing(t)).alias("n_target_missing"),
        F.count_if(t == F.lit(0.0)).alias("n_target_zero")))


def class_balance(df: DataFrame, threshold: float, by: str = "slide_id",
                  target: str = "target") -> DataFrame:
    """Focal-loss ``alpha`` (share of rows not above the threshold) and ``scale_pos_weight``
    (rows below over rows above; rows equal to the threshold count in neither), per group and
    overall.  Missing targets are ignored."""
    t = F.col(target)
    rows = df.filter(~missing(t))
    agg = rows.rollup(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(t < F.lit(threshold)).alias("n_below"),
        F.count_if(t > F.lit(threshold)).alias("n_above"))
    return agg.select(
        by, "n", "n_below", "n_above",
        ((F.col("n") - F.col("n_above")) / F.col("n")).alias("alpha"),
        F.try_divide(F.col("n_below").cast("double"), F.col("n_above").cast("double"))
        .alias("scale_pos_weight"))


def paired_histogram(df: DataFrame, truth: str, pred: str, n_edges: int = 100,
                     by: str = "subset") -> DataFrame:
    """Counts of ``truth`` and ``pred`` on ``n_edges - 1`` shared equal-width bins from the joint
    minimum to the joint maximum of each ``by`` group; bins are [a, b) except the last, closed.
    When min = max everything falls in bin 0.  Returns ``by, bin, lower, upper, n_truth, n_pred``
    with every bin present."""
    n_bins = n_edges - 1
    long = df.select(by, F.col(truth).alias("_v"), F.lit(1).alias("_is_t")).unionByName(
        df.select(by, F.col(pred).alias("_v"), F.lit(0).alias("_is_t")))
    rng = long.groupBy(by).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(n_bins)
    binned = long.join(rng, by).withColumn(
        "bin",
        F.when(F.col("_hi") == F.col("_lo"), F.lit(0)).otherwise(
            F.least(F.floor((F.col("_v") - F.col("_lo")) / width), F.lit(n_bins - 1)))
        .cast("int"))
    counts = binned.groupBy(by, "bin").agg(F.count_if(F.col("_is_t") == 1).alias("n_truth"),
                                           F.count_if(F.col("_is_t") == 0).alias("n_pred"))
    grid = rng.select(by, "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1)))
                      .alias("bin"))
    w = (F.col("_hi") - F.col("_lo")) / F.lit(n_bins)
    return (grid.join(counts, [by, "bin"], "left").select(
        by, "bin",
        (F.col("_lo") + F.col("bin") * w).alias("lower"),
        F.when(F.col("bin") == n_bins - 1, F.col("_hi"))
        .otherwise(F.col("_lo") + (F.col("bin") + 1) * w).alias("upper"),
        F.coalesce("n_truth", F.lit(0)).cast("long").alias("n_truth"),
        F.coalesce("n_pred", F.lit(0)).cast("long").alias("n_pred")))


def exact_quantiles(df: DataFrame, value: str, qs, group_cols=("slide_id",)) -> DataFrame:
    """Linearly interpolated quantiles per group (h = q (n - 1) between order statistics, as
    NumPy's default).  Missing values are ignored.  Returns ``group..., q, n, value``.

    Distributed: values are reduced to distinct ``(group, value, count)``, positions come from
    the bucketed running count, and the two order statistics around each h are picked by range
    membership, so no group is ever gathered into one task."""
    group_cols = list(group_cols)
    v = F.col(value)
    rows = df.filter(~missing(v)).select(*group_cols, v.cast("double").alias("_v"))
    counts = rows.groupBy(*group_cols, "_v").agg(F.count(F.lit(1)).alias("_c")).checkpoint()
    ranked = running_totals(counts, "_v", ["_c"], group_cols)
    sizes = counts.groupBy(*group_cols).agg(F.sum("_c").alias("n"))
    q_rows = sizes.select(*group_cols, "n", F.explode(F.array(*[F.lit(float(q)) for q in qs]))
                          .alias("q"))
    q_rows = q_rows.withColumn("_h", F.col("q") * (F.col("n") - 1)) \
        .withColumn("_lo", F.floor("_h").cast("long")) \
        .withColumn("_hi", F.least(F.col("_lo") + 1, F.col("n") - 1))
    joined = ranked.join(q_rows, group_cols, "inner")
    start = F.col("cum__c") - F.col("_c")

    def covers(pos):
        return (start <= F.col(pos)) & (F.col(pos) < F.col("cum__c"))

    picked = joined.groupBy(*group_cols, "q", "n", "_h", "_lo").agg(
        F.max(F.when(covers("_lo"), F.col("_v"))).alias("_vlo"),
        F.max(F.when(covers("_hi"), F.col("_v"))).alias("_vhi"))
    frac = F.col("_h") - F.col("_lo")
    return picked.select(*group_cols, "q", "n",
                         (F.col("_vlo") + frac * (F.col("_vhi") - F.col("_vlo"))).alias("value"))


def approx_quantiles(df: DataFrame, value: str, qs, group_cols=("slide_id",),
                     accuracy: int = 10000) -> DataFrame:
    """Per-group quantiles from Spark's bounded quantile sketch (``percentile_approx``): each
    returned value is a data value whose rank is within n / ``accuracy`` of the exact rank.
    Memory per group is bounded by the sketch, not by the group size."""
    group_cols = list(group_cols)
    v = F.col(value)
    rows = df.filter(~missing(v))
    agg = rows.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(v.cast("double"), [float(q) for q in qs], accuracy).alias("_vals"))
    return agg.select(*group_cols, "n", F.posexplode("_vals").alias("_i", "value")).select(
        *group_cols,
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"),
        "n", "value")


def coordinate_winners(df: DataFrame, value_cols, group: str = "slide_id",
                       key: str = "pixel_id") -> DataFrame:
    """One row per ``(group, x, y)``: the values of the row with the highest ``key`` there."""
    best = F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.col(key)).alias("_w")
    return (df.groupBy(group, "x", "y").agg(best, F.max(key).alias(key))
            .select(group, "x", "y", key, *[F.col(f"_w.{c}").alias(c) for c in value_cols]))


def heatmap_grid(df: DataFrame, value: str, group: str = "slide_id",
                 key: str = "pixel_id") -> DataFrame:
    """Per group, one row per grid line y = 0 .. max y with ``values``: an array of max x + 1
    doubles, element x the value at (x, y) (highest key wins), NULL where no row.  Each line
    gathers at most one row per column, so its size is bounded by the image width.  It is put together
    from left to right: before each value stand as many NULLs as there are columns since the last."""
    cells = coordinate_winners(df, [value], group, key).filter("x >= 0")
    lines = cells.groupBy(group, "y").agg(
        F.array_sort(F.collect_list(F.struct("x", F.col(value).cast("double").alias("v")))).alias("_e"))
    extents = df.groupBy(group).agg(F.max("x").alias("_mx"), F.max("y").alias("_my"))
    all_lines = extents.select(group, "_mx", F.explode(F.sequence(F.lit(0), F.col("_my")))
                               .alias("y"))
    gap = F.lit(None).cast("double")

    def up_to(cell, i):
        last = F.coalesce(F.get(F.col("_e"), i - 1)["x"], F.lit(-1))
        return F.concat(F.array_repeat(gap, cell["x"] - last - 1), F.array(cell["v"]))

    filled = F.coalesce(F.flatten(F.transform("_e", up_to)), F.array().cast("array<double>"))
    rest = F.array_repeat(gap, F.col("_mx") - F.coalesce(F.element_at("_e", -1)["x"], F.lit(-1)))
    return all_lines.join(lines, [group, "y"], "left").select(
        group, F.col("y").cast("int").alias("y"), F.concat(filled, rest).alias("values"))


def feature_statistics(df: DataFrame, features: str = "features") -> DataFrame:
    """Per feature position over its non-missing values: count, NaN count, zeros, mean,
    population std, minimum and maximum (NULL when no value).  The explode is consumed by a
    partial aggregate, so each task ships one row per position."""
    e = df.select(F.posexplode(features).alias("pos", "_v"))
    v = F.when(~missing(F.col("_v")), F.col("_v"))
    return e.groupBy("pos").agg(
        F.count(v).alias("n_values"),
        F.count_if(missing(F.col("_v"))).alias("n_nan"),
        F.count_if(F.col("_v") == 0).alias("n_zero"),
        F.avg(v).alias("mean"),
        F.stddev_pop(v).alias("std_pop"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value")).withColumn("pos", F.col("pos").cast("int"))


def missing_by_group_and_position(df: DataFrame, features: str = "features",
                                  group: str = "slide_id") -> DataFrame:
    """``(group, pos)`` pairs with at least one missing value, with their count and the group's
    row count.  Only rows holding a missing value are exploded."""
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("n_rows"))
    bad = df.filter(has_missing(features)).select(group, F.posexplode(features).alias("pos", "_v"))
    nan = bad.filter(missing(F.col("_v"))).groupBy(group, "pos").agg(
        F.count(F.lit(1)).alias("n_nan"))
    return nan.join(sizes, group).select(group, F.col("pos").cast("int").alias("pos"), "n_nan",
                                         "n_rows")
