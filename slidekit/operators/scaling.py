"""Feature scaling: per-group scale without centring, and global standardisation.

Statistics are per feature position: a task adds up each Arrow batch and passes on one row per group
and position, however many rows it reads.  The fitted state is stored, packed into one array per group
(bounded by the feature count) and applied with ``zip_with``.  As its size is then known, a small state
is broadcast and feature rows stay where they are; a large one is joined by a shuffle with AQE skew
splitting (one slide may hold a third of the rows).  Population std, NaN skipped, and a scale of 1
where the std is 0 or undefined (MLlib's ``StandardScaler`` uses the sample std and maps constant
features to 0)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slidekit.session import ship_package
from slidekit.sources.sinks import kept
from slidekit.sources.tables import path_exists


def batch_moments(codes: np.ndarray, arrays: pa.ListArray):
    """For every code and position of a batch: code, position, number of values, mean, squared deviations from
    it, least and greatest value.  Missing values are skipped, and arrays may differ in length."""
    sizes = pc.fill_null(pc.list_value_length(arrays), 0).to_numpy(zero_copy_only=False)
    flat = arrays.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    x = np.full((len(sizes), int(sizes.max(initial=0))), np.nan)
    x[row, at] = flat
    found = []
    for code in np.unique(codes):
        own = x[codes == code][:, :sizes[codes == code].max(initial=0)]
        there = ~np.isnan(own)
        n = there.sum(axis=0)
        mean = np.where(there, own, 0).sum(axis=0) / np.maximum(n, 1)
        found.append(np.stack((np.full(len(n), code), np.arange(len(n)), n, mean,
                               (np.where(there, own - mean, 0) ** 2).sum(axis=0),
                               np.where(there, own, np.inf).min(axis=0, initial=np.inf),
                               np.where(there, own, -np.inf).max(axis=0, initial=-np.inf))))
    return np.concatenate(found, axis=1) if found else np.zeros((7, 0))


def _moments(df: DataFrame, features: str, group: str | None = None) -> DataFrame:
    """``mean`` (NULL without values), ``scale`` and ``n_values`` per position, and per ``group`` if there is one."""
    names = ["pos", "n", "mean", "spread", "least", "greatest"]

    def run(batches):
        for batch in batches:
            own = batch.column(1).dictionary_encode()
            codes = own.indices.fill_null(-1).to_numpy(zero_copy_only=False)
            code, *values = batch_moments(codes, batch.column(0))
            keys = own.dictionary.take(pa.array(code.astype(np.int32), mask=code < 0))
            yield pa.RecordBatch.from_arrays(
                [keys, *[pa.array(v.astype(np.int64) if i < 2 else v) for i, v in enumerate(values)]], ["key", *names])

    ship_package(df.sparkSession)
    key = F.col(group) if group else F.lit(0)
    rows = df.select(features, key.alias("key"))
    parts = rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, pos long, n long, "
                            + ", ".join(f"{c} double" for c in names[2:]))
    n, total = F.sum("n"), F.sum(F.col("n") * F.col("mean"))
    between = F.sum(F.col("n") * F.col("mean") * F.col("mean")) - F.try_divide(total * total, n)
    std = F.sqrt(F.try_divide(F.sum("spread") + F.greatest(between, F.lit(0.0)), n))
    # A constant feature is told by its bounds, as its deviations may be rounding.
    scale = F.when((F.min("least") < F.max("greatest")) & (std > 0), std).otherwise(1.0)
    return parts.groupBy("key", F.col("pos").cast("int").alias("pos")).agg(
        scale.alias("scale"), F.try_divide(total, n).alias("mean"), n.alias("n_values")).withColumnRenamed(
        "key", group or "key")


def fit_group_moments(df: DataFrame, group: str = "slide_id",
                      features: str = "features") -> DataFrame:
    """One row per ``(group, pos)``: ``scale`` (population std of the non-missing values, 1 when 0 or
    undefined), their ``mean`` (NULL without any) and ``n_values``."""
    return _moments(df, features, group)


def fit_group_scales(df: DataFrame, group: str = "slide_id",
                     features: str = "features") -> DataFrame:
    """``scale`` and ``n_values`` of :func:`fit_group_moments` per ``(group, pos)``."""
    return fit_group_moments(df, group, features).drop("mean")


def pack_by_position(df: DataFrame, keys, value: str, out: str) -> DataFrame:
    """Packs ``(keys..., pos, value)`` rows into one array per key, ordered by position."""
    keys = list(keys)
    return df.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col("pos"), F.col(value).alias("v"))))
        .alias("_p")).select(*keys, F.col("_p.v").alias(out))


def apply_group_scales(df: DataFrame, scales: DataFrame, group: str = "slide_id",
                       features: str = "features", out: str = "features") -> DataFrame:
    """Divides each feature by its group's scale; NaN stays NaN.  ``scales`` is the long table of
    :func:`fit_group_scales`.  Rows of groups without scales are dropped; :func:`with_missing_scales`
    adds those."""
    packed = pack_by_position(scales, [group], "scale", "_scales")
    return df.join(packed, group, "inner").withColumn(
        out, F.zip_with(F.col(features), F.col("_scales"), lambda v, s: v / s)).drop("_scales")


def scale_by_group(df: DataFrame, group: str = "slide_id", features: str = "features",
                   scales: DataFrame | None = None) -> DataFrame:
    """Fits (or reuses) per-group scales and applies them."""
    if scales is None:
        scales = kept(fit_group_scales(df, group, features), "scales")
    return apply_group_scales(df, scales, group, features)


def fit_global_moments(df: DataFrame, features: str = "features") -> DataFrame:
    """One row per position: ``mean``, ``std`` (population, 1 when 0 or undefined), ``n_values``."""
    return _moments(df, features).select("pos", F.coalesce("mean", F.lit(0.0)).alias("mean"),
                                         F.col("scale").alias("std"), "n_values")


def apply_global_moments(df: DataFrame, moments: DataFrame, features: str = "features",
                         out: str = "features") -> DataFrame:
    """(v - mean) / std per position; NaN stays NaN.  The packed state is a single row."""
    packed = moments.agg(
        F.array_sort(F.collect_list(F.struct("pos", "mean", "std"))).alias("_p")).select(
        F.col("_p.mean").alias("_means"), F.col("_p.std").alias("_stds"))
    z = F.arrays_zip(F.col(features).alias("v"), F.col("_means").alias("m"),
                     F.col("_stds").alias("s"))
    return (df.join(F.broadcast(packed)).withColumn(
        out, F.transform(z, lambda e: (e["v"] - e["m"]) / e["s"])).drop("_means", "_stds"))


def scale_global(df: DataFrame, features: str = "features",
                 moments: DataFrame | None = None) -> DataFrame:
    if moments is None:
        moments = fit_global_moments(df, features)
    return apply_global_moments(df, moments, features)


def fit_or_load_group_scales(spark: SparkSession, df: DataFrame, store: str, params: str,
                             group: str = "slide_id", features: str = "features") -> DataFrame:
    """Per-group scales kept in a Parquet store partitioned by ``params`` (a key describing the
    fitting parameters and data) and group.  Only groups missing from the store are fitted, in one
    append job whose output is committed atomically, so an interrupted run resumes without
    refitting stored groups.  Returns the stored scales of the groups in ``df``."""
    wanted = df.select(group).distinct()
    stored = _read_store(spark, store, params, group)
    if stored is not None:
        missing = wanted.join(stored.select(group).distinct(), group, "left_anti")
        todo = df.join(missing, group, "left_semi")
    else:
        todo = df
    fitted = fit_group_scales(todo, group, features).withColumn("params", F.lit(params))
    fitted.write.mode("append").partitionBy("params", group).parquet(store)
    return _read_store(spark, store, params, group).join(wanted, group, "left_semi")


def _read_store(spark: SparkSession, store: str, params: str, group: str):
    if not path_exists(spark, store):
        return None
    df = spark.read.schema(f"pos int, scale double, n_values long, params string, {group} string") \
        .parquet(store)
    return df.filter(F.col("params") == F.lit(params)).select(group, "pos", "scale", "n_values")


def with_missing_scales(df: DataFrame, scales: DataFrame, group: str = "slide_id",
                        features: str = "features") -> DataFrame:
    """The given scales, and scales fitted to the rows of ``df`` for groups that have none."""
    unseen = df.join(scales.select(group).distinct(), group, "left_anti")
    return kept(scales.unionByName(fit_group_scales(unseen, group, features)), "scales")
