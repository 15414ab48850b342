"""Profiling, audit and split jobs over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slidekit.functions.arrays import has_missing, has_negative
from slidekit.functions.status import norm_status
from slidekit.operators.aggregates import (approx_quantiles, class_balance as balance,
                                           exact_quantiles, heatmap_grid as grid,
                                           missing_by_group_and_position, profile)
from slidekit.operators.current import (current_annotations, current_spectra, drop_excluded,
                                        valid_spectra)
from slidekit.operators.split import assign_batches as batches
from slidekit.operators.split import split_groups, split_rows as row_split
from slidekit.plans.common import HIGH_DENSITY, assembled, evaluation_rows, tables


def _lag_seconds(start: str, end: str):
    micros = F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def slide_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile(assembled(spark, root))


def class_balance(spark: SparkSession, root: str, threshold: float = HIGH_DENSITY) -> DataFrame:
    t = tables(spark, root)
    ann = drop_excluded(current_annotations(t.pixels, ["slide_id", "density_cd8"]), t.slides)
    return balance(ann, threshold, "slide_id", "density_cd8")


def _current_densities(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return drop_excluded(current_annotations(t.pixels, ["slide_id", "x", "y", "density_cd8"]),
                         t.slides)


def slide_quantile_99(spark: SparkSession, root: str) -> DataFrame:
    q = exact_quantiles(_current_densities(spark, root), "density_cd8", [0.99])
    return q.select("slide_id", "n", F.col("value").alias("q99"))


def approx_slide_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_quantiles(_current_densities(spark, root), "density_cd8", [0.5, 0.9, 0.99])


def heatmap_grid(spark: SparkSession, root: str) -> DataFrame:
    return grid(_current_densities(spark, root), "density_cd8")


def missing_value_profile(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    spec = current_spectra(t.spectra, t.axis_length(), ["slide_id", "intensities"])
    return missing_by_group_and_position(spec, "intensities")


def duplicate_coordinate_audit(spark: SparkSession, root: str) -> DataFrame:
    """Raster positions held by two or more pixels, with the winning (highest) pixel id.  Each
    listed group is one coordinate, so its id list is bounded by the pixels sharing it."""
    ann = current_annotations(tables(spark, root).pixels, ["slide_id", "x", "y"])
    agg = ann.groupBy("slide_id", "x", "y").agg(
        F.count_distinct("pixel_id").cast("int").alias("n_pixels"),
        F.max("pixel_id").alias("winner_pixel_id"),
        F.array_sort(F.collect_set("pixel_id")).alias("pixel_ids"))
    return agg.filter(F.col("n_pixels") >= 2)


def late_spectra_report(spark: SparkSession, root: str) -> DataFrame:
    s = tables(spark, root).spectra
    lag = _lag_seconds("acq_ts", "load_ts")
    in_utc = F.to_utc_timestamp("acq_ts", F.current_timezone())
    return s.groupBy("slide_id", F.to_date(in_utc).alias("acq_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("load_ts") > F.col("acq_ts") + F.expr("INTERVAL 24 HOURS")).alias("n_late"),
        F.max(lag).alias("max_lag_seconds"))


def quarantine_reason(length: int, known_pixel: str = "_known"):
    """The first matching reason a spectrum row is rejected or suspicious, else ``ok``."""
    c = F.col("intensities")
    return (F.when(c.isNull(), F.lit("null_array"))
            .when(F.size(c) != F.lit(length), F.lit("wrong_length"))
            .when(has_missing(c), F.lit("has_nan"))
            .when(has_negative(c), F.lit("has_negative"))
            .when(~F.coalesce(F.col(known_pixel), F.lit(False)), F.lit("unknown_pixel"))
            .otherwise(F.lit("ok")))


def spectra_quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    known = t.pixels.select("pixel_id").distinct().withColumn("_known", F.lit(True))
    s = t.spectra.join(known, "pixel_id", "left")
    s = s.withColumn("reason", quarantine_reason(t.axis_length()))
    return s.groupBy("slide_id", "reason").agg(F.count(F.lit(1)).alias("n_rows"),
                                               F.count_distinct("pixel_id").alias("n_pixels"))


def slide_acquisition_summary(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    length = t.axis_length()
    pix = t.pixels.groupBy("slide_id").agg(
        F.count_distinct("pixel_id").alias("n_pixels"), F.min("x").alias("min_x"),
        F.max("x").alias("max_x"), F.min("y").alias("min_y"), F.max("y").alias("max_y"))
    spec_all = t.spectra.groupBy("slide_id").agg(
        F.min("acq_ts").alias("first_acq_ts"), F.max("acq_ts").alias("last_acq_ts"),
        F.max(_lag_seconds("acq_ts", "load_ts")).alias("max_lag_seconds"))
    spec_ok = valid_spectra(t.spectra, length).groupBy("slide_id").agg(
        F.count_distinct("pixel_id").alias("n_spectra"))
    s = t.slides.select("slide_id", norm_status("qc_status").alias("qc_status_norm"))
    out = s.join(pix, "slide_id", "left").join(spec_ok, "slide_id", "left") \
        .join(spec_all, "slide_id", "left")
    return out.select("slide_id", "qc_status_norm",
                      F.coalesce("n_pixels", F.lit(0)).cast("long").alias("n_pixels"),
                      F.coalesce("n_spectra", F.lit(0)).cast("long").alias("n_spectra"),
                      "min_x", "max_x", "min_y", "max_y", "first_acq_ts", "last_acq_ts",
                      "max_lag_seconds")


def contaminant_peak_audit(spark: SparkSession, root: str, tol: float = 0.2) -> DataFrame:
    """Nearest contaminant of every axis peak, found as an as-of match in both directions over
    the merged mass order (both inputs are fixed-size reference lists: one row per axis peak and
    per known contaminant), so no pair table is built."""
    t = tables(spark, root)
    masses = t.contaminant_masses.groupBy("mz").agg(F.min("origin").alias("origin"))
    axis = t.peak_axis.select("pos", "peak_name", "mz")
    merged = axis.select("pos", "peak_name", "mz", F.lit(None).cast("double").alias("_c"),
                         F.lit(None).cast("string").alias("_o")).unionByName(
        masses.select(F.lit(None).cast("int").alias("pos"),
                      F.lit(None).cast("string").alias("peak_name"), "mz",
                      F.col("mz").alias("_c"), F.col("origin").alias("_o")))
    order = [F.col("mz"), F.col("pos").asc_nulls_first()]
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.orderBy(*order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    m = merged.select(
        "pos", "peak_name", "mz",
        F.last(F.when(F.col("_c").isNotNull(), F.struct("_c", "_o")), ignorenulls=True)
        .over(before).alias("_lo"),
        F.first(F.when(F.col("_c").isNotNull(), F.struct("_c", "_o")), ignorenulls=True)
        .over(after).alias("_hi"))
    m = m.filter(F.col("pos").isNotNull())
    m = m.select("pos", "peak_name", "mz",
                 F.when(F.col("_lo._c").isNotNull(), F.struct("_lo._c", "_lo._o")).alias("lo"),
                 F.when(F.col("_hi._c").isNotNull(), F.struct("_hi._c", "_hi._o")).alias("hi"))
    d_lo = F.col("mz") - F.col("lo._c")
    d_hi = F.col("hi._c") - F.col("mz")
    use_lo = F.col("hi").isNull() | (F.col("lo").isNotNull() & (d_lo <= d_hi))
    nearest = F.when(use_lo, F.col("lo")).otherwise(F.col("hi"))
    out = m.select("pos", "peak_name", "mz", nearest.alias("n"))
    dist = F.abs(F.col("mz") - F.col("n._c"))
    return out.select("pos", "peak_name", "mz", F.col("n._c").alias("nearest_mz"),
                      F.col("n._o").alias("origin"), dist.alias("distance"),
                      (dist < F.lit(tol)).alias("dropped"))


def align_spectra_to_pixels(spark: SparkSession, root: str, max_unmatched: int | None = None
                            ) -> DataFrame:
    """Per slide, pixels with and without a valid spectrum and spectra without a pixel.  With
    ``max_unmatched`` the job fails when the unmatched total exceeds it."""
    t = tables(spark, root)
    left = t.pixels.groupBy("pixel_id").agg(F.min("slide_id").alias("_ps"))
    right = valid_spectra(t.spectra, t.axis_length()).groupBy("pixel_id").agg(
        F.min("slide_id").alias("_ss"))
    both = left.join(right, "pixel_id", "full")
    out = both.groupBy(F.coalesce("_ps", "_ss").alias("slide_id")).agg(
        F.count_if(F.col("_ps").isNotNull() & F.col("_ss").isNotNull()).alias("n_matched"),
        F.count_if(F.col("_ss").isNull()).alias("n_pixels_only"),
        F.count_if(F.col("_ps").isNull()).alias("n_spectra_only"))
    if max_unmatched is not None:
        tot = out.agg(F.sum(F.col("n_pixels_only") + F.col("n_spectra_only")).alias("u")).first()
        if (tot["u"] or 0) > max_unmatched:
            raise ValueError(f"{tot['u']} unmatched pixels exceed the limit {max_unmatched}")
    return out


def split_rows(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 42,
               rounding: str = "floor") -> DataFrame:
    """Training/validation flags with exactly floor (or ceil) of 10 % as validation."""
    e = evaluation_rows(spark, root).select("pixel_id")
    return row_split(e, fraction, seed, rounding)


def split_slides(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 42
                 ) -> DataFrame:
    return split_groups(assembled(spark, root).select("pixel_id", "slide_id"), fraction, seed)


def assign_batches(spark: SparkSession, root: str, batch_size: int = 2048, epoch: int = 0,
                   seed: int = 42) -> DataFrame:
    return batches(evaluation_rows(spark, root).select("pixel_id"), batch_size, epoch, seed)
