"""Jobs that build and clean the modelling frames.  Each takes ``(spark, root)``, where ``root``
is a folder holding the tables as ``<name>.parquet``, and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slidekit.functions.arrays import array_log1p, as_doubles, has_missing
from slidekit.functions.arrays import is_missing
from slidekit.functions.targets import binarize, transform_target as target_transform
from slidekit.operators.aggregates import feature_statistics
from slidekit.operators.current import (current_annotations, current_latent, current_spectra,
                                        drop_excluded)
from slidekit.operators.prep import (defect_free_by_density, defect_free_by_flag,
                                     drop_columns_matching, drop_contaminants, drop_incomplete,
                                     kept_positions, roi_by_density, roi_by_flag)
from slidekit.operators.scaling import (fit_group_scales, fit_or_load_group_scales, scale_by_group,
                                        scale_global as standardize)
from slidekit.operators.split import split_rows
from slidekit.plans.common import HIGH_DENSITY, LATENT_LENGTH, assembled, tables
from slidekit.session import scratch_dir
from slidekit.sources.sinks import write_parquet


def assemble_observations(spark: SparkSession, root: str) -> DataFrame:
    """The canonical modelling frame, one row per current pixel annotation with a spectrum."""
    return assembled(spark, root)


def exclude_slides(spark: SparkSession, root: str) -> DataFrame:
    """Every pixels row (all versions and repeats) outside the excluded slides."""
    t = tables(spark, root)
    return drop_excluded(t.pixels.select("pixel_id", "slide_id", "annot_version"), t.slides)


def drop_incomplete_spectra(spark: SparkSession, root: str) -> DataFrame:
    """Current valid spectra without any missing value."""
    t = tables(spark, root)
    whole = {"whole": ~has_missing("intensities")}
    return current_spectra(t.spectra, t.axis_length(), ["slide_id", "load_ts"], whole).filter("whole").drop("whole") \
        .select("pixel_id", "slide_id", "load_ts")


def drop_annotation_columns(spark: SparkSession, root: str,
                            pattern: str = "density_microdissection_") -> DataFrame:
    """All pixels rows with the columns matching ``pattern`` removed."""
    return drop_columns_matching(tables(spark, root).pixels, pattern)


def drop_defect_pixels(spark: SparkSession, root: str) -> DataFrame:
    """Both forms of the defect filter for each current annotation."""
    ann = current_annotations(tables(spark, root).pixels, ["defects", "density_defects"])
    return ann.select("pixel_id", defect_free_by_flag().alias("flag_kept"),
                      defect_free_by_density().alias("density_kept"))


def select_roi_pixels(spark: SparkSession, root: str) -> DataFrame:
    """Current pixels in the region of interest by the lesion flag or the lesion density."""
    ann = current_annotations(tables(spark, root).pixels, ["slide_id", "lesion", "density_lesion"])
    out = ann.select("pixel_id", "slide_id", roi_by_flag().alias("by_flag"),
                     roi_by_density().alias("by_density"))
    return out.filter(F.col("by_flag") | F.col("by_density"))


def drop_contaminant_peaks(spark: SparkSession, root: str, tol: float = 0.2) -> DataFrame:
    """Current valid spectra restricted to the peaks away from every contaminant mass."""
    t = tables(spark, root)
    keep = kept_positions(t.peak_axis, t.contaminant_masses, tol)
    spec = current_spectra(t.spectra, t.axis_length(), ["intensities"])
    spec = spec.withColumn("features", as_doubles("intensities"))
    return drop_contaminants(spec, keep).select("pixel_id", "features",
                                                F.lit(len(keep)).alias("n_kept"))


def log1p_features(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    spec = current_spectra(t.spectra, t.axis_length(), ["intensities"])
    return spec.select("pixel_id", array_log1p("intensities").alias("features"))


def transform_target(spark: SparkSession, root: str) -> DataFrame:
    ann = current_annotations(tables(spark, root).pixels, ["density_cd8"])
    d = F.col("density_cd8")
    return ann.select("pixel_id", target_transform(d, "sqrt").alias("t_sqrt"),
                      target_transform(d, "log").alias("t_log"),
                      target_transform(d, "none").alias("t_none"))


def binarize_target(spark: SparkSession, root: str, threshold: float = HIGH_DENSITY) -> DataFrame:
    ann = current_annotations(tables(spark, root).pixels, ["density_cd8"])
    return ann.select("pixel_id", binarize("density_cd8", threshold).alias("label"))


def latent_frame(spark: SparkSession, root: str, threshold: float = HIGH_DENSITY) -> DataFrame:
    """Current annotation joined to its latent vector, excluded slides removed, rows with a
    missing latent value or target dropped, with the 0/1 high-density label."""
    t = tables(spark, root)
    ann = drop_excluded(current_annotations(t.pixels, ["slide_id", "x", "y", "density_cd8",
                                                        "defects", "lesion"]), t.slides)
    lat = current_latent(t.latent_features, LATENT_LENGTH)
    df = ann.join(lat, "pixel_id", "inner")
    df = df.filter(~has_missing("latent") & ~is_missing(F.col("density_cd8")))
    return df.select("pixel_id", "slide_id", "x", "y", as_doubles("latent").alias("features"),
                     F.col("density_cd8").alias("target"),
                     binarize("density_cd8", threshold).alias("label"),
                     F.col("lesion").alias("roi"), F.col("defects").alias("defect"))


def latent_feature_frame(spark: SparkSession, root: str) -> DataFrame:
    return latent_frame(spark, root).select("pixel_id", "slide_id", "features", "label", "roi")


def scale_by_slide(spark: SparkSession, root: str) -> DataFrame:
    """Assembled features divided by their per-slide, per-peak population std."""
    return scale_by_group(assembled(spark, root)).select("pixel_id", "slide_id", "features")


def scale_global(spark: SparkSession, root: str) -> DataFrame:
    """Assembled features standardised by global per-peak mean and population std."""
    return standardize(assembled(spark, root)).select("pixel_id", "features")


def peak_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Per mass-axis peak statistics over the assembled spectra."""
    t = tables(spark, root)
    stats = feature_statistics(assembled(spark, root))
    return t.peak_axis.select("pos", "mz").join(stats, "pos", "left").select(
        "pos", "mz", F.coalesce("n_values", F.lit(0)).alias("n_values"),
        F.coalesce("n_nan", F.lit(0)).alias("n_nan"), F.coalesce("n_zero", F.lit(0)).alias("n_zero"),
        "mean", "std_pop", "min_value", "max_value")


def prepared_frame(df: DataFrame, scales: DataFrame | None = None, fraction: float = 0.1,
                   seed: int = 42, target: str = "sqrt", rounding: str = "floor",
                   scale: bool = True, log1p: bool = True) -> DataFrame:
    """Preparation in the reference order: per-slide scale (fitted on all rows of the slide, or
    the given stored scales), drop incomplete rows, ln(1 + v), transform the target, drop rows
    with a missing target, split off the validation rows."""
    return split_rows(training_rows(df, scales, target, scale, log1p), fraction, seed, rounding)


def training_rows(df: DataFrame, scales: DataFrame | None = None, target: str = "sqrt", scale: bool = True,
                  log1p: bool = True) -> DataFrame:
    """The rows of :func:`prepared_frame` without its split."""
    if scale:
        df = scale_by_group(df, scales=scales)
    df = drop_incomplete(df)
    if log1p:
        df = df.withColumn("features", array_log1p("features"))
    df = df.withColumn("label", target_transform("target", target))
    return df.filter(~is_missing(F.col("label")))


def prepare_training_frame(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The model-ready frame: scaled, complete, log-transformed, sqrt target, split.  The per-slide
    scales are kept in ``store``, for scoring."""
    frame = assembled(spark, root)
    path = f"{store or scratch_dir(spark, 'training-frame')}/scales"
    write_parquet(fit_group_scales(frame), path)
    return prepared_frame(frame, spark.read.parquet(path)).select(
        "pixel_id", "slide_id", "features", "label", "is_validation")


def fit_or_load_slide_scales(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The stored per-slide, per-peak scale table; fits only slides missing from the store."""
    t = tables(spark, root)
    spec = drop_excluded(current_spectra(t.spectra, t.axis_length(), ["slide_id", "intensities"]),
                         t.slides)
    spec = spec.withColumn("features", as_doubles("intensities"))
    store = store or scratch_dir(spark, "slide-scales")
    params = "std=population;center=false;missing=skip;rows=current_valid_spectra"
    return fit_or_load_group_scales(spark, spec, store, params).select(
        "slide_id", "pos", "scale", "n_values")
