"""Validated ingestion of instrument and annotation exports.

Exports are read with their declared schema (never inferred), invalid rows go to a quarantine
table with a reason, and the current row per pixel is written as a table partitioned by slide.
Writes replace their output as a whole, so a rerun after a stop produces the same table.  Each
reduction to one row per pixel is a window over ``pixel_id`` (one shuffle on a near-unique key)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slidekit.functions.arrays import count_missing
from slidekit.operators.current import row_hash
from slidekit.sources.schemas import LATENT_FEATURES, PIXELS, SPECTRA
from slidekit.sources.sinks import write_parquet

SPECTRUM_KEYS = ("pixel_id", "slide_id", "acq_ts", "load_ts", "intensities")


def spectrum_reason(length: int):
    """Why a spectrum row cannot be used, or NULL when it is valid."""
    c = F.col("intensities")
    return (F.when(F.col("pixel_id").isNull(), F.lit("null_pixel_id"))
            .when(F.col("slide_id").isNull(), F.lit("null_slide_id"))
            .when(c.isNull(), F.lit("null_array"))
            .when(F.size(c) != F.lit(length), F.lit("wrong_length")))


def current_spectra_with_versions(spectra: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """(kept, rejected).  Kept: one row per pixel, the valid row with the greatest ``load_ts``
    (exact repeats count once) with ``n_versions`` distinct valid rows.  Rejected: invalid rows
    with their reason, and pixels whose distinct valid rows tie on the greatest ``load_ts``."""
    tagged = spectra.withColumn("reason", spectrum_reason(length))
    invalid = tagged.filter(F.col("reason").isNotNull())
    valid = tagged.filter(F.col("reason").isNull()).drop("reason") \
        .withColumn("_h", row_hash(*SPECTRUM_KEYS))
    w = Window.partitionBy("pixel_id")
    valid = valid.withColumn("n_versions", F.size(F.collect_set("_h").over(w)).cast("int")) \
        .withColumn("_max_ts", F.max("load_ts").over(w))
    valid = valid.withColumn("_n_top", F.size(F.collect_set(
        F.when(F.col("load_ts") == F.col("_max_ts"), F.col("_h"))).over(w)))
    top = valid.filter(F.col("load_ts") == F.col("_max_ts")).dropDuplicates(["pixel_id", "_h"])
    kept = top.filter(F.col("_n_top") == 1).select(*SPECTRUM_KEYS, "n_versions")
    tied = top.filter(F.col("_n_top") > 1).select(*SPECTRUM_KEYS).withColumn(
        "reason", F.lit("tied_versions"))
    rejected = invalid.select(*SPECTRUM_KEYS, "reason").unionByName(tied)
    return kept, rejected


def ingest_spectra(spark: SparkSession, source: str, length: int, out: str, quarantine: str
                   ) -> DataFrame:
    """Reads spectrum exports at ``source`` with the declared schema, writes the current
    spectrum per pixel to ``out`` (partitioned by slide) and rejected rows to ``quarantine``."""
    raw = spark.read.schema(SPECTRA).parquet(source)
    kept, rejected = current_spectra_with_versions(raw, length)
    write_parquet(kept, out, partition_by=["slide_id"])
    write_parquet(rejected, quarantine)
    return spark.read.parquet(out).select(*SPECTRUM_KEYS, "n_versions")


ANNOTATION_COLUMNS = ("pixel_id", "slide_id", "x", "y", "density_cd8", "density_defects",
                      "density_lesion", "defects", "lesion", "annot_version", "annotated_at")


def _fraction_ok(c: str):
    v = F.col(c)
    return v.isNull() | F.isnan(v) | ((v >= 0) & (v <= 1))


def current_annotations_validated(pixels: DataFrame) -> DataFrame:
    """One row per pixel: the highest version (copies count once), ``n_versions`` and
    ``is_valid`` (non-negative coordinates, densities in [0, 1] where present)."""
    w = Window.partitionBy("pixel_id")
    ranked = pixels.select(*ANNOTATION_COLUMNS).filter(F.col("pixel_id").isNotNull()) \
        .withColumn("n_versions", F.size(F.collect_set("annot_version").over(w)).cast("int")) \
        .withColumn("_rn", F.row_number().over(w.orderBy(F.col("annot_version").desc())))
    cur = ranked.filter(F.col("_rn") == 1).drop("_rn")
    ok = (F.col("x") >= 0) & (F.col("y") >= 0) & _fraction_ok("density_cd8") & \
        _fraction_ok("density_defects") & _fraction_ok("density_lesion")
    return cur.withColumn("is_valid", F.coalesce(ok, F.lit(False)))


def ingest_pixel_annotations(spark: SparkSession, source: str, out: str, quarantine: str
                             ) -> DataFrame:
    """Writes the current annotation per pixel (partitioned by slide) and the invalid ones to
    ``quarantine``; returns the written table."""
    raw = spark.read.schema(PIXELS).parquet(source)
    cur = current_annotations_validated(raw)
    write_parquet(cur, out, partition_by=["slide_id"])
    table = spark.read.parquet(out)
    write_parquet(table.filter(~F.col("is_valid")), quarantine)
    return table.select(*ANNOTATION_COLUMNS, "n_versions", "is_valid")


def ingest_latent_features(spark: SparkSession, source: str, pixels: DataFrame, length: int,
                           out: str, quarantine: str) -> DataFrame:
    """One row per pixel with a valid latent vector (non-null, ``length`` values; repeats count
    once), its NaN count and whether the pixel is known; invalid rows and pixels with distinct
    valid vectors are quarantined."""
    raw = spark.read.schema(LATENT_FEATURES).parquet(source)
    reason = (F.when(F.col("pixel_id").isNull(), F.lit("null_pixel_id"))
              .when(F.col("latent").isNull(), F.lit("null_array"))
              .when(F.size("latent") != F.lit(length), F.lit("wrong_length")))
    tagged = raw.withColumn("reason", reason)
    valid = tagged.filter(F.col("reason").isNull()).drop("reason").dropDuplicates(
        ["pixel_id", "latent"])
    w = Window.partitionBy("pixel_id")
    valid = valid.withColumn("_n", F.count(F.lit(1)).over(w))
    known = pixels.select("pixel_id").distinct().withColumn("has_pixel", F.lit(True))
    kept = valid.filter(F.col("_n") == 1).join(known, "pixel_id", "left").select(
        "pixel_id", "latent", count_missing("latent").cast("int").alias("n_nan"),
        F.coalesce("has_pixel", F.lit(False)).alias("has_pixel"))
    conflicts = valid.filter(F.col("_n") > 1).select("pixel_id", "latent").withColumn(
        "reason", F.lit("conflicting_vectors"))
    rejected = tagged.filter(F.col("reason").isNotNull()).unionByName(conflicts)
    write_parquet(kept, out)
    write_parquet(rejected, quarantine)
    return spark.read.parquet(out)
