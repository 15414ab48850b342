"""Shared building blocks of the jobs: the tables of a folder and the standard frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slidekit.functions.arrays import has_missing, is_missing
from slidekit.operators.current import assembled_frame, current_annotations, current_spectra, drop_excluded
from slidekit.sources.tables import Tables

LATENT_LENGTH = 16
HIGH_DENSITY = 0.01


def tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def assembled(spark: SparkSession, root: str, extra_columns=()) -> DataFrame:
    """Current annotation joined to current valid spectrum, excluded slides removed."""
    t = tables(spark, root)
    return assembled_frame(t.pixels, t.spectra, t.slides, t.axis_length(), extra_columns)


def evaluation_rows(spark: SparkSession, root: str, derived=None) -> DataFrame:
    """Assembled rows usable for evaluation, without their spectra: those with a complete spectrum and a present
    target.  ``derived`` maps names to what is needed of a spectrum, as expressions of ``intensities``."""
    t = tables(spark, root)
    known = current_annotations(t.pixels, ["slide_id", "density_cd8", "defects", "lesion"]).filter(
        ~is_missing(F.col("density_cd8")))
    whole = current_spectra(t.spectra, t.axis_length(), [], {"whole": ~has_missing("intensities"), **(derived or {})})
    return drop_excluded(known, t.slides).join(whole.filter("whole"), "pixel_id").select(
        "pixel_id", "slide_id", F.col("density_cd8").alias("target"), F.col("defects").alias("defect"),
        F.col("lesion").alias("roi"), *(derived or {}))
