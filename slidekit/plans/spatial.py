"""Spatial jobs: tiles, canvas padding and augmentation of the slide images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slidekit.functions.arrays import array_log1p
from slidekit.operators.current import current_annotations, drop_excluded
from slidekit.operators.prep import drop_incomplete
from slidekit.operators.scaling import scale_by_group
from slidekit.operators.spatial import augment, center_pad, rasterize
from slidekit.plans.common import assembled, tables

TILE = 64
CANVAS = (1024, 1024)


def current_positions(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return drop_excluded(current_annotations(t.pixels, ["slide_id", "x", "y", "density_cd8"]),
                         t.slides)


def rasterize_tiles(spark: SparkSession, root: str, tile: int = TILE) -> DataFrame:
    """64 x 64 density tiles with a presence mask (feature channels use the same layout via
    ``rasterize(..., channels=...)``)."""
    return rasterize(current_positions(spark, root), "density_cd8", tile=tile)


def center_pad_offsets(spark: SparkSession, root: str) -> DataFrame:
    return center_pad(current_positions(spark, root), CANVAS)


def augment_slides(spark: SparkSession, root: str, seed: int = 42, epoch: int = 0) -> DataFrame:
    """One epoch's randomly flipped and rotated training pixels: scaled log spectra and density
    moved together to their new raster positions."""
    df = drop_incomplete(assembled(spark, root))
    df = scale_by_group(df).withColumn("features", array_log1p("features"))
    moved = augment(df, seed, epoch)
    return moved.select("pixel_id", "slide_id", "x", "y", "features",
                        F.col("target").alias("density_cd8"))
