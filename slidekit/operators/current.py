"""Current rows: the annotation and spectrum in force for each pixel, and the assembled frame.

Both reductions are a ``row_number`` window over ``pixel_id`` kept at rank 1: one shuffle keyed on
``pixel_id`` (a near-unique key, so it cannot be skewed) and one sort, and only the requested
columns are read.  The two results come out hash-partitioned on the same key, so the join between
them needs no further exchange."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slidekit.functions.arrays import as_doubles, valid_array
from slidekit.functions.status import is_excluded

ANNOTATION_COLUMNS = ("slide_id", "x", "y", "density_cd8", "density_defects", "density_lesion",
                      "defects", "lesion", "density_microdissection_1",
                      "density_microdissection_2", "annotated_at")


def latest_per_key(df: DataFrame, key: str, order) -> DataFrame:
    """Keeps, per ``key``, the first row under the descending order ``order`` (a list of
    columns, most significant first)."""
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc() if isinstance(c, str) else c
                                          for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def current_annotations(pixels: DataFrame, columns=None, with_versions: bool = False) -> DataFrame:
    """One row per ``pixel_id``: the row with the highest ``annot_version`` (rows equal in pixel
    and version are copies).  With ``with_versions`` adds ``n_versions``, the number of distinct
    versions seen for the pixel."""
    cols = [c for c in (columns or ANNOTATION_COLUMNS) if c in pixels.columns]
    df = pixels.select("pixel_id", *cols, "annot_version").filter(F.col("pixel_id").isNotNull())
    if with_versions:
        w = Window.partitionBy("pixel_id")
        df = df.withColumn("n_versions",
                           F.size(F.collect_set("annot_version").over(w)).cast("int"))
    return latest_per_key(df, "pixel_id", ["annot_version"])


def valid_spectra(spectra: DataFrame, length: int, column: str = "intensities") -> DataFrame:
    """Rows whose keys are present and whose array is non-null with exactly ``length`` values."""
    return spectra.filter(F.col("pixel_id").isNotNull() & F.col("slide_id").isNotNull()
                          & valid_array(column, length))


def row_hash(*cols) -> "F.Column":
    """A 64-bit content hash of a row, used to tell distinct rows apart and break ties."""
    return F.xxhash64(*[F.col(c) for c in cols])


SPECTRUM_COLUMNS = ("slide_id", "acq_ts", "load_ts", "intensities")


def current_spectra(spectra: DataFrame, length: int, columns=SPECTRUM_COLUMNS, derived=None) -> DataFrame:
    """One row per pixel: its valid spectrum with the greatest ``load_ts``.  Ties on ``load_ts``
    between distinct rows are broken deterministically by the row content hash.

    ``derived`` maps names to expressions of a row.  They are computed where the row is read, so a job that
    needs a sum or a flag of each spectrum does not send whole spectra through the shuffle."""
    cols = list(dict.fromkeys(["load_ts", *columns]))
    df = valid_spectra(spectra, length).withColumn(
        "_h", row_hash("pixel_id", "slide_id", "acq_ts", "load_ts", "intensities"))
    values = [value.alias(name) for name, value in (derived or {}).items()]
    return latest_per_key(df.select("pixel_id", *cols, *values, "_h"), "pixel_id",
                          ["load_ts", "_h"]).drop("_h")


def excluded_slides(slides: DataFrame) -> DataFrame:
    """Slide ids whose QC status, trimmed and case-folded, is ``excluded``."""
    return slides.filter(is_excluded("qc_status")).select("slide_id").distinct()


def drop_excluded(df: DataFrame, slides: DataFrame, column: str = "slide_id") -> DataFrame:
    """Removes rows of excluded slides.  Rows with a NULL or unregistered slide id are kept.  The
    excluded set is a filtered registry (one row per slide), so the anti join is planned as a
    broadcast whenever its measured size is under the broadcast threshold."""
    ex = excluded_slides(slides).withColumnRenamed("slide_id", "_ex_slide")
    return df.join(ex, F.col(column) == F.col("_ex_slide"), "left_anti")


def assembled_frame(pixels: DataFrame, spectra: DataFrame, slides: DataFrame, length: int,
                    extra_columns=()) -> DataFrame:
    """The canonical modelling frame: current annotation joined to current valid spectrum on
    ``pixel_id``, excluded slides removed.  Columns ``pixel_id, slide_id, x, y, features
    (array<double>, NaN kept), target, defect, roi`` and any requested annotation columns."""
    ann = current_annotations(pixels, ["slide_id", "x", "y", "density_cd8", "defects", "lesion",
                                       *extra_columns])
    spec = current_spectra(spectra, length, ["intensities"]).select("pixel_id", "intensities")
    joined = drop_excluded(ann, slides).join(spec, "pixel_id", "inner")
    return joined.select(
        "pixel_id", "slide_id", "x", "y",
        as_doubles("intensities").alias("features"),
        F.col("density_cd8").alias("target"),
        F.col("defects").alias("defect"),
        F.col("lesion").alias("roi"),
        *[F.col(c) for c in extra_columns])


def current_latent(latent: DataFrame, length: int) -> DataFrame:
    """One row per pixel with a valid latent vector (repeated rows are identical)."""
    ok = latent.filter(F.col("pixel_id").isNotNull() & valid_array("latent", length))
    return latest_per_key(ok.withColumn("_h", row_hash("pixel_id", "latent")), "pixel_id",
                          ["_h"]).drop("_h")
