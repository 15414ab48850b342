"""Row and column cleaning: exclusion, missing values, annotation filters and contaminant peaks."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slidekit.functions.arrays import gather, has_missing


def exclude_groups(df: DataFrame, groups, column: str = "slide_id") -> DataFrame:
    """Removes rows whose group is in ``groups`` (a list or a one-column DataFrame).  NULL groups
    are kept (``~isin`` alone would drop them); an empty list returns the input."""
    if isinstance(groups, DataFrame):
        g = groups.select(F.col(groups.columns[0]).alias("_g")).distinct()
        return df.join(g, F.col(column) == F.col("_g"), "left_anti")
    groups = list(groups)
    if not groups:
        return df
    return df.filter(F.col(column).isNull() | ~F.col(column).isin(groups))


def drop_incomplete(df: DataFrame, features: str = "features") -> DataFrame:
    """Drops rows with any NULL or NaN feature; the target is not checked."""
    return df.filter(~has_missing(features))


def drop_columns_matching(df: DataFrame, pattern: str) -> DataFrame:
    """Drops every column whose name matches ``pattern`` anywhere (unanchored, case-sensitive)."""
    rx = re.compile(pattern)
    return df.drop(*[c for c in df.columns if rx.search(c)])


def defect_free_by_flag(flag: str = "defects"):
    """Kept when the defect flag is false; a NULL flag is not kept."""
    return F.coalesce(~F.col(flag), F.lit(False))


def defect_free_by_density(col: str = "density_defects", below: float = 0.1):
    """Kept when the defect density is present, not NaN and strictly below ``below``."""
    c = F.col(col)
    return F.coalesce(~F.isnan(c) & (c < F.lit(below)), F.lit(False))


def roi_by_flag(flag: str = "lesion"):
    return F.coalesce(F.col(flag), F.lit(False))


def roi_by_density(col: str = "density_lesion", above: float = 0.5):
    """In the region when the lesion density is present, not NaN and strictly above ``above``
    (Spark orders NaN above every number, so the NaN guard matters)."""
    c = F.col(col)
    return F.coalesce(~F.isnan(c) & (c > F.lit(above)), F.lit(False))


def drop_defects(df: DataFrame, col: str = "defects", below: float = 0.1) -> DataFrame:
    """Keeps clean rows: boolean flag false, or numeric defect density below ``below``."""
    kind = dict(df.dtypes)[col]
    return df.filter(defect_free_by_flag(col) if kind == "boolean"
                     else defect_free_by_density(col, below))


def select_roi(df: DataFrame, col: str = "lesion", above: float = 0.5) -> DataFrame:
    """Keeps region-of-interest rows: boolean flag true, or numeric density above ``above``."""
    kind = dict(df.dtypes)[col]
    return df.filter(roi_by_flag(col) if kind == "boolean" else roi_by_density(col, above))


def contaminant_matches(axis: DataFrame, masses: DataFrame, tol: float = 0.2) -> DataFrame:
    """Axis positions lying strictly within ``tol`` of a contaminant mass.  A band (theta) join of
    two small, fixed-size tables: the axis has one row per peak and the list one row per mass."""
    m = masses.select(F.col("mz").alias("_c")).distinct()
    return (axis.join(m, F.abs(F.col("mz") - F.col("_c")) < F.lit(tol), "left_semi")
            .select("pos"))


def kept_positions(axis: DataFrame, masses: DataFrame, tol: float = 0.2) -> list[int]:
    """Sorted axis positions that survive contaminant removal.  The axis is model-sized (one row
    per feature), so its kept positions are fetched to build the gather expression."""
    kept = axis.join(contaminant_matches(axis, masses, tol), "pos", "left_anti").select("pos")
    return sorted(r["pos"] for r in kept.collect())


def drop_contaminants(df: DataFrame, positions: list[int], features: str = "features",
                      out: str = "features") -> DataFrame:
    """Restricts the feature array to ``positions`` (from :func:`kept_positions`)."""
    return df.withColumn(out, gather(features, positions))
