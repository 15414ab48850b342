"""Normalisation of registry strings (QC status, slide ids and file kinds as crawled)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_status(c) -> Column:
    """QC status trimmed of white space and lower-cased."""
    return F.lower(F.trim(_col(c)))


def is_excluded(c) -> Column:
    return norm_status(c) == F.lit("excluded")


def norm_slide_id(c) -> Column:
    """A crawled slide id trimmed and upper-cased, so it matches the registry spelling."""
    return F.upper(F.trim(_col(c)))


def norm_kind(c) -> Column:
    return F.lower(F.trim(_col(c)))
