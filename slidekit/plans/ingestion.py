"""Ingestion jobs: validated current tables written below the shared scratch folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from slidekit.plans.common import LATENT_LENGTH, tables
from slidekit.session import scratch_dir
from slidekit.sources import ingest
from slidekit.sources.tables import table_path


def ingest_spectra(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or scratch_dir(spark, "ingest-spectra")
    t = tables(spark, root)
    return ingest.ingest_spectra(spark, table_path(root, "spectra"), t.axis_length(),
                                 os.path.join(out, "table"), os.path.join(out, "quarantine"))


def ingest_pixel_annotations(spark: SparkSession, root: str, out: str | None = None
                             ) -> DataFrame:
    out = out or scratch_dir(spark, "ingest-pixels")
    return ingest.ingest_pixel_annotations(spark, table_path(root, "pixels"),
                                           os.path.join(out, "table"),
                                           os.path.join(out, "quarantine"))


def ingest_latent_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or scratch_dir(spark, "ingest-latent")
    t = tables(spark, root)
    return ingest.ingest_latent_features(spark, table_path(root, "latent_features"), t.pixels,
                                         LATENT_LENGTH, os.path.join(out, "table"),
                                         os.path.join(out, "quarantine"))
