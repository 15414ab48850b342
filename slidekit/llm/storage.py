"""Intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slidekit.session import scratch_dir

MAX_SENT_ROWS = 500_000


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes a DataFrame below the shared checkpoint folder and reads it back.

    This cuts the lineage, and later steps do not repeat the work.  The files outlive the executors
    that wrote them.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_small(ids: DataFrame) -> DataFrame:
    """Marks a stored table of a few narrow columns for broadcast if it has at most ``MAX_SENT_ROWS`` rows.
    A larger one is joined by shuffling."""
    return F.broadcast(ids) if ids.count() <= MAX_SENT_ROWS else ids
