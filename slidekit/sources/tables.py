"""Readers for the imaging tables of a folder (``<root>/<name>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from slidekit.session import ship_package
from slidekit.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system its path names."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads one table with its declared schema (no inference); column pruning and filters reach
    the Parquet scan."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        ship_package(spark)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def axis_length(self) -> int:
        """Number of positions on the mass axis: the expected length of every spectrum."""
        return self.peak_axis.count()
