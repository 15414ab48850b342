"""Sinks: Parquet and CSV writers, and a keyed merge (upsert) into a stored Parquet table.

The merge keeps, per key, the row with the highest version; replaying a batch changes nothing.
The stored table is partitioned by a hash bucket of the key, and a merge rewrites only the
buckets its batch touches (dynamic partition overwrite), reading the old rows of those buckets
with partition pruning.  The merged buckets are staged first, because Spark cannot overwrite a
table it is reading in the same job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slidekit.session import scratch_dir
from slidekit.sources.tables import path_exists

# An overwrite replaces the table, partitions that the new rows lack included, whatever the session says.
WHOLE_TABLE = ("partitionOverwriteMode", "static")


def write_parquet(df: DataFrame, path: str, partition_by=(), mode: str = "overwrite") -> None:
    w = df.write.mode(mode).option(*WHOLE_TABLE)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def kept(df: DataFrame, purpose: str) -> DataFrame:
    """Stores a table below the shared checkpoint folder and returns the stored one.  Spark knows its size, so a small
    one is broadcast in joins and a large one is not."""
    path = scratch_dir(df.sparkSession, purpose)
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str, partition_by=()) -> None:
    """CSV with a header and no index column; array columns are left out (CSV cannot hold
    them) and belong in the Parquet copy."""
    flat = [f.name for f in df.schema.fields if not f.dataType.typeName() in ("array", "map",
                                                                               "struct")]
    w = df.select(*flat).write.mode("overwrite").option(*WHOLE_TABLE).option("header", True)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def write_predictions(df: DataFrame, folder: str, run_col: str = "slide_id") -> None:
    """Scored observations per run: a Parquet copy and CSV with a header, both partitioned by run.

    The predictions are made once: the CSV files come from the Parquet copy.  Rows of a run are brought together first,
    a large run as several parts, so the number of files follows the runs and rows, not runs times tasks."""
    path = os.path.join(folder, "parquet")
    write_parquet(df.hint("rebalance", run_col), path, [run_col])
    write_csv(df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns), os.path.join(folder, "csv"), [run_col])


BUCKET = "_bucket"


def _with_bucket(df: DataFrame, key: str, buckets: int) -> DataFrame:
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int"))


def _latest(df: DataFrame, key: str, order) -> DataFrame:
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def merge_by_key(spark: SparkSession, table: str, batch: DataFrame, key: str, version: str,
                 staging: str, buckets: int = 64, tiebreak=()) -> dict:
    """Upserts ``batch`` into the Parquet table at ``table``: a batch row replaces the stored row
    of its key when its ``version`` is higher (ties keep the stored row unless ``tiebreak``
    columns order them), new keys are inserted.  Returns counts of inserted and updated keys."""
    batch = _with_bucket(batch, key, buckets)
    order = [F.col(version).desc(), *[F.col(c).desc() for c in tiebreak], F.col("_src").asc()]
    incoming = _latest(batch.withColumn("_src", F.lit(1)), key, order)
    exists = path_exists(spark, table)
    if exists:
        touched = [r[BUCKET] for r in incoming.select(BUCKET).distinct().collect()]
        old = spark.read.parquet(table).filter(F.col(BUCKET).isin(touched))
        both = old.withColumn("_src", F.lit(0)).unionByName(incoming, allowMissingColumns=True)
        merged = _latest(both, key, order)
        stats = both.groupBy(key).agg(F.max(F.when(F.col("_src") == 0, 1)).alias("_had"),
                                      F.max(F.when(F.col("_src") == 1, 1)).alias("_new"))
        merged_src = merged.select(key, F.col("_src").alias("_win"))
        st = stats.join(merged_src, key).agg(
            F.count_if(F.col("_had").isNull()).alias("inserted"),
            F.count_if(F.col("_had").isNotNull() & (F.col("_win") == 1)).alias("updated")).first()
        merged.drop("_src").write.mode("overwrite").parquet(staging)
        spark.read.parquet(staging).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(table)
        return {"inserted": st["inserted"], "updated": st["updated"]}
    incoming.drop("_src").write.mode("overwrite").option(*WHOLE_TABLE).partitionBy(BUCKET).parquet(table)
    return {"inserted": spark.read.parquet(table).count(), "updated": 0}


def read_merged(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).drop(BUCKET)
