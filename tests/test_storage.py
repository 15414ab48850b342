"""Stored tables on paths with and without a scheme, and what models do with slides they never saw."""

import tempfile

import pytest
from pyspark.sql import functions as F

from slidekit.operators.metrics import spearman, with_roi_subsets
from slidekit.operators.scaling import (apply_group_scales, fit_group_scales, fit_or_load_group_scales,
                                        with_missing_scales)
from slidekit.sources.sinks import merge_by_key, read_merged, write_parquet, write_predictions
from slidekit.sources.tables import path_exists


@pytest.fixture(params=["", "file://"])
def folder(request):
    return request.param + tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_merge_keeps_stored_rows(spark, folder):
    table = f"{folder}/table"
    assert not path_exists(spark, table)
    first = spark.range(100).select(F.col("id").alias("k"), F.lit(1).alias("v"))
    second = spark.range(50, 150).select(F.col("id").alias("k"), F.lit(2).alias("v"))
    assert merge_by_key(spark, table, first, "k", "v", f"{folder}/s1") == {"inserted": 100, "updated": 0}
    assert merge_by_key(spark, table, second, "k", "v", f"{folder}/s2") == {"inserted": 50, "updated": 50}
    assert merge_by_key(spark, table, second, "k", "v", f"{folder}/s3") == {"inserted": 0, "updated": 0}
    assert {r.v: r["count"] for r in read_merged(spark, table).groupBy("v").count().collect()} == {1: 50, 2: 100}


def test_overwriting_a_table_drops_partitions_that_are_gone(spark, folder):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "slide_id string, v int")
    write_parquet(rows, f"{folder}/t", ["slide_id"])
    write_parquet(rows.filter("v = 1"), f"{folder}/t", ["slide_id"])
    assert [r.slide_id for r in spark.read.parquet(f"{folder}/t").collect()] == ["a"]


def counted(df, seen):
    """The same rows; ``seen`` counts how many are made."""
    def run(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch
    return df.mapInArrow(run, df.schema)


def test_predictions_are_made_once_and_files_follow_runs(spark, folder):
    seen = spark.sparkContext.accumulator(0)
    rows = spark.range(0, 800, 1, 8).selectExpr("id AS pixel_id", "concat('0', id % 5) AS slide_id", "id / 7 AS p", "array(id) AS a")
    write_predictions(counted(rows, seen), folder)
    assert seen.value == 800
    stored, lines = spark.read.schema(rows.schema).parquet(f"{folder}/parquet"), spark.read.option("header", True).schema(
        "pixel_id long, p double, slide_id string").csv(f"{folder}/csv")
    assert len(stored.inputFiles()) == len(lines.inputFiles()) == 5
    assert sorted(stored.select(rows.columns).collect()) == sorted(rows.collect())
    assert sorted(lines.select("pixel_id", "slide_id", "p").collect()) == sorted(rows.drop("a").collect())


def slides(spark, *names):
    return spark.createDataFrame([(n, [float(i), 2.0 * i]) for n in names for i in range(4)],
                                 "slide_id string, features array<double>")


def test_stored_scales_are_kept_and_completed(spark, folder):
    fit_or_load_group_scales(spark, slides(spark, "a"), f"{folder}/s", "p")
    changed = slides(spark, "a").select("slide_id", F.transform("features", lambda v: v * 100).alias("features"))
    got = fit_or_load_group_scales(spark, changed.unionByName(slides(spark, "b")), f"{folder}/s", "p")
    expected = fit_group_scales(slides(spark, "a", "b"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_slides_without_scales_are_scaled_by_their_own_rows(spark):
    df = slides(spark, "a", "b")
    scales = with_missing_scales(df, fit_group_scales(df.filter("slide_id = 'a'")))
    assert apply_group_scales(df, scales).count() == 8
    assert scales.count() == 4


def test_spearman_per_slide_and_overall(spark):
    rows = [("s", 1.0, 1.0, True), ("s", 2.0, 2.0, True), ("s", 3.0, 3.0, True), ("s", 3.0, 4.0, False),
            ("t", 4.0, 3.0, True), ("t", 5.0, 2.0, True), ("t", 6.0, 1.0, True)]
    df = with_roi_subsets(spark.createDataFrame(rows, "slide_id string, a double, b double, roi boolean"))
    got = {(r.subset, r.slide_id): (r.n, r.rho) for r in spearman(df, "a", "b", "slide_id", ["subset"]).collect()}
    assert got["roi", "s"] == (3, pytest.approx(1.0)) and got["roi", "t"] == (3, pytest.approx(-1.0))
    assert got["all", "s"] == (4, pytest.approx(0.9486832980505138))
    overall = df.filter("subset = 'all'").toPandas()
    assert got["all", None] == (7, pytest.approx(overall["a"].rank().corr(overall["b"].rank())))
    assert got["roi", None] == (6, pytest.approx(0.0, abs=1e-12))
