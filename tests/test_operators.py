"""Small inputs with known answers, built in the tests, including odd rows (NaN, NULL, ties)."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from slidekit.functions.targets import binarize, inverse_target, transform_target
from slidekit.operators import metrics as M
from slidekit.operators.aggregates import class_balance, exact_quantiles, paired_histogram
from slidekit.operators.prep import contaminant_matches, drop_incomplete
from slidekit.operators.ranks import average_ranks, running_totals
from slidekit.operators.scaling import scale_by_group, scale_global
from slidekit.operators.split import assign_batches, split_groups, split_rows

NAN = float("nan")


def test_scale_by_group_known(spark):
    rows = [(1, "A", [1.0]), (2, "A", [3.0]), (3, "B", [2.0]), (4, "B", [6.0]), (5, "B", [NAN]),
            (6, "C", [5.0]), (7, "C", [5.0])]
    df = spark.createDataFrame(rows, "pixel_id long, slide_id string, features array<double>")
    got = {r["pixel_id"]: r["features"][0] for r in scale_by_group(df).collect()}
    assert got[1] == pytest.approx(1.0) and got[2] == pytest.approx(3.0)
    assert got[3] == pytest.approx(1.0) and got[4] == pytest.approx(3.0)
    assert math.isnan(got[5])
    assert got[6] == 5.0 and got[7] == 5.0


def test_scale_invariant_to_slide_gain(spark):
    rng = np.random.default_rng(1)
    base = rng.random((20, 3))
    rows = [(i, "A", base[i].tolist()) for i in range(20)]
    rows2 = [(i, "A", (base[i] * 7.5).tolist()) for i in range(20)]
    schema = "pixel_id long, slide_id string, features array<double>"
    a = sorted(scale_by_group(spark.createDataFrame(rows, schema)).collect())
    b = sorted(scale_by_group(spark.createDataFrame(rows2, schema)).collect())
    for x, y in zip(a, b):
        assert np.allclose(x["features"], y["features"])


def test_scale_global_law(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=4).tolist() + [1.0]) for i in range(50)]
    out = np.array([r["features"] for r in scale_global(
        spark.createDataFrame(rows, "pixel_id long, features array<double>")).collect()])
    assert np.allclose(out[:, :4].mean(0), 0, atol=1e-9)
    assert np.allclose(out[:, :4].std(0), 1, atol=1e-9)
    assert np.allclose(out[:, 4], 0)


def test_contaminants_strict_band(spark):
    axis = spark.createDataFrame([(0, 100.0), (1, 100.125), (2, 100.25)], "pos int, mz double")
    masses = spark.createDataFrame([(100.0, "x"), (100.0, "x")], "mz double, origin string")
    dropped = sorted(r["pos"] for r in contaminant_matches(axis, masses, 0.25).collect())
    assert dropped == [0, 1]


def test_inverse_target_clip(spark):
    df = spark.createDataFrame([(-0.5,), (0.5,), (2.0,), (NAN,), (None,)], "v double")
    out = df.select(inverse_target("v", "sqrt").alias("a"),
                    inverse_target("v", "sqrt", clip=True).alias("b")).collect()
    assert [r["a"] for r in out[:3]] == [0.25, 0.25, 4.0]
    assert [r["b"] for r in out[:3]] == [0.0, 0.25, 1.0]
    assert math.isnan(out[3]["b"]) and out[4]["b"] is None
    with pytest.raises(ValueError):
        transform_target("v", "cube")


def test_binarize_nan_is_null(spark):
    df = spark.createDataFrame([(0.01,), (0.02,), (NAN,), (None,)], "v double")
    assert [r[0] for r in df.select(binarize("v", 0.01)).collect()] == [0, 1, None, None]


def test_class_balance_known(spark):
    df = spark.createDataFrame([("s", 0.0), ("s", 0.0), ("s", 0.03), ("s", 0.5)],
                               "slide_id string, target double")
    row = class_balance(df, 0.03).filter(F.col("slide_id").isNull()).first()
    assert row["alpha"] == pytest.approx(0.75) and row["scale_pos_weight"] == pytest.approx(2.0)


def test_quantile_known(spark):
    df = spark.createDataFrame([("s", 1.0), ("s", 2.0), ("s", 10.0), ("s", NAN)],
                               "slide_id string, v double")
    assert exact_quantiles(df, "v", [0.99]).first()["value"] == pytest.approx(9.84)


def test_quantile_matches_numpy_with_ties(spark):
    rng = np.random.default_rng(3)
    vals = np.concatenate([np.zeros(40), rng.random(61)])
    df = spark.createDataFrame([("s", float(v)) for v in vals], "slide_id string, v double")
    for q in (0.1, 0.5, 0.99):
        got = exact_quantiles(df, "v", [q]).first()["value"]
        assert got == pytest.approx(np.quantile(vals, q))


def test_running_totals_across_buckets(spark):
    rng = np.random.default_rng(4)
    vals = rng.integers(0, 50, 500)
    df = spark.createDataFrame([(int(i), int(v), 1) for i, v in enumerate(vals)],
                               "id long, v long, c int")
    out = running_totals(df, "v", ["c"], tiebreak=["id"], rows_per_bucket=37).collect()
    order = sorted(range(500), key=lambda i: (vals[i], i))
    pos = {i: k for k, i in enumerate(order)}
    for r in out:
        assert r["_index"] == pos[r["id"]] and r["cum_c"] == pos[r["id"]] + 1


def test_average_ranks_ties(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 2.0), (4, 4.0)], "id long, v double")
    got = {r["id"]: r["rank"] for r in average_ranks(df, "v").collect()}
    assert got == {1: 1.0, 2: 2.5, 3: 2.5, 4: 4.0}


def test_split_sizes_exact_and_partition_free(spark):
    df = spark.range(15).withColumnRenamed("id", "pixel_id")
    assert split_rows(df, 0.1, 7, "floor").filter("is_validation").count() == 1
    assert split_rows(df, 0.1, 7, "ceil").filter("is_validation").count() == 2
    big = spark.range(1003).withColumnRenamed("id", "pixel_id")
    a = {r[0] for r in split_rows(big, 0.1, 5).filter("is_validation").select("pixel_id").collect()}
    b = {r[0] for r in split_rows(big.repartition(3), 0.1, 5).filter("is_validation")
         .select("pixel_id").collect()}
    assert a == b and len(a) == 100


def test_split_groups_whole(spark):
    df = spark.createDataFrame([(i, f"S{i % 12}") for i in range(120)],
                               "pixel_id long, slide_id string")
    out = split_groups(df, 0.1, 42)
    per = out.groupBy("slide_id").agg(F.countDistinct("is_validation").alias("k"),
                                      F.max(F.col("is_validation").cast("int")).alias("v"))
    assert per.filter("k > 1").count() == 0
    assert per.filter("v = 1").count() == 2


def test_assign_batches(spark):
    df = spark.range(5000).withColumnRenamed("id", "pixel_id")
    sizes = sorted((r["batch"], r["count"]) for r in assign_batches(df, 2048, 0)
                   .groupBy("batch").count().collect())
    assert sizes == [(0, 2048), (1, 2048), (2, 904)]
    a = {r["pixel_id"] for r in assign_batches(df, 2048, 0).filter("batch = 0").collect()}
    b = {r["pixel_id"] for r in assign_batches(df, 2048, 1).filter("batch = 0").collect()}
    assert a != b


def test_regression_metrics_known(spark):
    df = spark.createDataFrame([("s", 1.0, 2.0), ("s", 2.0, 4.0), ("s", 10.0, 20.0)],
                               "slide_id string, t double, p double")
    r = M.regression_metrics(df, "t", "p").filter(F.col("slide_id").isNull()).first()
    assert r["mse"] == pytest.approx(35.0) and r["r2"] == pytest.approx(-1.157534, abs=1e-6)


def test_losses_known(spark):
    df = spark.createDataFrame([(0.5, 0.0, 1)], "r double, z double, y int")
    row = df.select(M.huber(F.col("r"), 1.0).alias("h"),
                    M.focal(F.col("z"), F.col("y"), 0.75, 2.0).alias("f")).first()
    assert row["f"] == pytest.approx(0.129965, abs=1e-6)
    two = spark.createDataFrame([(0.5,), (-2.0,)], "r double")
    assert two.select(F.avg(M.huber(F.col("r"), 1.0))).first()[0] == pytest.approx(0.8125)


def test_spearman_known(spark):
    df = spark.createDataFrame([("s", 1.0, 1.0), ("s", 2.0, 3.0), ("s", 2.0, 2.0),
                                ("s", 4.0, 4.0)], "slide_id string, a double, b double")
    r = M.spearman(df, "a", "b", None).first()
    assert r["rho"] == pytest.approx(0.948683, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.051317, abs=1e-6)


def _curve_df(spark, labels, scores):
    return spark.createDataFrame(list(zip(labels, scores)), "y int, s double")


def test_curves_known(spark):
    df = _curve_df(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    assert M.roc_auc(df, "s", "y").first()["auc"] == pytest.approx(0.75)
    pr = M.pr_curve(df, "s", "y").collect()
    assert pr[0]["area"] == pytest.approx(0.791667, abs=1e-6)
    be = M.break_even_threshold(df, "s", "y").first()
    assert be["threshold"] == pytest.approx(0.4)
    cm = M.confusion_matrix(df, "s", "y", be["threshold"]).first()
    assert (cm["tp"], cm["fp"], cm["fn"], cm["tn"]) == (1, 0, 1, 2)
    iou = df.sparkSession.createDataFrame([(1, 0, 1)], "tp long, fp long, fn long").select(
        M.iou_from_counts(F.col("tp"), F.col("fp"), F.col("fn"))).first()[0]
    assert iou == pytest.approx(0.5)


def test_pr_tied_scores(spark):
    df = _curve_df(spark, [1, 0, 1], [0.1, 0.8, 0.8])
    # from recall 0 to 1/2 at mean precision 3/4, then to 1 at 7/12
    assert M.pr_curve(df, "s", "y").first()["area"] == pytest.approx(0.666667, abs=1e-6)


def test_roc_drops_collinear(spark):
    df = _curve_df(spark, [1, 1, 1, 0, 0], [0.9, 0.8, 0.7, 0.2, 0.1])
    pts = sorted((r["fpr"], r["tpr"]) for r in M.roc_curve(df, "s", "y").collect())
    assert pts == [(0.0, 0.0), (0.0, 1.0), (1.0, 1.0)]


def test_approx_auc_close(spark):
    rng = np.random.default_rng(5)
    y = rng.integers(0, 2, 4000)
    s = np.round(rng.normal(y * 0.8, 1.0), 3)
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(y, s)], "y int, s double")
    exact = M.roc_auc(df, "s", "y").first()["auc"]
    approx = M.approx_roc_auc(df, "s", "y", n_bins=200).first()["auc"]
    assert abs(exact - approx) <= 0.005


def test_approx_auc_of_subsets(spark):
    rng = np.random.default_rng(6)
    rows = [("wide", int(y), float(np.round(rng.normal(y * 50, 60), 1))) for y in rng.integers(0, 2, 2000)]
    rows += [("narrow", int(y), float(np.round(rng.normal(y / 1000, 0.001), 4)))
             for y in rng.integers(0, 2, 2000)]
    rows += [("one class", 1, 0.5), ("one class", 1, 0.7)]
    df = spark.createDataFrame(rows, "part string, y int, s double")
    exact = {r["part"]: r for r in M.roc_auc(df, "s", "y", ["part"]).collect()}
    approx = {r["part"]: r for r in M.approx_roc_auc(df, "s", "y", 200, subset_cols=["part"]).collect()}
    assert exact.keys() == approx.keys() and approx["one class"]["auc"] is None
    for part, row in approx.items():
        assert (row["n_pos"], row["n_neg"]) == (exact[part]["n_pos"], exact[part]["n_neg"])
        assert row["auc"] is None or abs(row["auc"] - exact[part]["auc"]) <= 0.005
    no_negatives = df.filter("part = 'one class'")
    assert M.approx_roc_auc(no_negatives, "s", "y").first()["auc"] is None


def test_classification_report_zero_division(spark):
    cm = spark.createDataFrame([("all", 0, 0, 3, 5)], "subset string, tp long, fp long, fn long, "
                                                      "tn long")
    rep = {r["class"]: r for r in M.classification_report(cm).collect()}
    assert rep["High"]["precision"] == 0.0 and rep["High"]["f1"] == 0.0
    assert rep["accuracy"]["f1"] == pytest.approx(5 / 8) and rep["accuracy"]["support"] == 8


def test_paired_histogram_degenerate(spark):
    df = spark.createDataFrame([("all", 1.0, 1.0), ("all", 1.0, 1.0)],
                               "subset string, t double, p double")
    out = paired_histogram(df, "t", "p").filter("bin = 0").first()
    assert out["n_truth"] == 2 and out["n_pred"] == 2


def test_drop_incomplete_inside_arrays(spark):
    df = spark.createDataFrame([([1.0, NAN],), ([1.0, None],), ([1.0, 2.0],)],
                               "features array<double>")
    assert drop_incomplete(df).count() == 1
