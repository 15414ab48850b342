"""Training and scoring jobs for the dense models (linear, MLP regressor, MLP classifier).

Each training job prepares its frame with the DataFrame operators, trains with the data-parallel
trainer, stores the weights and any preparation state (scales) under ``store``, and returns the
per-epoch history.  Scoring jobs load that state (training first when the store is empty),
score with a vectorised Arrow map and write their outputs and reports next to the model."""

from __future__ import annotations

import os
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slidekit.functions.arrays import array_log1p, has_missing
from slidekit.functions.arrays import is_missing
from slidekit.functions.targets import inverse_target, transform_target
from slidekit.models.dense import DenseModel, fit_dense, history_frame
from slidekit.models.nets import funnel_widths
from slidekit.models.trainer import TrainConfig
from slidekit.operators import metrics as M
from slidekit.operators.aggregates import class_balance, exact_quantiles, paired_histogram
from slidekit.operators.grams import descend, group_moments, standardised
from slidekit.operators.prep import drop_incomplete
from slidekit.operators.scaling import (apply_global_moments, apply_group_scales,
                                        fit_global_moments, fit_group_scales,
                                        with_missing_scales)
from slidekit.operators.split import split_rows
from slidekit.plans.common import HIGH_DENSITY, assembled, tables
from slidekit.plans.frames import latent_frame
from slidekit.plans.reports import keep_predictions
from slidekit.session import scratch_dir
from slidekit.sources.folders import scorable_slides
from slidekit.sources.sinks import write_csv, write_parquet
from slidekit.sources.tables import path_exists


# --- linear -----------------------------------------------------------------------------

def linear_frame(spark: SparkSession, root: str, moments: DataFrame | None = None):
    """Complete rows with a present target, features standardised globally."""
    df = assembled(spark, root)
    df = df.filter(~has_missing("features") & ~is_missing(F.col("target")))
    if moments is None:
        moments = fit_global_moments(df)
    return apply_global_moments(df, moments).withColumn("label", F.col("target")), moments


def train_linear_density_model(spark: SparkSession, root: str, store: str | None = None, epochs: int = 100,
                               rate: float = 0.01) -> DataFrame:
    """One affine layer on standardised spectra, squared error, floor(10 %) held out.  Stores the weights, the
    global moments and a three-row preview scored by the reloaded model.

    All epochs follow from the second moments of the training and the held-out rows, which one pass collects."""
    store = store or scratch_dir(spark, "linear")
    df = assembled(spark, root)
    df = split_rows(df.filter(~has_missing("features") & ~is_missing(F.col("target"))), 0.1, 42, "floor")
    d = tables(spark, root).axis_length()
    parts = {r["is_validation"]: np.array(r["moments"]).reshape(d + 2, d + 2)
             for r in group_moments(df, "is_validation", d, label="target").collect()}
    train, held_out = (parts.get(flag, np.zeros((d + 2, d + 2))) for flag in (False, True))
    n, total = max(train[0, 0] + held_out[0, 0], 1.0), train + held_out
    mean, square = total[0, 1:-1] / n, np.diag(total)[1:-1] / n
    spread = square - mean**2
    std = np.sqrt(np.where(spread > 1e-12 * square, spread, 1.0))
    w, history = descend(standardised(train, mean, std), standardised(held_out, mean, std), epochs, rate)
    DenseModel([d, 1], np.append(w[1:], w[0])).save(spark, os.path.join(store, "model"))
    moments = spark.createDataFrame([(i, float(mean[i]), float(std[i]), int(n)) for i in range(d)],
                                    "pos int, mean double, std double, n_values long")
    write_parquet(moments, os.path.join(store, "moments"))
    reloaded = DenseModel.load(spark, os.path.join(store, "model"))
    preview = reloaded.transform(apply_global_moments(df.select("pixel_id", "features", "target").limit(3), moments))
    write_parquet(preview.drop("features"), os.path.join(store, "preview"))
    return spark.createDataFrame([(i, *losses) for i, losses in enumerate(history)],
                                 "epoch int, train_loss double, val_loss double")


def score_linear_density_model(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Scores complete rows with the stored weights and moments, and writes the reports of a regressor."""
    model = DenseModel.load(spark, os.path.join(store, "model"))
    rows, _ = linear_frame(spark, root, spark.read.parquet(os.path.join(store, "moments")))
    out = model.transform(rows, out="predicted_density_cd8").select(
        "pixel_id", "slide_id", "x", "y", F.col("target").alias("density_cd8"), "predicted_density_cd8", "defect", "roi")
    folder = os.path.join(store, "scoring")
    out = keep_predictions(spark, root, out, folder, "linear")
    write_regression_reports(out, folder)
    return out.drop("defect", "roi")


# --- MLP regressor ----------------------------------------------------------------------

MLP_REGRESSOR = TrainConfig(loss="huber", loss_params={"delta": 10.0}, lr=0.1,
                            weight_decay=1e-4, batch_size=2048, max_epochs=1000, patience=30,
                            min_delta=1e-8, plateau_factor=0.2, plateau_patience=5)


def regressor_rows(df: DataFrame, scales: DataFrame) -> DataFrame:
    """Preparation of the regressor: per-slide scale with the given scales, drop incomplete
    rows, ln(1 + v)."""
    df = apply_group_scales(df, scales)
    df = drop_incomplete(df)
    return df.withColumn("features", array_log1p("features"))


def train_mlp_density_regressor(spark: SparkSession, root: str, store: str | None = None,
                                config: TrainConfig = MLP_REGRESSOR) -> DataFrame:
    """Funnel MLP (512/256/128, dropout 0.2) with Huber loss on sqrt(density)."""
    store = store or scratch_dir(spark, "mlp-regressor")
    frame = assembled(spark, root)
    scales = fit_group_scales(frame)
    write_parquet(scales, os.path.join(store, "scales"))
    scales = spark.read.parquet(os.path.join(store, "scales"))
    df = regressor_rows(frame, scales)
    df = df.withColumn("label", transform_target("target", "sqrt"))
    df = split_rows(df.filter(~is_missing(F.col("label"))), 0.1, 42, "floor")
    d = tables(spark, root).axis_length()
    model, result = fit_dense(df, funnel_widths(d), config, dropout=0.2)
    model.save(spark, os.path.join(store, "model"))
    hist = history_frame(spark, result, "r2")
    write_parquet(hist, os.path.join(store, "history"))
    return hist.select("epoch", "train_loss", "val_loss", "train_r2", "val_r2", "is_best")


def _scorable(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return scorable_slides(t.slide_files, t.slides).select("slide_id")


def score_mlp_density_regressor(spark: SparkSession, root: str, store: str | None = None
                                ) -> DataFrame:
    """Scores listed, non-excluded slides with the stored regressor; writes predictions (CSV,
    defective pixels removed) and reports (R^2, Pearson, Spearman with p-values for all and
    lesion rows, paired histogram, per-slide 99th-percentile limits)."""
    store = store or scratch_dir(spark, "mlp-regressor")
    if not path_exists(spark, os.path.join(store, "model")):
        train_mlp_density_regressor(spark, root, store)
    model = DenseModel.load(spark, os.path.join(store, "model"))
    scales = spark.read.parquet(os.path.join(store, "scales"))
    frame = assembled(spark, root, ["density_defects", "density_lesion"])
    frame = frame.join(_scorable(spark, root), "slide_id", "left_semi")
    rows = regressor_rows(frame, with_missing_scales(frame, scales))
    scored = model.transform(rows, out="_raw").withColumn(
        "predicted_density_cd8", inverse_target("_raw", "sqrt"))
    out = scored.select("pixel_id", "slide_id", "x", "y", F.col("target").alias("density_cd8"),
                        "predicted_density_cd8", "defect", "roi")
    folder = os.path.join(store, "scoring")
    out = keep_predictions(spark, root, out, folder, "mlp_regressor")
    write_regression_reports(out, folder)
    return out.drop("defect", "roi")


def write_regression_reports(scored: DataFrame, folder: str) -> None:
    """Predictions as CSV (defective rows removed) and the report tables as Parquet."""
    clean = scored.filter(F.coalesce(~F.col("defect"), F.lit(False)))
    write_csv(clean.drop("defect", "roi"), os.path.join(folder, "predictions_csv"))
    ev = M.with_roi_subsets(clean.filter(~is_missing(F.col("density_cd8"))))
    write_parquet(M.regression_metrics(ev, "density_cd8", "predicted_density_cd8", "slide_id",
                                       ["subset"]), os.path.join(folder, "regression"))
    write_parquet(M.pearson(ev, "predicted_density_cd8", "density_cd8", "slide_id", ["subset"]),
                  os.path.join(folder, "pearson"))
    write_parquet(M.spearman(ev, "predicted_density_cd8", "density_cd8", None, ["subset"]),
                  os.path.join(folder, "spearman"))
    write_parquet(paired_histogram(ev, "density_cd8", "predicted_density_cd8"),
                  os.path.join(folder, "histogram"))
    q = exact_quantiles(ev, "density_cd8", [0.99], ["subset", "slide_id"]).select(
        "subset", "slide_id", "n", F.col("value").alias("truth_q99")).join(
        exact_quantiles(ev, "predicted_density_cd8", [0.99], ["subset", "slide_id"]).select(
            "subset", "slide_id", F.col("value").alias("pred_q99")), ["subset", "slide_id"])
    write_parquet(q, os.path.join(folder, "limits"))


# --- MLP classifier ---------------------------------------------------------------------

# The share of negatives among the training rows joins the focal loss as its alpha.
CLASSIFIER = TrainConfig(loss="focal", lr=0.1, weight_decay=1e-4, batch_size=4096, max_epochs=1000, patience=30,
                         min_delta=1e-8, plateau_factor=0.2, plateau_patience=5, metric="iou")


def train_mlp_high_density_classifier(spark: SparkSession, root: str, store: str | None = None,
                                      config: TrainConfig | None = None) -> DataFrame:
    """Funnel MLP with one logit on the latent features, focal loss with alpha the share of
    label-0 rows; records alpha with the weights."""
    store = store or scratch_dir(spark, "mlp-classifier")
    df = latent_frame(spark, root).withColumn("label", F.col("label").cast("double"))
    bal = class_balance(df.withColumn("_t", F.col("target")), HIGH_DENSITY, "slide_id", "_t") \
        .filter(F.col("slide_id").isNull()).first()
    alpha = float(bal["alpha"])
    df = split_rows(df, 0.1, 42, "floor")
    d = len(df.select("features").first()[0])
    model, result = fit_dense(df, funnel_widths(d), replace(config or CLASSIFIER, loss_params={"alpha": alpha, "gamma": 2.0}),
                              dropout=0.2)
    model.meta["alpha"] = alpha
    model.save(spark, os.path.join(store, "model"))
    hist = history_frame(spark, result, "iou")
    write_parquet(hist, os.path.join(store, "history"))
    return hist.select("epoch", "train_loss", "val_loss", "val_iou", "is_best")


def score_mlp_high_density_classifier(spark: SparkSession, root: str, store: str | None = None,
                                      threshold: float | None = None) -> DataFrame:
    """Scores listed, non-excluded slides; the break-even threshold is chosen on lesion rows
    (or ``threshold`` overrides it) and applied to every row; writes the labelled pixels and the
    classification reports."""
    store = store or scratch_dir(spark, "mlp-classifier")
    if not path_exists(spark, os.path.join(store, "model")):
        train_mlp_high_density_classifier(spark, root, store)
    model = DenseModel.load(spark, os.path.join(store, "model"))
    df = latent_frame(spark, root).join(_scorable(spark, root), "slide_id", "left_semi")
    folder = os.path.join(store, "scoring")
    scored = keep_predictions(spark, root, model.transform(df, out="score").drop("features"), folder,
                              "mlp_classifier")
    roi = scored.filter(F.coalesce(F.col("roi"), F.lit(False)))
    be = M.break_even_threshold(roi, "score", "label", override=threshold).first()
    h = float(be["threshold"])
    out = scored.select("pixel_id", "slide_id", "x", "y",
                        F.col("label").cast("int").alias("binary_density_cd8"),
                        F.col("score").alias("classified_density_cd8"),
                        (F.col("score") > F.lit(h)).cast("int")
                        .alias("binary_classified_density_cd8"))
    write_csv(out, os.path.join(folder, "predictions_csv"))
    ev = M.with_roi_subsets(scored)
    cm = M.confusion_matrix(ev, "score", "label", h, ["subset"])
    write_parquet(cm, os.path.join(folder, "confusion"))
    write_parquet(M.classification_report(cm), os.path.join(folder, "report"))
    write_parquet(cm.select("subset", M.iou_from_counts(F.col("tp"), F.col("fp"), F.col("fn"))
                            .alias("iou")), os.path.join(folder, "iou"))
    write_parquet(M.pr_curve(roi, "score", "label"), os.path.join(folder, "pr_curve"))
    write_parquet(M.roc_curve(roi, "score", "label"), os.path.join(folder, "roc_curve"))
    write_parquet(M.roc_auc(ev, "score", "label", ["subset"]), os.path.join(folder, "roc_auc"))
    spark.createDataFrame([(h,)], "threshold double").write.mode("overwrite").parquet(
        os.path.join(folder, "threshold"))
    return out
