"""Jobs that follow from second moments: how a linear density model carries over to new patients, and which
masses track the density."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slidekit.functions.arrays import array_sum, has_missing
from slidekit.operators.grams import correlations, group_moments, least_squares, squared_error, sum_moments
from slidekit.operators.prep import kept_positions
from slidekit.operators.spatial import shift_agreement
from slidekit.plans.common import assembled, tables
from slidekit.plans.frames import training_rows
from slidekit.sources.sinks import kept


def _complete_rows(spark: SparkSession, root: str) -> DataFrame:
    return training_rows(assembled(spark, root)).filter(~has_missing("features"))


def _slide_moments(spark: SparkSession, root: str) -> DataFrame:
    return group_moments(_complete_rows(spark, root), "slide_id", tables(spark, root).axis_length())


def _patients(spark: SparkSession, root: str) -> DataFrame:
    return tables(spark, root).slides.select("slide_id", "patient_code").dropDuplicates(["slide_id"])


def fits_to_others(moments: DataFrame, key: str) -> DataFrame:
    """For every ``key``, the linear fit to the rows of all other keys: ``key`` and ``weights``, the intercept first
    (NULL if there are no other rows).  ``moments`` has one row per key."""
    total = sum_moments(moments).first()
    everything = np.array(total["moments"] if total and total["moments"] else [0.0])
    side = int(len(everything) ** 0.5)

    def run(batches):
        for batch in batches:
            others = [(everything - np.array(own)).reshape(side, side) for own in batch.column(1).to_pylist()]
            weights = [least_squares(m) if m[0, 0] > 0.5 else None for m in others]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(weights, pa.list_(pa.float64()))], [key, "weights"])

    return moments.select(key, "moments").mapInArrow(
        run, f"`{key}` {moments.schema[key].dataType.simpleString()}, weights array<double>")


def held_out_errors(moments: DataFrame, key: str) -> DataFrame:
    """For every ``key``, how well a linear fit to all other keys predicts its rows; and one row with a null
    key for all these predictions together.

    ``moments`` has ``key``, ``n_slides`` and ``moments``, one row per key.  Fits run in tasks, each with the sum
    of all moments, whose size depends on the number of features alone."""
    moments = moments.cache()
    total = sum_moments(moments).first()
    everything = np.array(total["moments"] if total and total["moments"] else [0.0])
    side = int(len(everything) ** 0.5)
    names = ["sse", "n", "y", "yy", "p", "pp", "py"]

    def run(batches):
        for batch in batches:
            rows = []
            for values in batch.column(2).to_pylist():
                own = np.array(values).reshape(side, side)
                others = everything.reshape(side, side) - own
                found = [own[0, 0], own[0, -1], own[-1, -1]]
                if others[0, 0] < 0.5:
                    rows.append([None, *found, None, None, None])
                    continue
                w = least_squares(others)
                rows.append([squared_error(own, w), *found, own[0, :-1] @ w, w @ own[:-1, :-1] @ w, own[-1, :-1] @ w])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *[pa.array([r[i] for r in rows], pa.float64())
                                                    for i in range(len(names))]], [key, "n_slides", *names])

    kind = moments.schema[key].dataType.simpleString()
    parts = moments.select(key, "n_slides", "moments").mapInArrow(
        run, f"`{key}` {kind}, n_slides long, " + ", ".join(f"{c} double" for c in names))
    every = parts.agg(F.sum("n_slides").alias("n_slides"), *[F.sum(c).alias(c) for c in names]) \
        .filter("n > 0").select(F.lit(None).cast(kind).alias(key), "n_slides", *names)

    def spread(square: str, total: str):
        value = F.col(square) - F.col(total) * F.col(total) / F.col("n")
        return F.when(value > 1e-12 * F.col(square), value)

    return parts.unionByName(every).select(
        key, "n_slides", F.round("n").cast("long").alias("n"), (F.col("sse") / F.col("n")).alias("mse"),
        (1 - F.col("sse") / spread("yy", "y")).alias("r2"),
        ((F.col("py") - F.col("p") * F.col("y") / F.col("n")) / F.sqrt(spread("yy", "y") * spread("pp", "p")))
        .alias("pearson_r"))


def cross_validate_by_patient(spark: SparkSession, root: str) -> DataFrame:
    """Predicts each patient's pixels with the linear model fitted to all other patients, from one pass over
    the data.  The row without a patient covers all predictions."""
    slides = _slide_moments(spark, root).join(_patients(spark, root), "slide_id")
    by_patient = sum_moments(slides, "patient_code").join(
        slides.groupBy("patient_code").agg(F.count("*").alias("n_slides")), "patient_code")
    return held_out_errors(by_patient, "patient_code")


def find_misregistered_slides(spark: SparkSession, root: str, reach: int = 3) -> DataFrame:
    """Shifts the measured density of each slide against the one that a linear model of all other patients predicts
    from the spectra, and marks the shift where they agree best.  Anything but (0, 0) speaks for a stained section
    that lies askew.

    Equal correlations (to six decimals) go to the shortest shift, then to the lowest dx and dy."""
    patients = _patients(spark, root)
    moments = sum_moments(_slide_moments(spark, root).join(patients, "slide_id"), "patient_code")
    fits = kept(fits_to_others(kept(moments, "patient-moments"), "patient_code"), "patient-fits")
    terms = F.zip_with("features", F.slice("weights", 2, F.size("features")), lambda v, w: v * w)
    rows = _complete_rows(spark, root).join(patients.join(fits, "patient_code"), "slide_id").select(
        "pixel_id", "slide_id", "x", "y", "label", (F.get("weights", F.lit(0)) + array_sum(terms)).alias("predicted"))
    found = shift_agreement(rows, "label", "predicted", reach)
    best = Window.partitionBy("slide_id").orderBy(
        F.round("r", 6).desc_nulls_last(), F.col("dx") * F.col("dx") + F.col("dy") * F.col("dy"), "dx", "dy")
    return found.withColumn("place", F.row_number().over(best)).select(
        "slide_id", "dx", "dy", "n", F.col("r").alias("pearson_r"),
        ((F.col("place") == 1) & F.col("r").isNotNull()).alias("is_best"))


def peak_density_association(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of every peak that is no contaminant with the density, over all pixels and within slides."""
    t = tables(spark, root)
    positions = kept_positions(t.peak_axis, t.contaminant_masses)
    slides = _slide_moments(spark, root).withColumn("whole", F.lit(False)).cache()
    every = sum_moments(slides).filter("moments is not null").withColumn("whole", F.lit(True))

    def run(batches):
        for batch in batches:
            for values, whole in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                side = int(len(values) ** 0.5)
                m = np.array(values).reshape(side, side)
                r = correlations(m)[positions]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(positions, pa.int32()), pa.array(np.full(len(r), round(m[0, 0]))),
                     pa.array(r, from_pandas=True), pa.array([whole.as_py()] * len(r))], ["pos", "n", "r", "whole"])

    found = slides.select("moments", "whole").unionByName(every.select("moments", "whole")).mapInArrow(
        run, "pos int, n long, r double, whole boolean")
    return found.groupBy("pos").agg(
        F.max(F.when(F.col("whole"), F.col("n"))).alias("n"), F.max(F.when(F.col("whole"), F.col("r"))).alias("pearson_r"),
        F.count(F.when(~F.col("whole"), F.col("r"))).alias("n_slides"),
        F.avg(F.when(~F.col("whole"), F.col("r"))).alias("mean_slide_r")).join(
        t.peak_axis.select("pos", "mz"), "pos").select(
        "pos", "mz", "n", "pearson_r", "n_slides", "mean_slide_r")
