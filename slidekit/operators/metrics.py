"""Evaluation metrics as aggregates.  Every metric takes grouping columns, so the same call yields
per-slide, overall and per-subset figures; overall rows come from ``rollup`` with a NULL group.

Curves and rank statistics are exact: scores are reduced to one row per distinct value with
positive and negative counts, and running counts come from the bucketed running sums of
:mod:`slidekit.operators.ranks`, never from a single-task window.  Counts stay integral (decimal
where products can exceed 64 bits) until the last division."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slidekit.functions.special import p_value_udf
from slidekit.operators.ranks import average_ranks, running_totals


def _overall_rollup(df: DataFrame, subset_cols, group: str | None, overall: bool = True):
    """Grouped per ``subset_cols + [group]`` and, with ``overall``, per ``subset_cols`` alone
    (group NULL)."""
    subset_cols = list(subset_cols)
    if group is None:
        return df.groupBy(*subset_cols)
    if not overall:
        return df.groupBy(*subset_cols, group)
    return df.groupingSets([[*subset_cols, group], subset_cols], *subset_cols, group)


def regression_metrics(df: DataFrame, truth: str, pred: str, group: str | None = "slide_id",
                       subset_cols=(), overall: bool = True) -> DataFrame:
    """n, MSE, RMSE and R^2 = 1 - SSE/SST (not the squared correlation; NULL when SST is 0), per
    group and overall."""
    t, p = F.col(truth), F.col(pred)
    agg = _overall_rollup(df, subset_cols, group, overall).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((t - p) * (t - p)).alias("mse"),
        F.var_pop(t).alias("_var_t"))
    cols = [*subset_cols, *([group] if group else [])]
    return agg.select(*cols, "n", "mse", F.sqrt("mse").alias("rmse"),
                      F.when(F.col("_var_t") > 0, F.lit(1.0) - F.col("mse") / F.col("_var_t"))
                      .alias("r2"))


def huber(residual, delta: float):
    r = F.abs(residual)
    return F.when(r <= F.lit(delta), residual * residual / 2.0) \
        .otherwise(F.lit(delta) * (r - F.lit(delta / 2.0)))


def focal(logit, label, alpha: float, gamma: float = 2.0):
    """alpha_t (1 - p_t)^gamma BCE(logit, label) with the stable BCE max(z, 0) - z y +
    log1p(exp(-|z|))."""
    z, y = logit, label
    q = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    pt = F.when(y == 1, q).otherwise(F.lit(1.0) - q)
    at = F.when(y == 1, F.lit(alpha)).otherwise(F.lit(1.0 - alpha))
    bce = F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))
    return at * F.pow(F.lit(1.0) - pt, F.lit(gamma)) * bce


def pearson(df: DataFrame, a: str, b: str, group: str | None = "slide_id", subset_cols=(),
            with_p_value: bool = True, out: str = "r", overall: bool = True) -> DataFrame:
    """Pearson r = cov_pop / (std_pop std_pop), NULL when a std is 0 or n < 2, with the
    two-sided p-value I(1 - r^2; (n - 2)/2, 1/2) (NULL when n < 3)."""
    x, y = F.col(a), F.col(b)
    agg = _overall_rollup(df, subset_cols, group, overall).agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop(x, y).alias("_cov"),
        F.stddev_pop(x).alias("_sx"), F.stddev_pop(y).alias("_sy"))
    r = F.when((F.col("n") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0),
               F.least(F.greatest(F.col("_cov") / (F.col("_sx") * F.col("_sy")), F.lit(-1.0)),
                       F.lit(1.0)))
    cols = [*subset_cols, *([group] if group else [])]
    res = agg.select(*cols, "n", r.alias(out))
    if with_p_value:
        res = res.withColumn("p_value", p_value_udf(F.col(out), F.col("n")))
    return res


def spearman(df: DataFrame, a: str, b: str, group: str | None = "slide_id", subset_cols=(),
             out: str = "rho") -> DataFrame:
    """Spearman's rho: Pearson on ranks with ties averaged, per group and overall, with the same
    p-value.  Each grouping level ranks separately, so rows are expanded once per level."""
    subset_cols = list(subset_cols)
    base = df.select(*subset_cols, *([F.col(group)] if group else []), a, b)
    if group:
        expanded = base.withColumn("_lvl", F.explode(F.array(F.lit(0), F.lit(1)))) \
            .withColumn(group, F.when(F.col("_lvl") == 0, F.col(group))).drop("_lvl")
    else:
        expanded = base
    keys = [*subset_cols, *([group] if group else [])]
    ranked_a = average_ranks(expanded, a, keys, "_ra")
    ranked = average_ranks(ranked_a, b, keys, "_rb")
    x, y = F.col("_ra"), F.col("_rb")
    # NULL group keys are real levels here, so group by them directly instead of a rollup.
    agg = ranked.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.covar_pop(x, y).alias("_cov"),
                                    F.stddev_pop(x).alias("_sx"), F.stddev_pop(y).alias("_sy"))
    rho = F.when((F.col("n") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0),
                 F.least(F.greatest(F.col("_cov") / (F.col("_sx") * F.col("_sy")), F.lit(-1.0)),
                         F.lit(1.0)))
    res = agg.select(*keys, "n", rho.alias(out))
    return res.withColumn("p_value", p_value_udf(F.col(out), F.col("n")))


def score_counts(df: DataFrame, score: str, label: str, subset_cols=()) -> DataFrame:
    """One row per distinct score (per subset): ``s, n_pos, n_neg``.  Stored, as curves read them several times."""
    y = F.col(label)
    return df.groupBy(*subset_cols, F.col(score).alias("s")).agg(
        F.count_if(y == 1).alias("n_pos"), F.count_if(y == 0).alias("n_neg")).checkpoint()


def pr_curve(df: DataFrame, score: str, label: str, subset_cols=()) -> DataFrame:
    """Exact precision-recall points, one per distinct score h (positive when score >= h), plus
    the end point (threshold NULL, recall 0, precision 1), and the area under the straight lines between
    neighbouring points, repeated in every row.

    The point before h, at the next higher score, has the counts of h less those of h itself; before the
    highest score stands the end point."""
    subset_cols = list(subset_cols)
    counts = score_counts(df, score, label, subset_cols)
    cum = running_totals(counts, "s", ["n_pos", "n_neg"], subset_cols, descending=True)
    totals = counts.groupBy(*subset_cols).agg(F.sum("n_pos").alias("_P"))
    pts = cum.join(totals, subset_cols, "inner") if subset_cols else cum.crossJoin(totals)
    tp, fp = F.col("cum_n_pos"), F.col("cum_n_neg")
    tp_before, fp_before = tp - F.col("n_pos"), fp - F.col("n_neg")
    precision = tp / (tp + fp)
    before = F.coalesce(F.try_divide(tp_before.cast("double"), (tp_before + fp_before).cast("double")), F.lit(1.0))
    step = F.try_divide(F.col("n_pos").cast("double"), F.col("_P").cast("double"))
    pts = pts.select(*subset_cols, F.col("s").alias("threshold"), precision.alias("precision"),
                     F.try_divide(tp.cast("double"), F.col("_P").cast("double")).alias("recall"),
                     (step * (precision + before) / 2).alias("_part"))
    area = pts.groupBy(*subset_cols).agg(F.sum("_part").alias("area"))
    end = area.select(*subset_cols, F.lit(None).cast("double").alias("threshold"),
                      F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"), "area")
    body = pts.drop("_part").join(area, subset_cols, "inner") if subset_cols \
        else pts.drop("_part").crossJoin(area)
    return body.unionByName(end)


def rates_at(df: DataFrame, score: str, label: str, threshold, subset_cols=(),
             inclusive: bool = True) -> DataFrame:
    """Confusion counts with positive meaning score >= threshold (``inclusive``) or score >
    threshold.  ``threshold`` is a number or a column."""
    s, y = F.col(score), F.col(label)
    h = threshold if not isinstance(threshold, (int, float)) else F.lit(float(threshold))
    pos = (s >= h) if inclusive else (s > h)
    return df.groupBy(*subset_cols).agg(
        F.count_if(pos & (y == 1)).alias("tp"), F.count_if(pos & (y == 0)).alias("fp"),
        F.count_if(~pos & (y == 1)).alias("fn"), F.count_if(~pos & (y == 0)).alias("tn"))


def break_even_threshold(df: DataFrame, score: str, label: str, override: float | None = None,
                         gap_decimals: int = 12) -> DataFrame:
    """The threshold where |recall - precision| is smallest over the PR points, lowest on ties
    (gaps compared at ``gap_decimals`` decimals); a configured ``override`` replaces it, and
    precision, recall and gap are then computed at it.  One row."""
    if override is not None:
        c = rates_at(df, score, label, override)
        prec = F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double"))
        rec = F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double"))
        return c.select(F.lit(float(override)).alias("threshold"), prec.alias("precision"),
                        rec.alias("recall"), F.abs(rec - prec).alias("gap"))
    pts = pr_curve(df, score, label).filter(F.col("threshold").isNotNull())
    pts = pts.withColumn("gap", F.abs(F.col("recall") - F.col("precision")))
    best = pts.agg(F.min(F.struct(F.round("gap", gap_decimals).alias("g"), F.col("threshold"),
                                  F.col("precision"), F.col("recall"), F.col("gap")))
                   .alias("b"))
    return best.select("b.threshold", "b.precision", "b.recall", "b.gap")


def roc_curve(df: DataFrame, score: str, label: str, drop_intermediate: bool = True) -> DataFrame:
    """Exact ROC points in decreasing threshold order, starting at (0, 0) with threshold
    +infinity.  With ``drop_intermediate``, interior points on the straight line through their
    neighbours are dropped (tested exactly on integer counts).  Neighbours come from the global
    point index by an equi-join on index +- 1."""
    counts = score_counts(df, score, label)
    cum = running_totals(counts, "s", ["n_pos", "n_neg"], descending=True)
    start = df.sparkSession.range(1).select(
        F.lit(float("inf")).alias("threshold"), F.lit(0).cast("long").alias("tp"),
        F.lit(0).cast("long").alias("fp"), F.lit(0).cast("long").alias("idx"))
    pts = cum.select(F.col("s").alias("threshold"), F.col("cum_n_pos").alias("tp"),
                     F.col("cum_n_neg").alias("fp"), (F.col("_index") + 1).alias("idx"))
    pts = pts.unionByName(start)
    totals = counts.agg(F.sum("n_pos").alias("P"), F.sum("n_neg").alias("N"))
    if drop_intermediate:
        prev = pts.select((F.col("idx") + 1).alias("idx"), F.col("tp").alias("tp0"),
                          F.col("fp").alias("fp0"))
        nxt = pts.select((F.col("idx") - 1).alias("idx"), F.col("tp").alias("tp2"),
                         F.col("fp").alias("fp2"))
        nb = pts.join(prev, "idx", "left").join(nxt, "idx", "left")
        dx1 = (F.col("fp") - F.col("fp0")).cast("decimal(38,0)")
        dy1 = (F.col("tp") - F.col("tp0")).cast("decimal(38,0)")
        dx2 = (F.col("fp2") - F.col("fp")).cast("decimal(38,0)")
        dy2 = (F.col("tp2") - F.col("tp")).cast("decimal(38,0)")
        collinear = (dx1 * dy2 - dy1 * dx2) == 0
        interior = F.col("tp0").isNotNull() & F.col("tp2").isNotNull()
        pts = nb.filter(~(interior & collinear)).select("threshold", "tp", "fp", "idx")
    return pts.crossJoin(totals).select(
        "threshold",
        F.try_divide(F.col("fp").cast("double"), F.col("N").cast("double")).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), F.col("P").cast("double")).alias("tpr"),
        "idx")


def roc_auc(df: DataFrame, score: str, label: str, subset_cols=()) -> DataFrame:
    """Exact area under the ROC curve: the share of (positive, negative) pairs ranked correctly,
    ties counting half.  NULL when a class is absent.  Returns ``subset..., n_pos, n_neg, auc``.
    Pair counts are summed as decimals, since they exceed 64 bits on large inputs."""
    subset_cols = list(subset_cols)
    counts = score_counts(df, score, label, subset_cols)
    return _auc_from_totals(running_totals(counts, "s", ["n_neg"], subset_cols), subset_cols)


def approx_roc_auc(df: DataFrame, score: str, label: str, n_bins: int = 2000,
                   accuracy: int = 20000, subset_cols=()) -> DataFrame:
    """ROC area from a histogram whose edges are approximate quantiles of the negative scores.
    Each edge value is a bin of its own and each open interval between edges holds at most about
    1/``n_bins`` of a subset's negatives, so counting within-bin pairs as ties moves the area by at most
    about 1/(2 ``n_bins``).  All subsets share the edges of each, so there should be few: one sketch pass
    and one histogram pass serve them together.  Returns ``subset..., n_pos, n_neg, auc``."""
    subset_cols = list(subset_cols)
    rows = df.select(*subset_cols, F.col(score).cast("double").alias("_s"), F.col(label).alias("_y"))
    probs = [i / n_bins for i in range(1, n_bins)]
    found = rows.filter("_y = 0").groupBy(*subset_cols).agg(
        F.percentile_approx("_s", probs, accuracy).alias("e")).collect()
    edges = np.array([e for r in found for e in r["e"] or []], dtype=np.float64)
    edges = edges[~np.isnan(edges)]
    splits = np.unique(np.concatenate(([-np.inf, 0, np.inf], edges, np.nextafter(edges, np.inf))))
    binned = Bucketizer(splits=splits.tolist(), inputCol="_s", outputCol="s",
                        handleInvalid="keep").transform(rows)
    counts = binned.groupBy(*subset_cols, "s").agg(
        F.count_if(F.col("_y") == 1).alias("n_pos"), F.count_if(F.col("_y") == 0).alias("n_neg"))
    up_to = Window.partitionBy(*(subset_cols or [F.lit(0)])).orderBy("s")
    return _auc_from_totals(counts.withColumn("cum_n_neg", F.sum("n_neg").over(up_to)), subset_cols)


def _auc_from_totals(cum: DataFrame, subset_cols) -> DataFrame:
    dec = "decimal(38,0)"
    below = (F.col("cum_n_neg") - F.col("n_neg")).cast(dec)
    pairs = F.col("n_pos").cast(dec) * (F.lit(2).cast(dec) * below + F.col("n_neg").cast(dec))
    agg = cum.groupBy(*subset_cols).agg(F.sum("n_pos").alias("n_pos"),
                                        F.sum("n_neg").alias("n_neg"),
                                        F.sum(pairs).alias("_twice_pairs"))
    denom = F.col("n_pos").cast("double") * F.col("n_neg").cast("double") * 2.0
    return agg.select(*subset_cols, F.col("n_pos").cast("long").alias("n_pos"),
                      F.col("n_neg").cast("long").alias("n_neg"),
                      F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                             F.col("_twice_pairs").cast("double") / denom).alias("auc"))


def confusion_matrix(df: DataFrame, score: str, label: str, threshold, subset_cols=(),
                     group: str | None = None, overall: bool = True) -> DataFrame:
    """2 x 2 counts with predicted 1 when score > threshold strictly (the labelling rule)."""
    s, y = F.col(score), F.col(label)
    h = threshold if not isinstance(threshold, (int, float)) else F.lit(float(threshold))
    pos = s > h
    grouped = _overall_rollup(df, subset_cols, group, overall)
    return grouped.agg(
        F.count_if(pos & (y == 1)).alias("tp"), F.count_if(pos & (y == 0)).alias("fp"),
        F.count_if(~pos & (y == 1)).alias("fn"), F.count_if(~pos & (y == 0)).alias("tn"))


def _div0(a, b):
    """a / b with 0/0 (and x/0) giving 0, as classification reports do."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def classification_report(cm: DataFrame, subset_cols=("subset",),
                          names=("Low", "High")) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted means from
    confusion counts; 0/0 gives 0."""
    subset_cols = list(subset_cols)
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p1, r1 = _div0(tp, tp + fp), _div0(tp, tp + fn)
    p0, r0 = _div0(tn, tn + fn), _div0(tn, tn + fp)
    f1_1 = _div0(F.lit(2.0) * p1 * r1, p1 + r1)
    f1_0 = _div0(F.lit(2.0) * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    base = cm.select(*subset_cols, p0.alias("p0"), r0.alias("r0"), f1_0.alias("f0"),
                     s0.alias("s0"), p1.alias("p1"), r1.alias("r1"), f1_1.alias("f1"),
                     s1.alias("s1"), n.alias("n"), _div0(tp + tn, n).alias("acc"))
    c = F.col

    def row(name, p, r, f, support):
        return F.struct(F.lit(name).alias("class"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        support.cast("long").alias("support"))

    def wavg(a, b):
        return _div0(a * c("s0") + b * c("s1"), c("n"))

    rows = F.array(
        row(names[0], c("p0"), c("r0"), c("f0"), c("s0")),
        row(names[1], c("p1"), c("r1"), c("f1"), c("s1")),
        row("accuracy", F.lit(None), F.lit(None), c("acc"), c("n")),
        row("macro avg", (c("p0") + c("p1")) / 2, (c("r0") + c("r1")) / 2,
            (c("f0") + c("f1")) / 2, c("n")),
        row("weighted avg", wavg(c("p0"), c("p1")), wavg(c("r0"), c("r1")),
            wavg(c("f0"), c("f1")), c("n")))
    return base.select(*subset_cols, F.explode(rows).alias("_r")).select(*subset_cols, "_r.*")


def iou_from_counts(tp, fp, fn):
    """Jaccard index of the positive class, NULL when the denominator is 0."""
    d = tp + fp + fn
    return F.when(d > 0, tp.cast("double") / d.cast("double"))


def with_roi_subsets(df: DataFrame, roi: str = "roi", out: str = "subset") -> DataFrame:
    """Tags every row with subset ``all`` and repeats region-of-interest rows with subset
    ``roi``, so one grouped pass reports both."""
    tags = F.when(F.coalesce(F.col(roi), F.lit(False)), F.array(F.lit("all"), F.lit("roi"))) \
        .otherwise(F.array(F.lit("all")))
    return df.withColumn(out, F.explode(tags))
