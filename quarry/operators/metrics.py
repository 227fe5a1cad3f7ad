"""Quality metrics of binary classifiers, computed as distributed aggregations.

Everything reduces to small aggregates:

* label/prediction metrics come from the 2x2 confusion counts;
* exact curve areas come from per-score counts and their running totals in
  descending score order. Running totals are computed per score range
  (ranges from approximate quantiles, so each holds a similar number of
  distinct scores) and offset by the totals of the ranges above, so no
  step sorts the whole table in one task.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.running import running_totals
from quarry.plans.common import materialize
from quarry.session import scratch_dir

SCORE_RANGES = 200


def _div(a: Column, b: Column) -> Column:
    return F.try_divide(a.cast("double"), b.cast("double"))


def confusion(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row of the four confusion counts ``tp, fp, tn, fn`` (class 1 positive)."""
    y = F.col(label).cast("double") == 1.0
    p = F.col(prediction).cast("double") == 1.0
    return df.agg(
        F.count_if(y & p).alias("tp"),
        F.count_if(~y & p).alias("fp"),
        F.count_if(~y & ~p).alias("tn"),
        F.count_if(y & ~p).alias("fn"),
    )


def _rates(c: DataFrame) -> DataFrame:
    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn
    return c.select(
        "*",
        F.coalesce(_div(tp, tp + fp), F.lit(0.0)).alias("precision_1"),
        F.coalesce(_div(tn, tn + fn), F.lit(0.0)).alias("precision_0"),
        F.coalesce(_div(tp, tp + fn), F.lit(0.0)).alias("recall_1"),
        F.coalesce(_div(tn, tn + fp), F.lit(0.0)).alias("recall_0"),
        _div(tp + tn, n).alias("accuracy"),
        _div(tp + fn, n).alias("share_1"),
        _div(tn + fp, n).alias("share_0"),
    )


def label_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: accuracy and class-size-weighted precision and recall.

    Weighted recall equals accuracy by construction.
    """
    r = _rates(confusion(df, label, prediction))
    c = F.col
    return r.select(
        c("accuracy"),
        (c("share_1") * c("precision_1") + c("share_0") * c("precision_0")).alias("weighted_precision"),
        (c("share_1") * c("recall_1") + c("share_0") * c("recall_0")).alias("weighted_recall"),
    )


def per_class(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row per class 0 and 1: true and predicted sizes, precision, recall."""
    c = confusion(df, label, prediction)
    rows = F.array(
        F.struct(F.lit(0).alias("class_label"), (F.col("tn") + F.col("fp")).alias("n_true"),
                 (F.col("tn") + F.col("fn")).alias("n_pred"), F.col("tn").alias("hit")),
        F.struct(F.lit(1).alias("class_label"), (F.col("tp") + F.col("fn")).alias("n_true"),
                 (F.col("tp") + F.col("fp")).alias("n_pred"), F.col("tp").alias("hit")),
    )
    e = F.col("_e")
    return c.select(F.explode(rows).alias("_e")).select(
        e["class_label"].cast("int").alias("class_label"),
        e["n_true"].cast("bigint").alias("n_true"),
        e["n_pred"].cast("bigint").alias("n_pred"),
        F.coalesce(_div(e["hit"], e["n_pred"]), F.lit(0.0)).alias("precision"),
        F.coalesce(_div(e["hit"], e["n_true"]), F.lit(0.0)).alias("recall"),
    )


def hard_label_areas(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Curve areas with the 0/1 prediction as the score.

    ROC: ``(TPR + TNR) / 2``. PR: trapezoids through ``(0, p1)``,
    ``(TPR, p1)`` and ``(1, q)`` with ``p1`` the precision of class 1 and
    ``q`` the positive share; when nothing is predicted 1 the areas are
    ``0.5`` and ``q``.
    """
    r = _rates(confusion(df, label, prediction))
    c = F.col
    tpr, p1, q = c("recall_1"), c("precision_1"), c("share_1")
    any_pos = (c("tp") + c("fp")) > 0
    roc = F.when(any_pos, (tpr + c("recall_0")) / 2.0).otherwise(F.lit(0.5))
    pr = F.when(any_pos, tpr * p1 + (1.0 - tpr) * (p1 + q) / 2.0).otherwise(q)
    return r.select(roc.alias("area_roc"), pr.alias("area_pr"))


def class_report(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: per-class precision and recall, hard-label areas, accuracy."""
    r = _rates(confusion(df, label, prediction))
    c = F.col
    tpr, p1, q = c("recall_1"), c("precision_1"), c("share_1")
    any_pos = (c("tp") + c("fp")) > 0
    return r.select(
        "precision_1", "precision_0", "recall_1", "recall_0",
        F.when(any_pos, (tpr + c("recall_0")) / 2.0).otherwise(F.lit(0.5)).alias("area_roc"),
        F.when(any_pos, tpr * p1 + (1.0 - tpr) * (p1 + q) / 2.0).otherwise(q).alias("area_pr"),
        "accuracy",
    )


def curve_areas(df: DataFrame, label: str = "label", score: str = "score", n_ranges: int = SCORE_RANGES) -> DataFrame:
    """Exact areas under the ROC and precision-recall curves, one row.

    Rows with equal scores form one threshold. ROC area is the chance that
    a positive outscores a negative, ties counting one half. The PR curve
    starts at recall 0 with the first threshold's precision and is
    integrated by trapezoids. Also returns ``n_pos`` and ``n_neg``.
    """
    return _areas(_curve_terms(df, label, score, n_ranges).agg(*_area_sums()))


def score_report(df: DataFrame, threshold: float, label: str = "label", score: str = "score",
                 n_ranges: int = SCORE_RANGES) -> DataFrame:
    """Curve areas plus accuracy and weighted precision and recall, one row.

    The prediction is 1 where the score is above ``threshold``. Everything
    comes from the same per-score counts, so the scored rows are
    aggregated once for all the metrics.
    """
    terms = _curve_terms(df, label, score, n_ranges)
    above = F.col("s") > F.lit(float(threshold))
    sums = terms.agg(
        *_area_sums(),
        F.sum(F.when(above, F.col("pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(above, F.col("neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(above, 0).otherwise(F.col("neg"))).alias("tn"),
        F.sum(F.when(above, 0).otherwise(F.col("pos"))).alias("fn"),
    )
    r = _rates(sums)
    c = F.col
    p, n = c("n_pos").cast("double"), c("n_neg").cast("double")
    return r.select(
        F.try_divide(c("roc"), p * n).alias("area_roc"),
        F.try_divide(c("pr"), p).alias("area_pr"),
        "accuracy",
        (c("share_1") * c("precision_1") + c("share_0") * c("precision_0")).alias("weighted_precision"),
        (c("share_1") * c("recall_1") + c("share_0") * c("recall_0")).alias("weighted_recall"),
        c("n_pos").cast("bigint").alias("n_pos"),
        c("n_neg").cast("bigint").alias("n_neg"),
    )


def _area_sums() -> list[Column]:
    return [
        F.sum("roc_t").alias("roc"), F.sum("pr_t").alias("pr"),
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
    ]


def _areas(totals: DataFrame) -> DataFrame:
    p, n = F.col("n_pos").cast("double"), F.col("n_neg").cast("double")
    return totals.select(
        F.try_divide(F.col("roc"), p * n).alias("area_roc"),
        F.try_divide(F.col("pr"), p).alias("area_pr"),
        F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint").alias("n_neg"),
    )


def threshold_counts(df: DataFrame, label: str = "label", score: str = "score", n_ranges: int = SCORE_RANGES) -> DataFrame:
    """Per distinct score ``s``: positives ``pos`` and negatives ``neg`` with it, and with it or a higher one (``*_so_far``).

    The counts are written once, so a model whose scores they count runs once.
    """
    y = F.col(label).cast("double") == 1.0
    counts = df.groupBy(F.col(score).cast("double").alias("s")).agg(
        F.count_if(y).alias("pos"), F.count_if(~y).alias("neg")
    )
    return running_totals(materialize(counts, scratch_dir(df.sparkSession, "score-counts")), "s", ["pos", "neg"], n_ranges)


def threshold_curve(df: DataFrame, label: str = "label", score: str = "score", n_ranges: int = SCORE_RANGES) -> DataFrame:
    """Confusion counts and rates at every score taken as the threshold from which 1 is predicted.

    A rate without any example to count is 0.
    """
    counts = threshold_counts(df, label, score, n_ranges)
    # One row: the sizes of both classes.
    total = counts.agg(F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    tp, fp, p, n = F.col("pos_so_far"), F.col("neg_so_far"), F.col("_p"), F.col("_n")
    at = counts.join(F.broadcast(total)).select(F.col("s").alias("threshold"), tp.alias("tp"), fp.alias("fp"), (p - tp).alias("fn"), (n - fp).alias("tn"))

    def share(part: Column, whole: Column) -> Column:
        return F.coalesce(F.try_divide(part, whole), F.lit(0.0))

    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    return at.withColumns({"recall": share(tp, tp + fn), "false_positive_rate": share(fp, fp + tn), "precision": share(tp, tp + fp),
                           "f1": share(2 * tp, 2 * tp + fp + fn)})


def _curve_terms(df: DataFrame, label: str, score: str, n_ranges: int) -> DataFrame:
    """Per distinct score: counts and its ROC and PR area terms."""
    running = threshold_counts(df, label, score, n_ranges)
    tp, fp = (F.col(c).cast("double") for c in ("pos_so_far", "neg_so_far"))
    pos, neg = F.col("pos").cast("double"), F.col("neg").cast("double")
    prev_tp, prev_fp = tp - pos, fp - neg
    prec = tp / (tp + fp)
    prev_prec = F.when(prev_tp + prev_fp == 0, prec).otherwise(prev_tp / (prev_tp + prev_fp))
    return running.select(
        "s", "pos", "neg",
        (neg * (tp + prev_tp) / 2.0).alias("roc_t"),
        (pos * (prec + prev_prec) / 2.0).alias("pr_t"),
    )


def binned_curve_areas(df: DataFrame, label: str = "label", score: str = "score", num_bins: int = 1000) -> DataFrame:
    """Curve areas from Spark's evaluator, which thins the curve to ``num_bins``.

    Within about 1% of the exact areas; exact with at most ``num_bins``
    distinct scores. ``n_pos`` and ``n_neg`` are exact counts.
    """
    data = df.select(F.col(score).cast("double").alias("_s"), F.col(label).cast("double").alias("_y"))
    ev = BinaryClassificationEvaluator(rawPredictionCol="_s", labelCol="_y", numBins=num_bins)
    roc = ev.setMetricName("areaUnderROC").evaluate(data)
    pr = ev.setMetricName("areaUnderPR").evaluate(data)
    counts = data.agg(
        F.count_if(F.col("_y") == 1.0).cast("bigint").alias("n_pos"),
        F.count_if(F.col("_y") != 1.0).cast("bigint").alias("n_neg"),
    )
    return counts.select(F.lit(roc).alias("area_roc"), F.lit(pr).alias("area_pr"), "n_pos", "n_neg")
