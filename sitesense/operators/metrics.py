"""Classification metrics as distributed aggregates.

All binary metrics come from one pass: the four confusion counts per group
(map-side combined, so a group of any size costs one small row per task).
Accuracy, weighted precision/recall/F1 and the label AUC are arithmetic on
those counts. The ROC curve is a cumulative sum over distinct scores; it is
computed in two levels (per score band, then within the band) so no single
task has to sort all scores of a model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

METRIC_NAMES = ("ACCURACY", "F1", "WEIGHTED_PRECISION", "WEIGHTED_RECALL", "AUC")


def _ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def confusion_counts(df: DataFrame, label: str = "Y", prediction: str = "PREDICTION",
                     group: Sequence[str] = ("MODEL",)) -> DataFrame:
    """TN, FP, FN, TP per group, class 1 positive."""
    y, p = F.col(label), F.col(prediction)
    return df.groupBy(*group).agg(
        F.count_if((y == 0) & (p == 0)).alias("TN"), F.count_if((y == 0) & (p == 1)).alias("FP"),
        F.count_if((y == 1) & (p == 0)).alias("FN"), F.count_if((y == 1) & (p == 1)).alias("TP"))


def per_class_columns() -> dict[str, Column]:
    """Precision, recall and F1 of both classes from the confusion counts."""
    tn, fp, fn, tp = (F.col(c) for c in ("TN", "FP", "FN", "TP"))
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    return {"P0": p0, "R0": r0, "F0": _ratio(2 * p0 * r0, p0 + r0),
            "P1": p1, "R1": r1, "F1C": _ratio(2 * p1 * r1, p1 + r1),
            "S0": tn + fp, "S1": fn + tp, "N": tn + fp + fn + tp}


def metrics_from_counts(counts: DataFrame, group: Sequence[str] = ("MODEL",)) -> DataFrame:
    """ACCURACY, F1, WEIGHTED_PRECISION, WEIGHTED_RECALL (per-class values
    weighted by true-class support, 0 where undefined), AUC = (TPR + TNR) / 2
    of the 0/1 prediction, and ROWS, per group."""
    c = per_class_columns()
    n = c["N"]

    def weighted(a: Column, b: Column) -> Column:
        return _ratio(c["S0"] * a + c["S1"] * b, n)

    return counts.select(
        *group,
        _ratio(F.col("TP") + F.col("TN"), n).alias("ACCURACY"),
        weighted(c["F0"], c["F1C"]).alias("F1"),
        weighted(c["P0"], c["P1"]).alias("WEIGHTED_PRECISION"),
        weighted(c["R0"], c["R1"]).alias("WEIGHTED_RECALL"),
        ((c["R1"] + c["R0"]) / 2).alias("AUC"),
        n.cast("long").alias("ROWS"))


def binary_metrics(df: DataFrame, label: str = "Y", prediction: str = "PREDICTION",
                   group: Sequence[str] = ("MODEL",)) -> DataFrame:
    """:func:`metrics_from_counts` of :func:`confusion_counts`."""
    return metrics_from_counts(confusion_counts(df, label, prediction, group), group)


def classification_report(counts: DataFrame, group: Sequence[str] = ("MODEL",)) -> DataFrame:
    """Per group: rows for class '0', '1', 'macro avg' and 'weighted avg'
    with PRECISION, RECALL, F1 and SUPPORT."""
    c = per_class_columns()
    wide = counts.select(*group, *[v.alias(k) for k, v in c.items()])

    def row(name: str, p: Column, r: Column, f: Column, s: Column) -> Column:
        return F.struct(F.lit(name).alias("CLASS"), p.alias("PRECISION"), r.alias("RECALL"),
                        f.alias("F1"), s.cast("long").alias("SUPPORT"))

    col = F.col

    def wavg(a: str, b: str) -> Column:
        return _ratio(col("S0") * col(a) + col("S1") * col(b), col("N"))

    rows = F.array(
        row("0", col("P0"), col("R0"), col("F0"), col("S0")),
        row("1", col("P1"), col("R1"), col("F1C"), col("S1")),
        row("macro avg", (col("P0") + col("P1")) / 2, (col("R0") + col("R1")) / 2,
            (col("F0") + col("F1C")) / 2, col("N")),
        row("weighted avg", wavg("P0", "P1"), wavg("R0", "R1"), wavg("F0", "F1C"), col("N")))
    return wide.select(*group, F.inline(rows))


def rank_models(metrics: DataFrame, metric: str = "AUC", model: str = "MODEL",
                order: Column | None = None) -> DataFrame:
    """One row per model: METRIC, METRIC_VALUE, RANK (1 = highest; ties by
    ``order``, default the model name ascending) and SELECTED (rank 1). The
    input has one row per candidate model, so the ranking window is small."""
    if metric not in METRIC_NAMES:
        raise ValueError(f"metric must be one of {METRIC_NAMES}")
    tie = order if order is not None else F.col(model).asc()
    w = Window.partitionBy(F.lit(0)).orderBy(F.col(metric).desc(), tie)
    return metrics.select(
        model, F.lit(metric).alias("METRIC"), F.col(metric).alias("METRIC_VALUE"),
        F.row_number().over(w).cast("int").alias("RANK")
    ).withColumn("SELECTED", F.col("RANK") == 1)


def roc_points(df: DataFrame, score: Column, label: str = "Y",
               group: str = "MODEL", bands: int = 1024) -> DataFrame:
    """Exact ROC points per group: one row per distinct score t with
    FPR/TPR = share of negatives/positives scoring >= t, plus a (NULL, 0, 0)
    start row. A rate is NULL when its class is absent.

    Scores are summed per distinct value, then per band ``floor(t * bands)``
    (at most a few thousand rows per group); a small window over the bands
    gives each band's offset, and a window per (group, band) adds the
    running sum inside the band."""
    y = F.col(label)
    per_score = (df.select(group, score.alias("THRESHOLD"), (y == 1).cast("long").alias("_P"),
                           (y == 0).cast("long").alias("_N"))
                 .groupBy(group, "THRESHOLD").agg(F.sum("_P").alias("_P"), F.sum("_N").alias("_N"))
                 .withColumn("_BAND", F.floor(F.col("THRESHOLD") * bands)))
    per_band = per_score.groupBy(group, "_BAND").agg(F.sum("_P").alias("_BP"),
                                                     F.sum("_N").alias("_BN"))
    above = Window.partitionBy(group).orderBy(F.col("_BAND").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(group)
    offsets = per_band.select(
        group, "_BAND",
        F.coalesce(F.sum("_BP").over(above), F.lit(0)).alias("_OP"),
        F.coalesce(F.sum("_BN").over(above), F.lit(0)).alias("_ON"),
        F.sum("_BP").over(whole).alias("_TP"), F.sum("_BN").over(whole).alias("_TN"))
    inside = Window.partitionBy(group, "_BAND").orderBy(F.col("THRESHOLD").desc()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    points = (per_score.join(offsets, [group, "_BAND"])
              .select(group, "THRESHOLD",
                      (F.col("_ON") + F.sum("_N").over(inside)).alias("_CN"),
                      (F.col("_OP") + F.sum("_P").over(inside)).alias("_CP"), "_TP", "_TN"))
    curve = points.select(
        group, "THRESHOLD",
        F.when(F.col("_TN") > 0, F.col("_CN") / F.col("_TN")).alias("FPR"),
        F.when(F.col("_TP") > 0, F.col("_CP") / F.col("_TP")).alias("TPR"))
    starts = offsets.select(group).distinct().select(
        group, F.lit(None).cast("double").alias("THRESHOLD"), F.lit(0.0).alias("FPR"),
        F.lit(0.0).alias("TPR"))
    return starts.unionByName(curve)


def binned_roc(points: DataFrame, bins: int = 1000, group: str = "MODEL") -> DataFrame:
    """At most ``bins + 2`` exact ROC points per group: the start point and,
    for every band ``floor(FPR * bins)``, its last point (lowest threshold).
    Consecutive kept points differ by under 2/bins in FPR, so the area under
    the straight-line path differs from the exact one by under 1/bins."""
    curve = points.where(F.col("THRESHOLD").isNotNull())
    kept = (curve.groupBy(group, F.floor(F.col("FPR") * bins).alias("_FB"))
            .agg(F.min_by(F.struct("THRESHOLD", "FPR", "TPR"), F.col("THRESHOLD")).alias("_P"))
            .select(group, "_P.THRESHOLD", "_P.FPR", "_P.TPR"))
    return points.where(F.col("THRESHOLD").isNull()).unionByName(kept)


def score_bins(spark: SparkSession, df: DataFrame, score: Column, bins: int = 10,
               group: Sequence[str] = ("MODEL", "Y")) -> DataFrame:
    """Rows per group and score bin ``floor(score * bins)`` (a score of exactly
    1 in the top bin), every bin listed for every group that occurs."""
    b = F.least(F.floor(score * bins), F.lit(bins - 1)).cast("int")
    counts = df.select(*group, b.alias("BIN")).groupBy(*group, "BIN") \
        .agg(F.count(F.lit(1)).alias("ROWS"))
    grid = df.select(*group).distinct() \
        .withColumn("BIN", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    return (grid.join(counts, [*group, "BIN"], "left")
            .select(*group, "BIN", F.coalesce("ROWS", F.lit(0)).cast("long").alias("ROWS")))


def calibration(df: DataFrame, score: Column, label: str = "Y", bins: int = 10,
                group: str = "MODEL") -> DataFrame:
    """Per group and score bin that occurs: ROWS, MEAN_SCORE, OUTDOOR_RATE
    (share of label 1) and GAP = MEAN_SCORE - OUTDOOR_RATE. One partial
    aggregate."""
    b = F.least(F.floor(score * bins), F.lit(bins - 1)).cast("int")
    return (df.select(group, b.alias("BIN"), score.alias("_S"), F.col(label).alias("_Y"))
            .groupBy(group, "BIN")
            .agg(F.count(F.lit(1)).alias("ROWS"), F.avg("_S").alias("MEAN_SCORE"),
                 F.avg(F.col("_Y").cast("double")).alias("OUTDOOR_RATE"))
            .withColumn("GAP", F.col("MEAN_SCORE") - F.col("OUTDOOR_RATE")))
