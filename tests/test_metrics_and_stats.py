"""Metric arithmetic, agreement with Spark's evaluators, ROC properties and
the exact median search."""

from __future__ import annotations

import random

import pytest
from conftest import data_dir
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from sitesense.operators import metrics as M
from sitesense.operators.stats import approx_lower_medians, lower_medians
from sitesense.plans import evaluation


def confusion_rows(spark, tp, fn, tn, fp, model="m"):
    rows = [(model, 1, 1.0)] * tp + [(model, 1, 0.0)] * fn + [(model, 0, 0.0)] * tn \
        + [(model, 0, 1.0)] * fp
    return spark.createDataFrame(rows, "MODEL string, Y int, PREDICTION double")


def test_metric_example(spark):
    m = M.binary_metrics(confusion_rows(spark, 3, 1, 4, 2)).first()
    assert m.ACCURACY == pytest.approx(0.7)
    assert m.F1 == pytest.approx(0.703030, abs=1e-6)
    assert m.WEIGHTED_PRECISION == pytest.approx(0.72)
    assert m.WEIGHTED_RECALL == pytest.approx(0.7)
    assert m.AUC == pytest.approx(0.708333, abs=1e-6)


def test_report_averages(spark):
    rep = {r.CLASS: r for r in M.classification_report(
        M.confusion_counts(confusion_rows(spark, 3, 1, 4, 2))).collect()}
    assert rep["weighted avg"].PRECISION == pytest.approx(0.72)
    assert rep["macro avg"].SUPPORT == 10 and rep["1"].SUPPORT == 4


def test_zero_denominators_count_zero(spark):
    m = M.binary_metrics(confusion_rows(spark, 0, 0, 5, 0)).first()
    assert m.ACCURACY == 1.0 and 0.0 <= m.AUC <= 1.0


def test_metrics_equal_spark_evaluators(spark):
    df = evaluation.holdout_scores(spark, data_dir("sf0.01")).withColumn(
        "label", F.col("Y").cast("double"))
    ours = {r.MODEL: r for r in M.binary_metrics(df).collect()}
    for model, r in ours.items():
        part = df.where(F.col("MODEL") == model)
        for name, metric in [("ACCURACY", "accuracy"), ("F1", "f1"),
                             ("WEIGHTED_PRECISION", "weightedPrecision"),
                             ("WEIGHTED_RECALL", "weightedRecall")]:
            ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="PREDICTION",
                                                   metricName=metric)
            assert r[name] == pytest.approx(ev.evaluate(part), abs=1e-12)
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="PREDICTION")
        assert r.AUC == pytest.approx(auc.evaluate(part), abs=1e-12)


def _area(points):
    pts = sorted(points)
    return sum((x2 - x1) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in zip(pts, pts[1:]))


def test_roc_curve_properties_and_binned_area(spark):
    path = data_dir("sf0.01")
    exact = evaluation.roc_curve(spark, path)
    for bins in (5, 1000):
        binned = M.binned_roc(exact, bins)
        for model in ("gbt", "random_forest"):
            e = [(r.FPR, r.TPR) for r in exact.where(F.col("MODEL") == model).collect()]
            b = [(r.FPR, r.TPR) for r in binned.where(F.col("MODEL") == model).collect()]
            assert (0.0, 0.0) in e and (1.0, 1.0) in e and (1.0, 1.0) in b
            assert len(b) <= bins + 2
            assert abs(_area(e) - _area(b)) <= 1.0 / bins
    ordered = exact.where("THRESHOLD IS NOT NULL").orderBy("MODEL", F.col("THRESHOLD").desc())
    last = {}
    for r in ordered.collect():
        prev = last.get(r.MODEL, (0.0, 0.0))
        assert r.FPR >= prev[0] and r.TPR >= prev[1]
        last[r.MODEL] = (r.FPR, r.TPR)


def _brute_lower_median(vals):
    clean = sorted(v for v in vals if v is not None and v == v)
    if not clean:
        return None
    n = len(clean)
    return next(v for v in clean if sum(1 for x in clean if x <= v) * 2 >= n)


def test_lower_median_examples(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,), (float("nan"),)], "v double")
    assert lower_medians(df, ["v"])["v"] == (2.0, 4)
    empty = spark.createDataFrame([(None,)], "v double")
    assert lower_medians(empty, ["v"])["v"] == (None, 0)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_lower_median_search_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    a = [rnd.choice([None, float("nan")] + [float(rnd.randint(-5, 5))] * 5) for _ in range(3000)]
    b = [rnd.gauss(0, 1) if rnd.random() > 0.1 else None for _ in range(3000)]
    df = spark.createDataFrame(list(zip(a, b)), "a double, b double")
    got = lower_medians(df, ["a", "b"], direct_limit=50, accuracy=100)
    assert got["a"][0] == _brute_lower_median(a)
    assert got["b"][0] == _brute_lower_median(b)


def test_approx_median_rank_error(spark):
    rnd = random.Random(5)
    vals = [rnd.random() for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    m, n = approx_lower_medians(df, ["v"], accuracy=10000)["v"]
    below = sum(1 for v in vals if v < m)
    at_or_below = sum(1 for v in vals if v <= m)
    assert n == 20000 and below <= 0.501 * n and at_or_below >= 0.499 * n
