"""Evaluation reports over scored hold-out rows (``holdout_scores``): one row
per model and example with the true class Y, the class probabilities
[indoor, outdoor] and the predicted class."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesense.operators import metrics as M
from sitesense.operators.features import CATEGORY_COLUMNS, shared_features
from sitesense.operators.sampling import label_examples
from sitesense.plans.labels import all_examples
from sitesense.sources.tables import Tables


def holdout_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).read("holdout_scores",
                                          ["ROW_ID", "MODEL", "Y", "PROBABILITY", "PREDICTION"])


def outdoor_score(probability: str = "PROBABILITY") -> Column:
    """The outdoor (class 1) element of a [indoor, outdoor] probability array."""
    return F.element_at(F.col(probability), 2)


def prediction_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored rows per model and predicted class."""
    return (holdout_scores(spark, tables_dir).groupBy("MODEL", "PREDICTION")
            .agg(F.count(F.lit(1)).alias("ROWS")))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TN, FP, FN, TP per model, outdoor positive."""
    return M.confusion_counts(holdout_scores(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with macro and weighted
    averages, per model."""
    return M.classification_report(M.confusion_counts(holdout_scores(spark, tables_dir)))


def holdout_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, weighted F1/precision/recall and label AUC per model."""
    return M.binary_metrics(holdout_scores(spark, tables_dir))


def select_best_model(spark: SparkSession, tables_dir: str, metric: str = "AUC") -> DataFrame:
    """Models ranked by a hold-out metric; the top one is SELECTED."""
    return M.rank_models(holdout_metrics(spark, tables_dir), metric)


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC points of each model's outdoor score."""
    return M.roc_points(holdout_scores(spark, tables_dir), outdoor_score())


def binned_roc_curve(spark: SparkSession, tables_dir: str, bins: int = 1000) -> DataFrame:
    """At most ``bins + 2`` exact ROC points per model, area within 1/bins."""
    return M.binned_roc(roc_curve(spark, tables_dir), bins)


def score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per model, true class and outdoor-score tenth."""
    return M.score_bins(spark, holdout_scores(spark, tables_dir), outdoor_score())


def calibration_table(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Per model and outdoor-score bin (tenths, a score of 1 in the top bin):
    rows, mean outdoor score, observed outdoor rate and their gap. A
    calibrated model has mean score close to the observed rate in every bin."""
    return M.calibration(holdout_scores(spark, tables_dir), outdoor_score(), bins=bins)


def holdout_errors_by_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model's errors per source table and per value of every category input, to find
    where it fails. Every score with an example counts once in each of the nine slices,
    which come from one scan."""
    examples = shared_features(label_examples(all_examples(spark, tables_dir, "SOURCE_TABLE"))) \
        .dropDuplicates(["ROW_ID"])
    slices = ["SOURCE_TABLE", *(f"{c}_CAT" for c in CATEGORY_COLUMNS)]
    named = F.array(*(F.struct(F.lit(c).alias("SLICE_NAME"), F.col(c).alias("SLICE_VALUE")) for c in slices))
    scored = holdout_scores(spark, tables_dir).join(examples.select("ROW_ID", *slices), "ROW_ID")
    counts = M.confusion_counts(scored.select("MODEL", "Y", "PREDICTION", F.inline(named)),
                                group=["MODEL", "SLICE_NAME", "SLICE_VALUE"])
    errors, rows = F.col("FP") + F.col("FN"), F.col("TN") + F.col("FP") + F.col("FN") + F.col("TP")
    return counts.select("MODEL", "SLICE_NAME", "SLICE_VALUE", rows.alias("ROWS"), F.col("FP").alias("FALSE_OUTDOOR"),
                         F.col("FN").alias("FALSE_INDOOR"), F.try_divide(errors, rows).alias("ERROR_RATE"))
