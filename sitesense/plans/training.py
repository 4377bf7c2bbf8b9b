"""Training jobs: balanced sample, features, split, fit, evaluate, save.

A run writes its stage tables (``df_extract_training``,
``df_transform_training``) and the selected model below one output folder,
each with overwrite, so a rerun after a failure replaces every output. The
sampled extract is read back from storage before fitting, which cuts the
lineage: the many passes of tree fitting and evaluation scan a stored table
instead of recomputing the sample.

The saved model is one ``PipelineModel``: median filling, category
encoding, vector assembly and the trees. It takes rows in the scoring
feature layout (raw numeric columns, ``*_CAT`` categories), so training,
hold-out scoring and batch scoring all feed it the same columns.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesense.operators import models as MD
from sitesense.operators.metrics import METRIC_NAMES, binary_metrics, rank_models
from sitesense.operators.sampling import (
    DEFAULT_SAMPLE_SEED,
    DEFAULT_SPLIT_SEED,
    fold_column,
    split_part,
)
from sitesense.plans.features import (
    FeatureState,
    fit_feature_state,
    prepared_training_rows,
    training_feature_rows,
    training_rows,
)
from sitesense.plans.labels import TRAINING_EXTRACT_FIELDS, balanced_training_set
from sitesense.session import checkpoint_dir, join_path, new_work_dir
from sitesense.sources.schema import read_schema, struct_of, validate_schema, write_schema
from sitesense.sources.tables import write_table

METRIC_COLUMNS = ("ACCURACY", "F1", "WEIGHTED_PRECISION", "WEIGHTED_RECALL", "AUC")


@dataclass
class TrainingResult:
    """Outputs of a training run."""
    output_dir: str
    model_path: str
    summary: DataFrame
    model: PipelineModel
    selected: str
    state: FeatureState
    test: DataFrame
    train: DataFrame
    candidates: dict[str, PipelineModel] = field(default_factory=dict)


def _split(prepared: DataFrame, seed: int) -> tuple[DataFrame, DataFrame, int, int]:
    tagged = prepared.withColumn("_PART", split_part("ROW_ID", seed))
    counts = tagged.groupBy().agg(F.count_if(F.col("_PART") == "train").alias("tr"),
                                  F.count_if(F.col("_PART") == "test").alias("te")).first()
    train = tagged.where(F.col("_PART") == "train").drop("_PART")
    test = tagged.where(F.col("_PART") == "test").drop("_PART")
    return train, test, int(counts["tr"]), int(counts["te"])


def _holdout_predictions(model: PipelineModel, test: DataFrame, name: str) -> DataFrame:
    """ROW_ID, MODEL, Y, PROBABILITY and PREDICTION of the test rows."""
    out = model.transform(test)
    prob, pred = MD.scored(out)
    return out.select("ROW_ID", F.lit(name).alias("MODEL"), "Y", prob, pred)


def run_training(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                 kinds: tuple[str, ...] = ("gbt",), tune: bool = False, metric: str = "AUC",
                 sample_seed: int = DEFAULT_SAMPLE_SEED, split_seed: int = DEFAULT_SPLIT_SEED,
                 folds: int = 10, parallelism: int = MD.PARALLEL_FITS, model_seed: int = MD.MODEL_SEED,
                 partitions: int | None = None, snapshot: str | None = None,
                 grids: Mapping[str, Sequence] | None = None) -> TrainingResult:
    """Balanced sample -> features (medians and encoders fitted on the
    sample) -> seeded 80/20 split -> fit each model kind on the 80% part
    (with ``tune``, with the best settings of its grid by cross-validation) ->
    metrics on the 20% part -> save the best model by ``metric`` (ties to 'gbt').

    Trees are fitted on rows dealt over ``partitions``, by default as many as the number
    of rows asks for.
    The stored extract is checked against the schema stored at ``snapshot``; without
    one, the run stores the expected fields beside its tables and checks those."""
    if metric not in METRIC_NAMES:
        raise ValueError(f"metric must be one of {METRIC_NAMES}")
    # Boosted trees checkpoint their working state into the shared folder.
    checkpoint_dir(spark)
    out = output_dir or new_work_dir(spark, "training")
    extract_path = write_table(balanced_training_set(spark, tables_dir, sample_seed),
                               join_path(out, "df_extract_training"))
    snapshot = snapshot or write_schema(spark, struct_of(TRAINING_EXTRACT_FIELDS), join_path(out, "schema_extract_training"))
    extract = validate_schema(spark.read.parquet(extract_path), read_schema(spark, snapshot))
    prepared = prepared_training_rows(extract)
    state = fit_feature_state(prepared)
    write_table(training_feature_rows(prepared, state), join_path(out, "df_transform_training"))

    stages = state.stages(prepared)
    train, test, n_train, n_test = _split(prepared, split_seed)
    features = PipelineModel(stages)
    partitions = partitions or MD.fit_partitions(n_train)
    x_train = MD.fixed_layout(features.transform(train).select("ROW_ID", MD.LABEL_COL, MD.FEATURES_COL), partitions)
    # Every fit passes over these rows several times.
    x_train.persist()

    candidates: dict[str, PipelineModel] = {}
    tuned: dict[str, Mapping] = {}
    for kind in kinds:
        if tune:
            grid = (grids or GRIDS)[kind]
            cv_train = x_train.withColumn("_FOLD", fold_column("ROW_ID", split_seed, folds))
            best, rows = MD.cross_validate(cv_train, kind, grid, "_FOLD", folds, parallelism, model_seed, partitions)
            tuned[kind] = MD.best_point(rows, grid)
        else:
            best = MD.classifier(kind, model_seed).fit(x_train)
        candidates[kind] = MD.with_classifier(stages, best)
    x_train.unpersist()

    preds = None
    for kind, model in candidates.items():
        p = _holdout_predictions(model, test, kind)
        preds = p if preds is None else preds.unionByName(p)
    metrics = binary_metrics(preds, "Y", "PREDICTION")
    ranked = rank_models(metrics, metric, order=F.when(F.col("MODEL") == "gbt", 0).otherwise(1))
    selected = ranked.where("SELECTED").first()["MODEL"]
    model_path = MD.save_model(candidates[selected], join_path(out, "model"))

    summary = (metrics.join(ranked.select("MODEL", "SELECTED"), "MODEL")
               .select("MODEL", *METRIC_COLUMNS, F.lit(n_train).cast("long").alias("TRAIN_ROWS"),
                       F.lit(n_test).cast("long").alias("TEST_ROWS"), "SELECTED"))
    if tuned:
        # A setting is NULL for model kinds without it.
        names = {k: [n for n, _ in (grids or GRIDS)[k]] for k in tuned}
        for name in dict.fromkeys(n for own in names.values() for n in own):
            value = F.coalesce(*(F.when(F.col("MODEL") == k, F.lit(tuned[k][name])) for k in tuned if name in names[k]))
            summary = summary.withColumn(re.sub(r"(?=[A-Z])", "_", name).upper(), value)
        summary = summary.withColumn("CV_AUC", F.coalesce(
            *(F.when(F.col("MODEL") == k, F.lit(float(tuned[k]["metric"]))) for k in tuned)))
    return TrainingResult(out, model_path, summary, candidates[selected], selected, state,
                          test, train, candidates)


def training_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                 **options) -> DataFrame:
    """Train boosted trees end to end; one row of hold-out metrics."""
    res = run_training(spark, tables_dir, output_dir, kinds=("gbt",), **options)
    return res.summary.drop("SELECTED")


def multi_model_training_job(spark: SparkSession, tables_dir: str,
                             output_dir: str | None = None, metric: str = "AUC",
                             **options) -> DataFrame:
    """Train a random forest and boosted trees on one split, keep the better."""
    res = run_training(spark, tables_dir, output_dir, kinds=("random_forest", "gbt"),
                       metric=metric, **options)
    return res.summary


def compare_saved_models(test: DataFrame, candidates: Sequence[tuple[str, str]], metric: str = "AUC",
                         target_path: str | None = None) -> DataFrame:
    """Rank saved models by their metrics on ``test``, rows in the scoring layout with Y.

    ``candidates`` are (name, path) pairs; each model is loaded with its own medians and
    encoders, and a missing path is an error. Ties go to the earlier candidate. The best one
    is saved at ``target_path`` if given; otherwise nothing is saved."""
    models = {name: MD.load_model(path) for name, path in candidates}
    if len(models) < len(candidates):
        raise ValueError("candidates need different names")
    scores = reduce(DataFrame.unionByName, (_holdout_predictions(m, test, name) for name, m in models.items()))
    found = binary_metrics(scores)
    # One row per candidate, so that ranking and saving don't score again.
    metrics = test.sparkSession.createDataFrame(found.collect(), found.schema)
    order = F.array_position(F.array(*map(F.lit, models)), F.col("MODEL"))
    ranked = rank_models(metrics, metric, order=order)
    if target_path:
        MD.save_model(models[ranked.where("SELECTED").first()["MODEL"]], target_path)
    return metrics.join(ranked.select("MODEL", "RANK", "SELECTED"), "MODEL").select(
        "MODEL", *METRIC_COLUMNS, F.col("ROWS").alias("TEST_ROWS"), "RANK", "SELECTED")


def compare_saved_models_job(spark: SparkSession, tables_dir: str,
                             candidates: Sequence[tuple[str, str]] | None = None, metric: str = "AUC",
                             target_path: str | None = None) -> DataFrame:
    """Compare models that separate runs saved on the part of the balanced sample that no run
    trains on. Without ``candidates``, one run fits boosted trees and another a random forest."""
    if candidates is None:
        candidates = [(kind, run_training(spark, tables_dir, kinds=(kind,)).model_path)
                      for kind in ("gbt", "random_forest")]
    test = _split(prepared_training_rows(balanced_training_set(spark, tables_dir)), DEFAULT_SPLIT_SEED)[1]
    return compare_saved_models(test, candidates, metric, target_path)


def tuned_training_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                       **options) -> DataFrame:
    """Training job with boosted-tree settings chosen by 10-fold CV."""
    res = run_training(spark, tables_dir, output_dir, kinds=("gbt",), tune=True, **options)
    return res.summary.drop("SELECTED")


def tuned_forest_training_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                              **options) -> DataFrame:
    """Training job with random-forest settings chosen by 10-fold CV."""
    res = run_training(spark, tables_dir, output_dir, kinds=("random_forest",), tune=True, **options)
    return res.summary.drop("SELECTED")


def score_labelled_holdout(spark: SparkSession, tables_dir: str,
                           output_dir: str | None = None) -> DataFrame:
    """The training job's test part scored by its model, in the hold-out
    scores layout."""
    res = run_training(spark, tables_dir, output_dir)
    return _holdout_predictions(res.model, res.test, "gbt")


def model_roundtrip(spark: SparkSession, tables_dir: str, output_dir: str | None = None
                    ) -> DataFrame:
    """Save the training job's model, load it back and compare the two
    models' predictions on the test part, row by row, in one plan."""
    res = run_training(spark, tables_dir, output_dir)
    path = MD.save_model(res.model, join_path(res.output_dir, "model_roundtrip"))
    loaded = MD.load_model(path)
    first = res.model.transform(res.test)
    prob1, pred1 = MD.scored(first)
    before = first.select(*res.test.columns, pred1.alias("_P1"), prob1.alias("_PROB1"))
    after = loaded.transform(before)
    prob2, pred2 = MD.scored(after)
    diff = F.array_max(F.zip_with(F.col("_PROB1"), prob2, lambda a, b: F.abs(a - b)))
    return after.select("ROW_ID", F.col("_P1").alias("PREDICTION_BEFORE"),
                        pred2.alias("PREDICTION_AFTER"), diff.alias("MAX_PROB_DIFF"))


def feature_importance(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                       top: int = 10) -> DataFrame:
    """The ``top`` most important feature-vector slots of the trained model."""
    res = run_training(spark, tables_dir, output_dir)
    names = MD.slot_names_of(PipelineModel(res.model.stages[:-1]).transform(res.train.limit(0)))
    rows = MD.top_importances(res.model, names, top)
    return spark.createDataFrame(rows, "RANK int, FEATURE string, IMPORTANCE double")


def _fit_on_training_features(spark: SparkSession, tables_dir: str, kind: str,
                              output_dir: str | None, seed: int) -> DataFrame:
    checkpoint_dir(spark)
    out = output_dir or new_work_dir(spark, f"train-{kind}")
    prepared = training_rows(spark, tables_dir)
    state = fit_feature_state(prepared)
    stages = state.stages(prepared)
    assembled = MD.fixed_layout(
        PipelineModel(stages).transform(prepared).select("ROW_ID", MD.LABEL_COL, MD.FEATURES_COL),
        MD.fit_partitions(prepared.count()))
    fitted = MD.classifier(kind, seed).fit(assembled)
    model = MD.with_classifier(stages, fitted)
    MD.save_model(model, join_path(out, "model"))
    n_trees, depth = MD.tree_summary(fitted)
    scored = model.transform(prepared)
    acc = scored.select(MD.scored(scored)[1], "Y").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("PREDICTION") == F.col("Y")).alias("hit"))
    return acc.select(F.lit(kind).alias("MODEL"), F.lit(n_trees).alias("NUM_TREES"),
                      F.lit(depth).alias("MAX_TREE_DEPTH"), F.col("n").alias("TRAIN_ROWS"),
                      (F.col("hit") / F.col("n")).alias("TRAIN_ACCURACY"))


def train_random_forest(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                        seed: int = MD.MODEL_SEED) -> DataFrame:
    """Fit a 20-tree random forest on all training features; summary row."""
    return _fit_on_training_features(spark, tables_dir, "random_forest", output_dir, seed)


def train_boosted_trees(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                        seed: int = MD.MODEL_SEED) -> DataFrame:
    """Fit 20 rounds of boosted trees on all training features; summary row."""
    return _fit_on_training_features(spark, tables_dir, "gbt", output_dir, seed)


GRID_SCHEMAS = {
    "random_forest": ("MAX_DEPTH int, NUM_TREES int, MIN_INSTANCES_PER_NODE int, "
                      "BOOTSTRAP boolean, IMPURITY string, AVG_METRIC double"),
    "gbt": "MAX_DEPTH int, STEP_SIZE double, MIN_INSTANCES_PER_NODE int, AVG_METRIC double",
}
GRIDS = {"random_forest": MD.RANDOM_FOREST_GRID, "gbt": MD.BOOSTED_TREES_GRID}


def run_tuning(spark: SparkSession, tables_dir: str, kind: str, output_dir: str | None = None,
               split_seed: int = DEFAULT_SPLIT_SEED, folds: int = 10, parallelism: int = MD.PARALLEL_FITS,
               seed: int = MD.MODEL_SEED, partitions: int | None = None) -> tuple[list[tuple], dict]:
    """Cross-validate ``kind`` over its grid on the 80% training part of the
    training features, refit the best point on that part and save it."""
    checkpoint_dir(spark)
    out = output_dir or new_work_dir(spark, f"tune-{kind}")
    prepared = training_rows(spark, tables_dir)
    state = fit_feature_state(prepared)
    stages = state.stages(prepared)
    train, _, n_train, _ = _split(prepared, split_seed)
    x_train = PipelineModel(stages).transform(train) \
        .withColumn("_FOLD", fold_column("ROW_ID", split_seed, folds))
    fitted, rows = MD.cross_validate(x_train, kind, GRIDS[kind], "_FOLD", folds, parallelism, seed,
                                     partitions or MD.fit_partitions(n_train))
    best = MD.best_point(rows, GRIDS[kind])
    MD.save_model(MD.with_classifier(stages, fitted), join_path(out, "model"))
    return rows, best


def tune_random_forest(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Mean fold label AUC of every point of the 108-point forest grid."""
    rows, _ = run_tuning(spark, tables_dir, "random_forest", **options)
    return spark.createDataFrame(rows, GRID_SCHEMAS["random_forest"])


def tune_boosted_trees(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Mean fold label AUC of every point of the 27-point boosted-tree grid."""
    rows, _ = run_tuning(spark, tables_dir, "gbt", **options)
    return spark.createDataFrame(rows, GRID_SCHEMAS["gbt"])


def _text(v) -> str:
    return ("true" if v else "false") if isinstance(v, bool) else str(v)


def best_hyperparameters(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """The winning grid point of each tuned model type, one row per parameter."""
    out = []
    for kind in ("random_forest", "gbt"):
        _, best = run_tuning(spark, tables_dir, kind, **options)
        out += [(kind, name, _text(best[name]), float(best["metric"])) for name, _ in GRIDS[kind]]
    return spark.createDataFrame(out, "MODEL string, PARAM_NAME string, PARAM_VALUE string, "
                                      "AVG_METRIC double")
