"""Training jobs that choose the settings of their trees by cross-validation."""

from __future__ import annotations

import pytest
from conftest import data_dir
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from sitesense.plans import training
from sitesense.sources.schema import SchemaMismatch, struct_of, write_schema


def test_forest_settings_come_from_the_grid(spark):
    grid = (("maxDepth", (1, 4)), ("numTrees", (3,)), ("bootstrap", (True,)))
    result = training.run_training(spark, data_dir("sf0.01"), kinds=("random_forest",), tune=True, folds=2,
                                   partitions=2, grids={"random_forest": grid})
    row = result.summary.first()
    assert (row.MODEL, row.MAX_DEPTH, row.NUM_TREES, row.BOOTSTRAP) == ("random_forest", 4, 3, True)
    assert 0.5 < row.CV_AUC <= 1
    assert training.MD.tree_summary(result.model) == (3, 4)


def test_extract_is_checked_against_the_stored_schema(spark, tmp_path):
    path = write_schema(spark, struct_of([("NOT_IN_THE_EXTRACT", "int")]), str(tmp_path / "schema"))
    with pytest.raises(SchemaMismatch):
        training.run_training(spark, data_dir("sf0.001"), snapshot=path)


def test_training_rows_are_kept_until_all_models_are_fitted(spark, monkeypatch):
    make, given = training.MD.classifier, []

    def watched(kind, seed):
        model = make(kind, seed, maxDepth=1)
        fit = model.fit

        def keep_and_fit(rows):
            given.append((rows, rows.storageLevel.useMemory))
            return fit(rows)
        model.fit = keep_and_fit
        return model

    monkeypatch.setattr(training.MD, "classifier", watched)
    training.run_training(spark, data_dir("sf0.001"), kinds=("random_forest", "gbt"))
    assert [stored for _, stored in given] == [True, True]
    assert not given[0][0].storageLevel.useMemory


def test_rows_are_computed_once_for_all_folds_and_grid_points(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("array<double>")
    def features(i):
        computed.add(1)
        return [float(i % 7), float(i % 5)]

    training.checkpoint_dir(spark)
    rows = spark.range(200).select(
        F.col("id").alias("ROW_ID"), (F.col("id") % 7 > 3).cast("int").alias("Y"),
        array_to_vector(features("id")).alias(training.MD.FEATURES_COL), (F.col("id") % 2).cast("int").alias("FOLD"))
    grid = (("maxDepth", (1, 3)), ("numTrees", (2,)))
    _, points = training.MD.cross_validate(rows, "random_forest", grid, "FOLD", folds=2, partitions=2)
    assert [point[:2] for point in points] == [(1, 2), (3, 2)]
    assert computed.value == 200


@pytest.fixture
def labelled_points(spark):
    training.checkpoint_dir(spark)
    return spark.range(400).select(
        F.col("id").alias("ROW_ID"), (F.col("id") % 7).between(2, 4).cast("int").alias("Y"),
        array_to_vector(F.array((F.col("id") % 7).cast("double"), (F.col("id") % 5).cast("double")))
        .alias(training.MD.FEATURES_COL), (F.col("id") % 3).cast("int").alias("FOLD"))


def test_fits_of_small_folds_run_on_one_partition(labelled_points, monkeypatch):
    fit, dealt = RandomForestClassifier._fit, []

    def count_and_fit(self, rows):
        dealt.append(rows.rdd.getNumPartitions())
        return fit(self, rows)

    monkeypatch.setattr(RandomForestClassifier, "_fit", count_and_fit)
    grid = (("maxDepth", (1, 3)), ("numTrees", (1,)))
    best, points = training.MD.cross_validate(labelled_points, "random_forest", grid, "FOLD", folds=3, partitions=4)
    assert dealt == [1] * 6 + [4]
    assert points[0][-1] < points[1][-1]
    assert training.MD.tree_summary(best) == (1, 2)


def test_every_row_needs_a_fold(labelled_points):
    grid = (("maxDepth", (1,)),)
    for folds in (2, 4):
        with pytest.raises(ValueError, match="fold"):
            training.MD.cross_validate(labelled_points, "random_forest", grid, "FOLD", folds=folds, partitions=2)
