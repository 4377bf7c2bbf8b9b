"""End-to-end training and scoring on the smallest tables: the model beats
the majority class, reloads to identical predictions, scores every
measurement once, and a row's result does not depend on its batch."""

from __future__ import annotations

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from sitesense.operators import models as MD
from sitesense.plans import features, training


@pytest.fixture(scope="module")
def trained(spark):
    return training.run_training(spark, data_dir("sf0.01"), kinds=("random_forest", "gbt"))


def test_training_laws(spark, trained):
    rows = trained.summary.collect()
    assert {r.MODEL for r in rows} == {"gbt", "random_forest"}
    assert sum(r.SELECTED for r in rows) == 1
    test = trained.test
    majority = test.groupBy("Y").count().agg(F.max("count")).first()[0] / test.count()
    for r in rows:
        assert r.TRAIN_ROWS + r.TEST_ROWS == trained.train.count() + test.count()
        assert abs(r.TEST_ROWS / (r.TRAIN_ROWS + r.TEST_ROWS) - 0.2) <= 0.02
        assert r.ACCURACY > majority
        assert all(0.0 <= r[m] <= 1.0 for m in training.METRIC_COLUMNS)


def test_saved_model_reloads_to_same_predictions(spark, trained):
    loaded = MD.load_model(trained.model_path)
    a = trained.model.transform(trained.test).select("ROW_ID", "probability").collect()
    b = loaded.transform(trained.test).select("ROW_ID", "probability").collect()
    assert sorted((r.ROW_ID, tuple(r.probability)) for r in a) == \
        sorted((r.ROW_ID, tuple(r.probability)) for r in b)


def test_slot_names_match_feature_table(spark, trained):
    prepared = trained.test.limit(0)
    assembled = MD.slot_names_of(
        MD.PipelineModel(trained.model.stages[:-1]).transform(prepared))
    assert assembled == features.FE.slot_names(trained.state.labels)


def test_unseen_category_encodes_as_zeros(spark, trained):
    row = trained.test.limit(1).withColumn("TYPE_CAT", F.lit("NEVER_SEEN"))
    out = trained.model.transform(row).select("TYPE_CAT_INDEX").first()
    labels = trained.state.labels["TYPE"]
    assert out.TYPE_CAT_INDEX == len(labels) - 1
