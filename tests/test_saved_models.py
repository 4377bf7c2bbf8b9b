"""Saved models compared, exchanged and applied to measurements."""

from __future__ import annotations

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from sitesense.operators import models
from sitesense.plans import training
from sitesense.plans.extraction import extract_measurements
from sitesense.plans.features import scoring_features


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def run(spark, folder):
    return training.run_training(spark, folder, kinds=("gbt", "random_forest"))


@pytest.fixture(scope="module")
def saved(run, tmp_path_factory):
    out = tmp_path_factory.mktemp("models")
    return {kind: models.save_model(model, str(out / kind)) for kind, model in run.candidates.items()}


def by_model(df):
    return {r["MODEL"]: r.asDict() for r in df.collect()}


def test_saved_candidates_are_ranked_as_in_training(spark, folder, run, saved, tmp_path):
    target = str(tmp_path / "best")
    got = by_model(training.compare_saved_models_job(spark, folder, list(saved.items()), target_path=target))
    want = by_model(run.summary)
    for name, row in got.items():
        for column in (*training.METRIC_COLUMNS, "TEST_ROWS"):
            assert row[column] == pytest.approx(want[name][column])
    assert sorted(r["RANK"] for r in got.values()) == [1, 2]
    best = next(name for name, r in got.items() if r["SELECTED"])
    assert got[best]["AUC"] == max(r["AUC"] for r in got.values())
    predictions = [models.load_model(path).transform(run.test).select("ROW_ID", "prediction").orderBy("ROW_ID", "prediction").collect()
                   for path in (target, saved[best])]
    assert predictions[0] == predictions[1]


def test_candidates_do_not_affect_each_other(run, saved):
    alone = training.compare_saved_models(run.test, [("only", saved["gbt"])]).first()
    twice = training.compare_saved_models(run.test, [("z", saved["gbt"]), ("a", saved["gbt"])])
    assert {r["MODEL"]: r["RANK"] for r in twice.collect()} == {"z": 1, "a": 2}
    assert {r["AUC"] for r in twice.collect()} == {alone["AUC"]}
    with pytest.raises(ValueError, match="different names"):
        training.compare_saved_models(run.test, [("a", saved["gbt"]), ("a", saved["gbt"])])
    with pytest.raises(Exception, match="(?i)exist"):
        training.compare_saved_models(run.test, [("gone", saved["gbt"] + "-missing")])
