"""Plan shape at scale: with broadcasts disabled (as for large child
tables), the extraction shuffles every input once on its join key and never
re-shuffles between the child joins; the neighbour window runs its input
shuffle once for both of its branches; column pruning reaches the scans."""

from __future__ import annotations

import re

import pytest
from conftest import data_dir

from sitesense.plans import extraction, quality


@pytest.fixture
def no_broadcast(spark):
    old = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold",
                                          "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    for k, v in old.items():
        spark.conf.set(k, v)


def _exchanges(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"Exchange (hashpartitioning\([^)]*\))", plan)


def test_extraction_shuffles_each_input_once(no_broadcast):
    df = extraction.extract_measurements(no_broadcast, data_dir("sf0.001"))
    ex = _exchanges(df)
    # States: once by file for the registry check, once on the key; the
    # registry once; the five child tables once each.
    assert len(ex) == 8
    assert sum("ID_STATE" in e or "ID#" in e for e in ex) == 6


def test_window_input_shuffle_is_reused(spark):
    df = extraction.sequence_features(spark, data_dir("sf0.001"))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in final


def test_scans_read_only_used_columns(spark):
    df = quality.lookup_position(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(LAT), IsNotNull(LON), GreaterThanOrEqual(LAT,50.0)" in plan
    seq = extraction.movement_by_activity_time(spark, data_dir("sf0.001"))
    read = re.findall(r"ReadSchema: struct<([^>]*)>", seq._jdf.queryExecution()
                      .executedPlan().toString())
    sens = [r for r in read if "LIGHT" in r or "MAGNET" in r]
    assert sens == [], "the movement report needs no sensor columns"
