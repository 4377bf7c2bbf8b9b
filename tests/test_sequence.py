"""Neighbour guards, bucket boundaries and plan shape of the sequence features."""

from __future__ import annotations

import pytest

from sitesense.operators.sequence import add_sequence_features

SCHEMA = ("ID_FILE long, ID_STATE long, STIME_SEC long, LTIME_SEC long, SPEED double, "
          "LAT double, LON double, ACTIVITY_STATE string")


def pair(file_id, gap, age_a=10, age_b=10):
    """Two states of one file: the second ``gap`` seconds after the first."""
    s = 1616400000
    return [(file_id, 1, s, s - age_a, 1.5, 48.0, 11.0, "STILL"),
            (file_id, 2, s + gap, s + gap - age_b, 2.5, 48.001, 11.0, "WALKING")]


def second_rows(spark, rows, **options):
    df = spark.createDataFrame(rows, SCHEMA)
    out = add_sequence_features(df, **options).where("ID_STATE = 2").orderBy("ID_FILE")
    return out.collect()


@pytest.mark.parametrize("width", [1, 2, 1 << 16])
def test_previous_fix_gap_limits(spark, width):
    gaps = [-1, 0, 900, 901]
    rows = [r for i, g in enumerate(gaps) for r in pair(i, g)]
    got = [r.LAG_SPEED for r in second_rows(spark, rows, bucket_width=width)]
    assert got == [None, 1.5, 1.5, None]


def test_next_fix_gap_limits(spark):
    gaps = [960, 961]
    rows = [r for i, g in enumerate(gaps) for r in pair(i, g)]
    df = spark.createDataFrame(rows, SCHEMA)
    firsts = add_sequence_features(df).where("ID_STATE = 1").orderBy("ID_FILE").collect()
    assert [r.LEAD_SPEED for r in firsts] == [2.5, None]
    assert [r.LEAD_LTIME for r in firsts] == [960, None]


@pytest.mark.parametrize("which", ["a", "b"])
def test_fix_age_limits(spark, which):
    ages = [-1, 0, 180, 181]
    rows = []
    for i, a in enumerate(ages):
        rows += pair(i, 60, age_a=a if which == "a" else 10, age_b=a if which == "b" else 10)
    got = [r.LAG_LTIME is not None for r in second_rows(spark, rows)]
    assert got == [False, True, True, False]


def test_activity_gap_limits(spark):
    gaps = [-5, 899, 900]
    rows = [r for i, g in enumerate(gaps) for r in pair(i, g)]
    got = [r.LAG_ACTIVITY for r in second_rows(spark, rows)]
    assert got == ["STILL", "STILL", None]


def test_single_row_file_has_no_neighbours(spark):
    df = spark.createDataFrame([(9, 5, 1616400000, 1616399990, 1.0, 48.0, 11.0, "STILL")], SCHEMA)
    r = add_sequence_features(df).first()
    assert all(r[c] is None for c in ("LAG_LTIME", "LAG_SPEED", "LAG_LAT", "LAG_LON",
                                      "LAG_ACTIVITY", "LEAD_LTIME", "LEAD_SPEED",
                                      "LEAD_ACTIVITY", "DISTANCE"))
    assert r.GPS_DELAY == 10


def test_distance_and_delay(spark):
    r = second_rows(spark, pair(0, 60, age_b=40000))[0]
    assert r.DISTANCE is None and r.GPS_DELAY == -32000
    r = second_rows(spark, pair(0, 60))[0]
    assert r.DISTANCE == 111 and r.GPS_DELAY == 10


def test_neighbours_cross_empty_buckets(spark):
    # States 1, 7 and 20 with bucket width 3 sit in buckets 0, 2 and 6.
    s = 1616400000
    rows = [(1, i, s + k * 60, s + k * 60 - 5, float(k), 48.0, 11.0, "STILL")
            for k, i in enumerate([1, 7, 20])]
    df = spark.createDataFrame(rows, SCHEMA)
    out = add_sequence_features(df, bucket_width=3).orderBy("ID_STATE").collect()
    assert [r.LAG_SPEED for r in out] == [None, 0.0, 1.0]
    assert [r.LEAD_SPEED for r in out] == [1.0, 2.0, None]


def test_plan_has_no_python_and_no_cartesian(spark):
    rows = [r for i, g in enumerate([10, 20]) for r in pair(i, g)]
    df = add_sequence_features(spark.createDataFrame(rows, SCHEMA))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for marker in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert marker not in plan
