"""Boundary cases of the column expressions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sitesense.functions import columns as C
from sitesense.functions import vocab
from sitesense.operators.sampling import replicate_rows


def values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_millis_to_seconds_rounds_half_up(spark):
    df = spark.createDataFrame([(1499,), (1500,), (2500,), (None,)], "t long")
    assert values(df, C.millis_to_seconds("t")) == [1, 2, 3, None]


def test_gps_delay_clamps_both_sides(spark):
    df = spark.createDataFrame([(d,) for d in (-32001, -32000, 32000, 32001)] + [(None,)],
                               "d long")
    out = values(df.select(F.lit(0).cast("long").alias("z"), "d"), C.gps_delay("d", "z"))
    assert out == [-32000, -32000, 32000, -32000, None]


def test_haversine_distances(spark):
    rows = [(0.0, 0.0, 0.0, 0.0), (0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 0.0, 180.0),
            (None, 0.0, 0.0, 1.0), (48.1, 11.5, 48.1, 11.5)]
    df = spark.createDataFrame(rows, "la double, lo double, lb double, lob double")
    out = values(df, C.haversine_metres("la", "lo", "lb", "lob"))
    assert out == [0, 111195, 20015087, None, 0]


def test_dbm_to_milliwatts(spark):
    df = spark.createDataFrame([(0,), (-30,), (None,)], "l int")
    out = values(df, C.dbm_to_milliwatts("l"))
    assert out[0] == 1.0 and out[1] == pytest.approx(0.001) and out[2] is None


def test_weekend_and_time_of_day_follow_berlin_clock_change(spark):
    # 2021-03-28 is a Sunday; Berlin moves from UTC+1 to UTC+2 at 01:00 UTC.
    df = spark.createDataFrame([(1616893199,), (1616893200,), (None,)], "s long")
    assert values(df, C.weekday("s")) == [0, 0, None]
    assert values(df, C.weekend_flag("s")) == [1, 1, None]
    assert values(df, C.local_hour("s")) == [1, 3, None]


def test_time_of_day_bands(spark):
    # Berlin is UTC+1 in January: local hour h is UTC hour h - 1.
    base = 1610236800  # 2021-01-10 00:00 UTC
    hours = [5, 6, 11, 12, 17, 18]
    df = spark.createDataFrame([(base + (h - 1) * 3600,) for h in hours] + [(None,)], "s long")
    out = values(df, C.time_of_day("s", null_value="UNKNOWN"))
    assert out == ["NIGHT", "MORNING", "MORNING", "AFTERNOON", "AFTERNOON", "NIGHT", "UNKNOWN"]


def test_time_features_ignore_session_time_zone(spark):
    df = spark.createDataFrame([(1616893199,), (1616893200,), (1616976000,)], "s long")
    expected = df.select(C.local_hour("s"), C.weekday("s")).collect()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert df.select(C.local_hour("s"), C.weekday("s")).collect() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_valid_position_bounds(spark):
    df = spark.createDataFrame([(90.0, 0.0), (90.1, 0.0), (None, 0.0), (float("nan"), 0.0),
                                (-90.0, -180.0), (0.0, 180.0001)], "lat double, lon double")
    out = values(df, F.coalesce(C.valid_position("lat", "lon"), F.lit(False)))
    assert out == [True, False, False, False, True, False]


def test_null_outlier(spark):
    df = spark.createDataFrame([(99999.0,), (100000.0,), (-100000.0,), (None,)], "v double")
    assert values(df, C.null_outlier("v")) == [99999.0, None, None, None]


def test_binary_label(spark):
    labels = ["METRO", "INDOOR", "i", "o", "v", None, "METRO ", "indoor"]
    df = spark.createDataFrame([(x,) for x in labels], "l string")
    assert values(df, C.binary_label("l")) == [0, 0, 0, 1, 1, 1, 1, 1]
    assert values(df, C.binary_label("l", values=("i", "o"))) == list("iiiooooo")


def test_restrict_category_is_exact(spark):
    df = spark.createDataFrame([("LTE",), ("lte",), (None,), (" LTE",)], "t string")
    assert values(df, C.restrict_category("t", vocab.TYPE)) == ["LTE", "UNKNOWN", "UNKNOWN",
                                                                "UNKNOWN"]


def test_parse_label_time_forms(spark):
    texts = ["2021-03-25 11:11:13.716", "2021-03-25T11:11:13", " 2021-03-25 11:11:13.123456789 ",
             "2021-02-30 01:00:00", "N/A", None, "2021-03-25 24:00:00", "2021-03-25 11:11"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = values(df, C.timestamp_to_seconds(C.parse_label_time("t")))
    assert out[:3] == [1616670673, 1616670673, 1616670673]
    assert out[3:] == [None] * 5


def test_hash_unit_is_stable_and_in_range(spark):
    df = spark.range(0, 2000).withColumn("u", C.hash_unit("id", 7, "sample"))
    stats = df.agg(F.min("u"), F.max("u"), F.avg("u")).first()
    assert 0.0 <= stats[0] and stats[1] < 1.0 and abs(stats[2] - 0.5) < 0.05
    again = df.repartition(7).select("id", C.hash_unit("id", 7, "sample").alias("v"))
    assert again.join(df, "id").where("u <> v").count() == 0


def test_replicate_rows_makes_k_plus_one_copies(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k int, s string")
    out = replicate_rows(df, 2).groupBy("k", "s").count().orderBy("k").collect()
    assert [(r.k, r.s, r["count"]) for r in out] == [(1, "a", 6), (2, None, 3)]
