"""Approximate reports stay within their stated error of the exact values,
and model summaries obey their laws."""

from __future__ import annotations

from conftest import data_dir
from pyspark.sql import functions as F

from sitesense.operators import features as FE
from sitesense.plans import extraction, features, quality, training


def test_distinct_files_per_day_within_ten_percent(spark):
    path = data_dir("sf0.01")
    approx = {r.DAY: r for r in quality.approx_distinct_files_per_day(spark, path).collect()}
    states = spark.read.parquet(f"{path}/qd_state.parquet").where("STIME IS NOT NULL")
    day = F.to_date(F.timestamp_add("MILLISECOND", F.col("STIME"),
                                    F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")))
    exact = states.groupBy(day.alias("DAY")).agg(F.count(F.lit(1)).alias("ROWS"),
                                                 F.countDistinct("ID_FILE").alias("FILES"))
    rows = exact.collect()
    assert {r.DAY for r in rows} == set(approx)
    for r in rows:
        assert approx[r.DAY].ROWS == r.ROWS
        assert abs(approx[r.DAY].FILES - r.FILES) <= 0.1 * r.FILES


def test_gps_delay_quantiles_rank_error(spark):
    path = data_dir("sf0.01")
    values = sorted(r[0] for r in extraction.sequence_features(spark, path)
                    .where("GPS_DELAY IS NOT NULL").select("GPS_DELAY").collect())
    n = len(values)
    last = None
    for r in extraction.approx_gps_delay_quantiles(spark, path).orderBy("PROBABILITY_LEVEL").collect():
        q, d = r.PROBABILITY_LEVEL, r.DELAY
        assert d in values
        assert sum(v < d for v in values) <= (q + 0.001) * n
        assert sum(v <= d for v in values) >= (q - 0.001) * n
        assert last is None or d >= last
        last = d


def test_approx_medians_rank_error(spark):
    path = data_dir("odd")
    prepared = features.training_rows(spark, path)
    approx = {r.FEATURE: r for r in features.approx_feature_medians(spark, path).collect()}
    for col in FE.MEDIAN_COLUMNS:
        vals = [r[0] for r in prepared.select(F.col(col).cast("double")).collect()]
        vals = [v for v in vals if v is not None and v == v]
        n = len(vals)
        m = approx[col].MEDIAN
        assert approx[col].VALUES == n
        assert m in vals
        assert sum(v < m for v in vals) <= 0.501 * n
        assert sum(v <= m for v in vals) >= 0.499 * n


def test_feature_importance_laws(spark):
    rows = training.feature_importance(spark, data_dir("sf0.001")).orderBy("RANK").collect()
    assert [r.RANK for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 10
    imps = [r.IMPORTANCE for r in rows]
    assert all(i >= 0 for i in imps) and imps == sorted(imps, reverse=True)
    assert sum(imps) <= 1.0 + 1e-9
    assert len({r.FEATURE for r in rows}) == len(rows)
