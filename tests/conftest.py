"""Shared fixtures: a local Spark session, DuckDB views over the test tables
and an order-insensitive comparison of two result tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLE_NAMES = ("qb_file", "qd_state", "qd_state_gps", "qd_state_cell", "qd_state_wifi",
               "qd_state_sens", "qd_state_batt", "env_indoor", "env_outdoor", "geo_labeled",
               "man_labeled", "holdout_scores", "label_origin")


def data_dir(name: str) -> str:
    """A folder of test tables below TEST_DATA_DIR (sf0.001, sf0.01, odd...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[8]").appName("sitesense-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "8g")
               .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="sitesense-test-"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck():
    cache: dict[str, duckdb.DuckDBPyConnection] = {}

    def get(folder: str) -> duckdb.DuckDBPyConnection:
        if folder not in cache:
            cache[folder] = duck_views(folder)
        return cache[folder]
    return get


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x)) for x in v.toArray())
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    return a == b


def _round_floats(v, digits=9):
    if isinstance(v, float):
        return float(f"{v:.{digits}g}")
    if isinstance(v, tuple):
        return tuple(_round_floats(x, digits) for x in v)
    return v


def assert_same_rows(spark_df, duck_rel, rel: float = 1e-9, ordered: bool = False) -> int:
    """Assert a Spark DataFrame and a DuckDB relation hold the same multiset
    of rows (same columns in the same order); floats compare with ``rel``.
    Returns the row count."""
    assert list(spark_df.columns) == list(duck_rel.columns), (spark_df.columns, duck_rel.columns)
    lrows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    rrows = [tuple(_norm(v) for v in r) for r in duck_rel.fetchall()]
    assert len(lrows) == len(rrows), (len(lrows), len(rrows))
    if not ordered:
        lrows.sort(key=lambda r: _key(_round_floats(r)))
        rrows.sort(key=lambda r: _key(_round_floats(r)))
    for a, b in zip(lrows, rrows):
        assert _close(a, b, rel), (a, b)
    return len(lrows)
