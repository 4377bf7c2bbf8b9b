"""Population stability index against a brute-force computation."""

from __future__ import annotations

import math
import random

import pytest

from sitesense.operators.drift import binned, long_format, psi_from_bins, population_stability


def _brute_psi(ref_bins, cur_bins, eps=1e-4):
    keys = set(ref_bins) | set(cur_bins)
    total = 0.0
    for k in keys:
        p = max(ref_bins.count(k) / len(ref_bins), eps)
        q = max(cur_bins.count(k) / len(cur_bins), eps)
        total += (q - p) * math.log(q / p)
    return total


def _bin(v, edges):
    if v is None or v != v:
        return "NULL"
    return "#" + str(sum(1 for e in edges if e < v))


def test_psi_matches_brute_force(spark):
    rnd = random.Random(3)
    ref = [(rnd.gauss(0, 1) if rnd.random() > 0.05 else None, rnd.choice(["a", "b", None]))
           for _ in range(800)]
    cur = [(rnd.gauss(0.5, 1.2) if rnd.random() > 0.2 else float("nan"), rnd.choice(["a", "c"]))
           for _ in range(500)]
    schema = "x double, k string"
    r = long_format(spark.createDataFrame(ref, schema), {"x": "x"}, {"k": "k"})
    c = long_format(spark.createDataFrame(cur, schema), {"x": "x"}, {"k": "k"})
    edges_list = [-1.0, -0.3, 0.0, 0.4, 1.1]
    edges = spark.createDataFrame([("x", edges_list)], "FEATURE string, EDGES array<double>")
    got = {row.FEATURE: row for row in psi_from_bins(binned(r, edges), binned(c, edges)).collect()}
    want_x = _brute_psi([_bin(v, edges_list) for v, _ in ref], [_bin(v, edges_list) for v, _ in cur])
    want_k = _brute_psi(["NULL" if k is None else "=" + k for _, k in ref],
                        ["NULL" if k is None else "=" + k for _, k in cur])
    assert got["x"].PSI == pytest.approx(want_x, rel=1e-9)
    assert got["k"].PSI == pytest.approx(want_k, rel=1e-9)
    assert got["x"].BASELINE_ROWS == 800 and got["x"].CURRENT_ROWS == 500


def test_identical_tables_have_zero_psi(spark):
    rows = [(float(i % 37), str(i % 5)) for i in range(1000)]
    df = long_format(spark.createDataFrame(rows, "x double, k string"), {"x": "x"}, {"k": "k"})
    for row in population_stability(df, df).collect():
        assert row.PSI == pytest.approx(0.0, abs=1e-12)
