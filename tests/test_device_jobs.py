"""Stays, cleaning and erasure: their laws on small made-up rows and on the test tables."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from conftest import data_dir

from sitesense.operators.stays import find_stays, measured_environments
from sitesense.plans import cleaning, erasure
from sitesense.plans.extraction import extract_measurements
from sitesense.sources.tables import RAW_TABLES, Tables, write_table


def rows_of(df):
    """The rows as a multiset; text makes NaN equal to itself."""
    return Counter(repr(tuple(r)) for r in df.collect())


def stays_by_walking(rows):
    out = []
    for file, state, seconds, environment in sorted(rows, key=lambda r: r[:2]):
        last = out[-1] if out else None
        if (last and last[0] == file and last[3] == environment and seconds is not None
                and last[6] is not None and 0 <= seconds - last[6] <= 900):
            last[2], last[4], last[6] = state, last[4] + 1, seconds
        else:
            out.append([file, state, state, environment, 1, seconds, seconds])
    return sorted((*r, None if r[5] is None or r[6] is None else r[6] - r[5]) for r in out)


@pytest.mark.parametrize("width", [1, 2, 3, 1 << 19])
def test_stays_do_not_depend_on_buckets(spark, width):
    rng, rows = random.Random(3), []
    for file in range(6):
        state, seconds = 0, 1000
        for _ in range(rng.choice([1, 2, 60])):
            state, seconds = state + rng.randint(1, 4), seconds + rng.choice([0, 5, 900, 901, -1, 60, 60, 60])
            rows.append((file, state, None if rng.random() < 0.05 else seconds, rng.choice(["INDOOR"] * 3 + ["OUTDOOR"])))
    df = spark.createDataFrame(rows, "ID_FILE long, ID_STATE long, STIME_SEC long, ENVIRONMENT string")
    got = find_stays(df, bucket_width=width)
    assert sorted(map(tuple, got.collect())) == stays_by_walking(rows)
    assert find_stays(df.where("false"), bucket_width=width).count() == 0


def test_rows_of_a_measurement_are_averaged(spark):
    scored = spark.createDataFrame([(1, 1, [0.4, 0.6]), (1, 1, [0.7, 0.3]), (1, 2, [0.2, 0.8]), (1, 3, [0.5, 0.5])],
                                   "ID_FILE long, ID_STATE long, PROBABILITY array<double>")
    states = spark.createDataFrame([(1, 1, 10), (1, 2, None), (1, 3, 30), (1, 4, 40)], "ID_FILE long, ID long, T long")
    got = {r["ID_STATE"]: (r["ENVIRONMENT"], r["STIME_SEC"]) for r in measured_environments(scored, states, states["T"]).collect()}
    assert got == {1: ("INDOOR", 10), 2: ("OUTDOOR", None), 3: ("INDOOR", 30)}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def cleaned(request, spark, tmp_path_factory):
    out, folder = str(tmp_path_factory.mktemp("cleaning")), data_dir(request.param)
    return folder, out, cleaning.clean_telemetry(spark, folder, out).collect()


def test_cleaning_keeps_and_sets_aside_every_row(spark, cleaned):
    folder, out, report = cleaned
    for name in RAW_TABLES:
        raw = Tables(spark, folder).read(name)
        kept = Tables(spark, os.path.join(out, "cleaned")).read(name).select(*raw.columns)
        aside = Tables(spark, os.path.join(out, "quarantine")).read(name)
        counted = {r["OUTCOME"]: r["ROWS"] for r in report if r["TABLE_NAME"] == name}
        assert rows_of(kept) + rows_of(aside.select(*raw.columns)) == rows_of(raw)
        assert counted.pop("KEPT", 0) == kept.count() and counted == dict(aside.groupBy("OUTCOME").count().collect())


def test_cleaned_tables_give_each_measurement_once(spark, cleaned):
    folder, out, _ = cleaned
    again = cleaning.clean_telemetry(spark, os.path.join(out, "cleaned")).collect()
    assert {r["OUTCOME"] for r in again} == {"KEPT"}
    once = rows_of(extract_measurements(spark, os.path.join(out, "cleaned")))
    assert once == Counter(set(rows_of(extract_measurements(spark, folder))))


def remaining(spark, out):
    return {name: rows_of(Tables(spark, os.path.join(out, "remaining")).read(name)) for name in
            (*RAW_TABLES, "label_origin", "env_indoor", "env_outdoor", "geo_labeled", "man_labeled", "holdout_scores")}


def test_erasing_in_turn_equals_erasing_at_once(spark, tmp_path):
    folder = data_dir("sf0.001")
    one, other = [r["DEVICE_ID"] for r in Tables(spark, folder).read("qb_file").select("DEVICE_ID").distinct()
                  .orderBy("DEVICE_ID").limit(2).collect()]
    out = [str(tmp_path / x) for x in "abcd"]
    both = erasure.erase_devices(spark, folder, [other, one], out[0]).collect()
    assert len(both) == 13 and sum(r["ERASED_ROWS"] for r in both) > 0
    erasure.erase_devices(spark, folder, [one], out[1])
    erasure.erase_devices(spark, os.path.join(out[1], "remaining"), [other], out[2])
    assert remaining(spark, out[0]) == remaining(spark, out[2])
    nothing = erasure.erase_devices(spark, os.path.join(out[2], "remaining"), [one, other, -5], out[3]).collect()
    assert {r["ERASED_ROWS"] for r in nothing} == {0}
    with pytest.raises(ValueError, match="belongs to"):
        erasure.erase_devices(spark, folder, [one], out[0])


def test_stopped_erasure_goes_on_without_losing_rows(spark, tmp_path, monkeypatch):
    folder = data_dir("sf0.001")
    device = erasure.busiest_device(Tables(spark, folder))
    files = {r[0] for r in Tables(spark, folder).read("qb_file").where(f"DEVICE_ID = {device[0]}").select("ID_FILE").collect()}
    states = Tables(spark, folder).read("qd_state", ["ID_FILE", "ID"])
    want = rows_of(states.where(~states["ID_FILE"].isin(*files)))
    # The 13 tables are written first, then each of the two results twice: aside, then in place.
    for stop in range(13, 17):
        results, out = str(tmp_path / f"results{stop}"), str(tmp_path / f"erasure{stop}")
        for name in ("df_extract_prediction", "df_predict"):
            write_table(states, os.path.join(results, name))
        written = []

        def stopping(df, path, *args):
            if len(written) == stop:
                # As a stopped overwrite leaves it: the old rows are gone, the new ones incomplete.
                write_table(df.limit(1), path)
                raise RuntimeError("stopped")
            written.append(path)
            return write_table(df, path, *args)

        with monkeypatch.context() as patch, pytest.raises(RuntimeError):
            patch.setattr(erasure, "write_table", stopping)
            erasure.erase_devices(spark, folder, None, out, [results])
        erasure.erase_devices(spark, folder, None, out, [results])
        for name in ("df_extract_prediction", "df_predict"):
            assert rows_of(spark.read.parquet(os.path.join(results, name))) == want, (stop, name)
