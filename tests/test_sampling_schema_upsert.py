"""Sampling and splitting invariants, schema checks and per-file upserts."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from sitesense.operators.sampling import BALANCE_RATES, split_part
from sitesense.plans import extraction, labels
from sitesense.sources.schema import (
    SchemaMismatch,
    read_schema,
    schema_rows,
    validate_schema,
    write_schema,
)


def test_split_is_partition_independent_and_keeps_copies_together(spark):
    path = data_dir("sf0.01")
    a = labels.train_test_split(spark, path)
    b = labels.all_examples(spark, path, "SOURCE_TABLE").repartition(13) \
        .select("ROW_ID", "SOURCE_TABLE", split_part("ROW_ID").alias("PART"))
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.groupBy("ROW_ID").agg(F.countDistinct("PART").alias("k")).where("k > 1").count() == 0
    distinct = a.dropDuplicates(["ROW_ID"])
    n = distinct.count()
    test = distinct.where("PART = 'test'").count()
    assert abs(test - 0.2 * n) <= 4 * math.sqrt(n * 0.2 * 0.8)


def test_balanced_sample_rates_within_four_sigma(spark):
    path = data_dir("sf0.01")
    sampled = labels.balanced_examples(spark, path)
    union = labels.all_examples(spark, path, "SOURCE_TABLE")
    for table, wanted, rate in BALANCE_RATES:
        if rate in (0.0, 1.0) or wanted is None and rate == 1.0:
            continue
        cond = F.col("SOURCE_TABLE") == table
        if wanted:
            cond = cond & F.col("ENV_LABEL").isin(*wanted)
        eligible = union.where(cond).count()
        got = sampled.where(cond).count()
        assert abs(got - rate * eligible) <= 4 * math.sqrt(eligible * rate * (1 - rate)) + 1


def test_balanced_sample_is_reproducible(spark):
    path = data_dir("odd")
    a = labels.balanced_training_set(spark, path, seed=5).select("ROW_ID").collect()
    b = labels.balanced_training_set(spark, path, seed=5).select("ROW_ID").collect()
    c = labels.balanced_training_set(spark, path, seed=6).select("ROW_ID").collect()
    assert sorted(a) == sorted(b) and sorted(a) != sorted(c)


def test_schema_contract(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "A long, B string, C double")
    assert validate_schema(df, [("A", "bigint"), ("B", "string")]) is df
    with pytest.raises(SchemaMismatch):
        validate_schema(df, [("A", "bigint"), ("D", "int")])
    with pytest.raises(SchemaMismatch):
        validate_schema(df, [("A", "int")])


def test_schema_snapshot_roundtrip(spark):
    ext = extraction.extract_measurements(spark, data_dir("sf0.001"))
    path = os.path.join(tempfile.mkdtemp(prefix="schema-"), "snap")
    write_schema(spark, ext.schema, path)
    write_schema(spark, ext.schema, path)
    back = read_schema(spark, path)
    assert [(f.name, f.dataType) for f in back.fields] == [(f.name, f.dataType)
                                                          for f in ext.schema.fields]
    assert schema_rows(spark, back).count() == 29
