"""Fitted trees do not depend on how the training rows were stored."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from sitesense.operators import models as MD


@pytest.mark.parametrize("kind, small", [("random_forest", {"numTrees": 4}), ("gbt", {"maxIter": 3})])
def test_same_rows_in_other_partitions_give_the_same_trees(spark, kind, small):
    noise = [F.rand(seed).alias(f"x{seed}") for seed in range(4)]
    rows = spark.range(0, 2000, 1, 1).select(F.col("id").alias("ROW_ID"), *noise)
    rows = rows.withColumn(MD.LABEL_COL, (F.col("x0") + F.col("x1") * F.col("x2") > 0.8).cast("int"))
    rows = VectorAssembler(inputCols=["x0", "x1", "x2", "x3"], outputCol=MD.FEATURES_COL).transform(rows)
    rows = spark.createDataFrame(rows.select("ROW_ID", MD.LABEL_COL, MD.FEATURES_COL).collect())
    trees = [MD.classifier(kind, **small).fit(MD.fixed_layout(stored)).toDebugString.split("\n", 1)[1]
             for stored in (rows.coalesce(1), rows.repartition(5), rows.orderBy(F.desc("ROW_ID")))]
    assert trees[0] == trees[1] == trees[2]


def test_large_training_sets_are_dealt_over_more_partitions():
    assert [MD.fit_partitions(n) for n in (0, 26_000, 800_001, 16_000_000)] == [8, 8, 9, 160]
