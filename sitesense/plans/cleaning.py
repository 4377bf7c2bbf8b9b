"""Cleaning of the raw telemetry tables before extraction.

Every row gets one outcome. Copies are counted by an aggregate over all columns rather than
numbered by a window, so that a row repeated very often costs one row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitesense.functions.columns import valid_position
from sitesense.session import join_path, new_work_dir
from sitesense.sources.tables import CHILD_TABLES, RAW_TABLES, Tables, table_path, write_table


def counted_rows(table: DataFrame) -> DataFrame:
    """Each distinct row of ``table`` once, with its number of COPIES. NULL equals NULL and NaN
    equals NaN. -0.0 equals 0.0 as well, but grouping would turn it into 0.0: rows that differ
    in this are kept apart, and FIRST is true for one of them."""
    signed = [name for name, kind in table.dtypes if kind in ("double", "float")]
    minus = {name: f"_MINUS_{i}" for i, name in enumerate(signed)}
    rows = table.groupBy(*table.columns, *((F.col(c).cast("string") == "-0.0").alias(m) for c, m in minus.items())) \
        .agg(F.count(F.lit(1)).alias("COPIES"))
    first = F.lit(True)
    if signed:
        first = F.row_number().over(Window.partitionBy(*table.columns).orderBy(*minus.values())) == 1
    return rows.withColumn("FIRST", first).select(
        *(F.when(F.col(minus[c]), F.lit(-0.0)).otherwise(F.col(c)).alias(c) if c in minus else c for c in table.columns),
        "COPIES", "FIRST")


def row_outcomes(table: DataFrame, files: DataFrame | None = None, states: DataFrame | None = None,
                 usable: Column | None = None) -> DataFrame:
    """The distinct rows of ``table`` with their number of COPIES and their OUTCOME: NO_FILE if
    the ID_FILE is not in ``files``, NO_STATE if the measurement is not in ``states``,
    BAD_POSITION unless ``usable``, REPEATED if an equal row comes first, else KEPT. Checks
    that are not given pass."""
    rows = counted_rows(table)
    outcome = F.when(F.col("FIRST"), "KEPT").otherwise("REPEATED")
    if usable is not None:
        outcome = F.when(F.coalesce(usable, F.lit(False)), outcome).otherwise("BAD_POSITION")
    if states is not None:
        known = states.select("ID_FILE", F.col("ID").alias("ID_STATE")).distinct().withColumn("_STATE", F.lit(True))
        rows = rows.join(known, ["ID_FILE", "ID_STATE"], "left")
        outcome = F.when(F.col("_STATE").isNull(), "NO_STATE").otherwise(outcome)
    if files is not None:
        rows = rows.join(files.select("ID_FILE").distinct().withColumn("_FILE", F.lit(True)), "ID_FILE", "left")
        outcome = F.when(F.col("_FILE").isNull(), "NO_FILE").otherwise(outcome)
    return rows.select(*table.columns, "COPIES", outcome.alias("OUTCOME"))


def set_aside(outcomes: DataFrame) -> DataFrame:
    """All rows that are not kept, copies included, with their OUTCOME: REPEATED for the
    copies of a kept row."""
    kept = F.col("OUTCOME") == "KEPT"
    copies = F.col("COPIES") - F.when(kept, 1).otherwise(0)
    rows = outcomes.withColumn("_COPY", F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies))))
    return rows.withColumn("OUTCOME", F.when(kept, "REPEATED").otherwise(F.col("OUTCOME"))).drop("_COPY", "COPIES")


def outcome_counts(outcomes: DataFrame, name: str) -> DataFrame:
    """TABLE_NAME, OUTCOME and ROWS for the outcomes that occur."""
    kept = F.col("OUTCOME") == "KEPT"
    parts = F.array(F.struct(F.col("OUTCOME"), F.when(kept, 1).otherwise(F.col("COPIES")).alias("ROWS")),
                    F.struct(F.lit("REPEATED").alias("OUTCOME"),
                             F.when(kept, F.col("COPIES") - 1).otherwise(0).alias("ROWS")))
    return (outcomes.select(F.inline(parts)).groupBy("OUTCOME").agg(F.sum("ROWS").alias("ROWS"))
            .where("ROWS > 0").select(F.lit(name).alias("TABLE_NAME"), "OUTCOME", "ROWS"))


def clean_telemetry(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean the seven raw tables and report how many rows had which outcome.

    Writes below ``output_dir``: ``cleaned/<table>.parquet`` with the rows to extract from, in
    the tables' own columns, and ``quarantine/<table>.parquet`` with all other rows and their
    OUTCOME. Both are overwritten, so a rerun replaces what a stopped run left."""
    out = output_dir or new_work_dir(spark, "cleaning")
    tables = Tables(spark, tables_dir)
    files, states = tables.read("qb_file", ["ID_FILE"]), tables.read("qd_state", ["ID_FILE", "ID"])
    reports = []
    for name in RAW_TABLES:
        outcomes = row_outcomes(
            tables.read(name), None if name == "qb_file" else files, states if name in CHILD_TABLES else None,
            valid_position("LAT", "LON") if name == "qd_state_gps" else None)
        # Stored once: the two tables and the report would each repeat the joins.
        stored = spark.read.parquet(write_table(outcomes, table_path(join_path(out, "outcomes"), name)))
        write_table(stored.where("OUTCOME = 'KEPT'").drop("OUTCOME", "COPIES"), table_path(join_path(out, "cleaned"), name))
        write_table(set_aside(stored), table_path(join_path(out, "quarantine"), name))
        reports.append(outcome_counts(stored, name))
    return reduce(DataFrame.unionByName, reports)
