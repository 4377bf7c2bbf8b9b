"""Stays: unbroken stretches of measurements in one environment.

One file can hold a large share of all measurements, so no window sorts a whole file.
Files are cut into buckets of consecutive state ids, and stretches are found within each
bucket. Only a bucket's first and last stretch can go on in a neighbouring bucket. Those,
two per bucket at most, are then joined along the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitesense.operators.sequence import DEFAULT_BUCKET_WIDTH

MAX_STEP = 900


def _goes_on(before: Column, seconds: str, max_step: int) -> Column:
    """Whether a stretch continues after ``before``, its (seconds, environment)."""
    step = F.col(seconds) - before["s"]
    same = (F.col("ENVIRONMENT") == before["e"]) & (step >= 0) & (step <= max_step)
    return F.coalesce(same, F.lit(False))


def _merged(stretches: DataFrame, *keys: str) -> DataFrame:
    """One row per key from the stretches that form one stay."""
    return stretches.groupBy("ID_FILE", *keys).agg(
        F.min("FIRST_STATE").alias("FIRST_STATE"), F.max("LAST_STATE").alias("LAST_STATE"),
        F.first("ENVIRONMENT").alias("ENVIRONMENT"), F.sum("MEASUREMENTS").alias("MEASUREMENTS"),
        F.min_by("START_SEC", "FIRST_STATE").alias("START_SEC"),
        F.max_by("END_SEC", "LAST_STATE").alias("END_SEC"))


def find_stays(measurements: DataFrame, max_step: int = MAX_STEP,
               bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Stays of ``measurements`` (ID_FILE, ID_STATE, STIME_SEC, ENVIRONMENT; one row per
    measurement). A stay ends where the environment changes and where the time to the next
    measurement is unknown, negative or above ``max_step`` seconds.

    Returns ID_FILE, FIRST_STATE, LAST_STATE, ENVIRONMENT, MEASUREMENTS, START_SEC, END_SEC
    and DURATION_SEC. Unknown times give NULLs. The result does not depend on
    ``bucket_width``."""
    bucket = Window.partitionBy("ID_FILE", "_BUCKET")
    ordered = bucket.orderBy("ID_STATE")
    rows = measurements.select(
        "ID_FILE", "ID_STATE", "STIME_SEC", "ENVIRONMENT",
        F.expr(f"ID_STATE div {int(bucket_width)}").alias("_BUCKET"))
    before = F.lag(F.struct(F.col("STIME_SEC").alias("s"), F.col("ENVIRONMENT").alias("e"))).over(ordered)
    numbered = (rows.withColumn("_BEFORE", before)
                .withColumn("_BEGINS", (~_goes_on(F.col("_BEFORE"), "STIME_SEC", max_step)).cast("int"))
                .withColumn("_PART", F.sum("_BEGINS").over(ordered))
                .withColumn("_PARTS", F.sum("_BEGINS").over(bucket)))
    stretches = _merged(numbered.select(
        "ID_FILE", "_BUCKET", "_PART", "_PARTS", F.col("ID_STATE").alias("FIRST_STATE"),
        F.col("ID_STATE").alias("LAST_STATE"), "ENVIRONMENT", F.lit(1).alias("MEASUREMENTS"),
        F.col("STIME_SEC").alias("START_SEC"), F.col("STIME_SEC").alias("END_SEC")),
        "_BUCKET", "_PART", "_PARTS")

    at_edge = (F.col("_PART") == 1) | (F.col("_PART") == F.col("_PARTS"))
    along = Window.partitionBy("ID_FILE").orderBy("FIRST_STATE")
    previous = F.lag(F.struct(F.col("END_SEC").alias("s"), F.col("ENVIRONMENT").alias("e"))).over(along)
    # A later stretch of a bucket begins a stay of its own, as was found inside the bucket.
    edges = (stretches.where(at_edge).withColumn("_BEFORE", previous)
             .withColumn("_BEGINS", F.when((F.col("_PART") == 1) & _goes_on(F.col("_BEFORE"), "START_SEC", max_step),
                                           0).otherwise(1))
             .withColumn("_STAY", F.sum("_BEGINS").over(along)))
    stays = _merged(edges, "_STAY").drop("_STAY").unionByName(
        stretches.where(~at_edge).drop("_BUCKET", "_PART", "_PARTS"))
    return stays.withColumn("DURATION_SEC", F.col("END_SEC") - F.col("START_SEC"))


def measured_environments(scored: DataFrame, states: DataFrame, seconds: Column) -> DataFrame:
    """One row per scored measurement with its environment: OUTDOOR if the mean outdoor
    probability of its rows exceeds 0.5, else INDOOR. ``seconds`` is the time of a row of
    ``states``, whose ids are unique."""
    mean = F.avg(F.element_at("PROBABILITY", 2))
    measured = scored.groupBy("ID_FILE", "ID_STATE").agg(
        F.when(mean > 0.5, "OUTDOOR").otherwise("INDOOR").alias("ENVIRONMENT"))
    times = states.select("ID_FILE", F.col("ID").alias("ID_STATE"), seconds.alias("STIME_SEC"))
    return measured.join(times, ["ID_FILE", "ID_STATE"])
