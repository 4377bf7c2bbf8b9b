"""Extraction reports: the measurement table and what is derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesense.functions import columns as C
from sitesense.functions import vocab
from sitesense.operators.extract import EXTRACT_FIELDS, extract_from_tables
from sitesense.operators.profile import band_counts, share_of_total
from sitesense.operators.sequence import add_sequence_features
from sitesense.session import join_path, new_work_dir
from sitesense.sources.schema import read_schema, schema_rows, validate_schema, write_schema
from sitesense.sources.tables import Tables


def extract_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 29-column measurement table, checked against its field list."""
    out = extract_from_tables(Tables(spark, tables_dir).raw_set())
    return validate_schema(out, EXTRACT_FIELDS)


def sequence_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements with neighbour fix, speed, activity, distance and delay."""
    return add_sequence_features(extract_measurements(spark, tables_dir))


# Extraction columns the neighbour features are computed from.
NEIGHBOUR_INPUTS = ("ID_FILE", "ID_STATE", "STIME_SEC", "LTIME_SEC", "SPEED", "LAT", "LON",
                    "ACTIVITY_STATE")


def narrow_sequence_features(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    """Neighbour features over only the extraction columns a report needs.

    The neighbour window shares one shuffle between its two branches by
    carrying every input column through both; projecting first keeps that
    set (and so the columns read from storage) to what the report uses. The
    child joins still run, on their keys, because they multiply rows."""
    ext = extract_measurements(spark, tables_dir)
    return add_sequence_features(ext.select(*dict.fromkeys([*NEIGHBOUR_INPUTS, *extra])))


def first_moving_fixes(spark: SparkSession, tables_dir: str, limit: int = 50) -> DataFrame:
    """The earliest ``limit`` measurements that moved since their previous
    fresh fix. ``orderBy(...).limit(n)`` plans as a distributed top-k: each
    partition keeps its own n best rows and only those reach the final merge."""
    seq = narrow_sequence_features(spark, tables_dir)
    return (seq.where(F.col("DISTANCE") > 0)
            .orderBy(F.col("STIME_SEC").asc_nulls_last(), F.col("LTIME_SEC").asc_nulls_last(),
                     F.col("ID_FILE").asc_nulls_last(), F.col("ID_STATE").asc_nulls_last())
            .limit(limit)
            .select("ID_FILE", "ID_STATE", "STIME_SEC", "LTIME_SEC", "LAT", "LON", "LAG_LAT",
                    "LAG_LON", "DISTANCE"))


FILL_CATEGORY_COLUMNS = ("STYPE", "ACTIVITY_STATE", "SOURCE", "TYPE", "BATT_CHARGE")


def fill_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracted measurements with NULL category values replaced by UNKNOWN;
    other values, empty or unlisted ones included, are kept as they are."""
    ext = extract_measurements(spark, tables_dir)
    return ext.select("ID_FILE", "ID_STATE", *FILL_CATEGORY_COLUMNS) \
        .fillna(vocab.UNKNOWN, subset=list(FILL_CATEGORY_COLUMNS))


DUMMY_VOCABULARIES = (("STYPE", vocab.STYPE), ("TYPE", vocab.TYPE), ("SOURCE", vocab.SOURCE),
                      ("BATT_CHARGE", vocab.BATT_CHARGE), ("ACTIVITY_STATE", vocab.ACTIVITY))


def fixed_dummies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One 0/1 column ``<col>_<value>`` per declared vocabulary value."""
    ext = extract_measurements(spark, tables_dir)
    return ext.select("ID_FILE", "ID_STATE", *[
        F.col(col).eqNullSafe(F.lit(value)).cast("int").alias(f"{col}_{value}")
        for col, values in DUMMY_VOCABULARIES for value in values])


def movement_by_activity_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements and distance moved per activity and time of day."""
    seq = narrow_sequence_features(spark, tables_dir)
    return (seq.select(C.restrict_category("ACTIVITY_STATE", vocab.ACTIVITY)
                       .alias("ACTIVITY_STATE_CAT"),
                       C.time_of_day("STIME_SEC", null_value=vocab.UNKNOWN).alias("TIME_DAY"),
                       "DISTANCE")
            .groupBy("ACTIVITY_STATE_CAT", "TIME_DAY")
            .agg(F.count(F.lit(1)).alias("ROWS"),
                 F.count("DISTANCE").alias("MOVED_ROWS"),
                 F.coalesce(F.sum("DISTANCE"), F.lit(0)).cast("long").alias("TOTAL_DISTANCE"))
            .withColumn("AVG_DISTANCE",
                        F.when(F.col("MOVED_ROWS") > 0,
                               F.col("TOTAL_DISTANCE") / F.col("MOVED_ROWS"))))


GPS_DELAY_BUCKETS = ("NULL", "CLAMPED", "NEGATIVE", "0-60", "61-180", "181-3600", "3601-32000")


def gps_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per band of the clamped fix delay, with each band's share."""
    d = F.col("GPS_DELAY")
    band = (F.when(d.isNull(), "NULL").when(d == -32000, "CLAMPED").when(d < 0, "NEGATIVE")
            .when(d <= 60, "0-60").when(d <= 180, "61-180").when(d <= 3600, "181-3600")
            .otherwise("3601-32000"))
    seq = narrow_sequence_features(spark, tables_dir).select(band.alias("BUCKET"))
    return share_of_total(band_counts(spark, seq, GPS_DELAY_BUCKETS))


def wifi_share_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of measurements connected to Wi-Fi per Europe/Berlin hour."""
    ext = extract_measurements(spark, tables_dir)
    return (ext.select(C.local_hour("STIME_SEC").alias("HOUR"), "WIFI_CONNECTED_INT")
            .groupBy("HOUR")
            .agg(F.count(F.lit(1)).alias("ROWS"),
                 F.count(F.when(F.col("WIFI_CONNECTED_INT") == 1, 1)).alias("WIFI_ROWS"))
            .withColumn("WIFI_SHARE", F.col("WIFI_ROWS") / F.col("ROWS")))


def speed_by_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed statistics per reported activity; NaN speeds are left out."""
    ext = extract_measurements(spark, tables_dir)
    speed = F.when(~F.isnan("SPEED"), F.col("SPEED"))
    return (ext.select(C.restrict_category("ACTIVITY_STATE", vocab.ACTIVITY)
                       .alias("ACTIVITY_STATE_CAT"), speed.alias("_SPEED"))
            .groupBy("ACTIVITY_STATE_CAT")
            .agg(F.count(F.lit(1)).alias("ROWS"), F.count("_SPEED").alias("SPEED_ROWS"),
                 F.avg("_SPEED").alias("AVG_SPEED"), F.max("_SPEED").alias("MAX_SPEED")))


def neighbour_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: rows that get previous/next fix and activity features."""
    seq = narrow_sequence_features(spark, tables_dir)
    return seq.groupBy("ID_FILE").agg(
        F.count(F.lit(1)).alias("ROWS"), F.count("LAG_LTIME").alias("LAG_FIX_ROWS"),
        F.count("LEAD_LTIME").alias("LEAD_FIX_ROWS"),
        F.count("LAG_ACTIVITY").alias("LAG_ACTIVITY_ROWS"),
        F.count("LEAD_ACTIVITY").alias("LEAD_ACTIVITY_ROWS"),
        F.count("DISTANCE").alias("MOVED_ROWS"))


def approx_gps_delay_quantiles(spark: SparkSession, tables_dir: str,
                               levels: tuple[float, ...] = (0.01, 0.05, 0.25, 0.5, 0.75,
                                                            0.95, 0.99),
                               accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the clamped fix delay. ``percentile_approx``
    merges fixed-size sketches, so memory stays bounded at any scale; the
    rank error is at most 1/accuracy of the row count."""
    seq = narrow_sequence_features(spark, tables_dir)
    q = seq.agg(F.percentile_approx("GPS_DELAY", list(levels), accuracy).alias("Q"))
    return q.select(F.posexplode("Q").alias("_I", "DELAY")).select(
        F.element_at(F.array(*[F.lit(float(v)) for v in levels]), F.col("_I") + 1)
        .alias("PROBABILITY_LEVEL"), F.col("DELAY").cast("long").alias("DELAY"))


def schema_snapshot(spark: SparkSession, tables_dir: str,
                    snapshot_path: str | None = None) -> DataFrame:
    """Store the measurement table's field list as JSON text (overwriting)
    and return the stored list read back: POSITION, FIELD_NAME, FIELD_TYPE.
    Only the plan's schema is needed; no table data is read."""
    ext = extract_measurements(spark, tables_dir)
    path = snapshot_path or join_path(new_work_dir(spark, "schema"), "df_extract_prediction")
    write_schema(spark, ext.schema, path)
    return schema_rows(spark, read_schema(spark, path))
