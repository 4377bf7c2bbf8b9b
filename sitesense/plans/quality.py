"""Data-quality reports over the raw telemetry and labelled tables.

They explain what the extraction drops or changes: unregistered files,
missing or impossible fixes, sentinel values, repeated child rows, orphan
readings, clocks out of range and values outside the vocabularies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitesense.functions import columns as C
from sitesense.functions import vocab
from sitesense.operators.extract import registered_states
from sitesense.operators.profile import (
    band_counts,
    null_counts,
    outside_vocabulary,
    repeated_rows,
)
from sitesense.operators.sequence import neighbours
from sitesense.session import join_path, new_work_dir
from sitesense.sources.schema import SchemaMismatch
from sitesense.sources.tables import (
    CHILD_TABLES,
    LABELLED_TABLES,
    RAW_FIELDS,
    RAW_TABLES,
    Tables,
    write_table,
)

KEYS = ["ID_FILE", "ID_STATE"]


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def lookup_position(spark: SparkSession, tables_dir: str, lat_min: float = 50.0,
                    lat_max: float = 51.0, lon_min: float = 8.0,
                    lon_max: float = 10.0) -> DataFrame:
    """Location fixes inside a latitude/longitude box, bounds inclusive. The
    range predicates reach the Parquet scan as pushed filters."""
    gps = Tables(spark, tables_dir).raw("qd_state_gps")
    return gps.where(F.col("LAT").between(lat_min, lat_max)
                     & F.col("LON").between(lon_min, lon_max))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count of every stored column of the raw and labelled tables."""
    t = Tables(spark, tables_dir)
    return _union_all([null_counts(t.read(name), name) for name in RAW_TABLES + LABELLED_TABLES])


def orphan_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States whose upload file is not registered (an anti join)."""
    t = Tables(spark, tables_dir)
    states = t.raw("qd_state")
    return states.join(t.raw("qb_file"), "ID_FILE", "left_anti").select(*states.columns)


def orphan_state_quarantine(spark: SparkSession, tables_dir: str,
                            output_path: str | None = None) -> DataFrame:
    """States of unregistered files, written to their own table at
    ``output_path`` (a fresh work folder by default), overwriting; returns
    the stored table."""
    path = output_path or join_path(new_work_dir(spark, "quarantine"), "df_orphan_states")
    write_table(orphan_states(spark, tables_dir), path)
    return spark.read.parquet(path)


def invalid_fix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixes with a missing or impossible position per raw location source."""
    gps = Tables(spark, tables_dir).raw("qd_state_gps")
    invalid = ~F.coalesce(C.valid_position("LAT", "LON"), F.lit(False))
    return (gps.groupBy("SOURCE")
            .agg(F.count(F.lit(1)).alias("ROWS"), F.count_if(invalid).alias("INVALID_ROWS"))
            .withColumn("INVALID_SHARE", F.col("INVALID_ROWS") / F.col("ROWS")))


def states_without_fix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered states the extraction drops for want of a valid fix."""
    t = Tables(spark, tables_dir)
    states = registered_states(t.raw("qd_state"), t.raw("qb_file")).select(*KEYS)
    fixes = (t.raw("qd_state_gps").groupBy(*KEYS)
             .agg(F.max(F.coalesce(C.valid_position("LAT", "LON"), F.lit(False)))
                  .alias("_VALID")))
    return (states.join(fixes, KEYS, "left")
            .where(~F.coalesce(F.col("_VALID"), F.lit(False)))
            .select("ID_STATE", "ID_FILE",
                    F.when(F.col("_VALID").isNull(), "NO_FIX").otherwise("INVALID_POSITION")
                    .alias("REASON")))


def magnetometer_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentinel magnetometer values per axis that cleaning turns into NULL."""
    sens = Tables(spark, tables_dir).raw("qd_state_sens")
    axes = ("MAGNET_X", "MAGNET_Y", "MAGNET_Z")
    aggs = []
    for a in axes:
        v = F.col(a)
        aggs += [F.count_if(v.isNull()).alias(f"{a}_N"),
                 F.count_if(v.isNotNull() & ~(F.abs(v) < C.MAGNET_LIMIT)).alias(f"{a}_O"),
                 F.count_if(F.abs(v) < C.MAGNET_LIMIT).alias(f"{a}_K")]
    row = sens.agg(F.count(F.lit(1)).alias("ROWS"), *aggs)
    per_axis = F.array(*[F.struct(F.lit(a).alias("AXIS"), F.col(f"{a}_N").alias("NULL_ROWS"),
                                  F.col(f"{a}_O").alias("OUTLIER_ROWS"),
                                  F.col(f"{a}_K").alias("KEPT_ROWS")) for a in axes])
    return row.select("ROWS", F.inline(per_axis)).select(
        "AXIS", "ROWS", "NULL_ROWS", "OUTLIER_ROWS", "KEPT_ROWS")


# Raw category columns and the vocabulary each is checked against.
CATEGORY_CHECKS = (("qd_state", "STYPE", vocab.STYPE),
                   ("qd_state", "ACTIVITY_STATE", vocab.ACTIVITY),
                   ("qd_state_gps", "SOURCE", vocab.SOURCE),
                   ("qd_state_cell", "TYPE", vocab.TYPE),
                   ("qd_state_batt", "BATT_CHARGE", vocab.BATT_CHARGE))


def unknown_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw values outside the vocabularies, which feature building maps to
    UNKNOWN, counted per table column."""
    t = Tables(spark, tables_dir)
    return _union_all([outside_vocabulary(t.read(table, [col]), col, values, f"{table}.{col}")
                       for table, col, values in CATEGORY_CHECKS])


def child_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows and repeated keys of each child table."""
    t = Tables(spark, tables_dir)
    frames = []
    for name in CHILD_TABLES:
        keys = KEYS + (["SLOT"] if name == "qd_state_cell" else [])
        frames.append(repeated_rows(t.read(name), name, keys))
    return _union_all(frames)


def child_orphan_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child rows that point at no existing state (same id and file)."""
    t = Tables(spark, tables_dir)
    states = t.raw("qd_state").select(F.col("ID").alias("ID_STATE"), "ID_FILE", F.lit(True)
                                      .alias("_HIT"))
    frames = []
    for name in CHILD_TABLES:
        child = t.read(name, KEYS)
        frames.append(child.join(states, KEYS, "left")
                      .agg(F.count(F.lit(1)).alias("ROWS"),
                           F.count_if(F.col("_HIT").isNull()).alias("ORPHAN_ROWS"))
                      .select(F.lit(name).alias("TABLE_NAME"), "ROWS", "ORPHAN_ROWS"))
    return _union_all(frames)


def _state_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States with their rounded seconds and the previous state's seconds
    within the same file (by id), through the skew-safe bucketed window."""
    st = Tables(spark, tables_dir).raw("qd_state").select(
        "ID", "ID_FILE", C.millis_to_seconds("STIME").alias("STIME_SEC"))
    return neighbours(st, ["STIME_SEC"], partition="ID_FILE", order="ID") \
        .select("ID", "ID_FILE", "STIME_SEC", F.col("_PREV").alias("_PREV"))


def out_of_order_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States recorded earlier than the preceding state of their file."""
    steps = _state_steps(spark, tables_dir)
    prev = F.col("_PREV.STIME_SEC")
    return (steps.where(F.col("STIME_SEC") < prev)
            .select("ID", "ID_FILE", "STIME_SEC", prev.alias("PREV_STIME_SEC"),
                    (F.col("STIME_SEC") - prev).alias("STEP")))


SAMPLING_GAP_BUCKETS = ("NULL", "NEGATIVE", "0", "1-899", "900", "901-959", "960",
                        "961-3600", "OVER_3600")


def sampling_gap_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time steps between consecutive states of a file, in bands around the
    neighbour-window limits."""
    steps = _state_steps(spark, tables_dir).where(F.col("_PREV").isNotNull())
    d = F.col("STIME_SEC") - F.col("_PREV.STIME_SEC")
    band = (F.when(d.isNull(), "NULL").when(d < 0, "NEGATIVE").when(d == 0, "0")
            .when(d <= 899, "1-899").when(d == 900, "900").when(d <= 959, "901-959")
            .when(d == 960, "960").when(d <= 3600, "961-3600").otherwise("OVER_3600"))
    return band_counts(spark, steps.select(band.alias("BUCKET")), SAMPLING_GAP_BUCKETS)


# Device clocks outside this range (epoch ms, bounds valid) are implausible:
# 2010-01-01 00:00:00 UTC and the last second a signed 32-bit count holds.
CLOCK_MIN_MS = 1262304000000
CLOCK_MAX_MS = 2147483647000


def clock_outlier_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States with a missing or implausible device clock."""
    st = Tables(spark, tables_dir).raw("qd_state")
    s = F.col("STIME")
    reason = (F.when(s.isNull(), "NULL_TIME").when(s < CLOCK_MIN_MS, "TOO_EARLY")
              .when(s > CLOCK_MAX_MS, "TOO_LATE"))
    return st.select("ID", "ID_FILE", "STIME", reason.alias("REASON")) \
        .where(F.col("REASON").isNotNull())


def file_sequence_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file of the state table: states, time range, registration and
    states with a valid fix. The fix flag is a left join on the state key
    (evenly spread); the per-file step is a partial aggregate, so a hot file
    does not land in one task; only the per-file result meets the registry."""
    t = Tables(spark, tables_dir)
    st = t.raw("qd_state").select(F.col("ID").alias("ID_STATE"), "ID_FILE",
                                  C.millis_to_seconds("STIME").alias("STIME_SEC"))
    fixed = (t.raw("qd_state_gps").where(C.valid_position("LAT", "LON"))
             .select(*KEYS).distinct().withColumn("_FIX", F.lit(1)))
    per_file = (st.join(fixed, KEYS, "left").groupBy("ID_FILE")
                .agg(F.count(F.lit(1)).alias("STATES"), F.min("STIME_SEC").alias("MIN_STIME_SEC"),
                     F.max("STIME_SEC").alias("MAX_STIME_SEC"),
                     F.count("_FIX").alias("VALID_FIX_STATES")))
    registry = t.raw("qb_file").select("ID_FILE").distinct().withColumn("_REG", F.lit(True))
    return (per_file.join(registry, "ID_FILE", "left")
            .select("ID_FILE", "STATES", "MIN_STIME_SEC", "MAX_STIME_SEC",
                    F.coalesce("_REG", F.lit(False)).alias("REGISTERED"), "VALID_FIX_STATES"))


def daily_state_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States per stored calendar day and trigger type."""
    st = Tables(spark, tables_dir).raw("qd_state")
    return (st.select("YEAR", "MONTH", "DAY",
                      C.restrict_category("STYPE", vocab.STYPE).alias("STYPE_CAT"))
            .groupBy("YEAR", "MONTH", "DAY", "STYPE_CAT").agg(F.count(F.lit(1)).alias("ROWS")))


def signal_level_by_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary-cell signal level per network type, in dBm and milliwatts."""
    cell = Tables(spark, tables_dir).raw("qd_state_cell").where(F.col("SLOT") == 0)
    return (cell.select(C.restrict_category("TYPE", vocab.TYPE).alias("TYPE_CAT"), "LEVEL")
            .groupBy("TYPE_CAT")
            .agg(F.count(F.lit(1)).alias("ROWS"), F.count("LEVEL").alias("LEVEL_ROWS"),
                 F.avg("LEVEL").alias("AVG_LEVEL_DBM"),
                 F.avg(C.dbm_to_milliwatts("LEVEL")).alias("AVG_LEVEL_MW")))


CELL_PATTERNS = ("SLOT0_ONLY", "SLOT0_AND_1", "SLOT1_ONLY", "NONE", "OTHER")


def cell_slot_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States by the SIM slots their cell rows cover."""
    t = Tables(spark, tables_dir)
    st = t.raw("qd_state").select(F.col("ID").alias("ID_STATE"), "ID_FILE")
    slot = F.col("SLOT")
    per_state = t.raw("qd_state_cell").groupBy(*KEYS).agg(
        F.max((slot == 0).cast("int")).alias("_S0"), F.max((slot == 1).cast("int")).alias("_S1"),
        F.max(F.coalesce(~slot.isin(0, 1), F.lit(True)).cast("int")).alias("_SX"))
    pattern = (F.when(F.col("_SX").isNull(), "NONE").when(F.col("_SX") == 1, "OTHER")
               .when((F.col("_S0") == 1) & (F.col("_S1") == 1), "SLOT0_AND_1")
               .when(F.col("_S0") == 1, "SLOT0_ONLY").otherwise("SLOT1_ONLY"))
    labelled = st.join(per_state, KEYS, "left").select(pattern.alias("PATTERN"))
    return band_counts(spark, labelled, CELL_PATTERNS, column="PATTERN", count_name="STATES")


def approx_distinct_files_per_day(spark: SparkSession, tables_dir: str,
                                  relative_sd: float = 0.01) -> DataFrame:
    """Rows (exact) and distinct files (HyperLogLog++, ``relative_sd``
    standard error) per UTC day of the state time. HLL sketches have a fixed
    size, so the aggregate needs bounded memory however many files a day has."""
    st = Tables(spark, tables_dir).raw("qd_state").where(F.col("STIME").isNotNull())
    day = F.to_date(F.timestamp_add("MILLISECOND", F.col("STIME"),
                                    F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")))
    return (st.select(day.alias("DAY"), "ID_FILE").groupBy("DAY")
            .agg(F.count(F.lit(1)).alias("ROWS"),
                 F.approx_count_distinct("ID_FILE", relative_sd).alias("FILES")))


def schema_drift_report(spark: SparkSession, tables_dir: str,
                        fail_on_drift: bool = False) -> DataFrame:
    """Each raw table's fields against the fields the extraction reads.
    Only Parquet footers are read; the report has one row per expected field.
    With ``fail_on_drift`` a failed check raises instead of returning."""
    t = Tables(spark, tables_dir)
    rows = []
    for table in RAW_TABLES:
        actual = {f.name: f.dataType.simpleString() for f in t.read(table).schema.fields}
        for name, kind in RAW_FIELDS[table]:
            got = actual.get(name)
            status = "MISSING" if got is None else ("OK" if got == kind else "TYPE_CHANGED")
            rows.append((table, name, kind, got, status))
    passed = all(r[4] == "OK" for r in rows)
    if fail_on_drift and not passed:
        raise SchemaMismatch("raw tables drifted: " + ", ".join(
            f"{r[0]}.{r[1]} {r[4]}" for r in rows if r[4] != "OK"))
    schema = T.StructType([T.StructField(n, T.StringType()) for n in
                           ("TABLE_NAME", "FIELD_NAME", "EXPECTED_TYPE", "ACTUAL_TYPE", "STATUS")])
    return spark.createDataFrame(rows, schema).withColumn("PASSED", F.lit(passed))

