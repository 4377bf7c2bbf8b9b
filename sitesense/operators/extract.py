"""Extraction: join the seven raw telemetry tables into one measurement table.

Plan shape. The state table is hash-partitioned once on the measurement key
``(ID_FILE, ID_STATE)``, and every child join uses the same key order, so the
joined result keeps that partitioning from join to join: each child table is
shuffled once and the state side is never re-shuffled between the joins. The
key is close to unique, so these shuffles stay even when one upload file
holds a large share of all states. The file registry check is a left-semi
join on ``ID_FILE`` on the narrow state table, which the optimizer places
before the key partitioning: it is a broadcast join when the registry is
small; otherwise it shuffles by file and adaptive execution splits a hot
file's partition. No join is hinted: child tables grow with the
measurements, so their size is left to the planner's statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitesense.functions.columns import millis_to_seconds, null_outlier, valid_position

KEYS = ["ID_FILE", "ID_STATE"]

# Output columns of the extraction, in order, with their types.
EXTRACT_FIELDS: tuple[tuple[str, str], ...] = (
    ("ID_FILE", "bigint"), ("ID_STATE", "bigint"), ("DAY", "int"), ("MONTH", "int"),
    ("YEAR", "int"), ("STIME", "bigint"), ("STYPE", "string"), ("ACTIVITY_STATE", "string"),
    ("ACTIVITY_CONFID", "int"), ("STIME_SEC", "bigint"), ("LTIME", "bigint"),
    ("SOURCE", "string"), ("SPEED", "double"), ("ACCURACY", "double"), ("LON", "double"),
    ("LAT", "double"), ("LTIME_SEC", "bigint"), ("TYPE", "string"), ("LEVEL", "int"),
    ("QUAL", "int"), ("SLOT", "int"), ("WIFI_CONNECTED", "bigint"), ("LIGHT", "double"),
    ("MAGNET_X", "double"), ("MAGNET_Y", "double"), ("MAGNET_Z", "double"),
    ("PROXIMITY", "double"), ("BATT_CHARGE", "string"), ("WIFI_CONNECTED_INT", "int"),
)
EXTRACT_COLUMNS = [name for name, _ in EXTRACT_FIELDS]

MAGNET_AXES = ("MAGNET_X", "MAGNET_Y", "MAGNET_Z")


def registered_states(states: DataFrame, files: DataFrame) -> DataFrame:
    """States renamed to the measurement key, kept only when their upload
    file is registered (file ids are unique in the registry)."""
    s = states.select(F.col("ID").alias("ID_STATE"), "ID_FILE", "DAY", "MONTH", "YEAR",
                      "STIME", "STYPE", "ACTIVITY_STATE", "ACTIVITY_CONFID")
    return s.join(files.select("ID_FILE"), "ID_FILE", "left_semi")


def valid_fixes(gps: DataFrame) -> DataFrame:
    """Location fixes with a latitude in [-90, 90] and longitude in
    [-180, 180], bounds included; NULL and NaN positions fail."""
    return gps.where(valid_position("LAT", "LON"))


def primary_cells(cell: DataFrame) -> DataFrame:
    """Serving-cell rows of SIM slot 0."""
    return cell.where(F.col("SLOT") == 0)


def extract_measurements(states: DataFrame, files: DataFrame, gps: DataFrame,
                         cell: DataFrame, wifi: DataFrame, sens: DataFrame,
                         batt: DataFrame, magnet_sources: dict[str, str] | None = None,
                         broadcast_children: bool = False) -> DataFrame:
    """The 29-column measurement table.

    Inner joins keep states of registered files that have a valid fix; the
    primary cell, Wi-Fi, sensor and battery rows are left-joined. Repeated
    child rows multiply output rows, as SQL joins do.

    ``magnet_sources`` maps each cleaned magnetometer output column to the
    raw axis it is taken from (default: each axis from itself).
    ``broadcast_children`` broadcasts every child table; use it only when the
    caller knows the child tables are small.
    """
    sources = magnet_sources or {axis: axis for axis in MAGNET_AXES}

    def side(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if broadcast_children else df

    # Hash-partition the narrow state side on the measurement key. When the
    # child tables are large this is exactly the shuffle the sort-merge
    # joins need (the planner reuses it for every join on these keys); when
    # they are small enough to broadcast, it still spreads the joins over
    # all cores instead of the scan's own partitions.
    base = registered_states(states.repartition(*[F.col(k) for k in ("ID_FILE", "ID")]), files)
    fixes = valid_fixes(gps).select(*KEYS, "LTIME", "SOURCE", "SPEED", "ACCURACY", "LON", "LAT")
    cells = primary_cells(cell).select(*KEYS, "TYPE", "LEVEL", "QUAL", "SLOT")
    wifi_rows = wifi.select(*KEYS, F.col("ID_STATE").alias("WIFI_CONNECTED"))
    sensors = sens.select(*KEYS, "LIGHT", *[null_outlier(raw).alias(out) for out, raw in
                                            sources.items()], "PROXIMITY")
    battery = batt.select(*KEYS, "BATT_CHARGE")

    joined = (base.join(side(fixes), KEYS, "inner")
              .join(side(cells), KEYS, "left")
              .join(side(wifi_rows), KEYS, "left")
              .join(side(sensors), KEYS, "left")
              .join(side(battery), KEYS, "left"))
    return joined.select(
        "ID_FILE", "ID_STATE", "DAY", "MONTH", "YEAR", "STIME", "STYPE", "ACTIVITY_STATE",
        "ACTIVITY_CONFID", millis_to_seconds("STIME").alias("STIME_SEC"), "LTIME", "SOURCE",
        "SPEED", "ACCURACY", "LON", "LAT", millis_to_seconds("LTIME").alias("LTIME_SEC"),
        "TYPE", "LEVEL", "QUAL", "SLOT", "WIFI_CONNECTED", "LIGHT", "MAGNET_X", "MAGNET_Y",
        "MAGNET_Z", "PROXIMITY", "BATT_CHARGE",
        F.col("WIFI_CONNECTED").isNotNull().cast("int").alias("WIFI_CONNECTED_INT"))


def extract_from_tables(raw: dict[str, DataFrame], **options) -> DataFrame:
    """:func:`extract_measurements` over a dict of the raw tables by name."""
    return extract_measurements(raw["qd_state"], raw["qb_file"], raw["qd_state_gps"],
                                raw["qd_state_cell"], raw["qd_state_wifi"],
                                raw["qd_state_sens"], raw["qd_state_batt"], **options)
