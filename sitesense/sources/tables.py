"""Parquet tables of the telemetry exports and the labelled examples.

Tables are addressed by a folder holding ``<name>.parquet`` entries (any
Hadoop URI works). Readers select only the columns a job uses, so Parquet
column pruning and filter push-down reach the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from sitesense.session import join_path

KEYS = ("ID_FILE", "ID_STATE")

# Columns the extraction reads from each raw table, with their Spark types.
RAW_FIELDS: dict[str, tuple[tuple[str, str], ...]] = {
    "qb_file": (("ID_FILE", "bigint"),),
    "qd_state": (("ID", "bigint"), ("ID_FILE", "bigint"), ("DAY", "int"), ("MONTH", "int"),
                 ("YEAR", "int"), ("STIME", "bigint"), ("STYPE", "string"),
                 ("ACTIVITY_STATE", "string"), ("ACTIVITY_CONFID", "int")),
    "qd_state_gps": (("ID_STATE", "bigint"), ("ID_FILE", "bigint"), ("LTIME", "bigint"),
                     ("SOURCE", "string"), ("SPEED", "double"), ("ACCURACY", "double"),
                     ("LON", "double"), ("LAT", "double")),
    "qd_state_cell": (("ID_STATE", "bigint"), ("ID_FILE", "bigint"), ("TYPE", "string"),
                      ("LEVEL", "int"), ("QUAL", "int"), ("SLOT", "int")),
    "qd_state_wifi": (("ID_STATE", "bigint"), ("ID_FILE", "bigint")),
    "qd_state_sens": (("ID_STATE", "bigint"), ("ID_FILE", "bigint"), ("LIGHT", "double"),
                      ("MAGNET_X", "double"), ("MAGNET_Y", "double"), ("MAGNET_Z", "double"),
                      ("PROXIMITY", "double")),
    "qd_state_batt": (("ID_STATE", "bigint"), ("ID_FILE", "bigint"), ("BATT_CHARGE", "string")),
}
RAW_TABLES = tuple(RAW_FIELDS)
CHILD_TABLES = ("qd_state_gps", "qd_state_cell", "qd_state_wifi", "qd_state_sens",
                "qd_state_batt")
LABELLED_TABLES = ("env_indoor", "env_outdoor", "geo_labeled", "man_labeled")

# The 27 columns of a labelled example, in stored order.
LABELLED_FIELDS: tuple[tuple[str, str], ...] = (
    ("ROW_ID", "bigint"), ("ENV_LABEL", "string"), ("STIME", "string"),
    ("WIFI_CONNECTED", "boolean"), ("STYPE", "string"), ("TYPE", "string"),
    ("SOURCE", "string"), ("BATT_CHARGE", "string"), ("ACTIVITY_STATE", "string"),
    ("LAG_ACTIVITY", "string"), ("LEAD_ACTIVITY", "string"), ("LEVEL", "int"),
    ("QUAL", "int"), ("GPS_DELAY", "int"), ("DISTANCE", "int"), ("SPEED", "double"),
    ("LIGHT", "double"), ("MAGNET_X", "double"), ("MAGNET_Y", "double"),
    ("MAGNET_Z", "double"), ("PROXIMITY", "double"), ("ACTIVITY_CONFID", "int"),
    ("LAG_LTIME", "int"), ("LEAD_LTIME", "int"), ("ACCURACY", "double"),
    ("LAG_SPEED", "double"), ("LEAD_SPEED", "double"),
)
LABELLED_COLUMNS = tuple(name for name, _ in LABELLED_FIELDS)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root``."""
    return join_path(root, f"{name}.parquet")


def read_table(spark: SparkSession, path: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Read a Parquet table, keeping only ``columns`` when given."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns is not None else df


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: Iterable[str] | None = None) -> str:
    """Write ``df`` as Parquet (overwriting by default) and return the path.

    Overwrite replaces the whole folder, so a rerun after a failure leaves
    exactly one complete copy of the output."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


class Tables:
    """Readers for the tables in one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str, columns: Iterable[str] | None = None) -> DataFrame:
        return read_table(self.spark, table_path(self.root, name), columns)

    def raw(self, name: str) -> DataFrame:
        """A raw telemetry table with only the columns the extraction uses."""
        return self.read(name, [c for c, _ in RAW_FIELDS[name]])

    def labelled(self, name: str) -> DataFrame:
        """A labelled table with its 27 columns in the documented order."""
        return self.read(name, LABELLED_COLUMNS)

    def raw_set(self) -> dict[str, DataFrame]:
        return {name: self.raw(name) for name in RAW_TABLES}

    def labelled_set(self) -> dict[str, DataFrame]:
        return {name: self.labelled(name) for name in LABELLED_TABLES}
