"""Erasure of everything that was collected from given devices.

A device's data hang together by keys: the registry names its upload files, files name the
measurements, and ``label_origin`` ties labelled examples and their scores to measurements.
The input tables stay as they are; what remains is written to new tables. Stored results
are replaced in place, in two steps that a stopped job can take up again.
"""

from __future__ import annotations

from collections.abc import Sequence
from zlib import crc32

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesense.session import join_path, new_work_dir
from sitesense.sources.tables import LABELLED_TABLES, RAW_TABLES, Tables, table_path, write_table

RESULT_TABLES = ("df_extract_prediction", "df_transform_prediction", "df_predict")


def busiest_device(tables: Tables) -> list[int]:
    """The device whose registered files hold the most measurements, the lowest id on a tie."""
    per_file = tables.read("qd_state", ["ID_FILE"]).groupBy("ID_FILE").count()
    top = (per_file.join(tables.read("qb_file", ["ID_FILE", "DEVICE_ID"]), "ID_FILE")
           .groupBy("DEVICE_ID").agg(F.sum("count").alias("n")).orderBy(F.desc("n"), "DEVICE_ID").first())
    return [top["DEVICE_ID"]] if top else []


def _read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


class Request:
    """One erasure in a folder of its own. A small table there lists the steps that are
    finished; Spark appends to it, so a step counts only once its output is complete."""

    def __init__(self, spark: SparkSession, folder: str, devices: Sequence[int] | None, tables: Tables):
        self.spark, self.folder, self.steps = spark, folder, join_path(folder, "steps")
        log = _read_if_there(spark, self.steps)
        logged = [tuple(row) for row in log.select("STEP", "DEVICES").collect()] if log is not None else []
        self.finished = {step for step, _ in logged}
        if logged:
            first = logged[0][1]
            if devices is not None and sorted(set(devices)) != first:
                raise ValueError(f"{folder} belongs to the erasure of devices {first}")
            self.devices = first
        else:
            self.devices = sorted(set(busiest_device(tables) if devices is None else devices))
            self.finish("begun")

    def finish(self, step: str) -> None:
        self.spark.createDataFrame([(step, self.devices)], "STEP string, DEVICES array<long>") \
            .coalesce(1).write.mode("append").parquet(self.steps)
        self.finished.add(step)

    def replace_without(self, path: str, files: DataFrame) -> None:
        """Take the rows of ``files`` out of the table at ``path``, if there is one. What remains
        is first written aside. From then on only this copy is read, so that a stop while
        the table itself is overwritten loses nothing."""
        aside = join_path(self.folder, "remaining_results", f"{crc32(path.encode()):08x}")
        if f"replaced {path}" in self.finished:
            return
        if f"aside {path}" not in self.finished:
            table = _read_if_there(self.spark, path)
            if table is None:
                return
            write_table(table.join(files, "ID_FILE", "left_anti").select(*table.columns), aside)
            self.finish(f"aside {path}")
        write_table(self.spark.read.parquet(aside), path)
        self.finish(f"replaced {path}")


def erase_devices(spark: SparkSession, tables_dir: str, devices: Sequence[int] | None = None,
                  output_dir: str | None = None, results_dirs: Sequence[str] = ()) -> DataFrame:
    """Erase all data of ``devices`` (default: the device with the most measurements).

    Writes what remains of the 13 tables to ``remaining/<table>.parquet`` below
    ``output_dir``, and takes the same files' rows out of the stored scoring results in
    ``results_dirs``. Unknown devices erase nothing. Use one ``output_dir`` per request: a
    rerun with it goes on where a stopped run ended.

    Returns TABLE_NAME, ROWS (before) and ERASED_ROWS."""
    out = output_dir or new_work_dir(spark, "erasure")
    tables = Tables(spark, tables_dir)
    request = Request(spark, out, devices, tables)
    chosen = F.col("DEVICE_ID").isin(request.devices) if request.devices else F.lit(False)
    files = tables.read("qb_file", ["ID_FILE", "DEVICE_ID"]).where(chosen).select("ID_FILE").distinct()
    examples = tables.read("label_origin", ["ID_FILE", "ROW_ID"]).join(files, "ID_FILE", "left_semi") \
        .select("ROW_ID").distinct()

    reports = []
    for name in (*RAW_TABLES, "label_origin", *LABELLED_TABLES, "holdout_scores"):
        table = tables.read(name)
        erased, key = (files, "ID_FILE") if "ID_FILE" in table.columns else (examples, "ROW_ID")
        path = write_table(table.join(erased, key, "left_anti").select(*table.columns),
                           table_path(join_path(out, "remaining"), name))
        before = table.count()
        reports.append((name, before, before - spark.read.parquet(path).count()))
    for folder in results_dirs:
        for name in RESULT_TABLES:
            request.replace_without(join_path(folder, name), files)
    return spark.createDataFrame(reports, "TABLE_NAME string, ROWS long, ERASED_ROWS long")
