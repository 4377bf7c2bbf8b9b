"""Reports and streams over tables in unusual states: empty, stored as a
folder of part files, or with missing slots."""

from __future__ import annotations

import os
import tempfile

from conftest import data_dir
from pyspark.sql import functions as F

from sitesense.plans.extraction import extract_measurements
from sitesense.plans.labels import label_time_parse_failures
from sitesense.plans.monitoring import feature_drift_report
from sitesense.plans.quality import cell_slot_coverage
from sitesense.sources.tables import LABELLED_TABLES, RAW_TABLES


def _tables_with(spark, names, changed):
    """A new table folder: links to the small tables, except for ``changed``,
    which are written as folders of part files."""
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in names:
        source = os.path.join(data_dir("sf0.001"), f"{name}.parquet")
        if name in changed:
            changed[name](spark.read.parquet(source)).write.parquet(os.path.join(folder, f"{name}.parquet"))
        else:
            os.symlink(source, os.path.join(folder, f"{name}.parquet"))
    return folder


def test_empty_labelled_table_has_a_row(spark):
    folder = _tables_with(spark, LABELLED_TABLES, {"man_labeled": lambda df: df.limit(0)})
    rows = {r.TABLE_NAME: r.ROWS for r in label_time_parse_failures(spark, folder).collect()}
    assert set(rows) == set(LABELLED_TABLES) and rows["man_labeled"] == 0


def test_state_with_only_a_missing_slot_is_other(spark):
    folder = _tables_with(spark, RAW_TABLES, {
        "qd_state_cell": lambda df: df.withColumn("SLOT", F.lit(None).cast(df.schema["SLOT"].dataType))})
    counts = {r.PATTERN: r.STATES for r in cell_slot_coverage(spark, folder).collect()}
    assert counts["OTHER"] > 0 and counts["SLOT0_ONLY"] == 0


def test_filling_of_missing_values_is_no_drift(spark):
    drift = {r.FEATURE: r.DRIFT for r in feature_drift_report(spark, data_dir("sf0.01")).collect()}
    assert len(drift) == 26
    assert not any(drift[f"{c}_IMPUTE"] for c in ("MAGNET_X", "QUAL", "LIGHT", "LEVEL_MW", "PROXIMITY"))
