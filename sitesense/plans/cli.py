"""Run one batch job from a JSON parameter file.

    python -m sitesense params.json
    spark-submit --py-files sitesense.zip sitesense/__main__.py params.json

The file names the job and its inputs, for example::

    {"job": "training", "tables_dir": "s3a://bucket/telemetry",
     "output_dir": "s3a://bucket/runs/2021-04-05", "options": {"kinds": ["gbt"]}}

Jobs: ``extraction`` (writes df_extract_prediction; with ``schema_path`` it
validates against the stored snapshot, storing it on the first run), ``training``,
``tuned_training``, ``scoring`` (needs ``model_path``), ``rescoring``
(needs ``features_path`` and ``model_path``), ``quarantine`` (writes the
states of unregistered files) and ``upsert_extract`` (needs ``table_path``
and ``changed_files``). Every job writes its outputs with overwrite, so a
rerun after a failure replaces them completely.
"""

from __future__ import annotations

import json
import sys
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from sitesense.plans.extraction import extract_measurements
from sitesense.plans.quality import orphan_state_quarantine, schema_drift_report
from sitesense.plans.scoring import run_scoring, score_stored_features
from sitesense.plans.training import run_training
from sitesense.session import build_session, join_path, new_work_dir
from sitesense.sources.schema import read_schema, validate_schema, write_schema
from sitesense.sources.tables import write_table
from sitesense.streaming.upsert import upsert_extract


def checked_extract(spark: SparkSession, tables: str, schema_path: str | None) -> DataFrame:
    """The measurement table, validated against the schema snapshot at
    ``schema_path`` when one is stored there; the first run stores it."""
    ext = extract_measurements(spark, tables)
    if schema_path:
        try:
            expected = read_schema(spark, schema_path)
        except (FileNotFoundError, AnalysisException):
            write_schema(spark, ext.schema, schema_path)
        else:
            validate_schema(ext, expected)
    return ext


def run_job(spark: SparkSession, params: dict[str, Any]) -> str:
    """Run the job described by ``params``; return its output location."""
    job = params["job"]
    tables = params["tables_dir"]
    out = params.get("output_dir") or new_work_dir(spark, job)
    options = params.get("options", {})
    if job in ("extraction", "scoring"):
        # Fail before any work when a raw table lost or retyped a field.
        schema_drift_report(spark, tables, fail_on_drift=True)
    if job == "extraction":
        return write_table(checked_extract(spark, tables, params.get("schema_path")),
                           join_path(out, "df_extract_prediction"))
    if job in ("training", "tuned_training"):
        kinds = tuple(options.pop("kinds", ["gbt"]))
        res = run_training(spark, tables, out, kinds=kinds, tune=job == "tuned_training",
                           **options)
        write_table(res.summary, join_path(out, "metrics"))
        return res.model_path
    if job == "scoring":
        return run_scoring(spark, tables, params["model_path"], out).output_dir
    if job == "rescoring":
        score_stored_features(spark, params["features_path"], params["model_path"], out)
        return out
    if job == "quarantine":
        path = join_path(out, "df_orphan_states")
        orphan_state_quarantine(spark, tables, path)
        return path
    if job == "upsert_extract":
        upsert_extract(spark, tables, params["table_path"], params["changed_files"])
        return params["table_path"]
    raise ValueError(f"unknown job {job!r}")


def main(argv: list[str] | None = None) -> None:
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 1:
        raise SystemExit("usage: python -m sitesense PARAMS.json")
    with open(args[0]) as fh:
        params = json.load(fh)
    spark = build_session(params.get("app_name", f"sitesense-{params['job']}"),
                          params.get("master"), params.get("conf"))
    print(run_job(spark, params))


if __name__ == "__main__":
    main()
