"""Spark session construction and shared working folders.

Jobs never pick a machine-local folder on their own: intermediate tables,
models and checkpoints live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) unless the caller names another location.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a production session should carry. Adaptive execution re-plans
# joins at run time (broadcasting sides that turn out small), coalesces tiny
# shuffle partitions and splits skewed join partitions, which matters because
# one upload file can hold a large share of all measurements.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "sitesense", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings in ``SCALE_CONF``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SCALE_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in
    ``spark.checkpoint.dir``. Only when the session names none (local runs,
    tests) is a private folder created and registered."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    private = tempfile.mkdtemp(prefix="sitesense-ckpt-")
    sc.setCheckpointDir(private)
    return private


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's outputs below the shared checkpoint
    folder; each call gets its own name, so runs never overwrite each other."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/sitesense-{label}-{uuid.uuid4().hex[:12]}"


def join_path(base: str, *names: str) -> str:
    """Join path parts for local paths and Hadoop URIs alike."""
    if "://" in base:
        return "/".join([base.rstrip("/"), *names])
    return os.path.join(base, *names)
