"""Session helpers: a configured SparkSession and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "stockplan.output.dir"


def build_session(master: str | None = None, app_name: str = "stockplan", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    ones at run time, which matters because one product can own a large share
    of all invoice lines.  Timestamps are zone-free, so the session zone only
    affects display; UTC keeps it stable.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    The setting is read from the session.  Only a local session without one
    gets a fresh private folder, so tests and laptops work out of the box; on
    a cluster a missing setting is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder before running stockplan jobs")
    local = tempfile.mkdtemp(prefix="stockplan-ckpt-")
    sc.setCheckpointDir(local)
    return local


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once into the shared checkpoint folder and cut its lineage.

    Used for small intermediate tables that several branches of a job read
    (for example the monthly series that every model setting fits), so they
    are neither recomputed per branch nor re-planned with their full history.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_dir(spark: SparkSession) -> str:
    """Where jobs write their tables: `stockplan.output.dir`, else a folder
    under the checkpoint folder."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    return os.path.join(checkpoint_dir(spark), "stockplan-output")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of a job under the output folder."""
    return os.path.join(output_dir(spark), job, uuid.uuid4().hex)
