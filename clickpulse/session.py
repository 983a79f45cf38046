"""Session settings every job relies on, and the shared folder jobs write their outputs under."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

_SCRATCH_CONF = "spark.checkpoint.dir"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC and make Parquet timestamps carry usable min/max statistics.

    All times in the data are UTC; day and minute buckets depend on the session time zone, so every
    job calls this first. INT96 timestamps have no usable statistics, so files are written as
    TIMESTAMP_MICROS, which lets time-range scans skip row groups.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    return spark


def _is_local(spark: SparkSession) -> bool:
    try:
        master = spark.sparkContext.master
    except Exception:
        master = spark.conf.get("spark.master", "")
    return str(master).startswith("local")


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints: the session's ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach. A local session without
    it gets a fresh temporary folder, recorded in the session so later jobs reuse it.
    """
    root = spark.conf.get(_SCRATCH_CONF, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root:
        return str(root).rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...) "
            "that all executors can reach before running jobs that write tables"
        )
    root = tempfile.mkdtemp(prefix="clickpulse-")
    spark.conf.set(_SCRATCH_CONF, root)
    try:
        spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the scratch root for one run of one job."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{scratch_root(spark)}/{label}-{stamp}-{uuid.uuid4().hex[:8]}"
