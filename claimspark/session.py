"""Spark session defaults and the shared work folder used for written tables."""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (coalescing, skew-join
# splitting and runtime broadcast decisions), UTC session time and no UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def get_session(master: str | None = None, app_name: str = "claimspark",
                shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Return the active session, or build one with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and checkpoints.

    It is the session's ``spark.checkpoint.dir``, or else its checkpoint folder.
    Only a local session may have neither; it gets a new local folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not re.match(r"local(\[[^,]*\])?$", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="claimspark-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one job's written tables inside the shared folder."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/claimspark/{job}/{run_id or uuid.uuid4().hex}"


def source_job_dir(spark: SparkSession, job: str, source_dir: str) -> str:
    """The same folder for every run of a job over one source, so it can resume."""
    return job_dir(spark, job, hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12])
