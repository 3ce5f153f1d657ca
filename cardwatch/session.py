"""Session settings the jobs rely on, and the shared folder for checkpoints and durable output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; results are defined on UTC instants and dates."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none (allowed in a local run only), a fresh private folder is created and
    registered as the checkpoint folder, so later calls in the same session reuse it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    existing = spark.sparkContext._jsc.sc().getCheckpointDir()
    if existing.isDefined():
        return existing.get().rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="cardwatch-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"
