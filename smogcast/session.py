"""Spark session settings the jobs rely on."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def build_session(master: str | None = None, app_name: str = "smogcast", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time, AQE and Arrow enabled.

    On a cluster leave ``master`` unset so the launcher decides; the
    shuffle partition count then comes from the cluster configuration.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.checkpoint.compress": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Timestamps are UTC instants and local times are derived from fixed offsets, so the session zone is UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Where the session names none, a local one gets a new temporary folder.  On a
    cluster that is an error: executors don't share their local disks.
    """
    key, context = "spark.checkpoint.dir", spark.sparkContext
    folder = spark.conf.get(key, None) or context.getConf().get(key, None)
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError(f"{key} must name a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="smogcast-")
        spark.conf.set(key, folder)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs under the shared checkpoint folder."""
    return f"{require_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"



def durable(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and kept in the shared checkpoint folder.

    Its files survive lost executors.  Spark deletes them when no DataFrame uses
    them any more (``spark.cleaner.referenceTracking.cleanCheckpoints``).
    """
    require_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
