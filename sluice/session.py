"""Session helpers: recommended settings and shared work folders."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  Adaptive execution re-plans joins from
# runtime sizes (broadcasting only sides measured below the threshold),
# coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # An object that repeats a key counts with the key's last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str = "local[*]", app_name: str = "sluice", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def absolute(path: str) -> str:
    """A local path made absolute; a URI with a scheme (hdfs://, s3a://) as is."""
    if "://" in path:
        return path
    if path.startswith("file:"):
        path = path[len("file:"):]
    return os.path.abspath(path)


def warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse folder, the default home of stored tables."""
    return absolute(spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse"))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    On a cluster ``spark.checkpoint.dir`` points at shared storage.  When it is
    unset (local runs, tests) a folder under the warehouse is used instead, so
    checkpoints never land in a machine-local temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    path = configured or f"{warehouse_dir(spark)}/_checkpoints"
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path
