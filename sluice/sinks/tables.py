"""Stored tables that are replaced safely.

A table is a folder of versions.  Every write goes to a brand-new version
folder; Spark's output committer writes the ``_SUCCESS`` marker only after all
tasks committed, so a version without the marker is an aborted write and is
ignored.  Readers always take the newest committed version.  Replacing a table
therefore never exposes a half-written table, and a failed write leaves the
previous version in place.  Old versions are kept (retention is left to the
operator of the warehouse).

Paths go through Hadoop's FileSystem API, so the same code works on local
disk, HDFS or object stores.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from sluice.session import absolute, warehouse_dir

VERSION_PREFIX = "v-"
SUCCESS_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def _new_version_name() -> str:
    # Zero-padded nanoseconds sort as text in write order; the suffix keeps
    # concurrent writers apart.
    return f"{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Names of the committed versions of the table at ``root``, oldest first."""
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    names = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            marker = spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS_MARKER)
            if fs.exists(marker):
                names.append(name)
    return sorted(names)


def current_path(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return os.path.join(root, versions[-1]) if versions else None


def table_exists(spark: SparkSession, root: str) -> bool:
    return current_path(spark, root) is not None


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed version of the table at ``root``."""
    path = current_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version of table {root}")
    return spark.read.parquet(path)


def replace_table(df: DataFrame, root: str) -> str:
    """Write ``df`` as the new current version of the table at ``root``.

    Returns the version path.  Readers switch to it only once it is complete.
    """
    path = os.path.join(root, _new_version_name())
    df.write.mode("errorifexists").parquet(path)
    return path


def replace_together(frames: dict[str, DataFrame], root: str) -> str:
    """Write several tables as one new version, each in a folder of its name.

    Readers see all of them or none: the version's marker is written last."""
    path = os.path.join(root, _new_version_name())
    for name, df in frames.items():
        df.write.mode("errorifexists").parquet(f"{path}/{name}")
    fs, marker = _fs(df.sparkSession, f"{path}/{SUCCESS_MARKER}")
    fs.create(marker).close()
    return path


def create_if_absent(df: DataFrame, root: str) -> bool:
    """Store ``df`` only when the table has no committed version yet."""
    if table_exists(df.sparkSession, root):
        return False
    replace_table(df, root)
    return True


def dataset_key(source_dir: str) -> str:
    """A short stable name for an input folder, to keep job outputs apart."""
    return hashlib.sha1(absolute(source_dir).encode()).hexdigest()[:12]


def job_root(spark: SparkSession, source_dir: str, job: str) -> str:
    """Default home of a job's stored tables for one input folder."""
    return f"{warehouse_dir(spark)}/sluice/{dataset_key(source_dir)}/{job}"
