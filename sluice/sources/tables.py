"""Reading stored Parquet tables.

Tables live in one folder as ``<name>.parquet``.  Readers always name the
columns they need so that the Parquet scan reads only those (column pruning
shows up as a narrow ``ReadSchema`` in the plan).
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``base_dir``, keeping only ``columns``."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


# Columns of the raw inputs, so each job states what it reads.
USER_PAGES_COLUMNS = ("response_id", "request_url", "fetched_at", "http_status", "body")
LOCALITY_COLUMNS = ("request_id", "endpoint", "country", "state", "requested_at", "http_status", "body")
DROP_COLUMNS = ("drop_id", "file_name", "dropped_at")
LINE_COLUMNS = ("drop_id", "line_no", "line")


def accept_repeated_keys(spark: SparkSession) -> None:
    """An object of a response that repeats a key counts with the key's last value,
    whatever session reads it."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def user_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    accept_repeated_keys(spark)
    return read_table(spark, base_dir, "user_pages", USER_PAGES_COLUMNS)


def locality_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    accept_repeated_keys(spark)
    return read_table(spark, base_dir, "locality_responses", LOCALITY_COLUMNS)


def payment_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "payment_drops", DROP_COLUMNS)


def payment_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "payment_lines", LINE_COLUMNS)


def applications(spark: SparkSession, base_dir: str, side: str) -> DataFrame:
    """``side`` is ``"source"`` or ``"migrated"``."""
    return read_table(spark, base_dir, f"applications_{side}")
