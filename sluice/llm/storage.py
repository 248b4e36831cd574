"""Shared folders for intermediate tables and for files written by tasks.

Everything goes below the session's checkpoint folder, which the driver and
all executors can reach.  Each run takes a new folder, and files written by a
task carry a unique name, so a task that is run again never touches the files
of another attempt: the rows the task returns name the files that count.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from sluice.session import checkpoint_dir


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A folder name that no other run uses, below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """``df`` written to ``folder/name`` as Parquet and read back: the steps
    before it are never run again, whichever executor is lost later."""
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the plain path behind a path or URI."""
    if "://" in path or path.startswith("file:"):
        return fs.FileSystem.from_uri(re.sub(r"^file:/*", "file:///", path))
    return fs.LocalFileSystem(), path


def create_file(folder: str, suffix: str):
    """A new uniquely named file below ``folder``: its path and an open stream."""
    system, plain = file_system(folder)
    system.create_dir(plain, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", system.open_output_stream(f"{plain}/{name}", compression=None)


def open_file(path: str):
    """An open seekable file."""
    system, plain = file_system(path)
    return system.open_input_file(plain)
