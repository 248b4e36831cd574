"""Safe replacement of stored tables and CSV archives."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sluice.sinks import tables as T


def test_replace_keeps_previous_version_on_failure(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="tables-"), "t")
    T.replace_table(spark.range(3), root)
    assert T.read_current(spark, root).count() == 3
    bad = spark.range(5).select((F.lit(1) / (F.col("id") - F.col("id"))).cast("int").alias("id"))
    spark.conf.set("spark.sql.ansi.enabled", "true")
    with pytest.raises(Exception):
        T.replace_table(bad.select(F.assert_true(F.col("id").isNull(), "boom").alias("x")), root)
    assert T.read_current(spark, root).count() == 3
    T.replace_table(spark.range(7), root)
    assert T.read_current(spark, root).count() == 7
    assert len(T.committed_versions(spark, root)) == 2


def test_create_if_absent(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="tables-"), "t")
    assert T.create_if_absent(spark.range(2), root) is True
    assert T.create_if_absent(spark.range(9), root) is False
    assert T.read_current(spark, root).count() == 2


def test_paths_keep_uris():
    from sluice.session import absolute
    assert absolute("hdfs://nn:8020/warehouse") == "hdfs://nn:8020/warehouse"
    assert absolute("file:/tmp/w") == "/tmp/w"
    assert absolute("rel").startswith("/")
