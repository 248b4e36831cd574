"""Skew-safe previous-row and numbering within a key equal plain windows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from sluice.operators.sequence import number_within_key, previous_in_key


def frame(spark):
    rnd = random.Random(5)
    # One key holds most rows, so its rows span several range partitions.
    rows = [(0 if rnd.random() < 0.6 else rnd.randint(1, 30), rnd.randint(0, 50), i, rnd.choice(["x", "y", None]))
            for i in range(2000)]
    return spark.createDataFrame(rows, "k bigint, t bigint, seq bigint, v string")


def test_previous_matches_window(spark):
    df = frame(spark)
    w = Window.partitionBy("k").orderBy("t", "seq")
    expected = {(r.seq,): (r.pv, r.ps) for r in df.select("seq", F.lag("v").over(w).alias("pv"),
                                                           F.lag("seq").over(w).alias("ps")).collect()}
    got = previous_in_key(df, "k", ["t", "seq"], ["v", "seq"], partitions=16)
    rows = {(r.seq,): ((r._prev.v, r._prev.seq) if r._prev is not None else (None, None)) for r in got.collect()}
    assert rows == expected


def test_numbering_matches_row_number(spark):
    df = frame(spark)
    w = Window.partitionBy("k").orderBy("t", "seq")
    expected = {r.seq: r.n for r in df.select("seq", F.row_number().over(w).alias("n")).collect()}
    got = {r.seq: r._n for r in number_within_key(df, "k", ["t", "seq"], partitions=16).collect()}
    assert got == expected
