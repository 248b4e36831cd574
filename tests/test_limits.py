"""Long fields, extreme numbers, large ids and columns with many values."""

from pyspark.sql import functions as F

from sluice.functions.csv import split_fields
from sluice.functions.text import plain_number
from sluice.plans.reconciliation import table_profile


def test_long_quoted_fields_split(spark):
    long, quotes = "x" * 100_000, '""' * 5_000
    df = spark.createDataFrame([(f'1,"{long}",2',), (f'"{quotes}",,"a,b"',)], "line string")
    first, second = (r[0] for r in df.select(split_fields(F.col("line"))).collect())
    assert first == ["1", long, "2"]
    assert second == ['"' * 5_000, "", "a,b"]


def test_numbers_print_without_exponent(spark):
    values = [1e20, 1e-20, 0.5, 100.0, 2.5e7, -0.25, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert [r[0] for r in df.select(plain_number(F.col("v"))).collect()] == [
        "100000000000000000000", "0.00000000000000000001", "0.5", "100", "25000000", "-0.25", "0"]


def test_profile_tells_large_whole_numbers_apart(spark):
    df = spark.createDataFrame([(2**53,), (2**53 + 1,), (2**53 + 2,)], "id long")
    assert table_profile({"t": df}).first()["distinct_values"] == 3
