"""Wide rows whose keys are, or are not, in a long list.

A join by key moves every row to its key's task, long texts included.  A bitmap of
the hashes of all listed keys is small enough for every task to have it, and rules
out most rows where they are.  Only the others are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The bitmap has 2**25 bits (4 MB), however long the list is.
BITS = 25


def _bit(on: list[str]) -> Column:
    return F.pmod(F.xxhash64(*on), F.lit(1 << BITS)) + 1


def _join_marked(rows: DataFrame, keys: DataFrame, on: list[str], how: str) -> DataFrame:
    bit = _bit(on)
    marks = (keys.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("_bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("_marks")))
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("_marks", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (place % 8).cast("int")) == 1
    return rows.join(F.broadcast(marks), (F.bitmap_bucket_number(bit) == F.col("_bucket")) & marked, how)


def possible_matches(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """The rows whose columns ``on`` are a row of ``keys``, and a few others."""
    return _join_marked(rows, keys, on, "left_semi")


def _equal(keys: DataFrame, on: list[str]) -> tuple[DataFrame, Column]:
    """``keys`` under other names, and the condition that a row has one of them; nulls are equal."""
    condition = F.lit(True)
    for c in on:
        condition = condition & F.col(c).eqNullSafe(F.col(f"_key_{c}"))
    return keys.select(*[F.col(c).alias(f"_key_{c}") for c in on]), condition


def rows_with(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """The rows whose columns ``on`` are a row of ``keys``, which is read twice."""
    return possible_matches(rows, keys, on).join(*_equal(keys, on), "left_semi")


def rows_without(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """The rows whose columns ``on`` are no row of ``keys``.  Both are read twice."""
    return _join_marked(rows, keys, on, "left_anti").unionByName(
        possible_matches(rows, keys, on).join(*_equal(keys, on), "left_anti"))
