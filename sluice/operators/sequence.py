"""Order-dependent values within a key, without one task per key.

A window partitioned by the key puts all rows of a key into one task, so a
key holding a third of the rows would run on one core.  Here rows are
range-partitioned on (key, order...), which lets one key's rows span several
partitions in order.  The result is checkpointed to the shared checkpoint
folder, so the partition numbers stay fixed for the steps below and a lost
executor does not redo the sort.  Each (partition, key) group is then
handled by an ordinary window, and the first row of a group is stitched to
the key's rows in earlier partitions through a small table with one row per
(partition, key) group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import checkpoint_dir

PART = "_part"


def range_grouped(df: DataFrame, key: str, order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned on (key, order), with their partition number."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, key, *order).withColumn(PART, F.spark_partition_id()).checkpoint()


def previous_in_key(df: DataFrame, key: str, order: Sequence[str], carry: Sequence[str],
                    prev_col: str = "_prev", partitions: int | None = None) -> DataFrame:
    """Adds ``prev_col``: a struct of the ``carry`` columns of the previous row
    of the same key in ``order`` (null for a key's first row)."""
    order, carry = list(order), list(carry)
    ranged = range_grouped(df, key, order, partitions)
    packed = F.struct(*[F.col(c) for c in carry])
    local = Window.partitionBy(PART, key).orderBy(*order)
    within = (ranged.withColumn("_local_prev", F.lag(packed).over(local))
              .withColumn("_first", F.row_number().over(local) == 1))
    last = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in carry])
    groups = ranged.groupBy(PART, key).agg(F.max(last).alias("_last"))
    before = Window.partitionBy(key).orderBy(PART)
    groups = groups.select(PART, key, F.lag(F.struct(*[F.col(f"_last.{c}").alias(c) for c in carry]))
                           .over(before).alias("_group_prev"))
    stitched = within.join(groups, [PART, key], "left")
    prev = F.when(F.col("_first"), F.col("_group_prev")).otherwise(F.col("_local_prev"))
    return stitched.withColumn(prev_col, prev).drop("_local_prev", "_first", "_group_prev", PART)


def number_within_key(df: DataFrame, key: str, order: Sequence[str], number_col: str = "_n",
                      partitions: int | None = None) -> DataFrame:
    """Adds ``number_col``: 1, 2, ... for the rows of each key in ``order``."""
    order = list(order)
    ranged = range_grouped(df, key, order, partitions)
    local = Window.partitionBy(PART, key).orderBy(*order)
    counts = ranged.groupBy(PART, key).agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(key).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(PART, key, F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_offset"))
    return (ranged.withColumn("_local", F.row_number().over(local)).join(offsets, [PART, key], "left")
            .withColumn(number_col, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_local", "_offset", PART))
