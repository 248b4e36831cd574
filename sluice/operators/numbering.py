"""Dense ids 1..n in parent order, then child order.

A global ``row_number()`` with no partition runs in one task.  Here rows are
numbered within their parent (a window partitioned by parent), and each
parent's offset is the running total of the row counts of the parents before
it, computed over the parents table, which holds one row per parent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_children(df: DataFrame, parent: Sequence[str], child: Sequence[str],
                    id_col: str = "id") -> DataFrame:
    """Add ``id_col`` numbering rows 1..n by ``parent`` columns, then ``child``.

    ``parent`` columns identify and order the parents; ``child`` orders rows
    within a parent and must make that order total.
    """
    parent, child = list(parent), list(child)
    counts = df.groupBy(*parent).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(*parent).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*parent, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*parent).orderBy(*child)
    numbered = df.withColumn("_rn", F.row_number().over(within))
    return (numbered.join(offsets, on=parent, how="inner")
            .withColumn(id_col, (F.col("_offset") + F.col("_rn")).cast("bigint"))
            .drop("_offset", "_rn"))
