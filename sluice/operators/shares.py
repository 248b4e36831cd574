"""Population shares: the fraction of all rows meeting a predicate or in a group.

Both kinds divide by the same total ``T`` (all rows).  Null attributes stay in
the denominator; a predicate that is unknown (null) does not count.
Predicate shares come from one global aggregate; group shares from one
``GROUPING SETS`` aggregate that scans the table once for every dimension.
Both aggregate partially before shuffling, so a dominant group costs nothing
extra.  The total is a one-row frame, joined by broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def predicate_shares(df: DataFrame, predicates: Sequence[tuple[str, Column]],
                     label_col: str = "label", value_col: str = "share") -> DataFrame:
    """One row per ``(label, predicate)``: rows meeting it over all rows.

    Empty input gives one row per predicate with a null share.
    """
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [F.count_if(F.coalesce(p, F.lit(False))).alias(f"_p{i}") for i, (_, p) in enumerate(predicates)]
    totals = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(name).alias(label_col),
                 F.try_divide(F.col(f"_p{i}").cast("double"), F.col("_total").cast("double")).alias(value_col))
        for i, (name, _) in enumerate(predicates)
    ])
    return totals.select(F.inline(rows))


def group_counts(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """``(dimension, value, rows)`` for every value of every dimension, one scan.

    A null value is its own group.  Uses grouping sets; ``grouping()`` tells a
    genuine null group from the rolled-up side of another dimension.
    """
    dims = list(dimensions)
    grouped = df.groupingSets([[d] for d in dims], *dims).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.grouping(d).alias(f"_g{i}") for i, d in enumerate(dims)],
    )
    dim_name = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for i, d in reversed(list(enumerate(dims))):
        active = F.col(f"_g{i}") == 0
        dim_name = F.when(active, F.lit(d)).otherwise(dim_name)
        value = F.when(active, F.col(d).cast("string")).otherwise(value)
    return grouped.select(dim_name.alias("dimension"), value.alias("value"), "rows")


def group_shares(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """``(dimension, value, rows, share)`` with ``share = rows / T``."""
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    counts = group_counts(df, dimensions)
    return (counts.crossJoin(F.broadcast(total))
            .select("dimension", "value", "rows",
                    F.try_divide(F.col("rows").cast("double"), F.col("_total").cast("double")).alias("share")))
