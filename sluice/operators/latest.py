"""Pick the latest version of each key.

``max(struct(order..., payload...))`` per key is an ordinary aggregate: Spark
computes it partially on the map side before the shuffle, so a key holding a
large share of the rows still shuffles one partial row per task instead of all
its rows (a window per key would pull them all into one task).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   payload: Sequence[str], count_as: str | None = None) -> DataFrame:
    """One row per key: the payload of the row that is greatest by ``order``.

    ``order`` columns are compared left to right (later wins, ties go to the
    next column).  With ``count_as`` the number of rows of the key is added.
    """
    keys, order, payload = list(keys), list(order), list(payload)
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in payload if c not in order])
    aggs = [F.max(packed).alias("_latest")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys]
    for c in payload:
        src = f"_o{order.index(c)}" if c in order else c
        cols.append(F.col(f"_latest.{src}").alias(c))
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                     payload: Sequence[str], count_as: str | None = None) -> DataFrame:
    """Like :func:`latest_per_key` but keeps the row that is smallest by ``order``."""
    keys, order, payload = list(keys), list(order), list(payload)
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in payload if c not in order])
    aggs = [F.min(packed).alias("_first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys]
    for c in payload:
        src = f"_o{order.index(c)}" if c in order else c
        cols.append(F.col(f"_first.{src}").alias(c))
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)
