"""Table constraints checked as DataFrames before a write.

Instead of letting a database reject rows one by one, a load computes its
violations up front: repeated keys (one grouped count, aggregated partially
before the shuffle) and null counts (one global aggregate).  An empty result
means the load may proceed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(ValueError):
    """Raised when a load would break a declared key or not-null rule."""


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """``(*key, rows)`` for every key value held by more than one row."""
    return (df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, rows)`` for every listed column holding nulls."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("rows")) for c in columns])
    return counts.select(F.inline(rows)).where(F.col("rows") > 0)


def violations(df: DataFrame, unique: Sequence[str], not_null: Sequence[str]) -> DataFrame:
    """All violations in one frame: ``(kind, *unique, column_name, rows)``.

    ``kind`` is ``duplicate_key`` (with the repeated key) or ``null_column``
    (with the column holding nulls and the key columns null).
    """
    unique = list(unique)
    dups = duplicate_keys(df, unique).select(
        F.lit("duplicate_key").alias("kind"), *unique,
        F.lit(None).cast("string").alias("column_name"), "rows")
    types = dict(df.dtypes)
    nulls = null_counts(df, not_null).select(
        F.lit("null_column").alias("kind"),
        *[F.lit(None).cast(types[k]).alias(k) for k in unique],
        "column_name", "rows")
    return dups.unionByName(nulls)


def require_no_violations(found: DataFrame, what: str) -> None:
    """Raise :class:`ConstraintViolation` listing a few violations, if any."""
    sample = found.limit(5).collect()
    if sample:
        shown = "; ".join(str(r.asDict()) for r in sample)
        raise ConstraintViolation(f"{what}: load rejected, e.g. {shown}")
