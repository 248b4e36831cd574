"""Single operators applied to the stored tables.

Each function shows one building block on real input: a pruned scan, row
counts, the key joins of the reconciliation (as per-key pair counts, never as
enumerated pairs), the predicate shares, the mismatch filter, a preview, and
the stored table a payments load leaves behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.shares import predicate_shares
from sluice.plans import payments as P
from sluice.plans import reconciliation as R
from sluice.plans.indicators import PREDICATE_INDICATORS
from sluice.plans.users import build_users
from sluice.sinks import tables as T
from sluice.sources.tables import (applications, locality_responses, payment_drops, payment_lines,
                                   read_table, user_pages)

CHECKED = (R.KEY, R.AMOUNT, R.CATEGORY, R.SIGNED, R.FLAG)
INPUT_TABLES = ("user_pages", "locality_responses", "payment_drops", "payment_lines",
                "applications_source", "applications_migrated")


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source table with only the columns the checks read (pruned scan)."""
    return read_table(spark, data_dir, "applications_source", CHECKED)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(table_name, rows)`` for every input table; one global count each."""
    readers = {"user_pages": user_pages, "locality_responses": locality_responses,
               "payment_drops": payment_drops, "payment_lines": payment_lines,
               "applications_source": lambda s, d: applications(s, d, "source"),
               "applications_migrated": lambda s, d: applications(s, d, "migrated")}
    out = None
    for name in INPUT_TABLES:
        counted = readers[name](spark, data_dir).agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(name).alias("table_name"), "rows")
        out = counted if out is None else out.unionByName(counted)
    return out


def left_join_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source key: its rows, its target rows and the rows its left join
    yields (source x target, or source rows alone when unmatched).  Null keys
    form one group that never matches."""
    a, b = applications(spark, data_dir, "source"), applications(spark, data_dir, "migrated")
    na = a.groupBy(R.KEY).agg(F.count(F.lit(1)).alias("source_rows"))
    nb = R.key_counts(b, R.KEY, "target_rows")
    joined = na.join(nb, R.KEY, "left")
    return joined.select(R.KEY, "source_rows", F.coalesce("target_rows", F.lit(0)).alias("target_rows"),
                         (F.col("source_rows") * F.coalesce("target_rows", F.lit(1))).alias("joined_rows"))


def anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows with no target row of the same key."""
    a, b = applications(spark, data_dir, "source"), applications(spark, data_dir, "migrated")
    return a.join(R.key_counts(b, R.KEY).select(R.KEY), R.KEY, "left_anti")


def matched_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows that have target rows, with how many (their pair count)."""
    a, b = applications(spark, data_dir, "source"), applications(spark, data_dir, "migrated")
    return a.join(R.key_counts(b, R.KEY, "target_rows"), R.KEY, "inner")


def mismatched_source_rows(spark: SparkSession, data_dir: str, column: str = R.CATEGORY) -> DataFrame:
    """Source rows in at least one pair where ``column`` is not provably equal
    (a null on either side, a different value, or no target row)."""
    a, b = applications(spark, data_dir, "source"), applications(spark, data_dir, "migrated")
    summary = R.TargetCounts.of(b, (column,)).per_key(column)
    joined = a.join(summary, R.KEY, "left")
    uniform = (F.col("nb_nonnull") == F.col("nb")) & (F.col("lo") == F.col("hi"))
    equal_all = F.coalesce(uniform & (F.col("lo") == F.col(column)), F.lit(False))
    return joined.where(F.col("nb").isNull() | ~equal_all).select(*a.columns)


def conditional_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of users meeting each indicator predicate, over all users."""
    rules = [(name, F.expr(rule)) for name, rule in PREDICATE_INDICATORS]
    return predicate_shares(build_users(user_pages(spark, data_dir)), rules, "nm_indicador", "vlr_indicador")


def users_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` users by id: a repeatable look at a freshly built table."""
    return build_users(user_pages(spark, data_dir)).orderBy("id").limit(n)


def stored_payments_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the payments load and return the table it leaves: the last weekday
    drop's records under its normalized header names."""
    P.run_payments_load(spark, data_dir)
    return T.read_current(spark, T.job_root(spark, data_dir, "payments") + "/table")
