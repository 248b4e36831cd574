"""Population-share indicators over the stored users table.

Four predicate shares, then one share per state and one per university, all
over the same total of users, returned as ``(nm_indicador, vlr_indicador)``
rows.  The report is stored once (later runs keep the first table); the
refresh variant replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.shares import group_counts, predicate_shares
from sluice.plans.users import run_users_load
from sluice.sinks import tables as T

# Indicator labels and rules, exactly as published (the misspelled
# "Havard" included).  Comparisons are exact: case and blanks matter.
PREDICATE_INDICATORS = (
    ("Maior 40 anos (Geral)", "idade > 40"),
    ("Sao clientes mastercard", "cartao = 'Mastercard'"),
    ("Cartao em moeda diferente de USD", "moeda != 'USD'"),
    ("Estudaram em Havard", "universidade = 'Harvard University'"),
)
# Group indicators: label prefix and the column grouped on.
GROUP_INDICATORS = (
    ("Moram em ", "estado"),
    ("Trabalha em ", "universidade"),
)


def indicators(users: DataFrame) -> DataFrame:
    """The indicator rows for a users table."""
    rules = [(name, F.expr(rule)) for name, rule in PREDICATE_INDICATORS]
    preds = predicate_shares(users, rules, "nm_indicador", "vlr_indicador")
    total = users.agg(F.count(F.lit(1)).alias("_total"))
    counts = group_counts(users, [c for _, c in GROUP_INDICATORS])
    label = F.lit(None).cast("string")
    for prefix, column in GROUP_INDICATORS:
        label = F.when(F.col("dimension") == column, F.concat(F.lit(prefix), F.col("value"))).otherwise(label)
    groups = counts.crossJoin(F.broadcast(total)).select(
        label.alias("nm_indicador"),
        (F.col("rows").cast("double") / F.col("_total").cast("double")).alias("vlr_indicador"))
    return preds.unionByName(groups)


def store_indicators(users: DataFrame, table_root: str, refresh: bool = False) -> DataFrame:
    """Store the indicators (only if absent, or always with ``refresh``) and
    return the stored rows."""
    spark = users.sparkSession
    rows = indicators(users)
    if refresh:
        path = T.replace_table(rows, table_root)
        return spark.read.parquet(path)
    T.create_if_absent(rows, table_root)
    return T.read_current(spark, table_root)


def run_indicator_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load users, then store the indicator table once and return it."""
    users = run_users_load(spark, data_dir)
    return store_indicators(users, T.job_root(spark, data_dir, "indicators") + "/table")


def run_indicator_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load users, then recompute and replace the indicator table."""
    users = run_users_load(spark, data_dir)
    return store_indicators(users, T.job_root(spark, data_dir, "indicators") + "/table", refresh=True)
