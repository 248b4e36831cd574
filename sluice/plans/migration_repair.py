"""Reconciliation: what the migration did to the applications, and a copy with it undone.

The migration multiplied incomes, turned the sign of birth days, recoded genders,
lost values and left out rows.  Every migrated row keeps its place; nothing is
matched by a join that could multiply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.plans import reconciliation as R
from sluice.sinks import tables as T
from sluice.sources.tables import applications

INCOME_FACTOR = 100
# Columns whose values the migration lost in part, so that rows cannot be told by them.
UNRECOVERABLE = ("NAME_EDUCATION_TYPE", "FLAG_WORK_PHONE")


def undone(source: DataFrame, migrated: DataFrame) -> DataFrame:
    """Every migrated row with its faults undone, under the names and types of ``source``.
    Nulls stay null."""
    values = {
        "AMT_INCOME_TOTAL": F.col("AMT_INCOME_TOTAL") / INCOME_FACTOR,
        "DAYS_BIRTH": -F.col("DAYS_BIRTH"),
        "CODE_GENDER": F.when(F.lower("CODE_GENDER") == "male", "M").when(F.col("CODE_GENDER").isNotNull(), "F"),
    }
    return migrated.select(*[values.get(c, F.col(c)).cast(source.schema[c].dataType).alias(c) for c in source.columns])


def repaired(source: DataFrame, migrated: DataFrame) -> DataFrame:
    """Every migrated row with its faults undone, then every source row whose id never
    arrived; ``origin`` tells them apart.

    A null is filled from the source only if exactly one source row has the id, so
    there is at most one row to fill from.  ``source`` gives names and types."""
    columns = source.columns
    right = undone(source, migrated)
    values = F.struct(*[c for c in columns if c != "id"])
    single = source.where("id is not null").groupBy("id").agg(F.min(values).alias("only"), F.count(F.lit(1)).alias("rows")).where(
        "rows = 1").drop("rows")
    filled = right.join(single, "id", "left").select(
        "id", *[F.coalesce(F.col(c), F.col("only")[c]).alias(c) for c in columns if c != "id"], F.lit("migrated").alias("origin"))
    missing = source.join(migrated.select("id").where("id is not null").distinct(), "id", "left_anti")
    return filled.select(*columns, "origin").unionByName(missing.withColumn("origin", F.lit("uploaded")))


def lost_ids(source: DataFrame, migrated: DataFrame) -> DataFrame:
    """For every source id that never arrived: did its row arrive under another id or none?

    Stray rows, whose id is null or unknown to the source, are held against the missing
    rows by all values that the migration leaves recoverable.  ``found`` means that exactly one stray row fits, and
    fits no other missing id.  Both sides are counted by their values before they
    are joined, so many equal rows make one row each.  Source rows without an id are left out."""
    compared = [c for c in source.columns if c not in ("id", *UNRECOVERABLE)]
    values = F.struct(*[F.round(c, 2).alias(c) if c == "AMT_INCOME_TOTAL" else F.col(c) for c in compared]).alias("row")
    missing = source.where("id is not null").join(migrated.select("id").where("id is not null").distinct(), "id", "left_anti").select(
        "id", values).distinct()
    strays = undone(source, migrated).join(source.select("id").distinct(), "id", "left_anti").groupBy(values).agg(
        F.count(F.lit(1)).alias("strays"), F.min("id").alias("stray_id"))
    owners = missing.groupBy("row").agg(F.count(F.lit(1)).alias("ids"))
    fitting = owners.join(strays, "row")
    per_id = missing.join(fitting, "row", "left").groupBy("id").agg(
        F.coalesce(F.sum("strays"), F.lit(0)).alias("fits"), F.max("ids").alias("ids"), F.max("stray_id").alias("stray_id"))
    status = F.when(F.col("fits") == 0, "absent").when((F.col("fits") == 1) & (F.col("ids") == 1), "found").otherwise("ambiguous")
    return per_id.select("id", status.alias("status"), "fits", F.when(status == "found", F.col("stray_id")).alias("migrated_id"))


def fault_rules(source: DataFrame, migrated: DataFrame) -> DataFrame:
    """What happened to each column, learnt from the ids that occur once on each side.

    A number column has one row with its most frequent ratio of migrated to source value,
    a text column one row for each source value with its most frequent migrated value.
    ``fitting`` counts the pairs that keep to the rule, ``lost`` those null only in the copy."""
    numbers = [c for c in R.COMPARED_COLUMNS if c not in R.TEXT_COLUMNS]
    pairs = R.matched_singles(source, migrated)

    def cells(columns, kind: str) -> DataFrame:
        return pairs.select(F.explode(F.array(*[F.struct(
            F.lit(c).alias("column_name"), F.col(f"a.{c}").cast(kind).alias("old"), F.col(f"b.{c}").cast(kind).alias("new"))
            for c in columns])).alias("cell")).select("cell.*")

    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    lost = F.count_if(F.col("old").isNotNull() & F.col("new").isNull()).alias("lost")
    # Adding 0 turns a negative zero into a plain one.
    ratio = F.when(both & (F.col("old") != 0), F.round(F.col("new") / F.col("old"), 9) + F.lit(0.0))
    by_ratio = cells(numbers, "double").groupBy("column_name", ratio.alias("ratio")).agg(
        F.count_if(both).alias("n"), F.count_if(both & (F.col("old") == 0) & (F.col("new") == 0)).alias("zeros"), lost)
    most = F.max(F.when(F.col("ratio").isNotNull(), F.struct("n", (-F.col("ratio")).alias("less"))))
    by_number = by_ratio.groupBy("column_name").agg(
        most.alias("most"), F.sum("n").alias("pairs"), F.sum("zeros").alias("zeros"), F.sum("lost").alias("lost"))
    factor = -F.col("most.less") + F.lit(0.0)
    names = source.sparkSession.createDataFrame([(c,) for c in numbers], "column_name string")
    none, zero = F.lit(None).cast("string"), F.lit(0)
    number_rules = names.join(by_number, "column_name", "left").select(
        "column_name", none.alias("source_value"), none.alias("target_value"), factor.alias("factor"), (factor != 1).alias("changed"),
        F.coalesce("pairs", zero).alias("pairs"), (F.coalesce("most.n", zero) + F.coalesce("zeros", zero)).alias("fitting"),
        F.coalesce("lost", zero).alias("lost"))

    by_value = cells(R.TEXT_COLUMNS, "string").where("old is not null").groupBy("column_name", "old", "new").agg(
        F.count(F.lit(1)).alias("n"))
    known = F.when(F.col("new").isNotNull(), F.col("n"))
    common = F.min(F.when(F.col("new").isNotNull(), F.struct((-F.col("n")).alias("less"), "new"))).alias("common")
    text_rules = by_value.groupBy("column_name", "old").agg(
        common, F.coalesce(F.sum(known), zero).alias("pairs"),
        F.coalesce(F.sum(F.when(F.col("new").isNull(), F.col("n"))), zero).alias("lost")).select(
        "column_name", F.col("old").alias("source_value"), F.col("common.new").alias("target_value"),
        F.lit(None).cast("double").alias("factor"), (F.col("common.new") != F.col("old")).alias("changed"), "pairs",
        F.coalesce(-F.col("common.less"), zero).alias("fitting"), "lost")
    return number_rules.unionByName(text_rules)


def run_migration_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the repaired copy as a table of its own and return it."""
    table = repaired(applications(spark, data_dir, "source"), applications(spark, data_dir, "migrated"))
    return spark.read.parquet(T.replace_table(table, f"{T.job_root(spark, data_dir, 'migration')}/repaired"))


def q_lost_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return lost_ids(applications(spark, data_dir, "source"), applications(spark, data_dir, "migrated"))


def q_fault_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return fault_rules(applications(spark, data_dir, "source"), applications(spark, data_dir, "migrated"))
