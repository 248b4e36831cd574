"""Payments: loading real CSV files, typed tables, and archives read back.

The inbox holds a file for every drop, at ``<drop id>/<file name>``; a file's
modification time is when it was dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions import csv as C
from sluice.functions.time import utc_date
from sluice.plans import payments as P
from sluice.sinks import tables as T
from sluice.sources.csv_inbox import csv_records, files_below
from sluice.sources.tables import payment_drops, payment_lines

# Field values that stand for a missing value in a typed table.
MISSING_VALUES = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
                  "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


# ------------------------------------------------------------- inbox of files

def inbox_drops(spark: SparkSession, inbox: str) -> tuple[DataFrame, DataFrame]:
    """The files of an inbox as (lines, drops), the layout that the payment jobs read."""
    drop_id = F.substring_index("file", "/", 1).cast("bigint").alias("drop_id")
    files = files_below(spark, inbox).select(
        drop_id, F.regexp_replace("file", "^[^/]*/", "").alias("file_name"), F.col("modified").alias("dropped_at"))
    lines = csv_records(spark, inbox).select(drop_id, F.col("record_no").alias("line_no"), F.col("record").alias("line"))
    return lines, files


def load_inbox(spark: SparkSession, inbox: str, root: str) -> DataFrame:
    """Process every file of ``inbox`` in the order of arrival: weekday files replace
    ``root/table``, weekend files go to ``root/archive``, failed ones are recorded with
    their reason in ``root/failures``.  Returns one row for each file."""
    lines, drops = inbox_drops(spark, inbox)
    stored = spark.read.parquet(T.replace_table(lines, f"{root}/records"))
    return P.load_drops(stored, drops, f"{root}/table", f"{root}/archive", f"{root}/failures", f"{root}/outcomes")


# --------------------------------------------------------------- typed tables

def _real(value: Column, form: str, pattern: str) -> Column:
    return value.rlike(form) & F.try_to_timestamp(value, F.lit(pattern)).isNotNull()


def fitting(value: Column) -> dict[str, Column]:
    """Each type, in order of preference, with whether ``value`` fits it."""
    return {
        "bigint": value.rlike("^[+-]?[0-9]+$") & value.try_cast("bigint").isNotNull(),
        "double": value.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"),
        "date": _real(value, "^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
        "timestamp": _real(value, "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd HH:mm:ss"),
        "boolean": F.lower(value).isin("true", "false"),
    }


def present(value: Column) -> Column:
    """The exact text, or null where it stands for a missing value."""
    return F.when(~value.isin(*MISSING_VALUES), value)


def column_types(records: DataFrame) -> DataFrame:
    """(drop_id, position, column_name, type, nulls) for each header field of each drop.

    ``records`` has a row (drop_id, names, fields) for each record.  Every value fits
    some types; a column has the first one that all of its values fit.  Tasks combine
    their own values first, so one row for each field and task is shuffled."""
    values = records.select("drop_id", "names", "fields", F.posexplode("names").alias("position", "column_name")).select(
        "drop_id", "position", "column_name", present(F.get("fields", F.col("position"))).alias("value"))
    fits = fitting(F.col("value"))
    seen = values.groupBy("drop_id", "position", "column_name").agg(
        F.count_if(F.col("value").isNull()).alias("nulls"), F.count("value").alias("n"),
        *[F.bool_and(F.when(F.col("value").isNotNull(), fit)).alias(name) for name, fit in fits.items()])
    chosen = F.coalesce(*[F.when((F.col("n") > 0) & F.col(name), F.lit(name)) for name in fits], F.lit("string"))
    return seen.select("drop_id", F.col("position").cast("int"), "column_name", chosen.alias("type"), "nulls")


def typed(value: Column, kind: str) -> Column:
    """``value``, which fits ``kind``, as that type.  Times are read as UTC."""
    if kind == "timestamp":
        return F.to_timestamp(F.concat(value, F.lit("Z")), "yyyy-MM-dd HH:mm:ssX")
    return value.cast(kind)


def load_typed(lines: DataFrame, drops: DataFrame, table_root: str, types_root: str) -> DataFrame:
    """Infer the column types of every weekday drop, and replace the payments table
    with the last of them under its types.  Returns the types of all drops."""
    spark = lines.sparkSession
    distinct = P.distinct_lines(lines)
    outcomes = P.drop_outcomes(lines, drops, distinct).where(F.col("outcome") == "loaded")
    loaded = spark.read.parquet(T.replace_table(outcomes.select("drop_id", "dropped_at", "names"), f"{types_root}/drops"))
    records = (distinct.where("line_no > 1").join(loaded.select("drop_id", "names"), "drop_id")
               .select("drop_id", "names", C.split_fields(F.col("line")).alias("fields")))
    types = spark.read.parquet(T.replace_table(column_types(records), f"{types_root}/types"))
    last = loaded.orderBy(F.desc("dropped_at"), F.desc("drop_id")).first()
    if last:
        columns = types.where(F.col("drop_id") == last.drop_id).orderBy("position").collect()
        own = distinct.where((F.col("drop_id") == last.drop_id) & (F.col("line_no") > 1)).select(
            C.split_fields(F.col("line")).alias("fields"))
        T.replace_table(own.select(*[typed(present(F.get("fields", F.lit(c.position))), c.type).alias(c.column_name)
                                     for c in columns]), table_root)
    return types


# ---------------------------------------------------------- archives read back

def comparable(fields: Column, columns: Column) -> Column:
    """The fields under ``columns``, without the empty ones at the end."""
    named = F.slice(fields, 1, F.size(columns))
    filled = F.transform(named, lambda f, i: F.when(f != "", i + 1).otherwise(0))
    return F.slice(named, 1, F.coalesce(F.array_max(filled), F.lit(0)))


def compare_archives(lines: DataFrame, outcomes: DataFrame, archive_root: str) -> DataFrame:
    """Every archive, read from storage, against the records of its drop.

    ``outcomes`` has (drop_id, archive_path, names) of the archived drops.  A record
    text counts +1 for each time the drop has it and -1 for each time the archive has
    it, so equal records pair off one to one."""
    spark = lines.sparkSession
    read = csv_records(spark, archive_root).withColumn("archive_path", F.regexp_replace("file", "/[^/]*$", "")).join(
        outcomes, "archive_path").withColumn("fields", C.split_fields(F.col("record")))
    headers = read.where("record_no = 1").groupBy("drop_id").agg(
        F.bool_and(F.col("fields") == F.col("names")).alias("columns_match"))
    archived = read.where("record_no > 1").select("drop_id", comparable(F.col("fields"), F.col("names")).alias("fields"),
                                                  F.lit(0).alias("delivered"), F.lit(1).alias("archived"))
    dropped = (P.distinct_lines(lines).where("line_no > 1").join(outcomes, "drop_id")
               .select("drop_id", comparable(C.split_fields(F.col("line")), F.col("names")).alias("fields"),
                       F.lit(1).alias("delivered"), F.lit(0).alias("archived")))
    texts = dropped.unionByName(archived).groupBy("drop_id", "fields").agg(
        F.sum("delivered").alias("delivered"), F.sum("archived").alias("archived"))
    surplus = F.col("delivered") - F.col("archived")
    filled = F.size(F.filter("fields", lambda f: f != ""))
    counts = texts.groupBy("drop_id").agg(
        F.sum("delivered").alias("records"), F.sum("archived").alias("archive_records"),
        F.sum(F.greatest(surplus, F.lit(0))).alias("missing_records"),
        F.sum(F.greatest(-surplus, F.lit(0))).alias("extra_records"),
        F.sum(filled * F.col("archived")).alias("filled_fields"))
    return (outcomes.select("drop_id", "archive_path").join(headers, "drop_id", "left").join(counts, "drop_id", "left")
            .select("drop_id", "archive_path", F.coalesce("columns_match", F.lit(False)).alias("columns_match"),
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in (
                        "records", "archive_records", "missing_records", "extra_records", "filled_fields")]))


# ------------------------------------------------------------- missing files

def delivery_gaps(lines: DataFrame, drops: DataFrame) -> DataFrame:
    """Runs of calendar days on which a portfolio's file never came with data.

    A file belongs to the portfolio and day that its name gives, whenever it landed.
    Names of another form, or without a real date, are left out."""
    name = r"^inbox/([^/]+)/([0-9]{8})/[^/]+$"
    day = utc_date(F.try_to_timestamp(F.concat(F.regexp_extract("file_name", name, 2), F.lit(" Z")), F.lit("yyyyMMdd X")))
    days = (P.payment_drop_triage(lines, drops).where(F.col("file_name").rlike(name))
            .select(F.regexp_extract("file_name", name, 1).alias("portfolio"), day.alias("day"), "kind")
            .where("day is not null").groupBy("portfolio", "day")
            .agg(F.bool_or(F.col("kind") == "data").alias("served"), F.count(F.lit(1)).alias("drops")))
    # The days around the first and the last named day close a gap like served days.
    ends = days.groupBy("portfolio").agg(F.min("day").alias("first"), F.max("day").alias("last")).select(
        "portfolio", F.explode(F.array(F.date_sub("first", 1), F.date_add("last", 1))).alias("day"),
        F.lit(True).alias("served"), F.lit(0).cast("bigint").alias("drops"))
    order = Window.partitionBy("portfolio").orderBy("day")
    # A served day and the unserved ones after it have one number.
    runs = days.unionByName(ends).withColumn("run", F.count_if("served").over(order)).groupBy("portfolio", "run").agg(
        F.min("day").alias("before"), F.sum(F.when(~F.col("served"), F.col("drops")).otherwise(0)).alias("unusable_drops"))
    following = runs.withColumn("after", F.lead("before").over(Window.partitionBy("portfolio").orderBy("run")))
    return following.withColumn("days", (F.datediff("after", "before") - 1).cast("bigint")).where("days > 0").select(
        "portfolio", F.date_add("before", 1).alias("gap_start"), F.date_sub("after", 1).alias("gap_end"), "days",
        "unusable_drops")


# ------------------------------------------------------------------- queries

def run_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    root = T.job_root(spark, data_dir, "payments_typed")
    return load_typed(payment_lines(spark, data_dir), payment_drops(spark, data_dir), f"{root}/table", root)


def run_archive_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archives of all weekend drops, then compare each with its drop."""
    lines, drops = payment_lines(spark, data_dir), payment_drops(spark, data_dir)
    root = T.job_root(spark, data_dir, "payments")
    written = P.run_payments_load(spark, data_dir).where(F.col("outcome") == "archived").select("drop_id", "archive_path")
    names = P.headers(P.distinct_lines(lines)).select("drop_id", "names")
    return compare_archives(lines, written.join(names, "drop_id"), f"{root}/archive")


def q_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_gaps(payment_lines(spark, data_dir), payment_drops(spark, data_dir))
