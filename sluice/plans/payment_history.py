"""Payments over time, rebuilt from all deliveries: what was owed at the end of every
day, how payments move between statuses, and how soon they are made.

A payment's state changes only when a later record of it arrives.  Its last record
of a day holds from that day until the day of its next one, so every open payment is
an interval, and totals by day are running sums of what opens and closes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.time import utc_date
from sluice.operators.latest import latest_per_key
from sluice.operators.sequence import previous_in_key
from sluice.plans import payments as P
from sluice.sources.tables import payment_drops, payment_lines

# Sums of amounts are exact to ten places, whatever their order.
EXACT = "decimal(38,10)"
MICROS_PER_DAY = 86_400_000_000


def daily_states(records: DataFrame) -> DataFrame:
    """Each payment's last record of every day it was delivered on, and ``until``, the
    day of its next one (null for the current one)."""
    keyed = records.where(F.col("payment_id").isNotNull()).withColumn("day", utc_date(F.col("dropped_at")))
    last = latest_per_key(keyed, ["payment_id", "day"], ["dropped_at", "drop_id", "line_no"], ["customer_id", "amount", "status"])
    return last.withColumn("until", F.lead("day").over(Window.partitionBy("payment_id").orderBy("day")))


def open_balance_history(records: DataFrame, drops: DataFrame) -> DataFrame:
    """Open payments, customers and amount at the end of every calendar day between the
    first and the last drop.

    Opening adds to a day's totals and closing takes away again.  A customer counts
    while any of their payments is open: changes are summed for each customer and day
    first, so a customer with many payments has one row a day at most."""
    opened = daily_states(records).where(F.col("status").isin(*P.OPEN_STATUSES))
    amount = F.col("amount").cast(EXACT)
    changes = opened.select("customer_id", amount.alias("amount"), F.explode(F.array(
        F.struct(F.col("day"), F.lit(1).alias("change")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("change")))
    ).alias("e")).where("e.day is not null").groupBy("customer_id", F.col("e.day").alias("day")).agg(
        F.sum("e.change").alias("payments"), F.sum(F.when(F.col("amount").isNotNull(), F.col("e.change"))).alias("amounts"),
        F.sum(F.col("amount") * F.col("e.change")).cast(EXACT).alias("amount"))
    own = Window.partitionBy("customer_id").orderBy("day")
    now = F.sum("payments").over(own)
    before = now - F.col("payments")
    customers = changes.where("customer_id is not null").select(
        "day", ((now > 0).cast("int") - (before > 0).cast("int")).alias("customers"))
    daily = changes.groupBy("day").agg(F.sum("payments").alias("payments"), F.sum("amounts").alias("amounts"),
                                       F.sum("amount").cast(EXACT).alias("amount"))
    calendar = drops.agg(utc_date(F.min("dropped_at")).alias("a"), utc_date(F.max("dropped_at")).alias("b")).where(
        "a is not null").select(F.explode(F.sequence("a", "b")).alias("day"))
    # One row for each calendar day from here on.
    days = calendar.join(daily, "day", "left").join(
        customers.groupBy("day").agg(F.sum("customers").alias("customers")), "day", "left")
    so_far = Window.orderBy("day")

    def total(name: str):
        return F.coalesce(F.sum(name).over(so_far), F.lit(0))

    return days.select("day", total("payments").cast("bigint").alias("open_payments"),
                       total("customers").cast("bigint").alias("open_customers"),
                       F.when(total("amounts") > 0, F.sum("amount").over(so_far).cast("double")).alias("open_amount"))


def status_transitions(records: DataFrame) -> DataFrame:
    """How often payments went from one status to another between two deliveries, as a
    share of all moves away from the first, and the mean days in between.

    Every record with a payment id but a payment's first is one move; staying in a status
    and having none (null) count, too."""
    keyed = records.where(F.col("payment_id").isNotNull()).select("payment_id", "dropped_at", "drop_id", "line_no", "status")
    moves = previous_in_key(keyed, "payment_id", ["dropped_at", "drop_id", "line_no"], ["status", "dropped_at"]).where(
        "_prev is not null")
    micros = F.unix_micros("dropped_at") - F.unix_micros("_prev.dropped_at")
    # One row for each payment and kind of move first: its payments are then counted without a list of them.
    per_payment = moves.groupBy("payment_id", F.col("_prev.status").alias("from_status"), F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("moves"), F.sum(micros.cast("decimal(38,0)")).alias("micros"))
    kinds = per_payment.groupBy("from_status", "to_status").agg(
        F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("payments"), F.sum("micros").cast("double").alias("micros"))
    return kinds.select("from_status", "to_status", "moves", "payments",
                        (F.col("moves") / F.sum("moves").over(Window.partitionBy("from_status"))).alias("share"),
                        (F.col("micros") / F.col("moves") / MICROS_PER_DAY).alias("mean_days"))


def recovery_curve(current: DataFrame, drops: DataFrame) -> DataFrame:
    """The share of payments made within each number of days after the due date.

    Payments that are still open have been watched up to the last drop only.  They count
    as at risk until that age and say nothing about later ones (Kaplan and Meier's
    estimate), so recent payments do not make the desk look worse than it is.  Early
    payments have age 0."""
    paid = (F.col("status") == "PAID") & F.col("paid_at").isNotNull()
    watched = F.when(paid, utc_date(F.col("paid_at"))).when(F.col("status").isin(*P.OPEN_STATUSES), F.col("as_of"))
    aged = current.where(F.col("due_date").isNotNull()).crossJoin(F.broadcast(P.as_of_date(drops))).select(
        F.datediff(watched, "due_date").alias("days"), paid.alias("paid")).where("days is not null")
    # One row for each age in days from here on.
    ages = aged.groupBy(F.greatest("days", F.lit(0)).alias("age")).agg(F.count_if("paid").alias("paid"), F.count(F.lit(1)).alias("n"))
    at_risk = ages.select("age", "paid", F.sum("n").over(Window.orderBy(F.desc("age"))).alias("at_risk")).where("paid > 0")
    still_open = F.product(1 - F.col("paid") / F.col("at_risk")).over(Window.orderBy("age"))
    return at_risk.select("age", "paid", "at_risk", (1 - still_open).alias("paid_share"))


def q_open_balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, drops = payment_lines(spark, data_dir), payment_drops(spark, data_dir)
    return open_balance_history(P.payment_records(lines, drops), drops)


def q_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_transitions(P.payment_records(payment_lines(spark, data_dir), payment_drops(spark, data_dir)))


def q_recovery_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, drops = payment_lines(spark, data_dir), payment_drops(spark, data_dir)
    return recovery_curve(P.payments_current(P.payment_records(lines, drops)), drops)
