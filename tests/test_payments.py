"""Payments: archives, drift, re-sent files, upsert and the approximate reports."""

import csv
import io
import os
import tempfile

from pyspark.sql import functions as F

from compare import diff
from sluice.plans import payments as P
from sluice.sources.tables import payment_drops, payment_lines


def test_schema_drift(spark):
    rows = [(1, 1, "Payment_ID,Customer_ID,Contract_ID,Installment,Amount,Due Date,Paid At,Status,Channel,Payer Name"),
            (2, 1, " Channel ,STATUS, Amount , Payment_ID,Obs"),
            (3, 1, "payment id,customer_id,amount,AMOUNT")]
    lines = spark.createDataFrame(rows, "drop_id bigint, line_no bigint, line string")
    got = {r.drop_id: (r.missing, r.extra, r.reordered) for r in P.schema_drift_by_drop(lines).collect()}
    assert got[1] == ([], [], False)
    assert got[2][1] == ["obs"] and got[2][2] is True and "due date" in got[2][0]
    assert got[3][2] is False and got[3][1] == []


def test_resend_diff_brute_force(spark):
    drops = spark.createDataFrame([(1, "a.csv", "2024-01-01 00:00:00"), (2, "a.csv", "2024-01-02 00:00:00"),
                                   (3, "b.csv", "2024-01-03 00:00:00")], "drop_id bigint, file_name string, dropped_at string") \
        .withColumn("dropped_at", F.to_timestamp("dropped_at"))
    header = "payment_id,amount"
    lines = spark.createDataFrame(
        [(1, 1, header), (1, 2, "10,1.0"), (1, 3, "11,2.0"), (1, 4, "12,3.0"), (1, 5, ",9"),
         (2, 1, header), (2, 2, "10,1.0"), (2, 3, "11,2.5"), (2, 4, "13,4.0"), (3, 1, header)],
        "drop_id bigint, line_no bigint, line string")
    got = [tuple(r) for r in P.payments_resend_diff(lines, drops).collect()]
    assert got == [(2, 1, 1, 1, 1, 1)]


def test_upsert_equals_current_and_is_idempotent(spark, sf001):
    lines, drops = payment_lines(spark, sf001), payment_drops(spark, sf001)
    recs = P.payment_records(lines, drops)
    cutoff = sorted(r.dropped_at for r in drops.collect())[4]
    stored = P.payments_current(recs.where(F.col("dropped_at") < F.lit(cutoff)))
    applied = drops.where(F.col("dropped_at") < F.lit(cutoff)).select("drop_id")
    batch = recs.where(F.col("dropped_at") >= F.lit(cutoff))
    once, applied_once = P.merge_payments(stored, applied, batch, drops)
    once, applied_once = once.cache(), applied_once.cache()
    twice, _ = P.merge_payments(once, applied_once, batch, drops)
    full = [tuple(r) for r in P.payments_current(recs).collect()]
    assert diff([tuple(r) for r in once.collect()], full) == ([], [])
    assert diff([tuple(r) for r in twice.collect()], full) == ([], [])


def test_approximate_reports_within_bounds(spark, sf001):
    lines, drops = payment_lines(spark, sf001), payment_drops(spark, sf001)
    recs = P.payment_records(lines, drops)
    exact = {r.d: r.n for r in recs.groupBy(F.to_date("dropped_at").alias("d"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    for r in P.approx_distinct_customers(recs).collect():
        assert abs(r.customers_est - exact[r.drop_date]) <= 0.05 * exact[r.drop_date]
    scan = P.payment_csv_scan(lines).withColumn("status", P.normalized_status(F.col("status")))
    amounts = {}
    for r in scan.where(F.col("amount").isNotNull()).select("status", "amount").collect():
        amounts.setdefault(r.status, []).append(r.amount)
    import math
    for r in P.approx_amount_quantiles(scan).collect():
        vals = sorted(amounts[r.status])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(k - math.ceil(q * n)) <= 0.01 * n + 1 for k in ranks)
    n = scan.count()
    counts = {r.customer_id: r["count"] for r in scan.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").count().collect()}
    hh = {r.customer_id: r.share_est for r in P.heavy_hitter_customers(scan).collect()}
    for c, k in counts.items():
        if k >= 0.01 * n:
            assert c in hh and abs(hh[c] - k / n) <= 0.1 * k / n
        if k < 0.005 * n:
            assert c not in hh


def test_quarantine_and_clean_records_partition_the_scan(spark, sf001):
    lines = payment_lines(spark, sf001)
    root = tempfile.mkdtemp(prefix="quarantine-")
    P.split_quarantine(lines, f"{root}/bad", f"{root}/clean")
    from sluice.sinks.tables import read_current
    bad = read_current(spark, f"{root}/bad")
    clean = read_current(spark, f"{root}/clean")
    records = P.distinct_lines(lines).where(F.col("line_no") > 1).count()
    collided = bad.where(F.col("reason") == "header_collision").count()
    assert bad.count() + clean.count() == records
    assert clean.where(F.col("payment_id").isNull()).count() == 0
    assert collided > 0


def weekend_drops(spark):
    # Made-up drops: three portfolios deliver a file of one name in the same weekend second.
    drops = spark.createDataFrame([(i, f"inbox/carteira_{i}/20240309/pagamentos_d-1.csv", "2024-03-09 09:00:00")
                                   for i in (1, 2, 3)], "drop_id bigint, file_name string, dropped_at string") \
        .withColumn("dropped_at", F.to_timestamp("dropped_at"))
    lines = spark.createDataFrame([r for i, extra in ((1, ""), (2, ""), (3, ",Obs")) for r in
                                   [(i, 1, "Payment_ID,Amount" + extra), (i, 2, f"{i}0,1.5" + extra)]],
                                  "drop_id bigint, line_no bigint, line string")
    return lines, drops


def test_header_names_are_worked_out_for_header_lines_only(spark):
    path = tempfile.mkdtemp(prefix="lines-") + "/lines"
    spark.createDataFrame([(1, 1, "payment_id,amount"), (1, 2, "7, 1.5 "), (2, 1, "amount,Amount"), (2, 2, "1,2")],
                          "drop_id long, line_no long, line string").write.parquet(path)
    scan = P.payment_csv_scan(spark.read.parquet(path))
    assert [(r.drop_id, r.payment_id, r.amount) for r in scan.collect()] == [(1, 7, 1.5)]
    # A condition on names next to the scan is evaluated for every line.
    plan = scan._jdf.queryExecution().optimizedPlan().toString()
    assert not [row for row in plan.splitlines() if "Filter" in row and "regexp_extract_all(concat(,, line" in row]
