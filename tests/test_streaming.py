"""Streams resume from their checkpoint without repeating or missing input."""

import datetime
import os
import tempfile

from pyspark.sql import functions as F

HEADER = "Payment_ID,Customer_ID,Amount,Due Date,Status"


def drop_rows(drop_id, day, records):
    # Made-up drops: a header and a few payment records each.
    when = datetime.datetime(2024, 3, day, 9, 0, 0)
    name = f"inbox/carteira_0001/202403{day:02d}/pagamentos_d-1.csv"
    lines = [HEADER] + records
    if not records and drop_id % 2 == 0:
        return [(drop_id, name, when, None, None)]
    return [(drop_id, name, when, i + 1, line) for i, line in enumerate(lines)]


DROPS = [
    (1, 4, ["10,7,1.50,2024-02-01,OPEN", "11,7,2.00,2024-02-02,PAID"]),
    (2, 5, []),
    (3, 9, ["10,7,1.50,2024-02-01,PAID", "12,8,3.25,2024-02-03,LATE"]),
    (4, 11, ["13,9,4.00,2024-02-04,OPEN"]),
    (5, 16, ["12,8,3.25,2024-02-03,PAID", "14,9,1.00,2024-03-01,OPEN"]),
]


def land_frame(df, inbox, name, stamp):
    """Write ``df`` as one Parquet file in the inbox with the given mtime."""
    os.makedirs(inbox, exist_ok=True)
    scratch = tempfile.mkdtemp(prefix="landing-")
    df.coalesce(1).write.mode("overwrite").parquet(scratch)
    part = next(f for f in os.listdir(scratch) if f.endswith(".parquet"))
    target = os.path.join(inbox, f"{name}.parquet")
    os.replace(os.path.join(scratch, part), target)
    os.utime(target, (stamp, stamp))


def test_user_stream_resumes_to_the_full_load(spark, sf001):
    from compare import diff
    from sluice.plans import users as U
    from sluice.sources.tables import user_pages
    from sluice.streaming import users as SU
    pages = user_pages(spark, sf001)
    root = tempfile.mkdtemp(prefix="stream-")
    inbox = os.path.join(root, "inbox")
    args = (f"{root}/ckpt", f"{root}/state", f"{root}/quarantine")
    land_frame(pages.where(F.col("response_id") % 2 == 0), inbox, "first", 1_700_000_000)
    SU.run_user_pages_stream(spark, inbox, *args)
    land_frame(pages.where(F.col("response_id") % 2 == 1), inbox, "second", 1_700_000_100)
    got = [tuple(r) for r in SU.run_user_pages_stream(spark, inbox, *args).collect()]
    assert diff(got, [tuple(r) for r in U.build_users(pages).collect()]) == ([], [])


def test_recon_stream_resumes_to_the_batch_findings(spark, sf001):
    from compare import diff
    from sluice.plans import reconciliation as R
    from sluice.sources.tables import applications
    from sluice.streaming import reconcile as SR
    a, b = applications(spark, sf001, "source"), applications(spark, sf001, "migrated")
    schema = ", ".join(f"{c} {t}" for c, t in b.dtypes)
    root = tempfile.mkdtemp(prefix="stream-")
    inbox = os.path.join(root, "inbox")
    half = F.pmod(F.hash("id"), F.lit(2)) == 0
    land_frame(b.where(half), inbox, "first", 1_700_000_000)
    SR.run_recon_stream(spark, a, inbox, schema, f"{root}/ckpt", f"{root}/state")
    land_frame(b.where(~half), inbox, "second", 1_700_000_100)
    got = [tuple(r) for r in SR.run_recon_stream(spark, a, inbox, schema, f"{root}/ckpt", f"{root}/state").collect()]
    assert diff(got, [tuple(r) for r in R.findings(a, b).collect()]) == ([], [])
