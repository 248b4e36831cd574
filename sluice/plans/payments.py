"""Payments: CSV drops of a debt-collection desk, parsed and reported on.

A drop is a CSV file; it is held as one row per record (``drop_id, line_no,
line``) plus one row of metadata per drop (``drop_id, file_name,
dropped_at``).  Line 1 is the header.  Every step is a DataFrame expression:

* records are split into fields by a linear regular-expression scan;
* each drop's header (one row per drop) is joined to its records by
  ``drop_id``, so fields go to columns by name whatever the header order;
  adaptive execution broadcasts the headers when they are small and
  otherwise splits a drop that holds a large share of the records;
* per-key results (current version of a payment, open balance of a customer)
  are aggregates that combine partially before the shuffle, so a customer
  holding a tenth of all records is not a hot spot.
"""

from __future__ import annotations

import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions import csv as C
from sluice.functions.time import utc_date, utc_month, utc_stamp, utc_weekday
from sluice.operators.latest import earliest_per_key, latest_per_key
from sluice.sinks import tables as T
from sluice.sinks.archive import write_csv_archives
from sluice.sources.tables import payment_drops, payment_lines

# Canonical record columns (normalized names with spaces read as underscores)
# and their types.
INTEGER_COLUMNS = {"payment_id": "bigint", "customer_id": "bigint", "installment": "int"}
TEXT_COLUMNS = ("contract_id", "status", "channel", "payer_name", "obs")
SCAN_COLUMNS = ("payment_id", "customer_id", "contract_id", "installment", "amount", "due_date",
                "paid_at", "status", "channel", "payer_name", "obs")
# The expected header of a payment file, in order (spaces and underscores alike).
EXPECTED_HEADER = ("payment id", "customer id", "contract id", "installment", "amount",
                   "due date", "paid at", "status", "channel", "payer name")
OPEN_STATUSES = ("OPEN", "LATE")
ARCHIVE_FOLDER = "logs_cobranca"
LATE_AFTER_DAYS = 60
# Records in one file of an archive.
ARCHIVE_FILE_RECORDS = 500_000


# ------------------------------------------------------------ file structure

def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (drop_id, line_no) with ``copies``, the rows delivered.

    Rows repeating a (drop_id, line_no) are copies of one record, so their
    lines are equal, too.  Grouping by the line as well leaves only a count to
    aggregate, which Spark does by hash, without sorting the lines.
    """
    return lines.groupBy("drop_id", "line_no", "line").agg(F.count(F.lit(1)).alias("copies"))


def headers(dlines: DataFrame) -> DataFrame:
    """One row per drop with a header line: raw, normalized and canonical names,
    whether names collide, and the 1-based position of each canonical column.

    The header is taken as an aggregate, which changes nothing in it.  Otherwise Spark
    moves conditions on header names down to the scan, and works them out for every line."""
    raw = (dlines.where(F.col("line_no") == 1).groupBy("drop_id", "line_no", "line").agg(F.max("line").alias("header"))
           .select("drop_id", C.split_fields(F.col("header")).alias("raw_names")))
    h = (raw.withColumn("names", F.transform("raw_names", C.normalize_header))
         .withColumn("canon", F.transform("raw_names", C.canonical_header))
         .withColumn("collision", F.size(F.array_distinct("names")) < F.size("names"))
         .withColumn("n_fields", F.size("raw_names")))
    for c in SCAN_COLUMNS:
        pos = F.array_position(F.col("canon"), c)
        h = h.withColumn(f"_p_{c}", F.when(pos > 0, pos.cast("int")))
    return h


def record_fields(dlines: DataFrame, hdr: DataFrame) -> DataFrame:
    """Records (line_no > 1) of drops with a header, with their fields."""
    recs = dlines.where(F.col("line_no") > 1).select("drop_id", "line_no", "line", "copies",
                                                     C.split_fields(F.col("line")).alias("fields"))
    return recs.join(hdr, "drop_id", "inner")


def _typed(c: str) -> Column:
    """A record's typed value; blanks and missing-value tokens are no number or date either."""
    value = F.get("fields", F.col(f"_p_{c}") - 1)
    if c in INTEGER_COLUMNS:
        return C.parse_integer(value, INTEGER_COLUMNS[c])
    if c == "amount":
        return C.parse_amount(value)
    if c == "due_date":
        return C.parse_date(value)
    if c == "paid_at":
        return C.parse_utc_timestamp(value)
    return C.blank_to_null(value)


def typed_records(fields: DataFrame) -> DataFrame:
    return fields.select("drop_id", "line_no", *[_typed(c).alias(c) for c in SCAN_COLUMNS])


def payment_csv_scan(lines: DataFrame) -> DataFrame:
    """Typed records of every drop whose header has no colliding names."""
    dl = distinct_lines(lines)
    hdr = headers(dl).where(~F.col("collision"))
    return typed_records(record_fields(dl, hdr))


def normalized_status(status: Column) -> Column:
    return F.upper(C.strip_outer(status))


def payment_records(lines: DataFrame, drops: DataFrame) -> DataFrame:
    """Scan rows with normalized status and their drop's ``dropped_at``."""
    recs = payment_csv_scan(lines).withColumn("status", normalized_status(F.col("status")))
    return recs.join(drops.select("drop_id", "dropped_at"), "drop_id", "inner")


# ------------------------------------------------------------ drop reports

def payment_header_map(lines: DataFrame) -> DataFrame:
    hdr = headers(distinct_lines(lines))
    collides = F.transform("names", lambda n: F.size(F.filter("names", lambda m: m == n)) > 1)
    return (hdr.select("drop_id", F.posexplode(F.arrays_zip(
        F.col("raw_names").alias("raw_name"), F.col("names").alias("normalized"), collides.alias("collides"))))
        .select("drop_id", F.col("pos").cast("int").alias("position"), "col.raw_name", "col.normalized",
                "col.collides"))


def schema_drift_by_drop(lines: DataFrame) -> DataFrame:
    hdr = headers(distinct_lines(lines))
    expected = F.array(*[F.lit(e) for e in EXPECTED_HEADER])
    spaced = F.transform("names", lambda n: F.translate(n, "_", " "))
    present = F.filter(expected, lambda e: F.array_contains(spaced, e))
    in_header_order = F.array_distinct(F.filter(spaced, lambda n: F.array_contains(expected, n)))
    extra = F.filter(F.arrays_zip(F.col("names").alias("n"), spaced.alias("s")),
                     lambda z: ~F.array_contains(expected, z["s"]))
    return hdr.select("drop_id", F.col("names").alias("columns"),
                      F.filter(expected, lambda e: ~F.array_contains(spaced, e)).alias("missing"),
                      F.transform(extra, lambda z: z["n"]).alias("extra"),
                      (in_header_order != present).alias("reordered"))


def drop_summary(lines: DataFrame, drops: DataFrame, dl: DataFrame | None = None) -> DataFrame:
    """Every drop with its stats, collision flag and header names.

    ``dl`` may pass the already de-duplicated lines."""
    dl = distinct_lines(lines) if dl is None else dl
    stats = dl.groupBy("drop_id").agg(
        F.sum("copies").alias("delivered"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_lines"),
        F.count_if(F.col("line_no") > 1).alias("records"))
    hdr = headers(dl).select("drop_id", "names", "collision")
    return (drops.join(stats, "drop_id", "left").join(hdr, "drop_id", "left")
            .withColumn("delivered", F.coalesce("delivered", F.lit(0)))
            .withColumn("repeated_lines", F.coalesce("repeated_lines", F.lit(0)))
            .withColumn("records", F.coalesce("records", F.lit(0)))
            .withColumn("collision", F.coalesce("collision", F.lit(False))))


def _first_of_name(drops: DataFrame) -> DataFrame:
    return earliest_per_key(drops, ["file_name"], ["dropped_at", "drop_id"], ["drop_id"]) \
        .select("file_name", F.col("drop_id").alias("_first_drop"))


def payment_drop_triage(lines: DataFrame, drops: DataFrame) -> DataFrame:
    s = drop_summary(lines, drops).join(_first_of_name(drops), "file_name", "left")
    kind = (F.when(F.col("delivered") == 0, "zero_byte")
            .when(F.col("collision"), "collision")
            .when(F.col("records") == 0, "header_only")
            .otherwise("data"))
    return s.select("drop_id", "file_name", "dropped_at", kind.alias("kind"),
                    F.col("records").cast("bigint"), F.col("repeated_lines").cast("bigint"),
                    F.when(F.col("_first_drop") != F.col("drop_id"), F.col("_first_drop")).alias("resend_of"))


def archive_name(file_name: Column, dropped_at: Column) -> Column:
    base = F.regexp_extract(file_name, r"([^/]*)$", 1)
    return F.concat(F.replace(base, F.lit(".csv"), F.lit("")), F.lit("_"), utc_stamp(dropped_at))


def payment_route_plan(drops: DataFrame) -> DataFrame:
    wd = utc_weekday(F.col("dropped_at"))
    return drops.select("drop_id", wd.alias("weekday"),
                        F.when(wd < 5, "load").otherwise("archive").alias("route"),
                        utc_stamp(F.col("dropped_at")).alias("stamp"),
                        archive_name(F.col("file_name"), F.col("dropped_at")).alias("archive_name"))


def own_archive_paths(outcomes: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """The outcomes with an archive path of its own for every archived drop.

    Files of one name that arrive in the same second ask for the same path.  It
    belongs to the drop that ``earlier`` outcomes gave it to, else to the first
    by dropped_at and drop_id; the others append their drop id."""
    claims = outcomes.select("archive_path", F.struct(F.lit(1).alias("turn"), "dropped_at", "drop_id").alias("claim"))
    if earlier is not None:
        claims = claims.unionByName(earlier.select(
            "archive_path", F.struct(F.lit(0).alias("turn"), "dropped_at", "drop_id").alias("claim")))
    owners = (claims.where(F.col("archive_path").isNotNull()).groupBy("archive_path")
              .agg(F.min("claim")["drop_id"].alias("_owner")))
    path = F.when(F.col("_owner") != F.col("drop_id"), F.concat_ws("_", "archive_path", "drop_id")).otherwise(
        F.col("archive_path"))
    return (outcomes.join(owners, "archive_path", "left").withColumn("archive_path", path)
            .select(*outcomes.columns))


def drop_outcomes(lines: DataFrame, drops: DataFrame, dl: DataFrame | None = None,
                  earlier: DataFrame | None = None) -> DataFrame:
    """What processing each drop does: failed_empty, failed_collision,
    skipped_empty, loaded (weekdays) or archived (weekends).

    ``earlier`` holds the outcomes of earlier runs, whose archives keep their paths."""
    s = drop_summary(lines, drops, dl)
    wd = utc_weekday(F.col("dropped_at"))
    outcome = (F.when(F.col("delivered") == 0, "failed_empty")
               .when(F.col("collision"), "failed_collision")
               .when(F.col("records") == 0, "skipped_empty")
               .when(wd < 5, "loaded")
               .otherwise("archived"))
    named = s.select("drop_id", "file_name", "dropped_at", wd.alias("weekday"), outcome.alias("outcome"),
                    F.when(outcome.startswith("failed"), F.lit(0)).otherwise(F.col("records"))
                    .cast("bigint").alias("records"),
                    F.when(outcome == "archived",
                           F.concat(F.lit(ARCHIVE_FOLDER + "/"), archive_name(F.col("file_name"), F.col("dropped_at"))))
                    .alias("archive_path"),
                    "names")
    return own_archive_paths(named, earlier)


def payment_quarantine(lines: DataFrame) -> DataFrame:
    dl = distinct_lines(lines)
    recs = record_fields(dl, headers(dl))
    amount_raw = C.blank_to_null(F.try_element_at(F.col("fields"), F.col("_p_amount")))
    reason = (F.when(F.col("collision"), "header_collision")
              .when(F.size("fields") < F.col("n_fields"), "short_record")
              .when(_typed("payment_id").isNull(), "no_payment_id")
              .when(amount_raw.isNotNull() & C.parse_amount(amount_raw).isNull(), "bad_amount"))
    return (recs.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("drop_id", "line_no", "reason", "line"))


def duplicate_payment_lines(lines: DataFrame) -> DataFrame:
    return (lines.where(F.col("line_no") > 1).groupBy("line")
            .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("drop_id").alias("drops"))
            .where(F.col("occurrences") > 1))


def payments_resend_diff(lines: DataFrame, drops: DataFrame) -> DataFrame:
    """Records added, removed, changed or unchanged by each re-sent file."""
    w = Window.partitionBy("file_name").orderBy("dropped_at", "drop_id")
    pairs = (drops.select("drop_id", F.lag("drop_id").over(w).alias("previous_drop_id"))
             .where(F.col("previous_drop_id").isNotNull()))
    dl = distinct_lines(lines)
    recs = record_fields(dl, headers(dl)).select("drop_id", _typed("payment_id").alias("pid"), "line") \
        .where(F.col("pid").isNotNull()).distinct()
    new = recs.join(pairs.select("drop_id"), "drop_id").withColumn("_new", F.lit(True))
    old = (recs.withColumnRenamed("drop_id", "previous_drop_id")
           .join(pairs, "previous_drop_id").drop("previous_drop_id").withColumn("_old", F.lit(True)))
    both = new.join(old, ["drop_id", "pid", "line"], "full")
    per_id = both.groupBy("drop_id", "pid").agg(
        F.max(F.coalesce("_new", F.lit(False))).alias("in_new"),
        F.max(F.coalesce("_old", F.lit(False))).alias("in_old"),
        F.max(F.col("_new").isNull() | F.col("_old").isNull()).alias("differs"))
    counts = per_id.groupBy("drop_id").agg(
        F.count_if(F.col("in_new") & ~F.col("in_old")).alias("added"),
        F.count_if(~F.col("in_new") & F.col("in_old")).alias("removed"),
        F.count_if(F.col("in_new") & F.col("in_old") & F.col("differs")).alias("changed"),
        F.count_if(F.col("in_new") & F.col("in_old") & ~F.col("differs")).alias("same"))
    return (pairs.join(counts, "drop_id", "left")
            .select("drop_id", "previous_drop_id",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("added", "removed", "changed", "same")]))


# ------------------------------------------------------------ payment state

CURRENT_COLUMNS = ("payment_id", "customer_id", "contract_id", "installment", "amount", "due_date",
                   "paid_at", "status", "drop_id", "line_no", "versions")


def payments_current(records: DataFrame) -> DataFrame:
    """Latest version of each payment (by dropped_at, drop_id, line_no)."""
    keyed = records.where(F.col("payment_id").isNotNull())
    payload = ["customer_id", "contract_id", "installment", "amount", "due_date", "paid_at", "status",
               "drop_id", "line_no"]
    return latest_per_key(keyed, ["payment_id"], ["dropped_at", "drop_id", "line_no"], payload,
                          count_as="versions").select(*CURRENT_COLUMNS)


def merge_payments(stored: DataFrame, applied: DataFrame, batch_records: DataFrame,
                   drops: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert a batch of records into the stored current table.

    ``applied`` lists the drop ids already merged; records of those drops are
    skipped, so applying the same batch twice changes nothing.  An id's row
    is replaced when the batch holds a later version (by dropped_at, drop_id,
    line_no); new ids are inserted; ``versions`` adds the batch's record
    count to the stored one, so the history is never re-read.  Returns the
    new table and the new list of applied drops.
    """
    fresh = batch_records.join(applied.select("drop_id"), "drop_id", "left_anti")
    batch = payments_current(fresh)
    when = drops.select("drop_id", "dropped_at")
    cand = (stored.withColumn("_stored", F.col("versions")).drop("versions")
            .unionByName(batch.drop("versions").withColumn("_stored", F.lit(None).cast("bigint")))
            .join(when, "drop_id", "left"))
    best = latest_per_key(cand, ["payment_id"], ["dropped_at", "drop_id", "line_no"],
                          [c for c in CURRENT_COLUMNS if c not in ("payment_id", "versions")])
    old = stored.select("payment_id", F.col("versions").alias("_old"))
    new = batch.select("payment_id", F.col("versions").alias("_new"))
    merged = (best.join(old, "payment_id", "left").join(new, "payment_id", "left")
              .withColumn("versions", F.coalesce("_old", F.lit(0)) + F.coalesce("_new", F.lit(0)))
              .select(*CURRENT_COLUMNS))
    now_applied = applied.select("drop_id").unionByName(fresh.select("drop_id")).distinct()
    return merged, now_applied


def as_of_date(drops: DataFrame) -> DataFrame:
    """One-row frame: ``as_of``, the UTC date of the latest drop."""
    return drops.agg(utc_date(F.max("dropped_at")).alias("as_of"))


def open_payments(current: DataFrame, drops: DataFrame) -> DataFrame:
    """Open payments with ``d``, days past due as of the last drop."""
    return (current.where(F.col("status").isin(*OPEN_STATUSES))
            .crossJoin(F.broadcast(as_of_date(drops)))
            .withColumn("d", F.datediff("as_of", "due_date")))


def customer_open_balance(current: DataFrame, drops: DataFrame) -> DataFrame:
    op = open_payments(current, drops)
    return (op.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("open_payments"), F.sum("amount").alias("open_amount"),
        F.min("due_date").alias("oldest_due"), F.first("as_of").alias("as_of"))
        .select("customer_id", "open_payments", "open_amount", "oldest_due",
                F.datediff("as_of", "oldest_due").alias("days_past_due")))


# Days-past-due buckets: label and inclusive upper bound (None: no bound).
AGING_BUCKETS = (("current", 0), ("1-30", 30), ("31-60", 60), ("61-90", 90), ("91-180", 180), ("181+", None))
# Collection cadence stages: label and inclusive upper bound of days past due.
COLLECTION_STAGES = (("not_due", 0), ("reminder", 5), ("call", 15), ("notice", 30), ("negotiation", 90),
                     ("agency", None))


def _band(d: Column, bands) -> Column:
    out = None
    for name, upper in bands:
        cond = F.lit(True) if upper is None else d <= upper
        out = F.when(cond, name) if out is None else out.when(cond, name)
    return out


def payment_aging_buckets(current: DataFrame, drops: DataFrame) -> DataFrame:
    op = open_payments(current, drops)
    bucket = F.when(F.col("due_date").isNull(), "unknown").otherwise(_band(F.col("d"), AGING_BUCKETS))
    return op.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"))


def collection_stage_counts(current: DataFrame, drops: DataFrame) -> DataFrame:
    op = open_payments(current, drops).where(F.col("due_date").isNotNull())
    return op.groupBy(_band(F.col("d"), COLLECTION_STAGES).alias("stage")).agg(
        F.count(F.lit(1)).alias("payments"), F.count_distinct("customer_id").alias("customers"),
        F.sum("amount").alias("amount"))


def top_debtors(balance: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the largest open amount (a top-k report)."""
    ranked = (balance.where(F.col("customer_id").isNotNull() & F.col("open_amount").isNotNull())
              .orderBy(F.col("open_amount").desc(), F.col("customer_id").asc()).limit(n))
    w = Window.orderBy(F.col("open_amount").desc(), F.col("customer_id").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "open_amount",
                         "open_payments", "days_past_due")


def payment_status_daily(records: DataFrame) -> DataFrame:
    return (records.groupBy(utc_date(F.col("dropped_at")).alias("drop_date"), "status")
            .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("payment_id").alias("payments"),
                 F.sum("amount").alias("amount")))


def payments_late_rows(records: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    late = F.datediff(utc_date(F.col("dropped_at")), F.col("due_date"))
    return (records.where(F.col("due_date").isNotNull() & (late > days))
            .select("drop_id", "line_no", "payment_id", "due_date", "dropped_at", late.alias("days_late")))


def approx_distinct_customers(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per drop date (2% error at
    most with the default relative standard deviation of 1%)."""
    return (records.groupBy(utc_date(F.col("dropped_at")).alias("drop_date"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_est")))


def approx_amount_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna style quantile sketch; rank error at most 1/accuracy."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (records.where(F.col("amount").isNotNull()).groupBy("status")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("status", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def heavy_hitter_customers(records: DataFrame, report_share: float = 0.0075) -> DataFrame:
    """Customers holding at least ``report_share`` of the records.

    Counts are exact: a grouped count combines partially before the shuffle,
    so it costs one small row per customer and task.  The threshold sits
    between the 0.5% that must be left out and the 1% that must be listed.
    """
    total = records.agg(F.count(F.lit(1)).alias("_n"))
    counts = records.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_c"))
    return (counts.crossJoin(F.broadcast(total))
            .select("customer_id", (F.col("_c") / F.col("_n")).alias("share_est"))
            .where(F.col("share_est") >= report_share))


def amount_anomalies(records: DataFrame, min_amounts: int = 10, z_limit: float = 3.0) -> DataFrame:
    valued = records.where(F.col("customer_id").isNotNull() & F.col("amount").isNotNull())
    stats = (valued.groupBy("customer_id")
             .agg(F.count(F.lit(1)).alias("_n"), F.avg("amount").alias("mean_amount"),
                  F.stddev_pop("amount").alias("_sd"))
             .where((F.col("_n") >= min_amounts) & (F.col("_sd") > 0)))
    z = (F.col("amount") - F.col("mean_amount")) / F.col("_sd")
    return (valued.join(stats, "customer_id")
            .where(F.abs(F.col("amount") - F.col("mean_amount")) > z_limit * F.col("_sd"))
            .select("drop_id", "line_no", "customer_id", "amount", "mean_amount", z.alias("z")))


def payment_channel_shares(records: DataFrame) -> DataFrame:
    counts = records.groupBy(utc_month(F.col("dropped_at")).alias("month"), "channel").agg(
        F.count(F.lit(1)).alias("records"))
    per_month = Window.partitionBy("month")
    return counts.withColumn("share", F.col("records") / F.sum("records").over(per_month))


# ------------------------------------------------------------ load and archive

def drop_failures(dlines: DataFrame, outcomes: DataFrame) -> DataFrame:
    """(drop_id, message) for every failed drop; a collision names both headers."""
    here = F.filter(F.sequence(F.lit(2), F.size("names")),
                    lambda i: F.array_position(F.col("names"), F.try_element_at(F.col("names"), i)) < i)
    collisions = headers(dlines).where("collision").withColumn("_second", F.try_element_at(here, F.lit(1)))
    name = F.try_element_at(F.col("names"), F.col("_second"))
    first = F.array_position(F.col("names"), name).cast("int")
    message = F.format_string("headers '%s' and '%s' both normalize to '%s'",
                              F.try_element_at(F.col("raw_names"), first),
                              F.try_element_at(F.col("raw_names"), F.col("_second")), name)
    empty = outcomes.where(F.col("outcome") == "failed_empty")
    return collisions.select("drop_id", message.alias("message")).unionByName(
        empty.select("drop_id", F.lit("zero-byte file").alias("message")))


def drop_batch(dlines: DataFrame, drop_id: int, names: list[str]) -> DataFrame:
    """A drop's records as text columns under its normalized header names."""
    recs = (dlines.where((F.col("drop_id") == drop_id) & (F.col("line_no") > 1))
            .select("line_no", C.split_fields(F.col("line")).alias("fields")))
    return recs.select(*[F.try_element_at(F.col("fields"), F.lit(i + 1)).alias(n) for i, n in enumerate(names)])


def archive_drops(dl: DataFrame, archived: DataFrame, archive_root: str) -> None:
    """Write every archived drop as a headed CSV folder ``archive_root/<path>``.

    Drops with the same number of columns are written by one job, whatever their
    names; a large drop spreads over several files.  Existing archives stay as they are.
    """
    folder = os.path.join(archive_root, ARCHIVE_FOLDER)
    own = archived.select("drop_id", F.regexp_extract("archive_path", "([^/]*)$", 1).alias("archive"), "names",
                          F.ceil(F.col("records") / ARCHIVE_FILE_RECORDS).alias("parts"))
    widths: dict[int, list[str]] = {}
    for r in own.select("archive", F.size("names").alias("width")).distinct().collect():
        widths.setdefault(r.width, []).append(r.archive)
    for width, names in widths.items():
        alike = own.where(F.size("names") == width)
        header = alike.select("archive", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                              F.lit(1).cast("bigint").alias("line_no"), F.col("names").alias("fields"))
        records = dl.where(F.col("line_no") > 1).join(alike, "drop_id").select(
            "archive", F.pmod("line_no", "parts").alias("part"), "line_no", C.split_fields(F.col("line")).alias("fields"))
        rows = header.unionByName(records).select(
            "archive", "part", "line_no", *[F.get("fields", F.lit(i)).alias(f"_{i}") for i in range(width)])
        write_csv_archives(rows, names, folder, f"{archive_root}/_staging/{uuid.uuid4().hex}-{width}")


def load_drops(lines: DataFrame, drops: DataFrame, table_root: str, archive_root: str,
               failures_root: str | None = None, outcomes_root: str | None = None,
               earlier: DataFrame | None = None) -> DataFrame:
    """Process drops in arrival order: weekday drops replace the payments
    table, weekend drops are archived as headed CSV under ``archive_root``.

    Zero-byte drops and drops whose headers collide fail (the reasons, naming
    both colliding headers, go to ``failures_root``); header-only drops are
    skipped.  Replacing the table once per weekday drop would leave it
    holding the last loaded drop, so only that drop is written.  Returns the
    outcome of every drop (stored under ``outcomes_root`` when given).
    Archives keep the paths that ``earlier`` outcomes, or the stored ones, gave them.
    """
    spark = lines.sparkSession
    if earlier is None and outcomes_root and T.table_exists(spark, outcomes_root):
        earlier = T.read_current(spark, outcomes_root)
    dl = distinct_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    outcomes = drop_outcomes(lines, drops, dl, earlier).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if failures_root:
            T.replace_table(drop_failures(dl, outcomes), failures_root)
        archive_drops(dl, outcomes.where(F.col("outcome") == "archived"), archive_root)
        last = outcomes.where(F.col("outcome") == "loaded").orderBy(F.desc("dropped_at"), F.desc("drop_id")).first()
        if last:
            T.replace_table(drop_batch(dl, last.drop_id, last.names), table_root)
        if outcomes_root:
            return spark.read.parquet(T.replace_table(outcomes.drop("names"), outcomes_root))
    finally:
        outcomes.unpersist()
        dl.unpersist()
    # Recomputed when read; the outcomes depend only on the input.
    return drop_outcomes(lines, drops, earlier=earlier).drop("names")


def archive_report(outcomes: DataFrame) -> DataFrame:
    return (outcomes.where(F.col("outcome") == "archived")
            .select("drop_id", "archive_path", F.array_join("names", ",").alias("columns"), "records"))


# ------------------------------------------------------ registered queries

def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return payment_lines(spark, data_dir), payment_drops(spark, data_dir)


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, drops = _inputs(spark, data_dir)
    return payment_records(lines, drops)


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments_current(_records(spark, data_dir))


def q_payment_csv_scan(spark, data_dir):
    return payment_csv_scan(payment_lines(spark, data_dir))


def q_payment_header_map(spark, data_dir):
    return payment_header_map(payment_lines(spark, data_dir))


def q_schema_drift_by_drop(spark, data_dir):
    return schema_drift_by_drop(payment_lines(spark, data_dir))


def q_payment_drop_triage(spark, data_dir):
    return payment_drop_triage(*_inputs(spark, data_dir))


def split_quarantine(lines: DataFrame, quarantine_root: str, clean_root: str) -> str:
    """Write the bad records (with their reason) and pass the others on as
    typed records; returns the quarantine table's path."""
    bad = payment_quarantine(lines)
    path = T.replace_table(bad, quarantine_root)
    stored_bad = lines.sparkSession.read.parquet(path).select("drop_id", "line_no")
    T.replace_table(payment_csv_scan(lines).join(stored_bad, ["drop_id", "line_no"], "left_anti"), clean_root)
    return path


def q_payment_quarantine(spark, data_dir):
    """Write the quarantine and clean-record tables; return the quarantine."""
    root = T.job_root(spark, data_dir, "payments")
    path = split_quarantine(payment_lines(spark, data_dir), f"{root}/quarantine", f"{root}/clean_records")
    return spark.read.parquet(path)


def q_payment_route_plan(spark, data_dir):
    return payment_route_plan(payment_drops(spark, data_dir))


def q_duplicate_payment_lines(spark, data_dir):
    return duplicate_payment_lines(payment_lines(spark, data_dir))


def q_payments_resend_diff(spark, data_dir):
    return payments_resend_diff(*_inputs(spark, data_dir))


def q_payments_current(spark, data_dir):
    return _current(spark, data_dir)


def run_payments_upsert(spark, data_dir):
    """Store the current table of the drops before the median drop time, then
    merge the later drops into it; return the merged table."""
    lines, drops = _inputs(spark, data_dir)
    micros = F.percentile_approx(F.unix_micros("dropped_at"), 0.5, 10000)
    cutoff = drops.agg(F.timestamp_micros(micros).alias("c")).first()["c"]
    root = T.job_root(spark, data_dir, "payments_upsert")
    # Both tables and the merge read the records: they are parsed once.
    records = payment_records(lines, drops).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        earlier = records.where(F.col("dropped_at") < F.lit(cutoff))
        first = T.replace_together({"table": payments_current(earlier), "applied": drops.where(
            F.col("dropped_at") < F.lit(cutoff)).select("drop_id")}, root)
        stored, applied = spark.read.parquet(f"{first}/table"), spark.read.parquet(f"{first}/applied")
        merged, now_applied = merge_payments(stored, applied, records.where(F.col("dropped_at") >= F.lit(cutoff)), drops)
        path = T.replace_together({"table": merged, "applied": now_applied}, root)
    finally:
        records.unpersist()
    return spark.read.parquet(f"{path}/table")


def q_customer_open_balance(spark, data_dir):
    return customer_open_balance(_current(spark, data_dir), payment_drops(spark, data_dir))


def q_payment_aging_buckets(spark, data_dir):
    return payment_aging_buckets(_current(spark, data_dir), payment_drops(spark, data_dir))


def q_collection_stage_counts(spark, data_dir):
    return collection_stage_counts(_current(spark, data_dir), payment_drops(spark, data_dir))


def q_top_debtors(spark, data_dir):
    return top_debtors(customer_open_balance(_current(spark, data_dir), payment_drops(spark, data_dir)))


def q_payment_status_daily(spark, data_dir):
    return payment_status_daily(_records(spark, data_dir))


def q_payments_late_rows(spark, data_dir):
    return payments_late_rows(_records(spark, data_dir))


def q_approx_distinct_customers(spark, data_dir):
    return approx_distinct_customers(_records(spark, data_dir))


def q_approx_amount_quantiles(spark, data_dir):
    recs = payment_csv_scan(payment_lines(spark, data_dir)).withColumn("status", normalized_status(F.col("status")))
    return approx_amount_quantiles(recs)


def q_heavy_hitter_customers(spark, data_dir):
    return heavy_hitter_customers(payment_csv_scan(payment_lines(spark, data_dir)))


def q_amount_anomalies(spark, data_dir):
    return amount_anomalies(payment_csv_scan(payment_lines(spark, data_dir)))


def q_payment_channel_shares(spark, data_dir):
    return payment_channel_shares(_records(spark, data_dir))


def _run_load(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, drops = _inputs(spark, data_dir)
    root = T.job_root(spark, data_dir, "payments")
    return load_drops(lines, drops, f"{root}/table", f"{root}/archive", f"{root}/failures", f"{root}/outcomes")


def run_payments_load(spark, data_dir):
    """Route every drop to the table or the archive; return the outcomes."""
    return _run_load(spark, data_dir)


def run_payment_archive_write(spark, data_dir):
    """Archive the weekend drops; return what was written."""
    lines = payment_lines(spark, data_dir)
    outcomes = _run_load(spark, data_dir)
    names = headers(distinct_lines(lines)).select("drop_id", "names")
    return archive_report(outcomes.join(names, "drop_id"))
