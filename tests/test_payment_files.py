"""Typed tables, archives, missing files and the balance history of payments,
against plain Python and against the current state rebuilt day by day."""

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from compare import diff
from sluice.plans import payment_files, payment_history, payments
from sluice.sinks import tables as T

DATA = os.environ["TEST_DATA_DIR"]


def kind_of(values):
    """The first type that all present values fit."""
    def real(form, text):
        try:
            return dt.datetime.strptime(text, form) is not None
        except ValueError:
            return False

    tests = {
        "bigint": lambda v: re.fullmatch(r"[+-]?\d+", v, re.A) and -2**63 <= int(v) < 2**63,
        "double": lambda v: re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", v, re.A),
        "date": lambda v: re.fullmatch(r"\d{4}-\d\d-\d\d", v, re.A) and real("%Y-%m-%d", v),
        "timestamp": lambda v: re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", v, re.A) and real("%Y-%m-%d %H:%M:%S", v),
        "boolean": lambda v: v.lower() in ("true", "false"),
    }
    return next((k for k, fits in tests.items() if values and all(map(fits, values))), "string")


def test_column_types(spark):
    columns = [["1", "-2", "NA", ""], ["1", "2.5", "1e3", ".5"], ["2024-02-29", "null", "2024-01-01"], ["2023-02-29"],
               ["2024-01-01 10:00:00", "nan"], ["TRUE", "false"], ["1234,56", "1"], ["9223372036854775808", "1"], ["NA", ""],
               [" 1", "2"], ["na"], ["2024-01-01", "2024-01-01 10:00:00"]]
    height = max(map(len, columns))
    rows = [(4, [f"c{i}" for i in range(len(columns))], [c[r] if r < len(c) else "" for c in columns] + ["beyond"])
            for r in range(height)]
    short = (4, rows[0][1], ["7"])
    table = spark.createDataFrame(rows + [short], "drop_id long, names array<string>, fields array<string>").repartition(3)
    got = {r.position: (r.column_name, r.type, r.nulls) for r in payment_files.column_types(table).collect()}
    for i, c in enumerate(columns):
        present = [v for v in c if v not in payment_files.MISSING_VALUES] + (["7"] if i == 0 else [])
        assert got[i] == (f"c{i}", kind_of(present), height + 1 - len(present))


def test_typed_table_holds_the_last_drop(spark):
    names = ["a", "d", "t", "x"]
    lines = [(1, 1, ",".join(names)), (1, 2, "1,2024-01-02,2024-01-02 03:04:05, y "), (1, 3, "NA,,,"), (2, 1, "a"), (2, 2, "z")]
    drops = [(1, "f.csv", dt.datetime(2024, 1, 9)), (2, "f.csv", dt.datetime(2024, 1, 8))]
    root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "typed-test")
    payment_files.load_typed(spark.createDataFrame(lines, "drop_id long, line_no long, line string"),
                             spark.createDataFrame(drops, "drop_id long, file_name string, dropped_at timestamp"), f"{root}/table", root)
    table = T.read_current(spark, f"{root}/table")
    assert [t for _, t in table.dtypes] == ["bigint", "date", "timestamp", "string"]
    assert {tuple(r) for r in table.collect()} == {
        (1, dt.date(2024, 1, 2), dt.datetime(2024, 1, 2, 3, 4, 5), " y "), (None, None, None, None)}


def test_archives_are_faithful(spark):
    data_dir = os.path.join(DATA, "odd")
    rows = payment_files.run_archive_readback(spark, data_dir).collect()
    outcomes = {r.drop_id: r for r in payments.run_payments_load(spark, data_dir).where("outcome = 'archived'").collect()}
    assert {r.drop_id for r in rows} == set(outcomes) and rows
    for r in rows:
        assert r.columns_match and r.missing_records == r.extra_records == 0
        assert r.records == r.archive_records == outcomes[r.drop_id].records


def test_a_changed_archive_is_found(spark, tmp_path):
    lines = [(1, 1, "a,b"), (1, 2, "1,x"), (1, 3, "1,x"), (1, 4, "2,,"), (1, 5, "NA")]
    (tmp_path / "logs" / "one").mkdir(parents=True)
    (tmp_path / "logs" / "one" / "part.csv").write_text('a,b\n1,x\n2\n"NA",\n3,"new\nline"')
    outcomes = spark.createDataFrame([(1, "logs/one", ["a", "b"]), (2, "logs/two", ["a"])],
                                     "drop_id long, archive_path string, names array<string>")
    got = payment_files.compare_archives(spark.createDataFrame(lines, "drop_id long, line_no long, line string"), outcomes, str(tmp_path))
    assert {tuple(r) for r in got.collect()} == {(1, "logs/one", True, 4, 4, 1, 1, 6), (2, "logs/two", False, 0, 0, 0, 0, 0)}


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_delivery_gaps(spark, dataset):
    data_dir = os.path.join(DATA, dataset)
    lines, drops = payments.payment_lines(spark, data_dir), payments.payment_drops(spark, data_dir)
    named = defaultdict(list)
    for r in payments.payment_drop_triage(lines, drops).collect():
        m = re.fullmatch(r"inbox/([^/]+)/(\d{8})/[^/]+", r.file_name)
        if m:
            named[m[1]].append((dt.datetime.strptime(m[2], "%Y%m%d").date(), r.kind))
    expected = []
    for portfolio, found in named.items():
        served, day, gap = {d for d, k in found if k == "data"}, min(found)[0], []
        while day <= max(found)[0] + dt.timedelta(1):
            if day in served or day > max(found)[0]:
                if gap:
                    expected.append((portfolio, gap[0], gap[-1], len(gap), sum(d in gap for d, _ in found)))
                gap = []
            else:
                gap.append(day)
            day += dt.timedelta(1)
    got = [tuple(r) for r in payment_files.delivery_gaps(lines, drops).collect()]
    assert sorted(got) == sorted(expected) and got


def test_balance_history_equals_the_state_of_every_day(spark):
    data_dir = os.path.join(DATA, "odd")
    lines, drops = payments.payment_lines(spark, data_dir), payments.payment_drops(spark, data_dir)
    records = payments.payment_records(lines, drops).where("payment_id is not null").select(
        "payment_id", "dropped_at", "drop_id", "line_no", "customer_id", "amount", "status").collect()
    first, last = drops.agg(F.min("dropped_at"), F.max("dropped_at")).first()
    expected, state, day = [], {}, first.date()
    records.sort(key=lambda r: (r.dropped_at, r.drop_id, r.line_no))
    while day <= last.date():
        state.update({r.payment_id: r for r in records if r.dropped_at.date() == day})
        still = [r for r in state.values() if r.status in ("OPEN", "LATE")]
        amounts = [r.amount for r in still if r.amount is not None]
        expected.append((day, len(still), len({r.customer_id for r in still} - {None}), sum(amounts) if amounts else None))
        day += dt.timedelta(1)
    got = [tuple(r) for r in payment_history.open_balance_history(payments.payment_records(lines, drops), drops).collect()]
    assert diff(got, expected) == ([], [])
    assert Counter(r[1] > 0 for r in got)[True] > 10
