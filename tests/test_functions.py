"""Column functions: CSV splitting, header normalization, typed parsing, JSON
typing, UTC calendar helpers and number rendering."""

import csv
import datetime
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.functions import csv as C
from sluice.functions import json as J
from sluice.functions.text import plain_number
from sluice.functions.time import utc_date, utc_midnight, utc_stamp, utc_weekday

FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\n\tçé1')), max_size=8)


def to_line(fields):
    out = io.StringIO()
    csv.writer(out, lineterminator="").writerow(fields)
    return out.getvalue()


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(FIELD, min_size=1, max_size=6), min_size=1, max_size=8))
def test_split_matches_python_csv(spark, records):
    lines = [to_line(r) for r in records]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = [r.f for r in df.select(C.split_fields(F.col("line")).alias("f")).collect()]
    expected = [next(csv.reader(io.StringIO(line))) if line else [""] for line in lines]
    assert got == expected


def test_split_edge_cases(spark):
    rows = [(",LATE,85.36,x",), ('a,"b,c",,"d ""q""",',), ("",), ('"x\ny",z',), ("single",)]
    got = [r.f for r in spark.createDataFrame(rows, "line string")
           .select(C.split_fields(F.col("line")).alias("f")).collect()]
    assert got == [["", "LATE", "85.36", "x"], ["a", "b,c", "", 'd "q"', ""], [""], ["x\ny", "z"], ["single"]]


def test_header_normalization(spark):
    names = [" Payment_ID ", "Status\t", "DUE DATE", "  Paid At  ", "AMOUNT"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    norm = [r[0] for r in df.select(C.normalize_header(F.col("n"))).collect()]
    assert norm == ["payment_id", "status", "due date", "paid at", "amount"]
    again = [r[0] for r in df.select(C.normalize_header(C.normalize_header(F.col("n")))).collect()]
    assert again == norm
    canon = [r[0] for r in df.select(C.canonical_header(F.col("n"))).collect()]
    assert canon == ["payment_id", "status", "due_date", "paid_at", "amount"]


def test_typed_parsing(spark):
    vals = [("12",), (" 7 ",), ("1.5",), ("1234,56",), ("-3.25",), ("NA",), ("",), ("abc",), ("2024-02-30",),
            ("2024-02-28",), ("2024-01-01 10:11:12",), (None,)]
    df = spark.createDataFrame(vals, "v string")
    rows = df.select(C.parse_integer(F.col("v")).alias("i"), C.parse_amount(F.col("v")).alias("a"),
                     C.parse_date(F.col("v")).alias("d"), C.parse_utc_timestamp(F.col("v")).alias("t"),
                     C.blank_to_null(F.col("v")).alias("b")).collect()
    assert [r.i for r in rows] == [12, 7, None, None, None, None, None, None, None, None, None, None]
    assert [r.a for r in rows][:6] == [12.0, 7.0, 1.5, 1234.56, -3.25, None]
    assert rows[8].d is None and rows[9].d == datetime.date(2024, 2, 28)
    assert rows[10].t == datetime.datetime(2024, 1, 1, 10, 11, 12)
    assert [r.b for r in rows][5:7] == [None, None]


def test_json_typing(spark):
    docs = ['{"a": 35}', '{"a": "35"}', '{"a": null}', '{}', '{"a": {"b": "x"}}', '{"a": 3.5}', "{broken", "[1]"]
    df = spark.createDataFrame([(d,) for d in docs], "body string").select(J.parse(F.col("body")).alias("v"), "body")
    rows = df.select(J.integer_at(F.col("v"), "$.a").alias("i"), J.text_at(F.col("v"), "$.a").alias("s"),
                     J.text_at(F.col("v"), "$.a.b").alias("nested"),
                     J.is_json_null(J.at(F.col("v"), "$.a")).alias("isnull"),
                     J.is_json_object_text(F.col("body")).alias("obj"), F.col("v").isNull().alias("bad")).collect()
    assert [r.i for r in rows] == [35, None, None, None, None, None, None, None]
    assert [r.s for r in rows] == [None, "35", None, None, None, None, None, None]
    assert rows[4].nested == "x"
    assert [r.isnull for r in rows] == [False, False, True, False, False, False, False, False]
    assert [r.bad for r in rows] == [False] * 6 + [True, False]
    assert rows[7].obj is False


def test_utc_helpers_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        ts = datetime.datetime(2024, 1, 6, 1, 30, 5, tzinfo=datetime.timezone.utc)
        df = spark.createDataFrame([(ts,)], "ts timestamp")
        r = df.select(utc_date(F.col("ts")).alias("d"), utc_weekday(F.col("ts")).alias("w"),
                      utc_stamp(F.col("ts")).alias("s"),
                      F.unix_seconds(utc_midnight(F.col("ts"))).alias("m")).first()
        assert r.d == datetime.date(2024, 1, 6) and r.w == 5 and r.s == "20240106_013005"
        assert r.m == int(datetime.datetime(2024, 1, 6, tzinfo=datetime.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_plain_number(spark):
    vals = [(100.0,), (0.5,), (2.5e7,), (159.139784946,), (-0.0,), (None,), (1e-7,)]
    got = [r[0] for r in spark.createDataFrame(vals, "x double").select(plain_number(F.col("x"))).collect()]
    assert got == ["100", "0.5", "25000000", "159.139784946", "0", None, "0.0000001"]
