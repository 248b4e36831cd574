"""The strict localities load, gaps in the user list, and the repaired migration."""

import json
import os

import duckdb

from compare import diff
from sluice.plans import localities, migration_repair, user_coverage, users
from sluice.sinks import tables as T

DATA = os.environ["TEST_DATA_DIR"]
US = "United States"


def responses(spark, states, cities):
    """Made-up answers: the states list, and each state's cities."""
    body = {"error": False, "data": {"states": [{"name": n, "state_code": c} for n, c in states]}}
    rows = [(1, "http://x/countries/states", US, None, json.dumps(body))] + [
        (i, "http://x/countries/state/cities", US, name, json.dumps({"error": False, "data": found}))
        for i, (name, found) in enumerate(cities, 2)]
    return spark.createDataFrame(rows, "request_id long, endpoint string, country string, state string, body string").selectExpr(
        "*", "200 as http_status", "timestamp'2024-01-01' as requested_at")


def test_strict_load(spark, tmp_path):
    table, bad = str(tmp_path / "table"), str(tmp_path / "bad")
    good = responses(spark, [("B", "b"), ("A", "a")], [("A", ["x", "y"]), ("B", ["x", "X "])])
    assert tuple(localities.strict_load(good, table, bad).first()) == ("loaded", 4, 4, 0, 0, *[None] * 5)
    stored = sorted(map(tuple, T.read_current(spark, table).collect()))
    assert stored == [(1, "x", "B", "b", US), (2, "X ", "B", "b", US), (3, "x", "A", "a", US), (4, "y", "A", "a", US)]
    faulty = responses(spark, [("B", "b"), ("A", None)], [("A", ["x"]), ("B", ["x", "y", "x", None, "x"])])
    assert tuple(localities.strict_load(faulty, table, bad).first()) == ("rejected", 6, 0, 2, 2, 3, "duplicate_key", "x", "B", "b")
    assert sorted(r.position for r in T.read_current(spark, bad).collect()) == [3, 4, 5, 6]
    none = responses(spark, [("B", "b")], [("B", [])])
    assert tuple(localities.strict_load(none, table, bad).first()) == ("skipped_empty", *[0] * 4, *[None] * 5)
    assert sorted(map(tuple, T.read_current(spark, table).collect())) == stored


def pages(spark, bodies):
    rows = [(i, 200, json.dumps(b) if isinstance(b, dict) else b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "response_id long, http_status int, body string").selectExpr(
        "*", "timestamp_seconds(response_id) as fetched_at")


def test_fetch_gaps(spark, monkeypatch):
    monkeypatch.setattr(user_coverage, "STRETCH", 7)
    def page(skip, n, **more):
        return {"users": [{"id": None}] * n, "skip": skip, **more}

    bodies = [page(3, 2, total=99), page(10, 30), page(12, 3), page(50, 0), page("60", 1), page(45, 2, total=60), "{", page(58, 9, total="x"),
              {"message": "late"}]
    assert sorted(map(tuple, user_coverage.user_fetch_gaps(pages(spark, bodies)).collect())) == [(1, 2), (5, 5), (40, 5), (47, 11)]
    assert user_coverage.user_fetch_gaps(pages(spark, [page(0, 5)])).count() == 0
    assert list(map(tuple, user_coverage.user_fetch_gaps(pages(spark, [page(0, 0, total=5)])).collect())) == [(0, 5)]


def test_fetch_gaps_of_stored_pages(spark):
    for dataset in ("odd", "sf0.01"):
        table = user_coverage.user_pages(spark, os.path.join(DATA, dataset))
        read = user_coverage.covered_ranges(table).collect()
        length = max((r for r in read if r.total is not None), key=lambda r: (r.fetched_at, r.response_id)).total
        missing = set(range(length)) - {i for r in read for i in range(r["first"], r.end)}
        got = user_coverage.user_fetch_gaps(table).collect()
        assert {i for r in got for i in range(r.skip, r.skip + r.missing_users)} == missing
        assert all(r.skip - 1 not in missing for r in got)


REPAIRED = """
WITH single AS (SELECT id, any_value(s) AS s FROM applications_source s GROUP BY id HAVING count(*) = 1),
fixed AS (SELECT * REPLACE (AMT_INCOME_TOTAL / 100 AS AMT_INCOME_TOTAL, -DAYS_BIRTH AS DAYS_BIRTH,
  CASE WHEN lower(CODE_GENDER) = 'male' THEN 'M' WHEN CODE_GENDER IS NOT NULL THEN 'F' END AS CODE_GENDER,
  FLAG_WORK_PHONE::BIGINT AS FLAG_WORK_PHONE) FROM applications_migrated)
SELECT f.id, {filled}, 'migrated' FROM fixed f LEFT JOIN single ON f.id = single.id
UNION ALL SELECT *, 'uploaded' FROM applications_source s WHERE NOT EXISTS (SELECT 1 FROM applications_migrated m WHERE m.id = s.id)
"""


def test_migration_repair(spark):
    for dataset in ("odd", "sf0.01"):
        data_dir = os.path.join(DATA, dataset)
        con = duckdb.connect()
        for t in ("applications_source", "applications_migrated"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
        columns = [c[0] for c in con.execute("DESCRIBE applications_source").fetchall()]
        expected = con.execute(REPAIRED.format(filled=", ".join(f"coalesce(f.{c}, single.s.{c})" for c in columns[1:]))).fetchall()
        got = migration_repair.run_migration_repair(spark, data_dir)
        assert got.columns == [*columns, "origin"]
        assert diff(map(tuple, got.collect()), expected) == ([], [])


def test_a_repeated_key_is_accepted_in_any_session(spark, tmp_path):
    other = spark.newSession()
    other.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    body = '{"users": [{"id": 1, "age": 3, "age": 4}], "skip": 0}'
    other.createDataFrame([(1, "u", 200, body)], "response_id long, request_url string, http_status int, body string").selectExpr(
        "*", "timestamp'2024-01-01' as fetched_at").write.parquet(str(tmp_path / "user_pages.parquet"))
    assert users.q_user_records_flat(other, str(tmp_path)).select("id", "idade").collect() == [(1, 4)]
