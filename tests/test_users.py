"""Users jobs on made-up API responses and on the sf0.01 tables."""

import datetime
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import diff
from sluice.operators.constraints import ConstraintViolation
from sluice.plans import users as U
from sluice.sinks import tables as T

PAGES = "response_id bigint, request_url string, fetched_at timestamp, http_status int, body string"


def page(rid, day, users, status=200, raw=None):
    body = raw if raw is not None else json.dumps({"users": users, "total": len(users)})
    return (rid, f"https://api.example.test/users?skip={rid}", datetime.datetime(2024, 4, day), status, body)


# Made-up users for the tests.
U1 = {"id": 1, "firstName": "Ana", "age": 41, "email": "A@x.test", "username": "ana",
      "address": {"city": "Springfield", "state": "Ohio ", "stateCode": "OH"}, "bank": {"cardType": "Mastercard"}}
U2 = {"id": 2, "firstName": "Bo", "age": "35", "email": "bo@x.test", "username": "bo", "address": None,
      "crypto": {"coin": 5}}
U3 = {"id": 3, "firstName": "Cy", "age": 20, "email": " a@X.test ", "username": "cy"}
U4 = {"id": None, "firstName": "Nobody"}


@pytest.fixture(scope="module")
def pages(spark):
    rows = [page(1, 1, [U1, U2, U4]), page(2, 2, [U3]), page(3, 3, [], status=500),
            page(4, 4, [], raw='{"users": [{"id": 9'), page(5, 5, [], raw='{"message": "busy"}'),
            page(6, 6, [dict(U1, age=42), U2])]
    return spark.createDataFrame(rows, PAGES)


def test_triage(pages):
    got = {r.response_id: (r.reason, r.accepted, r.n_users, r.n_null_ids)
           for r in U.user_response_triage(pages).collect()}
    assert got == {1: ("ok", True, 3, 1), 2: ("ok", True, 1, 0), 3: ("http_error", False, None, None),
                   4: ("bad_json", False, None, None), 5: ("no_users", False, None, None), 6: ("ok", True, 2, 0)}


def test_flatten_types(pages):
    rows = {(r.response_id, r.position): r for r in U.user_records_flat(pages).collect()}
    assert rows[(1, 0)].idade == 41 and rows[(1, 0)].estado == "Ohio " and rows[(1, 0)].cartao == "Mastercard"
    assert rows[(1, 1)].idade is None and rows[(1, 1)].cidade is None and rows[(1, 1)].criptomoeda is None
    assert rows[(1, 2)].id is None


def test_type_errors(pages):
    got = sorted((r.response_id, r.position, r.path, r.issue, r.raw_value)
                 for r in U.user_field_type_errors(pages).collect())
    assert (1, 1, "age", "wrong_type", '"35"') in got
    assert (1, 1, "address", "explicit_null", "null") in got
    assert (1, 1, "crypto.coin", "wrong_type", "5") in got
    assert all(r[0] != 2 for r in got)


def test_type_errors_keep_the_text_of_numbers(spark):
    users = """{"users": [{"id": 35.0, "age": 1.5, "firstName": 7, "lastName": 12345678901234567890, "company": {"address": null}},
                          {"id": -2.0, "company": {"address": [1], "name": {"a": 3}}}]}"""
    found = U.user_field_type_errors(spark.createDataFrame([page(1, 1, [], raw=users)], PAGES)).collect()
    assert {(r.position, r.path, r.issue, r.raw_value) for r in found} == {
        (0, "id", "wrong_type", "35.0"), (0, "age", "wrong_type", "1.5"), (0, "firstName", "wrong_type", "7"),
        (0, "lastName", "wrong_type", "12345678901234567890"), (0, "company.address", "explicit_null", "null"),
        (1, "id", "wrong_type", "-2.0"), (1, "company.address", "wrong_type", "[1]"), (1, "company.name", "wrong_type", '{"a":3}')}


def test_latest_row_per_id(pages):
    users = {r.id: r for r in U.build_users(pages).collect()}
    assert set(users) == {1, 2, 3}
    assert users[1].idade == 42


def test_key_violations(pages):
    got = sorted((r.kind, r.id, r.occurrences, r.distinct_versions) for r in U.user_key_violations(pages).collect())
    assert got == [("duplicate_id", 1, 2, 2), ("duplicate_id", 2, 2, 1), ("null_id", None, 1, None)]


def test_changes_and_history(pages):
    changes = sorted((r.id, r.column_name, r.old_value, r.new_value) for r in U.user_changes(pages).collect())
    assert changes == [(1, "idade", "41", "42")]
    hist = sorted((r.id, r.version, r.valid_to is None, r.is_current) for r in U.user_history(pages).collect())
    assert hist == [(1, 1, False, False), (1, 2, True, True), (2, 1, True, True), (3, 1, True, True)]


def test_identity_clusters_match_union_find(spark, sf001):
    from sluice.sources.tables import user_pages
    pages = user_pages(spark, sf001)
    got = {r.id: (r.cluster_id, r.cluster_size) for r in U.user_identity_clusters(pages).collect()}
    occ = U.user_occurrences(pages).where(F.col("id").isNotNull()).select("id", "email", "username").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in occ:
        find(("id", r.id))
        for kind, v in (("e", r.email), ("u", r.username)):
            if v is not None:
                a, b = find(("id", r.id)), find((kind, v.strip().lower()))
                parent[a] = b
    groups = {}
    for r in occ:
        groups.setdefault(find(("id", r.id)), set()).add(r.id)
    expected = {i: (min(g), len(g)) for g in groups.values() for i in g}
    assert got == expected


def test_identity_clusters_link_transitively(pages):
    got = {r.id: r.cluster_id for r in U.user_identity_clusters(pages).collect()}
    assert got[3] == got[1] == 1 and got[2] == 2


def test_load_rejects_duplicates_and_keeps_old_table(spark, pages):
    root = tempfile.mkdtemp(prefix="users-")
    report = U.load_users(pages, f"{root}/t", f"{root}/q")
    assert report["rows"] == 3
    dup = spark.createDataFrame([page(9, 9, [U1])], PAGES)
    bad = U.users_table(U.user_occurrences(pages.unionByName(dup))).unionByName(
        U.users_table(U.user_occurrences(dup)))
    with pytest.raises(ConstraintViolation):
        from sluice.operators.constraints import require_no_violations, violations
        require_no_violations(violations(bad, ["id"], ["id"]), "users")
    assert T.read_current(spark, f"{root}/t").count() == 3
    none_accepted = spark.createDataFrame([page(10, 10, [], status=500)], PAGES)
    assert U.load_users(none_accepted, f"{root}/t", f"{root}/q")["written"] is False
    assert T.read_current(spark, f"{root}/t").count() == 3


def test_upsert_equals_full_load_and_is_idempotent(spark, sf001):
    from sluice.sources.tables import user_pages
    pages = user_pages(spark, sf001)
    cutoff = U.fetch_cutoff(pages)
    early = U.build_users(pages.where(F.col("fetched_at") < F.lit(cutoff)))
    later = pages.where(F.col("fetched_at") >= F.lit(cutoff))
    once = U.merge_users(early, later)
    twice = U.merge_users(once, later)
    full = [tuple(r) for r in U.build_users(pages).collect()]
    assert diff([tuple(r) for r in once.collect()], full) == ([], [])
    assert diff([tuple(r) for r in twice.collect()], full) == ([], [])


def test_history_merge_equals_full_history(spark, sf001):
    from sluice.sources.tables import user_pages
    pages = user_pages(spark, sf001)
    for cutoff in sorted({r.fetched_at for r in pages.select("fetched_at").collect()})[1::7]:
        stored = U.user_history(pages.where(F.col("fetched_at") < F.lit(cutoff)))
        merged = U.merge_history(stored, pages.where(F.col("fetched_at") >= F.lit(cutoff)))
        full = [tuple(r) for r in U.user_history(pages).collect()]
        assert diff([tuple(r) for r in merged.collect()], full) == ([], [])


def test_history_merge_closes_changed_version(spark, pages):
    early = pages.where(F.col("response_id") < 6)
    stored = U.user_history(early)
    merged = {(r.id, r.version): (r.is_current, r.valid_to) for r in
              U.merge_history(stored, pages.where(F.col("response_id") == 6)).collect()}
    assert merged[(1, 1)][0] is False and merged[(1, 1)][1] == datetime.datetime(2024, 4, 6)
    assert merged[(1, 2)] == (True, None) and merged[(2, 1)] == (True, None)


def test_indicators_of_a_feed_without_users(spark, sf001, tmp_path):
    from sluice.plans.indicators import run_indicator_report
    from sluice.sources.tables import user_pages
    user_pages(spark, sf001).where("http_status <> 200").write.parquet(f"{tmp_path}/user_pages.parquet")
    assert [r.vlr_indicador for r in run_indicator_report(spark, str(tmp_path)).collect()] == [None] * 4
