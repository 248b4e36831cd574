"""Joins on the stored application tables against explicit pairs of rows."""

import os
from collections import Counter

import duckdb
import pytest

from sluice.plans import inventory as I
from sluice.sources.tables import applications

# Made-up (id, education) rows with repeated, missing and null ids.
SOURCE = [(1, "a"), (1, "b"), (2, "a"), (3, None), (4, "a"), (5, "a"), (None, "a")]
TARGET = [(1, "a"), (1, "a"), (2, "a"), (3, "a"), (5, None), (6, "a"), (None, "a")]
PARTNERS = [[t for t in TARGET if s[0] is not None and t[0] == s[0]] for s in SOURCE]


@pytest.fixture
def tables(spark, sf001, tmp_path):
    for side, rows in (("source", SOURCE), ("migrated", TARGET)):
        schema = applications(spark, sf001, side).schema
        full = [tuple({"id": i, "NAME_EDUCATION_TYPE": e}.get(c) for c in schema.names) for i, e in rows]
        spark.createDataFrame(full, schema).write.parquet(f"{tmp_path}/applications_{side}.parquet")
    return str(tmp_path)


def counted(df):
    return Counter((r.id, r.NAME_EDUCATION_TYPE) for r in df.collect())


def test_joins_match_explicit_pairs(spark, tables):
    assert counted(I.table_scan(spark, tables)) == Counter(SOURCE)
    assert counted(I.anti_join(spark, tables)) == Counter(s for s, p in zip(SOURCE, PARTNERS) if not p)
    assert counted(I.matched_join(spark, tables)) == Counter(s for s, p in zip(SOURCE, PARTNERS) if p)
    differing = [s for s, p in zip(SOURCE, PARTNERS) if not p or any(s[1] is None or t[1] != s[1] for t in p)]
    assert counted(I.mismatched_source_rows(spark, tables)) == Counter(differing)
    joined = Counter()
    for s, p in zip(SOURCE, PARTNERS):
        joined[s[0]] += max(len(p), 1)
    assert {r.id: r.joined_rows for r in I.left_join_pairs(spark, tables).collect()} == joined


def test_row_counts_of_the_stored_tables(spark):
    for dataset in ("odd", "sf0.01"):
        folder = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
        counts = {r.table_name: r.rows for r in I.row_count(spark, folder).collect()}
        assert counts == {t: duckdb.execute(f"SELECT count(*) FROM read_parquet('{folder}/{t}.parquet')").fetchall()[0][0]
                          for t in I.INPUT_TABLES}


def test_preview_shows_the_smallest_ids(spark, sf0001):
    every = sorted(r.id for r in I.build_users(I.user_pages(spark, sf0001)).select("id").collect())
    assert [r.id for r in I.users_preview(spark, sf0001).collect()] == every[:5]
    assert [r.id for r in I.users_preview(spark, sf0001, 2).collect()] == every[:2]
