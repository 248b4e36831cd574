"""Moves between statuses, the recovery curve, and what a migration did, on small made-up rows."""

import pytest

from sluice.plans import localities, migration_repair, payment_history

RECORDS = "payment_id long, drop_id long, line_no int, status string, day int"
PAYMENTS = "due_date string, paid_at string, status string"


def test_status_transitions(spark):
    rows = [(1, 1, 2, "OPEN", 1), (1, 2, 2, "OPEN", 2), (1, 3, 2, None, 4), (1, 3, 3, "PAID", 4), (2, 1, 3, "OPEN", 1),
            (2, 3, 4, "PAID", 4), (3, 1, 4, "OPEN", 1), (None, 1, 5, "OPEN", 1), (None, 2, 5, "PAID", 2)]
    records = spark.createDataFrame(rows, RECORDS).selectExpr("*", "timestamp_seconds(day * 86400) AS dropped_at")
    got = {(r.from_status, r.to_status): tuple(r)[2:] for r in payment_history.status_transitions(records).collect()}
    assert got == {("OPEN", "OPEN"): (1, 1, pytest.approx(1 / 3), 1.0), ("OPEN", None): (1, 1, pytest.approx(1 / 3), 2.0),
                   ("OPEN", "PAID"): (1, 1, pytest.approx(1 / 3), 3.0), (None, "PAID"): (1, 1, 1.0, 0.0)}
    assert payment_history.status_transitions(records.limit(0)).count() == 0


def test_recovery_curve(spark):
    drops = spark.sql("SELECT timestamp'2024-01-11 05:00:00' AS dropped_at")
    rows = [("2024-01-01", "2023-12-20", "PAID"), ("2024-01-01", "2024-01-04", "PAID"), ("2024-01-01", "2024-01-04", "PAID"),
            ("2024-01-09", None, "OPEN"), ("2024-01-01", None, "LATE"), ("2024-01-01", None, "PAID"), (None, "2024-01-04", "PAID"),
            ("2024-01-01", "2024-01-03", "CANCELLED"), ("2024-01-01", None, None)]
    current = spark.createDataFrame(rows, PAYMENTS).selectExpr(
        "CAST(due_date AS date) AS due_date", "CAST(paid_at AS timestamp) AS paid_at", "status")
    # Five payments count; the open one that fell due two days ago leaves before day 3.
    assert sorted(map(tuple, payment_history.recovery_curve(current, drops).collect())) == [
        (0, 1, 5, pytest.approx(0.2)), (3, 2, 3, pytest.approx(1 - 0.8 / 3))]
    assert payment_history.recovery_curve(current.limit(0), drops.limit(0)).count() == 0


def applications(spark, rows):
    """Rows of (id, gender, income, birth days, occupation); all other columns hold one value or null."""
    return spark.createDataFrame(rows, "id long, CODE_GENDER string, AMT_INCOME_TOTAL double, DAYS_BIRTH long, OCCUPATION_TYPE string").selectExpr(
        "id", "CODE_GENDER", "'N' AS FLAG_OWN_CAR", "'Y' AS FLAG_OWN_REALTY", "0L AS CNT_CHILDREN", "AMT_INCOME_TOTAL",
        "'Working' AS NAME_INCOME_TYPE", "'Higher' AS NAME_EDUCATION_TYPE", "'Married' AS NAME_FAMILY_STATUS",
        "CAST(null AS string) AS NAME_HOUSING_TYPE", "DAYS_BIRTH", "-5L AS DAYS_EMPLOYED", "1L AS FLAG_MOBIL", "0L AS FLAG_WORK_PHONE",
        "0L AS FLAG_PHONE", "0L AS FLAG_EMAIL", "OCCUPATION_TYPE", "2D AS CNT_FAM_MEMBERS")


def test_lost_ids(spark):
    source = applications(spark, [(1, "M", 10.01, -9, "a"), (2, "F", 20.0, -8, None), (3, "F", 30.0, -7, "c"), (4, "F", 30.0, -7, "c"),
                                  (5, "M", 50.0, -6, "e"), (6, "M", 60.0, -5, "f"), (6, "M", 60.0, -5, "f"), (7, "M", 70.0, -4, "g")])
    migrated = applications(spark, [(None, "Male", 1001.0, 9, "a"), (99, "Female", 2000.0, 8, None), (98, "female", 3000.0, 7, "c"),
                                    (97, "male", 6000.0, 5, "f"), (97, "male", 6000.0, 5, "f"), (7, "male", 5000.0, 6, "e")])
    assert sorted(map(tuple, migration_repair.lost_ids(source, migrated).collect())) == [
        (1, "found", 1, None), (2, "found", 1, 99), (3, "ambiguous", 1, None), (4, "ambiguous", 1, None), (5, "absent", 0, None),
        (6, "ambiguous", 2, None)]
    assert migration_repair.lost_ids(source.limit(0), migrated).count() == 0


def test_fault_rules(spark):
    source = applications(spark, [(1, "M", 10.0, 0, None), (2, "M", 20.0, -8, "b"), (3, "F", 30.0, -7, "c"), (4, "F", 0.0, None, "c"),
                                  (5, "M", 5.0, -1, "b"), (5, "M", 5.0, -1, "b")])
    migrated = applications(spark, [(1, "male", 1000.0, 0, "z"), (2, "Male", 2000.0, 8, None), (3, None, 31.0, None, "c"),
                                    (4, None, 0.0, 4, "d"), (5, "x", 1.0, 1, "b")])
    rules = {(r.column_name, r.source_value): tuple(r)[2:] for r in migration_repair.fault_rules(source, migrated).collect()}
    assert rules["AMT_INCOME_TOTAL", None] == (None, 100.0, True, 4, 3, 0)
    assert rules["DAYS_BIRTH", None] == (None, -1.0, True, 2, 2, 1)
    assert rules["CNT_CHILDREN", None] == (None, None, None, 4, 4, 0)
    assert rules["CODE_GENDER", "M"] == ("Male", None, True, 2, 1, 0)
    assert rules["CODE_GENDER", "F"] == (None, None, None, 0, 0, 2)
    assert rules["OCCUPATION_TYPE", "c"] == ("c", None, False, 2, 1, 0)
    assert ("OCCUPATION_TYPE", None) not in rules
    empty = migration_repair.fault_rules(source.limit(0), migrated).collect()
    assert len(empty) == 9 and all(r.pairs == r.fitting == r.lost == 0 and r.changed is None for r in empty)


def test_states_are_repaired_once(spark):
    table = spark.createDataFrame([("x", "A", "a"), ("y", "A", "a"), ("y", "B", "b")], "nome_cidade string, nome_estado string, codigo_estado string")
    users = spark.createDataFrame([(1, "x", None, "b"), (2, "x", "Old", "a"), (3, "y", "C", "c"), (4, "x", "A", None), (5, "q", "A", "a")],
                                  "id long, cidade string, estado string, UF string")
    once = localities.repair_states(users, table)
    assert sorted(map(tuple, once.collect())) == [
        (1, "x", "A", "a", "b", None, True), (2, "x", "Old", "a", "a", "Old", False), (3, "y", "C", "c", "c", "C", False),
        (4, "x", "A", None, None, "A", False), (5, "q", "A", "a", "a", "A", False)]
    assert localities.repair_states(once.select(*users.columns), table).where("repaired").count() == 0
