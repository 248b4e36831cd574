"""Physical plans: no Python evaluation in the batch jobs, pruned and filtered
scans, and no window over all rows in one partition."""

import re

import pytest

from sluice.plans import payments as P
from sluice.plans.catalog import QUERIES
from sluice.sources.tables import payment_lines

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
# Jobs whose plans are checked; the stored-table jobs write first and return a
# plain scan of what they wrote, so their plan says nothing about the work.
CHECKED = [n for n in QUERIES if not n.startswith(("run_",)) and n not in (
    "users_load", "users_upsert", "user_history_scd2", "indicator_report", "indicator_refresh",
    "localities_load", "payments_load", "payments_upsert", "payment_quarantine", "education_imputation",
    "user_identity_clusters")]


def window_partitions(line: str) -> str:
    """The partition columns of a Window node line: ``Window [exprs], [partition], [order]``."""
    parts = line.split("Window [", 1)[1].split("], [")
    return parts[1].split("]")[0].strip() if len(parts) > 1 else ""


def test_window_partition_parsing():
    assert window_partitions("+- Window [sum(x#1) windowspecdefinition(UF#62) AS w#2L], [UF#62]") == "UF#62"
    assert window_partitions("+- Window [row_number() AS r#3], [], [a#1 ASC NULLS FIRST]") == ""


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CHECKED)
def test_no_python_in_plan(spark, sf0001, name):
    plan = executed_plan(QUERIES[name](spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), name
    if name not in ("locality_ids", "top_debtors"):
        assert all(window_partitions(line) for line in plan.splitlines() if "Window [" in line), \
            f"{name}: window without partition"


def test_missing_rows_reads_only_keys(spark, sf0001):
    plan = executed_plan(QUERIES["recon_missing_rows"](spark, sf0001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    target = [s for s in schemas if "AMT_INCOME_TOTAL" not in s]
    assert target and all(s == "id:bigint" for s in target)


def test_header_scan_pushes_line_filter(spark, sf0001):
    plan = executed_plan(QUERIES["payment_header_map"](spark, sf0001))
    assert "PushedFilters: [IsNotNull(line_no), EqualTo(line_no,1)]" in plan or "EqualTo(line_no,1)" in plan


def test_payment_lines_are_not_sorted_to_drop_copies(spark, sf0001):
    plan = P.distinct_lines(payment_lines(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Sort" not in plan
