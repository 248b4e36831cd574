"""Reconciliation checks against brute force over explicit join pairs.

Tables are small made-up rows with repeated ids on both sides, null ids,
null values, zero amounts and opposite-sign residuals.
"""

import random

import pytest

from compare import diff
from sluice.plans import reconciliation as R

SCHEMA = ("id bigint, AMT_INCOME_TOTAL double, NAME_EDUCATION_TYPE string, DAYS_BIRTH bigint, "
          "FLAG_WORK_PHONE bigint, CODE_GENDER string")
TARGET_SCHEMA = SCHEMA.replace("FLAG_WORK_PHONE bigint", "FLAG_WORK_PHONE double")


def _scaled(value, factor):
    return None if value is None else value * factor


def make_rows(seed, n, target=False):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        rows.append((
            rnd.choice([None, 1, 2, 2, 3, 4, 5, 6, 7]),
            _scaled(rnd.choice([None, 0.0, 100.0, 250.5, 1000.0]), 100 if target and rnd.random() < 0.7 else 1),
            rnd.choice([None, "Higher", "Lower", "lower", " Higher"]),
            rnd.choice([None, -100, 100, -250, 250, 0]),
            (float(rnd.choice([0, 1])) if target else rnd.choice([0, 1])) if rnd.random() > 0.3 else None,
            rnd.choice([None, "M", "F", "male", "Female", "MALE"]),
        ))
    return rows


def pairs(a, b):
    out = []
    for ra in a:
        matches = [rb for rb in b if ra[0] is not None and rb[0] == ra[0]]
        if matches:
            out += [(ra, rb) for rb in matches]
        else:
            out.append((ra, None))
    return out


def mismatch(x, y):
    return not (x is not None and y is not None and x == y)


@pytest.fixture(scope="module", params=[1, 2, 3])
def tables(request, spark):
    a = make_rows(request.param, 40)
    b = make_rows(request.param + 100, 35, target=True)
    return a, b, spark.createDataFrame(a, SCHEMA), spark.createDataFrame(b, TARGET_SCHEMA)


def test_missing_rows(tables):
    a, b, da, db = tables
    expected = sum(1 for ra, rb in pairs(a, b) if rb is None)
    assert R.missing_rows(da, db).collect()[0].missing == expected


def test_scale_factors_and_distribution(tables):
    a, b, da, db = tables
    fs = []
    for ra, rb in pairs(a, b):
        if rb is None:
            continue
        fs.append(None if ra[1] is None or rb[1] is None or ra[1] == 0 else round(rb[1] / ra[1], 9))
    got = [tuple(r) for r in R.scale_factors(da, db).collect()]
    assert diff(got, [(f,) for f in set(fs)]) == ([], [])
    dist = [tuple(r) for r in R.ratio_distribution(da, db).collect()]
    expected = [(f, fs.count(f), fs.count(f) / len(fs)) for f in set(fs)]
    assert diff(dist, expected) == ([], [])


def test_category_mismatch(tables):
    a, b, da, db = tables
    expected = {ra[2] for ra, rb in pairs(a, b) if rb is None or mismatch(ra[2], rb[2])}
    got = {r[0] for r in R.category_mismatch(da, db).collect()}
    assert got == expected


def test_sign_flip(tables):
    a, b, da, db = tables
    sums = [ra[3] + rb[3] for ra, rb in pairs(a, b)
            if rb is not None and ra[3] is not None and rb[3] is not None and ra[3] != rb[3]]
    got = R.sign_flip(da, db).collect()[0]
    assert got.residual == (sum(sums) if sums else None)
    assert got.nonzero_pairs == sum(1 for s in sums if s != 0)


def test_null_pairs(tables):
    a, b, da, db = tables
    ps = pairs(a, b)
    unmatched = sum(1 for _, rb in ps if rb is None)
    source_null = sum(1 for ra, rb in ps if rb is not None and ra[4] is None)
    target_null = sum(1 for ra, rb in ps if rb is not None and ra[4] is not None and rb[4] is None)
    got = R.null_pairs(da, db).collect()[0]
    assert (got.null_pairs, got.unmatched, got.source_null, got.target_null) == (
        unmatched + source_null + target_null, unmatched, source_null, target_null)


def test_recoded_compare(tables):
    a, b, da, db = tables
    counts = {}
    for ra, rb in pairs(a, b):
        if rb is None:
            continue
        recoded = "M" if (rb[5] or "").lower() == "male" else "F"
        key = (ra[5], rb[5], recoded, recoded == ra[5])
        counts[key] = counts.get(key, 0) + 1
    got = [tuple(r) for r in R.recoded_compare(da, db).collect()]
    assert diff(got, [(*k, v) for k, v in counts.items()]) == ([], [])


def test_findings_from_counts_equal_findings_from_rows(tables):
    a, b, da, db = tables
    rows = [tuple(r) for r in R.findings(da, db).collect()]
    counts = R.TargetCounts.of(db)
    assert diff([tuple(r) for r in R.findings(da, counts).collect()], rows) == ([], [])


def test_report_text(spark):
    a = spark.createDataFrame([(1, 10.0, "X", -5, 1, "M"), (2, 20.0, "Y", -7, None, "F")], SCHEMA)
    b = spark.createDataFrame([(1, 1000.0, "X", 5, None, "Male")], TARGET_SCHEMA)
    got = {r.mensagem: r.comentarios for r in R.reconciliation_report(a, b).collect()}
    assert got["1 não encontrados na tabela do GCP"] == "Realizar upload das informações que faltam no GCP"
    assert "A coluna AMT_INCOME_TOTAL está multiplicada por 100" in got
    assert got['Falta a informação de "Y" na coluna "NAME_EDUCATION_TYPE" na tabela GCP'] == \
        "O imput dos 1 casos que faltam irão ajustar esse erro"
    assert 'retirar sinal "-" para a diferença da coluna "DAYS_BIRTH" ficar 0' in got
    assert '2 casos da coluna "FLAG_WORK_PHONE" estão vazios na tabela do GCP' in got


def test_identical_tables(spark):
    rows = [(1, 10.0, "X", -5, 1, "M"), (2, 20.0, "Y", -7, 0, "F")]
    a = spark.createDataFrame(rows, SCHEMA)
    b = spark.createDataFrame([(r[0], r[1], r[2], r[3], float(r[4]), r[5]) for r in rows], TARGET_SCHEMA)
    assert R.missing_rows(a, b).collect()[0].missing == 0
    assert [r.factor for r in R.scale_factors(a, b).collect()] == [1.0]
    assert R.category_mismatch(a, b).count() == 0
    assert R.sign_flip(a, b).collect()[0].residual is None


def test_empty_source_gives_one_row(spark):
    a = spark.createDataFrame([], SCHEMA)
    b = spark.createDataFrame([(1, 1.0, "X", 1, 1.0, "M")], TARGET_SCHEMA)
    assert [tuple(r) for r in R.missing_rows(a, b).collect()] == [(0,)]
    assert R.sign_flip(a, b).count() == 1
    assert R.null_pairs(a, b).count() == 1


def test_column_diffs_brute_force(spark):
    cols = ("CODE_GENDER", "AMT_INCOME_TOTAL", "FLAG_WORK_PHONE")
    a_rows = [(1, "M", 100.0, 1), (2, "F", 50.5, 0), (3, "F", 1.0, None), (3, "M", 1.0, 1), (4, None, 2.0, 1)]
    b_rows = [(1, "Male", 10000.0, 1.0), (2, "F", 50.5, None), (3, "F", 1.0, 1.0), (4, None, 2.0, 1.0), (5, "M", 1.0, 1.0)]
    a = spark.createDataFrame(a_rows, "id bigint, CODE_GENDER string, AMT_INCOME_TOTAL double, FLAG_WORK_PHONE bigint")
    b = spark.createDataFrame(b_rows, "id bigint, CODE_GENDER string, AMT_INCOME_TOTAL double, FLAG_WORK_PHONE double")
    got = sorted(tuple(r) for r in R.column_diffs(a, b, columns=cols).collect())
    assert got == [(1, "AMT_INCOME_TOTAL", "100", "10000"), (1, "CODE_GENDER", "M", "Male"),
                   (2, "FLAG_WORK_PHONE", "0", None)]


def test_sampled_rate_close_to_exact(spark, sf001):
    from sluice.sources.tables import applications
    a, b = applications(spark, sf001, "source"), applications(spark, sf001, "migrated")
    exact = {}
    diffs = R.column_diffs(a, b).groupBy("column_name").count().collect()
    n = R.matched_singles(a, b).count()
    for r in diffs:
        exact[r.column_name] = r["count"] / n
    for r in R.sampled_mismatch_rate(a, b, fraction=0.3).collect():
        assert abs(r.rate_est - exact.get(r.column_name, 0.0)) <= 0.01 + 3 * (0.25 / r.sampled_pairs) ** 0.5
        assert r.sampled_pairs >= 0.01 * n


def test_education_imputation_beats_majority(spark, sf001):
    from pyspark.sql import functions as F
    from sluice.sources.tables import applications
    a, b = applications(spark, sf001, "source"), applications(spark, sf001, "migrated")
    pred = R.education_imputation(b)
    train = b.where(F.col("NAME_EDUCATION_TYPE").isNotNull())
    majority = train.groupBy("NAME_EDUCATION_TYPE").count().orderBy(F.desc("count")).first()[0]
    assert set(r.predicted for r in pred.collect()) <= {r[0] for r in train.select("NAME_EDUCATION_TYPE").distinct().collect()}
    once_a = R.single_rows(a.select("id", "NAME_EDUCATION_TYPE"))
    once_b = R.single_rows(b.select("id", "NAME_EDUCATION_TYPE")).select("id")
    truth = once_a.join(once_b, "id").join(pred.where(F.col("id").isNotNull()), "id")
    rows = truth.collect()
    if rows:
        acc = sum(r.predicted == r.NAME_EDUCATION_TYPE for r in rows) / len(rows)
        base = sum(majority == r.NAME_EDUCATION_TYPE for r in rows) / len(rows)
        assert acc >= base - 0.02


def test_summaries_by_key_are_not_broadcast(spark, tmp_path):
    # Millions of ids fit into a small file, but not into the memory of every executor.
    for side in ("source", "migrated"):
        spark.range(1000).selectExpr("id", *[f"1 as {c}" for c in (R.AMOUNT, R.SIGNED, R.FLAG)], f"'x' as {R.CATEGORY}").write.parquet(
            f"{tmp_path}/applications_{side}.parquet")
    for query in (R.q_reconciliation_findings, R.q_reconciliation_report):
        plan = query(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
