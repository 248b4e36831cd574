"""Reconciliation: compare a source table with its migrated copy.

The checks are defined over the pairs of a left join of source ``a`` to
target ``b`` on the key (repeated keys multiply, a null key matches nothing,
an unmatched source row forms one pair with ``b`` null).  Materializing those
pairs would blow up on a key repeated many times on both sides, so every
check is computed from per-key (or per key-and-value) counts of each side and
joins of those summaries: the pair counts are products of counts, never
enumerated rows.  Summaries aggregate partially before the shuffle, so a hot
key costs one partial row per task.

The five published checks, on the application tables:

* missing rows: source rows whose key has no target row;
* scale factor: distinct ratios target/source of ``AMT_INCOME_TOTAL``;
* category mismatch: source ``NAME_EDUCATION_TYPE`` values of mismatched pairs;
* sign flip: sum of source + target ``DAYS_BIRTH`` over mismatched pairs;
* null count: pairs where ``FLAG_WORK_PHONE`` is null on either side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import plain_number
from sluice.sources.tables import applications

KEY = "id"
AMOUNT = "AMT_INCOME_TOTAL"
CATEGORY = "NAME_EDUCATION_TYPE"
SIGNED = "DAYS_BIRTH"
FLAG = "FLAG_WORK_PHONE"
RECODED = "CODE_GENDER"

COMPARED_COLUMNS = ("CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY", "CNT_CHILDREN", "AMT_INCOME_TOTAL",
                    "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE",
                    "DAYS_BIRTH", "DAYS_EMPLOYED", "FLAG_MOBIL", "FLAG_WORK_PHONE", "FLAG_PHONE", "FLAG_EMAIL",
                    "OCCUPATION_TYPE", "CNT_FAM_MEMBERS")
TEXT_COLUMNS = ("CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY", "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE",
                "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE", "OCCUPATION_TYPE")

# Message and advice texts of the report, as published.
MSG_MISSING = " não encontrados na tabela do GCP"
ADV_MISSING = "Realizar upload das informações que faltam no GCP"
MSG_FACTOR = "A coluna AMT_INCOME_TOTAL está multiplicada por "
ADV_FACTOR = "Identificar o que causou essa multiplicação"
MSG_CATEGORY = ('Falta a informação de "', '" na coluna "NAME_EDUCATION_TYPE" na tabela GCP')
ADV_CATEGORY = ("O imput dos ", " casos que faltam irão ajustar esse erro")
MSG_SIGN = 'retirar sinal "-" para a diferença da coluna "DAYS_BIRTH" ficar '
ADV_SIGN = "ajustar a diferença entre as colunas DAYS_BIRTH"
MSG_NULLS = ' casos da coluna "FLAG_WORK_PHONE" estão vazios na tabela do GCP'
ADV_NULLS = "A conversão do inteiro para float pode ter influenciado"

NUMERIC_TYPES = ("bigint", "int", "smallint", "tinyint", "double", "float")
INTEGRAL_TYPES = ("bigint", "int", "smallint", "tinyint")


# ----------------------------------------------------------------- summaries

def _keyed(df: DataFrame, key: str) -> DataFrame:
    """Rows with a key, joined by merging whatever size Spark expects them to have.

    It judges by the size of the files.  A column or two of a well compressed table
    look small enough to send to every executor, even with millions of keys."""
    return df.where(F.col(key).isNotNull()).hint("merge")


def key_counts(df: DataFrame, key: str = KEY, name: str = "n") -> DataFrame:
    """Rows per non-null key."""
    return _keyed(df, key).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def value_counts(df: DataFrame, column: str, key: str = KEY, name: str = "n") -> DataFrame:
    """Rows per (non-null key, value), null values included."""
    return _keyed(df, key).groupBy(key, F.col(column).alias("v")).agg(F.count(F.lit(1)).alias(name))


class TargetCounts:
    """What the checks need from the target: row counts per (key, value) of
    each checked column.  Built from the target rows, or merged from partial
    counts kept by a stream; counts add, so partials merge exactly."""

    def __init__(self, by_column: dict[str, DataFrame], key: str = KEY):
        self.by_column = by_column
        self.key = key

    @classmethod
    def of(cls, b: "DataFrame | TargetCounts", columns=(AMOUNT, CATEGORY, SIGNED, FLAG), key: str = KEY):
        if isinstance(b, TargetCounts):
            return b
        return cls({c: value_counts(b, c, key, "cb") for c in columns}, key)

    def counts(self, column: str) -> DataFrame:
        """``(key, v, cb)``: target rows per non-null key and value."""
        return self.by_column[column]

    def keys(self) -> DataFrame:
        """Distinct non-null target keys."""
        first = next(iter(self.by_column.values()))
        return first.select(self.key).distinct()

    def per_key(self, column: str) -> DataFrame:
        """``(key, nb, nb_nonnull, nb_null, lo, hi)`` for one column."""
        return self.counts(column).groupBy(self.key).agg(
            F.sum("cb").alias("nb"),
            F.sum(F.when(F.col("v").isNotNull(), F.col("cb")).otherwise(0)).alias("nb_nonnull"),
            F.sum(F.when(F.col("v").isNull(), F.col("cb")).otherwise(0)).alias("nb_null"),
            F.min("v").alias("lo"), F.max("v").alias("hi"))


# ------------------------------------------------------------------ checks

def missing_rows(a: DataFrame, b, key: str = KEY) -> DataFrame:
    """Exactly one row: source rows with no target row of the same key."""
    target_keys = _keyed(b, key).select(key).distinct() if isinstance(b, DataFrame) else b.keys()
    return a.join(target_keys, key, "left_anti").agg(F.count(F.lit(1)).alias("missing"))


def ratio_pairs(a: DataFrame, b, column: str = AMOUNT, key: str = KEY) -> DataFrame:
    """``(factor, pairs)``: matched pairs per rounded ratio ``b / a``."""
    ca = value_counts(a, column, key, "ca")
    cb = TargetCounts.of(b, (column,), key).counts(column)
    factor = F.round(F.try_divide(F.col("b.v").cast("double"), F.col("a.v").cast("double")), 9)
    return (ca.alias("a").join(cb.alias("b"), key)
            .groupBy(factor.alias("factor"))
            .agg(F.sum(F.col("ca") * F.col("cb")).alias("pairs")))


def scale_factors(a: DataFrame, b, column: str = AMOUNT, key: str = KEY) -> DataFrame:
    return ratio_pairs(a, b, column, key).select("factor")


def ratio_distribution(a: DataFrame, b: DataFrame, column: str = AMOUNT, key: str = KEY) -> DataFrame:
    pairs = ratio_pairs(a, b, column, key)
    total = pairs.agg(F.sum("pairs").alias("_total"))
    return pairs.crossJoin(F.broadcast(total)).select(
        "factor", "pairs", (F.col("pairs") / F.col("_total")).alias("share"))


def category_mismatch(a: DataFrame, b, column: str = CATEGORY, key: str = KEY) -> DataFrame:
    """Distinct source values of ``column`` over pairs that are not both
    non-null and equal (unmatched pairs included)."""
    summary = TargetCounts.of(b, (column,), key).per_key(column).select(
        key, F.col("nb").alias("_nb"), F.col("nb_nonnull").alias("_nnb"), F.col("lo").alias("_lo"),
        F.col("hi").alias("_hi"))
    joined = a.select(key, column).join(summary, key, "left")
    uniform = (F.col("_nnb") == F.col("_nb")) & (F.col("_lo") == F.col("_hi"))
    matches_all = F.coalesce(uniform & (F.col("_lo") == F.col(column)), F.lit(False))
    return joined.where(F.col("_nb").isNull() | ~matches_all).select(column).distinct()


def sign_flip(a: DataFrame, b, column: str = SIGNED, key: str = KEY) -> DataFrame:
    """One row: ``residual`` (sum of a + b over mismatched non-null pairs) and
    ``nonzero_pairs`` (those pairs whose sum is not 0)."""
    ca = value_counts(a.where(F.col(column).isNotNull()), column, key, "ca")
    cb = TargetCounts.of(b, (column,), key).counts(column).where(F.col("v").isNotNull())
    sa = ca.groupBy(key).agg(F.sum("ca").alias("na"), F.sum(F.col("v") * F.col("ca")).alias("sa"))
    sb = cb.groupBy(key).agg(F.sum("cb").alias("nb"), F.sum(F.col("v") * F.col("cb")).alias("sb"))
    totals = sa.join(sb, key).agg(
        F.sum(F.col("na") * F.col("nb")).alias("all_pairs"),
        F.sum(F.col("nb") * F.col("sa") + F.col("na") * F.col("sb")).alias("all_sum"))
    equal = ca.join(cb, [key, "v"]).agg(
        F.sum(F.col("ca") * F.col("cb")).alias("eq_pairs"),
        F.sum(F.col("ca") * F.col("cb") * F.col("v") * 2).alias("eq_sum"))
    opposite = (ca.where(F.col("v") != 0).alias("x")
                .join(cb.alias("y"), (F.col(f"x.{key}") == F.col(f"y.{key}")) & (F.col("y.v") == -F.col("x.v")))
                .agg(F.sum(F.col("ca") * F.col("cb")).alias("opp_pairs")))
    z = F.lit(0)
    mism = F.coalesce(F.col("all_pairs"), z) - F.coalesce(F.col("eq_pairs"), z)
    return (totals.crossJoin(equal).crossJoin(opposite)
            .select(F.when(mism > 0, F.coalesce(F.col("all_sum"), z) - F.coalesce(F.col("eq_sum"), z))
                    .cast("bigint").alias("residual"),
                    (mism - F.coalesce(F.col("opp_pairs"), z)).cast("bigint").alias("nonzero_pairs")))


def null_pairs(a: DataFrame, b, column: str = FLAG, key: str = KEY) -> DataFrame:
    """One row: pairs with ``column`` null on either side, and its parts."""
    sb = TargetCounts.of(b, (column,), key).per_key(column).select(key, "nb", "nb_null")
    joined = a.select(key, F.col(column).isNull().alias("a_null")).join(sb, key, "left")
    return joined.agg(
        F.count_if(F.col("nb").isNull()).alias("unmatched"),
        F.sum(F.when(F.col("a_null"), F.col("nb")).otherwise(0)).alias("source_null"),
        F.sum(F.when(~F.col("a_null"), F.col("nb_null")).otherwise(0)).alias("target_null"),
    ).select((F.col("unmatched") + F.coalesce("source_null", F.lit(0)) + F.coalesce("target_null", F.lit(0)))
             .cast("bigint").alias("null_pairs"),
             F.col("unmatched").cast("bigint"),
             F.coalesce("source_null", F.lit(0)).cast("bigint").alias("source_null"),
             F.coalesce("target_null", F.lit(0)).cast("bigint").alias("target_null"))


def target_only_rows(a: DataFrame, b: DataFrame, key: str = KEY) -> DataFrame:
    source_keys = _keyed(a, key).select(key).distinct()
    return b.join(source_keys, key, "left_anti").groupBy(key).agg(F.count(F.lit(1)).alias("rows"))


def duplicate_ids(a: DataFrame, b: DataFrame, key: str = KEY) -> DataFrame:
    def side(df: DataFrame, name: str) -> DataFrame:
        whole = _keyed(df, key).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        return (whole.groupBy(key).agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
                .where(F.col("rows") > 1)
                .select(F.lit(name).alias("side"), key, "rows", "distinct_rows"))
    return side(a, "source").unionByName(side(b, "target"))


def key_coverage(a: DataFrame, b: DataFrame, key: str = KEY) -> DataFrame:
    na = key_counts(a, key, "na")
    nb = key_counts(b, key, "nb")
    ids = na.join(nb, key, "full").agg(
        F.count("na").alias("source_ids"), F.count("nb").alias("target_ids"),
        F.count_if(F.col("na").isNotNull() & F.col("nb").isNotNull()).alias("matched_ids"),
        F.count_if(F.col("nb").isNull()).alias("source_only_ids"),
        F.count_if(F.col("na").isNull()).alias("target_only_ids"),
        F.coalesce(F.sum(F.col("na") * F.col("nb")), F.lit(0)).alias("joined_pairs"))
    rows_a = a.agg(F.count(F.lit(1)).alias("source_rows"))
    rows_b = b.agg(F.count(F.lit(1)).alias("target_rows"),
                   F.count_if(F.col(key).isNull()).alias("target_null_id_rows"))
    return rows_a.crossJoin(rows_b).crossJoin(ids).select(
        *[F.col(c).cast("bigint") for c in ("source_rows", "target_rows", "source_ids", "target_ids",
                                             "matched_ids", "source_only_ids", "target_only_ids",
                                             "target_null_id_rows", "joined_pairs")])


def missing_by_category(a: DataFrame, b: DataFrame, column: str = CATEGORY, key: str = KEY) -> DataFrame:
    target_keys = _keyed(b, key).select(key).distinct().withColumn("_found", F.lit(True))
    joined = a.select(key, column).join(target_keys, key, "left")
    return (joined.groupBy(column).agg(F.count(F.lit(1)).alias("source_rows"),
                                       F.count_if(F.col("_found").isNull()).alias("missing"))
            .withColumn("missing_share", F.col("missing") / F.col("source_rows")))


def recoded_compare(a: DataFrame, b: DataFrame, column: str = RECODED, key: str = KEY) -> DataFrame:
    """Pairs per (source code, target word) with the word mapped back to a code
    (``male`` in any case is M, anything else F)."""
    ca = value_counts(a, column, key, "ca")
    cb = value_counts(b, column, key, "cb")
    pairs = (ca.alias("a").join(cb.alias("b"), key)
             .groupBy(F.col("a.v").alias("source_code"), F.col("b.v").alias("target_value"))
             .agg(F.sum(F.col("ca") * F.col("cb")).alias("pairs")))
    recoded = F.when(F.lower(F.col("target_value")) == "male", "M").otherwise("F")
    return pairs.select("source_code", "target_value", recoded.alias("recoded"),
                        F.coalesce(recoded == F.col("source_code"), F.lit(False)).alias("agrees"), "pairs")


def category_counts(a: DataFrame, b: DataFrame, columns=TEXT_COLUMNS) -> DataFrame:
    def melt(df: DataFrame, side: str) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                          for c in columns])
        return df.select(F.lit(side).alias("_side"), F.inline(cells))
    both = melt(a, "s").unionByName(melt(b, "t"))
    return (both.groupBy("column_name", "value")
            .agg(F.count_if(F.col("_side") == "s").alias("source_rows"),
                 F.count_if(F.col("_side") == "t").alias("target_rows"))
            .withColumn("difference", F.col("target_rows") - F.col("source_rows")))


# --------------------------------------------------- row-level comparison

def single_rows(df: DataFrame, key: str = KEY) -> DataFrame:
    """Rows whose non-null key occurs exactly once."""
    cols = [c for c in df.columns if c != key]
    return (_keyed(df, key).groupBy(key)
            .agg(F.count(F.lit(1)).alias("_n"), F.any_value(F.struct(*cols)).alias("r"))
            .where(F.col("_n") == 1).select(key, "r.*"))


def matched_singles(a: DataFrame, b: DataFrame, key: str = KEY, columns=COMPARED_COLUMNS) -> DataFrame:
    sa = single_rows(a.select(key, *columns), key)
    sb = single_rows(b.select(key, *columns), key)
    return sa.alias("a").join(sb.alias("b"), key)


def _differs(a_col: Column, b_col: Column, a_type: str, b_type: str) -> Column:
    """Numbers compare by value: whole numbers exactly, others as doubles."""
    if a_type in INTEGRAL_TYPES and b_type in INTEGRAL_TYPES:
        return ~F.equal_null(a_col, b_col)
    if a_type in NUMERIC_TYPES or b_type in NUMERIC_TYPES:
        return ~F.equal_null(a_col.cast("double"), b_col.cast("double"))
    return ~F.equal_null(a_col.cast("string"), b_col.cast("string"))


def _as_text(value: Column, dtype: str) -> Column:
    if dtype in INTEGRAL_TYPES:
        return value.cast("string")
    if dtype in NUMERIC_TYPES:
        return plain_number(value)
    return value.cast("string")


def column_diffs(a: DataFrame, b: DataFrame, key: str = KEY, columns=COMPARED_COLUMNS) -> DataFrame:
    ta, tb = dict(a.dtypes), dict(b.dtypes)
    m = matched_singles(a, b, key, columns)
    cells = []
    for c in columns:
        av, bv = F.col(f"a.{c}"), F.col(f"b.{c}")
        cells.append(F.when(_differs(av, bv, ta[c], tb[c]),
                            F.struct(F.lit(c).alias("column_name"), _as_text(av, ta[c]).alias("source_value"),
                                     _as_text(bv, tb[c]).alias("target_value"))))
    return (m.select(key, F.explode(F.filter(F.array(*cells), lambda x: x.isNotNull())).alias("d"))
            .select(key, "d.column_name", "d.source_value", "d.target_value"))


def sampled_mismatch_rate(a: DataFrame, b: DataFrame, key: str = KEY, columns=COMPARED_COLUMNS,
                          fraction: float = 0.8, seed: int = 17) -> DataFrame:
    """Per column, the share of matched pairs that differ, estimated on a hash
    sample of ids.  Both tables are cut to the same ``fraction`` of ids before
    anything is grouped or joined.  22,500 pairs give three standard errors
    within 0.01; very large tables need only a small fraction."""
    ta, tb = dict(a.dtypes), dict(b.dtypes)
    buckets = 1_000_000
    picked = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(buckets)) < int(fraction * buckets)
    sample = matched_singles(a.where(picked), b.where(picked), key, columns)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in columns:
        aggs.append(F.avg(_differs(F.col(f"a.{c}"), F.col(f"b.{c}"), ta[c], tb[c]).cast("double")).alias(c))
    stats = sample.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("rate_est")) for c in columns])
    return stats.select(F.inline(rows), F.col("_n").alias("sampled_pairs"))


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, nulls, distinct values and range.

    Cells are first counted per (table, column, value), which combines on the
    map side and leaves one row per distinct value; the per-column figures
    are plain sums, counts, minima and maxima over those rows.
    """
    parts = []
    for name, df in tables.items():
        cells = []
        for c, t in df.dtypes:
            numeric = t in NUMERIC_TYPES
            cells.append(F.struct(F.lit(c).alias("column_name"),
                                  (F.col(c).cast("double") if numeric else F.lit(None).cast("double")).alias("num"),
                                  (F.lit(None).cast("string") if numeric else F.col(c).cast("string")).alias("txt"),
                                  # Whole numbers above 2**53 that a double cannot tell apart.
                                  (F.col(c).cast("string") if t in INTEGRAL_TYPES else F.lit(None).cast("string")).alias("whole")))
        parts.append(df.select(F.lit(name).alias("table_name"), F.inline(F.array(*cells))))
    cells = parts[0]
    for p in parts[1:]:
        cells = cells.unionByName(p)
    values = cells.groupBy("table_name", "column_name", "num", "txt", "whole").agg(F.count(F.lit(1)).alias("n"))
    is_null = F.col("num").isNull() & F.col("txt").isNull()
    return values.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(is_null, F.col("n"))), F.lit(0)).alias("nulls"),
        F.count_if(~is_null).alias("distinct_values"),
        F.min("num").alias("min_num"), F.max("num").alias("max_num"),
        F.min("txt").alias("min_text"), F.max("txt").alias("max_text"))


# ---------------------------------------------------------- the five checks

def findings(a: DataFrame, b, key: str = KEY) -> DataFrame:
    """The five checks as typed rows ``(check, column_name, value, metric, detail)``.

    ``b`` is the target table or its :class:`TargetCounts`."""
    b = TargetCounts.of(b, key=key)
    nul = F.lit(None)
    miss = missing_rows(a, b, key).select(
        F.lit("missing_rows").alias("check"), F.lit(key).alias("column_name"), nul.cast("string").alias("value"),
        F.col("missing").cast("double").alias("metric"), nul.cast("bigint").alias("detail"))
    fac = scale_factors(a, b, AMOUNT, key).select(
        F.lit("scale_factor").alias("check"), F.lit(AMOUNT).alias("column_name"), nul.cast("string").alias("value"),
        F.col("factor").alias("metric"), nul.cast("bigint").alias("detail"))
    cat = category_mismatch(a, b, CATEGORY, key).select(
        F.lit("category_mismatch").alias("check"), F.lit(CATEGORY).alias("column_name"),
        F.col(CATEGORY).alias("value"), nul.cast("double").alias("metric"), nul.cast("bigint").alias("detail"))
    sig = sign_flip(a, b, SIGNED, key).select(
        F.lit("sign_residual").alias("check"), F.lit(SIGNED).alias("column_name"), nul.cast("string").alias("value"),
        F.col("residual").cast("double").alias("metric"), F.col("nonzero_pairs").alias("detail"))
    nls = null_pairs(a, b, FLAG, key).select(
        F.lit("null_pairs").alias("check"), F.lit(FLAG).alias("column_name"), nul.cast("string").alias("value"),
        F.col("null_pairs").cast("double").alias("metric"), F.col("unmatched").alias("detail"))
    return miss.unionByName(fac).unionByName(cat).unionByName(sig).unionByName(nls)


def render(found: DataFrame) -> DataFrame:
    """The findings as the published message and advice rows."""
    missing = found.where(F.col("check") == "missing_rows").select(F.col("metric").alias("_m"))
    withm = found.crossJoin(F.broadcast(missing))
    m_text = F.col("_m").cast("bigint").cast("string")
    metric_int = F.col("metric").cast("bigint").cast("string")
    msg = (F.when(F.col("check") == "missing_rows", F.concat(m_text, F.lit(MSG_MISSING)))
           .when(F.col("check") == "scale_factor", F.concat(F.lit(MSG_FACTOR), plain_number(F.col("metric"))))
           .when(F.col("check") == "category_mismatch",
                 F.concat(F.lit(MSG_CATEGORY[0]), F.col("value"), F.lit(MSG_CATEGORY[1])))
           .when(F.col("check") == "sign_residual", F.concat(F.lit(MSG_SIGN), metric_int))
           .when(F.col("check") == "null_pairs", F.concat(metric_int, F.lit(MSG_NULLS))))
    adv = (F.when(F.col("check") == "missing_rows", F.lit(ADV_MISSING))
           .when(F.col("check") == "scale_factor", F.lit(ADV_FACTOR))
           .when(F.col("check") == "category_mismatch", F.concat(F.lit(ADV_CATEGORY[0]), m_text,
                                                                  F.lit(ADV_CATEGORY[1])))
           .when(F.col("check") == "sign_residual", F.lit(ADV_SIGN))
           .when(F.col("check") == "null_pairs", F.lit(ADV_NULLS)))
    return withm.select(msg.alias("mensagem"), adv.alias("comentarios"))


def reconciliation_report(a: DataFrame, b: DataFrame, key: str = KEY) -> DataFrame:
    """One entry point: the two tables and the key in, message rows out."""
    return render(findings(a, b, key))


# ------------------------------------------------------ registered queries

def _ab(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return applications(spark, data_dir, "source"), applications(spark, data_dir, "migrated")


def q_reconciliation_report(spark, data_dir):
    return reconciliation_report(*_ab(spark, data_dir))


def q_reconciliation_findings(spark, data_dir):
    return findings(*_ab(spark, data_dir))


def q_recon_missing_rows(spark, data_dir):
    return missing_rows(*_ab(spark, data_dir))


def q_recon_scale_factor(spark, data_dir):
    return scale_factors(*_ab(spark, data_dir))


def q_recon_category_mismatch(spark, data_dir):
    return category_mismatch(*_ab(spark, data_dir))


def q_recon_sign_flip(spark, data_dir):
    return sign_flip(*_ab(spark, data_dir))


def q_recon_null_count(spark, data_dir):
    return null_pairs(*_ab(spark, data_dir))


def q_recon_target_only_rows(spark, data_dir):
    return target_only_rows(*_ab(spark, data_dir))


def q_recon_duplicate_ids(spark, data_dir):
    return duplicate_ids(*_ab(spark, data_dir))


def q_recon_key_coverage(spark, data_dir):
    return key_coverage(*_ab(spark, data_dir))


def q_recon_column_diffs(spark, data_dir):
    return column_diffs(*_ab(spark, data_dir))


def q_recon_category_counts(spark, data_dir):
    return category_counts(*_ab(spark, data_dir))


def q_recon_ratio_distribution(spark, data_dir):
    return ratio_distribution(*_ab(spark, data_dir))


def q_recoded_value_compare(spark, data_dir):
    return recoded_compare(*_ab(spark, data_dir))


def q_recon_missing_by_category(spark, data_dir):
    return missing_by_category(*_ab(spark, data_dir))


def q_table_profile(spark, data_dir):
    a, b = _ab(spark, data_dir)
    return table_profile({"applications_source": a, "applications_migrated": b})


def q_recon_sampled_mismatch_rate(spark, data_dir):
    return sampled_mismatch_rate(*_ab(spark, data_dir))


# ------------------------------------------------------------ imputation

def education_imputation(target: DataFrame, label: str = CATEGORY, key: str = KEY,
                         max_depth: int = 6, seed: int = 7, holdout: float = 0.2,
                         min_gain: float = 0.01) -> DataFrame:
    """Predict null ``label`` values of the target from its other columns.

    Candidate model: a decision tree (Spark MLlib) over every column but the
    key; text columns are indexed (unseen and null values get their own
    index), numbers are used as they are with nulls set to a sentinel.  It is
    checked on a held-out part of the rows whose label is known (chosen by a
    hash of the row) against always predicting the most frequent category;
    the tree is used only if it is at least ``min_gain`` more accurate there,
    otherwise every null gets the most frequent category.  Predictions are
    always categories seen in training.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler

    types = dict(target.dtypes)
    features = [c for c in target.columns if c not in (key, label)]
    text = [c for c in features if types[c] == "string"]
    numeric = [c for c in features if types[c] in NUMERIC_TYPES]
    prepared = target.select(key, label, *text,
                             *[F.coalesce(F.col(c).cast("double"), F.lit(-1e9)).alias(c) for c in numeric])
    known = prepared.where(F.col(label).isNotNull())
    unknown = prepared.where(F.col(label).isNull())
    majority = known.groupBy(label).count().orderBy(F.desc("count"), F.asc(label)).first()
    if majority is None:
        return unknown.select(key, F.lit(None).cast("string").alias("predicted"))

    def fit(train: DataFrame):
        indexers = [StringIndexer(inputCol=c, outputCol=f"_i_{c}", handleInvalid="keep").fit(train) for c in text]
        label_indexer = StringIndexer(inputCol=label, outputCol="_label").fit(train)
        assembler = VectorAssembler(inputCols=[f"_i_{c}" for c in text] + numeric, outputCol="_features")
        tree = DecisionTreeClassifier(labelCol="_label", featuresCol="_features", maxDepth=max_depth,
                                      maxBins=max([32, *(len(m.labels) + 1 for m in indexers)]), seed=seed, minInstancesPerNode=5)
        model = Pipeline(stages=[*indexers, label_indexer, assembler, tree]).fit(train)
        to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=label_indexer.labels)
        return lambda df: to_label.transform(model.transform(df))

    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in prepared.columns], F.lit(seed)), F.lit(1000))
    marked = known.withColumn("_held", bucket < int(holdout * 1000))
    train, held = marked.where(~F.col("_held")).drop("_held"), marked.where("_held").drop("_held")
    use_tree = False
    if not train.isEmpty() and not held.isEmpty():
        scored = fit(train)(held)
        acc = scored.agg(F.avg((F.col("predicted") == F.col(label)).cast("double")).alias("tree"),
                         F.avg((F.col(label) == F.lit(majority[0])).cast("double")).alias("base")).first()
        use_tree = acc["tree"] is not None and acc["tree"] >= acc["base"] + min_gain
    if use_tree:
        return fit(known)(unknown).select(key, "predicted")
    return unknown.select(key, F.lit(majority[0]).alias("predicted"))


def q_education_imputation(spark, data_dir):
    return education_imputation(applications(spark, data_dir, "migrated"))
