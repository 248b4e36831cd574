"""Localities: a states response and per-state cities responses to a lookup table.

Input is one row per recorded request (``request_id, endpoint, country, state,
requested_at, http_status, body``).  The states response is exploded into
parent rows, each successful cities response into child rows, and the two are
joined on (country, state name).  Ids are numbered 1..n in response order
(state position, then city position) without a global single-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import json as J
from sluice.operators.constraints import require_no_violations, violations
from sluice.operators.latest import earliest_per_key
from sluice.operators.numbering import number_children
from sluice.plans.users import build_users
from sluice.sinks import tables as T
from sluice.sources.tables import locality_responses, user_pages

# Endpoint suffixes of the two request kinds.
STATES_ENDPOINT = "/countries/states"
CITIES_ENDPOINT = "/countries/state/cities"
COUNTRY = "United States"

LOCALITY_COLUMNS = ("id", "nome_cidade", "nome_estado", "codigo_estado", "pais")


def classify(responses: DataFrame) -> DataFrame:
    """Adds ``kind`` (states/cities), ``reason`` (ok or the first failure) and
    ``items`` (the payload array for usable responses)."""
    doc = J.parse(F.col("body"))
    df = responses.withColumn("_doc", doc).withColumn(
        "kind", F.when(F.col("endpoint").endswith(STATES_ENDPOINT), "states")
        .when(F.col("endpoint").endswith(CITIES_ENDPOINT), "cities"))
    is_states = F.col("kind") == "states"
    err = J.at(F.col("_doc"), "$.error")
    payload = F.when(is_states, J.at(F.col("_doc"), "$.data.states")).otherwise(J.at(F.col("_doc"), "$.data"))
    items = F.when(is_states, J.array_at(F.col("_doc"), "$.data.states")).otherwise(J.array_at(F.col("_doc"), "$.data"))
    flag = J.boolean_at(F.col("_doc"), "$.error")
    reason = (F.when(F.col("http_status") != 200, "http_error")
              .when(F.col("body").isNull(), "no_body")
              .when(F.col("_doc").isNull(), "bad_json")
              .when(flag == F.lit(True), "error_flag")
              .when(err.isNull() | flag.isNull(), "no_error_flag")
              .when(payload.isNull() | J.is_json_null(payload), "no_data")
              .when(items.isNull(), "bad_data")
              .otherwise("ok"))
    return (df.where(F.col("kind").isNotNull())
            .withColumn("reason", reason)
            .withColumn("items", F.when(F.col("reason") == "ok", items))
            .drop("_doc"))


def state_list(responses: DataFrame) -> DataFrame:
    ok = classify(responses).where((F.col("kind") == "states") & (F.col("reason") == "ok"))
    rows = ok.select("request_id", "country", F.posexplode("items").alias("position", "e"))
    name = F.variant_get(F.col("e"), "$.name", "string")
    return rows.select("request_id", "country", "position", name.alias("name"),
                       F.variant_get(F.col("e"), "$.state_code", "string").alias("state_code"),
                       (name.isNotNull() & (name != "")).alias("keep"))


def city_lists(responses: DataFrame) -> DataFrame:
    ok = classify(responses).where((F.col("kind") == "cities") & (F.col("reason") == "ok"))
    return (ok.select("request_id", "country", "state", F.posexplode("items").alias("position", "e"))
            .select("request_id", "country", "state", "position",
                    F.variant_get(F.col("e"), "$", "string").alias("city")))


def locality_failed_requests(responses: DataFrame) -> DataFrame:
    return (classify(responses).where(F.col("reason") != "ok")
            .select("request_id", "endpoint", "country", "state", "http_status", "reason"))


def exploded_localities(responses: DataFrame, country: str = COUNTRY) -> DataFrame:
    """Every (state, city) row in response order, before any removal."""
    states = (state_list(responses).where(F.col("keep") & (F.col("country") == country))
              .select("country", F.col("name").alias("nome_estado"), F.col("state_code").alias("codigo_estado"),
                      F.col("position").alias("state_position")))
    cities = city_lists(responses).select(
        "country", F.col("state").alias("nome_estado"), F.col("city").alias("nome_cidade"),
        F.col("position").alias("city_position"), F.col("request_id"))
    return states.join(cities, ["country", "nome_estado"], "inner")


def locality_ids(responses: DataFrame) -> DataFrame:
    rows = exploded_localities(responses).where(F.col("nome_cidade").isNotNull())
    numbered = number_children(rows, ["state_position"], ["city_position", "request_id"])
    return numbered.select("id", "nome_cidade", "nome_estado", "codigo_estado", "state_position", "city_position")


def locality_key_violations(responses: DataFrame) -> DataFrame:
    rows = exploded_localities(responses)
    return violations(rows, ["nome_cidade", "codigo_estado"], ["nome_cidade", "nome_estado", "codigo_estado"]) \
        .select("kind", "nome_cidade", "codigo_estado", "column_name", "rows")


def localities(responses: DataFrame, dedupe: bool = True) -> DataFrame:
    """The localities table.

    With ``dedupe`` rows with a null city or state code are dropped and of
    repeated (city, state code) only the first in response order is kept;
    without it any such row rejects the whole load.
    """
    rows = exploded_localities(responses)
    if dedupe:
        rows = rows.where(F.col("nome_cidade").isNotNull() & F.col("codigo_estado").isNotNull())
        rows = earliest_per_key(rows, ["nome_cidade", "codigo_estado"],
                                ["state_position", "city_position", "request_id"],
                                ["nome_estado", "state_position", "city_position", "request_id"])
    else:
        require_no_violations(violations(rows, ["nome_cidade", "codigo_estado"],
                                         ["nome_cidade", "nome_estado", "codigo_estado"]), "localities")
    numbered = number_children(rows, ["state_position"], ["city_position", "request_id"])
    return numbered.select("id", "nome_cidade", "nome_estado", "codigo_estado", F.lit(COUNTRY).alias("pais"))


def load_localities(responses: DataFrame, table_root: str, failed_root: str, dedupe: bool = True) -> dict:
    """Replace the localities table; failed requests go to a side table.

    An empty result writes nothing and keeps the previous table.
    """
    spark = responses.sparkSession
    T.replace_table(locality_failed_requests(responses), failed_root)
    table = localities(responses, dedupe=dedupe)
    if table.isEmpty():
        return {"written": False, "rows": 0}
    path = T.replace_table(table, table_root)
    return {"written": True, "rows": spark.read.parquet(path).count(), "path": path}


def strict_load(responses: DataFrame, table_root: str, violations_root: str) -> DataFrame:
    """Load every exploded row or none; the outcome and the first bad row, as one row.

    A row is bad if its city, state or state code is null, or else if an earlier row
    has its city and state code.  All bad rows go to ``violations_root``; the table at
    ``table_root`` is replaced only if there are none."""
    spark = responses.sparkSession
    order = F.struct("state_position", "city_position", "request_id")
    rows = number_children(exploded_localities(responses), ["state_position"], ["city_position", "request_id"], "position")
    rows = rows.withColumn("place", order)
    first = rows.groupBy("nome_cidade", "codigo_estado").agg(F.min("place").alias("first_place"))
    kind = (F.when(F.col("nome_cidade").isNull() | F.col("nome_estado").isNull() | F.col("codigo_estado").isNull(), "null_column")
            .when(F.col("place") > F.col("first_place"), "duplicate_key"))
    # A pair with a null part joins nothing, and its row is bad already.
    judged = rows.join(first, ["nome_cidade", "codigo_estado"], "left").select(
        "position", kind.alias("kind"), "nome_cidade", "nome_estado", "codigo_estado").persist()
    try:
        bad = spark.read.parquet(T.replace_table(judged.where("kind is not null"), violations_root))
        worst = bad.agg(F.count_if(F.col("kind") == "null_column").alias("null_rows"),
                        F.count_if(F.col("kind") == "duplicate_key").alias("duplicate_rows"),
                        F.min(F.struct("position", "kind", "nome_cidade", "nome_estado", "codigo_estado")).alias("first"))
        offered, found = judged.count(), worst.first()
        outcome = "skipped_empty" if not offered else "rejected" if found.null_rows + found.duplicate_rows else "loaded"
        if outcome == "loaded":
            T.replace_table(judged.select(F.col("position").alias("id"), "nome_cidade", "nome_estado", "codigo_estado",
                                          F.lit(COUNTRY).alias("pais")), table_root)
    finally:
        judged.unpersist()
    return worst.select(
        F.lit(outcome).alias("outcome"), F.lit(offered).cast("bigint").alias("offered"),
        F.lit(offered if outcome == "loaded" else 0).cast("bigint").alias("loaded"), "null_rows", "duplicate_rows",
        F.col("first.position").alias("first_position"), F.col("first.kind").alias("first_kind"),
        F.col("first.nome_cidade").alias("first_city"), F.col("first.nome_estado").alias("first_state"),
        F.col("first.codigo_estado").alias("first_code"))


def cities_in_many_states(table: DataFrame) -> DataFrame:
    return (table.groupBy("nome_cidade")
            .agg(F.count_distinct("codigo_estado").alias("n_states"),
                 F.array_sort(F.collect_set("codigo_estado")).alias("state_codes"))
            .where(F.col("n_states") >= 2))


def city_state_consistency(users: DataFrame, table: DataFrame) -> DataFrame:
    """Label each user's (city, state code) against the localities table."""
    pairs = table.select(F.col("nome_cidade").alias("cidade"), F.col("codigo_estado").alias("UF"),
                         F.lit(True).alias("_valid")).distinct()
    per_city = (table.groupBy(F.col("nome_cidade").alias("cidade"))
                .agg(F.count_distinct("codigo_estado").alias("_codes"), F.min("codigo_estado").alias("_only")))
    joined = (users.select("id", "cidade", "UF")
              .join(pairs, ["cidade", "UF"], "left")
              .join(per_city, "cidade", "left"))
    codes = F.coalesce(F.col("_codes"), F.lit(0))
    status = (F.when(F.col("cidade").isNull() | F.col("UF").isNull(), "incomplete")
              .when(F.col("_valid"), "valid")
              .when(codes == 0, "unknown")
              .when(codes == 1, "repairable")
              .otherwise("ambiguous"))
    return joined.select("id", "cidade", "UF", status.alias("status"),
                         F.when(status == "repairable", F.col("_only")).alias("suggested_uf"))


def repair_states(users: DataFrame, table: DataFrame) -> DataFrame:
    """The users, with the state of those whose city lies in one state only.

    ``UF_original`` and ``estado_original`` keep what was there before.  Ambiguous, unknown and
    incomplete places are left as they are.  A second repair changes nothing."""
    states = table.groupBy("nome_cidade", "codigo_estado").agg(F.min("nome_estado").alias("_estado"))
    fixes = (city_state_consistency(users, table).where("status = 'repairable'")
             .join(states, (F.col("cidade") == F.col("nome_cidade")) & (F.col("suggested_uf") == F.col("codigo_estado")))
             .select("id", "suggested_uf", "_estado"))
    found = F.col("suggested_uf").isNotNull()
    new = {"UF": F.when(found, F.col("suggested_uf")).otherwise(F.col("UF")),
           "estado": F.when(found, F.col("_estado")).otherwise(F.col("estado"))}
    return users.join(fixes, "id", "left").select(
        *[new.get(c, F.col(c)).alias(c) for c in users.columns], F.col("UF").alias("UF_original"),
        F.col("estado").alias("estado_original"), found.alias("repaired"))


# ------------------------------------------------------ registered queries

def q_state_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_list(locality_responses(spark, data_dir))


def q_city_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_lists(locality_responses(spark, data_dir))


def q_locality_failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return locality_failed_requests(locality_responses(spark, data_dir))


def q_locality_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return locality_ids(locality_responses(spark, data_dir))


def q_locality_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return locality_key_violations(locality_responses(spark, data_dir))


def run_localities_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the localities table (de-duplicating) and return it."""
    root = T.job_root(spark, data_dir, "localities")
    load_localities(locality_responses(spark, data_dir), f"{root}/table", f"{root}/failed_requests")
    return T.read_current(spark, f"{root}/table")


def q_cities_in_many_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return cities_in_many_states(localities(locality_responses(spark, data_dir)))


def q_city_state_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    users = build_users(user_pages(spark, data_dir))
    return city_state_consistency(users, localities(locality_responses(spark, data_dir)))


def run_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    root = T.job_root(spark, data_dir, "localities_strict")
    return strict_load(locality_responses(spark, data_dir), f"{root}/table", f"{root}/violations")


def run_state_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the users with their states repaired as a table of its own and return it."""
    root, pages = T.job_root(spark, data_dir, "users_repaired"), user_pages(spark, data_dir)
    users = spark.read.parquet(T.replace_table(build_users(pages), f"{root}/before"))
    table = localities(locality_responses(spark, data_dir))
    return spark.read.parquet(T.replace_table(repair_states(users, table), f"{root}/table"))
