"""Users: paged API responses to a flat, keyed users table and its reports.

Input is one row per API response (``response_id, request_url, fetched_at,
http_status, body``).  Each response body is parsed once into a VARIANT; the
``users`` array is exploded with its positions and the 19 published fields
are read with their JSON types checked.  All steps are built-in expressions,
so the parse and flatten run inside whole-stage code generation on executors.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions import json as J
from sluice.operators.constraints import require_no_violations, violations
from sluice.operators.graph import connected_components
from sluice.operators.latest import latest_per_key
from sluice.operators.sequence import number_within_key, previous_in_key
from sluice.sinks import tables as T
from sluice.sources.tables import user_pages

# The users table: output column, JSON path in a user object, JSON type.
# Column names and paths are the published layout of the users table.
USER_FIELDS = (
    ("id", "$.id", "integer"),
    ("primeiro_nome", "$.firstName", "text"),
    ("sobrenome", "$.lastName", "text"),
    ("idade", "$.age", "integer"),
    ("email", "$.email", "text"),
    ("username", "$.username", "text"),
    ("cidade", "$.address.city", "text"),
    ("estado", "$.address.state", "text"),
    ("UF", "$.address.stateCode", "text"),
    ("pais", "$.address.country", "text"),
    ("universidade", "$.university", "text"),
    ("empresa", "$.company.name", "text"),
    ("setor", "$.company.department", "text"),
    ("cargo", "$.company.title", "text"),
    ("estado_empresa", "$.company.address.state", "text"),
    ("cartao", "$.bank.cardType", "text"),
    ("moeda", "$.bank.currency", "text"),
    ("criptomoeda", "$.crypto.coin", "text"),
    ("rede", "$.crypto.network", "text"),
)
USER_COLUMNS = tuple(name for name, _, _ in USER_FIELDS)
ATTRIBUTE_COLUMNS = USER_COLUMNS[1:]
# Objects a user may carry; anything else there is a type error.
USER_OBJECTS = ("$.address", "$.company", "$.company.address", "$.bank", "$.crypto")

ACCEPTED_REASONS = ("ok", "empty")


def _field(user: Column, path: str, kind: str) -> Column:
    return J.integer_at(user, path) if kind == "integer" else J.text_at(user, path)


def triage(pages: DataFrame) -> DataFrame:
    """Classify each response.

    Adds ``reason`` (first that applies: http_error, no_body, bad_json,
    no_users, bad_users, empty, ok), ``accepted`` (ok or empty), ``n_users``,
    ``n_null_ids`` and the parsed ``users_array`` (``array<variant>``).
    """
    doc = J.parse(F.col("body"))
    parsed = pages.withColumn("_doc", doc)
    users = J.at(F.col("_doc"), "$.users")
    arr = J.array_at(F.col("_doc"), "$.users")
    reason = (F.when(F.col("http_status") != 200, "http_error")
              .when(F.col("body").isNull(), "no_body")
              .when(F.col("_doc").isNull() | ~J.is_json_object_text(F.col("body")), "bad_json")
              .when(users.isNull() | J.is_json_null(users), "no_users")
              .when(arr.isNull(), "bad_users")
              .when(F.size(arr) == 0, "empty")
              .otherwise("ok"))
    out = (parsed.withColumn("reason", reason)
           .withColumn("accepted", F.col("reason").isin(*ACCEPTED_REASONS))
           .withColumn("users_array", F.when(F.col("accepted"), arr)))
    null_ids = F.size(F.filter(F.col("users_array"), lambda u: J.integer_at(u, "$.id").isNull()))
    return (out.withColumn("n_users", F.when(F.col("accepted"), F.size("users_array").cast("bigint")))
            .withColumn("n_null_ids", F.when(F.col("accepted"), null_ids.cast("bigint")))
            .drop("_doc"))


def user_response_triage(pages: DataFrame) -> DataFrame:
    return triage(pages).select("response_id", "http_status", "reason", "accepted", "n_users", "n_null_ids")


def accepted_users_array(doc: Column) -> Column:
    """The ``users`` array of an accepted response, else null.

    Accepted: status 200, a body that parses as a JSON object, and ``users``
    an array (possibly empty); this is exactly ``triage``'s ok or empty.
    """
    ok = (F.col("http_status") == 200) & doc.isNotNull() & J.is_json_object_text(F.col("body"))
    return F.when(ok, J.array_at(doc, "$.users"))


def user_elements(pages: DataFrame) -> DataFrame:
    """One row per element of every accepted ``users`` array, as VARIANT ``user``.

    The body is parsed once and the array exploded in the same projection;
    rejected responses give a null array and so no rows.
    """
    parsed = pages.select("response_id", "fetched_at", "http_status", "body", J.parse(F.col("body")).alias("_doc"))
    return parsed.select("response_id", "fetched_at",
                         F.posexplode(accepted_users_array(F.col("_doc"))).alias("position", "user"))


def flatten_users(elements: DataFrame) -> DataFrame:
    """The 19 typed columns of each user element (absent/null/mistyped give null)."""
    return elements.select("response_id", "fetched_at", "position",
                           *[_field(F.col("user"), path, kind).alias(name) for name, path, kind in USER_FIELDS])


def user_occurrences(pages: DataFrame) -> DataFrame:
    """Every user of every accepted response, repeats and null ids included."""
    return flatten_users(user_elements(pages))


def user_records_flat(pages: DataFrame) -> DataFrame:
    return user_occurrences(pages).select("response_id", "position", *USER_COLUMNS)


def users_table(occurrences: DataFrame) -> DataFrame:
    """One row per non-null id: its latest occurrence by fetched_at, then
    response_id, then position in the array."""
    keyed = occurrences.where(F.col("id").isNotNull())
    return latest_per_key(keyed, ["id"], ["fetched_at", "response_id", "position"], list(ATTRIBUTE_COLUMNS)) \
        .select(*USER_COLUMNS)


def build_users(pages: DataFrame) -> DataFrame:
    """The users table as the load builds it, without storing it."""
    return users_table(user_occurrences(pages))


# ---------------------------------------------------------------- load jobs

def load_users(pages: DataFrame, table_root: str, quarantine_root: str) -> dict:
    """Replace the users table from a set of API responses.

    Rejected responses and users without an id are written to quarantine
    tables.  The new table is checked (id unique and not null) before it is
    written; a violation raises and the previous table stays.  When no
    response is accepted nothing is written.  Returns a small report.

    Bodies are parsed once: the triaged responses (bodies kept only for the
    rejected ones) and the users table are persisted for the writes and the
    checks that read them.
    """
    tri = (triage(pages).withColumn("body", F.when(~F.col("accepted"), F.col("body")))
           .persist(StorageLevel.MEMORY_AND_DISK))
    cached = [tri]
    try:
        rejected = tri.where(~F.col("accepted")).select("response_id", "request_url", "fetched_at",
                                                        "http_status", "reason", "body")
        T.replace_table(rejected, f"{quarantine_root}/responses")
        elements = tri.select("response_id", "fetched_at", F.posexplode("users_array").alias("position", "user"))
        occ = flatten_users(elements).persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(occ)
        T.replace_table(occ.where(F.col("id").isNull()), f"{quarantine_root}/users_without_id")
        if tri.where("accepted").isEmpty():
            return {"written": False, "rows": 0, "reason": "no accepted response"}
        users = users_table(occ).persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(users)
        require_no_violations(violations(users, ["id"], ["id"]), "users")
        path = T.replace_table(users, table_root)
        return {"written": True, "rows": users.count(), "path": path}
    finally:
        for df in cached:
            df.unpersist()


def merge_users(existing: DataFrame, batch_pages: DataFrame) -> DataFrame:
    """Upsert: ids present in the batch take the batch's latest row, others
    keep their stored row.  Applying the same batch twice gives the same table."""
    fresh = build_users(batch_pages)
    kept = existing.join(fresh.select("id"), "id", "left_anti")
    return kept.select(*USER_COLUMNS).unionByName(fresh.select(*USER_COLUMNS))


def fetch_cutoff(pages: DataFrame):
    """Approximate median of ``fetched_at`` (the split between stored and new)."""
    micros = F.percentile_approx(F.unix_micros("fetched_at"), 0.5, 10000)
    return pages.agg(F.timestamp_micros(micros).alias("cutoff")).first()["cutoff"]


# ----------------------------------------------------------- quality reports

def user_key_violations(pages: DataFrame) -> DataFrame:
    occ = user_occurrences(pages)
    versions = occ.groupBy(*USER_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    dups = (versions.where(F.col("id").isNotNull()).groupBy("id")
            .agg(F.sum("_n").alias("occurrences"), F.count(F.lit(1)).alias("distinct_versions"))
            .where(F.col("occurrences") > 1)
            .select(F.lit("duplicate_id").alias("kind"), "id", "occurrences", "distinct_versions"))
    nulls = (occ.where(F.col("id").isNull()).agg(F.count(F.lit(1)).alias("occurrences"))
             .where(F.col("occurrences") > 0)
             .select(F.lit("null_id").alias("kind"), F.lit(None).cast("bigint").alias("id"),
                     "occurrences", F.lit(None).cast("bigint").alias("distinct_versions")))
    return dups.unionByName(nulls)


def user_field_type_errors(pages: DataFrame) -> DataFrame:
    """Fields whose JSON type is wrong, and objects that are explicitly null."""
    el = user_elements(pages)
    u = F.col("user")
    checks = []
    for _, path, kind in USER_FIELDS:
        v = J.at(u, path)
        expected = "BIGINT" if kind == "integer" else "STRING"
        bad = v.isNotNull() & ~J.is_json_null(v) & (J.kind(v) != expected)
        checks.append(F.when(bad, F.struct(F.lit(path[2:]).alias("path"), F.lit("wrong_type").alias("issue"),
                                           J.raw_text(v).alias("raw_value"))))
    for path in USER_OBJECTS:
        v = J.at(u, path)
        is_null = J.is_json_null(v)
        not_object = v.isNotNull() & ~is_null & ~J.kind(v).startswith("OBJECT")
        checks.append(F.when(is_null, F.struct(F.lit(path[2:]).alias("path"), F.lit("explicit_null").alias("issue"),
                                               F.lit("null").alias("raw_value")))
                      .when(not_object, F.struct(F.lit(path[2:]).alias("path"), F.lit("wrong_type").alias("issue"),
                                                 J.raw_text(v).alias("raw_value"))))
    found = F.filter(F.array(*checks), lambda c: c.isNotNull())
    return (el.select("response_id", "position", F.explode(found).alias("e"))
            .select("response_id", "position", "e.path", "e.issue", "e.raw_value"))


DIMENSIONS = ("estado", "universidade", "cartao", "moeda", "setor", "criptomoeda")


def user_dimension_shares(users: DataFrame) -> DataFrame:
    from sluice.operators.shares import group_shares
    return group_shares(users, DIMENSIONS).select(
        "dimension", "value", F.col("rows").alias("users"), "share")


def user_age_profile(users: DataFrame) -> DataFrame:
    band = F.when(F.col("idade").isNull(), F.lit("unknown")).otherwise(
        (F.floor(F.col("idade") / 10) * 10).cast("bigint").cast("string"))
    counts = (users.groupBy("UF", band.alias("band"))
              .agg(F.count(F.lit(1)).alias("users"), F.count_if(F.col("idade") > 40).alias("over_40")))
    per_uf = Window.partitionBy("UF")
    return counts.select("UF", "band", "users",
                         (F.col("users") / F.sum("users").over(per_uf)).alias("share"), "over_40")


OCCURRENCE_ORDER = ("fetched_at", "response_id", "position")


def _ordered_history(pages: DataFrame) -> DataFrame:
    """Occurrences with an id, each with its predecessor's values (same id).

    The predecessor is found without a window per id, so an id fetched a
    very large number of times is spread over several tasks.
    """
    occ = user_occurrences(pages).where(F.col("id").isNotNull())
    return previous_in_key(occ, "id", OCCURRENCE_ORDER, ["response_id", *ATTRIBUTE_COLUMNS])


def user_changes(pages: DataFrame) -> DataFrame:
    h = _ordered_history(pages).where(F.col("_prev").isNotNull())
    diffs = F.array(*[
        F.when(~F.equal_null(F.col(f"_prev.{c}"), F.col(c)),
               F.struct(F.lit(c).alias("column_name"),
                        F.col(f"_prev.{c}").cast("string").alias("old_value"),
                        F.col(c).cast("string").alias("new_value")))
        for c in ATTRIBUTE_COLUMNS])
    return (h.select("id", F.col("_prev.response_id").alias("old_response_id"),
                     F.col("response_id").alias("new_response_id"), F.col("fetched_at").alias("changed_at"),
                     F.explode(F.filter(diffs, lambda d: d.isNotNull())).alias("d"))
            .select("id", "d.column_name", "d.old_value", "d.new_value",
                    "old_response_id", "new_response_id", "changed_at"))


HISTORY_COLUMNS = (*USER_COLUMNS, "version", "valid_from", "valid_to", "is_current")


def _versions(occ: DataFrame, first_version: Column | None = None) -> DataFrame:
    """Version rows from occurrences that carry ``_prev`` (the previous
    occurrence of the id); numbered from ``first_version`` (default 1)."""
    same = F.lit(True)
    for c in ATTRIBUTE_COLUMNS:
        same = same & F.equal_null(F.col(f"_prev.{c}"), F.col(c))
    starts = occ.where(F.col("_prev").isNull() | ~same).drop("_prev")
    numbered = number_within_key(starts, "id", OCCURRENCE_ORDER, "version")
    if first_version is not None:
        numbered = numbered.withColumn("version", F.col("version") + first_version - 1)
    # The next version is the previous one in reversed order.
    reversed_order = numbered.select("*", (-F.unix_micros("fetched_at")).alias("_r0"),
                                     (-F.col("response_id")).alias("_r1"), (-F.col("position")).alias("_r2"))
    closed = previous_in_key(reversed_order, "id", ["_r0", "_r1", "_r2"], ["fetched_at"], "_next")
    return closed.select(*USER_COLUMNS, "version", F.col("fetched_at").alias("valid_from"),
                         F.col("_next.fetched_at").alias("valid_to"),
                         F.col("_next").isNull().alias("is_current"), "_seed")


def user_history(pages: DataFrame) -> DataFrame:
    """Type-2 history: one row per version with ``valid_from``/``valid_to``.

    A version starts at an occurrence whose attributes differ from the
    previous occurrence of the id (nulls equal).  Versions are numbered and
    each is closed by the next one's start, both without a window per id.
    """
    occ = user_occurrences(pages).where(F.col("id").isNotNull()).withColumn("_seed", F.lit(False))
    h = previous_in_key(occ, "id", OCCURRENCE_ORDER, ["response_id", *ATTRIBUTE_COLUMNS])
    return _versions(h).drop("_seed")


def merge_history(history: DataFrame, new_pages: DataFrame) -> DataFrame:
    """Fold responses fetched after the stored history into it.

    Each id's current version stands in front of its new occurrences as a
    seed; a new occurrence that differs starts a new version, numbered after
    the current one, and closes it (``valid_to`` set, ``is_current`` false).
    Closed versions are kept as they are.  The new responses must be fetched
    after the history's versions started.
    """
    occ = user_occurrences(new_pages).where(F.col("id").isNotNull()).withColumn("_seed", F.lit(False))
    current = history.where("is_current")
    touched = occ.select("id").distinct()
    seeds = (current.join(touched, "id", "left_semi")
             .select(*USER_COLUMNS, F.col("valid_from").alias("fetched_at"),
                     F.lit(-1).cast("bigint").alias("response_id"), F.lit(-1).alias("position"),
                     F.col("version").alias("_seed_version"), F.lit(True).alias("_seed")))
    both = seeds.unionByName(occ.withColumn("_seed_version", F.lit(None).cast("bigint")))
    h = previous_in_key(both, "id", OCCURRENCE_ORDER, ["response_id", *ATTRIBUTE_COLUMNS])
    first = (seeds.select("id", "_seed_version").unionByName(
        occ.select("id").distinct().join(seeds.select("id"), "id", "left_anti")
        .withColumn("_seed_version", F.lit(1).cast("bigint"))))
    versions = _versions(h.join(first.withColumnRenamed("_seed_version", "_base"), "id"), F.col("_base"))
    # A seed row is the stored current version, re-emitted with its new end.
    reopened = versions.where("_seed").select("id", "version", "valid_to", "is_current")
    updated = (current.join(touched, "id", "left_semi").drop("valid_to", "is_current")
               .join(reopened, ["id", "version"]))
    untouched = history.join(updated.select("id", "version"), ["id", "version"], "left_anti")
    fresh = versions.where(~F.col("_seed")).select(*HISTORY_COLUMNS)
    return untouched.select(*HISTORY_COLUMNS).unionByName(updated.select(*HISTORY_COLUMNS)).unionByName(fresh)


def _link_key(column: str) -> Column:
    """E-mails and user names match after trimming and lower-casing."""
    return F.lower(F.trim(F.col(column)))


def user_identity_clusters(pages: DataFrame) -> DataFrame:
    occ = user_occurrences(pages).where(F.col("id").isNotNull())
    tokens = occ.select(F.col("id").alias("node"),
                        F.explode(F.array(
                            F.when(F.col("email").isNotNull(), F.concat(F.lit("e:"), _link_key("email"))),
                            F.when(F.col("username").isNotNull(), F.concat(F.lit("u:"), _link_key("username"))),
                        )).alias("token"))
    nodes = occ.select(F.col("id").alias("node")).distinct()
    comp = connected_components(nodes, tokens)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(F.col("node").alias("id"), F.col("component").alias("cluster_id"),
                                                "cluster_size")


# ------------------------------------------------------ registered queries

def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_pages(spark, data_dir)


def run_users_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the users table from the responses in ``data_dir``; return it."""
    root, pages = T.job_root(spark, data_dir, "users"), _pages(spark, data_dir)
    load_users(pages, f"{root}/table", f"{root}/quarantine")
    return stored_users(pages, f"{root}/table")


def stored_users(pages: DataFrame, table_root: str) -> DataFrame:
    """The stored users; an empty table where no load has written one yet."""
    if T.table_exists(pages.sparkSession, table_root):
        return T.read_current(pages.sparkSession, table_root)
    return pages.sparkSession.createDataFrame([], build_users(pages.limit(0)).schema)


def run_users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the users known before the median fetch time, then merge the
    later responses into that table by id; return the merged table."""
    pages = _pages(spark, data_dir)
    cutoff = fetch_cutoff(pages)
    root = T.job_root(spark, data_dir, "users_upsert")
    earlier = pages.where(F.col("fetched_at") < F.lit(cutoff))
    later = pages.where(F.col("fetched_at") >= F.lit(cutoff))
    load_users(earlier, f"{root}/table", f"{root}/quarantine_initial")
    existing = stored_users(pages, f"{root}/table")
    T.replace_table(user_occurrences(later).where(F.col("id").isNull()), f"{root}/quarantine_batch")
    merged = merge_users(existing, later)
    path = T.replace_table(merged, f"{root}/table")
    return spark.read.parquet(path)


def run_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history of the responses fetched before the median fetch
    time, then fold the later responses into it (closing the versions they
    change); return the stored history."""
    pages = _pages(spark, data_dir)
    cutoff = fetch_cutoff(pages)
    root = T.job_root(spark, data_dir, "user_history")
    T.replace_table(user_history(pages.where(F.col("fetched_at") < F.lit(cutoff))), f"{root}/table")
    stored = T.read_current(spark, f"{root}/table")
    path = T.replace_table(merge_history(stored, pages.where(F.col("fetched_at") >= F.lit(cutoff))),
                           f"{root}/table")
    return spark.read.parquet(path)


def q_user_response_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_response_triage(_pages(spark, data_dir))


def q_user_records_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_records_flat(_pages(spark, data_dir))


def q_user_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_key_violations(_pages(spark, data_dir))


def q_user_field_type_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_field_type_errors(_pages(spark, data_dir))


def q_user_dimension_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_dimension_shares(build_users(_pages(spark, data_dir)))


def q_user_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_age_profile(build_users(_pages(spark, data_dir)))


def q_user_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_changes(_pages(spark, data_dir))


def q_user_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_identity_clusters(_pages(spark, data_dir))
