"""Users: which stretches of the paged user list no good response covers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions import json as J
from sluice.plans.users import accepted_users_array
from sluice.sources.tables import user_pages

# So many list positions are covered by one task.
STRETCH = 10_000_000


def covered_ranges(pages: DataFrame) -> DataFrame:
    """(fetched_at, response_id, first, end, total) of every accepted response: it
    covers the list positions from ``first`` up to ``end``."""
    parsed = pages.select("response_id", "fetched_at", "http_status", "body", J.parse(F.col("body")).alias("doc"))
    skip = F.coalesce(J.integer_at(F.col("doc"), "$.skip"), F.lit(0))
    read = parsed.select("response_id", "fetched_at", F.size(accepted_users_array(F.col("doc"))).alias("n"),
                         skip.alias("first"), J.integer_at(F.col("doc"), "$.total").alias("total"))
    return read.where("n >= 0").select("fetched_at", "response_id", "first", (F.col("first") + F.col("n")).alias("end"), "total")


def user_fetch_gaps(pages: DataFrame) -> DataFrame:
    """(skip, missing_users) for each unbroken run of positions that no response covers.

    A position is missing if no earlier range reaches it.  How far the ranges reach is a
    running maximum: over stretches of the list first, with one row for each, and then
    within every stretch on its own."""
    ranges = covered_ranges(pages)
    length = ranges.where("total is not null").agg(F.max_by("total", F.struct("fetched_at", "response_id")).alias("length"))
    ends = ranges.where("end > first").groupBy(F.greatest("first", F.lit(0)).alias("first")).agg(F.max("end").alias("end"))
    # The end of the list closes the last gap like a range.
    closing = length.where("length > 0").select(F.col("length").alias("first"), F.col("length").alias("end"))
    marks = ends.unionByName(closing).withColumn("stretch", F.floor(F.col("first") / STRETCH))
    before = Window.partitionBy(F.lit(0)).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    reached = marks.groupBy("stretch").agg(F.max("end").alias("end")).select("stretch", F.max("end").over(before).alias("earlier"))
    within = Window.partitionBy("stretch").orderBy("first", "end").rowsBetween(Window.unboundedPreceding, -1)
    start = F.greatest(F.coalesce(F.max("end").over(within), F.lit(0)), F.coalesce("earlier", F.lit(0)))
    gaps = marks.join(reached, "stretch").select(start.alias("skip"), "first").crossJoin(F.broadcast(length))
    return gaps.select("skip", (F.least("first", "length") - F.col("skip")).alias("missing_users")).where("missing_users > 0")


def q_user_fetch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_fetch_gaps(user_pages(spark, data_dir))
