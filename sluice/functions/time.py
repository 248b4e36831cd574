"""UTC calendar expressions that do not depend on the session time zone.

Dates, weekdays and file stamps are defined in UTC.  Deriving them from epoch
seconds keeps the answer the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_midnight(ts: Column) -> Column:
    """Start (00:00 UTC) of the UTC day of a timestamp."""
    return F.timestamp_seconds(F.unix_date(utc_date(ts)).cast("bigint") * SECONDS_PER_DAY)


def utc_weekday(ts: Column) -> Column:
    """UTC weekday of a timestamp, Monday 0 to Sunday 6."""
    return F.weekday(utc_date(ts))


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_stamp(ts: Column) -> Column:
    """The timestamp in UTC as ``yyyyMMdd_HHmmss``."""
    second_of_day = F.pmod(F.unix_seconds(ts), F.lit(SECONDS_PER_DAY))
    hh = F.lpad((second_of_day / 3600).cast("int").cast("string"), 2, "0")
    mm = F.lpad(((second_of_day % 3600) / 60).cast("int").cast("string"), 2, "0")
    ss = F.lpad((second_of_day % 60).cast("string"), 2, "0")
    return F.concat(F.date_format(utc_date(ts), "yyyyMMdd"), F.lit("_"), hh, mm, ss)


def days_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in days, for two dates."""
    return F.datediff(later, earlier)
