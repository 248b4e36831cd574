"""Rendering numbers and labels as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_number(value: Column) -> Column:
    """A number as a plain decimal: no exponent, no trailing zeros, no lone point.

    ``100.0`` prints ``100``, ``0.5`` prints ``0.5``, ``2.5E7`` prints
    ``25000000``.  The shortest text of the double is converted to a decimal
    exactly, so no digits are invented or lost.  Numbers below 1 may have 38
    decimal places; from 1e38 on the exponent stays.
    """
    shortest = value.cast("double").cast("string")
    size = F.abs(value.cast("double"))
    exact = (F.when(size < 1, F.format_number(shortest.try_cast("decimal(38,38)"), 38))
             .when(size < 1e20, shortest.try_cast("decimal(38,18)").cast("string"))
             .otherwise(F.concat(shortest.try_cast("decimal(38,0)").cast("string"), F.lit("."))))
    trimmed = F.regexp_replace(F.regexp_replace(exact, r"0+$", ""), r"\.$", "")
    rendered = F.coalesce(trimmed, shortest)
    return F.when(rendered == "-0", F.lit("0")).otherwise(rendered)


def number_text(value: Column, integral: bool) -> Column:
    """Integers print plainly, other numbers as :func:`plain_number`."""
    if integral:
        return value.cast("string")
    return plain_number(value)


def label(prefix: str, value: Column) -> Column:
    """``prefix || value`` with SQL null propagation: a null part gives null."""
    return F.concat(F.lit(prefix), value)
