"""CSV record handling as column expressions.

A payment file arrives as one row per record (``line``).  Splitting a record
into fields is done JVM-side with a single left-to-right regular expression:
each match is one field, either a quoted field (``"..."`` with ``""`` standing
for a quote, commas and line breaks allowed inside) or a run of non-commas.
The scan is linear in the record length and stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field per match, each match starting at the comma before its field:
# a quoted field, or everything up to the next comma.  The record is scanned
# with a comma prepended, so no match is ever empty (an empty match would make
# the scanner skip the next character and lose a field after an empty one).
# The possessive quantifiers keep no way back, so a field may have any length.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*)'

# Outer white space removed from header names and tokens (blanks, tabs, CR/LF).
OUTER_SPACE = " \t\n\x0b\f\r"

# Field values that stand for a missing value once trimmed.
NULL_TOKENS = ("", "NA")


def unquote(field: Column) -> Column:
    """Remove the enclosing quotes of a quoted field and undouble inner quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, 2, 2_147_483_647), r'"$', "")
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def split_fields(line: Column) -> Column:
    """``array<string>`` of the record's fields, quotes removed, text untouched."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, unquote)


def strip_outer(text: Column) -> Column:
    return F.btrim(text, F.lit(OUTER_SPACE))


def normalize_header(name: Column) -> Column:
    """Header name with outer white space trimmed and lower-cased."""
    return F.lower(strip_outer(name))


def canonical_header(name: Column) -> Column:
    """Normalized header with spaces and underscores treated alike."""
    return F.translate(normalize_header(name), " ", "_")


def blank_to_null(value: Column) -> Column:
    """Null for a field that is empty or ``NA`` once trimmed; else the exact text."""
    return F.when(strip_outer(value).isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(value)


def parse_integer(value: Column, dtype: str = "bigint") -> Column:
    """Whole number (optional sign, digits only, outer blanks allowed), else null."""
    t = strip_outer(value)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast(dtype))


def parse_amount(value: Column) -> Column:
    """Decimal number with ``.`` or ``,`` as separator (``1234,56``), else null."""
    t = strip_outer(value)
    ok = t.rlike(r"^[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)$")
    return F.when(ok, F.translate(t, ",", ".").try_cast("double"))


def parse_date(value: Column) -> Column:
    """``yyyy-mm-dd`` as a date, else null (impossible dates included)."""
    t = strip_outer(value)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), t.try_cast("date"))


def parse_utc_timestamp(value: Column) -> Column:
    """``yyyy-mm-dd HH:MM:SS`` read as UTC, else null."""
    t = strip_outer(value)
    good = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    return F.when(good, F.concat(t, F.lit("Z")).try_cast("timestamp"))
