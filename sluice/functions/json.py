"""Typed access to JSON documents held in string columns.

Bodies are parsed once into Spark's VARIANT type (``try_parse_json``); broken
JSON becomes null instead of failing the job.  Leaves are then read with
``variant_get`` after checking their JSON type, so a value of the wrong type
(an age written as ``"35"``, a name written as a number) becomes null rather
than being silently converted, and an explicit JSON ``null`` can be told
apart from an absent key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(body: Column) -> Column:
    """VARIANT of a JSON text, null when the text is not valid JSON."""
    return F.try_parse_json(body)


def is_json_object_text(body: Column) -> Column:
    """True when the text starts (after white space) with ``{``."""
    return F.coalesce(body.rlike(r"^\s*\{"), F.lit(False))


def at(doc: Column, path: str) -> Column:
    """VARIANT at a ``$.a.b`` path; SQL null when the path is absent."""
    return F.variant_get(doc, path, "variant")


def kind(value: Column) -> Column:
    """JSON type name of a VARIANT: BIGINT, DECIMAL(..), DOUBLE, STRING, BOOLEAN,
    VOID (JSON null), OBJECT<..>, ARRAY<..>; SQL null when absent."""
    return F.schema_of_variant(value)


def is_json_null(value: Column) -> Column:
    return F.coalesce(F.is_variant_null(value), F.lit(False))


def text_at(doc: Column, path: str) -> Column:
    """String leaf at ``path``; null when absent, null, or not a JSON string."""
    leaf = at(doc, path)
    return F.when(kind(leaf) == "STRING", F.variant_get(leaf, "$", "string"))


def integer_at(doc: Column, path: str) -> Column:
    """Integer leaf at ``path``; null when absent, null, or not a JSON integer."""
    leaf = at(doc, path)
    return F.when(kind(leaf) == "BIGINT", F.variant_get(leaf, "$", "bigint"))


def boolean_at(doc: Column, path: str) -> Column:
    """Boolean leaf at ``path``; null when absent, null or not a JSON boolean."""
    leaf = at(doc, path)
    return F.when(kind(leaf) == "BOOLEAN", F.variant_get(leaf, "$", "boolean"))


def array_at(doc: Column, path: str) -> Column:
    """``array<variant>`` at ``path``; null when absent, null or not an array."""
    return F.try_variant_get(doc, path, "array<variant>")


def raw_text(value: Column) -> Column:
    """The JSON text of a VARIANT value.

    A number written with a fraction keeps one, also if it is zero: 35.0, not 35.  Whole
    numbers of up to 64 bits are never held as decimals, so such a decimal had a fraction;
    further zeros at its end are left out."""
    text = F.to_json(value)
    whole = kind(value).startswith("DECIMAL") & ~text.contains(".")
    return F.when(whole & F.try_variant_get(value, "$", "bigint").isNotNull(), F.concat(text, F.lit(".0"))).otherwise(text)
