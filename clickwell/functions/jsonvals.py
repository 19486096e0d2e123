"""Access to ragged JSON documents.

A payload is parsed once into ``MAP<STRING, VARIANT>``: NULL unless the text is
one JSON object, and each top-level value keeps its JSON type (numbers stay
numbers, nested objects and arrays stay nested, JSON null is a variant null).
Casting a variant to STRING gives a string's text, the JSON text of any other
value, and NULL for JSON null, which is how the jobs present field values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickwell.functions.numbers import strict_bigint, strict_double

OBJECT_SCHEMA = "map<string,variant>"


def json_object(text: Column) -> Column:
    """``MAP<STRING, VARIANT>`` of a JSON object text; NULL for anything else.

    The parser stops after the first value and would accept text behind it, so
    the text is parsed as the first of two array elements: only a text that is
    one whole object leaves the second one where it belongs."""
    framed = F.concat(F.lit("["), text, F.lit(',{"_end":1}]'))
    parsed = F.from_json(framed, f"array<{OBJECT_SCHEMA}>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    whole = F.filter(F.array(parsed), lambda both: (F.size(both) == 2) & F.map_contains_key(both[1], "_end"))
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def value_text(value: Column) -> Column:
    """Text of a variant: a string's text, other values' JSON text, NULL for null."""
    return value.cast("string")


def field_text(obj: Column, name: str) -> Column:
    return value_text(obj.getItem(name))


def field_bigint(obj: Column, name: str) -> Column:
    """BIGINT of a field holding an integer or an integer written as a string."""
    return strict_bigint(field_text(obj, name))


def field_double(obj: Column, name: str) -> Column:
    """DOUBLE of a field holding a number or a decimal written as a string."""
    value = obj.getItem(name)
    return F.when(is_json_number(value), F.try_variant_get(value, "$", "double")).otherwise(strict_double(value_text(value)))


def variant_kind(value: Column) -> Column:
    """Upper-case JSON kind of a variant: OBJECT..., ARRAY..., STRING, BIGINT, ..."""
    return F.schema_of_variant(value)


def is_json_string(value: Column) -> Column:
    return variant_kind(value) == F.lit("STRING")


def is_json_number(value: Column) -> Column:
    kind = variant_kind(value)
    return kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
