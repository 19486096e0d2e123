"""One typed table per subject of ragged events, its column types found from the data.

Events are stored once with their fields as ``VARIANT`` values, so types are found
and tables written without parsing the JSON text again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from clickwell.functions.jsonvals import is_json_number, is_json_string, value_text, variant_kind
from clickwell.functions.numbers import strict_bigint
from clickwell.operators.events import column_names


def whole_number(value: Column) -> Column:
    """BIGINT of a JSON number without a fraction, such as ``12``, ``12.0`` or
    ``1e3``; NULL for other values and beyond the range."""
    double = F.try_variant_get(value, "$", "double")
    fits = (double == F.floor(double).cast("double")) & (double >= -(2.0 ** 63)) & (double < 2.0 ** 63)
    return F.when(variant_kind(value).isin("DOUBLE", "FLOAT"), F.when(fits, double.cast("bigint"))).when(is_json_number(value), strict_bigint(value_text(value)))


def with_subject(events: DataFrame) -> DataFrame:
    """``subject``: the text of the event's ``key``; null where it has none."""
    key = F.col("obj").getItem("key")
    return events.withColumn("subject", F.when(is_json_string(key), value_text(key)))


def field_types(events: DataFrame) -> DataFrame:
    """``subject``, ``field``, ``data_type``, ``present`` and ``filled`` of every field of each subject.

    The type holds all values of the field that aren't null: BOOLEAN, BIGINT for
    whole numbers, DOUBLE for numbers, or else STRING."""
    fields = events.select("subject", F.explode("obj").alias("field", "value"))
    kind = variant_kind(F.col("value"))
    counted = fields.groupBy("subject", "field").agg(
        F.count("*").alias("present"), F.count_if(kind != "VOID").alias("filled"), F.count_if(kind == "BOOLEAN").alias("booleans"),
        F.count_if(is_json_number(F.col("value"))).alias("numbers"), F.count(whole_number(F.col("value"))).alias("whole"))

    def all_are(count: str) -> Column:
        return (F.col("filled") > 0) & (F.col(count) == F.col("filled"))

    data_type = F.when(all_are("booleans"), "BOOLEAN").when(all_are("whole"), "BIGINT").when(all_are("numbers"), "DOUBLE").otherwise("STRING")
    return counted.select("subject", "field", data_type.alias("data_type"), "present", "filled")


def typed_columns(events: DataFrame, fields: Sequence[Row], keep: list[str]) -> DataFrame:
    """``keep`` and one typed column per row of ``fields`` (``field``, ``data_type``);
    in STRING columns, values other than text are JSON text."""
    columns = []
    for column, (name, data_type) in zip(column_names([f.field for f in fields], keep), ((f.field, f.data_type) for f in fields), strict=True):
        value = F.col("obj").getItem(name)
        typed = {"STRING": value_text, "BIGINT": whole_number}.get(data_type, lambda v, kind=data_type: F.try_variant_get(v, "$", kind.lower()))(value)
        columns.append(typed.alias(column))
    return events.select(*keep, *columns)
