"""Ragged JSON behaviour events.

Each payload is parsed once into ``MAP<STRING, VARIANT>`` (see
``clickwell.functions.jsonvals``); payloads that are not one JSON object are
skipped (or routed to ``'invalid'``), never failing the job. Stored forms:

* declared columns plus one JSON remainder (``split_others`` / ``merge_others``);
* key-value rows, one per field (``field_rows``);
* common typed columns plus a map of extension fields (``common_map``);
* a wide table with one column per field name seen (``wide_columns``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwell.functions.jsonvals import (
    field_bigint,
    field_double,
    field_text,
    is_json_number,
    is_json_string,
    json_object,
    value_text,
)
from clickwell.functions.numbers import strict_double
from clickwell.functions.once import compute_once

DECLARED = ("key", "uid")
POSITION = ["log_partition", "log_offset", "log_time"]


def parse_events(topic: DataFrame, body: str = "payload", keep: list[str] | None = None,
                 only_objects: bool = True) -> DataFrame:
    """``keep`` columns plus ``obj``, the payload parsed once per message."""
    keep = list(topic.columns if keep is None else keep)
    parsed = compute_once(topic, {"obj": json_object(F.col(body))}, keep)
    return parsed.where(F.col("obj").isNotNull()) if only_objects else parsed


def _without(obj: Column, names: tuple[str, ...] | list[str]) -> Column:
    names = list(names)
    return F.map_filter(obj, lambda k, v: ~k.isin(names))


def split_others(events: DataFrame, declared: tuple[str, ...] = DECLARED, keep: list[str] | None = None) -> DataFrame:
    """Declared fields as text columns; every other field in one JSON object
    ``others`` with its JSON type kept ('{}' when nothing is left)."""
    keep = list(keep or [])
    obj = F.col("obj")
    return events.select(
        *[F.col(c) for c in keep],
        F.to_json(_without(obj, declared)).alias("others"),
        *[field_text(obj, name).alias(name) for name in declared],
    )


def merge_others(split: DataFrame, declared: tuple[str, ...] = DECLARED, keep: list[str] | None = None) -> DataFrame:
    """One flat JSON event per row: the remainder's fields plus the declared
    columns as JSON strings (a NULL declared column is omitted; a declared
    column wins over a remainder field of the same name)."""
    keep = list(keep or [])
    rest = _without(json_object(F.col("others")), declared)
    entries = F.array(*[F.struct(F.lit(n).alias("k"), F.col(n).cast("variant").alias("v")) for n in declared])
    present = F.map_from_entries(F.filter(entries, lambda e: e["v"].isNotNull()))
    merged = F.map_concat(F.coalesce(rest, F.create_map().cast("map<string,variant>")), present)
    return split.select(*[F.col(c) for c in keep], F.to_json(merged).alias("event"))


def field_rows(events: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per top-level field: ``field`` and its ``value`` text."""
    keep = list(keep or ["log_partition", "log_offset"])
    exploded = events.select(*[F.col(c) for c in keep], F.explode("obj").alias("field", "_v"))
    return exploded.select(*[F.col(c) for c in keep], "field", value_text(F.col("_v")).alias("value"))


def common_map(events: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``uid``, ``key`` and ``ts`` as common columns, other fields in ``ext``."""
    keep = list(keep or ["log_partition", "log_offset"])
    obj = F.col("obj")
    ext = F.transform_values(_without(obj, ("uid", "key", "ts")), lambda k, v: value_text(v))
    return events.select(
        *[F.col(c) for c in keep],
        field_text(obj, "uid").alias("uid"),
        field_text(obj, "key").alias("key"),
        field_bigint(obj, "ts").alias("ts"),
        ext.alias("ext"),
    )


def lenient_decode(events: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Declared typed columns; a missing, null or unconvertible field is NULL."""
    keep = list(keep or [])
    obj = F.col("obj")
    return events.select(
        *[F.col(c) for c in keep],
        field_bigint(obj, "uid").alias("uid"),
        field_text(obj, "key").alias("key"),
        field_bigint(obj, "ts").alias("ts"),
        field_bigint(obj, "siteId").alias("siteId"),
        field_bigint(obj, "order_id").alias("order_id"),
        field_text(obj, "channel").alias("channel"),
        field_double(obj, "amount").alias("amount"),
    )


def json_path_text(doc: Column, path: str) -> Column:
    """Text at ``path`` when it is a JSON string, else NULL."""
    value = F.try_variant_get(doc, path, "variant")
    return F.when(is_json_string(value), value.cast("string"))


def json_path_double(doc: Column, path: str) -> Column:
    """DOUBLE at ``path`` for a number or a numeric string, else NULL."""
    value = F.try_variant_get(doc, path, "variant")
    return (
        F.when(is_json_number(value), value.cast("double"))
        .when(is_json_string(value), strict_double(value.cast("string")))
    )


def query_json_fields(split: DataFrame) -> DataFrame:
    """Read typed paths out of the JSON remainder ``others``."""
    staged = compute_once(split, {"_doc": F.try_parse_json(F.col("others"))}, ["key", "uid"])
    doc = F.col("_doc")
    return staged.select(
        "key", "uid",
        json_path_text(doc, "$.device.os").alias("device_os"),
        json_path_text(doc, "$.tags[0]").alias("first_tag"),
        json_path_double(doc, "$.amount").alias("amount"),
    )


def winning_routes(rules: DataFrame) -> DataFrame:
    """Per event key, the route of the enabled rule with the highest priority
    (lowest rule_id on ties)."""
    enabled = rules.where(F.col("enabled"))
    return enabled.groupBy("event_key").agg(
        F.max_by("route", F.struct(F.col("priority"), -F.col("rule_id"))).alias("route")
    )


def route_events(topic: DataFrame, rules: DataFrame, body: str = "payload") -> DataFrame:
    """Every message lands in exactly one route: its key's winning rule,
    ``'unrouted'`` without one, ``'invalid'`` when the payload is not a JSON
    object. Rules are a small table joined by key."""
    parsed = parse_events(topic, body, ["log_partition", "log_offset", body], only_objects=False)
    key_value = F.col("obj").getItem("key")
    with_key = parsed.withColumn("_key", F.when(is_json_string(key_value), key_value.cast("string")))
    routes = winning_routes(rules)
    joined = with_key.join(routes, with_key["_key"] == routes["event_key"], "left")
    route = (
        F.when(F.col("obj").isNull(), F.lit("invalid"))
        .when(F.col("route").isNull(), F.lit("unrouted"))
        .otherwise(F.col("route"))
    )
    return joined.select("log_partition", "log_offset", route.alias("route"), F.col(body))


def routes_over_time(rules: DataFrame, changes: DataFrame) -> DataFrame:
    """``event_key``, ``since``, ``until``, ``route``, ``rule_id`` and ``change_id``:
    the rule that wins for a key in each stretch of time, without overlaps.

    A change replaces its whole rule from ``changed_at`` on. ``until`` is null for
    the last stretch, and ``route`` is null where no enabled rule is left."""
    content = ["event_key", "route", "priority", "enabled"]
    first = rules.select(F.col("rule_id").cast("bigint").alias("rule_id"), F.lit("0001-01-01").cast("timestamp").alias("since"), *content,
                         F.lit(None).cast("bigint").alias("change_id"))
    later = changes.groupBy(F.col("rule_id").cast("bigint").alias("rule_id"), F.col("changed_at").alias("since")).agg(
        F.max_by(F.struct(*content, "change_id"), "change_id").alias("rule")).select("rule_id", "since", "rule.*")
    versions = first.unionByName(later).withColumn("until", F.lead("since").over(Window.partitionBy("rule_id").orderBy("since"))).where("enabled")
    marks = versions.select("event_key", F.explode(F.array("since", "until")).alias("at")).where("at is not null").distinct()
    holds = (F.col("since") <= F.col("at")) & (F.col("until").isNull() | (F.col("at") < F.col("until")))
    reached = marks.join(versions.withColumnRenamed("event_key", "of_key"), (F.col("event_key") == F.col("of_key")) & holds, "left")
    winner = F.max_by(F.struct("route", "rule_id", "change_id"), F.struct("priority", -F.col("rule_id")))
    stretches = reached.groupBy("event_key", F.col("at")).agg(F.when(F.count("rule_id") > 0, winner).alias("winner"))
    return stretches.select("event_key", F.col("at").alias("since"), F.lead("at").over(Window.partitionBy("event_key").orderBy("at")).alias("until"), "winner.*")


def route_events_by_time(topic: DataFrame, rules: DataFrame, changes: DataFrame, body: str = "payload") -> DataFrame:
    """Like ``route_events``, by the rules in force at each message's ``log_time``,
    with the winning rule and the change that made it so."""
    parsed = parse_events(topic, body, ["log_partition", "log_offset", "log_time", body], only_objects=False)
    key_value = F.col("obj").getItem("key")
    with_key = parsed.withColumn("_key", F.when(is_json_string(key_value), key_value.cast("string")))
    then = (F.col("since") <= F.col("log_time")) & (F.col("until").isNull() | (F.col("log_time") < F.col("until")))
    joined = with_key.join(routes_over_time(rules, changes), (F.col("_key") == F.col("event_key")) & then, "left")
    route = F.when(F.col("obj").isNull(), F.lit("invalid")).otherwise(F.coalesce("route", F.lit("unrouted")))
    return joined.select("log_partition", "log_offset", route.alias("route"), "rule_id", "change_id", body)


def field_names(events: DataFrame) -> list[str]:
    """Distinct top-level field names, found by a distributed distinct. They
    are the wide table's schema, so the driver needs them all."""
    names = events.select(F.explode(F.map_keys("obj")).alias("name")).distinct()
    return sorted(r["name"] for r in names.collect())


def column_names(names: list[str], keep: list[str]) -> list[str]:
    """A column name for each field name. Column names don't depend on
    case, so of names that differ only in case, or equal a ``keep`` column, the
    later ones get the suffix ``_2``, ``_3`` and so on."""
    taken, columns = {c.lower() for c in keep}, []
    for name in names:
        column, number = name, 1
        while column.lower() in taken:
            number += 1
            column = f"{name}_{number}"
        taken.add(column.lower())
        columns.append(column)
    return columns


def wide_columns(events: DataFrame, names: list[str], keep: list[str] | None = None) -> DataFrame:
    """One text column per field name in ``names``, called as ``column_names`` says."""
    keep = list(keep or ["log_partition", "log_offset"])
    fields = [value_text(F.col("obj").getItem(name)).alias(column) for name, column in zip(names, column_names(names, keep), strict=True)]
    return events.select(*keep, *fields)
