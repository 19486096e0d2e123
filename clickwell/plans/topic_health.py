"""Were messages lost, delivered twice, unreadable or late? A report per raw topic and day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwell.functions.jsonvals import field_bigint
from clickwell.operators.events import parse_events
from clickwell.operators.logs import raw_fields, split_fields
from clickwell.plans import expected_sql as _sql
from clickwell.session import ensure_utc
from clickwell.sources.topics import POSITION_COLUMNS, read_topic

#: Each JSON topic's body, and its field with the event time in epoch milliseconds.
JSON_TOPICS = {"app_events": ("payload", "ts"), "binlog_messages": ("message", "es"), "merch_records": ("payload", "binlog_ts")}


def _checked_lines(topic: DataFrame) -> DataFrame:
    time = F.get(raw_fields(F.col("line")), F.lit(4))
    millis = F.when(time.rlike(r"\A[0-9]+\.[0-9]{3}\z"), F.replace(time, F.lit("."), F.lit("")).try_cast("bigint"))
    readable = F.coalesce(F.size(split_fields(F.col("line"))) >= 15, F.lit(False)) & F.col("line").isNotNull()
    return topic.select(*POSITION_COLUMNS, "log_time", readable.alias("readable"), millis.alias("event_ms"))


def _checked_objects(topic: DataFrame, body: str, time: str) -> DataFrame:
    parsed = parse_events(topic, body, [*POSITION_COLUMNS, "log_time"], only_objects=False)
    return parsed.select(*POSITION_COLUMNS, "log_time", F.col("obj").isNotNull().alias("readable"), field_bigint(F.col("obj"), time).alias("event_ms"))


def daily_health(checked: DataFrame, late_millis: int = 180_000, run: int = 1 << 20) -> DataFrame:
    """Counts per day of the messages in ``checked`` (position, ``log_time``,
    ``readable`` and ``event_ms``, copies included).

    To find skipped offsets, each partition is cut into runs of ``run`` offsets, so
    that its messages are sorted in many tasks; a run's first message
    follows the last one of the run before."""
    messages = checked.groupBy(*POSITION_COLUMNS).agg(
        F.min("log_time").alias("log_time"), F.first("readable").alias("readable"), F.first("event_ms").alias("event_ms"), F.count("*").alias("rows"))
    messages = messages.withColumn("run", F.expr(f"log_offset div {run}"))
    runs = checked.groupBy("log_partition", F.expr(f"log_offset div {run}").alias("run")).agg(F.max("log_offset").alias("end"))
    runs = runs.select("log_partition", "run", F.lag("end").over(Window.partitionBy("log_partition").orderBy("run")).alias("end_before"))
    previous = F.coalesce(F.lag("log_offset").over(Window.partitionBy("log_partition", "run").orderBy("log_offset")), "end_before")
    followed = messages.join(runs, ["log_partition", "run"]).withColumn("skipped", F.col("log_offset") - previous - 1)

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")

    return followed.groupBy(F.to_date("log_time").alias("day")).agg(
        F.count("*").alias("messages"), total(F.col("rows") - 1).alias("copies"), total(F.col("skipped")).alias("missing"),
        F.count_if(~F.col("readable")).alias("unreadable"), F.count_if(F.unix_micros("log_time") > (F.col("event_ms").cast("decimal(38,0)") + late_millis) * 1000).alias("late"))


def topic_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, copies, missing offsets, unreadable bodies and messages more than
    three minutes late, per topic and UTC day."""
    ensure_utc(spark)
    checked = {"access_lines": _checked_lines(read_topic(spark, data_dir, "access_lines"))}
    checked |= {name: _checked_objects(read_topic(spark, data_dir, name), body, time) for name, (body, time) in JSON_TOPICS.items()}
    return reduce(DataFrame.unionByName, [daily_health(rows).select(F.lit(name).alias("topic"), "*") for name, rows in checked.items()])


def _object_topic_sql(name: str, body: str, time: str) -> str:
    is_object = f"coalesce(CASE WHEN json_valid({body}) THEN json_type({body}) = 'OBJECT' END, false)"
    millis = _sql.json_int(body, time)
    return f"SELECT '{name}' AS topic, log_partition, log_offset, log_time, {is_object} AS readable, CASE WHEN {is_object} THEN {millis} END AS event_ms FROM {name}"


# The report's expected result, stated as DuckDB SQL.
TOPIC_HEALTH_SQL = rf"""WITH _lines AS (
  SELECT 'access_lines' AS topic, log_partition, log_offset, log_time,
         coalesce(len(string_split(regexp_replace(replace(line, '%', ''), '\|+$', ''), '|')) >= 15, false) AS readable,
         CASE WHEN regexp_full_match(string_split(line, '|')[5], '[0-9]+\.[0-9]{{3}}') THEN TRY_CAST(replace(string_split(line, '|')[5], '.', '') AS BIGINT) END AS event_ms
  FROM access_lines
), _rows AS (SELECT * FROM _lines UNION ALL {" UNION ALL ".join(_object_topic_sql(name, *fields) for name, fields in JSON_TOPICS.items())}
), _m AS (
  SELECT topic, log_partition, log_offset, min(timezone('UTC', log_time)) AS log_time, any_value(readable) AS readable, any_value(event_ms) AS event_ms, count(*) AS n
  FROM _rows GROUP BY ALL
), _g AS (
  SELECT *, log_offset - lag(log_offset) OVER (PARTITION BY topic, log_partition ORDER BY log_offset) - 1 AS skipped FROM _m
)
SELECT topic, log_time::DATE AS day, count(*) AS messages, CAST(sum(n - 1) AS BIGINT) AS copies, CAST(coalesce(sum(skipped), 0) AS BIGINT) AS missing,
       count(*) FILTER (WHERE NOT readable) AS unreadable, count(*) FILTER (WHERE epoch_us(log_time) > (event_ms::HUGEINT + 180000) * 1000) AS late
FROM _g GROUP BY ALL"""
