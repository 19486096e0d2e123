"""Access-log jobs: raw lines -> fields, kept lines, parameter maps, typed
click events (profile A), wide click events (profile B), rejects, lateness.

Every job takes the session and the folder holding the tables, reads
``access_lines`` (and dimensions where needed) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwell.functions.querystring import register_query_params_function
from clickwell.plans import expected_sql as _sql
from clickwell.operators import logs, watermarks
from clickwell.operators.aggregates import hot_keys
from clickwell.session import ensure_utc, materialize, run_dir
from clickwell.sources.topics import read_topic, read_topic_stream, spread
from clickwell.streaming import runner
from clickwell.streaming.sinks import console_output, json_messages

POSITION = ["log_partition", "log_offset"]


def access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, data_dir, "access_lines")


def click_events(spark: SparkSession, data_dir: str, host: str = logs.DEFAULT_HOST,
                 keep: list[str] | None = None) -> DataFrame:
    """Typed click events (profile A) with ``keep`` position columns first."""
    ensure_utc(spark)
    return logs.typed_click_events(access_lines(spark, data_dir), host, keep)


def unique_click_events(spark: SparkSession, data_dir: str, host: str = logs.DEFAULT_HOST) -> DataFrame:
    """Typed click events counting each message (log_partition, log_offset) once."""
    return logs.dedupe_messages(click_events(spark, data_dir, host, POSITION))


def log_field_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw line split into its fields after deleting every '%'."""
    return logs.log_field_split(access_lines(spark, data_dir))


def log_noise_filter(spark: SparkSession, data_dir: str, host: str = logs.DEFAULT_HOST) -> DataFrame:
    """Only genuine tracking requests, the table's four columns unchanged."""
    return logs.keep_tracking_lines(access_lines(spark, data_dir), host)


def log_parse_rejects(spark: SparkSession, data_dir: str, host: str = logs.DEFAULT_HOST, quarantine: str | None = None) -> DataFrame:
    """Write every dropped line, with the first cleaning rule it fails, to the
    quarantine table; returns the table's rows."""
    quarantine = quarantine or f"{run_dir(spark, 'log_parse_rejects')}/quarantine"
    rejected = logs.rejected_lines(access_lines(spark, data_dir), host)
    rejected.write.mode("overwrite").parquet(quarantine)
    return spark.read.schema(rejected.schema).parquet(quarantine)


def query_param_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decoded tracking-parameter map of every line with 15 or more fields."""
    return logs.query_param_map(access_lines(spark, data_dir))


def query_param_long_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tracking parameter, each query string parsed once."""
    return logs.query_param_rows(logs.query_param_map(access_lines(spark, data_dir)))


def typed_click_events(spark: SparkSession, data_dir: str, host: str = logs.DEFAULT_HOST) -> DataFrame:
    """Twenty typed columns per kept line (profile A); absent numbers are 0."""
    return click_events(spark, data_dir, host)


def wide_click_events(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    ensure_utc(spark)
    return logs.wide_click_events(access_lines(spark, data_dir), keep)


def access_log_wide_decode(spark: SparkSession, data_dir: str, console_rows: int | None = None,
                           trigger: dict | None = None, work: str | None = None) -> DataFrame:
    """Profile B as a stream: read from the earliest offset (this query only),
    skip malformed lines, stamp processing time, print to the console.

    Each micro-batch is decoded once (spread over the cores when it arrives in
    few partitions) into the run's result table, and printed from there: every
    row on the executors, or ``console_rows`` rows on the driver's console.
    """
    ensure_utc(spark)
    work = work or run_dir(spark, "access_log_wide_decode")
    stream = read_topic_stream(spark, data_dir, "access_lines", start="earliest")

    def deliver(batch: DataFrame, batch_id: int) -> None:
        rows = f"{work}/rows/batch_id={batch_id}"
        logs.wide_click_events(spread(batch)).write.mode("overwrite").parquet(rows)
        console_output(console_rows)(spark.read.parquet(rows), 0)

    runner.run(stream.writeStream.foreachBatch(deliver), f"{work}/checkpoint", trigger)
    return spark.read.parquet(f"{work}/rows").select(*logs.WIDE_COLUMNS)


def access_log_dwd_etl(spark: SparkSession, data_dir: str, host: str = logs.DEFAULT_HOST, writers: int = 4,
                       output: str | None = None, trigger: dict | None = None, work: str | None = None) -> DataFrame:
    """Raw log stream -> cleaned click events -> one JSON message per event
    with its site and user, written round-robin by ``writers`` writers.

    The target takes (siteId, userId) by name. Each micro-batch writes its
    messages into its own folder of the target, replacing it when the batch
    is replayed; the job is stateless (no keyed state to expire) and resumes
    from its checkpoint. Returns the published messages decoded back into
    columns.
    """
    ensure_utc(spark)
    work = work or run_dir(spark, "access_log_dwd_etl")
    target = output or f"{work}/messages"
    stream = read_topic_stream(spark, data_dir, "access_lines", start="earliest")

    def publish(batch: DataFrame, batch_id: int) -> None:
        events = logs.typed_click_events(spread(batch), host)
        messages = json_messages(events.select("siteId", "userId")).repartition(writers)
        messages.write.mode("overwrite").text(f"{target}/batch_id={batch_id}")

    runner.run(stream.writeStream.foreachBatch(publish), f"{work}/checkpoint", trigger)
    published = spark.read.text(target)
    decoded = published.select(F.from_json("value", "siteId BIGINT, userId BIGINT").alias("m"))
    return decoded.select("m.siteId", "m.userId")


def sql_param_map_function(spark: SparkSession, data_dir: str, function_name: str = "split_query_params",
                           table_name: str = "access_log_fields") -> DataFrame:
    """Register the query-string decoder as a SQL function and the delimited
    log as a SQL table, then decode from SQL."""
    register_query_params_function(spark, function_name)
    logs.delimited_log_table(access_lines(spark, data_dir)).createOrReplaceTempView(table_name)
    return spark.sql(
        f"SELECT msec, query_string, {function_name}(replace(query_string, '%', '')) AS params FROM {table_name}"
    )


def late_row_watermark(spark: SparkSession, data_dir: str, delay_ms: int = 180_000, work: str | None = None) -> DataFrame:
    """Rows that arrive behind a three-minute event-time watermark.

    The run's folder gets their number (``late_report``) and all other rows
    (``on_time``), which event-time jobs read so that late rows stay out."""
    work = work or run_dir(spark, "late_row_watermark")
    timed = watermarks.access_log_event_millis(access_lines(spark, data_dir))
    marked = materialize(watermarks.with_arrival_watermark(timed, "event_ms", ["log_time", *POSITION], delay_ms, name="watermark_ms"))
    is_late = F.coalesce(F.col("event_ms") < F.col("watermark_ms"), F.lit(False))
    late = marked.where(is_late)
    late.agg(F.count("*").alias("late_rows")).write.mode("overwrite").json(f"{work}/late_report")
    marked.where(~is_late).drop("watermark_ms").write.mode("overwrite").parquet(f"{work}/on_time")
    return late.select("log_partition", "log_offset", "log_time", "event_ms", "watermark_ms")


def hot_key_detection(spark: SparkSession, data_dir: str, columns: tuple[str, ...] = ("userId", "siteId"),
                      threshold: float = 0.05) -> DataFrame:
    """Key values holding at least ``threshold`` of the click events."""
    return hot_keys(click_events(spark, data_dir), list(columns), threshold)


# Expected results of the jobs above, stated as DuckDB SQL.

LOG_FIELDS_SQL = f"WITH {_sql.fields_cte()} SELECT log_partition, log_offset, fields FROM _fielded"

KEPT_LINES_SQL = f"""WITH {_sql.fields_cte()}
SELECT log_partition, log_offset, timezone('UTC', log_time) AS log_time, line FROM _fielded
WHERE {_sql.KEPT_CONDITION}"""

REJECTED_LINES_SQL = f"""WITH {_sql.fields_cte()}
SELECT log_partition, log_offset,
  CASE WHEN len(fields) < 15 THEN 'short'
       WHEN starts_with(fields[1], '127.0.0.1') THEN 'loopback'
       WHEN fields[2] <> '{_sql.HOST}' THEN 'host'
       WHEN fields[6] IN ('HEAD / HTTP/1.0', 'GET / HTTP/1.0') THEN 'health_check'
       WHEN starts_with(fields[6], 'OPTIONS') THEN 'options'
       ELSE 'empty_query' END AS reason,
  line
FROM _fielded WHERE NOT ({_sql.KEPT_CONDITION})
UNION ALL
SELECT log_partition, log_offset, 'null' AS reason, line FROM access_lines WHERE line IS NULL"""

TYPED_CLICK_EVENTS_SQL = _sql.CLICK_EVENTS_CTE + f"SELECT {_sql.TYPED} FROM click_events"

PUBLISHED_SITE_USER_SQL = _sql.CLICK_EVENTS_CTE + "SELECT siteId, userId FROM click_events"

LATE_ROWS_SQL = r"""WITH _t AS (
  SELECT log_partition, log_offset, timezone('UTC', log_time) AS log_time, string_split(line, '|')[5] AS _m
  FROM access_lines WHERE line IS NOT NULL
), _v AS (
  SELECT log_partition, log_offset, log_time, CAST(replace(_m, '.', '') AS BIGINT) AS event_ms
  FROM _t WHERE regexp_full_match(_m, '[0-9]+\.[0-9]{3}')
), _k AS (
  SELECT log_time, log_partition, log_offset, max(event_ms) AS _e FROM _v GROUP BY ALL
), _w AS (
  SELECT *, max(_e) OVER (ORDER BY log_time, log_partition, log_offset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 180000 AS watermark_ms
  FROM _k
)
SELECT _v.log_partition, _v.log_offset, _v.log_time, _v.event_ms, _w.watermark_ms
FROM _v JOIN _w USING (log_time, log_partition, log_offset)
WHERE _v.event_ms < _w.watermark_ms"""

HOT_KEYS_SQL = _sql.CLICK_EVENTS_CTE + """, _stacked AS (
  SELECT 'userId' AS column_name, userId AS key_value FROM click_events
  UNION ALL SELECT 'siteId', siteId FROM click_events
), _total AS (SELECT count(*) AS n FROM click_events)
SELECT column_name, key_value, count(*) AS row_count, count(*) / (SELECT n FROM _total) AS share
FROM _stacked GROUP BY ALL HAVING count(*) / (SELECT n FROM _total) >= 0.05"""
