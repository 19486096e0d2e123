"""Click metrics: skew-proof aggregates, event-time windows, day-so-far
dashboards, funnels, replays and keyed running totals.

Counting jobs count each message (log_partition, log_offset) once; distinct
users are exact. Hot users and sites (one user holds about a tenth of all
lines) are spread by salting or by pre-aggregating on the counted value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwell.functions.timefmt import epoch_millis_to_timestamp
from clickwell.plans import expected_sql as _sql
from clickwell.operators import aggregates, logs, periods, watermarks, windows
from clickwell.operators.aggregates import Measure
from clickwell.plans.access_log import POSITION, click_events, unique_click_events, wide_click_events
from clickwell.session import ensure_utc, materialize, run_dir
from clickwell.sources.topics import midnight_utc, read_table, read_topic, read_topic_stream, replay_from
from clickwell.streaming import runner
from clickwell.streaming.sinks import SeenMessages, batch_table_output, read_batch_table


def salted_two_phase_agg(spark: SparkSession, data_dir: str, buckets: int = 64) -> DataFrame:
    """Per user: events, first and last ts, mean latitude, aggregated by
    (user, salt) and then by user; equal to a plain aggregation."""
    events = unique_click_events(spark, data_dir)
    measures: list[Measure] = [
        aggregates.row_count("events"),
        aggregates.minimum("ts", "min_ts"),
        aggregates.maximum("ts", "max_ts"),
        aggregates.mean("latitude", "mean_latitude"),
    ]
    return aggregates.salted_aggregate(events, ["userId"], measures, salt_by=POSITION, buckets=buckets)


def daily_distinct_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users per site and day; the distinct step is split by
    user so hot sites and users spread over many tasks."""
    events = click_events(spark, data_dir).withColumn("day", F.substring("tss", 1, 10))
    counted = aggregates.distinct_count(events, ["day", "siteId"], "userId", "uv")
    return counted.select("day", "siteId", "uv")


def daily_distinct_stream(spark: SparkSession, data_dir: str, disorder: str = "3 minutes",
                          live: bool = False, interval: str = "1 second", work: str | None = None) -> DataFrame:
    """Streaming form of the exact daily distinct users per site. Streams
    cannot count distinct values directly, so the first windowed aggregation
    keeps one row per (day, site, user) — its state is keyed by the user too,
    which spreads hot sites — and the chained second one counts users per
    (day, site); each day is written once its window closes."""
    ensure_utc(spark)
    work = work or run_dir(spark, "daily_distinct_stream")
    stream = read_topic_stream(spark, data_dir, "access_lines")
    events = logs.typed_click_events(stream)
    timed = windows.with_event_time(events, "ts", "event_time").withWatermark("event_time", disorder)
    per_user = timed.groupBy(F.window("event_time", "1 day").alias("window"), "siteId", "userId").agg(
        F.count(F.lit(1)).alias("_n"))
    per_site = per_user.groupBy(F.window(F.window_time("window"), "1 day").alias("window"), "siteId").agg(
        F.count("userId").alias("uv"))
    rows = per_site.select(F.date_format("window.start", "yyyy-MM-dd").alias("day"), "siteId", "uv")
    out = f"{work}/days"
    runner.run(rows.writeStream.outputMode("append").format("parquet").option("path", out),
               f"{work}/checkpoint", runner.live_or_replay(live, interval))
    return spark.read.schema(rows.schema).parquet(out)


def period_active_users(spark: SparkSession, data_dir: str, longest: int = 31, work: str | None = None) -> DataFrame:
    """Exact distinct users per site and period of up to ``longest`` days.

    The log is read once, to write each day's bitmaps to ``day_summaries`` in the
    run's folder; all periods are counted from those, as is any longer one with
    ``periods.active_users``."""
    work = work or run_dir(spark, "period_active_users")
    events = click_events(spark, data_dir).where("ts is not null").withColumn("day", F.substring("tss", 1, 10))
    summaries = periods.day_summaries(events)
    summaries.write.mode("overwrite").partitionBy("day").parquet(f"{work}/day_summaries")
    return periods.all_periods(spark.read.schema(summaries.schema).parquet(f"{work}/day_summaries"), longest)


def second_preaggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per site and minute, reduced first to one-second partials."""
    events = unique_click_events(spark, data_dir).where(F.col("ts").isNotNull())
    seconds = aggregates.preaggregate(events, ["siteId"], "ts", 1000)
    minute = (F.floor(F.col("_step") / F.lit(60_000)) * F.lit(60_000)).cast("bigint")
    per_minute = seconds.groupBy("siteId", minute.alias("_minute")).agg(F.sum("_n").cast("bigint").alias("events"))
    return per_minute.select("siteId", epoch_millis_to_timestamp(F.col("_minute")).alias("minute"), "events")


def second_preaggregation_stream(spark: SparkSession, data_dir: str, disorder: str = "3 minutes",
                                 live: bool = False, interval: str = "1 second", work: str | None = None) -> DataFrame:
    """Streaming form: one-second partial counts per site, rolled up into
    minutes by a chained windowed aggregation in append mode; each minute is
    written once its window closes under the event-time watermark."""
    ensure_utc(spark)
    work = work or run_dir(spark, "second_preaggregation_stream")
    stream = read_topic_stream(spark, data_dir, "access_lines")
    events = logs.typed_click_events(stream, keep=["log_partition", "log_offset"])
    timed = windows.with_event_time(events, "ts", "event_time").withWatermark("event_time", disorder)
    unique = timed.dropDuplicatesWithinWatermark(POSITION)
    seconds = unique.groupBy(F.window("event_time", "1 second").alias("window"), "siteId").agg(
        F.count(F.lit(1)).alias("_n"))
    minutes = seconds.groupBy(F.window(F.window_time("window"), "1 minute").alias("window"), "siteId").agg(
        F.sum("_n").cast("bigint").alias("events"))
    rows = minutes.select("siteId", F.col("window.start").alias("minute"), "events")
    out = f"{work}/minutes"
    runner.run(rows.writeStream.outputMode("append").format("parquet").option("path", out),
               f"{work}/checkpoint", runner.live_or_replay(live, interval))
    return spark.read.schema(rows.schema).parquet(out)


def tumbling_window_counts(spark: SparkSession, data_dir: str, size: str = "10 minutes", disorder_ms: int = 180_000,
                           work: str | None = None) -> DataFrame:
    """Events and distinct users per event type in fixed event-time windows,
    untyped ('') events filtered out first. Late rows count: this is the
    result once every window has closed. How many rows arrived after their
    window closed, ``disorder_ms`` behind the newest event, is written to
    ``late_report`` in the run's folder."""
    work = work or run_dir(spark, "tumbling_window_counts")
    arrival = ["log_time", *POSITION]
    events = logs.dedupe_messages(click_events(spark, data_dir, keep=arrival)).where((F.col("eventType") != "") & F.col("ts").isNotNull())
    tagged = materialize(windows.windowed(events.select(*arrival, "ts", "eventType", "userId"), size))
    marked = watermarks.with_arrival_watermark(tagged, "ts", arrival, disorder_ms)
    closed = F.count_if(F.unix_millis("window_end") <= F.col("watermark"))
    marked.agg(closed.alias("rows_after_close")).write.mode("overwrite").json(f"{work}/late_report")
    counted = aggregates.count_and_distinct(tagged, ["window_start", "window_end", "eventType"], "userId",
                                            "events", "users")
    return counted.select("window_start", "window_end", "eventType", "events", "users")


def tumbling_window_stream(spark: SparkSession, data_dir: str, size: str = "10 minutes",
                           disorder: str = "3 minutes", live: bool = False, interval: str = "1 second",
                           work: str | None = None) -> DataFrame:
    """Streaming tumbling-window counts: windows close when the event-time
    watermark (largest event time minus ``disorder``) passes their end, each
    closed window is written once (append mode), and rows arriving after
    their window closed are dropped and counted in the run's late report.

    Distinct users per window come from a chained windowed aggregation: per
    (window, event type, user) first, then per (window, event type).
    """
    ensure_utc(spark)
    work = work or run_dir(spark, "tumbling_window_stream")
    stream = read_topic_stream(spark, data_dir, "access_lines")
    events = logs.typed_click_events(stream, keep=["log_partition", "log_offset"]).where(F.col("eventType") != "")
    timed = windows.with_event_time(events, "ts", "event_time").withWatermark("event_time", disorder)
    unique = timed.dropDuplicatesWithinWatermark(POSITION)
    per_user = unique.groupBy(F.window("event_time", size).alias("window"), "eventType", "userId").agg(
        F.count(F.lit(1)).alias("_n"))
    per_window = per_user.groupBy(F.window(F.window_time("window"), size).alias("window"), "eventType").agg(
        F.sum("_n").cast("bigint").alias("events"), F.count("userId").alias("users"))
    rows = per_window.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                             "eventType", "events", "users")
    out = f"{work}/windows"
    query = runner.run(rows.writeStream.outputMode("append").format("parquet").option("path", out),
                       f"{work}/checkpoint", runner.live_or_replay(live, interval))
    if not live:
        late = runner.rows_dropped_by_watermark(query)
        spark.createDataFrame([(late,)], "rows_dropped_as_late BIGINT").coalesce(1).write.mode("overwrite").json(
            f"{work}/late_report")
    return spark.read.schema(rows.schema).parquet(out)


def sliding_window_counts(spark: SparkSession, data_dir: str, size: str = "1 hour", slide: str = "10 minutes") -> DataFrame:
    """Events per site over overlapping windows (each row in every window
    that contains it)."""
    events = unique_click_events(spark, data_dir)
    seconds = aggregates.preaggregate(events.where(F.col("ts").isNotNull()), ["siteId"], "ts", 1000, "ts")
    tagged = windows.windowed(seconds, size, slide)
    counted = tagged.groupBy("window_start", "window_end", "siteId").agg(F.sum("_n").cast("bigint").alias("events"))
    return counted.select("window_start", "window_end", "siteId", "events")


def sliding_window_stream(spark: SparkSession, data_dir: str, size: str = "1 hour", slide: str = "10 minutes",
                          disorder: str = "3 minutes", live: bool = False, interval: str = "1 second",
                          work: str | None = None) -> DataFrame:
    """Streaming sliding-window counts per site: each message counted once in
    every window containing it, each window written once it closes under the
    event-time watermark."""
    ensure_utc(spark)
    work = work or run_dir(spark, "sliding_window_stream")
    stream = read_topic_stream(spark, data_dir, "access_lines")
    events = logs.typed_click_events(stream, keep=["log_partition", "log_offset"])
    timed = windows.with_event_time(events, "ts", "event_time").withWatermark("event_time", disorder)
    unique = timed.dropDuplicatesWithinWatermark(POSITION)
    counted = unique.groupBy(F.window("event_time", size, slide).alias("window"), "siteId").agg(
        F.count(F.lit(1)).alias("events"))
    rows = counted.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                          "siteId", "events")
    out = f"{work}/windows"
    runner.run(rows.writeStream.outputMode("append").format("parquet").option("path", out),
               f"{work}/checkpoint", runner.live_or_replay(live, interval))
    return spark.read.schema(rows.schema).parquet(out)


def cumulative_day_totals(spark: SparkSession, data_dir: str, step_minutes: int = 10) -> DataFrame:
    """Day-so-far page views and distinct users per site at every step."""
    events = unique_click_events(spark, data_dir)
    return windows.day_so_far(events, ["siteId"], "userId", "ts", step_minutes)


def changed_only_window_emit(spark: SparkSession, data_dir: str, step_minutes: int = 10, serving: str | None = None) -> DataFrame:
    """Write to the serving table only the day-so-far rows whose pv or uv
    changed since the previous step; returns the table's rows."""
    serving = serving or f"{run_dir(spark, 'changed_only_window_emit')}/serving"
    totals = cumulative_day_totals(spark, data_dir, step_minutes)
    changed = windows.changed_only(totals, ["day", "siteId"], "step_end", ["pv", "uv"])
    changed.write.mode("overwrite").parquet(serving)
    return spark.read.schema(changed.schema).parquet(serving)


def zone_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily page views and distinct users per sales zone."""
    events = unique_click_events(spark, data_dir)
    sites = read_table(spark, data_dir, "site_zones").select("site_id", "zone_name")
    zoned = events.join(sites, events["siteId"].try_cast("int") == sites["site_id"], "left")
    zoned = zoned.withColumn("day", F.substring("tss", 1, 10))
    counted = aggregates.count_and_distinct(zoned, ["day", "zone_name"], "userId", "pv", "uv")
    return counted.select("day", "zone_name", "pv", "uv")


def sharer_reach_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sharing user: messages through their links and distinct visitors."""
    events = unique_click_events(spark, data_dir).where(
        F.col("shareUserId").isNotNull() & (F.col("shareUserId") != 0)
    )
    return aggregates.count_and_distinct(events, ["shareUserId"], "userId", "events", "reached_users")


def search_term_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches per decoded search term and day (profile B events)."""
    wide = logs.dedupe_messages(wide_click_events(spark, data_dir, keep=POSITION))
    searches = wide.where(F.col("searchTag").isNotNull() & (F.col("searchTag") != ""))
    counted = searches.groupBy(F.col("tssDay").alias("day"), "searchTag").agg(F.count(F.lit(1)).alias("searches"))
    return counted


def event_type_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily view, click, order and pay counts per site."""
    events = unique_click_events(spark, data_dir).withColumn("day", F.substring("tss", 1, 10))

    def count_of(kind: str):
        return F.count_if(F.col("eventType") == kind).cast("bigint")

    return events.groupBy("day", "siteId").agg(
        count_of("view").alias("views"), count_of("click").alias("clicks"),
        count_of("order").alias("orders"), count_of("pay").alias("pays"),
    )


def daily_site_figures(events: DataFrame, day: str) -> DataFrame:
    """pv and uv per site for one day of events (each message counted once)."""
    of_day = events.where(F.col("tss").startswith(day))
    counted = aggregates.count_and_distinct(of_day, ["siteId"], "userId", "pv", "uv")
    return counted.select(F.lit(day).alias("day"), "siteId", "pv", "uv")


def midnight_replay_repair(spark: SparkSession, data_dir: str, day: str = "2026-03-04",
                           figures_table: str | None = None) -> DataFrame:
    """Recompute one day's figures by re-reading the log from midnight UTC of
    ``day`` (a fresh read; the time filter reaches the Parquet scan) and
    overwrite only that day's partition of the daily figures table."""
    ensure_utc(spark)
    target = figures_table or f"{run_dir(spark, 'midnight_replay_repair')}/daily_figures"
    lines = replay_from(read_topic(spark, data_dir, "access_lines"), midnight_utc(day))
    events = logs.dedupe_messages(logs.typed_click_events(lines, keep=POSITION))
    figures = daily_site_figures(events, day)
    # The day's own folder is overwritten, so a day left without events is emptied.
    figures.drop("day").write.mode("overwrite").parquet(f"{target}/day={day}")
    stored = spark.read.schema(figures.schema).parquet(target)
    return stored.where(F.col("day").cast("string") == day).select(
        F.col("day").cast("string").alias("day"), "siteId", "pv", "uv"
    )


def running_keyed_totals(spark: SparkSession, data_dir: str, live: bool = False, interval: str = "1 second",
                         work: str | None = None) -> DataFrame:
    """Continuously updated events and last ts per (site, event type).

    Each micro-batch is reduced to one increment per key that it touches, and
    stores those; the totals are their sums. With ``live`` the
    query keeps running on a processing-time trigger (``interval``, one
    second by default); otherwise it processes what is available and stops.
    Re-delivered messages count once, and late partitions count in full.
    """
    ensure_utc(spark)
    work = work or run_dir(spark, "running_keyed_totals")
    stream, store = read_topic_stream(spark, data_dir, "access_lines"), batch_table_output(f"{work}/increments")

    def add(rows: DataFrame, batch_id: int) -> None:
        store(logs.typed_click_events(rows).groupBy("siteId", "eventType").agg(
            F.count(F.lit(1)).alias("events"), F.max("ts").alias("last_ts")), batch_id)

    seen = SeenMessages(f"{work}/seen")
    runner.run(stream.writeStream.foreachBatch(seen.once(add)), f"{work}/checkpoint", runner.live_or_replay(live, interval))
    stored = read_batch_table(spark, f"{work}/increments", "siteId BIGINT, eventType STRING, events BIGINT, last_ts BIGINT")
    return stored.groupBy("siteId", "eventType").agg(F.sum("events").alias("events"), F.max("last_ts").alias("last_ts"))


def keyed_upsert_sink(spark: SparkSession, data_dir: str, trigger: dict | None = None,
                      work: str | None = None) -> DataFrame:
    """Per-user running message count and last ts. Each micro-batch stores what
    it adds for its own users under its id, so a replayed batch replaces itself;
    readers see one row per user with its newest values."""
    ensure_utc(spark)
    work = work or run_dir(spark, "keyed_upsert_sink")
    stream, store = read_topic_stream(spark, data_dir, "access_lines"), batch_table_output(f"{work}/increments")

    def add(rows: DataFrame, batch_id: int) -> None:
        store(logs.typed_click_events(rows).where(F.col("userId").isNotNull()).groupBy("userId").agg(
            F.count(F.lit(1)).alias("event_count"), F.max("ts").alias("last_ts")), batch_id)

    runner.run(stream.writeStream.foreachBatch(SeenMessages(f"{work}/seen").once(add)), f"{work}/checkpoint", trigger)
    stored = read_batch_table(spark, f"{work}/increments", "userId BIGINT, event_count BIGINT, last_ts BIGINT")
    return stored.groupBy("userId").agg(F.sum("event_count").alias("event_count"), F.max("last_ts").alias("last_ts"))


def key_partitioned_ordering(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Click events hash-partitioned by site into ``n`` partitions, each site's
    rows in ts order inside its partition. Co-location is the point, so a hot
    site fills its partition alone; the sort within partitions spills to disk
    rather than holding the site in memory."""
    events = click_events(spark, data_dir)
    return events.repartition(n, "siteId").sortWithinPartitions("siteId", "ts")


def rebalance_skewed_input(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """The raw lines spread round-robin over ``n`` partitions of equal size."""
    return read_table(spark, data_dir, "access_lines").repartition(n)


def running_totals_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the running totals over the whole table."""
    events = unique_click_events(spark, data_dir)
    return events.groupBy("siteId", "eventType").agg(F.count(F.lit(1)).alias("events"), F.max("ts").alias("last_ts"))


# Expected results of the jobs above, stated as DuckDB SQL.
_EVENTS = _sql.CLICK_EVENTS_CTE

USER_STATS_SQL = _EVENTS + """SELECT userId, count(*) AS events, min(ts) AS min_ts, max(ts) AS max_ts,
       avg(latitude) AS mean_latitude
FROM unique_click_events GROUP BY userId"""

DAILY_SITE_UV_SQL = _EVENTS + """SELECT substr(tss, 1, 10) AS day, siteId, count(DISTINCT userId) AS uv
FROM click_events GROUP BY ALL"""

MINUTE_COUNTS_SQL = _EVENTS + """SELECT siteId, make_timestamp((ts // 60000) * 60000 * 1000) AS minute, count(*) AS events
FROM unique_click_events WHERE ts IS NOT NULL GROUP BY ALL"""

TUMBLING_COUNTS_SQL = _EVENTS + """SELECT make_timestamp((ts // 600000) * 600000 * 1000) AS window_start,
       make_timestamp((ts // 600000 + 1) * 600000 * 1000) AS window_end,
       eventType, count(*) AS events, count(DISTINCT userId) AS users
FROM unique_click_events WHERE eventType <> '' AND ts IS NOT NULL GROUP BY ALL"""

SLIDING_COUNTS_SQL = _EVENTS + """, _w AS (
  SELECT siteId, unnest(range(ts // 600000 - 5, ts // 600000 + 1)) AS _k FROM unique_click_events WHERE ts IS NOT NULL
)
SELECT make_timestamp(_k * 600000 * 1000) AS window_start, make_timestamp((_k * 600000 + 3600000) * 1000) AS window_end,
       siteId, count(*) AS events
FROM _w GROUP BY ALL"""

DAY_SO_FAR_SQL = _EVENTS + """, _s AS (
  SELECT siteId, userId, (ts // 86400000) * 86400000 AS _d, (ts - (ts // 86400000) * 86400000) // 600000 + 1 AS _k
  FROM unique_click_events WHERE ts IS NOT NULL
), _steps AS (
  SELECT _d, siteId, _k, count(*) AS _pv, 0 AS _nu FROM _s GROUP BY ALL
  UNION ALL
  SELECT _d, siteId, _k, 0, count(*) FROM (
    SELECT _d, siteId, userId, min(_k) AS _k FROM _s WHERE userId IS NOT NULL GROUP BY ALL) GROUP BY ALL
  UNION ALL
  SELECT _d, siteId, unnest(range(min(_k), 145)), 0, 0 FROM _s GROUP BY _d, siteId
), _filled AS (
  SELECT _d, siteId, _k, sum(_pv) AS _pv, sum(_nu) AS _nu FROM _steps GROUP BY ALL
), day_so_far AS (
  SELECT strftime(make_timestamp(_d * 1000), '%Y-%m-%d') AS day, siteId,
         make_timestamp((_d + _k * 600000) * 1000) AS step_end,
         CAST(sum(_pv) OVER w AS BIGINT) AS pv, CAST(sum(_nu) OVER w AS BIGINT) AS uv
  FROM _filled
  WINDOW w AS (PARTITION BY _d, siteId ORDER BY _k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
"""

CUMULATIVE_TOTALS_SQL = DAY_SO_FAR_SQL + "SELECT day, siteId, step_end, pv, uv FROM day_so_far"

CHANGED_TOTALS_SQL = DAY_SO_FAR_SQL + """SELECT day, siteId, step_end, pv, uv FROM day_so_far
WINDOW w AS (PARTITION BY day, siteId ORDER BY step_end)
QUALIFY lag(pv) OVER w IS NULL OR lag(pv) OVER w <> pv OR lag(uv) OVER w <> uv"""

ZONE_ACTIVITY_SQL = _EVENTS + """SELECT substr(e.tss, 1, 10) AS day, s.zone_name, count(*) AS pv, count(DISTINCT e.userId) AS uv
FROM unique_click_events e LEFT JOIN site_zones s ON s.site_id = TRY_CAST(e.siteId AS INTEGER)
GROUP BY ALL"""

SHARER_REACH_SQL = _EVENTS + """SELECT shareUserId, count(*) AS events, count(DISTINCT userId) AS reached_users
FROM unique_click_events WHERE shareUserId IS NOT NULL AND shareUserId <> 0 GROUP BY shareUserId"""

FUNNEL_SQL = _EVENTS + """SELECT substr(tss, 1, 10) AS day, siteId,
  count(*) FILTER (WHERE eventType = 'view') AS views, count(*) FILTER (WHERE eventType = 'click') AS clicks,
  count(*) FILTER (WHERE eventType = 'order') AS orders, count(*) FILTER (WHERE eventType = 'pay') AS pays
FROM unique_click_events GROUP BY ALL"""

REPLAYED_DAY_SQL = _sql.click_events_cte("timezone('UTC', log_time) >= TIMESTAMP '2026-03-04 00:00:00'") + """
SELECT '2026-03-04' AS day, siteId, count(*) AS pv, count(DISTINCT userId) AS uv
FROM unique_click_events WHERE starts_with(tss, '2026-03-04') GROUP BY siteId"""

USER_TOTALS_SQL = _EVENTS + """SELECT userId, count(*) AS event_count, max(ts) AS last_ts
FROM unique_click_events WHERE userId IS NOT NULL GROUP BY userId"""

SITE_TYPE_TOTALS_SQL = _EVENTS + """SELECT siteId, eventType, count(*) AS events, max(ts) AS last_ts
FROM unique_click_events GROUP BY ALL"""

ALL_CLICK_EVENTS_SQL = _EVENTS + f"SELECT {_sql.TYPED} FROM click_events"

ALL_LINES_SQL = """SELECT log_partition, log_offset, timezone('UTC', log_time) AS log_time, line FROM access_lines"""

PERIOD_USERS_SQL = f"""{_sql.CLICK_EVENTS_CTE}, _days AS (
  SELECT DISTINCT siteId, userId, tss[1:10] AS day FROM click_events WHERE ts IS NOT NULL
), _site_days AS (SELECT DISTINCT siteId, day FROM _days)
SELECT f.siteId, f.day AS first_day, l.day AS last_day, count(DISTINCT d.userId) AS uv
FROM _site_days f JOIN _site_days l ON l.siteId IS NOT DISTINCT FROM f.siteId AND l.day >= f.day AND l.day::DATE - f.day::DATE < 31
JOIN _days d ON d.siteId IS NOT DISTINCT FROM f.siteId AND d.day BETWEEN f.day AND l.day
GROUP BY ALL"""
