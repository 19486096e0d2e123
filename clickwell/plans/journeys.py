"""What users do over time: visits, moves between offers, return on later days.

A single user may hold a large share of all events. Events are therefore
ordered within (user, hour) and only the hours' summaries are put in order per
user, so no task sorts all events of one user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwell.functions.timefmt import epoch_millis_to_timestamp
from clickwell.plans import expected_sql as _sql
from clickwell.plans.access_log import unique_click_events
from clickwell.plans.app_events import common_events
from clickwell.session import ensure_utc, materialize

HOUR_MS = 3_600_000
HALF_HOUR_MS = 1_800_000


def _known(column: str):
    return F.col(column).isNotNull() & (F.col(column) != 0)


def _with_hour(events: DataFrame) -> DataFrame:
    return events.where(F.col("ts").isNotNull()).withColumn("hour", F.floor(F.col("ts") / HOUR_MS))


def visits(events: DataFrame, gap_ms: int = HALF_HOUR_MS) -> DataFrame:
    """One row per visit: a user's events with at most ``gap_ms`` between
    neighbours. ``events`` are typed click events with their positions."""
    within = Window.partitionBy("userId", "hour").orderBy("ts")
    stepped = _with_hour(events).withColumn("pause", F.col("ts") - F.lag("ts").over(within))
    runs = stepped.withColumn("run", F.count_if(F.coalesce(F.col("pause") > gap_ms, F.lit(False))).over(within))
    parts = materialize(runs.groupBy("userId", "hour", "run", "grouponId").agg(
        F.min(F.struct("ts", "log_partition", "log_offset", "fromType")).alias("first"), F.max("ts").alias("end"),
        F.count("*").alias("events"), F.count_if(F.col("eventType") == "pay").alias("pays")))

    # A few rows per user and hour; runs on both sides of an hour's end may be one visit.
    along = Window.partitionBy("userId").orderBy("start")
    spans = parts.groupBy("userId", "hour", "run").agg(F.min("first.ts").alias("start"), F.max("end").alias("end"))
    spans = spans.withColumn("before", F.lag("end").over(along))
    opens = F.when(F.col("before").isNull() | (F.col("start") - F.col("before") > gap_ms), F.col("start"))
    spans = spans.withColumn("opens", opens).select(
        "userId", "hour", "run", F.last("opens", ignorenulls=True).over(along).alias("visit_start"))

    per_offer = parts.join(spans, ["userId", "hour", "run"]).groupBy("userId", "visit_start", "grouponId").agg(
        F.min("first").alias("first"), F.max("end").alias("end"), F.sum("events").alias("events"), F.sum("pays").alias("pays"))
    return per_offer.groupBy("userId", "visit_start").agg(
        F.max("end").alias("visit_end"), F.min("first")["fromType"].alias("entry_from"), F.sum("events").alias("events"),
        F.count_if(_known("grouponId")).alias("offers"), F.sum("pays").alias("pays"))


def user_visits(spark: SparkSession, data_dir: str, gap_ms: int = HALF_HOUR_MS) -> DataFrame:
    """Each user's visits: when, through which entrance, what was seen and paid."""
    return visits(unique_click_events(spark, data_dir).where(_known("userId")), gap_ms)


def offer_moves(events: DataFrame, gap_ms: int = HALF_HOUR_MS) -> DataFrame:
    """``userId``, ``grouponId`` and ``nextGrouponId`` for neighbouring events of
    a user on different offers, at most ``gap_ms`` apart."""
    event = F.struct("ts", "log_partition", "log_offset", "grouponId")
    staged = materialize(_with_hour(events).select("userId", "hour", event.alias("event")))
    within = Window.partitionBy("userId", "hour").orderBy("event")
    inside = staged.select("userId", F.lag("event").over(within).alias("a"), F.col("event").alias("b"))
    # The last event of one hour and the first of the user's next active hour are neighbours too.
    ends = staged.groupBy("userId", "hour").agg(F.min("event").alias("first"), F.max("event").alias("last"))
    across = ends.select("userId", F.lag("last").over(Window.partitionBy("userId").orderBy("hour")).alias("a"), F.col("first").alias("b"))
    moved = (F.col("a.grouponId") != F.col("b.grouponId")) & (F.col("b.ts") - F.col("a.ts") <= gap_ms)
    return inside.union(across).where(moved).select(
        "userId", F.col("a.grouponId").alias("grouponId"), F.col("b.grouponId").alias("nextGrouponId"))


def next_offer_ranking(spark: SparkSession, data_dir: str, k: int = 10, gap_ms: int = HALF_HOUR_MS) -> DataFrame:
    """For every offer, the ``k`` offers that most users open next."""
    events = unique_click_events(spark, data_dir).where(_known("userId") & _known("grouponId"))
    users = offer_moves(events, gap_ms).distinct().groupBy("grouponId", "nextGrouponId").agg(F.count("*").alias("users"))
    most = Window.partitionBy("grouponId").orderBy(F.desc("users"), "nextGrouponId")
    return users.withColumn("position", F.row_number().over(most)).where(F.col("position") <= k).select(
        "grouponId", "position", "nextGrouponId", "users")


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the users first seen on a day are active on each later day.

    Events whose time lies outside the years 1 to 9999 have no day and are
    left out."""
    ensure_utc(spark)
    day = F.to_date(epoch_millis_to_timestamp(F.col("ts")))
    active = common_events(spark, data_dir).select("uid", day.alias("day")).where("uid is not null and day is not null").distinct()
    # One row per user and day.
    joined = active.withColumn("cohort", F.min("day").over(Window.partitionBy("uid")))
    counted = joined.groupBy("cohort", F.datediff("day", "cohort").alias("days_after")).agg(F.count("*").alias("active_users"))
    size = F.max(F.when(F.col("days_after") == 0, F.col("active_users"))).over(Window.partitionBy("cohort"))
    return counted.withColumn("cohort_size", size).select(
        F.date_format("cohort", "yyyy-MM-dd").alias("cohort_day"), "days_after", "cohort_size", "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"))


# Expected results of the jobs above, stated as DuckDB SQL.
USER_VISITS_SQL = _sql.CLICK_EVENTS_CTE + """, _e AS (
  SELECT *, ts - lag(ts) OVER w AS _pause FROM unique_click_events WHERE ts IS NOT NULL AND userId <> 0
  WINDOW w AS (PARTITION BY userId ORDER BY ts, log_partition, log_offset)
), _v AS (
  SELECT *, count(*) FILTER (WHERE _pause IS NULL OR _pause > 1800000) OVER (
    PARTITION BY userId ORDER BY ts, log_partition, log_offset ROWS UNBOUNDED PRECEDING) AS _visit FROM _e
)
SELECT userId, min(ts) AS visit_start, max(ts) AS visit_end,
       (list(fromType ORDER BY ts, log_partition, log_offset))[1] AS entry_from, count(*) AS events,
       count(DISTINCT grouponId) FILTER (WHERE grouponId <> 0) AS offers, count(*) FILTER (WHERE eventType = 'pay') AS pays
FROM _v GROUP BY userId, _visit"""

NEXT_OFFERS_SQL = _sql.CLICK_EVENTS_CTE + """, _m AS (
  SELECT userId, ts, grouponId, lead(ts) OVER w AS _ts, lead(grouponId) OVER w AS nextGrouponId
  FROM unique_click_events WHERE ts IS NOT NULL AND userId <> 0 AND grouponId <> 0
  WINDOW w AS (PARTITION BY userId ORDER BY ts, log_partition, log_offset)
), _u AS (
  SELECT grouponId, nextGrouponId, count(DISTINCT userId) AS users FROM _m
  WHERE nextGrouponId <> grouponId AND _ts - ts <= 1800000 GROUP BY ALL
)
SELECT grouponId, CAST(row_number() OVER w AS INTEGER) AS position, nextGrouponId, users FROM _u
WINDOW w AS (PARTITION BY grouponId ORDER BY users DESC, nextGrouponId) QUALIFY position <= 10"""

RETENTION_SQL = f"""WITH {_sql.EVENTS_CTE}, _a AS (
  SELECT DISTINCT {_sql.json_text('obj', 'uid')} AS uid, CAST(make_timestamp({_sql.json_int('obj', 'ts')} * 1000) AS DATE) AS day FROM events
), _c AS (
  SELECT uid, day, min(day) OVER (PARTITION BY uid) AS cohort FROM _a WHERE uid IS NOT NULL AND day IS NOT NULL
), _size AS (SELECT cohort, count(DISTINCT uid) AS cohort_size FROM _c GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m-%d') AS cohort_day, CAST(day - cohort AS INTEGER) AS days_after, any_value(cohort_size) AS cohort_size,
       count(*) AS active_users, count(*) / any_value(cohort_size) AS retention
FROM _c JOIN _size USING (cohort) GROUP BY cohort, day"""
