"""Event-time windows over epoch-millisecond event times.

Tumbling and sliding windows use Spark's ``window`` (start aligned to the
epoch). Day-so-far totals are built from per-step partials and the first
step at which each user appears, so every (day, key) group only ever holds
its steps (at most one day's worth), never its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwell.functions.timefmt import epoch_millis_to_timestamp


def with_event_time(df: DataFrame, ts_millis: str = "ts", name: str = "event_time") -> DataFrame:
    return df.withColumn(name, epoch_millis_to_timestamp(F.col(ts_millis))).where(F.col(name).isNotNull())


def windowed(df: DataFrame, size: str, slide: str | None = None, ts_millis: str = "ts") -> DataFrame:
    """Rows tagged with ``window_start`` / ``window_end``; a row in a sliding
    window setting appears once per window containing it."""
    timed = with_event_time(df, ts_millis, "_et")
    w = F.window("_et", size, slide) if slide else F.window("_et", size)
    tagged = timed.withColumn("_w", w)
    return tagged.withColumn("window_start", F.col("_w.start")).withColumn("window_end", F.col("_w.end")).drop("_w", "_et")


def day_so_far(df: DataFrame, keys: list[str], user: str, ts_millis: str = "ts", step_minutes: int = 10) -> DataFrame:
    """Per UTC day, key and step end: messages and distinct users so far.

    Rows: ``day``, keys, ``step_end``, ``pv``, ``uv``, from the first step end
    after the group's first event through the end of the day.
    """
    step_ms = step_minutes * 60_000
    steps_per_day = (24 * 60) // step_minutes
    day_ms = 86_400_000
    timed = df.where(F.col(ts_millis).isNotNull() & epoch_millis_to_timestamp(F.col(ts_millis)).isNotNull())
    day_start = (F.floor(F.col(ts_millis) / F.lit(day_ms)) * F.lit(day_ms)).cast("bigint")
    group = ["_day", *keys]
    step = (F.floor((F.col(ts_millis) - day_start) / F.lit(step_ms)) + 1).cast("int")
    per_user = timed.groupBy(day_start.alias("_day"), *keys, user, step.alias("_k")).agg(F.count(F.lit(1)).alias("_c"))
    is_new = (F.col("_k") == F.min("_k").over(Window.partitionBy(*group, user))) & F.col(user).isNotNull()
    steps = per_user.withColumn("_new", is_new).groupBy(*group, "_k").agg(F.sum("_c").alias("_pv"), F.count_if("_new").alias("_nu"))
    along = Window.partitionBy(*group).orderBy("_k")
    running = along.rowsBetween(Window.unboundedPreceding, 0)
    totals = steps.select(*group, "_k", F.sum("_pv").over(running).alias("pv"), F.sum("_nu").over(running).alias("uv"),
                          (F.lead("_k").over(along) - 1).alias("_last"))
    # Totals stay as they are until the next step with events, or the day's end.
    filled = totals.withColumn("_k", F.explode(F.sequence("_k", F.coalesce("_last", F.lit(steps_per_day)))))
    return filled.select(
        F.from_unixtime(F.call_function("div", F.col("_day"), F.lit(1000)), "yyyy-MM-dd").alias("day"),
        *keys,
        F.timestamp_millis(F.col("_day") + F.col("_k") * F.lit(step_ms)).alias("step_end"),
        "pv", "uv",
    )


def changed_only(df: DataFrame, keys: list[str], order: str, values: list[str]) -> DataFrame:
    """Rows that open their group or differ from the previous row in any of
    ``values`` (null-safe)."""
    w = Window.partitionBy(*keys).orderBy(order)
    changed = F.lag(F.lit(1)).over(w).isNull()
    for v in values:
        changed = changed | ~F.lag(v).over(w).eqNullSafe(F.col(v))
    return df.withColumn("_changed", changed).where(F.col("_changed")).drop("_changed")
