"""Arrival-order watermarks over a whole table.

A stream's watermark after some rows is the largest event time seen so far
minus the allowed disorder; a row is late when its event time is below the
watermark of the rows that arrived strictly before it. Over a finished table
this is a prefix maximum along the arrival order, computed without sending
the table through one task:

1. the arrival time is cut into blocks (default one second); the maximum of
   each block is a small table (one row per second of arrival time), and a
   running maximum over it, by day and over the days, gives for each block the
   maximum of all earlier blocks;
2. inside a block, a window ordered by arrival gives the maximum of earlier
   rows of the same block.

The watermark of a row is the larger of the two, minus the delay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_arrival_watermark(df: DataFrame, event: str, arrival: list[str], delay: int, block: str = "second",
                           name: str = "watermark") -> DataFrame:
    """Add ``name``: max(``event``) over rows arriving strictly earlier, minus ``delay``.

    ``arrival[0]`` must be a TIMESTAMP; further columns break ties. With one
    arrival column, rows of equal arrival never see each other. With several,
    rows equal in every arrival column are copies of one message; they may see
    each other, which never changes whether a row is late.
    """
    staged = df.withColumn("_blk", F.date_trunc(block, F.col(arrival[0])))
    blocks = staged.groupBy("_blk").agg(F.max(event).alias("_blk_max"))
    blocks = blocks.withColumn("_day", F.to_date("_blk"))
    prior_days = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = blocks.groupBy("_day").agg(F.max("_blk_max").alias("_day_max")).select(
        F.col("_day").alias("_of_day"), F.max("_day_max").over(prior_days).alias("_days_before"))
    prior_blocks = Window.partitionBy("_day").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_today", F.max("_blk_max").over(prior_blocks)).join(F.broadcast(days), F.col("_day").eqNullSafe(F.col("_of_day")))
    blocks = blocks.select("_blk", F.greatest("_today", "_days_before").alias("_before"))
    if len(arrival) == 1:
        key = F.unix_micros(F.col(arrival[0]))
        inside = Window.partitionBy("_blk").orderBy(key).rangeBetween(Window.unboundedPreceding, -1)
    else:
        inside = Window.partitionBy("_blk").orderBy(*arrival).rowsBetween(Window.unboundedPreceding, -1)
    with_inside = staged.withColumn("_inside", F.max(event).over(inside))
    # One row per block: adaptive execution broadcasts it by its measured size.
    joined = with_inside.join(blocks, "_blk", "left")
    mark = F.greatest(F.col("_before"), F.col("_inside")) - F.lit(delay)
    return joined.withColumn(name, mark).drop("_blk", "_before", "_inside")


def late_rows(df: DataFrame, event: str, arrival: list[str], delay: int, name: str = "watermark") -> DataFrame:
    """Rows whose event time is below the watermark of earlier arrivals."""
    marked = with_arrival_watermark(df, event, arrival, delay, name=name)
    return marked.where(F.col(event) < F.col(name))


def on_time_rows(df: DataFrame, event: str, arrival: list[str], delay: int) -> DataFrame:
    """Rows an event-time job keeps: not behind the watermark."""
    marked = with_arrival_watermark(df, event, arrival, delay, name="_wm")
    return marked.where(F.col("_wm").isNull() | (F.col(event) >= F.col("_wm"))).drop("_wm")


def access_log_event_millis(topic: DataFrame) -> DataFrame:
    """Rows whose field 4 is an epoch time with exactly three decimals, with
    ``event_ms`` (the text without its dot)."""
    msec = F.get(F.split(F.col("line"), r"\|", 6), 4)
    valid = topic.where(F.col("line").isNotNull()).withColumn("_msec", msec).where(
        F.col("_msec").rlike(r"^[0-9]+\.[0-9]{3}$")
    )
    return valid.withColumn("event_ms", F.replace(F.col("_msec"), F.lit("."), F.lit("")).try_cast("bigint")).drop("_msec")
