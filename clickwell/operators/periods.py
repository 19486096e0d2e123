"""Distinct users of any run of days, from exact bitmaps per day.

A day's summary has one bitmap per site and range of 32,768 user ids, with one
bit per user. Bitmaps of several days merge by OR, so a user who comes on
several days counts once, and no log line is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MILLIS = 86_400_000


def day_summaries(events: DataFrame) -> DataFrame:
    """``siteId``, ``users_range``, ``users`` (the bitmap), ``day`` and ``day_number``
    (days since 1970) of events with ``siteId``, ``userId``, ``ts`` and ``day``.

    A site whose events of a day name no user has an empty bitmap. Repeated
    events change nothing."""
    number = F.floor(F.col("ts") / DAY_MILLIS).cast("int").alias("day_number")
    seen = events.select("siteId", "userId", "day", number).distinct()
    return seen.groupBy("siteId", F.bitmap_bucket_number("userId").alias("users_range"), "day", "day_number").agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("userId")).alias("users"))


def active_users(summaries: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """``siteId`` and ``uv``, its distinct users from ``first_day`` to ``last_day``, both included."""
    merged = summaries.where(F.col("day").between(first_day, last_day)).groupBy("siteId", "users_range").agg(F.bitmap_or_agg("users").alias("users"))
    return merged.groupBy("siteId").agg(F.sum(F.bitmap_count("users")).alias("uv"))


def _returns(summaries, longest: int):
    """For one site and range of ids: how many users of each day came last on
    which earlier day, or on none of the ``longest - 1`` days before."""
    import numpy as np
    import pyarrow as pa

    summaries = summaries.sort_by("day_number")
    days = summaries.column("day_number").to_pylist()
    bitmaps = [np.frombuffer(users, dtype="uint64") for users in summaries.column("users").to_pylist()]
    found = []
    for at, (day, users) in enumerate(zip(days, bitmaps, strict=True)):
        left, before = users, at - 1
        while before >= 0 and day - days[before] < longest and left.any():
            found.append((day, days[before], int(np.bitwise_count(left & bitmaps[before]).sum())))
            left, before = left & ~bitmaps[before], before - 1
        found.append((day, None, int(np.bitwise_count(left).sum())))
    columns = zip(*found, strict=True)
    return pa.table({"siteId": pa.array([summaries.column("siteId")[0].as_py()] * len(found), pa.int64()),
                     **{name: pa.array(values, kind) for name, values, kind in zip(("day_number", "before", "users"), columns, (pa.int32(), pa.int32(), pa.int64()), strict=True)}})


def all_periods(summaries: DataFrame, longest: int = 31) -> DataFrame:
    """``siteId``, ``first_day``, ``last_day`` and ``uv`` for every period of at
    most ``longest`` days that begins and ends with a day of the site.

    A user counts in a period on their first day in it: the one whose previous
    day lies before the period. So each bitmap is compared with the days before
    it once, not once per period, and small counts per pair of days are left to
    add up. A task holds the days of one range of ids, 4 KB each."""
    returns = summaries.select("siteId", "users_range", "day_number", "users").groupBy("siteId", "users_range").applyInArrow(
        lambda table: _returns(table, longest), "siteId long, day_number int, before int, users long")
    returns = returns.groupBy("siteId", "day_number", "before").agg(F.sum("users").alias("users"))
    by_day = returns.groupBy("siteId", "day_number").agg(F.collect_list(F.struct("before", "users")).alias("returns"))
    days = summaries.groupBy("siteId", "day_number").agg(F.min("day").alias("day"))
    # The site's days that a period ending on this one can begin with, itself included.
    recent = Window.partitionBy("siteId").orderBy("day_number").rangeBetween(1 - longest, 0)
    starts = days.withColumn("firsts", F.collect_list(F.struct("day_number", "day")).over(recent)).withColumn("first", F.explode("firsts"))
    new = F.aggregate(F.filter("returns", lambda r: r["before"].isNull() | (r["before"] < F.col("first.day_number"))), F.lit(0).cast("bigint"), lambda n, r: n + r["users"])
    same = by_day.withColumnsRenamed({"siteId": "_site", "day_number": "_day"})
    counted = starts.join(same, F.col("siteId").eqNullSafe(F.col("_site")) & (F.col("day_number") == F.col("_day"))).withColumn("new", new)
    so_far = Window.partitionBy("siteId", "first.day_number").orderBy("day_number")
    return counted.select("siteId", F.col("first.day").alias("first_day"), F.col("day").alias("last_day"), F.sum("new").over(so_far).alias("uv"))
