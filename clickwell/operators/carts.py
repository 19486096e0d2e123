"""Shopping carts that are filled but not paid in time.

A cart is a row of additions of one user, none later than ``wait`` after the one
before; a payment closes it. Events and the carts built from them have the same
columns (``CART``), so carts can be joined on from parts: first those of each
user and hour, then those of each user. A user with a large share of all events
thus spreads over many tasks, and a stream goes on from the carts it stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwell.functions.jsonvals import field_double, field_text

#: ``at`` to ``log_offset`` is the place of a cart's first event; a payment
#: without additions has no ``opened_at``.
CART = ("uid STRING, at TIMESTAMP, log_partition INT, log_offset BIGINT, opened_at TIMESTAMP, last_added_at TIMESTAMP, "
        "items BIGINT, amount DOUBLE, paid BOOLEAN")


def cart_events(events: DataFrame) -> DataFrame:
    """Additions and payments of parsed events (``obj``), each as a cart of its own."""
    obj, adds = F.col("obj"), F.col("key") == "addItem"
    named = events.select(field_text(obj, "uid").alias("uid"), field_text(obj, "key").alias("key"), "log_time", "log_partition", "log_offset",
                          (field_double(obj, "num") * field_double(obj, "price")).alias("worth"))
    return named.where(F.col("uid").isNotNull() & F.col("key").isin("addItem", "pay")).select(
        "uid", F.col("log_time").alias("at"), "log_partition", "log_offset", F.when(adds, F.col("log_time")).alias("opened_at"),
        F.when(adds, F.col("log_time")).alias("last_added_at"), adds.cast("bigint").alias("items"),
        F.when(adds, F.coalesce("worth", F.lit(0.0))).otherwise(0.0).alias("amount"), (~adds).alias("paid"))


def _joined(parts: DataFrame, wait: Column, keys: list[str | Column]) -> DataFrame:
    """Parts of the same ``keys`` joined where one continues the one before."""
    before = Window.partitionBy(*keys).orderBy("at", "log_partition", "log_offset")
    # A payment right after a cart closes it, if it comes in time.
    apart = F.lag("paid").over(before) | (F.col("at") > F.lag("last_added_at").over(before) + wait)
    number = F.count_if(F.coalesce("apart", F.lit(True))).over(before)
    place = F.min(F.struct("at", "log_partition", "log_offset"))
    numbered = parts.withColumn("apart", apart).withColumn("cart", number)
    return numbered.groupBy(*keys, "cart").agg(
        F.first("uid").alias("_uid"), place.alias("place"), F.min("opened_at").alias("opened_at"), F.max("last_added_at").alias("last_added_at"),
        F.sum("items").alias("items"), F.sum("amount").alias("amount"), F.bool_or("paid").alias("paid"),
    ).select(F.col("_uid").alias("uid"), "place.*", "opened_at", "last_added_at", "items", "amount", "paid")


def carts(parts: DataFrame, wait: str = "60 minutes") -> DataFrame:
    """The carts that ``parts`` (events or carts, in any order) make up."""
    interval = F.expr(f"INTERVAL {wait}")
    hourly = _joined(parts.withColumn("hour", F.date_trunc("hour", "at")), interval, ["uid", "hour"])
    return _joined(hourly, interval, ["uid"])


def reminders(unpaid: DataFrame, wait: str = "60 minutes") -> DataFrame:
    """One reminder for each of the carts without a payment."""
    return unpaid.where(~F.col("paid")).select("uid", "opened_at", "last_added_at", (F.col("last_added_at") + F.expr(f"INTERVAL {wait}")).alias("remind_at"), "items", "amount")
