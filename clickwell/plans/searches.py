"""How well searches serve users: what they do after each search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwell.operators.logs import dedupe_messages
from clickwell.plans.access_log import POSITION, wide_click_events

FOLLOWING = {"clicked": "click", "ordered": "order", "paid": "pay"}


def search_success_rates(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Per search term, the searches that a click, an order or a payment
    of the same user follows within ``gap_minutes`` and before their next search.

    A user's rows are cut into stretches as long as the gap. Each search also counts
    at the start of the next stretch, which is as far as it can reach, so the
    rows of a very active user spread over many tasks."""
    gap = gap_minutes * 60_000
    rows = dedupe_messages(wide_click_events(spark, data_dir, keep=POSITION)).select(*POSITION, "ts", "userId", "searchTag", "eventType")
    is_search = F.coalesce(F.col("searchTag") != "", F.lit(False))
    known = F.coalesce(F.col("userId") != -1, F.lit(False)) & F.col("ts").isNotNull()
    stretch = F.expr(f"ts div {gap}")
    # A search that nothing can follow has a stretch of its own.
    stretches = F.when(~known, F.array(F.xxhash64(*POSITION))).when(is_search, F.array(stretch, stretch + 1)).otherwise(F.array(stretch))
    placed = rows.where(known | is_search).withColumns({"is_search": is_search, "known": known, "stretch": F.explode(stretches)})
    in_order = Window.partitionBy("userId", "stretch").orderBy("ts", *POSITION)
    search = F.last(F.when(F.col("is_search"), F.struct(*POSITION, "searchTag", "ts")), ignorenulls=True).over(in_order)
    follows = ~F.col("is_search") & F.col("known") & (F.col("ts") - F.col("search.ts") <= gap)
    per_search = placed.withColumn("search", search).where("search is not null").groupBy("search").agg(
        *[F.coalesce(F.bool_or(follows & (F.col("eventType") == event)), F.lit(False)).alias(name) for name, event in FOLLOWING.items()])
    per_term = per_search.groupBy("search.searchTag").agg(F.count("*").alias("searches"), *[F.count_if(name).alias(name) for name in FOLLOWING])
    return per_term.withColumn("click_rate", F.col("clicked") / F.col("searches"))
