"""Building the warehouse from the raw topics, and checking live figures.

Both jobs start from the archive of raw messages, in which every message is
stored once. A build writes all its tables into a new folder, so readers of an
earlier build are not disturbed and building again gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwell.operators import cdc, joins, logs
from clickwell.operators.aggregates import count_and_distinct
from clickwell.plans import expected_sql as _sql
from clickwell.plans.access_log import POSITION
from clickwell.plans.delivery import raw_log_archive
from clickwell.plans.enrichment import site_zone_history
from clickwell.session import ensure_utc, run_dir
from clickwell.sources.topics import read_topic, read_topic_stream, spread
from clickwell.streaming import runner
from clickwell.streaming.sinks import SeenMessages


def live_day_figures(spark: SparkSession, data_dir: str, work: str, trigger: dict | None = None) -> DataFrame:
    """``day``, ``siteId``, ``pv`` and ``uv`` from the messages that had arrived
    when the day ended, computed from the stream. Each micro-batch stores its
    counts per user, which add up to exact figures when read."""
    stream = read_topic_stream(spark, data_dir, "access_lines")

    def count(rows: DataFrame, batch_id: int) -> None:
        events = logs.typed_click_events(spread(rows), keep=["log_time"], params=["siteId", "userId"]).where(F.col("ts").isNotNull())
        events = events.withColumn("day", F.substring("tss", 1, 10)).where(F.date_format("log_time", "yyyy-MM-dd") <= F.col("day"))
        events.groupBy("day", "siteId", "userId").agg(F.count("*").alias("n")).write.mode("overwrite").parquet(f"{work}/counts/batch_id={batch_id}")

    runner.run(stream.writeStream.foreachBatch(SeenMessages(f"{work}/seen").once(count)), f"{work}/checkpoint", trigger)
    stored = spark.read.schema("day STRING, siteId BIGINT, userId BIGINT, n BIGINT").parquet(f"{work}/counts")
    per_user = stored.groupBy("day", "siteId", "userId").agg(F.sum("n").alias("n"))
    return per_user.groupBy("day", "siteId").agg(F.sum("n").alias("pv"), F.count("userId").alias("uv"))


def live_batch_reconciliation(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Each day's live figures beside those recomputed from the raw archive."""
    ensure_utc(spark)
    work = work or run_dir(spark, "live_batch_reconciliation")
    live = live_day_figures(spark, data_dir, f"{work}/live")
    archive = raw_log_archive(spark, data_dir, work=f"{work}/archive")
    events = logs.typed_click_events(spread(archive), params=["siteId", "userId"]).where(F.col("ts").isNotNull()).withColumn("day", F.substring("tss", 1, 10))
    batch = count_and_distinct(events, ["day", "siteId"], "userId", "pv", "uv")
    none = F.lit(0).cast("bigint")
    # A union, as a join would lose the groups with a null key.
    both = live.select("day", "siteId", F.col("pv").alias("live_pv"), F.col("uv").alias("live_uv"), none.alias("batch_pv"), none.alias("batch_uv")).union(
        batch.select("day", "siteId", none, none, "pv", "uv"))
    return both.groupBy("day", "siteId").agg(*[F.sum(c).alias(c) for c in ("live_pv", "live_uv", "batch_pv", "batch_uv")])


def build_warehouse(spark: SparkSession, data_dir: str, archive: str, target: str) -> None:
    """Write all layers as tables into the new folder ``target``: dropped lines
    with their reason, cleaned events, current sites and products, widened
    events and the daily report. ``archive`` is the work folder of the raw archive,
    which takes up where the last build left it."""
    ensure_utc(spark)

    def table(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{target}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{target}/{name}")

    raw = spread(raw_log_archive(spark, data_dir, work=archive))
    table("rejected_lines", logs.rejected_lines(raw))
    events = table("click_events", logs.typed_click_events(raw, keep=POSITION))
    sites = table("sites", site_zone_history(spark, data_dir).where("is_current").select("site_id", "site_name", "zone_name"))
    products = table("products", cdc.current_products(cdc.change_rows(read_topic(spark, data_dir, "binlog_messages"))))

    offers = products.select("groupon_id", F.col("category_id"))
    zoned = joins.enrich_sites(events, sites)
    wide = table("wide_events", zoned.join(offers, zoned["grouponId"] == offers["groupon_id"], "left").drop("groupon_id"))

    per_user = wide.groupBy(F.substring("tss", 1, 10).alias("day"), "zone_name", "category_id", "userId").agg(
        F.count("*").alias("pv"), *[F.count_if(F.col("eventType") == kind).alias(f"{kind}s") for kind in ("order", "pay")])
    table("daily_report", per_user.groupBy("day", "zone_name", "category_id").agg(
        F.sum("pv").alias("pv"), F.count("userId").alias("uv"), F.sum("orders").alias("orders"), F.sum("pays").alias("pays")))


def warehouse_daily_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers; returns activity and sales per day, zone and product category."""
    work = run_dir(spark, "warehouse_daily_build")
    build_warehouse(spark, data_dir, f"{work}/archive", f"{work}/layers")
    return spark.read.parquet(f"{work}/layers/daily_report")


# Expected results of the jobs above, stated as DuckDB SQL.
RECONCILIATION_SQL = _sql.CLICK_EVENTS_CTE + """, _d AS (
  SELECT substr(tss, 1, 10) AS day, siteId, userId, strftime(log_time, '%Y-%m-%d') <= substr(tss, 1, 10) AS _live
  FROM unique_click_events WHERE ts IS NOT NULL
)
SELECT day, siteId, count(*) FILTER (WHERE _live) AS live_pv, count(DISTINCT userId) FILTER (WHERE _live) AS live_uv,
       count(*) AS batch_pv, count(DISTINCT userId) AS batch_uv
FROM _d GROUP BY day, siteId"""

DAILY_REPORT_SQL = _sql.CLICK_EVENTS_CTE + f""", {_sql.CHANGE_ROWS_CTE}, {_sql.SITE_VERSIONS_CTE}, {_sql.CURRENT_PRODUCTS_CTE}
SELECT substr(e.tss, 1, 10) AS day, s.zone_name, p.category_id, count(*) AS pv, count(DISTINCT e.userId) AS uv,
       count(*) FILTER (WHERE e.eventType = 'order') AS orders, count(*) FILTER (WHERE e.eventType = 'pay') AS pays
FROM unique_click_events e
LEFT JOIN (SELECT * FROM site_versions WHERE is_current) s ON s.site_id = TRY_CAST(e.siteId AS INTEGER)
LEFT JOIN current_products p ON p.groupon_id = e.grouponId
GROUP BY ALL"""
