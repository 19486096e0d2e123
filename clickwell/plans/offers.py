"""Ad clicks and conversions: lateness, interval attribution, reports,
first-report deduplication and per-key timers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwell.plans import expected_sql as _sql
from clickwell.functions.timefmt import epoch_millis_to_timestamp
from clickwell.operators import joins, timers, watermarks
from clickwell.operators.dedup import keep_first
from clickwell.session import ensure_utc, keep_state_in_rocksdb, run_dir
from clickwell.sources.topics import read_stream, read_table, table_path
from clickwell.streaming import runner

LOOKBACK_SECONDS = 600
DISORDER_SECONDS = 180


def on_time(df: DataFrame, delay: int = DISORDER_SECONDS) -> DataFrame:
    """Rows not behind the watermark of rows received earlier in the same table."""
    return watermarks.on_time_rows(df, "ts", ["recv_time"], delay)


def attribution_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every on-time conversion paired with every on-time click of its
    tracking id in the ten minutes up to it (both ends inclusive)."""
    clicks = on_time(read_table(spark, data_dir, "offer_clicks"))
    conversions = on_time(read_table(spark, data_dir, "offer_conversions"))
    return joins.interval_pairs(clicks, conversions, LOOKBACK_SECONDS)


def conversion_interval_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (conversion, click) pair, labelled '<conversion> : <tid>'."""
    pairs = attribution_pairs(spark, data_dir)
    return pairs.select(
        F.concat_ws(" : ", F.col("conv_conversion_id").cast("string"), F.col("conv_tid").cast("string")).alias("attribution"),
        F.col("conv_conversion_id").alias("conversion_id"),
        F.col("conv_tid").alias("tid"),
        F.col("click_ts").alias("click_ts"),
        F.col("conv_ts").alias("conversion_ts"),
    )


def attribution_stream(spark: SparkSession, data_dir: str, trigger: dict | None = None, work: str | None = None) -> DataFrame:
    """Streaming form: event time from epoch seconds, three minutes of
    disorder, rows behind the watermark dropped, join state kept only as long
    as the ten-minute interval needs."""
    work = work or run_dir(spark, "conversion_interval_attribution")
    clicks = read_stream(spark, table_path(data_dir, "offer_clicks"))
    conversions = read_stream(spark, table_path(data_dir, "offer_conversions"))
    c = clicks.select(F.col("tid").alias("click_tid"), F.timestamp_seconds("ts").alias("click_time"),
                      F.col("ts").alias("click_ts")).withWatermark("click_time", f"{DISORDER_SECONDS} seconds")
    v = conversions.select(F.col("tid").alias("conv_tid"), "conversion_id", F.timestamp_seconds("ts").alias("conv_time"),
                           F.col("ts").alias("conversion_ts")).withWatermark("conv_time", f"{DISORDER_SECONDS} seconds")
    cond = (
        (F.col("click_tid") == F.col("conv_tid"))
        & (F.col("click_time") >= F.col("conv_time") - F.expr(f"INTERVAL {LOOKBACK_SECONDS} SECONDS"))
        & (F.col("click_time") <= F.col("conv_time"))
    )
    pairs = v.join(c, cond, "inner").select(
        F.concat_ws(" : ", F.col("conversion_id").cast("string"), F.col("conv_tid").cast("string")).alias("attribution"),
        "conversion_id", F.col("conv_tid").alias("tid"), "click_ts", "conversion_ts",
    )
    out = f"{work}/pairs"
    runner.run(pairs.writeStream.format("parquet").option("path", out), f"{work}/checkpoint", trigger)
    return spark.read.parquet(out)


def offer_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offer: distinct clicks, attributed distinct conversions, rate."""
    clicks = read_table(spark, data_dir, "offer_clicks")
    click_counts = clicks.distinct().groupBy("offer_id").agg(F.count(F.lit(1)).alias("clicks"))
    pairs = attribution_pairs(spark, data_dir)
    converted = pairs.select(F.col("click_offer_id").alias("offer_id"), F.col("conv_conversion_id").alias("cid")).distinct()
    conv_counts = converted.groupBy("offer_id").agg(F.count(F.lit(1)).alias("conversions"))
    joined = click_counts.join(conv_counts, "offer_id", "left")
    conversions = F.coalesce(F.col("conversions"), F.lit(0)).cast("bigint")
    return joined.select("offer_id", "clicks", conversions.alias("conversions"),
                         (conversions / F.col("clicks")).cast("double").alias("conversion_rate"))


def advertiser_hourly_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per advertiser and conversion hour: attributed conversions and the sum
    of each conversion's highest paired payout. Hours are UTC hours."""
    ensure_utc(spark)
    pairs = attribution_pairs(spark, data_dir)
    hour = F.date_trunc("hour", epoch_millis_to_timestamp(F.col("conv_ts") * F.lit(1000)))
    per_conversion = pairs.groupBy(
        F.col("click_advertiser_id").alias("advertiser_id"), hour.alias("hour"), F.col("conv_conversion_id")
    ).agg(F.max("click_payout").alias("_payout"))
    return per_conversion.groupBy("advertiser_id", "hour").agg(
        F.count(F.lit(1)).alias("conversions"), F.sum("_payout").cast("bigint").alias("payout")
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """First received report of each conversion."""
    conversions = read_table(spark, data_dir, "offer_conversions")
    return keep_first(conversions, ["conversion_id"], ["recv_time"]).select("conversion_id", "tid", "ts", "recv_time")


def dedup_keep_first_stream(spark: SparkSession, data_dir: str, horizon: str = "2 hours",
                            trigger: dict | None = None, work: str | None = None) -> DataFrame:
    """Streaming form: each conversion id is emitted once, on its first
    report, and never retracted; ids are remembered for ``horizon`` of
    receive time."""
    work = work or run_dir(spark, "dedup_keep_first")
    stream = read_stream(spark, table_path(data_dir, "offer_conversions"))
    first = stream.withWatermark("recv_time", horizon).dropDuplicatesWithinWatermark(["conversion_id"])
    out = f"{work}/first"
    runner.run(first.writeStream.format("parquet").option("path", out), f"{work}/checkpoint", trigger)
    return spark.read.parquet(out)


def keyed_timers(spark: SparkSession, data_dir: str, t_millis: Column, trigger: dict | None, work: str) -> DataFrame:
    """Per advertiser, timers at the next ten-second boundary after ``t_millis`` of
    each click; one row per timer with the clicks that armed it.

    The stream writes each timer when it fires, and keeps the others over a restart
    with the same ``work`` folder. At the end of the input, those
    that still wait count as fired."""
    keep_state_in_rocksdb(spark)
    clicks = read_stream(spark, table_path(data_dir, "offer_clicks")).withColumn("_t", t_millis)
    fired = timers.fire_timers(clicks, "advertiser_id", "_t")
    runner.run(fired.writeStream.format("parquet").option("path", f"{work}/fired"), f"{work}/checkpoint", trigger or {"once": True})
    written = spark.read.schema(fired.schema).parquet(f"{work}/fired")
    both = written.unionByName(timers.waiting_timers(spark, f"{work}/checkpoint"))
    return both.groupBy("advertiser_id", "fire_time").agg(F.sum("row_count").alias("row_count"))


def keyed_ten_second_timer(spark: SparkSession, data_dir: str, trigger: dict | None = None, work: str | None = None) -> DataFrame:
    """Timers armed by the time of the click."""
    return keyed_timers(spark, data_dir, F.col("ts") * 1000, trigger, work or run_dir(spark, "keyed_ten_second_timer"))


def keyed_timer_processing_time(spark: SparkSession, data_dir: str, trigger: dict | None = None, work: str | None = None) -> DataFrame:
    """Timers armed by the time at which the click arrived, as its row tells, so
    that a repeated run arms the same ones."""
    return keyed_timers(spark, data_dir, F.unix_millis("recv_time"), trigger, work or run_dir(spark, "keyed_timer_processing_time"))


# Expected results of the jobs above, stated as DuckDB SQL.
ATTRIBUTION_SQL = f"""WITH {_sql.PAIRS_CTE}
SELECT CAST(conversion_id AS VARCHAR) || ' : ' || CAST(tid AS VARCHAR) AS attribution,
       conversion_id, tid, click_ts, conversion_ts
FROM pairs"""

CONVERSION_RATES_SQL = f"""WITH {_sql.PAIRS_CTE},
_click_counts AS (SELECT offer_id, count(*) AS clicks FROM (SELECT DISTINCT * FROM offer_clicks) GROUP BY offer_id),
_conv_counts AS (SELECT offer_id, count(DISTINCT conversion_id) AS conversions FROM pairs GROUP BY offer_id)
SELECT c.offer_id, c.clicks, coalesce(v.conversions, 0) AS conversions,
       coalesce(v.conversions, 0) / c.clicks AS conversion_rate
FROM _click_counts c LEFT JOIN _conv_counts v USING (offer_id)"""

HOURLY_CONVERSIONS_SQL = f"""WITH {_sql.PAIRS_CTE},
_per_conversion AS (
  SELECT advertiser_id, date_trunc('hour', make_timestamp(conversion_ts * 1000000)) AS hour, conversion_id,
         max(payout) AS _payout
  FROM pairs GROUP BY ALL)
SELECT advertiser_id, hour, count(*) AS conversions, CAST(sum(_payout) AS BIGINT) AS payout
FROM _per_conversion GROUP BY ALL"""

FIRST_REPORT_SQL = """SELECT conversion_id, tid, ts, timezone('UTC', recv_time) AS recv_time FROM offer_conversions
QUALIFY row_number() OVER (PARTITION BY conversion_id ORDER BY recv_time, tid, ts) = 1"""

FIRED_TIMERS_SQL = """SELECT advertiser_id, ts * 1000 - ((ts * 1000) % 10000) + 10000 AS fire_time, count(*) AS row_count
FROM offer_clicks WHERE ts IS NOT NULL GROUP BY ALL"""

ARRIVAL_TIMERS_SQL = """SELECT advertiser_id, epoch_ms(recv_time) - (epoch_ms(recv_time) % 10000) + 10000 AS fire_time, count(*) AS row_count
FROM offer_clicks WHERE recv_time IS NOT NULL GROUP BY ALL"""
