"""Reminders for carts that users filled but did not pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwell.operators import carts
from clickwell.operators.events import parse_events
from clickwell.plans import expected_sql as _sql
from clickwell.session import ensure_utc, materialize, run_dir
from clickwell.sources.topics import read_topic_stream, spread
from clickwell.streaming import runner
from clickwell.streaming.sinks import SeenMessages, batch_table_output, read_batch_table

CLOCK = "clock TIMESTAMP"
REMINDER = "uid STRING, opened_at TIMESTAMP, last_added_at TIMESTAMP, remind_at TIMESTAMP, items BIGINT, amount DOUBLE"


def abandoned_carts(spark: SparkSession, data_dir: str, wait: str = "60 minutes", disorder: str = "10 minutes", live: bool = False,
                    interval: str = "1 minute", max_files_per_trigger: int | None = None, work: str | None = None) -> DataFrame:
    """Watch the event stream and write a reminder for each cart that nobody
    paid, or added to, for longer than ``wait``.

    The stream's clock is the newest append time of any message, so a reminder
    needs no further event of its user. Topic partitions may lag ``disorder``
    behind each other: younger events wait in the stored state with the
    open carts, and are put in order once the clock has passed them. An event
    that lags more is not lost, but may find its cart already reminded of.

    Each batch stores its open carts and its reminders under its own id. A repeated batch
    overwrites them, and a restart with the same ``work`` folder goes on from
    the last ones. At the end of the input, all open carts count as abandoned."""
    ensure_utc(spark)
    work = work or run_dir(spark, "abandoned_carts")
    stream = read_topic_stream(spark, data_dir, "app_events", max_files_per_trigger=max_files_per_trigger)
    state = f"{CLOCK}, {carts.CART}"

    def open_after(batch_id: int) -> DataFrame:
        """Open carts and young events after a batch, and a row without a user for the clock."""
        return read_batch_table(spark, f"{work}/open/batch_id={batch_id}", state)

    def watch(batch: DataFrame, batch_id: int) -> None:
        before = open_after(batch_id - 1)
        clock = batch.agg(F.max("log_time").alias("clock")).union(before.select("clock")).agg(F.max("clock")).first()[0]
        if clock is None:
            return
        settled = F.lit(clock) - F.expr(f"INTERVAL {disorder}")
        fresh = carts.cart_events(parse_events(spread(batch), keep=["log_time", "log_partition", "log_offset"]))
        known = before.where("uid is not null").drop("clock").unionByName(fresh)
        ordered = materialize(carts.carts(known.where(F.col("at") < settled), wait))
        over = F.col("last_added_at") + F.expr(f"INTERVAL {wait}") < settled
        batch_table_output(f"{work}/reminders")(carts.reminders(ordered.where(over), wait), batch_id)
        waiting = ordered.where(~F.col("paid") & ~over).unionByName(known.where(F.col("at") >= settled))
        tick = spark.createDataFrame([(clock,)], CLOCK)
        batch_table_output(f"{work}/open")(tick.unionByName(waiting.withColumn("clock", F.lit(clock)), allowMissingColumns=True), batch_id)

    seen = SeenMessages(f"{work}/seen")
    runner.run(stream.writeStream.foreachBatch(seen.once(watch)), f"{work}/checkpoint", runner.live_or_replay(live, interval))
    written = read_batch_table(spark, f"{work}/reminders", REMINDER).drop("batch_id")
    last = read_batch_table(spark, f"{work}/open", "batch_id BIGINT").agg(F.max("batch_id")).first()[0]
    if last is None:
        return written
    still_open = carts.carts(open_after(last).where("uid is not null").drop("clock"), wait)
    return written.unionByName(carts.reminders(still_open, wait))


# The job's expected result, stated as DuckDB SQL.
ABANDONED_CARTS_SQL = f"""WITH {_sql.EVENTS_CTE}, _e AS (
  SELECT DISTINCT ON (log_partition, log_offset) log_time, log_partition, log_offset, {_sql.json_text('obj', 'uid')} AS uid, {_sql.json_text('obj', 'key')} AS key,
         {_sql.json_decimal('obj', 'num')} * {_sql.json_decimal('obj', 'price')} AS worth
  FROM events
), _s AS (
  SELECT *, coalesce(lag(key) OVER w = 'pay' OR log_time > lag(log_time) OVER w + INTERVAL 60 MINUTE, true) AS apart
  FROM _e WHERE uid IS NOT NULL AND key IN ('addItem', 'pay')
  WINDOW w AS (PARTITION BY uid ORDER BY log_time, log_partition, log_offset)
), _c AS (
  SELECT *, count(*) FILTER (WHERE apart) OVER (PARTITION BY uid ORDER BY log_time, log_partition, log_offset) AS cart FROM _s
)
SELECT uid, min(log_time) AS opened_at, max(log_time) AS last_added_at, max(log_time) + INTERVAL 60 MINUTE AS remind_at,
       count(*) AS items, coalesce(sum(worth), 0) AS amount
FROM _c GROUP BY uid, cart HAVING NOT bool_or(key = 'pay')"""
