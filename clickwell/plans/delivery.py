"""Delivery jobs: exactly-once relational-style sink, per-query start
positions, bounded scans, raw archives, bulk exports and relational reads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from clickwell.plans import expected_sql as _sql
from clickwell.plans.access_log import click_events
from clickwell.plans.app_events import merged_events
from clickwell.session import ensure_utc, run_dir
from clickwell.sources.topics import bounded_scan, read_table, read_topic_stream
from clickwell.streaming import runner
from clickwell.streaming.sinks import LedgerTable, SeenMessages, console_output, read_csv, write_csv

def message_exactly_once_sink(spark: SparkSession, data_dir: str, checkpoint_every: str = "30 seconds",
                              console_rows: int | None = None, live: bool = False,
                              target: str | None = None, work: str | None = None) -> DataFrame:
    """Deliver every message of the events topic into a table exactly once.

    Each micro-batch (one per checkpoint interval) is printed and written to
    a staging partition named by its batch id, then published by one ledger
    row keyed by (ledger id, batch id); a replayed batch finds its ledger row
    and adds nothing. A message read twice (same position) lands once, and one
    from a partition that lags by days lands like any other; different messages with equal text stay separate rows. ``total`` is 1 and
    ``insert_time`` the epoch milliseconds of the write. Each batch is printed
    (``console_rows`` rows on the driver, or every message on the executors
    by default). With ``live`` the
    query keeps running, committing every ``checkpoint_every``; otherwise it
    delivers what is available and stops.
    """
    work = work or run_dir(spark, "message_exactly_once_sink")
    checkpoint = f"{work}/checkpoint"
    table = LedgerTable(target or f"{work}/target", ledger_id=checkpoint)
    stream = read_topic_stream(spark, data_dir, "app_events")
    seen = SeenMessages(f"{work}/seen")

    def deliver(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            F.col("payload").alias("value"), F.lit(1).alias("total"),
            F.unix_millis(F.current_timestamp()).alias("insert_time"),
        )
        rows.persist()
        try:
            console_output(console_rows)(rows, batch_id)
            table.write_batch(rows, batch_id)
        finally:
            rows.unpersist()

    runner.run(stream.writeStream.foreachBatch(seen.once(deliver)), checkpoint, runner.live_or_replay(live, checkpoint_every))
    delivered = table.read(spark)
    if delivered is None:
        return spark.createDataFrame([], "value STRING, total INT, insert_time BIGINT")
    return delivered.select("value", "total", "insert_time")


def per_query_start_position(spark: SparkSession, data_dir: str, start: str | Mapping[int, int] = "earliest",
                             query_name: str = "per_query_start_position", trigger: dict | None = None, work: str | None = None) -> DataFrame:
    """Stream the raw log from this query's own start position, with its own
    checkpoint (its consumer group); other queries on the table are not
    affected."""
    work = work or run_dir(spark, query_name)
    stream = read_topic_stream(spark, data_dir, "access_lines", start=start, first_ends=f"{work}/first_ends")
    out = f"{work}/rows"
    runner.run(stream.writeStream.format("parquet").option("path", out), f"{work}/checkpoint", trigger)
    return spark.read.schema(stream.schema).parquet(out).select("log_partition", "log_offset", "log_time", "line")


def bounded_range_scan(spark: SparkSession, data_dir: str, start: str = "2026-03-02 00:00:00",
                       end: str = "2026-03-03 00:00:00", pattern: str = "") -> DataFrame:
    """A batch search over ``start <= log_time < end`` of the raw log; the
    time range is pushed into the Parquet scan."""
    ensure_utc(spark)
    return bounded_scan(read_table(spark, data_dir, "access_lines"), start, end, pattern)


def raw_log_archive(spark: SparkSession, data_dir: str, archive: str | None = None,
                    trigger: dict | None = None, work: str | None = None) -> DataFrame:
    """Archive every raw message once, in day partitions of its log time.

    A batch overwrites its own files, and positions that earlier batches
    archived are left out, so restarts and re-deliveries store each message
    once, however late its partition is read. Null lines are kept.
    """
    ensure_utc(spark)
    work = work or run_dir(spark, "raw_log_archive")
    target = archive or f"{work}/archive"
    stream = read_topic_stream(spark, data_dir, "access_lines")

    def archive_batch(rows: DataFrame, batch_id: int) -> None:
        dated = rows.withColumns({"day": F.to_date("log_time"), "batch_id": F.lit(batch_id)})
        dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(target)

    seen = SeenMessages(f"{work}/seen")
    runner.run(stream.writeStream.foreachBatch(seen.once(archive_batch)), f"{work}/checkpoint", trigger)
    stored = StructType(stream.schema.fields + [StructField("day", DateType()), StructField("batch_id", LongType())])
    return spark.read.schema(stored).parquet(target).select("log_partition", "log_offset", "log_time", "line", "day")


def olap_bulk_export(spark: SparkSession, data_dir: str, batch_rows: int = 100_000,
                     output: str | None = None) -> DataFrame:
    """Export typed click events as CSV files with a header and ragged events
    as JSON lines, at most ``batch_rows`` rows per file; returns the CSV rows
    read back with their types."""
    ensure_utc(spark)
    target = output or f"{run_dir(spark, 'olap_bulk_export')}"
    events = click_events(spark, data_dir)
    write_csv(events, f"{target}/click_events_csv", batch_rows)
    merged_events(spark, data_dir).write.mode("overwrite").option("maxRecordsPerFile", batch_rows).text(
        f"{target}/app_events_json")
    return read_csv(spark, f"{target}/click_events_csv", events.schema)


def jdbc_site_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The site dimension with the stored names and types.

    In production this is ``clickwell.sources.dimensions.read_jdbc_dimension``
    (schema from the database catalog, parallel ranges of site_id); here the
    stored Parquet table stands in for the database table and carries its
    own schema.
    """
    return read_table(spark, data_dir, "site_zones").select("site_id", "site_name", "zone_name", "updated_at")


# Expected results of the jobs above, stated as DuckDB SQL.
ALL_LINES_SQL = """SELECT log_partition, log_offset, timezone('UTC', log_time) AS log_time, line FROM access_lines"""

RANGE_SCAN_SQL = """SELECT log_partition, log_offset, timezone('UTC', log_time) AS log_time, line FROM access_lines
WHERE timezone('UTC', log_time) >= TIMESTAMP '2026-03-02 00:00:00'
  AND timezone('UTC', log_time) < TIMESTAMP '2026-03-03 00:00:00' AND line IS NOT NULL"""

ARCHIVE_SQL = """SELECT log_partition, log_offset, timezone('UTC', log_time) AS log_time, line,
       CAST(timezone('UTC', log_time) AS DATE) AS day
FROM access_lines QUALIFY row_number() OVER (PARTITION BY log_partition, log_offset) = 1"""

SITE_DIMENSION_SQL = """SELECT site_id, site_name, zone_name, timezone('UTC', updated_at) AS updated_at FROM site_zones"""

EXPORTED_EVENTS_SQL = _sql.CLICK_EVENTS_CTE + f"SELECT {_sql.TYPED} FROM click_events"
