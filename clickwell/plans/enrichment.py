"""Enrichment jobs: click events widened from dimension tables.

Spark broadcasts dimensions that it measures to be small; of a large one, only
the rows with needed keys are joined.
Dimensions kept fresh from change logs are joined as of each event's time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwell.plans import expected_sql as _sql
from clickwell.operators import cdc, joins, logs
from clickwell.plans.access_log import click_events
from clickwell.session import ensure_utc, keep_state_in_rocksdb, materialize, run_dir
from clickwell.sources.dimensions import RefreshingDimension
from clickwell.sources.topics import POSITION_COLUMNS, read_table, read_topic, read_topic_stream, spread
from clickwell.streaming import runner
from clickwell.streaming.live_dimension import name_sites
from clickwell.streaming.sinks import batch_table_output, console_output, fan_out, insert_by_name, read_batch_table

SITE_LOOKUP_COLUMNS = ["tss", "userId", "eventType", "siteId", "siteName"]


def site_lookup(events: DataFrame, sites: DataFrame) -> DataFrame:
    """Events of users above 7 named with their site (NULL when unknown)."""
    adults = events.where(F.col("userId") > 7)
    named = joins.enrich_sites(adults, sites, columns=("site_name",))
    return named.select("tss", "userId", "eventType", "siteId", F.col("site_name").alias("siteName"))


def site_lookup_enrichment(spark: SparkSession, data_dir: str, start: str = "earliest", group_id: str | None = None,
                           trigger: dict | None = None, work: str | None = None) -> DataFrame:
    """Stream click events from the chosen start position, look each event's
    site up in the site dimension at processing time, and write the rows.

    The start position and consumer group belong to this query (its own
    checkpoint); emitted rows are never revised. The dimension is re-read in
    every micro-batch, so a changed dimension applies to later events.
    """
    ensure_utc(spark)
    work = work or run_dir(spark, group_id or "site_lookup_enrichment")
    stream = read_topic_stream(spark, data_dir, "access_lines", start=start, first_ends=f"{work}/first_ends")

    def lookup(batch: DataFrame, batch_id: int) -> None:
        events = logs.typed_click_events(spread(batch))
        sites = read_table(spark, data_dir, "site_zones")
        site_lookup(events, sites).write.mode("overwrite").parquet(f"{work}/rows/batch_id={batch_id}")

    runner.run(stream.writeStream.foreachBatch(lookup), f"{work}/checkpoint", trigger)
    return read_batch_table(spark, f"{work}/rows").select(*SITE_LOOKUP_COLUMNS)


def site_lookup_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the site lookup over the whole table."""
    return site_lookup(click_events(spark, data_dir), read_table(spark, data_dir, "site_zones"))


def multi_dimension_widen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click events widened with site and zone (sites) and profile (users)."""
    events = click_events(spark, data_dir)
    with_sites = joins.enrich_sites(events, read_table(spark, data_dir, "site_zones"))
    users = read_table(spark, data_dir, "app_users")
    with_users = joins.enrich_users(with_sites, users)
    return with_users.select(
        "ts", "userId", "siteId", F.col("site_name").alias("siteName"), F.col("zone_name").alias("zoneName"),
        "nickname", "city", "level",
    )


def large_dimension_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click events with user attributes, reading only the users that occur."""
    # Written once, as the log is used twice: for its user ids and for the join.
    events = materialize(click_events(spark, data_dir).select("ts", "userId"))
    users = read_table(spark, data_dir, "app_users")
    widened = joins.enrich_needed_keys(events, users, "userId", "user_id", ("nickname", "register_time", "city"))
    return widened.select("ts", "userId", "nickname", "register_time", "city")


def large_dimension_stream(spark: SparkSession, data_dir: str, trigger: dict | None = None,
                           work: str | None = None) -> DataFrame:
    """Streaming form: each micro-batch reads only the user rows whose keys
    occur in that batch (a semi join on the batch's distinct user ids) and
    joins them to the batch's click events."""
    ensure_utc(spark)
    work = work or run_dir(spark, "large_dimension_lookup")
    stream = read_topic_stream(spark, data_dir, "access_lines")

    def enrich(batch: DataFrame, batch_id: int) -> None:
        events = logs.typed_click_events(spread(batch))
        users = read_table(spark, data_dir, "app_users")
        widened = joins.enrich_needed_keys(events, users, "userId", "user_id", ("nickname", "register_time", "city"))
        widened.select("ts", "userId", "nickname", "register_time", "city").write.mode("overwrite").parquet(
            f"{work}/rows/batch_id={batch_id}")

    runner.run(stream.writeStream.foreachBatch(enrich), f"{work}/checkpoint", trigger)
    return read_batch_table(spark, f"{work}/rows")


def refreshed_dimension_join(spark: SparkSession, data_dir: str, refresh_seconds: float = 300.0,
                             trigger: dict | None = None, work: str | None = None) -> DataFrame:
    """Stream click events and name their site from a cached copy of the site
    dimension that is reloaded once it is older than ``refresh_seconds``.

    The cached copy is persisted between micro-batches and joined to each; a stale copy is replaced and released.
    """
    ensure_utc(spark)
    work = work or run_dir(spark, "refreshed_dimension_join")
    stream = read_topic_stream(spark, data_dir, "access_lines")
    sites = RefreshingDimension(
        lambda: read_table(spark, data_dir, "site_zones").select("site_id", "site_name", "zone_name"),
        refresh_seconds,
    )

    def enrich(batch: DataFrame, batch_id: int) -> None:
        named = joins.enrich_sites(logs.typed_click_events(spread(batch)), sites.current())
        named.select("ts", "userId", "siteId", F.col("site_name").alias("siteName"),
                     F.col("zone_name").alias("zoneName")).write.mode("overwrite").parquet(
            f"{work}/rows/batch_id={batch_id}")

    try:
        runner.run(stream.writeStream.foreachBatch(enrich), f"{work}/checkpoint", trigger)
    finally:
        sites.release()
    return read_batch_table(spark, f"{work}/rows")


def site_zone_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version history of each site from the dimension and its change log."""
    changes = cdc.change_rows(read_topic(spark, data_dir, "binlog_messages"))
    return cdc.site_versions(read_table(spark, data_dir, "site_zones"), changes)


def cdc_dimension_join(spark: SparkSession, data_dir: str, trigger: dict | None = None, work: str | None = None) -> DataFrame:
    """Click events named with the site version valid at the event time, while
    the change log keeps the site dimension current. Both are streams; the
    dimension's versions are keyed state that outlives a restart with the same ``work`` folder."""
    ensure_utc(spark)
    keep_state_in_rocksdb(spark)
    work = work or run_dir(spark, "cdc_dimension_join")
    events = logs.typed_click_events(read_topic_stream(spark, data_dir, "access_lines"), keep=POSITION_COLUMNS)
    changes = cdc.change_rows(read_topic_stream(spark, data_dir, "binlog_messages"))
    named = name_sites(events, changes, read_table(spark, data_dir, "site_zones"))
    runner.run(named.writeStream.format("parquet").option("path", f"{work}/rows"), f"{work}/checkpoint", trigger)
    return spark.read.schema(named.schema).parquet(f"{work}/rows")


def site_versions_at_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same rows from finished tables: click events joined to the whole site history."""
    events = click_events(spark, data_dir)
    enriched = joins.enrich_site_versions(events, site_zone_history(spark, data_dir))
    return enriched.select("ts", "userId", "siteId", F.col("site_name").alias("siteName"),
                           F.col("zone_name").alias("zoneName"))


def click_merch_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click events widened with the current product offer attributes."""
    events = click_events(spark, data_dir)
    products = cdc.current_products(cdc.change_rows(read_topic(spark, data_dir, "binlog_messages")))
    offers = products.select(
        "groupon_id", "merchandise_id", "category_id", "main_site_id",
        F.col("groupon_sale_price_avg").alias("sale_price"), "soldout",
    )
    joined = events.join(offers, events["grouponId"] == offers["groupon_id"], "left")
    return joined.select("ts", "userId", "grouponId", "merchandise_id", "category_id", "main_site_id",
                         "sale_price", "soldout")


def stream_fanout_sinks(spark: SparkSession, data_dir: str, console_rows: int | None = None,
                        trigger: dict | None = None, work: str | None = None) -> DataFrame:
    """Site-named click events sent to the console and to a table at once;
    each micro-batch is computed once (persisted) for both outputs."""
    ensure_utc(spark)
    work = work or run_dir(spark, "stream_fanout_sinks")
    stream = read_topic_stream(spark, data_dir, "access_lines")
    table = f"{work}/table"

    def enrich_and_send(batch: DataFrame, batch_id: int) -> None:
        named = site_lookup(logs.typed_click_events(spread(batch)), read_table(spark, data_dir, "site_zones"))
        fan_out([console_output(console_rows), batch_table_output(table)])(named, batch_id)

    runner.run(stream.writeStream.foreachBatch(enrich_and_send), f"{work}/checkpoint", trigger)
    return read_batch_table(spark, table).select(*SITE_LOOKUP_COLUMNS)


def layered_table_views(spark: SparkSession, data_dir: str, prefix: str = "", work: str | None = None) -> DataFrame:
    """Name the raw (ODS), cleaned (DWD) and dimension (DIM) tables for SQL,
    create a table with the cleaned table's definition (``CREATE TABLE ...
    LIKE``), load the cleaned events into it by column name, and query the
    loaded layer against the dimension: click events with their site name."""
    ensure_utc(spark)
    location = f"{work or run_dir(spark, 'layered_table_views')}/dwd_click_events_table"
    raw = read_topic(spark, data_dir, "access_lines")
    raw.createOrReplaceTempView(f"{prefix}ods_access_lines")
    cleaned = logs.typed_click_events(raw)
    cleaned.createOrReplaceTempView(f"{prefix}dwd_click_events")
    read_table(spark, data_dir, "site_zones").createOrReplaceTempView(f"{prefix}dim_site_zones")
    spark.sql(f"DROP TABLE IF EXISTS {prefix}dwd_click_events_table")
    spark.sql(
        f"CREATE TABLE {prefix}dwd_click_events_table LIKE {prefix}dwd_click_events USING parquet "
        f"LOCATION '{location}'"
    )
    # Columns in a different order than the table: the insert matches names.
    insert_by_name(cleaned.select(*reversed(cleaned.columns)), f"{prefix}dwd_click_events_table")
    return spark.sql(
        f"""SELECT e.tss, e.userId, e.eventType, e.siteId, d.site_name AS siteName
            FROM {prefix}dwd_click_events_table e
            LEFT JOIN {prefix}dim_site_zones d ON d.site_id = try_cast(e.siteId AS INT)"""
    )


# Expected results of the jobs above, stated as DuckDB SQL.

SITE_LOOKUP_SQL = _sql.CLICK_EVENTS_CTE + """SELECT e.tss, e.userId, e.eventType, e.siteId, s.site_name AS siteName
FROM click_events e LEFT JOIN site_zones s ON s.site_id = TRY_CAST(e.siteId AS INTEGER)
WHERE e.userId > 7"""

LAYERED_VIEWS_SQL = _sql.CLICK_EVENTS_CTE + """SELECT e.tss, e.userId, e.eventType, e.siteId, s.site_name AS siteName
FROM click_events e LEFT JOIN site_zones s ON s.site_id = TRY_CAST(e.siteId AS INTEGER)"""

MULTI_DIMENSION_SQL = _sql.CLICK_EVENTS_CTE + """SELECT e.ts, e.userId, e.siteId, s.site_name AS siteName,
  s.zone_name AS zoneName, u.nickname, u.city, u.level
FROM click_events e
LEFT JOIN site_zones s ON s.site_id = TRY_CAST(e.siteId AS INTEGER)
LEFT JOIN app_users u ON u.user_id = e.userId"""

USER_LOOKUP_SQL = _sql.CLICK_EVENTS_CTE + """SELECT e.ts, e.userId, u.nickname,
  timezone('UTC', u.register_time) AS register_time, u.city
FROM click_events e LEFT JOIN app_users u ON u.user_id = e.userId"""

SITE_HISTORY_SQL = f"""WITH {_sql.CHANGE_ROWS_CTE}, {_sql.SITE_VERSIONS_CTE}
SELECT site_id, site_name, zone_name, valid_from, valid_to, is_current FROM site_versions"""

SITE_AS_OF_SQL = _sql.CLICK_EVENTS_CTE + f""", {_sql.CHANGE_ROWS_CTE}, {_sql.SITE_VERSIONS_CTE}
SELECT e.ts, e.userId, e.siteId, v.site_name AS siteName, v.zone_name AS zoneName
FROM click_events e LEFT JOIN site_versions v
  ON v.site_id = TRY_CAST(e.siteId AS INTEGER) AND epoch_ms(v.valid_from) <= e.ts
 AND (v.valid_to IS NULL OR e.ts < epoch_ms(v.valid_to))"""

PRODUCT_ENRICHMENT_SQL = _sql.CLICK_EVENTS_CTE + f""", {_sql.CHANGE_ROWS_CTE}, {_sql.CURRENT_PRODUCTS_CTE}
SELECT e.ts, e.userId, e.grouponId, p.merchandise_id, p.category_id, p.main_site_id,
  p.groupon_sale_price_avg AS sale_price, p.soldout
FROM click_events e LEFT JOIN current_products p ON p.groupon_id = e.grouponId"""
