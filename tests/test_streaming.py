"""Streaming jobs and sinks: replayed batches, restarts from a checkpoint,
start positions, and streamed results equal to their batch forms."""

import datetime as dt
import json
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickwell.plans import delivery, metrics, offers
from clickwell.session import shared_dir
from clickwell.streaming.sinks import LedgerTable, SeenMessages, batch_table_output, read_batch_table


@pytest.fixture()
def scratch(spark):
    return f"{shared_dir(spark)}/tests/{uuid.uuid4().hex}"


def as_counter(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r) for r in df.select(*cols).collect())


def changes_of(spark, folder, offset, changes):
    """Append made-up product changes (offer, category, time, type) to a change log."""
    rows = [(0, offset + k, None, json.dumps({
        "data": [{"groupon_id": str(offer), "category_title": title}], "old": None, "database": "shop", "table": "groupon_merchandise", "type": kind,
        "isDdl": False, "es": at, "ts": at, "id": offset + k, "pkNames": ["groupon_id"], "sql": ""})) for k, (offer, title, at, kind) in enumerate(changes)]
    schema = "log_partition INT, log_offset BIGINT, log_time TIMESTAMP, message STRING"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/binlog_messages.parquet")


def test_a_replayed_batch_replaces_itself(spark, scratch):
    store = batch_table_output(f"{scratch}/t")
    for batch_id, value in ((0, 1), (1, 2), (1, 3)):
        store(spark.createDataFrame([(value,)], "v INT"), batch_id)
    assert sorted(r["v"] for r in read_batch_table(spark, f"{scratch}/t").collect()) == [1, 3]
    assert read_batch_table(spark, f"{scratch}/none", "v INT").count() == 0


def test_a_failed_batch_leaves_nothing_and_lands_once_on_retry(spark, scratch):
    table = LedgerTable(f"{scratch}/target", ledger_id="query")
    rows = spark.range(1000).repartition(8).selectExpr("CAST(id AS STRING) AS value", "1 AS total", "id AS insert_time")
    failing = rows.withColumn("total", F.when(F.col("value") == "777", F.raise_error(F.lit("lost connection")).cast("int")).otherwise(F.col("total")))
    table.write_batch(rows.limit(3), 0)
    with pytest.raises(Exception, match="lost connection"):
        table.write_batch(failing, 1)
    assert table.read(spark).count() == 3 and not table.is_published(spark, 1)
    table.write_batch(rows, 1)
    table.write_batch(rows, 1)
    assert table.read(spark).count() == 1003


def test_seen_messages_reads_only_the_days_of_the_batch(spark, scratch):
    seen = SeenMessages(f"{scratch}/seen")
    schema = "log_partition INT, log_offset BIGINT, log_time TIMESTAMP"
    days = [spark.createDataFrame([(0, day, dt.datetime(2026, 3, day, 12))], schema) for day in range(1, 9)]
    for batch_id, rows in enumerate(days):
        seen.remember(rows, batch_id)
    late = seen.unseen(days[2].union(spark.createDataFrame([(1, 3, dt.datetime(2026, 3, 3, 12)), (2, 1, None)], schema)), 50)
    assert {(r["log_partition"], r["log_offset"]) for r in late.collect()} == {(1, 3), (2, 1)}
    assert late.inputFiles() and all("day=2026-03-03" in name for name in late.inputFiles())


def test_ledger_table_publishes_each_batch_once(spark, scratch):
    table = LedgerTable(f"{scratch}/target", ledger_id="query-a")
    schema = "value STRING, total INT, insert_time BIGINT"
    table.write_batch(spark.createDataFrame([("a", 1, 1), ("a", 1, 2)], schema), 0)
    table.write_batch(spark.createDataFrame([("x", 1, 3)], schema), 0)
    table.write_batch(spark.createDataFrame([("b", 1, 4)], schema), 1)
    assert sorted(r["value"] for r in table.read(spark).collect()) == ["a", "a", "b"]
    # Rows staged without a ledger row (a crash before publishing) stay invisible.
    spark.createDataFrame([("lost", 1, 5)], schema).write.parquet(
        f"{scratch}/target/data/ledger={table.ledger}/batch_id=7")
    assert sorted(r["value"] for r in table.read(spark).collect()) == ["a", "a", "b"]


def split_table(spark, source, target, name):
    """Write the first half of ``name`` by append time as the first file of a
    folder and return the second half, as a topic delivers them."""
    df = spark.read.parquet(f"{source}/{name}.parquet").withColumn("_t", F.unix_micros("log_time"))
    median = df.approxQuantile("_t", [0.5], 0.0)[0]
    first = df.where(F.col("_t") <= median).drop("_t")
    second = df.where(F.col("_t") > median).drop("_t")
    first.coalesce(1).write.parquet(f"{target}/{name}.parquet/part=1")
    return second


def test_keyed_upsert_restart_equals_batch(spark, tiny, scratch):
    src = f"{scratch}/src"
    rest = split_table(spark, tiny, src, "access_lines")
    work = f"{scratch}/job"
    metrics.keyed_upsert_sink(spark, src, work=work)
    rest.coalesce(1).write.parquet(f"{src}/access_lines.parquet/part=2")
    resumed = metrics.keyed_upsert_sink(spark, src, work=work)
    batch = metrics.unique_click_events(spark, tiny).where(F.col("userId").isNotNull()).groupBy("userId").agg(
        F.count(F.lit(1)).alias("event_count"), F.max("ts").alias("last_ts"))
    assert as_counter(resumed) == as_counter(batch, ["userId", "event_count", "last_ts"])


def test_exactly_once_sink_restart(spark, tiny, scratch):
    src = f"{scratch}/src"
    rest = split_table(spark, tiny, src, "app_events")
    work = f"{scratch}/job"
    delivery.message_exactly_once_sink(spark, src, work=work)
    rest.coalesce(1).write.parquet(f"{src}/app_events.parquet/part=2")
    delivered = delivery.message_exactly_once_sink(spark, src, work=work)
    expected = Counter(r["payload"] for r in
                       spark.read.parquet(f"{tiny}/app_events.parquet").dropDuplicates(
                           ["log_partition", "log_offset"]).collect())
    assert Counter(r["value"] for r in delivered.collect()) == expected
    assert {r["total"] for r in delivered.collect()} == {1}


def test_archive_restart_stores_each_message_once(spark, tiny, scratch):
    src = f"{scratch}/src"
    rest = split_table(spark, tiny, src, "access_lines")
    work = f"{scratch}/job"
    delivery.raw_log_archive(spark, src, work=work)
    rest.coalesce(1).write.parquet(f"{src}/access_lines.parquet/part=2")
    archived = delivery.raw_log_archive(spark, src, work=work)
    positions = Counter((r[0], r[1]) for r in archived.select("log_partition", "log_offset").collect())
    table = spark.read.parquet(f"{tiny}/access_lines.parquet")
    assert set(positions) == {(r[0], r[1]) for r in table.select("log_partition", "log_offset").collect()}
    assert max(positions.values()) == 1


def test_start_positions(spark, tiny, scratch):
    table = spark.read.parquet(f"{tiny}/access_lines.parquet")
    everything = delivery.per_query_start_position(spark, tiny, work=f"{scratch}/a")
    assert everything.count() == table.count()
    partitions = sorted({r[0] for r in table.select("log_partition").distinct().collect()})
    start = {partitions[0]: table.where(F.col("log_partition") == partitions[0]).agg(F.max("log_offset")).first()[0]}
    from_map = delivery.per_query_start_position(spark, tiny, start=start, work=f"{scratch}/b")
    expected = table.where((F.col("log_partition") != partitions[0]) | (F.col("log_offset") >= start[partitions[0]]))
    assert as_counter(from_map) == as_counter(expected, from_map.columns)
    latest = delivery.per_query_start_position(spark, tiny, start="latest", work=f"{scratch}/c")
    assert latest.count() == 0


def test_tumbling_window_stream_counts_closed_windows(spark, tiny, scratch):
    streamed = metrics.tumbling_window_stream(spark, tiny, work=f"{scratch}/w")
    batch = {(r["window_start"], r["eventType"]): (r["events"], r["users"])
             for r in metrics.tumbling_window_counts(spark, tiny).collect()}
    rows = streamed.collect()
    assert rows
    for r in rows:
        events, users = batch[(r["window_start"], r["eventType"])]
        assert r["events"] <= events and r["users"] <= users
    report = spark.read.json(f"{scratch}/w/late_report").first()
    assert report["rows_dropped_as_late"] >= 0


def test_streaming_forms_agree_with_batch_forms(spark, tiny, scratch):
    from clickwell.plans import offers

    from clickwell.operators.joins import interval_pairs

    pairs = as_counter(offers.attribution_stream(spark, tiny, work=f"{scratch}/a"))
    batch_pairs = as_counter(offers.conversion_interval_attribution(spark, tiny))
    every_pair = {
        (r["conv_conversion_id"], r["conv_tid"], r["click_ts"], r["conv_ts"])
        for r in interval_pairs(spark.read.parquet(f"{tiny}/offer_clicks.parquet"),
                                spark.read.parquet(f"{tiny}/offer_conversions.parquet")).collect()
    }
    # The stream drops rows only behind its watermark, which moves between
    # micro-batches: it keeps at least the batch pairs and only real pairs.
    assert set(batch_pairs) <= set(pairs)
    assert {p[1:] for p in pairs} <= every_pair

    firsts = offers.dedup_keep_first_stream(spark, tiny, work=f"{scratch}/f")
    assert firsts.count() == firsts.select("conversion_id").distinct().count()
    assert {r[0] for r in firsts.select("conversion_id").collect()} == {
        r[0] for r in offers.dedup_keep_first(spark, tiny).select("conversion_id").collect()}



def test_timers_stay_armed_across_a_restart(spark, scratch):
    # The second file holds clicks of an armed timer, of a new one, and of a day before.
    schema, table = "advertiser_id BIGINT, ts BIGINT, recv_time TIMESTAMP", f"{scratch}/data/offer_clicks.parquet"
    files = [[(1, 100_000), (1, 100_009), (2, 100_010)], [(1, 100_001), (1, 100_010), (2, 10_000), (2, None)]]
    for rows in files:
        clicks = spark.createDataFrame([(key, ts) for key, ts in rows], "advertiser_id BIGINT, ts BIGINT")
        clicks.selectExpr("*", "timestamp_seconds(ts) AS recv_time").coalesce(1).to(StructType.fromDDL(schema)).write.mode("append").parquet(table)
        for _ in range(2):  # A restart without new input changes nothing.
            fired = offers.keyed_ten_second_timer(spark, f"{scratch}/data", work=f"{scratch}/t")
            arrived = offers.keyed_timer_processing_time(spark, f"{scratch}/data", work=f"{scratch}/p")
    expected = {(1, 100_010_000, 3): 1, (1, 100_020_000, 1): 1, (2, 100_020_000, 1): 1, (2, 10_010_000, 1): 1}
    assert as_counter(fired) == as_counter(arrived) == expected


def test_preaggregation_and_large_dimension_streams(spark, tiny, scratch):
    from clickwell.plans import enrichment

    minutes = {(r[0], r[1]): r[2] for r in metrics.second_preaggregation_stream(spark, tiny, work=f"{scratch}/m").collect()}
    batch = {(r[0], r[1]): r[2] for r in metrics.second_preaggregation(spark, tiny).collect()}
    # Closed minutes only, each equal to the batch count.
    assert minutes and all(batch[k] == v for k, v in minutes.items())
    streamed = enrichment.large_dimension_stream(spark, tiny, work=f"{scratch}/u")
    assert as_counter(streamed) == as_counter(enrichment.large_dimension_lookup(spark, tiny))


def test_daily_distinct_stream_matches_closed_days(spark, tiny, scratch):
    days = {(r[0], r[1]): r[2] for r in metrics.daily_distinct_stream(spark, tiny, work=f"{scratch}/dd").collect()}
    batch = {(r[0], r[1]): r[2] for r in metrics.daily_distinct_split(spark, tiny).collect()}
    assert days and all(batch[k] == v for k, v in days.items())


def test_sliding_window_stream_matches_closed_windows(spark, tiny, scratch):
    streamed = {(r[0], r[2]): r[3] for r in metrics.sliding_window_stream(spark, tiny, work=f"{scratch}/sl").collect()}
    batch = {(r[0], r[2]): r[3] for r in metrics.sliding_window_counts(spark, tiny).collect()}
    assert streamed and all(batch[k] == v for k, v in streamed.items())
