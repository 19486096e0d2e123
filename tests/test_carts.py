"""Abandoned carts: the same reminders whatever the batches, restarts and copies."""

import datetime as dt
import json

import pytest

from clickwell.plans import carts
from clickwell.session import run_dir
from tests.oracle import assert_same, spark_rows

TOPIC = "log_partition INT, log_offset BIGINT, log_time TIMESTAMP, payload STRING"


def event(offset, minute, uid, key, partition=0, **fields):
    """A made-up message, appended ``minute`` minutes after midnight."""
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)
    return partition, offset, at, json.dumps({"uid": uid, "key": key, **fields})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reminders_match_sql(spark, data_root, folder):
    assert_same(carts.abandoned_carts(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", carts.ABANDONED_CARTS_SQL)


def test_restarts_copies_and_lagging_partitions(spark):
    folder = run_dir(spark, "test-carts")
    batches = [
        [event(1, 0, "a", "addItem", num=2, price="1.5"), event(2, 60, "a", "addItem", num=1, price="x"), event(3, 61, "b", "addItem", num=1, price=4)],
        # The payment of b lags in another partition; the first message comes again.
        [event(4, 66, "c", "login"), event(1, 0, "a", "addItem", num=2, price="1.5"), event(1, 62, "b", "pay", partition=1)],
        # Nothing more comes from a, yet the clock passes the end of its cart.
        [event(5, 200, "c", "addItem", num=1, price=1)],
    ]
    counts = []
    for number, rows in enumerate(batches):
        spark.createDataFrame(rows, TOPIC).coalesce(1).write.parquet(f"{folder}/app_events.parquet/part={number}")
        found = carts.abandoned_carts(spark, folder, work=f"{folder}/job")
        counts.append(spark.read.parquet(f"{folder}/job/reminders").count())
    rows = {(r.uid, r.opened_at.minute, r.remind_at - r.last_added_at, r["items"], r.amount) for r in found.collect()}
    hour = dt.timedelta(hours=1)
    assert rows == {("a", 0, hour, 2, 3.0), ("c", 20, hour, 1, 1.0)} and found.count() == 2
    assert counts == [0, 0, 1]
    assert spark_rows(found) == spark_rows(carts.abandoned_carts(spark, folder))


def test_no_events(spark):
    folder = run_dir(spark, "test-carts")
    spark.createDataFrame([], TOPIC).write.parquet(f"{folder}/app_events.parquet")
    assert carts.abandoned_carts(spark, folder).count() == 0
