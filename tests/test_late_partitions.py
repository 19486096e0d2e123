"""Messages of a topic partition that lags days behind the others are
delivered once, also across a restart and on an empty topic."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickwell.functions.jsonvals import json_object
from clickwell.functions.querystring import query_params
from clickwell.operators.events import field_names, wide_columns
from clickwell.plans.delivery import message_exactly_once_sink, raw_log_archive
from clickwell.plans.metrics import keyed_upsert_sink, midnight_replay_repair, running_keyed_totals, second_preaggregation
from clickwell.streaming.sinks import _print_rows

LINES = "log_partition INT, log_offset BIGINT, log_time TIMESTAMP, line STRING"
NOON = dt.datetime(2026, 3, 6, 12)


def log_line(msec="1772798400.000", query="userid=42&eventType=view&site_id=7"):
    """A made-up access-log line of the shop's own host."""
    return "|".join(["10.0.0.1", HOST, "0.1", "-", msec, "GET /x HTTP/1.1", "200", "1", "-", "-", "agent", "-", "-", "9", query])


def host_of(spark, data):
    rows = spark.read.parquet(f"{data}/access_lines.parquet").select(F.split("line", r"\|")[1].alias("h"))
    return rows.groupBy("h").count().orderBy(F.desc("count")).first()["h"]


@pytest.fixture(scope="module", autouse=True)
def shop_host(spark, tiny):
    global HOST
    HOST = host_of(spark, tiny)


def write_lines(spark, folder, rows, column="line", table="access_lines"):
    schema = LINES.replace("line", column)
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def two_halves(body):
    new = [(0, i, NOON + dt.timedelta(seconds=i), body) for i in range(5)]
    behind = [(1, i, NOON - dt.timedelta(days=3) + dt.timedelta(seconds=i), body) for i in range(5)]
    return new, behind + new[:2]


@pytest.mark.parametrize("job, column, table, total", [
    (raw_log_archive, "line", "access_lines", lambda df: df.count()),
    (message_exactly_once_sink, "payload", "app_events", lambda df: df.count()),
    (running_keyed_totals, "line", "access_lines", lambda df: df.agg(F.sum("events")).first()[0]),
    (keyed_upsert_sink, "line", "access_lines", lambda df: df.agg(F.sum("event_count")).first()[0]),
])
def test_a_partition_three_days_behind_counts_in_full(spark, tmp_path, job, column, table, total):
    first, second = two_halves(log_line())
    work = str(tmp_path / "work")
    write_lines(spark, tmp_path, first, column, table)
    assert total(job(spark, str(tmp_path), work=work)) == 5
    write_lines(spark, tmp_path, second, column, table)
    assert total(job(spark, str(tmp_path), work=work)) == 10


@pytest.mark.parametrize("job", [running_keyed_totals, keyed_upsert_sink, raw_log_archive])
def test_an_empty_topic_gives_an_empty_table(spark, tmp_path, job):
    write_lines(spark, tmp_path, [])
    assert job(spark, str(tmp_path)).count() == 0


def test_event_time_beyond_the_calendar_does_not_stop_the_minute_counts(spark, tmp_path):
    write_lines(spark, tmp_path, [(0, 0, NOON, log_line()), (0, 1, NOON, log_line(msec="99999999999999.9999"))])
    counted = second_preaggregation(spark, str(tmp_path)).where("minute is not null")
    assert counted.agg(F.sum("events")).first()[0] == 1


def test_a_repaired_day_without_events_loses_its_old_figures(spark, tmp_path):
    table = str(tmp_path / "figures")
    for name, rows in (("full", [(0, 0, NOON, log_line())]), ("bare", [])):
        write_lines(spark, tmp_path / name, rows)
        result = midnight_replay_repair(spark, str(tmp_path / name), day="2026-03-06", figures_table=table)
        assert [(r.siteId, r.pv, r.uv) for r in result.collect()] == [(7, 1, 1)] * len(rows)


def test_only_one_whole_json_object_is_accepted(spark):
    texts = {'{"a":1}': True, ' {"a":{"b":[1,2]}} ': True, "{}": True, '{"a":1} trailing': False, '{"a":1}{"b":2}': False, '{"a":1},{"b":2}': False,
             "{'a':1}": False, '{"a":NaN}': False, "[1]": False, "null": False, "": False, '{"a":1': False}
    rows = spark.createDataFrame([(t,) for t in texts], "t STRING").select("t", json_object(F.col("t")).isNotNull().alias("ok")).collect()
    assert {r.t: r.ok for r in rows} == texts


def test_signed_escape_is_malformed(spark):
    row = spark.createDataFrame([(r"a=\x+1&b=\x41",)], "q STRING").select(query_params("q").alias("p")).first()
    assert row.p == {"a": None, "b": "A"}


def test_wide_table_takes_every_field_and_tells_equal_names_apart(spark, tmp_path):
    fields = ",".join(f'"f{i}":{i}' for i in range(600))
    rows = [(0, 0, f'{{"userId":1,"userid":2,"log_offset":3,{fields}}}')]
    events = spark.createDataFrame(rows, "log_partition INT, log_offset BIGINT, t STRING").withColumn("obj", json_object(F.col("t")))
    wide_columns(events, field_names(events)).write.parquet(str(tmp_path / "wide"))
    stored = spark.read.parquet(str(tmp_path / "wide"))
    assert len(stored.columns) == 605
    row = stored.first()
    assert (row["log_offset"], row["log_offset_2"], row["userId"], row["userid_2"], row["f599"]) == (0, "3", "1", "2", "599")


def test_console_prints_every_row(spark, capsys):
    _print_rows(spark.range(50).collect())
    assert capsys.readouterr().err.count("Row(id=") == 50
