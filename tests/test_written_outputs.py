"""What jobs write beside the rows that they return."""

import datetime as dt

import pytest

from clickwell.operators import events as ev
from clickwell.plans import access_log, delivery, metrics, warehouse


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)


def rows(df):
    return sorted(map(str, df.collect()))


def test_latest_means_the_ends_at_the_first_start(spark, scratch):
    def append(offsets):
        lines = [(0, offset, dt.datetime(2026, 3, 1), f"line {offset}") for offset in offsets]
        spark.createDataFrame(lines, "log_partition INT, log_offset BIGINT, log_time TIMESTAMP, line STRING").coalesce(1).write.mode(
            "append").parquet(f"{scratch}/access_lines.parquet")

    def start():
        return delivery.per_query_start_position(spark, scratch, start="latest", work=f"{scratch}/job")

    append(range(3))
    assert start().count() == 0
    append(range(3, 7))
    assert sorted(row.log_offset for row in start().collect()) == [3, 4, 5, 6]


def test_rejected_lines_are_quarantined(spark, tiny, scratch):
    rejected = access_log.log_parse_rejects(spark, tiny, quarantine=f"{scratch}/q")
    assert rejected.count() > 0
    assert rows(spark.read.parquet(f"{scratch}/q")) == rows(rejected)


def test_late_rows_are_counted_and_left_out(spark, tiny, scratch):
    late = access_log.late_row_watermark(spark, tiny, work=scratch)
    on_time = spark.read.parquet(f"{scratch}/on_time")
    assert spark.read.json(f"{scratch}/late_report").first()["late_rows"] == late.count() > 0
    assert on_time.join(late, ["log_partition", "log_offset"], "left_semi").count() == 0
    metrics.tumbling_window_counts(spark, tiny, work=f"{scratch}/windows")
    assert 0 <= spark.read.json(f"{scratch}/windows/late_report").first()["rows_after_close"] <= late.count()


def test_only_changed_totals_are_served(spark, tiny, scratch):
    changed = metrics.changed_only_window_emit(spark, tiny, serving=f"{scratch}/serving")
    assert rows(spark.read.parquet(f"{scratch}/serving")) == rows(changed)
    assert changed.count() < metrics.cumulative_day_totals(spark, tiny).count()


def test_building_again_gives_the_same_layers(spark, tiny, scratch):
    for build in "ab":
        warehouse.build_warehouse(spark, tiny, f"{scratch}/archive", f"{scratch}/{build}")
    for layer in ("rejected_lines", "click_events", "sites", "products", "wide_events", "daily_report"):
        first, second = (rows(spark.read.parquet(f"{scratch}/{build}/{layer}")) for build in "ab")
        assert first == second and first


def test_a_change_replaces_its_whole_rule(spark):
    day = dt.datetime
    rules = spark.createDataFrame([(1, "pay", "money", 5, True), (2, "pay", "other", 1, True)],
                                  "rule_id INT, event_key STRING, route STRING, priority INT, enabled BOOLEAN")
    changes = spark.createDataFrame(
        [(10, 1, day(2026, 1, 2), "view", "pages", 5, True), (11, 2, day(2026, 1, 3), "pay", "other", 1, False)],
        "change_id BIGINT, rule_id BIGINT, changed_at TIMESTAMP, event_key STRING, route STRING, priority INT, enabled BOOLEAN")
    stretches = ev.routes_over_time(rules, changes).selectExpr("event_key", "year(since) * 100 + day(since)", "route", "change_id")
    assert sorted(map(tuple, stretches.collect())) == [
        ("pay", 101, "money", None), ("pay", 202602, "other", None), ("pay", 202603, None, None), ("view", 202602, "pages", 10)]
