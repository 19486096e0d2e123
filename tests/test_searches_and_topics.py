"""Search success and topic health."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clickwell.plans import searches, topic_health
from clickwell.plans.access_log import wide_click_events
from tests.oracle import assert_same, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("gap_minutes", [30, 2000])
def test_searches_match_a_walk_over_each_users_rows(spark, data_root, folder, gap_minutes):
    position = ["log_partition", "log_offset"]
    rows = wide_click_events(spark, f"{data_root}/{folder}", keep=position).dropDuplicates(position).select("userId", "ts", *position, "searchTag", "eventType").collect()
    per_term, latest = defaultdict(lambda: [0, 0, 0, 0]), {}
    found = []
    for r in sorted(rows, key=lambda r: (r.ts is None, r.ts, r.log_partition, r.log_offset) if r.ts is not None else (True, 0, 0, 0)):
        known = r.ts is not None and r.userId not in (None, -1)
        if r.searchTag:
            found.append((r.searchTag, r.ts, followed := set()))
            if known:
                latest[r.userId] = found[-1]
        elif known and r.userId in latest and r.ts - latest[r.userId][1] <= gap_minutes * 60_000:
            latest[r.userId][2].add(r.eventType)
    for term, _, followed in found:
        per_term[term] = [n + m for n, m in zip(per_term[term], (1, "click" in followed, "order" in followed, "pay" in followed), strict=True)]
    result = searches.search_success_rates(spark, f"{data_root}/{folder}", gap_minutes).collect()
    assert {r.searchTag: [r.searches, r.clicked, r.ordered, r.paid] for r in result} == dict(per_term) and len(result) == len(per_term)
    assert sum(r.clicked for r in result) > 0 and all(r.click_rate == r.clicked / r.searches for r in result)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_topic_health_matches_sql(spark, data_root, folder):
    assert_same(topic_health.topic_health_report(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", topic_health.TOPIC_HEALTH_SQL)


def test_skipped_offsets_do_not_depend_on_the_runs(spark):
    rows = spark.range(500).where("id % 7 < 4 and not id between 100 and 300").select(
        (F.col("id") % 2).cast("int").alias("log_partition"), F.col("id").alias("log_offset"), F.timestamp_seconds(F.col("id") * 1000).alias("log_time"),
        F.lit(True).alias("readable"), F.lit(None).cast("bigint").alias("event_ms"))
    assert spark_rows(topic_health.daily_health(rows, run=16)) == spark_rows(topic_health.daily_health(rows))
