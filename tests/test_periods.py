"""Distinct users of runs of days, from one bitmap per site, day and range of ids."""

import itertools

import pytest
from pyspark.sql import functions as F

from clickwell.operators import periods
from clickwell.plans import metrics
from clickwell.session import run_dir
from tests.oracle import assert_same

DAY = 86_400_000


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_periods_match_sql(spark, data_root, folder):
    assert_same(metrics.period_active_users(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", metrics.PERIOD_USERS_SQL)


def test_odd_ids_gaps_and_repeats(spark):
    users = [None, 0, 1, -1, -32768, 32768, 32769, 1 << 62]
    rows = [(site, user, day * DAY + 5) for site, user, day in itertools.product([None, 0, 7], users, [0, 1, 3, 4, 9])
            if user is None or (user + day + (site or 0)) % 3] + [(8, None, 0), (8, None, DAY)] * 2
    events = spark.createDataFrame(rows, "siteId long, userId long, ts long").withColumn("day", F.date_format(F.timestamp_millis("ts"), "yyyy-MM-dd"))
    summaries = periods.day_summaries(events)
    found = {(r.siteId, r.first_day, r.last_day): r.uv for r in periods.all_periods(summaries, longest=4).collect()}

    def name(day):
        return f"1970-01-{day + 1:02}"

    expected = {}
    for site in {s for s, _, _ in rows}:
        days = sorted({t // DAY for s, _, t in rows if s == site})
        for first, last in itertools.product(days, days):
            if 0 <= last - first < 4:
                expected[site, name(first), name(last)] = len({u for s, u, t in rows if s == site and u is not None and first <= t // DAY <= last})
    assert found == expected
    whole = {r.siteId: r.uv for r in periods.active_users(summaries, name(0), name(9)).collect()}
    assert whole == {site: len({u for s, u, _ in rows if s == site and u is not None}) for site in whole} and len(whole) == 4


def test_no_lines(spark, tiny):
    folder = run_dir(spark, "test-periods")
    spark.read.parquet(f"{tiny}/access_lines.parquet").limit(0).write.parquet(f"{folder}/access_lines.parquet")
    assert metrics.period_active_users(spark, folder).count() == 0
