"""Timers and a live dimension kept in a stream's own state, over restarts. All rows are made up for the test."""

import json
import time

from clickwell.operators.logs import DEFAULT_HOST
from clickwell.operators.timers import waiting_timers
from clickwell.plans import enrichment, offers
from clickwell.session import run_dir

CLICKS = "tid long, offer_id long, advertiser_id long, payout int, gid int, acid int, ts long, recv_time timestamp"
MESSAGES = "log_partition int, log_offset long, log_time timestamp"


def add(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_timers_wait_in_the_state_until_they_fire(spark):
    folder, work = run_dir(spark, "timer-test"), run_dir(spark, "timer-test")
    now = int(time.time())
    soon = (now + 20) // 10 * 10  # fires at least ten seconds from now

    def click(advertiser, ts):
        return (1, 1, advertiser, 1, 1, 1, ts, None)

    def fired():
        return sorted(tuple(r) for r in spark.read.parquet(f"{work}/fired").collect())

    def waiting():
        return sorted(tuple(r) for r in waiting_timers(spark, f"{work}/checkpoint").collect())

    add(spark, folder, "offer_clicks", [click(1, 1000), click(1, 1009), click(1, 1010), click(2, soon), click(3, now + 5000), click(4, None)], CLICKS)
    first = offers.keyed_ten_second_timer(spark, folder, work=work).collect()
    far = (now + 5000) // 10 * 10_000 + 10_000
    due = soon * 1000 + 10_000
    assert fired() == [(1, 1_010_000, 2), (1, 1_020_000, 1)]
    assert waiting() == [(2, due, 1), (3, far, 1)]
    assert sorted(map(tuple, first)) == [*fired(), *waiting()]

    add(spark, folder, "offer_clicks", [click(2, soon + 1), click(1, 1005)], CLICKS)
    offers.keyed_ten_second_timer(spark, folder, trigger={"processingTime": "1 second"}, work=work)  # goes on by itself
    try:
        until = time.time() + 60
        while (2, due, 2) not in fired() and time.time() < until:
            time.sleep(0.5)
        assert (2, due, 2) in fired() and time.time() * 1000 >= due
    finally:
        for query in spark.streams.active:
            query.stop()
    assert waiting() == [(3, far, 1)]
    last = offers.keyed_ten_second_timer(spark, folder, work=work).collect()
    assert sorted(map(tuple, last)) == [(1, 1_010_000, 3), (1, 1_020_000, 1), (2, due, 2), (3, far, 1)]


def test_events_get_the_site_names_that_changes_have_brought_so_far(spark):
    folder, work = run_dir(spark, "dimension-test"), run_dir(spark, "dimension-test")
    noon = 1_772_366_400
    user = 9_007_199_254_740_993  # no float holds it

    def lines(start, events):
        rows = []
        for k, (site, at) in enumerate(events):
            query = f"userid={user}&eventType=view" + (f"&site_id={site}" if site else "")
            fields = ["1.2.3.4", DEFAULT_HOST, "0.1", "-", f"{noon + at}.000", "GET /x HTTP/1.1", "200", "1", "-", "-", "agent", "-", "-", "9", query]
            rows.append((0, start + k, None, "|".join(fields)))
        add(spark, folder, "access_lines", rows, f"{MESSAGES}, line string")

    def changes(start, updates):
        rows = []
        for k, (site, name, at) in enumerate(updates):
            body = {"data": [{"site_id": str(site), "site_name": name, "zone_name": None}], "old": None, "database": "shop", "table": "site_zone",
                    "type": "UPDATE", "isDdl": False, "es": (noon + at) * 1000, "ts": 1, "id": start + k, "pkNames": ["site_id"], "sql": ""}
            rows.append((0, start + k, None, json.dumps(body)))
        add(spark, folder, "binlog_messages", rows, f"{MESSAGES}, message string")

    def named(job, **options):
        return sorted(((r.siteId, r.ts // 1000 - noon, r.siteName, r.zoneName, r.userId) for r in job(spark, folder, **options).collect()), key=str)

    sites = spark.range(1).selectExpr("1 AS site_id", "'old' AS site_name", "'z' AS zone_name", f"timestamp_seconds({noon}) AS updated_at")
    sites.write.parquet(f"{folder}/site_zones.parquet")
    changes(0, [(1, "first", 100), (2, "not a listed site", 100), (1, "first", 100)])
    lines(0, [(1, -1), (1, 0), (1, 99), (1, 100), (2, 200), (None, 200)])
    first = named(enrichment.cdc_dimension_join, work=work)
    assert [row[2] for row in first if row[0] == 1] == [None, "old", "first", "old"]
    assert first == named(enrichment.site_versions_at_event_time)

    changes(3, [(1, "third", 300), (1, "second", 200)])
    lines(6, [(1, 50), (1, 250), (1, 300), (1, 301)])
    second = named(enrichment.cdc_dimension_join, work=work)
    assert {(row[1], row[2]) for row in second} >= {(50, "old"), (250, "second"), (300, "third"), (301, "third")}
    assert second == named(enrichment.site_versions_at_event_time)
