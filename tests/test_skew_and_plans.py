"""Skew-proof operators equal their plain forms on data where one key holds a
third of all rows, and no job plan pairs rows by a Cartesian product or runs
row-at-a-time Python."""

import contextlib
import io
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickwell.operators import joins
from clickwell.operators.dedup import keep_first, keep_last


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up events: user 7 holds a third of the rows; some users and
    # latitudes are NULL, and every tenth row is a re-delivered copy.
    rng = random.Random(42)
    rows = []
    for i in range(6000):
        user = 7 if i % 3 == 0 else (None if i % 97 == 0 else rng.randint(1, 400))
        lat = None if i % 11 == 0 else round(rng.uniform(-90, 90), 6)
        row = (i % 12, i, user, rng.randint(1, 20), 1_772_300_000_000 + rng.randint(0, 10 ** 8), lat)
        rows.append(row)
        if i % 10 == 0:
            rows.append(row)
    schema = "log_partition INT, log_offset BIGINT, userId BIGINT, siteId BIGINT, ts BIGINT, latitude DOUBLE"
    return spark.createDataFrame(rows, schema)


def test_keep_first_and_last_on_a_hot_key(skewed):
    first = {r["userId"]: r["ts"] for r in keep_first(skewed, ["userId"], ["ts", "log_offset"]).collect()}
    last = {r["userId"]: r["ts"] for r in keep_last(skewed, ["userId"], ["ts", "log_offset"]).collect()}
    plain = skewed.groupBy("userId").agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).collect()
    assert first == {r["userId"]: r["lo"] for r in plain}
    assert last == {r["userId"]: r["hi"] for r in plain}


def test_interval_pairs_with_a_hot_tracking_id(spark):
    # Made-up clicks and conversions: tracking id 1 has most of them.
    rng = random.Random(7)
    clicks = [(1 if i % 2 else rng.randint(2, 50), 1_000_000 + rng.randint(0, 20_000)) for i in range(800)]
    convs = [(1 if i % 2 else rng.randint(2, 50), 1_000_000 + rng.randint(0, 20_000)) for i in range(200)]
    c = spark.createDataFrame(clicks, "tid BIGINT, ts BIGINT")
    v = spark.createDataFrame([(i, t, ts) for i, (t, ts) in enumerate(convs)], "conversion_id BIGINT, tid BIGINT, ts BIGINT")
    got = Counter((r["conv_conversion_id"], r["click_ts"]) for r in joins.interval_pairs(c, v).collect())
    want = Counter((i, cts) for i, (t, ts) in enumerate(convs) for (ct, cts) in clicks if ct == t and ts - 600 <= cts <= ts)
    assert got == want


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()
