"""Source helpers: start positions, broker options, work folders, the
refreshed dimension and spreading."""

import json

from pyspark.sql import functions as F

from clickwell.session import run_dir, shared_dir
from clickwell.sources.dimensions import RefreshingDimension
from clickwell.sources.topics import apply_start_position, kafka_options, spread


def topic(spark):
    # Made-up topic rows: three partitions with offsets 0..4.
    rows = [(p, o, None, f"m{p}-{o}") for p in range(3) for o in range(5)]
    return spark.createDataFrame(rows, "log_partition INT, log_offset BIGINT, log_time TIMESTAMP, line STRING")


def positions(df):
    return sorted((r[0], r[1]) for r in df.select("log_partition", "log_offset").collect())


def test_start_positions(spark):
    t = topic(spark)
    assert len(positions(apply_start_position(t, "earliest"))) == 15
    from_map = positions(apply_start_position(t, {1: 3}))
    assert from_map == sorted([(0, o) for o in range(5)] + [(1, 3), (1, 4)] + [(2, o) for o in range(5)])
    # Partition 2 is new since the query started, so it is read whole.
    latest = positions(apply_start_position(t, "latest", {0: 4, 1: 2}))
    assert latest == [(1, 3), (1, 4)] + [(2, o) for o in range(5)]


def test_kafka_options_carry_start_and_group():
    opts = kafka_options("access", {0: 10, 3: 7}, "query-a", "broker:9092")
    assert json.loads(opts["startingOffsets"]) == {"access": {"0": 10, "3": 7}}
    assert opts["kafka.group.id"] == "query-a" and opts["subscribe"] == "access"
    assert kafka_options("access", "earliest", "query-b", "broker:9092")["startingOffsets"] == "earliest"


def test_work_folders_live_under_the_checkpoint_dir(spark):
    base = shared_dir(spark)
    assert base.rstrip("/") == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first.startswith(base) and first != second


def test_spread_only_when_most_cores_idle(spark):
    one = spark.range(1000).coalesce(1)
    many = spark.range(1000).repartition(64)
    assert spread(one, 8).rdd.getNumPartitions() == 8
    assert spread(many, 8).rdd.getNumPartitions() == 64
    assert spread(one, 8).agg(F.sum("id")).first()[0] == sum(range(1000))


def test_refreshing_dimension_reloads_when_stale(spark):
    now = [0.0]
    versions = iter(range(100))
    dim = RefreshingDimension(lambda: spark.range(1).withColumn("v", F.lit(next(versions))), 10.0, lambda: now[0])
    assert dim.current().first()["v"] == 0
    now[0] = 5.0
    assert dim.current().first()["v"] == 0 and dim.loads == 1
    now[0] = 16.0
    assert dim.current().first()["v"] == 1 and dim.loads == 2
    dim.release()
