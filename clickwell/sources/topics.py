"""Topic tables: raw messages with their position in the topic.

Every topic table has ``log_partition INT``, ``log_offset BIGINT`` (position
inside the partition), ``log_time TIMESTAMP`` (broker append time) and one
STRING body column. A (log_partition, log_offset) pair names one message; a
re-delivered message repeats the pair.

Tables are Parquet folders or files in batch jobs. Streaming jobs read the same
folder with the file source, one micro-batch per new file; on a cluster with a
broker the Kafka source gives the same columns (see ``kafka_options``).

Start positions are set per read, never in the table definition, so two
queries over one table each keep their own progress in their own checkpoint.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

POSITION_COLUMNS = ["log_partition", "log_offset"]
ARRIVAL_ORDER = ["log_time", "log_partition", "log_offset"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a batch scan that would leave most cores idle (a topic
    stored as one big row group, say), so CPU-heavy parsing uses every core.

    Only a scan with fewer partitions than half the session's parallelism is
    spread: a table that already scans in many splits is returned unchanged,
    since shuffling raw input costs more than a few idle cores."""
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 > target:
        return df
    return df.repartition(target)


def read_topic(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of a topic table for parsing jobs (see ``spread``)."""
    return spread(read_table(spark, data_dir, name))


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a Parquet table; new files become new micro-batches.

    The schema is taken from the existing data, never inferred per batch. The
    file source watches folders, so a table stored as one file is read through
    its folder with a file-name filter (and spread over the cores).
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path.replace("file:", "", 1) if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        folder, name = os.path.split(local)
        # Every micro-batch of a one-file table is that file in one partition;
        # spread it so per-row parsing uses every core.
        stream = reader.option("pathGlobFilter", name).parquet(folder)
        return stream.repartition(spark.sparkContext.defaultParallelism)
    return reader.parquet(path)


def read_topic_stream(spark: SparkSession, data_dir: str, name: str, start: str | Mapping[int, int] = "earliest",
                      max_files_per_trigger: int | None = None, first_ends: str | None = None) -> DataFrame:
    """Streaming read of a topic table from a start position chosen by the query.

    ``first_ends`` is a folder that keeps the topic's ends at the query's first
    start, so that after a restart ``'latest'`` still means those."""
    stream = read_stream(spark, table_path(data_dir, name), max_files_per_trigger)
    latest = None
    if start == "latest":
        topic = spark.read.parquet(table_path(data_dir, name))
        latest = kept_end_offsets(topic, first_ends) if first_ends else current_end_offsets(topic)
    return apply_start_position(stream, start, latest)


def current_end_offsets(topic: DataFrame) -> dict[int, int]:
    """Highest offset of each partition now: one small row per topic partition."""
    rows = topic.groupBy("log_partition").agg(F.max("log_offset").alias("end")).collect()
    return {int(r["log_partition"]): int(r["end"]) for r in rows if r["log_partition"] is not None}


def kept_end_offsets(topic: DataFrame, folder: str) -> dict[int, int]:
    """The ends that ``folder`` holds; at first, the current ones, which it then keeps."""
    spark, schema = topic.sparkSession, "ends MAP<INT, BIGINT>"
    try:
        kept = spark.read.schema(schema).parquet(folder).first()
    except AnalysisException:
        kept = None
    if kept is None:
        kept = (current_end_offsets(topic),)
        spark.createDataFrame([kept], schema).write.mode("overwrite").parquet(folder)
    return kept[0]


def start_position_filter(start: str | Mapping[int, int], latest: Mapping[int, int] | None = None) -> Column | None:
    """Row filter equal to a Kafka-style start position over a topic table.

    * ``'earliest'``: every message;
    * a map ``{partition: first_offset}``: listed partitions from that offset,
      unlisted partitions from their beginning;
    * ``'latest'``: only messages after the offsets in ``latest`` (the ends at
      query start); partitions absent from ``latest`` are new and read whole.
    """
    if start == "earliest":
        return None
    if start == "latest":
        if latest is None:
            raise ValueError("'latest' needs the partition end offsets at query start")
        bounds, inclusive = latest, False
    elif isinstance(start, Mapping):
        bounds, inclusive = start, True
    else:
        raise ValueError(f"unknown start position: {start!r}")
    if not bounds:
        return None
    partition = F.col("log_partition")
    offset = F.col("log_offset")
    listed = partition.isin([int(p) for p in bounds])
    first = F.lit(None).cast("bigint")
    for p, o in bounds.items():
        first = F.when(partition == int(p), F.lit(int(o))).otherwise(first)
    keep = (offset >= first) if inclusive else (offset > first)
    return (~listed) | partition.isNull() | keep


def apply_start_position(topic: DataFrame, start: str | Mapping[int, int],
                         latest: Mapping[int, int] | None = None) -> DataFrame:
    condition = start_position_filter(start, latest)
    return topic if condition is None else topic.where(condition)


def kafka_options(topic: str, start: str | Mapping[int, int], group_id: str, brokers: str) -> dict[str, str]:
    """Reader options giving a Kafka stream its own start and consumer group."""
    if isinstance(start, Mapping):
        starting = json.dumps({topic: {str(p): int(o) for p, o in start.items()}})
    else:
        starting = start
    return {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": starting,
        "kafka.group.id": group_id,
        "failOnDataLoss": "false",
    }


def bounded_scan(topic: DataFrame, start: str | dt.datetime, end: str | dt.datetime, pattern: str = "",
                 body: str = "line") -> DataFrame:
    """Messages with ``start <= log_time < end`` whose body contains ``pattern``.

    Both conditions are plain column predicates, so the Parquet reader receives
    them and skips row groups outside the time range.
    """
    in_range = (F.col("log_time") >= F.lit(start).cast("timestamp")) & (F.col("log_time") < F.lit(end).cast("timestamp"))
    matches = F.col(body).isNotNull() if pattern == "" else F.col(body).contains(pattern)
    return topic.where(in_range & matches)


def replay_from(topic: DataFrame, since: str | dt.datetime) -> DataFrame:
    """Messages appended at or after ``since`` (for a topic: the start offset of
    the first message at or after that time)."""
    return topic.where(F.col("log_time") >= F.lit(since).cast("timestamp"))


def midnight_utc(day: str | dt.date) -> str:
    return f"{day} 00:00:00" if isinstance(day, str) else f"{day.isoformat()} 00:00:00"
