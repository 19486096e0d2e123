"""Typed tables for the subjects of the behaviour-event topic."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwell.operators import subjects
from clickwell.operators.events import parse_events
from clickwell.operators.logs import dedupe_messages
from clickwell.plans import expected_sql as _sql
from clickwell.session import run_dir
from clickwell.sources.topics import read_topic

POSITION = ["log_partition", "log_offset", "log_time"]


def event_subject_tables(spark: SparkSession, data_dir: str, at_once: int = 8, work: str | None = None) -> DataFrame:
    """Write one typed table per event key, and list the columns of all.

    In the run's folder, ``tables/<folder>`` holds a subject's messages, one row
    each, with the columns that its data needs, and ``catalog`` the fields, types and
    folder of each subject. Messages that are no JSON object, or whose key is no text, go to
    ``quarantine`` as they came. Tables are written ``at_once`` at a time, each from
    its own subject's stored events."""
    work = work or run_dir(spark, "event_subject_tables")
    topic = dedupe_messages(read_topic(spark, data_dir, "app_events"))
    # A subject may be any text, so its folder is named by a hash.
    parsed = subjects.with_subject(parse_events(topic, keep=[*POSITION, "payload"], only_objects=False)).withColumn("folder", F.md5("subject"))
    stored = parsed.withColumn("payload", F.when(F.col("subject").isNull(), F.col("payload")))
    stored.write.mode("overwrite").partitionBy("folder").parquet(f"{work}/events")
    events = spark.read.schema(stored.schema).parquet(f"{work}/events")
    events.where("folder is null").select(*POSITION, "payload").write.mode("overwrite").parquet(f"{work}/quarantine")
    usable = events.where("folder is not null")
    found = subjects.field_types(usable)
    found.withColumn("folder", F.md5("subject")).write.mode("overwrite").parquet(f"{work}/catalog")
    catalog = spark.read.schema(found.schema.add("folder", "string")).parquet(f"{work}/catalog")

    def write_table(folder: str, fields: list) -> None:
        rows = usable.where(F.col("folder") == folder)
        subjects.typed_columns(rows, fields, POSITION).write.mode("overwrite").parquet(f"{work}/tables/{folder}")

    # The tables' schemas: the catalog has one row per column.
    columns = catalog.select("folder", "field", "data_type").orderBy("folder", "field").collect()
    with ThreadPoolExecutor(at_once) as pool:
        list(pool.map(lambda table: write_table(*table), [(folder, list(rows)) for folder, rows in groupby(columns, lambda c: c.folder)]))
    return catalog.select("subject", "field", "data_type", "present", "filled")


# The job's expected result, stated as DuckDB SQL.
SUBJECT_FIELDS_SQL = f"""WITH {_sql.EVENTS_CTE}, _e AS (
  SELECT DISTINCT ON (log_partition, log_offset) obj->>'$.key' AS subject, obj FROM events WHERE json_type(obj, '$.key') = 'VARCHAR'
), _f AS (
  SELECT subject, e.key AS field, e.type AS kind, e.value::VARCHAR AS text FROM _e, json_each(_e.obj) e
)
SELECT subject, field,
       CASE WHEN count(*) FILTER (WHERE kind <> 'NULL') = 0 THEN 'STRING'
            WHEN bool_and(kind = 'BOOLEAN') FILTER (WHERE kind <> 'NULL') THEN 'BOOLEAN'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND coalesce(TRY_CAST(text AS DOUBLE) = TRY_CAST(text AS BIGINT), false)) FILTER (WHERE kind <> 'NULL') THEN 'BIGINT'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) FILTER (WHERE kind <> 'NULL') THEN 'DOUBLE'
            ELSE 'STRING' END AS data_type,
       count(*) AS present, count(*) FILTER (WHERE kind <> 'NULL') AS filled
FROM _f GROUP BY ALL"""
