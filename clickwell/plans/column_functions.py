"""Jobs that pin the behaviour of the column functions the pipelines rely on,
over every access-log line: string cleaning, string inspection, epoch time
rendering, arithmetic, casts with defaults, and array/map access. Each output
column is the function applied exactly as the cleaning and typing jobs apply
it, so a change in Spark's semantics shows up here first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwell.functions.numbers import strict_bigint, strict_double
from clickwell.functions.querystring import query_params
from clickwell.functions.timefmt import format_epoch_millis
from clickwell.operators.logs import raw_fields, split_fields
from clickwell.session import ensure_utc
from clickwell.sources.topics import read_topic

POSITION = ["log_partition", "log_offset"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, data_dir, "access_lines").where(F.col("line").isNotNull())


def fn_string_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """replace, regexp_replace, split and URL decoding on each line's query string."""
    q = F.get(raw_fields(F.col("line")), 14)
    return _lines(spark, data_dir).select(
        *POSITION,
        F.replace(F.col("line"), F.lit("%"), F.lit("")).alias("line_without_percent"),
        F.regexp_replace(q, r"\\x", "%").alias("query_escapes_as_percent"),
        F.split(q, "&", -1).alias("query_pieces"),
        F.try_url_decode(F.regexp_replace(F.replace(q, F.lit("%"), F.lit("")), r"\\x", "%")).alias("query_decoded"),
    )


def fn_string_inspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """substring, length, prefix tests, emptiness and concatenation."""
    fields = raw_fields(F.col("line"))
    return _lines(spark, data_dir).select(
        *POSITION,
        F.substring(F.get(fields, 3), 1, 10).alias("time_local_prefix"),
        F.char_length("line").alias("line_chars"),
        F.get(fields, 0).startswith("127.0.0.1").alias("loopback_prefix"),
        (F.coalesce(F.get(fields, 14), F.lit("")) != "").alias("has_query"),
        F.concat_ws(" : ", F.col("log_partition").cast("string"), F.col("log_offset").cast("string")).alias("position"),
    )


def fn_epoch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch text -> milliseconds, UTC datetime and day strings, and the write time."""
    ensure_utc(spark)
    millis = strict_bigint(F.replace(F.get(raw_fields(F.col("line")), 4), F.lit("."), F.lit("")))
    return _lines(spark, data_dir).select(
        *POSITION,
        millis.alias("event_ms"),
        format_epoch_millis(millis).alias("event_time"),
        format_epoch_millis(millis, "yyyy-MM-dd").alias("event_day"),
        F.date_format("log_time", "yyyy-MM-dd HH:mm:ss").alias("append_time"),
        F.unix_millis(F.current_timestamp()).alias("written_ms"),
    )


def fn_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer division and remainder of epoch milliseconds, folded constants,
    weighted sums."""
    millis = strict_bigint(F.replace(F.get(raw_fields(F.col("line")), 4), F.lit("."), F.lit("")))
    return _lines(spark, data_dir).select(
        *POSITION,
        F.call_function("div", millis, F.lit(1000)).alias("seconds"),
        (millis % F.lit(10_000)).alias("ms_into_ten_seconds"),
        (millis - millis % F.lit(10_000) + F.lit(10_000)).alias("next_ten_second_boundary"),
        (F.col("log_offset") > F.lit(3) + F.lit(4)).alias("offset_above_seven"),
        (F.col("log_partition") * F.lit(0.7) + F.col("log_offset") * F.lit(0.3)).alias("weighted"),
    )


def fn_cast_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict casts of query parameters with the two profiles' defaults."""
    params = query_params("_q")
    staged = _lines(spark, data_dir).select(*POSITION, F.get(split_fields(F.col("line")), 14).alias("_q"))
    m = F.col("_m")
    with_map = staged.select(*POSITION, params.alias("_m"))
    return with_map.select(
        *POSITION,
        strict_bigint(m.getItem("userid")).alias("userid_value"),
        F.when(F.map_contains_key(m, "userid"), strict_bigint(m.getItem("userid"))).otherwise(0).alias("userid_or_zero"),
        strict_bigint(F.coalesce(m.getItem("site_id"), F.lit("-1"))).alias("site_id_or_minus_one"),
        strict_double(m.getItem("lat")).alias("lat_value"),
        m.getItem("userid").try_cast("int").alias("userid_as_int"),
    )


def fn_array_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional access, sizes, transform/filter over fields, and map access."""
    fields = split_fields(F.col("line"))
    staged = _lines(spark, data_dir).select(*POSITION, fields.alias("_f"))
    params = query_params("_q")
    with_q = staged.withColumn("_q", F.get("_f", 14))
    return with_q.select(
        *POSITION,
        F.size("_f").alias("field_count"),
        F.get("_f", 1).alias("host"),
        F.transform("_f", lambda x: F.length(x)).alias("field_lengths"),
        F.size(F.filter("_f", lambda x: x == "")).alias("empty_fields"),
        F.map_contains_key(params, "eventType").alias("has_event_type"),
        params.getItem("eventType").alias("event_type"),
    )
