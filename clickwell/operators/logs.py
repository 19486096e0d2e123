"""Web-beacon access-log lines -> fields -> kept lines -> typed click events.

A line has 15 '|'-separated fields::

     0 remote_addr   1 host           2 request_time     3 time_local      4 msec
     5 request       6 status         7 body_bytes_sent  8 http_referer    9 http_cookie
    10 http_user_agent               11 http_x_forwarded_for              12 upstream_addr
    13 request_length                14 query_string

Two decoding profiles exist side by side:

* profile A (``typed_click_events``): delete every '%' of the line, split with
  trailing empty fields dropped, keep lines passing the noise filter, read 18
  parameters with absent numbers defaulting to 0;
* profile B (``wide_click_events``): split the raw line, keep lines of exactly
  15 fields whose query string is longer than one character, delete '%' from
  the query string only, read 22 parameters with absent numbers defaulting to
  -1, and stamp processing time.

Everything is one projection over the scan: no shuffle and no Python. The
parameters are found once per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwell.functions.numbers import strict_bigint, strict_double
from clickwell.functions.once import compute_once
from clickwell.functions.querystring import decoded, found_params, param_texts, query_params
from clickwell.functions.timefmt import format_epoch_millis

DEFAULT_HOST = "track.shop.example"

LOG_FIELD_NAMES = [
    "remote_addr", "host", "request_time", "time_local", "msec", "request", "status", "body_bytes_sent",
    "http_referer", "http_cookie", "http_user_agent", "http_x_forwarded_for", "upstream_addr", "request_length",
    "query_string",
]

# Requests that are load-balancer health checks, not tracking beacons.
HEALTH_CHECK_REQUESTS = ["HEAD / HTTP/1.0", "GET / HTTP/1.0"]
LOOPBACK_PREFIX = "127.0.0.1"

# Profile A: output column, query-string key, type; absent gives 0, 0.0 or ''.
PROFILE_A_PARAMS = [
    ("userId", "userid", "bigint"),
    ("eventType", "eventType", "string"),
    ("fromType", "fromType", "string"),
    ("columnType", "columnType", "string"),
    ("grouponId", "grouponid", "bigint"),
    ("siteId", "site_id", "bigint"),
    ("partnerId", "partner_id", "bigint"),
    ("categoryId", "categorySec_id", "bigint"),
    ("merchandiseId", "merchandiseId", "bigint"),
    ("shareUserId", "share_userid", "bigint"),
    ("orderId", "orderid", "bigint"),
    ("activeId", "activeid", "bigint"),
    ("pointIndex", "point_index", "bigint"),
    ("flashKillTabId", "flashkilltabid", "bigint"),
    ("liveId", "live_id", "bigint"),
    ("kingkongId", "kingkong_id", "bigint"),
    ("latitude", "lat", "double"),
    ("longitude", "lon", "double"),
]

# Profile B: output column, query-string key, type; absent gives -1 or ''.
PROFILE_B_PARAMS = [
    ("userId", "userid", "bigint"),
    ("eventType", "eventType", "string"),
    ("fromType", "fromType", "string"),
    ("columnType", "columnType", "string"),
    ("siteId", "site_id", "bigint"),
    ("grouponId", "grouponid", "bigint"),
    ("partnerId", "partner_id", "bigint"),
    ("categoryId", "categoryid", "bigint"),
    ("secCategoryId", "categorySec_id", "bigint"),
    ("merchandiseId", "merchandiseid", "bigint"),
    ("shareUserId", "share_userid", "bigint"),
    ("activeId", "activeid", "bigint"),
    ("pointIndex", "point_index", "bigint"),
    ("kingkongId", "kingkong_id", "bigint"),
    ("flashKillTabId", "flashkilltabid", "bigint"),
    ("liveId", "live_id", "bigint"),
    ("orderId", "orderid", "bigint"),
    ("latitude", "lat", "double"),
    ("longitude", "lon", "double"),
    ("couponId", "couponid", "string"),
    ("searchTag", "searchTag", "string"),
    ("areaName", "to_areaname", "string"),
]

TYPED_COLUMNS = ["ts", "tss"] + [name for name, _, _ in PROFILE_A_PARAMS]
WIDE_COLUMNS = ["ts", "tss", "tssDay"] + [name for name, _, _ in PROFILE_B_PARAMS] + ["procTime"]
POSITION = ["log_partition", "log_offset", "log_time"]


def split_fields(line: Column) -> Column:
    """Fields of a line after deleting every '%', with trailing empty fields dropped.

    Empty fields between separators are kept; no trimming. A line of only
    separators has no fields; an empty line has one empty field.
    """
    # Looking for a '%' is several times cheaper than replacing, which most lines do not need.
    cleaned = F.when(line.contains("%"), F.replace(line, F.lit("%"), F.lit(""))).otherwise(line)
    trimmed = F.rtrim(cleaned, F.lit("|"))
    return (
        F.when(line.isNull(), F.lit(None).cast("array<string>"))
        # Most lines end in a parameter and need no trimming.
        .when(~(line.endswith("|") | line.endswith("%")), F.split(cleaned, r"\|", -1))
        .when((trimmed == "") & (cleaned != ""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, r"\|", -1))
    )


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (zero-based), NULL when the line is shorter."""
    return F.get(fields, i)


def log_field_split(topic: DataFrame) -> DataFrame:
    """One row per non-null line: position and its fields."""
    return topic.where(F.col("line").isNotNull()).select(
        "log_partition", "log_offset", split_fields(F.col("line")).alias("fields")
    )


def reject_reason(line: Column, fields: Column, host: str = DEFAULT_HOST) -> Column:
    """First cleaning rule a line fails, or NULL when the line is kept."""
    request = field(fields, 5)
    return (
        F.when(line.isNull(), "null")
        .when(F.size(fields) < 15, "short")
        .when(field(fields, 0).startswith(LOOPBACK_PREFIX), "loopback")
        .when(field(fields, 1) != F.lit(host), "host")
        .when(request.isin(HEALTH_CHECK_REQUESTS), "health_check")
        .when(request.startswith("OPTIONS"), "options")
        .when(field(fields, 14) == "", "empty_query")
    )


def classify_lines(topic: DataFrame, host: str = DEFAULT_HOST, keep: list[str] | None = None) -> DataFrame:
    """Topic rows with their ``fields`` and ``reason`` (NULL for kept lines).

    The split is evaluated once per line even when later filters test fields.
    """
    keep = list(topic.columns if keep is None else keep)
    if "line" not in keep:
        keep.append("line")
    with_fields = compute_once(topic, {"fields": split_fields(F.col("line"))}, keep)
    return with_fields.withColumn("reason", reject_reason(F.col("line"), F.col("fields"), host))


def keep_tracking_lines(topic: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Genuine tracking requests only; the table's four columns unchanged."""
    return classify_lines(topic, host).where(F.col("reason").isNull()).select(*topic.columns)


def rejected_lines(topic: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Every dropped line with the first rule it fails, for a quarantine table."""
    return classify_lines(topic, host).where(F.col("reason").isNotNull()).select(
        "log_partition", "log_offset", "reason", "line"
    )


def query_param_map(topic: DataFrame) -> DataFrame:
    """Decoded parameter map of field 14 for lines with at least 15 fields."""
    lines = topic.where(F.col("line").isNotNull())
    fields = compute_once(lines, {"fields": split_fields(F.col("line"))}, ["log_partition", "log_offset"])
    with_q = fields.where(F.size("fields") >= 15).withColumn("q", field(F.col("fields"), 14))
    return with_q.select("log_partition", "log_offset", query_params("q").alias("params"))


def query_param_rows(params: DataFrame) -> DataFrame:
    """One row per parameter of each map (the map is built once per line)."""
    return params.select(
        "log_partition", "log_offset", F.explode("params").alias("param_key", "param_value")
    )


def _plain_values(texts: Column, kind: str) -> Column:
    """The texts as values of their type by one cast of the whole array, or NULL if
    any of them may be escaped or not in plain notation."""
    joined, values = F.array_join(texts, ""), texts.try_cast(f"array<{kind}>")
    plain = {
        # Only plain notation reads the same after a cast to a number and back.
        "bigint": values.cast("array<string>") == texts,
        "double": ~joined.rlike("[^-.0-9]"),
        "string": ~(joined.contains("%") | joined.contains("+")),
    }[kind]
    return F.when(plain, values)


def _converted(texts: Column, kind: str) -> Column:
    """The decoded texts as values of their type, one by one."""
    convert = {"bigint": strict_bigint, "double": strict_double, "string": lambda text: text}[kind]
    return F.transform(texts, lambda text: convert(decoded(text)))


def _read_params(found: DataFrame, spec: list[tuple[str, str, str]], absent_number: str, keep: list[str]) -> DataFrame:
    """``keep`` columns and ``_params``: the parameters of ``spec``, as one array per type.

    Whole arrays are converted at once: as many separate column expressions
    would make a generated method too long for the JVM to compile."""
    keys: dict[str, list[str]] = {}
    for _, key, kind in spec:
        keys.setdefault(kind, []).append(key)
    texts = compute_once(found, {f"_{kind}": param_texts(names, "" if kind == "string" else absent_number) for kind, names in keys.items()}, keep)
    # Spark interprets a step with a lambda function, so the plain values of most lines are found in a step before it.
    plain = compute_once(texts, {f"_plain_{kind}": _plain_values(F.col(f"_{kind}"), kind) for kind in keys}, [*keep, *[f"_{kind}" for kind in keys]])
    values = [F.coalesce(F.col(f"_plain_{kind}"), _converted(F.col(f"_{kind}"), kind)).alias(kind) for kind in keys]
    return compute_once(plain, {"_params": F.struct(*values)}, keep)


def _typed_columns(keep: list[str], spec: list[tuple[str, str, str]], day: bool = False) -> list[Column]:
    tss = format_epoch_millis(F.col("ts"))
    columns = [F.col(c) for c in keep] + [F.col("ts"), tss.alias("tss")]
    if day:
        columns.append(F.substring(tss, 1, 10).alias("tssDay"))
    seen = {"bigint": 0, "double": 0, "string": 0}
    for name, _, kind in spec:
        columns.append(F.get(F.col("_params")[kind], seen[kind]).alias(name))
        seen[kind] += 1
    return columns


def typed_click_events(topic: DataFrame, host: str = DEFAULT_HOST, keep: list[str] | None = None,
                       params: list[str] | None = None) -> DataFrame:
    """Profile A: kept lines -> 20 typed columns (plus ``keep`` columns first).

    ``ts`` is field 4 with '.' deleted; ``tss`` renders it to the second. A
    present value that is not an integer (or decimal, for latitude and
    longitude) gives NULL; an absent key gives 0, 0.0 or ''. The parameters
    are read once per line, also when callers filter on typed columns.
    ``params`` names the parameter columns that the caller needs (all by default).
    """
    keep = list(keep or [])
    spec = [p for p in PROFILE_A_PARAMS if params is None or p[0] in params]
    kept = classify_lines(topic, host, keep).where(F.col("reason").isNull())
    found = compute_once(kept, {
        "ts": strict_bigint(F.replace(field(F.col("fields"), 4), F.lit("."), F.lit(""))),
        **found_params("get(fields, 14)"),
    }, keep)
    return _read_params(found, spec, "0", [*keep, "ts"]).select(*_typed_columns(keep, spec))


def raw_fields(line: Column) -> Column:
    """Fields of the raw line, every empty field kept (delimited-table decoding)."""
    return F.split(line, r"\|", -1)


def delimited_log_table(topic: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Lines of exactly 15 fields as a table of 15 named string columns."""
    keep = list(keep or [])
    lines = topic.where(F.col("line").isNotNull())
    split = compute_once(lines, {"_f": raw_fields(F.col("line"))}, keep)
    good = split.where(F.size("_f") == 15)
    return good.select(*[F.col(c) for c in keep], *[F.col("_f")[i].alias(n) for i, n in enumerate(LOG_FIELD_NAMES)])


def wide_click_events(topic: DataFrame, keep: list[str] | None = None, proc_time: Column | None = None) -> DataFrame:
    """Profile B: 15-field lines with a query string longer than one character
    -> 26 columns. Absent numbers are -1 before conversion; ``procTime`` is the
    processing time (``current_timestamp()`` unless a column is given)."""
    keep = list(keep or [])
    table = delimited_log_table(topic, keep).where(F.length("query_string") > 1)
    found = compute_once(table, {
        "ts": strict_bigint(F.replace(F.col("msec"), F.lit("."), F.lit(""))),
        **found_params("replace(query_string, '%', '')"),
    }, keep)
    staged = _read_params(found, PROFILE_B_PARAMS, "-1", [*keep, "ts"])
    columns = _typed_columns(keep, PROFILE_B_PARAMS, day=True)
    columns.append((proc_time if proc_time is not None else F.current_timestamp()).alias("procTime"))
    return staged.select(*columns)


def dedupe_messages(df: DataFrame) -> DataFrame:
    """One row per message (log_partition, log_offset): re-delivered copies are
    equal everywhere, so any copy stands for the message."""
    return df.dropDuplicates(["log_partition", "log_offset"])
