"""Access-log parsing: the decoding rules on hand-made edge cases, and the
jobs against a row-by-row Python statement of the same rules."""

import contextlib
import io
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickwell.functions.querystring import query_params, register_query_params_function
from clickwell.operators import logs
from clickwell.plans import access_log, metrics
from tests import brute

# Made-up query strings covering each decoding rule.
PARAM_CASES = [
    ("a=1&b=2", {"a": "1", "b": "2"}),
    ("a=1&a=2", {"a": "2"}),
    ("a=1&a=", {"a": "1"}),
    ("a=&b", {}),
    ("a=1=2", {}),
    ("a==1", {}),
    ("a=1==", {"a": "1"}),
    ("=v", {"": "v"}),
    ("", {}),
    ("k=a+b", {"k": "a b"}),
    ("k=\\xE4\\xB8\\xAD", {"k": "中"}),
    ("k=a\\x26b\\x3Dc", {"k": "a&b=c"}),
    ("k=\\xZZ", {"k": None}),
    ("k=\\xE4\\xB8", {"k": "�"}),
    ("a=1&&b=2&", {"a": "1", "b": "2"}),
    ("userid=1&userId=2", {"userid": "1", "userId": "2"}),
]


def test_query_param_rules(spark):
    df = spark.createDataFrame([(i, q) for i, (q, _) in enumerate(PARAM_CASES)] + [(99, None)], "i INT, q STRING")
    got = {r["i"]: r["m"] for r in df.select("i", query_params("q").alias("m")).collect()}
    for i, (q, expected) in enumerate(PARAM_CASES):
        assert got[i] == expected, q
        assert brute.query_params(q) == expected, q
    assert got[99] is None


def test_sql_function_matches_column_expression(spark):
    name = register_query_params_function(spark, "test_split_query_params")
    df = spark.createDataFrame([(q,) for q, _ in PARAM_CASES] + [(None,)], "q STRING")
    df.createOrReplaceTempView("test_query_strings")
    via_sql = spark.sql(f"SELECT q, {name}(q) AS m FROM test_query_strings").collect()
    expected = dict(PARAM_CASES)
    for row in via_sql:
        assert row["m"] == (expected[row["q"]] if row["q"] is not None else None)


VALID = ("192.0.2.7|track.shop.example|0.002|-|1637424000.123|GET /t HTTP/1.1|200|43|-|-|agent|-|-|512|"
         "userid=42&eventType=click&site_id=3")


def edge_lines(spark):
    # Made-up log lines, one per cleaning rule.
    f = VALID.split("|")
    variants = {
        "valid": VALID,
        "fourteen": "|".join(f[:14]),
        "sixteen": "|".join(f[:10] + ["agent|with pipe"] + f[11:]),
        "loopback": "|".join(["127.0.0.1"] + f[1:]),
        "loopback10": "|".join(["127.0.0.10"] + f[1:]),
        "host": "|".join(f[:1] + ["TRACK.shop.example"] + f[2:]),
        "health": "|".join(f[:5] + ["HEAD / HTTP/1.0"] + f[6:]),
        "health_get": "|".join(f[:5] + ["GET / HTTP/1.0"] + f[6:]),
        "options": "|".join(f[:5] + ["OPTIONS /t HTTP/1.1"] + f[6:]),
        "empty_query": "|".join(f[:14] + [""]),
        "dash_query": "|".join(f[:14] + ["-"]),
        "bad_user": "|".join(f[:14] + ["userid=abc&site_id=99999999999"]),
        "percent": "|".join(f[:14] + ["userid=4%32&searchTag=%E6%AF%8D"]),
        "null": None,
    }
    rows = [(i, int(1000 + i), None, line) for i, line in enumerate(variants.values())]
    schema = "log_partition INT, log_offset BIGINT, log_time TIMESTAMP, line STRING"
    return list(variants), spark.createDataFrame(rows, schema)


def test_noise_filter_and_rejects_on_edge_lines(spark):
    names, topic = edge_lines(spark)
    kept = {r["log_partition"] for r in logs.keep_tracking_lines(topic).collect()}
    reasons = {r["log_partition"]: r["reason"] for r in logs.rejected_lines(topic).collect()}
    by_name = {n: i for i, n in enumerate(names)}
    assert {names[i] for i in kept} == {"valid", "sixteen", "dash_query", "bad_user", "percent"}
    assert reasons[by_name["fourteen"]] == "short"
    assert reasons[by_name["loopback"]] == "loopback"
    assert reasons[by_name["loopback10"]] == "loopback"
    assert reasons[by_name["host"]] == "host"
    assert reasons[by_name["health"]] == "health_check"
    assert reasons[by_name["health_get"]] == "health_check"
    assert reasons[by_name["options"]] == "options"
    assert reasons[by_name["empty_query"]] == "short"  # the trailing empty field is dropped
    assert reasons[by_name["null"]] == "null"
    assert len(kept) + len(reasons) == len(names)


def test_typed_events_on_edge_lines(spark):
    names, topic = edge_lines(spark)
    events = logs.typed_click_events(topic, keep=["log_partition"]).collect()
    got = {names[r["log_partition"]]: r for r in events}
    valid = got["valid"]
    assert (valid["ts"], valid["tss"], valid["userId"], valid["eventType"], valid["siteId"]) == (
        1637424000123, "2021-11-20 16:00:00", 42, "click", 3)
    assert valid["grouponId"] == 0 and valid["latitude"] == 0.0 and valid["fromType"] == ""
    assert got["dash_query"]["userId"] == 0
    assert got["bad_user"]["userId"] is None and got["bad_user"]["siteId"] == 99999999999
    assert got["percent"]["userId"] == 432
    # A '|' inside the user agent shifts the fields; field 14 is still read.
    assert got["sixteen"]["userId"] == 0


def test_wide_profile_on_edge_lines(spark):
    names, topic = edge_lines(spark)
    wide = logs.wide_click_events(topic, keep=["log_partition"]).collect()
    got = {names[r["log_partition"]]: r for r in wide}
    assert set(got) == {"valid", "loopback", "loopback10", "host", "health", "health_get", "options", "bad_user",
                        "percent"}
    assert got["valid"]["grouponId"] == -1 and got["valid"]["tssDay"] == "2021-11-20"
    assert got["percent"]["searchTag"] == "E6AF8D"
    assert got["bad_user"]["userId"] is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_param_map_matches_python(spark, data_root, scale):
    sf001 = f"{data_root}/{scale}"
    lines = spark.read.parquet(f"{sf001}/access_lines.parquet").collect()
    expected = Counter()
    for r in lines:
        if r["line"] is None:
            continue
        f = brute.fields_of(r["line"])
        if len(f) >= 15:
            expected[(r["log_partition"], r["log_offset"], tuple(sorted(brute.query_params(f[14]).items())))] += 1
    got = Counter(
        (r["log_partition"], r["log_offset"], tuple(sorted(r["params"].items())))
        for r in access_log.query_param_map(spark, sf001).collect()
    )
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_long_rows_match_python(spark, data_root, scale):
    sf001 = f"{data_root}/{scale}"
    lines = spark.read.parquet(f"{sf001}/access_lines.parquet").collect()
    expected = Counter()
    for r in lines:
        if r["line"] is None:
            continue
        f = brute.fields_of(r["line"])
        if len(f) >= 15:
            for k, v in brute.query_params(f[14]).items():
                expected[(r["log_partition"], r["log_offset"], k, v)] += 1
    got = Counter(tuple(r) for r in access_log.query_param_long_rows(spark, sf001).collect())
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sql_param_map_function_matches_python(spark, data_root, scale):
    sf001 = f"{data_root}/{scale}"
    lines = spark.read.parquet(f"{sf001}/access_lines.parquet").collect()
    expected = Counter()
    for r in lines:
        if r["line"] is None:
            continue
        f = r["line"].split("|")
        if len(f) == 15:
            params = brute.query_params(f[14].replace("%", ""))
            expected[(f[4], f[14], tuple(sorted(params.items())))] += 1
    got = Counter(
        (r["msec"], r["query_string"], tuple(sorted(r["params"].items())))
        for r in access_log.sql_param_map_function(spark, sf001).collect()
    )
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_wide_decode_matches_python(spark, data_root, scale):
    sf001 = f"{data_root}/{scale}"
    lines = spark.read.parquet(f"{sf001}/access_lines.parquet").collect()
    keys = [(name, key, kind) for name, key, kind in logs.PROFILE_B_PARAMS]
    expected = Counter()
    for r in lines:
        if r["line"] is None:
            continue
        f = r["line"].split("|")
        if len(f) != 15 or len(f[14]) <= 1:
            continue
        m = brute.query_params(f[14].replace("%", ""))
        row = [brute.strict_int(f[4].replace(".", ""))]
        for _, key, kind in keys:
            if kind == "string":
                row.append(m[key] if key in m else "")
            else:
                text = m[key] if key in m else "-1"
                if kind == "bigint":
                    row.append(brute.strict_int(text))
                else:
                    ok = text is not None and __import__("re").fullmatch(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text)
                    row.append(float(text) if ok else None)
        expected[tuple(row)] += 1
    cols = ["ts"] + [name for name, _, _ in keys]
    got = Counter(tuple(r) for r in access_log.wide_click_events(spark, sf001).select(*cols).collect())
    assert got == expected


def test_search_terms_match_python(spark, sf001):
    wide = logs.dedupe_messages(access_log.wide_click_events(spark, sf001, keep=["log_partition", "log_offset"]))
    expected = Counter()
    for r in wide.collect():
        if r["searchTag"]:
            expected[(r["tssDay"], r["searchTag"])] += 1
    got = {(r["day"], r["searchTag"]): r["searches"] for r in metrics.search_term_daily_counts(spark, sf001).collect()}
    assert got == dict(expected)


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


def test_parameter_map_built_once_even_with_filters(spark, sf001):
    events = access_log.typed_click_events(spark, sf001).where((F.col("userId") > 7) & (F.col("siteId") > 0))
    plan = plan_text(events)
    assert plan.count("regexp_extract_all(") == 2  # the keys and the values, each found once
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any(costly in line for costly in ("split(", "aggregate(", "regexp_extract_all(") for line in filters)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("job", [access_log.typed_click_events, access_log.log_noise_filter, access_log.query_param_map])
def test_log_jobs_stay_in_the_jvm(spark, tiny, job):
    plan = plan_text(job(spark, tiny))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    # The only exchange spreads a single-split table over the cores.
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert all("RoundRobinPartitioning" in line for line in exchanges)


def test_generated_code_of_typed_columns_stays_compilable(spark, sf001, capsys):
    """The JVM interprets methods of more than 8,000 bytes for good."""
    topic = spark.read.parquet(f"{sf001}/access_lines.parquet")
    for events in (logs.typed_click_events(topic), logs.wide_click_events(topic)):
        events.explain("codegen")
        sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
        assert sizes and max(sizes) < 8000


def test_plain_values_are_converted_in_compiled_code(spark, sf001):
    """Steps without a star are interpreted, as are all with a lambda function."""
    plan = plan_text(logs.typed_click_events(spark.read.parquet(f"{sf001}/access_lines.parquet")))
    casts = [line for line in plan.splitlines() if "Generate" in line and "as array<bigint>" in line]
    assert casts and all("*(" in line for line in casts)


@pytest.mark.parametrize("text, number, decimal", [
    ("5", 5, 5.0), ("-7", -7, -7.0), ("007", 7, 7.0), ("-0", 0, 0.0), (r"\x31\x32", 12, 12.0), ("+5", None, None), ("5+", None, None),
    (" 5", None, None), ("5.", None, 5.0), (".5", None, 0.5), ("1.2.3", None, None), ("1e3", None, None), ("5-", None, None), ("9223372036854775808", None, 2.0**63),
])
def test_numbers_in_any_notation(spark, text, number, decimal):
    line = "|".join(["10.0.0.1", logs.DEFAULT_HOST, "0", "-", "1772323468.654", "GET /t.gif HTTP/1.1", *["-"] * 8, f"userid={text}&site_id=3&lat={text}&fromType=a+b&eventType=pay"])
    topic = spark.createDataFrame([(0, 1, line)], "log_partition INT, log_offset BIGINT, line STRING")
    row = logs.typed_click_events(topic).first()
    assert (row.userId, row.siteId, row.latitude, row.longitude, row.fromType, row.eventType) == (number, 3, decimal, 0.0, "a b", "pay")


def test_typed_events_read_only_the_parameters_asked_for(spark, sf001):
    topic = spark.read.parquet(f"{sf001}/access_lines.parquet")
    some = logs.typed_click_events(topic, params=["siteId", "userId"])
    assert some.columns == ["ts", "tss", "userId", "siteId"]
    assert "flashkilltabid" not in plan_text(some)
    assert some.exceptAll(logs.typed_click_events(topic).select(some.columns)).isEmpty()


def test_parameters_are_looked_up_by_compiled_code(spark):
    """Lambda functions are interpreted: a look-up inside one took most of the parsing time."""
    lines = spark.createDataFrame([(0, 0, VALID)], "log_partition INT, log_offset BIGINT, line STRING")
    for events in (logs.typed_click_events(lines), logs.wide_click_events(lines)):
        plan = events._jdf.queryExecution().optimizedPlan().toString()
        assert "array_position(_keys" in plan
        assert not re.search(r"lambdafunction\([^\n]*array_position", plan)


def test_integers_are_read_alike_alone_and_beside_other_texts(spark):
    # Made-up values: the first line has plain integers only, the second also texts that need decoding or are no integers.
    plain = VALID.replace("userid=42", "userid=-42&orderid=99999999999999999999&activeid=1-2&live_id=-")
    mixed = plain + "&grouponid=%2B5&partner_id=1\\x32&point_index=+7&merchandiseId=1.5"
    lines = spark.createDataFrame([(0, 0, plain), (0, 1, mixed)], "log_partition INT, log_offset BIGINT, line STRING")
    first, second = logs.typed_click_events(lines, keep=["log_offset"]).orderBy("log_offset").collect()
    for row in (first, second):
        assert (row.userId, row.orderId, row.activeId, row.liveId, row.siteId, row.kingkongId) == (-42, None, None, None, 3, 0)
    assert (first.grouponId, first.partnerId, first.pointIndex, first.merchandiseId) == (0, 0, 0, 0)
    assert (second.partnerId, second.pointIndex, second.merchandiseId) == (12, None, None)
