"""The column-function jobs against plain Python on every line."""

import datetime as dt

from clickwell.plans import column_functions
from tests import brute


def lines(spark, data_dir):
    return {(r["log_partition"], r["log_offset"]): r["line"]
            for r in spark.read.parquet(f"{data_dir}/access_lines.parquet").collect() if r["line"] is not None}


def test_inspection_time_and_arithmetic(spark, sf001):
    raw = lines(spark, sf001)
    for r in column_functions.fn_string_inspect(spark, sf001).collect():
        line = raw[(r["log_partition"], r["log_offset"])]
        f = line.split("|")
        assert r["line_chars"] == len(line)
        assert r["loopback_prefix"] == f[0].startswith("127.0.0.1")
        assert r["has_query"] == (len(f) > 14 and f[14] != "")
    for r in column_functions.fn_epoch_time(spark, sf001).collect():
        f = raw[(r["log_partition"], r["log_offset"])].split("|")
        ms = brute.strict_int(f[4].replace(".", "")) if len(f) > 4 else None
        assert r["event_ms"] == ms
        if ms is not None:
            assert r["event_time"] == dt.datetime.fromtimestamp(ms // 1000, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    for r in column_functions.fn_arithmetic(spark, sf001).collect():
        f = raw[(r["log_partition"], r["log_offset"])].split("|")
        ms = brute.strict_int(f[4].replace(".", "")) if len(f) > 4 else None
        if ms is not None:
            assert r["seconds"] == ms // 1000 and r["next_ten_second_boundary"] == ms - ms % 10_000 + 10_000
        assert r["offset_above_seven"] == (r["log_offset"] > 7)


def test_casts_and_map_access(spark, sf001):
    raw = lines(spark, sf001)
    for r in column_functions.fn_cast_default(spark, sf001).collect():
        f = brute.fields_of(raw[(r["log_partition"], r["log_offset"])])
        m = brute.query_params(f[14]) if len(f) > 14 else None
        if m is None:
            assert r["userid_value"] is None
            continue
        assert r["userid_value"] == brute.strict_int(m.get("userid"))
        assert r["userid_or_zero"] == (brute.strict_int(m["userid"]) if "userid" in m else 0)
        assert r["site_id_or_minus_one"] == brute.strict_int(m["site_id"] if m.get("site_id") is not None else "-1")
    for r in column_functions.fn_array_map(spark, sf001).collect():
        f = brute.fields_of(raw[(r["log_partition"], r["log_offset"])])
        assert r["field_count"] == len(f)
        assert r["field_lengths"] == [len(x) for x in f]
        assert r["empty_fields"] == sum(1 for x in f if x == "")
