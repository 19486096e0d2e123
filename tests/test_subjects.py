"""Typed tables per event subject: types found from the data, every value kept."""

import datetime as dt

import pytest

from clickwell.plans import subjects
from clickwell.session import run_dir
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fields_match_sql(spark, data_root, folder):
    assert_same(subjects.event_subject_tables(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", subjects.SUBJECT_FIELDS_SQL)


def test_types_tables_and_quarantine(spark):
    # Made-up events: whole numbers in several spellings, mixed types, names that differ in case, unusable payloads.
    payloads = [
        '{"key":"a b","n":12.0,"big":9223372036854775808,"d":1,"flag":true,"mix":1,"none":null,"log_time":"x","N":"up"}',
        '{"key":"a b","n":1e3,"big":1,"d":2.5,"flag":null,"mix":{"k":[1,"2"]}}',
        '{"key":"A B","n":"12"}', '{"key":"","n":-9223372036854775808}',
        '{"key":7}', '{"n":1}', '[1]', "broken {", None,
    ]
    rows = [(0, n, dt.datetime(2026, 3, 1), payload) for n, payload in enumerate(payloads)]
    folder = run_dir(spark, "test-subjects")
    spark.createDataFrame(rows + rows, "log_partition int, log_offset long, log_time timestamp, payload string").write.parquet(f"{folder}/app_events.parquet")
    found = subjects.event_subject_tables(spark, folder, work=f"{folder}/job")
    types = {(r.subject, r.field): (r.data_type, r.present, r.filled) for r in found.collect()}
    assert types == {
        ("a b", "key"): ("STRING", 2, 2), ("a b", "n"): ("BIGINT", 2, 2), ("a b", "big"): ("DOUBLE", 2, 2), ("a b", "d"): ("DOUBLE", 2, 2),
        ("a b", "flag"): ("BOOLEAN", 2, 1), ("a b", "mix"): ("STRING", 2, 2), ("a b", "none"): ("STRING", 1, 0), ("a b", "log_time"): ("STRING", 1, 1),
        ("a b", "N"): ("STRING", 1, 1), ("A B", "key"): ("STRING", 1, 1), ("A B", "n"): ("STRING", 1, 1), ("", "key"): ("STRING", 1, 1), ("", "n"): ("BIGINT", 1, 1),
    }
    place = {r.subject: r.folder for r in spark.read.parquet(f"{folder}/job/catalog").collect()}
    table = spark.read.parquet(f"{folder}/job/tables/{place['a b']}").orderBy("log_offset")
    assert dict(table.dtypes) | {"n_2": "bigint", "N": "string", "log_time_2": "string", "flag": "boolean", "big": "double"} == dict(table.dtypes)
    first, second = table.collect()
    assert (first.n_2, second.n_2, first.big, first.N, first.log_time_2, first.flag) == (12, 1000, 2.0 ** 63, "up", "x", True)
    assert (first.mix, second.mix, second.d, second.flag) == ("1", '{"k":[1,"2"]}', 2.5, None)
    assert spark.read.parquet(f"{folder}/job/tables/{place['']}").first().n == -(2 ** 63)
    kept = {(r.log_offset, r.payload) for r in spark.read.parquet(f"{folder}/job/quarantine").collect()}
    assert kept == {(n, payload) for n, payload in enumerate(payloads) if n > 3}


def test_no_events(spark, tiny):
    folder = run_dir(spark, "test-subjects")
    spark.read.parquet(f"{tiny}/app_events.parquet").limit(0).write.parquet(f"{folder}/app_events.parquet")
    assert subjects.event_subject_tables(spark, folder).count() == 0
