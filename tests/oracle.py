"""Compare a Spark result with DuckDB SQL over the same Parquet tables.

Rows are compared as multisets after normalising values: timestamps to naive
UTC, floats to 9 significant digits, lists and maps to tuples.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.9g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        if value and all(isinstance(v, tuple) and len(v) == 2 for v in value):
            return tuple(sorted((k, norm(v)) for k, v in value))
        return tuple(norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duck(data_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, Counter(tuple(norm(v) for v in row) for row in cur.fetchall())


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def _pair_close(missing: Counter, extra: Counter) -> tuple[Counter, Counter]:
    """Match rows that differ only in the last digits of floating values
    (sums of doubles depend on summation order)."""
    missing, extra = Counter(missing), Counter(extra)
    for row in list(missing):
        for other in list(extra):
            while missing[row] > 0 and extra[other] > 0 and _close(row, other):
                missing[row] -= 1
                extra[other] -= 1
    return +missing, +extra


def assert_same(df, data_dir: str, sql: str) -> None:
    names, expected = duck_rows(data_dir, sql)
    assert [c.lower() for c in df.columns] == [n.lower() for n in names], (df.columns, names)
    actual = spark_rows(df)
    missing = expected - actual
    extra = actual - expected
    missing, extra = _pair_close(missing, extra)
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected; "
        f"missing e.g. {list(missing)[:3]}, unexpected e.g. {list(extra)[:3]}"
    )
