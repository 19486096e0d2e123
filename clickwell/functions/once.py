"""Evaluate costly column expressions exactly once per row.

Catalyst pushes a filter below the projection that defines the columns it
tests, substituting their expressions. For a parsed line that means the split
or the parameter map is rebuilt inside the filter for every test that reads
it. Passing the costly columns through ``inline(array(struct(...)))`` (a
Generate of one row per row) stops that: a filter on generated columns cannot
move beneath the generator, so the expressions are computed once, below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, columns: dict[str, Column], keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns plus ``columns`` evaluated once per row."""
    keep = list(df.columns if keep is None else keep)
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*[F.col(c) for c in keep], F.inline(F.array(packed)))
