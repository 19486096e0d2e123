"""Keyed deduplication with an explicit order.

``keep_first`` / ``keep_last`` use ``min_by`` / ``max_by`` over a struct of the
order columns: a hash aggregation with map-side partial aggregation, so a hot
key is reduced inside each task before the shuffle instead of being sorted
whole in one task (which a ``row_number`` window would do).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Per key, the row with the smallest ``order``; all columns kept."""
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*rest), F.struct(*order)).alias("_row"))
    return picked.select(*keys, "_row.*").select(*df.columns)


def keep_last(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Per key, the row with the largest ``order``; all columns kept."""
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("_row"))
    return picked.select(*keys, "_row.*").select(*df.columns)
