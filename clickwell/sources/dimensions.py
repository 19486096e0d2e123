"""Dimension tables: reading them from a database, and keeping a copy fresh."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

def read_jdbc_dimension(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                        num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Read a relational table; names and types come from the database catalog.

    With ``partition_column`` the read is split into ``num_partitions``
    parallel range queries between the column's current minimum and maximum.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b", properties=props
    ).first()
    lo, hi = (bounds["lo"] or 0), (bounds["hi"] or 0)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=num_partitions, properties=props)


class RefreshingDimension:
    """A small dimension cached between micro-batches and reloaded once it is
    older than ``refresh_seconds``.

    ``loader`` returns the dimension as a DataFrame; the cached copy is
    persisted and the previous copy released on reload. ``clock`` returns
    seconds (monotonic by default) and can be replaced in tests.
    """

    def __init__(self, loader: Callable[[], DataFrame], refresh_seconds: float,
                 clock: Callable[[], float] = time.monotonic):
        self.loader = loader
        self.refresh_seconds = refresh_seconds
        self.clock = clock
        self._cached: DataFrame | None = None
        self._loaded_at = 0.0
        self.loads = 0

    def current(self) -> DataFrame:
        now = self.clock()
        if self._cached is None or now - self._loaded_at > self.refresh_seconds:
            fresh = self.loader().persist()
            if self._cached is not None:
                self._cached.unpersist()
            self._cached, self._loaded_at = fresh, now
            self.loads += 1
        return self._cached

    def release(self) -> None:
        if self._cached is not None:
            self._cached.unpersist()
            self._cached = None
