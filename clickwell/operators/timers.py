"""Per-key timers at fixed boundaries.

A record at time ``t`` (ms) arms a timer for its key at
``t - t % period + period``: the end of the period containing ``t``, so a
record exactly on a boundary waits for the next one. Timers of one key at one
instant merge.

Armed timers are keyed state of the stream. They outlive a restart, fire when
the clock reaches them, whether or not new records come in, and then leave the
state. The state is keyed by timer, not by key alone, so a key with a large
share of the records spreads over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor


def fire_time(t_millis, period_millis: int = 10_000):
    return t_millis - (t_millis % F.lit(period_millis)) + F.lit(period_millis)


class _Armed(StatefulProcessor):
    """The records of one timer until it fires."""

    def __init__(self, columns: list[str]):
        self.columns = columns

    def init(self, handle):
        self.handle = handle
        self.records = handle.getValueState("records", "row_count bigint")

    def _fired(self, timer, records: int):
        import pandas as pd

        return pd.DataFrame([(*timer, records)], columns=self.columns)

    def handleInputRows(self, key, rows, timerValues):
        records = sum(len(frame) for frame in rows)
        if key[-1] <= timerValues.getCurrentProcessingTimeInMs():
            yield self._fired(key, records)  # already due
            return
        waiting = self.records.get()
        if waiting is None:
            self.handle.registerTimer(key[-1])
        self.records.update((records + (waiting[0] if waiting else 0),))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        waiting = self.records.get()
        self.records.clear()
        yield self._fired(key, waiting[0])

    def close(self):
        pass


def fire_timers(stream: DataFrame, key: str, t_millis: str, period_millis: int = 10_000) -> DataFrame:
    """Arm a timer for every record of a stream; one row (``key``, ``fire_time``,
    ``row_count``) for each that fires. Records that arrive after their timer's
    time fire it once more with their own number. Records without a time are left out.

    The query needs RocksDB state, and a trigger that ends by itself only
    if it is ``once``: a stream with timers always waits for the clock."""
    armed = stream.where(F.col(t_millis).isNotNull()).select(key, fire_time(F.col(t_millis), period_millis).cast("bigint").alias("fire_time"))
    columns = f"{key} {armed.schema[key].dataType.simpleString()}, fire_time bigint, row_count bigint"
    return armed.groupBy(key, "fire_time").transformWithStateInPandas(_Armed([key, "fire_time", "row_count"]), columns, "Append", "ProcessingTime")


def waiting_timers(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The timers still armed in a query's checkpoint, with their records so far."""
    state = spark.read.format("statestore").option("path", checkpoint).option("stateVarName", "records").load()
    return state.select("key.*", "value.*")
