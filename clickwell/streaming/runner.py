"""Running streaming queries.

Jobs take a ``trigger`` argument: a processing-time trigger for a live job
(``{"processingTime": "1 second"}``), or ``{"availableNow": True}`` to process
everything available and stop, which is how a finished table is replayed.
Each query has its own checkpoint folder; restarting with the same folder
resumes from the committed offsets and state.
"""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

AVAILABLE_NOW = {"availableNow": True}


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Start a query. With the default trigger (or ``once``) it processes all
    available input, stops, and this call waits for it; with a live trigger
    (``processingTime``) the query keeps running and is returned at once."""
    query = start(writer, checkpoint, trigger, name)
    if trigger is None or "availableNow" in trigger or "once" in trigger:
        query.awaitTermination()
    return query


def live_or_replay(live: bool, interval: str) -> dict:
    """A processing-time trigger every ``interval`` for a live job, else a
    replay of everything available."""
    return {"processingTime": interval} if live else AVAILABLE_NOW


def rows_dropped_by_watermark(query: StreamingQuery) -> int:
    """Total rows the query's stateful operators dropped as late."""
    total = 0
    for progress in query.recentProgress:
        operators = progress["stateOperators"] if "stateOperators" in progress else []
        for op in operators:
            total += int(op["numRowsDroppedByWatermark"] if "numRowsDroppedByWatermark" in op else 0)
    return total
