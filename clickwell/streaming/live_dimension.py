"""A dimension kept current from its change stream while events flow.

The versions of each dimension row are keyed state of the stream. Changes update
them, and every event gets the version that was valid at its time.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from clickwell.functions.numbers import strict_int
from clickwell.operators.cdc import site_changes

NAMED = "ts string, userId string, siteId string, siteName string, zoneName string"
VERSION = "valid_from bigint, log_partition bigint, log_offset bigint, site_name string, zone_name string"
VERSION_COLUMNS = [field.split()[0] for field in VERSION.split(", ")]


def _versions(frame) -> list[tuple]:
    """Rows of a frame as versions, with None for missing text."""
    rows = zip(*(frame[column] for column in VERSION_COLUMNS), strict=True)
    return [(int(start), int(part), int(offset), *(text if isinstance(text, str) else None for text in texts)) for start, part, offset, *texts in rows]


class _Versions(StatefulProcessor):
    """One site's versions, in the order in which they became valid."""

    def init(self, handle):
        self.versions = handle.getListState("versions", VERSION)

    def handleInitialState(self, key, initialState, timerValues):
        self.versions.put(_versions(initialState))

    def handleInputRows(self, key, rows, timerValues):
        import pandas as pd

        known, events, changes = [tuple(version) for version in self.versions.get()], [], []
        for frame in rows:
            changes += _versions(frame[frame["valid_from"].notna()])
            events.append(frame[frame["valid_from"].isna()])
        if known and changes:
            first = {}
            for version in sorted(known + changes, key=lambda version: version[:3]):
                first.setdefault((version[0], *version[3:]), version)  # sent again: counts once
            known = list(first.values())
            self.versions.put(known)
        starts = [version[0] for version in known]
        names = [(None, None), *(version[3:] for version in known)]
        for frame in events:
            numbers = frame[["ts", "userId", "siteId"]].astype(object)
            numbers = numbers.where(numbers.notna(), None)
            valid = [names[0] if ts is None else names[bisect_right(starts, int(ts))] for ts in numbers["ts"]]
            yield numbers.assign(siteName=pd.Series([name for name, _ in valid], numbers.index, dtype=object),
                                 zoneName=pd.Series([zone for _, zone in valid], numbers.index, dtype=object))

    def close(self):
        pass


def name_sites(events: DataFrame, changes: DataFrame, sites: DataFrame, copies: int = 8) -> DataFrame:
    """``ts``, ``userId``, ``siteId``, ``siteName`` and ``zoneName`` of a stream of
    click ``events`` (with their topic positions), named by the version of their site
    at ``ts``. ``sites`` holds the first versions, ``changes`` is the stream of change rows.

    Changes of a micro-batch apply before its events. A change that arrives later than
    an event it would have covered leaves that event as it was written. Sites
    that ``sites`` doesn't list have null names. Each site's versions are kept ``copies``
    times, so that the events of a busy site spread over as many tasks. The query needs RocksDB state."""
    every_copy = F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy")
    position = [F.coalesce(F.col(column).cast("bigint"), F.lit(-1)).alias(column) for column in ("log_partition", "log_offset")]
    # Numbers travel as text: pandas would turn whole numbers with nulls among them into floats.
    clicks = events.select(
        strict_int(F.col("siteId")).alias("site"), F.pmod(F.hash("log_partition", "log_offset"), F.lit(copies)).alias("copy"),
        *(F.col(column).cast("string").alias(column) for column in ("ts", "userId", "siteId")),
        *(F.lit(None).cast(field.split()[1]).alias(field.split()[0]) for field in VERSION.split(", ")))
    updates = site_changes(changes).where("site_id IS NOT NULL AND valid_from IS NOT NULL").select(
        F.col("site_id").alias("site"), every_copy, *(F.lit(None).cast("string").alias(column) for column in ("ts", "userId", "siteId")),
        F.unix_millis("valid_from").alias("valid_from"), *position, "site_name", "zone_name")
    first = sites.where("updated_at IS NOT NULL").select(
        F.col("site_id").alias("site"), every_copy, F.unix_millis("updated_at").alias("valid_from"),
        F.lit(-1).cast("bigint").alias("log_partition"), F.lit(-1).cast("bigint").alias("log_offset"), "site_name", "zone_name")
    named = clicks.unionByName(updates).groupBy("site", "copy").transformWithStateInPandas(
        _Versions(), NAMED, "Append", "None", initialState=first.groupBy("site", "copy"))
    return named.select(*(F.col(column).cast("bigint").alias(column) for column in ("ts", "userId", "siteId")), "siteName", "zoneName")
