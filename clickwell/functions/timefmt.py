"""Epoch time helpers.

Log fields carry epoch seconds or milliseconds as text, and a malformed value
can be any integer. ``timestamp_millis`` raises on overflow, so conversions to
TIMESTAMP are guarded to the years 1 to 9999; formatting goes through
``from_unixtime``, which never raises. Times render in the session time zone;
jobs pin it to UTC (see ``clickwell.session.ensure_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.999 UTC.
MIN_EPOCH_MILLIS = -62135596800000
MAX_EPOCH_MILLIS = 253402300799999

DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def epoch_millis_to_timestamp(millis: Column) -> Column:
    """TIMESTAMP of epoch milliseconds; NULL outside the representable years."""
    return F.when(millis.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS), F.timestamp_millis(millis))


def format_epoch_millis(millis: Column, fmt: str = DATETIME_FORMAT) -> Column:
    """Text of epoch milliseconds with the milliseconds dropped."""
    return F.from_unixtime(F.call_function("div", millis, F.lit(1000)), fmt)


def format_epoch_seconds(seconds: Column, fmt: str = DATETIME_FORMAT) -> Column:
    return F.from_unixtime(seconds, fmt)
