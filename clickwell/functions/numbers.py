"""Strict text-to-number conversion.

Spark's casts trim spaces and accept forms such as '+5'; the jobs accept only
plain integers (optional minus, digits) and plain decimals, and give NULL for
anything else instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^-?[0-9]+$"
DECIMAL_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def strict_bigint(text: Column) -> Column:
    """BIGINT of an integer text (``INTEGER_PATTERN``); NULL for other text or
    when out of range.

    ``try_cast`` to BIGINT accepts exactly an optional sign and digits with
    optional surrounding spaces, so requiring the first character to be '-'
    or a digit and the last to be a digit leaves the pattern, without running
    a regular expression per value.
    """
    first = F.substring(text, 1, 1)
    last = F.substring(text, -1, 1)
    plain = ((first == F.lit("-")) | first.between("0", "9")) & last.between("0", "9")
    return F.when(plain, text.try_cast("bigint"))


def strict_int(value: Column) -> Column:
    """INT of a BIGINT or integer text; NULL when outside the INT range."""
    return value.try_cast("int")


def strict_double(text: Column) -> Column:
    """DOUBLE of a decimal text such as '-12.50'; NULL for other text."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
