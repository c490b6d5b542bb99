"""Conversions between UTC timestamps stored as TIMESTAMP_NTZ and Unix epoch values.

Spark's ``unix_millis``, ``date_trunc`` and ``timestampdiff`` depend on the session time zone.
Interval arithmetic on TIMESTAMP_NTZ does not, so these helpers behave the same in every session.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_S = 60
HOUR_S = 3600
DAY_S = 86400
SECOND_MS = 1000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_YEAR_ONE = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_YEAR_ONE_TO_EPOCH_S = 62_135_596_800


def _to_column(value: Column | str) -> Column:
    return F.expr(value) if isinstance(value, str) else value


def utc_literal(timestamp: datetime) -> Column:
    """Convert a naive UTC datetime to a literal; ``lit`` would use the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def epoch_seconds(timestamp: str) -> Column:
    """Return whole seconds since the Unix epoch. Counting from year 1 makes the cast round down."""
    return F.expr(f"CAST({timestamp} - {_YEAR_ONE} AS BIGINT) - {_YEAR_ONE_TO_EPOCH_S}")


def epoch_millis(timestamp: str) -> Column:
    """Return whole milliseconds since the Unix epoch."""
    return F.expr(
        f"CAST(floor(CAST({timestamp} - {_EPOCH} AS DECIMAL(18, 6)) * 1000) AS BIGINT)"
    )


def from_epoch_seconds(seconds: Column | str) -> Column:
    return F.timestamp_add("SECOND", _to_column(seconds), F.expr(_EPOCH))


def from_epoch_millis(millis: Column | str) -> Column:
    return F.timestamp_add("MILLISECOND", _to_column(millis), F.expr(_EPOCH))


def floor_to(value: Column | str, step: int) -> Column:
    """Round an integer down to a multiple of ``step``, towards negative infinity."""
    value = _to_column(value)
    return value - F.pmod(value, F.lit(step))


def bucket_start(timestamp: str, bucket_seconds: int) -> Column:
    """Round a timestamp down to the start of its fixed-width time bucket."""
    return from_epoch_seconds(floor_to(epoch_seconds(timestamp), bucket_seconds))
