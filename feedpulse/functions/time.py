"""Event-time arithmetic on epoch milliseconds.

Windows are aligned to the epoch and half-open, ``[s, s + size)``.  Working on
BIGINT milliseconds keeps the arithmetic exact; timestamps are produced only
at the edges, in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60_000


def window_start(ms: Column, size_ms: int) -> Column:
    """Start of the tumbling window of ``size_ms`` that holds ``ms`` (floor, also below 0)."""
    return ms - F.pmod(ms, F.lit(size_ms))


def to_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, microseconds truncated toward minus infinity."""
    return F.unix_millis(ts)


def utc_ntz_to_ms(ts: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP_NTZ read as a UTC wall clock.

    The cast reads the wall clock in the session time zone, which
    :func:`feedpulse.session.prepare` pins to UTC.
    """
    return F.unix_millis(ts.cast("timestamp"))


def from_ms(ms: Column) -> Column:
    """A UTC timestamp from epoch milliseconds."""
    return F.timestamp_millis(ms)


def minute_folder(ts: Column) -> Column:
    """The archive folder name of a time: ``yyyy-MM-dd-HH-mm`` in UTC."""
    return F.date_format(ts, "yyyy-MM-dd-HH-mm")


def java_date_text(ts: Column) -> Column:
    """A time printed like ``Mon Jan 01 00:01:00 UTC 2024`` (English, UTC)."""
    return F.date_format(ts, "EEE MMM dd HH:mm:ss zzz yyyy")
