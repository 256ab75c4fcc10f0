"""Date and time arithmetic in UTC, independent of the session time zone.

Functions take ``timestamp`` values unless they specify ``timestamp_ntz``, which planning tables and node files use.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def _period_index_sql(timestamp: str, period: timedelta) -> str:
    return f"((unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {_to_micros(period)})) DIV {_to_micros(period)})"


def period_index(timestamp: str, period: timedelta) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return F.expr(_period_index_sql(timestamp, period))


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(
        f"date_from_unix_date(int({_period_index_sql(timestamp, timedelta(days=1))}))"
    )


def utc_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.expr(
        f"timestamp_seconds({_period_index_sql(timestamp, timedelta(hours=1))} * {SECONDS_PER_HOUR})"
    )


def shift_timestamp(timestamp: str, offset: timedelta) -> Column:
    """Shift a timestamp by an exact duration."""
    return F.expr(f"timestamp_micros(unix_micros({timestamp}) + {_to_micros(offset)})")


def seconds_between(start: str, end: str) -> Column:
    """Return the signed difference between two timestamps in fractional seconds."""
    return F.expr(f"(unix_micros({end}) - unix_micros({start})) / 1e6")


def seconds_between_times(start: str, end: str) -> Column:
    """Return the difference between two ``timestamp_ntz`` values in whole seconds."""
    return F.expr(f"bigint({end} - {start})")


def to_utc(dt: datetime) -> datetime:
    """Convert a Python datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Convert a Python datetime to a ``timestamp_ntz`` literal in UTC, for comparison with timezone-naive columns."""
    return F.expr(
        f"TIMESTAMP_NTZ '{to_utc(dt).replace(tzinfo=None).isoformat(sep=' ')}'"
    )
