"""UTC timestamp, date and hour helpers, independent of the session and system time zones."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, timestamp_micros

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def as_utc(dt: datetime) -> datetime:
    """Convert `dt` to UTC. A naive datetime is assumed to be in UTC already."""
    return (
        dt.replace(tzinfo=timezone.utc)
        if dt.tzinfo is None
        else dt.astimezone(timezone.utc)
    )


def from_micros(micros: int) -> datetime:
    return _EPOCH + timedelta(microseconds=micros)


def timestamp_literal(dt: datetime) -> Column:
    """Convert `dt` to a timestamp literal."""
    return expr(
        f"timestamp_micros({(as_utc(dt) - _EPOCH) // timedelta(microseconds=1)})"
    )


def epoch_bucket(column: str, bucket_micros: int) -> Column:
    """Return the bucket index of a timestamp column, counting intervals of `bucket_micros` from the epoch."""
    return expr(
        f"(unix_micros({column}) - pmod(unix_micros({column}), {bucket_micros})) div {bucket_micros}"
    )


def utc_day(column: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return date_from_unix_date(epoch_bucket(column, MICROS_PER_DAY).cast("int"))


def utc_hour(column: str) -> Column:
    """Truncate a timestamp column to the UTC hour."""
    return timestamp_micros(epoch_bucket(column, MICROS_PER_HOUR) * MICROS_PER_HOUR)
