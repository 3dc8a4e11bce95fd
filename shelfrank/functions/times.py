"""Helpers for UTC ``timestamp_ntz`` values, all independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(value: datetime | None) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal. Naive datetimes are treated as UTC."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if value.tzinfo is not None:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def seconds(count: int) -> Column:
    """Return an interval of ``count`` seconds."""
    return F.expr(f"INTERVAL '{count:d}' SECOND")


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the ``bucket_seconds``-wide time bucket containing ``timestamp``."""
    return F.floor(
        (timestamp - timestamp_literal(datetime.min)).cast("bigint") / bucket_seconds
    )


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of the hour."""
    return F.timestamp_add(
        "HOUR", time_bucket(timestamp, HOUR), timestamp_literal(datetime.min)
    )


def millis_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in milliseconds, rounded down."""
    return F.floor((end - start).cast("decimal(20,6)") * 1000).cast("bigint")


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp like ``2025-01-06T08:30:00.250000``, omitting a zero fraction."""
    text = F.replace(timestamp.cast("string"), F.lit(" "), F.lit("T"))
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)
