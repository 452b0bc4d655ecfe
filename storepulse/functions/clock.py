"""Epoch-based time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
EARLIEST_MS = -62_135_596_800_000
LATEST_MS = 253_402_300_799_999
# Five 400-year Gregorian cycles, so the offset preserves calendar dates.
_STREAM_OFFSET_MS = 5 * 146_097 * DAY_MS
_MAX_STREAM_MS = 2**63 // 1000 - _STREAM_OFFSET_MS - DAY_MS


def floor_div(dividend: Column, divisor: int) -> Column:
    """Return the floor of ``dividend / divisor``, exact over the full bigint range."""
    return F.call_function("div", dividend, F.lit(divisor)) - (
        dividend % divisor < 0
    ).cast("long")


def minute_of(millis: Column) -> Column:
    """Convert epoch milliseconds to epoch minutes, rounding down."""
    return floor_div(millis, MINUTE_MS)


def event_time(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1 to 9999."""
    return F.when(millis.between(EARLIEST_MS, LATEST_MS), F.timestamp_millis(millis))


def to_watermark_time(millis: Column) -> Column:
    """Convert non-null epoch milliseconds to a shifted watermark timestamp, used only to decide when windows close.

    Spark's watermark starts in 1970 and would drop older events as late, even in the first batch. Timestamps are
    therefore shifted forward by exactly 2,000 years, so progress reports show a 2025 watermark as the same date in
    4025. Inputs before the year 1 or near the maximum timestamp are clamped.
    """
    clamped_millis = F.least(
        F.greatest(millis, F.lit(EARLIEST_MS)), F.lit(_MAX_STREAM_MS)
    )
    return F.timestamp_millis(clamped_millis + _STREAM_OFFSET_MS)


def minute_to_timestamp(minute: Column) -> Column:
    """Return the start timestamp of an epoch minute, or null on overflow."""
    return F.timestamp_micros(F.try_multiply(minute, F.lit(MINUTE_MS * 1000)))


def timestamp_to_tick(timestamp: Column, interval_seconds: int) -> Column:
    """Return the index of the first tick at or after ``timestamp``, with ticks ``interval_seconds`` apart."""
    return -floor_div(-F.unix_micros(timestamp), interval_seconds * 1_000_000)


def tick_to_timestamp(tick: Column, interval_seconds: int) -> Column:
    """Convert a tick index to its timestamp."""
    return F.timestamp_seconds(tick * interval_seconds)


def format_utc_seconds(timestamp: Column) -> Column:
    """Format ``timestamp`` in UTC as 'yyyy-MM-dd HH:mm:ss', truncating fractional seconds."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast("string")


def format_utc_millis(timestamp: Column) -> Column:
    """Format ``timestamp`` in UTC as 'yyyy-MM-dd HH:mm:ss.SSS'."""
    millis = F.pmod(F.unix_millis(timestamp), F.lit(SECOND_MS)).cast("string")
    return F.concat(format_utc_seconds(timestamp), F.lit("."), F.lpad(millis, 3, "0"))
