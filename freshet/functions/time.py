"""Time column expressions.

All of them work on epoch arithmetic, so calendar days, hours and minutes are
UTC whatever the session time zone is.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def epoch_seconds(text: str) -> int:
    """Seconds since the epoch of a UTC wall-clock text such as ``2026-01-14 09:00:00``."""
    stamp = datetime.fromisoformat(text)
    if stamp.tzinfo is None:
        stamp = stamp.replace(tzinfo=timezone.utc)
    return int(stamp.timestamp())


def ts_lit(value: str | datetime) -> Column:
    """A timestamp literal for a UTC instant, independent of the session time zone."""
    if isinstance(value, datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        seconds = value.timestamp()
    else:
        seconds = epoch_seconds(value)
    return F.timestamp_seconds(F.lit(seconds))


def date_lit(value: str | date) -> Column:
    """A date literal."""
    if isinstance(value, str):
        value = date.fromisoformat(value)
    return F.lit(value)


def epoch_date() -> Column:
    return date_lit("1970-01-01")


def epoch_ts() -> Column:
    return F.timestamp_seconds(F.lit(0))


def floor_div(value: Column, divisor: int) -> Column:
    """Exact integer floor division of a bigint column (also for negative values)."""
    return (value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)


def seconds_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds to a timestamp; null outside the years 1 to 9999, which SQL timestamps cover."""
    return F.when(seconds.between(FIRST_SECOND, LAST_SECOND), F.timestamp_seconds(seconds))


def micros_to_second(micros: Column) -> Column:
    """Epoch microseconds to a timestamp floored to the whole second; null when out of range."""
    return seconds_to_timestamp(floor_div(micros, 1_000_000).cast("bigint"))


def millis_to_second(millis: Column) -> Column:
    """Epoch milliseconds to a timestamp floored to the whole second; null when out of range."""
    return seconds_to_timestamp(floor_div(millis, 1_000).cast("bigint"))


def floor_seconds(ts: Column, step: int) -> Column:
    """Floor a timestamp to a multiple of ``step`` seconds since the epoch (UTC)."""
    return F.timestamp_seconds(floor_div(F.unix_seconds(ts), step).cast("bigint") * F.lit(step))


def floor_to_second(ts: Column) -> Column:
    return F.timestamp_micros(floor_div(F.unix_micros(ts), 1_000_000).cast("bigint") * F.lit(1_000_000))


def floor_to_minute(ts: Column) -> Column:
    return floor_seconds(ts, 60)


def floor_to_hour(ts: Column) -> Column:
    return floor_seconds(ts, 3600)


def utc_date(ts: Column) -> Column:
    """Calendar day (UTC) of a timestamp."""
    return F.date_from_unix_date(floor_div(F.unix_seconds(ts), 86_400).cast("int"))


def week_start(day: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(day, F.pmod(F.dayofweek(day) + F.lit(5), F.lit(7)).cast("int"))


def hour_boundaries(start: Column, end: Column) -> Column:
    """Whole hour boundaries crossed from ``start`` to ``end``.

    Both ends are floored to the hour first, so 10:59 to 12:00 the next day
    counts 26, not the 25 whole hours elapsed.
    """
    return ((F.unix_seconds(floor_to_hour(end)) - F.unix_seconds(floor_to_hour(start))) / F.lit(3600)).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (both already whole seconds)."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def tick_range(spark, start: str, end: str, step_s: int, name: str = "tick"):
    """A one-column DataFrame of timestamps from ``start`` to ``end`` inclusive, every ``step_s`` seconds."""
    first, last = epoch_seconds(start), epoch_seconds(end)
    return spark.range(first, last + 1, step_s).select(F.timestamp_seconds(F.col("id")).alias(name))
