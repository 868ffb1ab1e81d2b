"""Date and time helpers that are independent of the session time zone.

Spark's `date_trunc`, `hour` and `to_date` interpret timestamps in the session time zone. The warehouse
uses UTC, so these functions use epoch arithmetic instead. Jobs represent hours as epoch hours
(whole hours since the Unix epoch). String arguments other than time zones are SQL expressions.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US

# Interval between runs of the scheduled job.
CYCLE_US = HOUR_US // 4

# The ports' time zone and their local peak hours (inclusive range).
LOCAL_ZONE = "Asia/Manila"
PEAK_HOURS = (6, 20)


def to_micros(dt: datetime) -> int:
    """Convert a timezone-aware datetime to epoch microseconds."""
    return (dt - EPOCH) // timedelta(microseconds=1)


def from_micros(microseconds: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + timedelta(microseconds=microseconds)


def floor_hour(dt: datetime) -> int:
    """Return the epoch hour containing `dt`."""
    return to_micros(dt) // HOUR_US


def ceil_hour(dt: datetime) -> int:
    """Return the first epoch hour that starts at or after `dt`."""
    return -(-to_micros(dt) // HOUR_US)


def truncate(dt: datetime, unit: timedelta) -> datetime:
    """Truncate a datetime to the start of its UTC hour or day."""
    return EPOCH + (dt - EPOCH) // unit * unit


def _floor_div(microseconds: str, unit_us: int) -> str:
    return f"(({microseconds} - pmod({microseconds}, {unit_us})) div {unit_us})"


def epoch_hour(timestamp: str, shift_us: int = 0) -> Column:
    """Return the epoch hour of a timestamp after offsetting it by `shift_us`."""
    return F.expr(_floor_div(f"unix_micros({timestamp}) + {shift_us}", HOUR_US))


def epoch_hour_to_timestamp(hour_expr: str) -> Column:
    """Return the start timestamp of an epoch hour."""
    return F.expr(f"timestamp_micros(({hour_expr}) * {HOUR_US})")


def floor_timestamp(timestamp: str, unit_us: int) -> Column:
    """Round a timestamp down to a multiple of `unit_us`."""
    return F.expr(
        f"timestamp_micros(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {unit_us}))"
    )


def ceil_timestamp(timestamp: str, unit_us: int) -> Column:
    """Round a timestamp up to a multiple of `unit_us`."""
    return F.expr(
        f"timestamp_micros(unix_micros({timestamp}) + pmod(-unix_micros({timestamp}), {unit_us}))"
    )


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(
        f"date_from_unix_date(int({_floor_div(f'unix_micros({timestamp})', DAY_US)}))"
    )


def collect_distinct_dates(df: DataFrame, timestamp: str) -> list[date]:
    """Collect distinct UTC dates as literals for partition pruning. The result size is bounded by the date range."""
    return [day for (day,) in df.select(utc_date(timestamp)).distinct().collect()]


def utc_hour_of_day(timestamp: str) -> Column:
    """Return the UTC hour (0-23) of a timestamp."""
    return F.expr(f"int(pmod(unix_micros({timestamp}), {DAY_US}) div {HOUR_US})")


def local_date(timestamp: str, time_zone: str = LOCAL_ZONE) -> Column:
    """Return the date of a timestamp in the given time zone."""
    return utc_date(f"from_utc_timestamp({timestamp}, {time_zone!r})")


def local_hour_of_day(timestamp: str, time_zone: str = LOCAL_ZONE) -> Column:
    """Return the hour (0-23) of a timestamp in the given time zone."""
    return utc_hour_of_day(f"from_utc_timestamp({timestamp}, {time_zone!r})")


def is_peak_hour(hour_of_day: Column) -> Column:
    """Return whether a local hour falls within `PEAK_HOURS`."""
    return hour_of_day.between(*PEAK_HOURS)


def micros_between(start: str, end: str) -> Column:
    """Return the elapsed microseconds from `start` to `end`."""
    return F.expr(f"unix_micros({end}) - unix_micros({start})")


def seconds_between(start: str, end: str) -> Column:
    """Return the elapsed seconds from `start` to `end`, including fractional seconds."""
    return F.expr(f"(unix_micros({end}) - unix_micros({start})) / 1e6")
