"""Date and time expressions that are independent of the Spark session time zone."""

from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventmart.conventions import TIME_ZONE

MICROSECOND = timedelta(microseconds=1)
SECONDS_PER_DAY = 86_400


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the time bucket of size ``width`` containing ``timestamp``. Bucket 0 starts at the epoch."""
    micros = F.unix_micros(timestamp)
    width_micros = F.lit(width // MICROSECOND)
    return F.call_function("div", micros - F.pmod(micros, width_micros), width_micros)


def local_date(timestamp: Column | str, tz: str = TIME_ZONE) -> Column:
    """Return the calendar date of ``timestamp`` in ``tz``."""
    seconds = F.unix_seconds(F.from_utc_timestamp(timestamp, tz))
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def local_time(timestamp: Column | str, tz: str = TIME_ZONE) -> Column:
    """Convert ``timestamp`` to local time in ``tz``, as a ``timestamp_ntz``."""
    micros = F.unix_micros(F.from_utc_timestamp(timestamp, tz))
    return F.timestamp_add(
        "MICROSECOND", micros, F.lit("1970-01-01").cast("timestamp_ntz")
    )


def local_hour(timestamp: Column | str, tz: str = TIME_ZONE) -> Column:
    """Return the hour of the day (0-23) in ``tz``."""
    return F.floor(
        F.pmod(F.unix_seconds(F.from_utc_timestamp(timestamp, tz)), SECONDS_PER_DAY)
        / 3600
    )


def start_of_local_hour(timestamp: Column | str, tz: str = TIME_ZONE) -> Column:
    """Truncate ``timestamp`` to the start of its local hour in ``tz``."""
    seconds_into_hour = F.pmod(
        F.unix_seconds(F.from_utc_timestamp(timestamp, tz)), 3600
    )
    return F.timestamp_seconds(F.unix_seconds(timestamp) - seconds_into_hour)


def local_time_to_instant(
    day: Column, tz: str = TIME_ZONE, time_of_day: timedelta = timedelta()
) -> Column:
    """Convert a local ``day`` and ``time_of_day`` in ``tz`` to a UTC timestamp."""
    seconds = F.unix_date(day).cast("long") * SECONDS_PER_DAY + int(
        time_of_day.total_seconds()
    )
    return F.to_utc_timestamp(F.timestamp_seconds(seconds), tz)


def local_load_time(
    tz: str = TIME_ZONE, now: datetime | Column | None = None
) -> Column:
    """Return a mart row's load timestamp as local time in ``tz``. ``now`` overrides the current time."""
    return local_time(F.current_timestamp() if now is None else F.lit(now), tz)


def calendar_year(day: Column | str) -> Column:
    return F.year(day).cast("long")


def calendar_month(day: Column | str) -> Column:
    return F.month(day).cast("long")


def day_of_week(day: Column | str) -> Column:
    """Return the day of the week, from 1 (Sunday) to 7 (Saturday)."""
    return F.dayofweek(day).cast("long")


def sunday_week_of_year(day: Column | str) -> Column:
    """Return the week number (0-53), where week 1 starts on the year's first Sunday. This is not the ISO week."""
    return F.floor((F.dayofyear(day) + 7 - F.dayofweek(day)) / 7)


def week_start(day: Column | str) -> Column:
    """Return the latest Sunday on or before ``day``."""
    return F.date_sub(day, F.dayofweek(day) - 1)


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact ``duration`` to ``timestamp``, regardless of DST or other UTC offset changes."""
    return F.timestamp_micros(F.unix_micros(timestamp) + duration // MICROSECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return micros_between(start, end) / 1e6


def get_target_date(run_date: date | str, lag_days: int = 0) -> date:
    """Return the date to process: ``lag_days`` before ``run_date``, which may be an ISO date string."""
    if isinstance(run_date, str):
        run_date = date.fromisoformat(run_date)
    return run_date - timedelta(days=lag_days)


def local_midnight(day: date, tz: str = TIME_ZONE) -> datetime:
    """Return the start of ``day`` in ``tz`` as a timezone-aware datetime."""
    return datetime.combine(day, time(), ZoneInfo(tz))
