"""UTC date and time arithmetic that is independent of the session time zone."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    month,
    pmod,
    substring,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
    year,
)

# Durations in microseconds, the unit of `unix_micros`.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def to_utc(dt: datetime) -> datetime:
    """Convert `dt` to UTC. Naive datetimes are assumed to be in UTC."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def timestamp_lit(dt: datetime) -> Column:
    """Return `dt` as a timestamp literal."""
    return lit(to_utc(dt))


def subtract_years(dt: datetime, years: int) -> datetime:
    """Subtract calendar years from `dt`. 29 February becomes the 28th in non-leap years."""
    try:
        return dt.replace(year=dt.year - years)
    except ValueError:
        return dt.replace(year=dt.year - years, day=28)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def utc_day_text(timestamp: Column | str) -> Column:
    """Format the UTC date of a timestamp as YYYY-MM-DD."""
    return utc_day(timestamp).cast("string")


def month_of_day_text(day_text: Column) -> Column:
    """Extract YYYY-MM from a YYYY-MM-DD string."""
    return substring(day_text, 1, 7)


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return floor(pmod(unix_seconds(timestamp), 86_400) / 3_600).cast("int")


def floor_timestamp(timestamp: Column | str, interval_micros: int) -> Column:
    """Round a timestamp down to a multiple of `interval_micros` since the epoch."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, interval_micros))


def add_micros(timestamp: Column | str, micros: Column | int) -> Column:
    """Add elapsed microseconds to a timestamp, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds elapsed from `start` to `end`."""
    return call_function("div", micros_between(start, end), lit(MICROS_PER_SECOND))


def age_on(birth_date: Column | str, as_of: date) -> Column:
    """Return the age in completed years on `as_of`; negative if `birth_date` is later."""
    birthday = month(birth_date) * 100 + dayofmonth(birth_date)
    is_before_birthday = birthday > as_of.month * 100 + as_of.day
    return as_of.year - year(birth_date) - is_before_birthday.cast("int")
