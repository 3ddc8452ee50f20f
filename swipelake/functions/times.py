"""Event-time parsing and UTC calendar arithmetic.

These functions are independent of the session time zone, so results are the same on every machine
and the library never has to change the caller's session.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    trim,
    unix_date,
    when,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7

_DATE_PATTERN = r"\d\d\d\d-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d{1,6}+)?+"
_OFFSET_PATTERN = r"(?:[+-]\d\d:\d\d|Z)"


def parse_event_time(text: Column) -> Column:
    """Parse an ISO-8601 string into a timestamp, returning null if it is invalid.

    Times without an offset are UTC, date-only values are midnight and surrounding spaces are
    ignored. The patterns reject input that Spark's lenient cast would accept, such as a bare year.
    """

    def fully_matches(*patterns: str) -> Column:
        return text.rlike(rf"\A *+{''.join(patterns)} *+\z")

    return (
        when(fully_matches(_DATE_PATTERN, _TIME_PATTERN, _OFFSET_PATTERN), text)
        .when(fully_matches(_DATE_PATTERN, _TIME_PATTERN), concat(trim(text), lit("Z")))
        .when(fully_matches(_DATE_PATTERN), concat(trim(text), lit("T00:00:00Z")))
        .try_cast("timestamp_ltz")
    )


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark triggers, watermarks and windows."""
    return f"{to_micros(duration)} microseconds"


def from_unix_micros(unix_micros: int) -> datetime:
    """Convert ``unix_micros`` to a UTC datetime. A collected timestamp would be in local time."""
    return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=unix_micros)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime(day.year, day.month, day.day, tzinfo=UTC)


def shift_timestamp(ts: Column | str, duration: timedelta) -> Column:
    """Shift a timestamp by an exact duration; adding an interval would be affected by DST."""
    return timestamp_micros(F.unix_micros(ts) + to_micros(duration))


def time_bucket(ts: Column | str, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of the given width that contains ``ts``."""
    epoch_micros = F.unix_micros(ts)
    width_micros = lit(to_micros(width))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, width_micros), width_micros
    )


def utc_date(ts: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(time_bucket(ts, DAY).cast("int"))


def end_of_day(day: Column | str) -> Column:
    """Return the timestamp of the last microsecond of a UTC date."""
    return timestamp_micros((unix_date(day) + 1) * to_micros(DAY) - 1)


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(time_bucket(ts, HOUR), lit(24)).cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6
