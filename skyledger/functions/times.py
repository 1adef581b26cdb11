"""Date and time functions for UTC timestamps stored as ``timestamp_ntz``.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert these values through the session time zone,
shifting any that fall in a daylight-saving gap. The functions here are independent of the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    lit,
    month,
    pmod,
    regexp_extract,
    replace,
    timestamp_add,
    translate,
    when,
    year,
)

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"T(?:[01]\d|2[0-3])(?::[0-5]\d(?::[0-5]\d(?:[.,]\d+)?)?)?"
_OFFSET_PATTERN = r"([+-])([01]\d|2[0-3])(?::?([0-5]\d))?"
# ISO 8601 extended format, followed by its UTC and explicit-offset variants.
ISO_TIME_PATTERN = rf"{_DATE_PATTERN}(?:{_TIME_PATTERN}(?:Z|{_OFFSET_PATTERN})?)?"
_UTC_TIME_PATTERN = rf"^({_DATE_PATTERN}(?:{_TIME_PATTERN}|\z))(?:Z|\+00:00)?\z"
_OFFSET_TIME_PATTERN = rf"^({_DATE_PATTERN}{_TIME_PATTERN}){_OFFSET_PATTERN}\z"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def at(dt: datetime) -> Column:
    """Create a UTC ``timestamp_ntz`` literal."""
    return lit(to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_column(timestamp).cast("date")


def start_of_day(day: Column | str) -> Column:
    """Return the midnight timestamp at the start of a date."""
    return _to_column(day).cast("timestamp_ntz")


def month_key(timestamp: Column | str) -> Column:
    """Return the month as the integer ``year * 100 + month``."""
    return year(timestamp) * 100 + month(timestamp)


def month_key_from_date(dt: date) -> int:
    """Return the ``month_key`` of a Python date or datetime."""
    return dt.year * 100 + dt.month


def epoch_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    since_epoch = _to_column(timestamp) - at(EPOCH)
    return call_function("div", since_epoch, lit(timedelta(microseconds=1)))


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp. Inverse of ``epoch_micros``."""
    return timestamp_add("MICROSECOND", micros, at(EPOCH))


def count_whole_intervals(micros: Column, interval: timedelta) -> Column:
    """Divide a microsecond count by ``interval``, rounding toward negative infinity."""
    interval_micros = lit(to_micros(interval))
    return call_function("div", micros - pmod(micros, interval_micros), interval_micros)


def truncate_to_seconds(timestamp: Column | str) -> Column:
    """Truncate a timestamp to whole seconds."""
    subsecond_micros = pmod(epoch_micros(timestamp), lit(to_micros(SECOND)))
    return timestamp_add("MICROSECOND", -subsecond_micros, _to_column(timestamp))


def parse_time(text: Column) -> Column:
    """Parse an ISO 8601 extended-format string to UTC; return null for malformed or invalid timestamps.

    Timestamps without an offset are treated as UTC. Nearly all inputs are already UTC and need only one regex match.
    """

    def extract_group(index: int) -> Column:
        return regexp_extract(text, _OFFSET_TIME_PATTERN, index)

    def parse_naive(value: Column) -> Column:
        return replace(value, lit(","), lit(".")).try_cast("timestamp_ntz")

    offset_minutes = when(extract_group(2) == "-", -1).otherwise(1) * (
        extract_group(3).try_cast("int") * 60
        + coalesce(extract_group(4).try_cast("int"), lit(0))
    )
    return coalesce(
        parse_naive(regexp_extract(text, _UTC_TIME_PATTERN, 1)),
        timestamp_add("MINUTE", -offset_minutes, parse_naive(extract_group(1))),
    )


def format_time(timestamp: Column | str) -> Column:
    """Format a timestamp as an ISO 8601 string that round-trips through ``parse_time``."""
    return concat(
        translate(_to_column(timestamp).cast("string"), " ", "T"), lit("+00:00")
    )
