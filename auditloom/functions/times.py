"""Time arithmetic on epoch microseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
HOURS_PER_WEEK = 168

# ISO 8601 with up to nine fractional digits and a mandatory offset.
_SENDER_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)\z"
)

# The epoch began on a Thursday, three days into the week.
_EPOCH_HOUR_OF_WEEK = 72


def parse_sender_timestamp(header: Column) -> Column:
    """Parse a timestamp header; null if it is missing, malformed or not a valid date and time."""
    return when(header.rlike(_SENDER_TIMESTAMP_PATTERN), header.try_cast("timestamp"))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full 64-bit range."""
    truncated = call_function("div", value, lit(divisor))
    return truncated - (value % divisor < 0).cast("bigint")


def slot(timestamp: Column | str, width: int) -> Column:
    """Return the index of a timestamp's epoch-aligned time bucket of ``width`` microseconds."""
    return floor_div(unix_micros(timestamp), width)


def slot_start(index: Column, width: int) -> Column:
    """Return the start timestamp of a time bucket, given its index from :func:`slot`."""
    return timestamp_micros(index * width)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(slot(timestamp, DAY).cast("int"))


def is_weekend(epoch_hour: Column) -> Column:
    """Check whether an hourly time bucket falls on a Saturday or Sunday in UTC."""
    return pmod(epoch_hour + _EPOCH_HOUR_OF_WEEK, HOURS_PER_WEEK) >= 5 * 24


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)
