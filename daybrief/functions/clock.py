"""Arithmetic on ``timestamp_ntz`` columns that is independent of the session time zone.

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` interpret a ``timestamp_ntz`` in the session
time zone, which shifts times that fall in a daylight-saving gap. Interval arithmetic does not.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_add,
    date_from_unix_date,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# The time of day at which the reports are sent.
REPORT_TIME = timedelta(hours=11)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _epoch() -> Column:
    return lit(EPOCH.isoformat()).cast("timestamp_ntz")


def _floor_divide(micros: Column, interval: timedelta) -> Column:
    divisor = lit(interval // MICROSECOND)
    return call_function("div", micros - pmod(micros, divisor), divisor)


def event_day(timestamp: Column | str = "time") -> Column:
    """Return the calendar date of a timestamp."""
    return _to_column(timestamp).cast("date")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole microseconds from ``start`` to ``end``."""
    return call_function("div", _to_column(end) - _to_column(start), lit(MICROSECOND))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / 1e6


def slot_number(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the index of the epoch-aligned time bucket of length ``interval`` that contains ``timestamp``."""
    return _floor_divide(micros_between(_epoch(), timestamp), interval)


def slot_start(bucket_index: Column | str, interval: timedelta) -> Column:
    """Return the start timestamp of a time bucket."""
    return _epoch() + _to_column(bucket_index) * lit(interval)


def to_zoned_timestamp(timestamp: Column | str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a zoned timestamp, as required for watermarks."""
    return timestamp_micros(micros_between(_epoch(), timestamp))


def to_timestamp_ntz(zoned_timestamp: Column | str) -> Column:
    """Convert a zoned timestamp to a UTC ``timestamp_ntz``; the inverse of :func:`to_zoned_timestamp`."""
    return slot_start(unix_micros(zoned_timestamp), MICROSECOND)


def local_day(zoned_timestamp: Column | str, time_zone: str) -> Column:
    """Return the calendar date of a zoned timestamp in ``time_zone``, accounting for daylight saving."""
    local_micros = unix_micros(from_utc_timestamp(zoned_timestamp, time_zone))
    return date_from_unix_date(_floor_divide(local_micros, DAY).cast("int"))


def report_timestamp(as_of: Column | date) -> Column:
    """Return the timestamp at which the reports for a run date are sent."""
    return lit(as_of).cast("timestamp_ntz") + lit(REPORT_TIME)


def loaded_before_report() -> Column:
    """Check whether a row was loaded by the time the report for its event date was sent."""
    return col("loaded_at") <= report_timestamp(date_add("event_date", 1))


def loaded_within(max_delay: timedelta) -> Column:
    """Check whether a row was loaded no earlier than its event time and at most ``max_delay`` after it."""
    loaded_at = col("loaded_at")
    return col("time").isNotNull() & col("time").between(
        loaded_at - lit(max_delay), loaded_at
    )
