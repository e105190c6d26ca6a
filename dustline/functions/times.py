"""UTC time arithmetic and strict timestamp parsing."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
    window,
)

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Timestamp formats used in sensor messages, published results and metric documents.
_DATE = r"^(?!0000)\d{4}-\d\d-\d\d"
SENSOR_TIME_PATTERN = _DATE + r" \d\d:\d\d:\d\d\z"
ISO_TIME_PATTERN = _DATE + r"T\d\d:\d\d:\d\d(\.\d+)?"
ISO_ZONE_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)\z"


def min_timestamp() -> Column:
    """Return a sentinel timestamp earlier than any four-digit year."""
    return timestamp_seconds(lit(-(10**12)))


def max_timestamp() -> Column:
    """Return a sentinel timestamp later than any four-digit year."""
    return timestamp_seconds(lit(10**12))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def time_window(
    time: Column | str, duration: timedelta, slide: timedelta | None = None
) -> Column:
    """Return Spark's epoch-aligned ``window`` column, tumbling unless ``slide`` is given."""
    return window(
        time, to_interval_string(duration), to_interval_string(slide or duration)
    )


def shift_time(time: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(time) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def count_whole_periods(microseconds: Column, period: timedelta) -> Column:
    """Floor-divide ``microseconds`` by ``period``, rounding towards negative infinity."""
    period_micros = lit(to_micros(period))
    return call_function(
        "div", microseconds - pmod(microseconds, period_micros), period_micros
    )


def floor_time(time: Column | str, period: timedelta) -> Column:
    """Truncate a timestamp to the start of its UTC minute, hour or other period."""
    epoch_micros = unix_micros(time)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(period))))


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(count_whole_periods(unix_micros(time), DAY).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(count_whole_periods(unix_micros(time), HOUR), lit(24)).cast("int")


def parse_sensor_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as UTC; return null for any other format or an invalid date."""
    return when(
        text.rlike(SENSOR_TIME_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no zone; return null if it is invalid."""
    zoned_text = when(text.rlike(ISO_TIME_PATTERN + ISO_ZONE_PATTERN), text)
    return zoned_text.when(
        text.rlike(ISO_TIME_PATTERN + r"\z"), concat(text, lit("Z"))
    ).try_cast("timestamp")


def parse_utc_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp ending in ``Z``; return null if it is truncated or otherwise invalid."""
    return when(text.rlike(ISO_TIME_PATTERN + r"Z\z"), text.try_cast("timestamp"))
