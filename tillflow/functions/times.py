"""Date and time arithmetic on event times (epoch seconds) and TIMESTAMP columns."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# 9999-12-31 23:59:59 UTC. Larger values come from tills that send milliseconds or invalid data.
_MAX_DATE_EPOCH_SECONDS = 253_402_300_799

# Approximate limit of Spark's 64-bit microsecond timestamps.
_MAX_FORMATTABLE_SECONDS = 9 * 10**12


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform floor division that is exact for 64-bit and negative integers."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def day_start(day: date) -> int:
    """Return the start of a UTC day in epoch seconds."""
    return int(datetime.combine(day, time(), UTC).timestamp())


def is_in_date_range(seconds: Column) -> Column:
    """Check whether an event time falls within the UTC years 1970 to 9999."""
    return seconds.between(0, _MAX_DATE_EPOCH_SECONDS)


def is_valid_event_time(seconds: Column, arrival_time: Column) -> Column:
    """Check whether an event time is non-negative and no later than the record's arrival time."""
    return seconds.between(0, F.unix_seconds(arrival_time))


def epoch_to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a date."""
    return F.date_from_unix_date(floor_div(seconds, DAY).cast("int"))


def epoch_to_hour(seconds: Column) -> Column:
    """Extract the hour of the day (0 to 23) from epoch seconds."""
    return floor_div(F.pmod(seconds, F.lit(DAY)), HOUR).cast("int")


def event_day(seconds: Column) -> Column:
    """Return the UTC date of an event time, or null if it is outside the supported date range."""
    return F.when(is_in_date_range(seconds), epoch_to_date(seconds))


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_to_date(F.unix_seconds(timestamp))


def explode_dates_within(timestamp: Column, seconds: int) -> Column:
    """Explode into one row per UTC date within `seconds` of the timestamp."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.explode(
        F.sequence(
            epoch_to_date(epoch_seconds - seconds),
            epoch_to_date(epoch_seconds + seconds),
        )
    )


def to_epoch_seconds(timestamp: Column | None = None) -> Column:
    """Convert a timestamp (the current time by default) to epoch seconds, rounding down."""
    return F.unix_seconds(F.current_timestamp() if timestamp is None else timestamp)


def to_local_seconds(seconds: Column, time_zone: str) -> Column:
    """Shift an event time so that `epoch_to_date` and `epoch_to_hour` return local values; null if out of range."""
    timestamp = F.timestamp_seconds(F.when(is_in_date_range(seconds), seconds))
    return F.unix_seconds(F.from_utc_timestamp(timestamp, time_zone))


def format_event_time(seconds: Column, time_zone: str = "UTC") -> Column:
    """Format an event time as `yyyy-MM-dd HH:mm:ss`, or return null if it is out of range.

    Years outside 0 to 9999 are signed. Uses TIMESTAMP_NTZ, since `from_unixtime` would apply the session time zone.
    """
    safe_seconds = F.when(
        seconds.between(-_MAX_FORMATTABLE_SECONDS, _MAX_FORMATTABLE_SECONDS), seconds
    )
    timestamp = F.timestamp_add(
        "SECOND", safe_seconds, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    if time_zone != "UTC":
        timestamp = F.convert_timezone(F.lit("UTC"), F.lit(time_zone), timestamp)
    return timestamp.cast("string")
