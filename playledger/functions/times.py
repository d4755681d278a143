"""Timestamp helpers and UTC calendar fields.

All calculations use Unix epoch arithmetic, so results do not depend on the session time zone.
"""

from datetime import MAXYEAR, MINYEAR, UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# ISO-8601 date and time, optional fractional seconds, then Z or an offset.
_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"
)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. A naive datetime is assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def shift_time(instant: Column | str, duration: timedelta) -> Column:
    """Add `duration` to a timestamp. Unlike adding an interval, this ignores daylight saving time."""
    return F.timestamp_micros(F.unix_micros(instant) + micros(duration))


def floor_time(instant: Column | str, step: timedelta) -> Column:
    """Round a timestamp down to a multiple of `step`."""
    epoch_micros = F.unix_micros(instant)
    return F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, F.lit(micros(step))))


def utc_date(instant: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / DAY.total_seconds()).cast("int")
    )


def utc_week(instant: Column | str) -> Column:
    """Return the Monday that starts the timestamp's week in UTC."""
    return F.trunc(utc_date(instant), "week")


def utc_month(instant: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return F.trunc(utc_date(instant), "month")


def utc_hour(instant: Column | str) -> Column:
    """Return the hour of the day in UTC, from 0 to 23."""
    return F.pmod(
        F.floor(F.unix_seconds(instant) / HOUR.total_seconds()), F.lit(24)
    ).cast("int")


def utc_text(instant: Column | str) -> Column:
    """Format a timestamp as `YYYY-MM-DD hh:mm:ss.fff` in UTC."""
    # Add one microsecond so the cast keeps trailing zeros; the substring removes it again.
    epoch_offset = F.expr("interval 1 microsecond") * (
        F.unix_millis(instant) * 1000 + 1
    )
    return (
        (F.expr("timestamp_ntz '1970-01-01'") + epoch_offset)
        .cast("string")
        .substr(1, 23)
    )


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, returning null if it has no time zone, is out of range or is malformed."""
    parsed = text.try_cast("timestamp")
    # An offset can only overflow the supported range in years 0001 and 9999, so only those are parsed twice.
    in_range = text.between("0002", "9999") | F.year(utc_date(parsed)).between(
        MINYEAR, MAXYEAR
    )
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN) & in_range, parsed)


def parse_played_at(text: Column) -> Column:
    """Parse a play's start time, truncated to milliseconds so that all its representations give the same key."""
    return F.timestamp_millis(F.unix_millis(parse_timestamp(text)))


def play_time_buckets(played_at: Column | str) -> dict[str, Column]:
    """Return the minute, hour and date columns stored alongside a play's timestamp."""
    return {
        "played_at_minute_utc": floor_time(played_at, MINUTE),
        "played_at_hour_utc": floor_time(played_at, HOUR),
        "played_at_date_utc": utc_date(played_at),
    }


def observation_time(fetched_at: Column | str) -> Column:
    """Return a player snapshot's timestamp: the poll's fetch time, floored to the second."""
    return floor_time(fetched_at, SECOND)
