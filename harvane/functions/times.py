"""UTC date arithmetic and strict timestamp parsing, independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    substring_index,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

from harvane.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The three supported timestamp formats. The patterns validate the format; the cast then rejects
# invalid dates and offsets beyond 18 hours.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
EXPORT_TIME_PATTERN = rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"
BOUND_PATTERN = rf"\A{_DATE_PATTERN} {_TIME_PATTERN}[+-]\d{{4}}\z"
REQUEST_START_PATTERN = (
    rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}(?:\.\d{{1,6}})?(?:Z|[+-]\d\d:\d\d)\z"
)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def period_index(time: ColumnOrName, seconds: int) -> Column:
    """Return the number of whole periods of length `seconds` between the epoch and `time`."""
    return floor(unix_seconds(time) / seconds)


def period_start(time: ColumnOrName, seconds: int) -> Column:
    """Truncate `time` to the start of its fixed-length period, such as a second or an hour."""
    return timestamp_seconds(period_index(time, seconds) * seconds)


def add_seconds(time: ColumnOrName, seconds: int) -> Column:
    """Add elapsed seconds to `time`, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(time) + seconds * 1_000_000)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds from `start` to `end`, rounded down."""
    return unix_seconds(timestamp_micros(unix_micros(end) - unix_micros(start)))


def utc_date(time: ColumnOrName) -> Column:
    """Return the UTC date of `time`."""
    return date_from_unix_date(period_index(time, DAY).cast("int"))


def day_bucket(time: ColumnOrName) -> Column:
    """Format the UTC date of `time` as `yyyy-MM-dd`."""
    return utc_date(time).cast("string")


def utc_month(time: ColumnOrName) -> Column:
    """Format the UTC month of `time` as `yyyy-MM`."""
    return substring_index(day_bucket(time), "-", 2)


def week_start(time: ColumnOrName) -> Column:
    """Return the Monday that starts the UTC week containing `time`."""
    day = utc_date(time)
    return date_sub(day, weekday(day))


def format_utc(time: ColumnOrName) -> Column:
    """Format `time` in UTC, truncated to seconds, e.g. `2024-03-09 17:45:30+0000`."""
    epoch = lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc_ntz = timestamp_add("SECOND", unix_seconds(time), epoch)
    return concat(utc_ntz.cast("string"), lit("+0000"))


def parse_export_time(text: ColumnOrName) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` as UTC; null for any other input."""
    return _parse_timestamp(text, EXPORT_TIME_PATTERN, zone="Z")


def parse_bound(text: ColumnOrName) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss+HHMM`; null for any other input."""
    return _parse_timestamp(text, BOUND_PATTERN)


def parse_request_start(text: ColumnOrName) -> Column:
    """Parse ISO 8601 with up to six fractional digits and `Z` or `+HH:MM`; null otherwise."""
    return _parse_timestamp(text, REQUEST_START_PATTERN)


def _parse_timestamp(text: ColumnOrName, pattern: str, zone: str = "") -> Column:
    text = as_column(text)
    text_with_zone = concat(text, lit(zone)) if zone else text
    return when(text.rlike(pattern), text_with_zone.try_cast("timestamp"))
