"""Date and ``timestamp_ntz`` helpers. All results are independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    hour,
    lit,
    make_dt_interval,
    substring_index,
    timestamp_add,
    trunc,
    unix_micros,
)


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, the lake's storage convention."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; ``lit`` would interpret the value in the system time zone."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to ``timestamp_ntz`` in UTC; a cast would give session-local time."""
    return timestamp_add(
        "MICROSECOND",
        unix_micros(timestamp),
        timestamp_ntz_literal(datetime(1970, 1, 1)),
    )


def look_back_start(
    today: date, days_back: int, utc_offset: timedelta = timedelta()
) -> datetime:
    """Return the UTC start of a lookback window of whole days, for a site at ``utc_offset``.

    Filtering the stored timestamp on this bound, rather than casting it to a date first, enables data skipping.
    """
    return datetime.combine(today - timedelta(days=days_back), time()) - utc_offset


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring_index(timestamp.cast("string"), ".", 1)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour; ``date_trunc`` would return a time-zone-aware timestamp."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def truncate_to_month(timestamp: Column) -> Column:
    """Return the first day of a timestamp's month."""
    return trunc(timestamp.cast("date"), "month")
