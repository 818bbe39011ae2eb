"""Date and time expressions in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY_SECONDS))


def period_start(timestamp: Column | str, hours: int) -> Column:
    """Return the start of the epoch-aligned tumbling window of length ``hours`` that contains the timestamp."""
    epoch_seconds = unix_seconds(timestamp)
    return timestamp_seconds(
        epoch_seconds - pmod(epoch_seconds, lit(hours * HOUR_SECONDS))
    )


def gap_exceeds_hours(
    start_time: Column | str, end_time: Column | str, hours: int
) -> Column:
    return (
        unix_micros(end_time) - unix_micros(start_time)
        > hours * HOUR_SECONDS * 1_000_000
    )
