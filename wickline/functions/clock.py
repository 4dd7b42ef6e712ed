"""Date and timestamp conversions for epoch times, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    from_utc_timestamp,
    lit,
    timestamp_millis,
    unix_millis,
)

from wickline.functions.intervals import DAY, floor_to_window


def periods_since_epoch(epoch_ms: Column | str, duration_ms: Column | int) -> Column:
    """Return the number of whole periods since the epoch, using exact floor division."""
    return call_function(
        "div", floor_to_window(epoch_ms, duration_ms), lit(duration_ms)
    )


def utc_date(epoch_ms: Column | str) -> Column:
    return date_from_unix_date(periods_since_epoch(epoch_ms, DAY).try_cast("int"))


def local_date(epoch_ms: Column | str, time_zone: str) -> Column:
    """Convert epoch milliseconds to a date in the given time zone."""
    return utc_date(
        unix_millis(from_utc_timestamp(timestamp_millis(epoch_ms), time_zone))
    )


def format_timestamp(epoch_seconds: Column, offset_minutes: Column) -> Column:
    """Format epoch seconds as local time at the given UTC offset, e.g. ``2025-03-09 17:05:00``."""
    local_seconds = epoch_seconds + offset_minutes.cast("bigint") * 60
    since_epoch = expr("INTERVAL 1 SECOND") * local_seconds
    return (expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).cast("string")
