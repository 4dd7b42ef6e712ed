"""Interval label parsing and epoch-aligned, half-open tumbling windows."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    pmod,
    struct,
    try_add,
    try_subtract,
    when,
)

SECOND = 1_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

INTERVALS = ("1s", "1m", "1h")
CHART_INTERVAL = "1m"
# Number of candles per chart. Also the serving store's retention, measured in intervals.
CHART_CANDLES = 150
# How long a window accepts late trades after it ends.
ALLOWED_LATENESS_MS = 100

_UNIT_DURATIONS_MS = {"s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}


def parse_interval_ms(label: str) -> int:
    """Parse a label such as ``1s``, ``5m``, ``4h`` or ``1d`` into a duration in milliseconds."""
    match = re.fullmatch(r"([1-9][0-9]*)([smhd])", label)
    if not match:
        raise ValueError(
            f"Interval {label!r} is not a positive number followed by s, m, h or d"
        )
    return int(match[1]) * _UNIT_DURATIONS_MS[match[2]]


def parse_interval_durations(intervals: Sequence[str]) -> dict[str, int]:
    """Map each distinct interval label to its duration in milliseconds."""
    if not intervals:
        raise ValueError("At least one interval is needed")
    return {label: parse_interval_ms(label) for label in intervals}


def gcd_interval_ms(intervals: Sequence[str]) -> int:
    """Return the greatest common divisor of the interval durations, in milliseconds."""
    return math.gcd(*parse_interval_durations(intervals).values())


def interval_duration_column(intervals: Sequence[str] = INTERVALS) -> Column:
    """Return the duration of ``interval_label`` in milliseconds, or null if not in ``intervals``."""
    label_col = col("interval_label")
    return coalesce(
        *(
            when(label_col == label, duration_ms)
            for label, duration_ms in parse_interval_durations(intervals).items()
        )
    ).cast("bigint")


def floor_to_window(time: Column | str, duration_ms: Column | int) -> Column:
    """Floor a timestamp to the start of its window. Negative timestamps also round down."""
    return try_subtract(time, pmod(time, lit(duration_ms)))


def with_windows(
    rows: DataFrame, time: str, intervals: Sequence[str] = INTERVALS
) -> DataFrame:
    """Explode rows by interval, adding ``interval_label``, ``window_start`` and ``window_end``.

    Bounds that overflow 64 bits become null, so an out-of-range timestamp cannot fail the job.
    """
    interval_structs = (
        struct(
            lit(label).alias("interval_label"),
            lit(duration_ms).cast("bigint").alias("_width"),
        )
        for label, duration_ms in parse_interval_durations(intervals).items()
    )
    return (
        rows.select("*", inline(array(*interval_structs)))
        .withColumn("window_start", floor_to_window(time, col("_width")))
        .withColumn("window_end", try_add("window_start", "_width"))
        .drop("_width")
    )


def is_window_closed(
    max_event_ts: Column, allowed_lateness_ms: int = ALLOWED_LATENESS_MS
) -> Column:
    """Return whether a row's window is closed as of event time ``max_event_ts``. Never null."""
    if allowed_lateness_ms < 0:
        raise ValueError("The allowance cannot be negative")
    return coalesce(
        max_event_ts >= try_add("window_end", lit(allowed_lateness_ms)), lit(False)
    )
