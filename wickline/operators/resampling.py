"""Resampling and gap filling for deduplicated candles (one version per window)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
    try_add,
    when,
)

from wickline.functions import ohlcv
from wickline.functions.clock import local_date
from wickline.functions.intervals import (
    CHART_CANDLES,
    INTERVALS,
    floor_to_window,
    interval_duration_column,
)
from wickline.operators.candles import filter_by_intervals
from wickline.plans.time_blocks import with_time_window_columns
from wickline.schemas import CANDLE_KEY, MEASURES, PRICES, SERIES_KEY

# Maps each derived interval to the stored interval it is built from.
DERIVED_INTERVALS = {"5m": "1m", "15m": "1m", "4h": "1h", "1d": "1h"}
ZONES = ("America/New_York", "Europe/Berlin", "Asia/Tokyo")


def resample(
    candles: DataFrame, sources: Mapping[str, str] = DERIVED_INTERVALS
) -> DataFrame:
    """Resample candles using ``sources``, a mapping of target interval to source interval."""
    targets = array(
        *(
            when(col("interval_label") == source, target)
            for target, source in sources.items()
        )
    )
    width_ms = interval_duration_column(list(sources))
    return (
        filter_by_intervals(candles, *sources.values())
        .select(
            "symbol",
            col("window_start").alias("source_start"),
            explode(targets).alias("interval_label"),
            *MEASURES,
        )
        .where(col("interval_label").isNotNull())
        .withColumn("window_start", floor_to_window("source_start", width_ms))
        .groupBy(*CANDLE_KEY, try_add("window_start", width_ms).alias("window_end"))
        .agg(
            *ohlcv.aggregate_candles("source_start", "source_start"),
            count("*").alias("candle_count"),
        )
    )


def local_day_candles(
    candles: DataFrame, time_zones: Sequence[str] = ZONES, source_interval: str = "1h"
) -> DataFrame:
    """Build daily candles by local date in each time zone. DST days may have 23 or 25 hours."""
    local_dates = (
        struct(
            lit(zone).alias("zone_name"),
            local_date("window_start", zone).alias("local_date"),
        )
        for zone in time_zones
    )
    return (
        filter_by_intervals(candles, source_interval)
        .select("*", inline(array(*local_dates)))
        .groupBy("symbol", "zone_name", "local_date")
        .agg(*ohlcv.aggregate_candles(), count("*").alias("candle_count"))
    )


def fill_gaps(
    candles: DataFrame,
    intervals: Sequence[str] = INTERVALS,
    max_gap: int = CHART_CANDLES,
) -> DataFrame:
    """Forward-fill gaps of up to ``max_gap`` windows with flat candles at the previous close.

    Candles not aligned to an interval boundary are dropped. Longer gaps are left unfilled.
    """
    width_ms = interval_duration_column(intervals)
    lookahead_ms = width_ms * (max_gap + 1)
    start = col("window_start")
    with_next = with_time_window_columns(
        filter_by_intervals(candles, *intervals).where(start % width_ms == 0),
        SERIES_KEY,
        lambda window: {"distance": lead(start).over(window) - start},
        after_ms=lookahead_ms,
    )
    last_offset = when(
        col("distance") <= lookahead_ms, col("distance") - width_ms
    ).otherwise(0)
    is_filled = col("offset") > 0
    offsets = sequence(lit(0), last_offset, width_ms)
    return with_next.withColumn("offset", explode(offsets)).select(
        *SERIES_KEY,
        (start + col("offset")).alias("window_start"),
        *(
            when(is_filled, col("close_price")).otherwise(col(p)).alias(p)
            for p in PRICES
        ),
        when(is_filled, 0.0).otherwise(col("volume")).alias("volume"),
        is_filled.alias("is_filled"),
    )
