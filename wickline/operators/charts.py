"""Candlestick chart data and hover lookups, computed for all symbols at once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    desc,
    least,
    lit,
    try_multiply,
    try_subtract,
)

from wickline.functions import ohlcv
from wickline.functions.clock import format_timestamp, periods_since_epoch
from wickline.functions.intervals import CHART_CANDLES, CHART_INTERVAL, SECOND
from wickline.operators.candles import deduplicate_keep_last, filter_by_intervals
from wickline.plans.joins import asof_join
from wickline.plans.ordered import LAST_ROW, OrderedFrame, running_count
from wickline.plans.ranking import top_n
from wickline.schemas import CANDLE_KEY, MEASURES, PRICES, SERIES_KEY


def filter_chart_candles(
    candles: DataFrame, symbol: str, interval: str = CHART_INTERVAL
) -> DataFrame:
    """Filter batch or streaming candles to one symbol and interval."""
    return filter_by_intervals(candles, interval).where(col("symbol") == symbol)


def build_chart_points(series: OrderedFrame) -> DataFrame:
    """Number the candles of each series and add a time in epoch seconds and a direction."""
    return series.running(point_no=running_count()).select(
        *SERIES_KEY,
        "point_no",
        periods_since_epoch("window_start", SECOND).alias("time_s"),
        *PRICES,
        ohlcv.direction().alias("direction"),
    )


def downsample_series(
    series: OrderedFrame, num_buckets: int = CHART_CANDLES
) -> DataFrame:
    """Downsample each series to at most ``num_buckets`` candles, preserving highs and lows."""
    numbered = series.running(position=running_count(), length=running_count(LAST_ROW))
    scaled_position = (col("position") - 1) * least("length", lit(num_buckets))
    bucket_no = call_function("div", scaled_position, col("length")).cast("int")
    return numbered.frame.groupBy(*SERIES_KEY, bucket_no.alias("bucket_no")).agg(
        F.min("window_start").alias("first_start"),
        F.max("window_start").alias("last_start"),
        *ohlcv.aggregate_candles(),
        count("*").alias("candle_count"),
    )


def upsert_view(
    view: DataFrame, live_candles: DataFrame, max_candles: int = CHART_CANDLES
) -> DataFrame:
    """Upsert live candles into a view and keep the latest ``max_candles`` per series.

    The highest ``seq`` wins. Snapshot candles have a null ``seq``, so any live version replaces them.
    """
    columns = (*CANDLE_KEY, *MEASURES, "seq")
    latest_versions = (
        view.select(*columns)
        .unionByName(live_candles.select(*columns))
        .groupBy(*CANDLE_KEY)
        .agg(*ohlcv.last_by(ohlcv.write_order(), (*MEASURES, "seq")))
    )
    return top_n(
        latest_versions, SERIES_KEY, [desc("window_start")], max_candles
    ).select(*columns)


def exact_lookup(probes: DataFrame, arrivals: DataFrame) -> DataFrame:
    """For each hovered point, look up the candle that starts at exactly that second.

    ``local_text`` is the start in the viewer's local time. A chart reports time zero when the
    pointer is not over a candle, so zero never matches.
    """
    start = col("window_start")
    # Joining on seconds forces a separate shuffle of the candles, so Spark can split skewed keys.
    candles = (
        deduplicate_keep_last(arrivals)
        .where((start % SECOND == 0) & (start != 0))
        .withColumn("time_s", periods_since_epoch(start, SECOND))
    )
    offset = coalesce("utc_offset_min", lit(0))
    return (
        _distinct_probes(probes, "utc_offset_min")
        .join(candles, [*SERIES_KEY, "time_s"], "left")
        .select(
            "probe_id",
            start.isNotNull().alias("is_found"),
            start,
            format_timestamp(periods_since_epoch(start, SECOND), offset).alias(
                "local_text"
            ),
            *MEASURES,
        )
    )


def asof_lookup(probes: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return the close and age of the latest candle at or before each hovered point."""
    probe_ms = try_multiply("time_s", lit(SECOND))
    closes = deduplicate_keep_last(arrivals).select(*CANDLE_KEY, "close_price")
    matched = asof_join(
        _distinct_probes(probes),
        closes,
        SERIES_KEY,
        probe_ms,
        col("window_start"),
        arrivals,
    )
    age = try_subtract(probe_ms, "window_start")
    return matched.select(
        "probe_id", "window_start", "close_price", age.alias("age_ms")
    )


def _distinct_probes(probes: DataFrame, *extra_columns: str) -> DataFrame:
    label = coalesce("interval_label", lit(CHART_INTERVAL)).alias("interval_label")
    return probes.select(
        "probe_id", "symbol", label, "time_s", *extra_columns
    ).distinct()
