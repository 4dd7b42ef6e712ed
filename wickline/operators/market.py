"""Market summaries computed from deduplicated candles (one version per window)."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    coalesce,
    col,
    count_if,
    first,
    lit,
    sqrt,
    struct,
    when,
)

from wickline.functions import ohlcv
from wickline.functions.clock import utc_date
from wickline.functions.intervals import DAY, HOUR, MINUTE
from wickline.functions.numbers import relative_change, log_ratio, all_positive
from wickline.operators.candles import filter_by_intervals
from wickline.plans.ordered import (
    PREVIOUS_ROW,
    OrderedFrame,
    running_max,
    running_product,
)
from wickline.plans.ranking import top_n
from wickline.plans.time_blocks import with_time_window_columns
from wickline.schemas import SERIES_KEY
from wickline.session import checkpoint

INDEX_BASE = 100


def filter_valid_hourly_candles(candles: DataFrame) -> DataFrame:
    """Keep hourly candles with positive open and close prices, so their return is defined."""
    return filter_by_intervals(candles, "1h").where(
        all_positive("open_price", "close_price")
    )


def rolling_ticker(candles: DataFrame) -> DataFrame:
    """Compute the trailing 24-hour change, high, low and volume for each hourly candle."""

    def trailing_24h_columns(window: WindowSpec) -> dict[str, Column]:
        window_24h = window.rangeBetween(1 - DAY, 0)
        return {
            "first_open": first("open_price").over(window_24h),
            "high_24h": F.max("high_price").over(window_24h),
            "low_24h": F.min("low_price").over(window_24h),
            "volume_24h": F.sum("volume").over(window_24h),
            "candle_count": F.count("*").over(window_24h),
        }

    hourly = filter_by_intervals(candles, "1h")
    return with_time_window_columns(
        hourly, ["symbol"], trailing_24h_columns, before_ms=DAY
    ).select(
        "symbol",
        "window_start",
        col("close_price").alias("last_price"),
        "high_24h",
        "low_24h",
        "volume_24h",
        "candle_count",
        relative_change("first_open", "close_price").alias("change_ratio"),
    )


def top_movers(candles: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` gainers and top ``count`` losers for each UTC day."""
    change = col("change_ratio")
    daily_returns = (
        filter_valid_hourly_candles(candles)
        .groupBy("symbol", utc_date("window_start").alias("candle_date"))
        .agg(*ohlcv.aggregate_candles())
        .withColumn("change_ratio", relative_change("open_price", "close_price"))
        .where(change != 0)
        .withColumn("board", when(change > 0, "gainers").otherwise("losers"))
    )
    group_keys = ["candle_date", "board"]
    return top_n(
        daily_returns, group_keys, [F.abs(change).desc(), "symbol"], count, "mover_rank"
    ).select(*group_keys, "mover_rank", "symbol", change)


def market_breadth(candles: DataFrame) -> DataFrame:
    """Compute hourly counts of advancing and declining symbols, and an equal-weight index."""
    hourly_stats = checkpoint(
        filter_valid_hourly_candles(candles)
        .where(col("window_start") % HOUR == 0)
        .groupBy("window_start")
        .agg(
            count_if(ohlcv.is_up()).alias("up_count"),
            count_if(~ohlcv.is_up()).alias("down_count"),
            avg(col("close_price") / col("open_price")).alias("mean_growth"),
        )
    )
    return (
        OrderedFrame.by(hourly_stats, [], ["window_start"])
        .running(growth=running_product("mean_growth"))
        .select(
            *hourly_stats.columns, (INDEX_BASE * col("growth")).alias("index_level")
        )
    )


def realized_volatility(candles: DataFrame) -> DataFrame:
    """Compute daily volatility from log returns between adjacent minute candles, skipping gaps."""
    minute_candles = with_time_window_columns(
        filter_by_intervals(candles, "1m").where(all_positive("close_price")),
        ["symbol"],
        lambda window: {
            "previous_close": first("close_price").over(
                window.rangeBetween(-MINUTE, -MINUTE)
            )
        },
        before_ms=MINUTE,
    )
    log_return = log_ratio("close_price", "previous_close")
    return (
        minute_candles.where(col("previous_close").isNotNull())
        .groupBy("symbol", utc_date("window_start").alias("candle_date"))
        .agg(
            F.count("*").alias("return_count"),
            sqrt(F.sum(log_return * log_return)).alias("volatility"),
            F.max(F.abs(log_return)).alias("largest_move"),
        )
    )


def max_drawdown(series: OrderedFrame) -> DataFrame:
    """Return each series' maximum close-price drawdown, with peak, trough and recovery times."""
    close = col("close_price")
    start = col("window_start")
    # Invert the timestamp so that max() breaks ties in favour of the earliest time.
    inverted_start = bitwise_not(start).alias("inverted_start")
    with_peaks = series.where(close > 0).running(
        first_touch=running_max(struct(close, inverted_start), PREVIOUS_ROW),
        last_touch=running_max(struct(close, start), PREVIOUS_ROW),
    )

    # A period runs from a peak through the next close at or above it, so it includes its recovery.
    peak = col("last_touch.close_price")
    drawdown = struct((1 - close / peak).alias("drawdown"), inverted_start)
    periods = with_peaks.frame.groupBy(*SERIES_KEY, "last_touch.window_start").agg(
        F.max(when(close < peak, drawdown)).alias("trough"),
        bitwise_not(F.max("first_touch.inverted_start")).alias("peak_start"),
        F.min(when(close >= peak, start)).alias("recovery_start"),
    )
    period = when(
        col("trough.drawdown") > 0, struct("trough", "peak_start", "recovery_start")
    )
    return (
        periods.groupBy(*SERIES_KEY)
        .agg(F.max(period).alias("worst"))
        .select(
            *SERIES_KEY,
            coalesce("worst.trough.drawdown", lit(0.0)).alias("drawdown"),
            "worst.peak_start",
            bitwise_not("worst.trough.inverted_start").alias("trough_start"),
            "worst.recovery_start",
        )
    )
