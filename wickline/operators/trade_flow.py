"""Volume and order-flow metrics. Only trades with a positive price and size are included."""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    ln,
    sequence,
    try_divide,
    try_subtract,
    when,
)

from wickline.functions import ohlcv
from wickline.functions.clock import utc_date
from wickline.functions.intervals import DAY, MINUTE, floor_to_window
from wickline.functions.sketches import approx_percentiles
from wickline.operators.candles import filter_positive_trades
from wickline.plans.ordered import OrderedFrame, running_sum
from wickline.session import materialize


def group_by_minute(trades: DataFrame) -> GroupedData:
    """Group positive trades by ``symbol`` and the ``window_start`` of their minute."""
    start = floor_to_window("event_ts", MINUTE).alias("window_start")
    return filter_positive_trades(trades).groupBy("symbol", start)


def turnover() -> Column:
    """Return an aggregate expression for total traded value in the quote currency."""
    return F.sum(col("price") * col("trade_size")).alias("turnover")


def volume_by_taker() -> list[Column]:
    """Return aggregate expressions for volume by taker side: buy, sell and unknown."""
    is_buyer_maker = col("buyer_maker")
    sides = {
        "buy_volume": ~is_buyer_maker,
        "sell_volume": is_buyer_maker,
        "unknown_volume": is_buyer_maker.isNull(),
    }
    return [
        F.sum(when(condition, col("trade_size")).otherwise(0.0)).alias(name)
        for name, condition in sides.items()
    ]


def daily_vwap(trades: DataFrame) -> DataFrame:
    """Compute the volume-weighted average price per minute and cumulatively per UTC day."""
    per_minute = group_by_minute(trades).agg(
        F.sum("trade_size").alias("volume"), turnover()
    )
    # Each window partition has at most 1,440 rows, one per minute of the day.
    day_window = Window.partitionBy(
        "symbol", floor_to_window("window_start", DAY)
    ).orderBy("window_start")
    return per_minute.withColumns(
        {
            "minute_vwap": col("turnover") / col("volume"),
            "day_vwap": F.sum("turnover").over(day_window)
            / F.sum("volume").over(day_window),
        }
    )


def taker_flow(trades: DataFrame) -> DataFrame:
    """Compute per-minute volume by taker side and each symbol's cumulative buy share."""
    per_minute = materialize(group_by_minute(trades).agg(*volume_by_taker()))
    running_totals = OrderedFrame.by(per_minute, ["symbol"], ["window_start"]).running(
        bought=running_sum("buy_volume"), sold=running_sum("sell_volume")
    )
    buy_share = try_divide("bought", col("bought") + col("sold"))
    return running_totals.select(
        *per_minute.columns, buy_share.alias("running_buy_share")
    )


def build_sliding_partials(
    trades: DataFrame, length_ms: int, step_ms: int
) -> DataFrame:
    """Build mergeable partial candles, including turnover, for non-empty sliding windows.

    Trades are aggregated per step. A partial belongs to the window at its ``window_start`` and to
    those starting up to ``reach_ms`` earlier. ``explode_sliding_windows`` emits a row for each.
    """
    if length_ms % step_ms:
        raise ValueError("The window length must be a multiple of the step")
    return (
        filter_positive_trades(trades)
        .groupBy("symbol", floor_to_window("event_ts", step_ms).alias("window_start"))
        .agg(*ohlcv.partial_from_trades(), turnover())
        .withColumn("reach_ms", lit(length_ms - step_ms))
    )


def explode_sliding_windows(partials: DataFrame, step_ms: int) -> DataFrame:
    """Explode each partial into one row per sliding window, with that window's ``window_start``."""
    return (
        partials.withColumn(
            "offset", explode(sequence(lit(0), "reach_ms", lit(step_ms)))
        )
        .withColumn("window_start", try_subtract("window_start", "offset"))
        .drop("reach_ms", "offset")
    )


def volume_profile(trades: DataFrame, bands_per_log_unit: int = 1_000) -> DataFrame:
    """Compute daily volume by log-spaced price band. Each band is about 0.1% wide by default."""
    band_no = floor(bands_per_log_unit * ln("price")).cast("int")
    bands = (
        filter_positive_trades(trades)
        .groupBy(
            "symbol", utc_date("event_ts").alias("trade_date"), band_no.alias("band_no")
        )
        .agg(
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
            F.sum("trade_size").alias("volume"),
            count("*").alias("trade_count"),
        )
    )
    # Each window partition has one row per band, regardless of the day's trade count.
    day_volume = F.sum("volume").over(Window.partitionBy("symbol", "trade_date"))
    return bands.withColumn("volume_share", col("volume") / day_volume)


def size_quantiles(trades: DataFrame) -> DataFrame:
    """Compute approximate trade size percentiles for each symbol."""
    return (
        filter_positive_trades(trades)
        .groupBy("symbol")
        .agg(count("*").alias("trade_count"), *approx_percentiles(col("trade_size")))
    )
