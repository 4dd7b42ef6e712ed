"""Technical indicators over candle series.

Each takes series from ``candles.build_candle_series``. Periods count candles, not time, so gaps do
not reset an indicator, and recursive averages run over the whole series regardless of its length.
"""

from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    rint,
    row_number,
    stddev_pop,
    try_divide,
    when,
)

from wickline.functions.numbers import relative_change
from wickline.plans.ordered import OrderedFrame, Smoothing, running_sum
from wickline.schemas import CANDLE_KEY, KEY_COLUMNS, PRICES

OVERBOUGHT = 70
OVERSOLD = 30

# Long rolling sums are built from partial sums of this many candles.
_BLOCK = 10

# The output columns of ``with_indicators``, and the smoothing state from which it can resume.
INDICATOR_SCHEMA = (
    f"{KEY_COLUMNS}, close_price double, rsi double, macd_line double, signal_line double, "
    "upper_band double, lower_band double"
)
SMOOTHING_STATE_COLUMNS = (
    "average_gain double, average_loss double, fast_ema double, slow_ema double, "
    "signal_ema double, signal_line double, strength double"
)


@dataclass(frozen=True)
class Periods:
    """Settings for RSI (Wilder, 1978), MACD (Appel, 2005) and Bollinger Bands (2001)."""

    rsi: int = 14
    fast: int = 12
    slow: int = 26
    signal: int = 9
    bands: int = 20
    deviations: float = 2.0

    def __post_init__(self):
        if min(astuple(self)) <= 0:
            raise ValueError(f"Indicator settings must be positive: {self}")

    @property
    def lookback(self) -> int:
        """The number of prior candles the indicators need in addition to their smoothing state."""
        return max(self.rsi, self.bands - 1)


def rsi(series: OrderedFrame, period: int = Periods.rsi) -> DataFrame:
    """Compute the relative strength index, which is null until ``period`` price changes exist."""
    return _with_rsi(series, period).select(*CANDLE_KEY, "close_price", "rsi")


def macd(series: OrderedFrame, periods: Periods = Periods()) -> DataFrame:
    """Compute the MACD line, its signal line and the histogram of their difference."""
    smoothed = (
        series.keep("close_price")
        .nearby(lambda window: _count_prior_candles(window, 1), before=1)
        .smooth(**_macd_averages(periods))
    )
    histogram = (col("macd_line") - col("signal_line")).alias("histogram")
    return _with_macd_lines(smoothed, periods).select(
        *CANDLE_KEY, "close_price", "macd_line", "signal_line", histogram
    )


def bollinger_bands(series: OrderedFrame, periods: Periods = Periods()) -> DataFrame:
    """Compute a moving average with bands at a multiple of the population standard deviation."""
    return (
        series.nearby(
            lambda window: _band_statistics(window, periods), before=periods.bands - 1
        )
        .with_columns(**_bands(periods))
        .select(*CANDLE_KEY, "close_price", "middle_band", "upper_band", "lower_band")
    )


def with_indicators(closes: OrderedFrame, periods: Periods = Periods()) -> OrderedFrame:
    """Add RSI, MACD and Bollinger Bands in one shuffle, resuming from rows with smoothing state."""
    smoothed = closes.nearby(
        lambda window: {
            **_price_changes(window, periods.rsi),
            **_band_statistics(window, periods),
        },
        before=periods.lookback,
    ).smooth(**_rsi_averages(), **_macd_averages(periods))
    smoothed = smoothed.smooth(**_rsi_strength())
    return _with_macd_lines(smoothed, periods).with_columns(
        rsi=_rsi_value(periods.rsi), **_bands(periods)
    )


def moving_averages(
    series: OrderedFrame,
    simple: tuple[int, ...] = (50, 200),
    exponential: int = 200,
    weighted: int = 20,
) -> DataFrame:
    """Compute simple, exponential and volume-weighted averages of the close, named by period."""
    close = col("close_price")
    weight = greatest("volume", lit(0.0))
    sma_names = {period: f"sma_{period}" for period in simple}
    ema_name = f"ema_{exponential}"
    vwma_name = f"vwma_{weighted}"

    def aggregate_short_windows(window: WindowSpec) -> dict[str, Column]:
        return {
            **_count_prior_candles(window, 1),
            "block_sum": _rolling_aggregate(F.sum(close), window, _BLOCK),
            vwma_name: try_divide(
                _rolling_aggregate(F.sum(close * weight), window, weighted),
                _rolling_aggregate(F.sum(weight), window, weighted),
            ),
        }

    def compute_sma(period: int, window: WindowSpec) -> Column:
        """Compute the SMA from block sums, as Spark re-aggregates a sliding frame for every row."""
        rows_in_blocks = period - period % _BLOCK
        terms = [
            lag("block_sum", offset).over(window)
            for offset in range(0, rows_in_blocks, _BLOCK)
        ]
        terms += [
            lag(close, offset).over(window) for offset in range(rows_in_blocks, period)
        ]
        return sum(terms) / period

    return (
        series.keep("close_price", "volume")
        .nearby(
            aggregate_short_windows,
            lambda window: {
                name: compute_sma(n, window) for n, name in sma_names.items()
            },
            before=max(*simple, weighted, 2) - 1,
        )
        .keep("close_price", "age", *sma_names.values(), vwma_name)
        .smooth(**{ema_name: _ema_smoothing(close, exponential)})
        .select(*CANDLE_KEY, *sma_names.values(), ema_name, vwma_name)
    )


def average_true_range(series: OrderedFrame, period: int = 14) -> DataFrame:
    """Compute the true range and Wilder's ATR, which is null until ``period`` candles exist."""
    high = col("high_price")
    low = col("low_price")

    def compute_true_range(window: WindowSpec) -> dict[str, Column]:
        previous_close = lag("close_price").over(window)
        true_range = greatest(
            high - low, F.abs(high - previous_close), F.abs(low - previous_close)
        )
        return {**_count_prior_candles(window, period - 1), "true_range": true_range}

    return (
        series.nearby(compute_true_range, before=max(period - 1, 1))
        .keep("age", "true_range")
        .smooth(atr=Smoothing(col("true_range"), 1 / (col("age") + 1)))
        .select(
            *CANDLE_KEY,
            "true_range",
            when(col("age") == period - 1, col("atr")).alias("atr"),
        )
    )


def stochastic_oscillator(
    series: OrderedFrame, period: int = 14, smoothing: int = 3
) -> DataFrame:
    """Compute %K, the close's position in the recent high-low range, and its moving average %D."""
    highest_high = col("top")
    lowest_low = col("bottom")
    position = 100 * (col("close_price") - lowest_low) / (highest_high - lowest_low)
    percent_k = when(highest_high > lowest_low, position).when(
        highest_high <= lowest_low, 50.0
    )

    def compute_rolling_range(window: WindowSpec) -> dict[str, Column]:
        return {
            "top": _rolling_aggregate(F.max("high_price"), window, period),
            "bottom": _rolling_aggregate(F.min("low_price"), window, period),
        }

    def compute_oscillator(window: WindowSpec) -> dict[str, Column]:
        recent_k = (lag(percent_k, offset).over(window) for offset in range(smoothing))
        return {"percent_k": percent_k, "percent_d": sum(recent_k) / smoothing}

    return series.nearby(
        compute_rolling_range, compute_oscillator, before=period + smoothing - 2
    ).select(*CANDLE_KEY, "percent_k", "percent_d")


def on_balance_volume(series: OrderedFrame) -> DataFrame:
    """Compute the running total of volume, signed by the direction of each change in the close."""
    change = col("change")
    return (
        series.nearby(lambda window: _price_changes(window, 1), before=1)
        .with_columns(move_sign=when(change > 0, 1).when(change < 0, -1).otherwise(0))
        .running(obv=running_sum(col("move_sign") * col("volume")))
        .select(*CANDLE_KEY, "move_sign", "obv")
    )


def heikin_ashi(series: OrderedFrame) -> DataFrame:
    """Compute Heikin-Ashi candles, each opening at the midpoint of the previous candle's body."""
    open_, high, low, close = map(col, PRICES)
    previous_close = col("previous_close")
    ha_open = Smoothing(
        coalesce(previous_close, (open_ + close) / 2),
        when(previous_close.isNull(), 1.0).otherwise(0.5),
    )
    return (
        series.keep(*PRICES)
        .with_columns(ha_close=(open_ + high + low + close) / 4)
        .nearby(
            lambda window: {"previous_close": lag("ha_close").over(window)}, before=1
        )
        .smooth(ha_open=ha_open)
        .select(
            *CANDLE_KEY,
            "ha_open",
            greatest(high, "ha_open", "ha_close").alias("ha_high"),
            least(low, "ha_open", "ha_close").alias("ha_low"),
            "ha_close",
        )
    )


def rsi_signals(
    series: OrderedFrame, period: int = Periods.rsi, horizon: int = 10
) -> DataFrame:
    """Return the candles where RSI becomes overbought or oversold, with their forward returns."""
    close = col("close_price")
    zone = col("signal_kind")

    def build_lag_lead_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_age": lag("age").over(window),
            "previous_change": lag("change").over(window),
            "later_close": lead(close, horizon).over(window),
        }

    # Smoothing the changes lagged by one candle gives the previous RSI without a second shuffle.
    return (
        series.keep("close_price")
        .nearby(
            lambda window: _price_changes(window, period),
            build_lag_lead_columns,
            before=period + 1,
            after=horizon,
        )
        .smooth(**_rsi_averages(), **_rsi_averages("previous_"))
        .smooth(**_rsi_strength(), **_rsi_strength("previous_"))
        .with_columns(
            rsi=_rsi_value(period), previous_rsi=_rsi_value(period, "previous_")
        )
        .with_columns(signal_kind=_rsi_zone("rsi"))
        .where((zone != "neutral") & (zone != _rsi_zone("previous_rsi")))
        .select(
            *CANDLE_KEY,
            zone,
            "rsi",
            relative_change("close_price", "later_close").alias("forward_return"),
        )
    )


def screen_rsi(series: OrderedFrame, period: int = Periods.rsi) -> DataFrame:
    """Return each symbol's latest 1-minute and 1-hour RSI, and the zone they agree on."""

    def get_latest_rsi(label: str) -> Column:
        start = when(col("interval_label") == label, col("window_start"))
        return max_by("rsi", start).alias(f"rsi_{label}")

    minute_zone = _rsi_zone("rsi_1m")
    hour_zone = _rsi_zone("rsi_1h")
    combined_zone = (
        when(minute_zone == hour_zone, minute_zone)
        .when(minute_zone != hour_zone, "neutral")
        .otherwise("unknown")
    )
    by_symbol = _with_rsi(series, period).frame.groupBy("symbol")
    latest_values = by_symbol.agg(get_latest_rsi("1m"), get_latest_rsi("1h"))
    return latest_values.withColumn("verdict", combined_zone)


def _count_prior_candles(window: WindowSpec, limit: int) -> dict[str, Column]:
    """Build the ``age`` column: the number of prior candles, capped at ``limit``."""
    return {"age": least(row_number().over(window) - 1, lit(limit))}


def _rolling_aggregate(aggregate: Column, window: WindowSpec, period: int) -> Column:
    """Aggregate over the last ``period`` candles, returning null until the window is full."""
    is_window_full = row_number().over(window) >= period
    return when(is_window_full, aggregate.over(window.rowsBetween(1 - period, 0)))


def _ema_smoothing(value: Column, period: int) -> Smoothing:
    return Smoothing(value, when(col("age") == 0, 1.0).otherwise(2 / (period + 1)))


def _price_changes(window: WindowSpec, period: int) -> dict[str, Column]:
    change = col("close_price") - lag("close_price").over(window)
    return {**_count_prior_candles(window, period), "change": change}


def _rsi_averages(prefix: str = "") -> dict[str, Smoothing]:
    """Define Wilder's gain and loss averages. Weights 1, 1/2, ... 1/period seed them with the mean."""
    change = col(f"{prefix}change")
    weight = 1 / greatest(f"{prefix}age", lit(1))
    return {
        f"{prefix}average_gain": Smoothing(greatest(change, lit(0.0)), weight),
        f"{prefix}average_loss": Smoothing(greatest(-change, lit(0.0)), weight),
    }


def _rsi_strength(prefix: str = "") -> dict[str, Smoothing]:
    """Define RSI from the average gain and loss, carrying it forward when the close is unchanged.

    Unchanged closes decay both averages at the same rate, until they eventually underflow to zero.
    """
    gain = col(f"{prefix}average_gain")
    loss = col(f"{prefix}average_loss")
    strength = coalesce(100 * try_divide(gain, gain + loss), lit(50.0))
    weight = when(col(f"{prefix}change") == 0, 0.0).otherwise(1.0)
    return {f"{prefix}strength": Smoothing(strength, weight)}


def _rsi_value(period: int, prefix: str = "") -> Column:
    return when(col(f"{prefix}age") == period, col(f"{prefix}strength"))


def _with_rsi(series: OrderedFrame, period: int) -> OrderedFrame:
    return (
        series.keep("close_price")
        .nearby(lambda window: _price_changes(window, period), before=period)
        .smooth(**_rsi_averages())
        .smooth(**_rsi_strength())
        .with_columns(rsi=_rsi_value(period))
    )


def _rsi_zone(column_name: str) -> Column:
    """Classify RSI into a zone, rounding so floating-point error cannot push it past a threshold."""
    rounded = rint(col(column_name) * 1e6) / 1e6
    return (
        when(rounded > OVERBOUGHT, "overbought")
        .when(rounded < OVERSOLD, "oversold")
        .when(col(column_name).isNotNull(), "neutral")
    )


def _macd_averages(periods: Periods) -> dict[str, Smoothing]:
    close = col("close_price")
    return {
        "fast_ema": _ema_smoothing(close, periods.fast),
        "slow_ema": _ema_smoothing(close, periods.slow),
        "signal_ema": _ema_smoothing(close, periods.signal),
    }


def _with_macd_lines(smoothed: OrderedFrame, periods: Periods) -> OrderedFrame:
    """Add the MACD line and its EMA, the signal line.

    For different periods s and n, EMA(s) of EMA(n) is EMA(s) + (EMA(n) - EMA(s)) (n - 1) / (n - s).
    The signal line can then be derived from EMAs of the close without a separate pass.
    """
    with_macd = smoothed.with_columns(macd_line=col("fast_ema") - col("slow_ema"))
    if periods.signal in (periods.fast, periods.slow):
        return with_macd.smooth(
            signal_line=_ema_smoothing(col("macd_line"), periods.signal)
        )

    def compute_signal_term(ema_name: str, period: int) -> Column:
        return (col(ema_name) - col("signal_ema")) * (
            (period - 1) / (period - periods.signal)
        )

    signal_line = compute_signal_term("fast_ema", periods.fast) - compute_signal_term(
        "slow_ema", periods.slow
    )
    return with_macd.with_columns(signal_line=signal_line)


def _band_statistics(window: WindowSpec, periods: Periods) -> dict[str, Column]:
    return {
        "middle_band": _rolling_aggregate(avg("close_price"), window, periods.bands),
        "deviation": _rolling_aggregate(
            stddev_pop("close_price"), window, periods.bands
        ),
    }


def _bands(periods: Periods) -> dict[str, Column]:
    middle = col("middle_band")
    band_offset = periods.deviations * col("deviation")
    return {"upper_band": middle + band_offset, "lower_band": middle - band_offset}
