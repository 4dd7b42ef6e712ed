"""Late-trade and close-delay metrics for windows closed by a global event-time watermark.

The watermark is the maximum event time seen across all symbols, minus the allowed lateness. A
window closes when the watermark reaches its end, and a trade that arrives after that is late.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    struct,
    try_subtract,
    when,
)

from wickline.functions import ohlcv
from wickline.functions.intervals import (
    ALLOWED_LATENESS_MS,
    INTERVALS,
    SECOND,
    gcd_interval_ms,
    floor_to_window,
    is_window_closed,
    with_windows,
)
from wickline.operators.candles import filter_finite_trades
from wickline.plans.joins import summary_join
from wickline.plans.ordered import PREVIOUS_ROW, OrderedFrame, running_max, running_min
from wickline.schemas import CANDLE_KEY
from wickline.session import checkpoint, materialize

ALLOWANCE_CHOICES_MS = (0, 100, 500, 2_000, 60_000)

_WINDOW_KEY = ["interval_label", "window_start"]


def find_closing_trades(
    trades: DataFrame,
    intervals: Sequence[str] = INTERVALS,
    allowance_ms: int = ALLOWED_LATENESS_MS,
) -> DataFrame:
    """Return ``closing_seq`` and ``closing_ts`` of the trade that closed each non-empty window.

    Both are null while the window is open. Trades are aggregated first, so only one row per window
    is sorted, regardless of the number of symbols and trades.
    """
    width_ms = gcd_interval_ms(intervals)
    # A trade can close every window before the one containing its event time minus the allowance.
    watermark_window = floor_to_window(
        try_subtract("event_ts", lit(allowance_ms)), width_ms
    )
    first_trade = ohlcv.first_by("seq", ("seq", "event_ts"))
    window_markers = array(
        struct(col("reached").alias("time"), col("seq")),
        struct(col("own").alias("time"), lit(None).cast("bigint").alias("seq")),
    )
    windows = checkpoint(
        filter_finite_trades(trades)
        .groupBy(
            watermark_window.alias("reached"),
            floor_to_window("event_ts", width_ms).alias("own"),
        )
        .agg(*first_trade)
        .select("event_ts", inline(window_markers))
        .transform(with_windows, "time", intervals)
        .groupBy(_WINDOW_KEY)
        .agg(*first_trade, bool_or(col("seq").isNull()).alias("has_trade"))
        .withColumn("backwards", bitwise_not("window_start"))
    )
    arrival = struct(
        col("seq").alias("closing_seq"), col("event_ts").alias("closing_ts")
    )
    return (
        OrderedFrame.by(windows, ["interval_label"], ["backwards"])
        .running(
            closer=running_min(when(col("seq").isNotNull(), arrival), PREVIOUS_ROW)
        )
        .where(col("has_trade"))
        .select(*_WINDOW_KEY, "closer.*")
    )


def with_lateness(
    trades: DataFrame,
    intervals: Sequence[str] = INTERVALS,
    allowance_ms: int = ALLOWED_LATENESS_MS,
) -> DataFrame:
    """Return one row per finite trade and interval, with its window and an ``is_late`` flag."""
    closing_trades = find_closing_trades(trades, intervals, allowance_ms).drop(
        "closing_ts"
    )
    windowed = with_windows(filter_finite_trades(trades), "event_ts", intervals)
    return summary_join(
        windowed, closing_trades, _WINDOW_KEY, spread_by="seq", how="left"
    ).withColumn("is_late", coalesce(col("seq") > col("closing_seq"), lit(False)))


def find_late_trades(
    trades: DataFrame,
    intervals: Sequence[str] = INTERVALS,
    allowance_ms: int = ALLOWED_LATENESS_MS,
) -> DataFrame:
    """Return one row per trade and interval at which it is late, with its ``overdue_ms``."""
    overdue_ms = col("seen_ts") - col("window_end") - allowance_ms
    return (
        _find_late_candidates(trades, intervals, allowance_ms)
        .transform(with_windows, "event_ts", intervals)
        .where(is_window_closed(col("seen_ts"), allowance_ms))
        .select(
            "seq",
            "interval_label",
            "symbol",
            "event_ts",
            "window_start",
            overdue_ms.alias("overdue_ms"),
        )
    )


def evaluate_lateness_allowances(
    trades: DataFrame,
    intervals: Sequence[str] = INTERVALS,
    allowances_ms: Sequence[int] = ALLOWANCE_CHOICES_MS,
) -> DataFrame:
    """Count dropped trades, affected candles and lost candles per interval and allowance."""
    dropped_cols = {allowance: f"dropped_at_{allowance}" for allowance in allowances_ms}
    # Late candidates appear twice: without seen_ts for the total, and with it for the late check.
    per_candle = (
        _find_late_candidates(trades, intervals, min(allowances_ms))
        .unionByName(filter_finite_trades(trades), allowMissingColumns=True)
        .transform(with_windows, "event_ts", intervals)
        .groupBy(*CANDLE_KEY)
        .agg(
            count_if(col("seen_ts").isNull()).alias("trades"),
            *(
                count_if(is_window_closed(col("seen_ts"), ms)).alias(name)
                for ms, name in dropped_cols.items()
            ),
        )
    )
    # A placeholder row per interval keeps it in the report even if there are no trades.
    labels = trades.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(intervals))).alias("interval_label")
    )
    metrics = (
        struct(
            lit(allowance).alias("allowance_ms"),
            coalesce(F.sum("trades"), lit(0)).alias("trade_count"),
            coalesce(F.sum(name), lit(0)).alias("dropped_trades"),
            count_if(col(name) > 0).alias("affected_candles"),
            count_if(col(name) == col("trades")).alias("lost_candles"),
        )
        for allowance, name in dropped_cols.items()
    )
    return (
        per_candle.unionByName(labels, allowMissingColumns=True)
        .groupBy("interval_label")
        .agg(array(*metrics).alias("costs"))
        .select("interval_label", inline("costs"))
    )


def compute_close_delays(
    trades: DataFrame,
    intervals: Sequence[str] = INTERVALS,
    allowance_ms: int = ALLOWED_LATENESS_MS,
) -> DataFrame:
    """Return the closing trade, close delay and candle count of each window.

    ``closing_seq`` and ``wait_ms`` are null for windows that are still open.
    """
    first_arrivals = (
        with_windows(filter_finite_trades(trades), "event_ts", intervals)
        .groupBy(*CANDLE_KEY, "window_end")
        .agg(F.min("seq").alias("first_seq"))
    )
    is_on_time = coalesce(col("first_seq") < col("closing_seq"), lit(True))
    delay_ms = col("closing_ts") - col("window_end")
    # Join skew is bounded: each window has at most one row per symbol.
    return (
        first_arrivals.join(
            find_closing_trades(trades, intervals, allowance_ms), _WINDOW_KEY, "left"
        )
        .groupBy(*_WINDOW_KEY, "closing_seq", delay_ms.alias("wait_ms"))
        .agg(count_if(is_on_time).alias("candle_count"))
    )


def _find_late_candidates(
    trades: DataFrame, intervals: Sequence[str], allowance_ms: int
) -> DataFrame:
    """Return trades that may be late at some interval, with ``seen_ts``, the max event time so far.

    Only these trades need the exact value. Only the first arrival per millisecond can advance it.
    """
    base_intervals = [f"{gcd_interval_ms(intervals) // SECOND}s"]
    late_trades = with_lateness(trades, base_intervals, allowance_ms).where("is_late")
    first_arrivals = (
        filter_finite_trades(trades).groupBy("event_ts").agg(F.min("seq").alias("seq"))
    )
    timeline = late_trades.select("seq", "symbol", "event_ts", "is_late").unionByName(
        first_arrivals, allowMissingColumns=True
    )
    return (
        OrderedFrame.by(materialize(timeline), [], ["seq"])
        .running(seen_ts=running_max("event_ts"))
        .where(col("is_late"))
        .select("seq", "symbol", "event_ts", "seen_ts")
    )
