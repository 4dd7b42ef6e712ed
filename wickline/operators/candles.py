"""Aggregation of trades into candles, and deduplication of published candles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    desc,
    floor,
    least,
    lit,
    max_by,
    min_by,
    struct,
    try_subtract,
    when,
)

from wickline.functions import names, ohlcv
from wickline.functions.intervals import (
    CHART_CANDLES,
    INTERVALS,
    SECOND,
    gcd_interval_ms,
    floor_to_window,
    parse_interval_durations,
    with_windows,
)
from wickline.functions.numbers import all_finite, all_positive
from wickline.plans.joins import summary_join
from wickline.plans.ordered import (
    LAST_ROW,
    PREVIOUS_ROW,
    OrderedFrame,
    running_max,
    running_sum,
    running_try_sum,
)
from wickline.plans.ranking import top_n
from wickline.schemas import CANDLE_KEY, MEASURES, SERIES_KEY

# Volume bars count size in thousandths, so that their boundaries need no floating-point sums.
_UNITS_PER_SIZE = 1_000
_MAX_DECIMAL = 9e37


def filter_finite_trades(trades: DataFrame) -> DataFrame:
    """Keep trades with a finite price and size, including zero and negative values."""
    return trades.where(all_finite("price", "trade_size"))


def filter_positive_trades(trades: DataFrame) -> DataFrame:
    """Keep trades with a finite, positive price and size, for use as weights and in ratios."""
    return filter_finite_trades(trades).where(all_positive("price", "trade_size"))


def deduplicate_trades(trades: DataFrame, seen: DataFrame) -> DataFrame:
    """Keep the first arrival per symbol and trade ID not in ``seen``, plus all trades with no ID."""
    dedup_keys = ["symbol", "trade_id"]
    has_id = col("trade_id").isNotNull()
    value_columns = [name for name in trades.columns if name not in dedup_keys]
    return (
        trades.where(has_id)
        .groupBy(dedup_keys)
        .agg(*ohlcv.first_by("seq", value_columns))
        .join(seen, dedup_keys, "left_anti")
        .unionByName(trades.where(~has_id))
    )


def filter_finite_candles(candles: DataFrame) -> DataFrame:
    return candles.where(all_finite(*MEASURES))


def filter_by_intervals(df: DataFrame, *labels: str) -> DataFrame:
    """Keep rows whose interval label exactly matches one of ``labels``."""
    return df.where(col("interval_label").isin(*labels))


def build_candles(trades: DataFrame, intervals: Sequence[str] = INTERVALS) -> DataFrame:
    """Build candles for all intervals in one shuffle, with open and close in arrival order.

    The result includes ``trade_count``, ``first_seq`` and ``last_seq`` so it can be merged later.
    """
    return (
        filter_finite_trades(trades)
        .transform(with_windows, "event_ts", intervals)
        .groupBy(*CANDLE_KEY, "window_end")
        .agg(*ohlcv.partial_from_trades())
    )


def update_forming_candles(
    trades: DataFrame, stored: DataFrame, intervals: Sequence[str] = INTERVALS
) -> DataFrame:
    """Merge new trades into the stored forming candles and return the latest candle per series."""
    trades = filter_finite_trades(trades)
    max_event_times = trades.groupBy("symbol").agg(F.max("event_ts").alias("newest_ts"))
    # Drop trades too old to share a window with the latest one, to avoid shuffling a backlog.
    recent_trades = summary_join(
        trades, max_event_times, ["symbol"], spread_by="seq"
    ).where(
        try_subtract("newest_ts", "event_ts")
        < max(parse_interval_durations(intervals).values())
    )
    merged = (
        stored.unionByName(build_candles(recent_trades, intervals))
        .groupBy(*CANDLE_KEY, "window_end")
        .agg(*ohlcv.merge_partials())
    )
    return top_n(merged, SERIES_KEY, [desc("window_start")], 1).select(merged.columns)


def build_second_bitmaps(trades: DataFrame, intervals: Sequence[str]) -> DataFrame:
    """Build mergeable partial aggregates of up to a minute that roll up into all the intervals.

    ``seconds`` is a bitmap of the seconds with a trade, which avoids storing a row per second.
    """
    start = floor_to_window("event_ts", gcd_interval_ms([*intervals, "1m"]))
    second_offset = ((col("event_ts") - start) / SECOND).cast("int")
    bitmask = call_function("shiftleft", lit(1).cast("bigint"), second_offset)
    return (
        filter_finite_trades(trades)
        .groupBy("symbol", start.alias("piece_start"))
        .agg(
            *ohlcv.partial_from_trades(),
            bit_or(bitmask).alias("seconds"),
            F.max("event_ts").alias("newest_ts"),
        )
    )


def merge_second_bitmaps(partials: DataFrame) -> DataFrame:
    """Merge ``build_second_bitmaps`` outputs from disjoint sets of trades."""
    return partials.groupBy("symbol", "piece_start").agg(
        *ohlcv.merge_partials(),
        bit_or("seconds").alias("seconds"),
        F.max("newest_ts").alias("newest_ts"),
    )


def roll_up_second_bitmaps(partials: DataFrame, intervals: Sequence[str]) -> DataFrame:
    """Roll up ``build_second_bitmaps`` output into candles with an ``active_seconds`` count."""
    return (
        with_windows(partials, "piece_start", intervals)
        .groupBy(*CANDLE_KEY, "window_end")
        .agg(
            *ohlcv.aggregate_candles("first_seq", "last_seq"),
            F.sum(bit_count("seconds")).alias("active_seconds"),
        )
    )


def build_event_time_candles(
    trades: DataFrame, intervals: Sequence[str] = INTERVALS
) -> DataFrame:
    """Build candles in event-time order, flagging opens and closes that differ in arrival order."""
    # Only the finest partials need (event_ts, seq) ordering, which requires a sort.
    # Wider windows order those partials by start time.
    partials = (
        filter_finite_trades(trades)
        .groupBy(
            "symbol",
            floor_to_window("event_ts", gcd_interval_ms(intervals)).alias(
                "piece_start"
            ),
        )
        .agg(
            *ohlcv.aggregate_trades(struct("event_ts", "seq")),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            min_by("price", "seq").alias("first_arrival"),
            max_by("price", "seq").alias("last_arrival"),
        )
    )
    return (
        partials.transform(with_windows, "piece_start", intervals)
        .groupBy(*CANDLE_KEY)
        .agg(
            *ohlcv.aggregate_candles("piece_start", "piece_start"),
            min_by("first_arrival", "first_seq").alias("first_arrival"),
            max_by("last_arrival", "last_seq").alias("last_arrival"),
        )
        .select(
            *CANDLE_KEY,
            *MEASURES,
            (col("open_price") != col("first_arrival")).alias("open_differs"),
            (col("close_price") != col("last_arrival")).alias("close_differs"),
        )
    )


def build_volume_bars(trades: DataFrame, num_bars: int = CHART_CANDLES) -> DataFrame:
    """Group each symbol's trades, in arrival order, into bars of approximately equal volume.

    A trade is never split, so a large one may skip bar numbers. Boundaries use exact 38-digit
    decimals, falling back to floating point for a symbol whose total size would overflow them
    (above roughly 10^32).
    """
    units = least(col("trade_size") * _UNITS_PER_SIZE, lit(_MAX_DECIMAL))
    # Scale down the floating-point sizes so that their sum cannot overflow.
    sizes = {"units": units.cast("decimal(38,0)"), "rough": col("trade_size") / 2.0**64}
    valid_trades = filter_finite_trades(trades).where(units >= 0.5).withColumns(sizes)
    totals = OrderedFrame.by(
        valid_trades, ["symbol"], ["seq"], sample_from=trades
    ).running(
        units_before=running_try_sum("units", PREVIOUS_ROW),
        all_units=running_try_sum("units", LAST_ROW),
        rough_before=running_sum("rough", PREVIOUS_ROW),
        all_rough=running_sum("rough", LAST_ROW),
    )
    exact_bar_no = call_function(
        "div", col("units_before") * num_bars, col("all_units")
    )
    approx_bar_no = least(
        floor(col("rough_before") / col("all_rough") * num_bars), lit(num_bars - 1)
    )
    bar_no = (
        when(col("rough_before").isNull(), 0)
        .when(
            col("all_rough") < _MAX_DECIMAL / _UNITS_PER_SIZE / num_bars / 2.0**64,
            exact_bar_no,
        )
        .otherwise(approx_bar_no)
        .cast("int")
    )
    return totals.frame.groupBy("symbol", bar_no.alias("bar_no")).agg(
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        *ohlcv.aggregate_trades(),
        count("*").alias("trade_count"),
    )


def deduplicate_keep_last(arrivals: DataFrame) -> DataFrame:
    """Keep the last finite candle to arrive per window, matching a live chart."""
    latest = ohlcv.last_by("seq", ("window_end", *MEASURES, "seq"))
    return filter_finite_candles(arrivals).groupBy(*CANDLE_KEY).agg(*latest)


def deduplicate_keep_first(arrivals: DataFrame) -> DataFrame:
    """Keep the first finite candle to arrive per window, matching the serving store."""
    earliest = ohlcv.first_by("seq", ("window_end", *MEASURES, "seq"))
    return filter_finite_candles(arrivals).groupBy(*CANDLE_KEY).agg(*earliest)


def build_candle_series(arrivals: DataFrame) -> OrderedFrame:
    """Return the latest version of each candle, ordered by time within its symbol and interval."""
    return OrderedFrame.by(
        deduplicate_keep_last(arrivals),
        SERIES_KEY,
        ["window_start"],
        sample_from=arrivals,
    )


def append_to_series_tails(
    tails: DataFrame, arrivals: DataFrame, batch_no: int
) -> OrderedFrame:
    """Append finite candles to the stored series tails, dropping duplicate and out-of-order windows.

    ``tails`` determines the columns. Rows are ordered by ``batch_no`` and ``seq``.
    """
    new_candles = filter_finite_candles(arrivals).withColumn("batch_no", lit(batch_no))
    combined = tails.unionByName(new_candles, allowMissingColumns=True).select(
        tails.columns
    )
    max_previous_start = col("newest_start")
    return (
        OrderedFrame.by(combined, SERIES_KEY, ["batch_no", "seq"])
        .running(newest_start=running_max("window_start", PREVIOUS_ROW))
        .where(max_previous_start.isNull() | (col("window_start") > max_previous_start))
    )


def get_last_arrived_candles(arrivals: DataFrame) -> DataFrame:
    """Return the last candle to arrive in each series, flagged if a later window already exists."""
    return (
        filter_finite_candles(arrivals)
        .groupBy(*SERIES_KEY)
        .agg(
            *ohlcv.last_by("seq", ("window_start", "window_end", *MEASURES)),
            names.current_candle_key().alias("current_key"),
            (max_by("window_start", "seq") < F.max("window_start")).alias("is_behind"),
        )
    )


def get_latest_window_candles(arrivals: DataFrame) -> DataFrame:
    """Return the last finite version of the latest window in each series."""
    latest_first = [desc("window_start"), desc("seq")]
    return top_n(filter_finite_candles(arrivals), SERIES_KEY, latest_first, 1).select(
        arrivals.columns
    )
