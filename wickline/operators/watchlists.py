"""Quotes, returns and overlaps for the symbols on users' watchlists."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    unix_millis,
)

from wickline.functions import ohlcv
from wickline.functions.intervals import CHART_INTERVAL, parse_interval_ms
from wickline.functions.numbers import relative_change
from wickline.operators.candles import (
    deduplicate_keep_last,
    get_latest_window_candles,
    filter_by_intervals,
)
from wickline.plans.joins import asof_join, salted_join
from wickline.schemas import MEASURES

LIST_KEY = ("user_id", "list_id")
ENTRY_KEY = (*LIST_KEY, "symbol")


def drop_null_symbols(watchlists: DataFrame) -> DataFrame:
    return watchlists.where(col("symbol").isNotNull())


def get_watched_symbols(watchlists: DataFrame) -> DataFrame:
    """Return the distinct user and symbol pairs across all watchlists."""
    return drop_null_symbols(watchlists).select("user_id", "symbol").distinct()


def count_watchers(watched_symbols: DataFrame) -> DataFrame:
    """Count the users watching each symbol. Expects one row per user and symbol."""
    return watched_symbols.groupBy("symbol").agg(count("*").alias("watcher_count"))


def with_watcher_counts(per_symbol: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Add ``watcher_count`` to a DataFrame with one row per symbol."""
    counts = count_watchers(get_watched_symbols(watchlists))
    return per_symbol.join(counts, "symbol", "left").fillna({"watcher_count": 0})


def quotes(
    watchlists: DataFrame, candle_updates: DataFrame, interval: str = CHART_INTERVAL
) -> DataFrame:
    """Return the latest candle for each watchlist entry, or nulls if its symbol has none."""
    entries = drop_null_symbols(watchlists).select(*ENTRY_KEY).distinct()
    latest_candles = get_latest_window_candles(
        filter_by_intervals(candle_updates, interval)
    )
    return salted_join(entries, latest_candles, ["symbol"], "user_id", "left").select(
        *ENTRY_KEY, "window_start", *MEASURES, ohlcv.direction().alias("direction")
    )


def returns_since_added(
    watchlists: DataFrame, candle_updates: DataFrame, interval: str = "1h"
) -> DataFrame:
    """Compute each entry's return since the last candle that ended by the time it was added."""
    candle_updates = filter_by_intervals(candle_updates, interval)
    candles = deduplicate_keep_last(candle_updates)
    entries = (
        drop_null_symbols(watchlists)
        .groupBy(*ENTRY_KEY)
        .agg(unix_millis(F.min("added_at")).alias("added_ms"))
    )
    priced_entries = asof_join(
        entries,
        candles.select(
            "symbol", "window_start", col("close_price").alias("entry_price")
        ),
        ["symbol"],
        probe_time=col("added_ms") - parse_interval_ms(interval),
        fact_time=col("window_start"),
        facts_like=candle_updates,
    )
    latest_prices = get_latest_window_candles(candle_updates).select(
        "symbol", col("close_price").alias("last_price")
    )
    return salted_join(
        priced_entries, latest_prices, ["symbol"], "user_id", "left"
    ).select(
        *ENTRY_KEY,
        "added_ms",
        "entry_price",
        "last_price",
        relative_change("entry_price", "last_price").alias("change_ratio"),
    )


def summarize_watchlists(watchlists: DataFrame, symbol_quotes: DataFrame) -> DataFrame:
    """Count the total, up and down symbols in each watchlist.

    ``symbol_quotes`` has one row per symbol, with ``window_start`` and ``is_up``.
    """
    entries = watchlists.select(*ENTRY_KEY).distinct()
    return (
        salted_join(entries, symbol_quotes, ["symbol"], "user_id", "left")
        .groupBy(*LIST_KEY)
        .agg(
            count("symbol").alias("symbol_count"),
            count_if("is_up").alias("up_count"),
            count_if(~col("is_up")).alias("down_count"),
            F.max("window_start").alias("newest_start"),
        )
    )


def compute_summary_deltas(
    entries: DataFrame, old_quotes: DataFrame, new_quotes: DataFrame
) -> DataFrame:
    """Compute summary deltas for each distinct watchlist entry whose quote changed."""

    def count_delta(condition: Callable[[Column], Column]) -> Column:
        new_count, old_count = (
            condition(col(name)).cast("bigint") for name in ("is_up", "was_up")
        )
        return new_count - coalesce(old_count, lit(0))

    previous = old_quotes.select("symbol", "window_start", "is_up").toDF(
        "symbol", "old_start", "was_up"
    )
    deltas = (
        new_quotes.join(previous, "symbol", "left")
        .where(
            ~struct("window_start", "is_up").eqNullSafe(struct("old_start", "was_up"))
        )
        .select(
            "symbol",
            count_delta(lambda is_up: is_up).alias("up_count"),
            count_delta(lambda is_up: ~is_up).alias("down_count"),
            col("window_start").alias("newest_start"),
        )
    )
    return salted_join(entries, deltas, ["symbol"], spread_by="user_id").drop("symbol")


def apply_summary_deltas(summaries: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply deltas from ``compute_summary_deltas`` to the output of ``summarize_watchlists``."""
    counts = (
        F.sum(name).alias(name) for name in ("symbol_count", "up_count", "down_count")
    )
    combined = summaries.unionByName(deltas, allowMissingColumns=True)
    return combined.groupBy(*LIST_KEY).agg(
        *counts, F.max("newest_start").alias("newest_start")
    )
