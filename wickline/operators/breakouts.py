"""Price breakout detection and watchlist alerts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    unix_micros,
    when,
)

from wickline.functions.clock import periods_since_epoch
from wickline.operators.watchlists import drop_null_symbols
from wickline.plans.joins import salted_join
from wickline.plans.ordered import OrderedFrame

ALERT_SCHEMA = "user_id bigint, symbol string, window_start bigint, direction string, close_price double"

_USER_BATCH_SIZE = 50_000


def with_breakouts(series: OrderedFrame, lookback: int) -> OrderedFrame:
    """Add a breakout ``direction`` by comparing each close with the previous ``lookback`` candles.

    It is ``up`` if the close is above their highest high, else ``down`` if it is below their lowest
    low. It is null for other closes, and when fewer than ``lookback`` earlier candles exist.
    """

    def compute_direction(window: WindowSpec) -> dict[str, Column]:
        close = col("close_price")
        lookback_window = window.rowsBetween(-lookback, -1)
        return {
            "direction": when(row_number().over(window) <= lookback, None)
            .when(close > F.max("high_price").over(lookback_window), "up")
            .when(close < F.min("low_price").over(lookback_window), "down")
        }

    return series.nearby(compute_direction, before=lookback)


def get_watch_start_times(watchlists: DataFrame) -> DataFrame:
    """Return the time each user first added each symbol, as ``ready_ms``.

    An entry without a timestamp is treated as always watched.
    """
    added_ms_ceil = periods_since_epoch(unix_micros("added_at") + 999, 1000)
    start_ms = F.min(coalesce(added_ms_ceil, lit(-(2**63))))
    return (
        drop_null_symbols(watchlists)
        .groupBy("user_id", "symbol")
        .agg(start_ms.alias("ready_ms"))
    )


def generate_alerts(
    breakouts: DataFrame, watchers: DataFrame, cooldown_ms: int
) -> DataFrame:
    """Alert each watcher to the first breakout from ``ready_ms``, then the first after each cooldown.

    Watchers are never paired with suppressed breakouts, so the cost scales with the alert count.
    A popular symbol's watchers are split across tasks to limit skew.
    """
    candle = struct("window_start", "direction", "close_price")
    by_symbol = breakouts.groupBy("symbol").agg(
        sort_array(collect_list(candle)).alias("found")
    )
    batch_counts = watchers.groupBy("symbol").agg(
        ceil(count("*") / _USER_BATCH_SIZE).alias("crowds")
    )

    def emit_alerts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for symbol, users, symbol_breakouts in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            user_ids, ready_ms = (
                column.to_numpy() for column in users.values.flatten()
            )
            starts = symbol_breakouts.values.field("window_start").to_numpy()
            next_indices = np.searchsorted(starts, starts + cooldown_ms)
            next_indices = np.maximum(next_indices, np.arange(len(starts)) + 1)
            indices = np.searchsorted(starts, ready_ms)
            while (has_alert := indices < len(starts)).any():
                user_ids = user_ids[has_alert]
                indices = indices[has_alert]
                alerts = symbol_breakouts.values.take(indices)
                columns = [user_ids, pa.repeat(symbol, len(indices)), *alerts.flatten()]
                yield pa.record_batch(
                    columns, ["user_id", "symbol", *alerts.type.names]
                )
                indices = next_indices[indices]

    return (
        salted_join(watchers, batch_counts, ["symbol"], spread_by="user_id")
        .groupBy("symbol", pmod(F.hash("user_id"), "crowds"))
        .agg(collect_list(struct("user_id", "ready_ms")).alias("users"))
        .join(by_symbol, "symbol")
        .select("symbol", "users", "found")
        .mapInArrow(emit_alerts, ALERT_SCHEMA)
    )
