"""Sessionization of trades into runs of rapid trading.

Spark's session windows shuffle all rows of a symbol into one task. To avoid this, trades are
pre-aggregated into partial runs, and only those are sorted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_subtract, when

from wickline.functions.intervals import SECOND, floor_to_window
from wickline.operators.candles import filter_positive_trades
from wickline.plans.ordered import PREVIOUS_ROW, OrderedFrame, running_max

MAX_GAP_MS = SECOND


def build_partial_runs(trades: DataFrame, max_gap_ms: int = MAX_GAP_MS) -> DataFrame:
    """Build one run per symbol and ``max_gap_ms`` window, within which no gap can exceed the limit."""
    return (
        filter_positive_trades(trades)
        .groupBy(
            "symbol", floor_to_window("event_ts", max(max_gap_ms, 1)).alias("period")
        )
        .agg(
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            count("*").alias("trade_count"),
            F.sum("trade_size").alias("volume"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
        )
        .drop("period")
    )


def merge_runs(runs: DataFrame, max_gap_ms: int = MAX_GAP_MS) -> DataFrame:
    """Merge the runs of a symbol that overlap or are at most ``max_gap_ms`` apart."""
    is_continuation = try_subtract("first_ts", "reached_ts") <= max_gap_ms
    return (
        OrderedFrame.by(runs, ["symbol"], ["first_ts", "last_ts"])
        .running(reached_ts=running_max("last_ts", PREVIOUS_ROW))
        .running(
            run_start=running_max(
                when(is_continuation, None).otherwise(col("first_ts"))
            )
        )
        .frame.groupBy("symbol", col("run_start").alias("first_ts"))
        .agg(
            F.max("last_ts").alias("last_ts"),
            F.sum("trade_count").alias("trade_count"),
            F.sum("volume").alias("volume"),
            F.min("low_price").alias("low_price"),
            F.max("high_price").alias("high_price"),
        )
    )
