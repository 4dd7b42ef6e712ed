"""Open, high, low, close and volume (OHLCV) as built-in aggregates for any ``groupBy``.

All support map-side partial aggregation, so even a hot window shuffles only one row per map task.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, min_by, when


def aggregate_trades(order_by: Column | str = "seq") -> list[Column]:
    """Return OHLCV aggregates over trades, with open and close determined by ``order_by``."""
    return [
        min_by("price", order_by).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        max_by("price", order_by).alias("close_price"),
        F.sum("trade_size").alias("volume"),
    ]


def aggregate_candles(
    open_order_by: Column | str = "window_start",
    close_order_by: Column | str = "window_start",
) -> list[Column]:
    """Return OHLCV aggregates over candles, taking the open at the minimum ``open_order_by`` and
    the close at the maximum ``close_order_by``.
    """
    return [
        min_by("open_price", open_order_by).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", close_order_by).alias("close_price"),
        F.sum("volume").alias("volume"),
    ]


def partial_from_trades() -> list[Column]:
    """Return aggregates for a mergeable partial candle: OHLCV, trade count and ``seq`` range."""
    return [
        *aggregate_trades(),
        count("*").alias("trade_count"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    ]


def trade_as_partial() -> dict[str, Column]:
    """Return columns that convert a trade to a partial candle for merging with stored partials."""
    return {
        **dict.fromkeys(
            ("open_price", "high_price", "low_price", "close_price"), col("price")
        ),
        **dict.fromkeys(("first_seq", "last_seq"), col("seq")),
        "volume": col("trade_size"),
        "trade_count": lit(1),
    }


def merge_partials() -> list[Column]:
    """Return aggregates that merge partial candles, equivalent to aggregating all their trades."""
    return [
        *aggregate_candles("first_seq", "last_seq"),
        F.sum("trade_count").alias("trade_count"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
    ]


def first_by(order_by: Column | str, columns: Iterable[str]) -> list[Column]:
    """Select ``columns`` from the first row by ``order_by``, which must be unique in the group."""
    return [min_by(column, order_by).alias(column) for column in columns]


def last_by(order_by: Column | str, columns: Iterable[str]) -> list[Column]:
    """Select ``columns`` from the last row by ``order_by``, which must be unique in the group."""
    return [max_by(column, order_by).alias(column) for column in columns]


def write_order() -> Column:
    """Return ``seq`` as a sort key. Rows from the initial load have no ``seq`` and sort first."""
    return coalesce("seq", lit(-(2**63)))


def is_up() -> Column:
    """Return whether a candle is rising. A close equal to the open counts as rising."""
    return col("close_price") >= col("open_price")


def direction() -> Column:
    """Return ``up`` or ``down``, or null if the candle is missing."""
    return when(is_up(), "up").when(~is_up(), "down")
