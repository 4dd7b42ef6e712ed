"""Merging stored partial candles with each other and with new trades."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, count, lit, struct, when

from wickline.functions import ohlcv
from wickline.functions.intervals import with_windows
from wickline.operators.candles import filter_finite_candles, filter_by_intervals
from wickline.schemas import CANDLE_KEY


def merge_partials(partials: DataFrame) -> DataFrame:
    """Merge each window's partial candles into a single partial that can be merged again."""
    return (
        _filter_valid_partials(partials)
        .groupBy(*CANDLE_KEY)
        .agg(
            *_ohlcv_by_arrival_order(),
            F.min("first_seq").alias("first_seq"),
            F.max("last_seq").alias("last_seq"),
            count("*").alias("piece_count"),
        )
    )


def roll_up_partials(
    partials: DataFrame,
    source_intervals: Sequence[str] = ("1s", "1m"),
    target_intervals: Sequence[str] = ("1m", "1h"),
) -> DataFrame:
    """Roll up partials to wider windows. Open and close follow arrival order, not window time."""
    return (
        filter_by_intervals(_filter_valid_partials(partials), *source_intervals)
        .withColumnRenamed("window_start", "piece_start")
        .drop("interval_label", "window_end")
        .transform(with_windows, "piece_start", target_intervals)
        .groupBy(*CANDLE_KEY, "window_end")
        .agg(*_ohlcv_by_arrival_order())
    )


def extend_candles(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge candles built from later trades into the stored candles.

    ``change_kind`` indicates whether a window was ``kept``, ``inserted`` or ``updated``.
    """
    combined = stored.withColumn("is_later", lit(False)).unionByName(
        incoming.withColumn("is_later", lit(True)), allowMissingColumns=True
    )
    change_kind = (
        when(bool_and("is_later"), "inserted")
        .when(bool_or("is_later"), "updated")
        .otherwise("kept")
    )
    return combined.groupBy(*CANDLE_KEY).agg(
        *ohlcv.aggregate_candles("is_later", "is_later"),
        change_kind.alias("change_kind"),
    )


def _filter_valid_partials(partials: DataFrame) -> DataFrame:
    """Drop partials that are empty (no sequence range) or have non-finite measures."""
    return filter_finite_candles(partials).dropna(subset=["first_seq", "last_seq"])


def _ohlcv_by_arrival_order() -> list[Column]:
    return ohlcv.aggregate_candles(
        struct("first_seq", "partial_id"), struct("last_seq", "partial_id")
    )
