"""Naming conventions for topics, feed streams, store keys and partition directories."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    substring,
    translate,
    url_encode,
)

TRADE_TOPIC_PREFIX = "trades."
CANDLE_TOPIC_PREFIX = "candles."

DEFAULT_PARTITION_NAME = "_"
_MAX_PARTITION_NAME_LENGTH = 120


def trade_topic() -> Column:
    return concat(lit(TRADE_TOPIC_PREFIX), "symbol")


def candle_topic() -> Column:
    return concat(lit(CANDLE_TOPIC_PREFIX), "interval_label")


def stream_name() -> Column:
    """Return the name of the exchange trade stream for a row's symbol."""
    return concat(lower("symbol"), lit("@trade"))


def series_key() -> Column:
    """Return the store key for a sample's time series."""
    return concat_ws(":", lit("ohlcv"), "symbol", "interval_label", "field_name")


def current_candle_key() -> Column:
    """Return the store key for the current candle of a series."""
    return concat_ws(":", lit("candles:current"), "interval_label", "symbol")


def safe_partition_name(value: Column) -> Column:
    """Sanitize a value into a short, non-empty, filesystem-safe ASCII partition name.

    Different values may map to the same name, so rows must also store the original value.
    """
    encoded = url_encode(value.cast("string"))
    name = substring(translate(encoded, "%+*", "___"), 1, _MAX_PARTITION_NAME_LENGTH)
    return coalesce(nullif(name, lit("")), lit(DEFAULT_PARTITION_NAME))
