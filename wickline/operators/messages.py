"""Decoding, routing and encoding of exchange frames, trade events and candle messages.

Each ``parse_*`` function keeps invalid messages and records the error in ``reason``, so one pass
can feed both ``filter_valid_messages`` and ``filter_rejected_messages``. All of them also support
streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    from_json,
    lit,
    lower,
    raise_error,
    when,
)

from wickline.functions import names, wire
from wickline.functions.numbers import all_finite
from wickline.schemas import (
    CANDLE_ARCHIVE,
    MEASURES,
    REJECT_SCHEMA,
    TRADE_SCHEMA,
    column_names,
)

# JSON key that holds the event within a frame.
ENVELOPE_KEY = "data"


def parse_frames(frames: DataFrame) -> DataFrame:
    """Add the ``symbol`` and ``topic`` of each frame's event. Nothing else is validated."""
    parsed = wire.parse_payload(frames, [wire.SYMBOL], under=ENVELOPE_KEY)
    return parsed.withColumn("topic", names.trade_topic())


def parse_trades(log: DataFrame) -> DataFrame:
    """Parse messages from all trade topics, adding the trade columns."""
    trade_messages = log.where(col("topic").startswith(names.TRADE_TOPIC_PREFIX))
    return wire.parse_payload(trade_messages, wire.TRADE_FIELDS)


def parse_candles(log: DataFrame, intervals: Sequence[str] | None = None) -> DataFrame:
    """Parse messages from all candle topics, adding the candle columns.

    If ``intervals`` is given, candles of any other interval get the reason ``unknown_interval``.
    """
    candle_messages = log.where(col("topic").startswith(names.CANDLE_TOPIC_PREFIX))
    parsed = wire.parse_payload(candle_messages, wire.CANDLE_FIELDS)
    if intervals is None:
        return parsed
    interval_error = when(~col("interval_label").isin(*intervals), "unknown_interval")
    return parsed.withColumn("reason", coalesce("reason", interval_error))


def filter_live_topics(log: DataFrame, intervals: Sequence[str]) -> DataFrame:
    """Keep the messages a live subscriber receives: exact topic matches for ``intervals``."""
    return log.where(
        col("topic").isin([names.CANDLE_TOPIC_PREFIX + label for label in intervals])
    )


def filter_valid_messages(parsed: DataFrame, strict: bool = False) -> DataFrame:
    """Keep valid messages. With ``strict``, evaluation fails on the first invalid message."""
    is_valid = col("reason").isNull()
    if strict:
        error_msg = concat_ws(
            " ", lit("Cannot decode message"), "seq", "reason", "bad_key"
        )
        # Raise inside the filter, because the optimizer would prune an unused column.
        is_valid = when(is_valid, True).otherwise(
            raise_error(error_msg).cast("boolean")
        )
    return parsed.where(is_valid).drop("reason", "bad_key")


def filter_rejected_messages(parsed: DataFrame) -> DataFrame:
    """Return invalid messages with their rejection reason and raw payload."""
    return parsed.where(col("reason").isNotNull()).select(column_names(REJECT_SCHEMA))


def decode_trades(log: DataFrame, strict: bool = False) -> DataFrame:
    """Decode a trade log into typed trade rows."""
    return filter_valid_messages(parse_trades(log), strict).select(
        column_names(TRADE_SCHEMA)
    )


def decode_candles(log: DataFrame) -> DataFrame:
    """Decode a candle log into typed candle rows, dropping invalid messages."""
    return filter_valid_messages(parse_candles(log)).select(
        column_names(CANDLE_ARCHIVE)
    )


def filter_subscribed(df: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Keep rows whose symbol matches a subscription, ignoring case."""
    subscribed_symbols = subscriptions.select(lower("symbol").alias("wanted"))
    return df.join(subscribed_symbols, lower("symbol") == col("wanted"), "left_semi")


def route_events(valid_frames: DataFrame, *extra_columns: str) -> DataFrame:
    """Unwrap parsed frames into trade-log rows, preserving every key of each event."""
    return valid_frames.select(
        "seq",
        "topic",
        col("symbol").alias("msg_key"),
        col("received_at").alias("logged_at"),
        from_json("payload", f"{ENVELOPE_KEY} string")[ENVELOPE_KEY].alias("payload"),
        *extra_columns,
    )


def round_measures_to_float32(candles: DataFrame) -> DataFrame:
    """Round the measures to 32-bit floats and drop candles with a non-finite result."""
    rounded = candles.withColumns({name: col(name).cast("float") for name in MEASURES})
    return rounded.where(all_finite(*MEASURES))


def encode_candles(candles: DataFrame) -> DataFrame:
    """Add the ``topic`` and JSON ``payload`` used to publish each candle."""
    return candles.withColumns(
        {"topic": names.candle_topic(), "payload": wire.candle_json()}
    )
