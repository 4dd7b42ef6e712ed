"""Ingest raw exchange frames into the per-symbol trade log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from wickline import schemas
from wickline.operators.messages import parse_frames, route_events, filter_subscribed
from wickline.sources.tables import AppendTable
from wickline.streaming.runner import LogSource, TriggerConfig, for_each_decoded_batch


def ingest_frames(
    spark: SparkSession,
    frames: str,
    output: str,
    symbols: Sequence[str] | DataFrame,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Route each frame's event, unchanged, to the trade topic for its symbol.

    Appends to ``trade_log`` and ``rejects`` under ``output``. Only subscribed symbols are kept,
    matched case-insensitively. ``symbols`` is a list or a DataFrame with a ``symbol`` column.
    """
    log = AppendTable(
        spark, f"{output}/trade_log", schemas.TRADE_LOG, ["topic"], sort_by=["seq"]
    )

    def route_batch(valid_df: DataFrame, batch_no: int) -> None:
        log.append(
            route_events(filter_subscribed(valid_df, to_symbols_df(spark, symbols))),
            batch_no,
        )

    log.create()
    source = LogSource(spark, frames, schemas.FEED_FRAMES)
    for_each_decoded_batch(
        source, parse_frames, route_batch, output, pace, keep_payload=True
    )
    return log.read()


def to_symbols_df(spark: SparkSession, symbols: Sequence[str] | DataFrame) -> DataFrame:
    """Convert a list to a DataFrame with a ``symbol`` column. DataFrames are returned unchanged."""
    if isinstance(symbols, DataFrame):
        return symbols
    symbols_array = lit(list(symbols)).cast("array<string>")
    return spark.range(1, numPartitions=1).select(
        explode(symbols_array).alias("symbol")
    )
