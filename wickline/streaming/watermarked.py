"""Closed candles built with Spark's native watermark, state store and exactly-once file sink.

The watermark advances between micro-batches, and all new files form a single micro-batch. Backlog
trades are therefore never late; on a live feed, late trades are dropped from emitted windows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, greatest, least, lit, timestamp_millis

from wickline import schemas
from wickline.functions import ohlcv
from wickline.functions.intervals import ALLOWED_LATENESS_MS, INTERVALS, with_windows
from wickline.operators.candles import filter_finite_trades
from wickline.session import setting
from wickline.sources.files import stream_files
from wickline.streaming.runner import TriggerConfig, start, await_termination

# Spark timestamps are limited to about 290,000 years from the epoch, and the initial watermark is
# the epoch. Event times are therefore clamped to within this offset, then shifted forward by it.
_EVENT_TIME_OFFSET_MS = 4 * 10**15

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def build_windowed_candles(
    trades: DataFrame,
    intervals: Sequence[str] = INTERVALS,
    allowance_ms: int = ALLOWED_LATENESS_MS,
) -> DataFrame:
    """Aggregate a trade stream into candles: closed in append mode, forming in update mode.

    All intervals share one scan, one shuffle and one state store.
    """
    events = filter_finite_trades(trades).withColumn(
        "event_time", _to_event_time(col("event_ts"))
    )
    events = events.withWatermark("event_time", f"{allowance_ms} milliseconds")
    # Propagate the watermark metadata, as window() does, so the watermark finalizes these groups.
    closes_at = _to_event_time(col("window_end")).alias(
        "closes_at", metadata=events.schema["event_time"].metadata
    )
    return (
        with_windows(events, "event_ts", intervals)
        .select("*", closes_at)
        .groupBy(*schemas.CANDLE_KEY, "window_end", "closes_at")
        .agg(*ohlcv.aggregate_trades(), count("*").alias("trade_count"))
        .drop("closes_at")
    )


def stream_watermarked_candles(
    spark: SparkSession,
    trades: str,
    output: str,
    intervals: Sequence[str] = INTERVALS,
    allowance_ms: int = ALLOWED_LATENESS_MS,
    state_partitions: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate typed trades into closed candles, using Spark's watermark to handle late data.

    Appends to ``candles`` under ``output``. ``state_partitions`` is fixed on the first run. Each
    partition commits files in every batch, so the default is one per core, or the session's shuffle
    partition count if dynamic allocation is enabled.
    """
    candles = build_windowed_candles(
        stream_files(spark, trades, schemas.TRADE_SCHEMA), intervals, allowance_ms
    )
    path = f"{output}/candles"
    writer = candles.writeStream.format("parquet").option("path", path)
    dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    num_cores = spark.sparkContext.defaultParallelism
    default_partitions = (
        spark.conf.get(_SHUFFLE_PARTITIONS_SETTING) if dynamic_allocation else num_cores
    )
    with setting(
        spark, _SHUFFLE_PARTITIONS_SETTING, str(state_partitions or default_partitions)
    ):
        query = start(
            writer.partitionBy("interval_label"), output, TriggerConfig(every)
        )
    await_termination(query)
    return spark.read.schema(candles.schema).parquet(path).select(candles.columns)


def _to_event_time(epoch_ms: Column) -> Column:
    clamped_ms = greatest(
        least(epoch_ms, lit(_EVENT_TIME_OFFSET_MS)), lit(1 - _EVENT_TIME_OFFSET_MS)
    )
    return timestamp_millis(clamped_ms + _EVENT_TIME_OFFSET_MS)
