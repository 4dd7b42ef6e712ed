"""Streaming breakout alerts for the symbols on users' watchlists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, try_add

from wickline import schemas
from wickline.functions.intervals import CHART_INTERVAL, HOUR
from wickline.operators import breakouts
from wickline.operators.candles import append_to_series_tails, filter_by_intervals
from wickline.plans.ranking import top_n
from wickline.session import cached
from wickline.sources.tables import (
    AppendTable,
    SnapshotTable,
    PartitionedTable,
    read_current,
)
from wickline.streaming.runner import LogSource, TriggerConfig, for_each_batch

PRICE_RANGES_SCHEMA = (
    f"{schemas.KEY_COLUMNS}, high_price double, low_price double, close_price double, "
    "batch_no bigint, seq bigint"
)
COOLDOWNS_SCHEMA = "user_id bigint, symbol string, ready_ms bigint"


def alert_watchers(
    spark: SparkSession,
    candles: str,
    watchlists: str,
    output: str,
    lookback: int = 60,
    pause_ms: int = HOUR,
    interval: str = CHART_INTERVAL,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Alert users when a watched symbol closes outside the range of its last ``lookback`` candles.

    Appends to ``alerts`` under ``output`` and stores state in ``ranges`` and ``pauses``. Each alert
    starts a cooldown of ``pause_ms`` for that user and symbol. Duplicate and out-of-order windows
    are skipped. Watchlists are reloaded for every batch that contains a breakout.
    """
    if lookback < 1 or pause_ms < 0:
        raise ValueError(
            "The look-back must be positive, and the pause cannot be negative"
        )
    alerts = AppendTable(spark, f"{output}/alerts", breakouts.ALERT_SCHEMA)
    price_ranges = SnapshotTable(spark, f"{output}/ranges", PRICE_RANGES_SCHEMA)
    cooldowns = PartitionedTable(
        spark, f"{output}/pauses", COOLDOWNS_SCHEMA, bucket_by=["symbol"]
    )

    def emit_alerts(breakouts_df: DataFrame, batch_no: int) -> None:
        if not (affected_partitions := cooldowns.splits_of(breakouts_df)):
            return
        entries = read_current(spark, watchlists, schemas.WATCHLISTS)
        entries = entries.join(breakouts_df.select("symbol").distinct(), "symbol")
        previous_cooldowns = cooldowns.read(before=batch_no, splits=affected_partitions)
        watchers = (
            breakouts.get_watch_start_times(entries)
            .join(
                previous_cooldowns.withColumnRenamed("ready_ms", "until"),
                ["user_id", "symbol"],
                "left",
            )
            .withColumn("ready_ms", greatest("ready_ms", "until"))
        )
        alerts.append(
            breakouts.generate_alerts(breakouts_df, watchers, pause_ms), batch_no
        )
        cooldown_end = try_add("window_start", lit(pause_ms)).alias("ready_ms")
        new_cooldowns = alerts.read([batch_no]).select(
            "user_id", "symbol", cooldown_end
        )
        grouped = previous_cooldowns.unionByName(new_cooldowns).groupBy(
            "user_id", "symbol"
        )
        cooldowns.replace_splits(
            grouped.agg(F.max("ready_ms").alias("ready_ms")),
            batch_no,
            affected_partitions,
        )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        new_candles = filter_by_intervals(batch_df, interval)
        series = append_to_series_tails(
            price_ranges.read(before=batch_no), new_candles, batch_no
        )
        with cached(breakouts.with_breakouts(series, lookback).frame) as flagged_df:
            emit_alerts(
                flagged_df.where(col("batch_no") == batch_no).dropna(
                    subset="direction"
                ),
                batch_no,
            )
            price_ranges.replace(
                top_n(flagged_df, ["symbol"], [desc("window_start")], lookback),
                batch_no,
            )

    for_each_batch(
        LogSource(spark, candles, schemas.CANDLE_ARCHIVE, ordered=True),
        process_batch,
        output,
        pace,
    )
    return alerts.read()
