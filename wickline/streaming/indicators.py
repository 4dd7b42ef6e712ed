"""Technical indicators computed incrementally as candles arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from wickline import schemas
from wickline.operators.candles import append_to_series_tails
from wickline.operators.indicators import (
    INDICATOR_SCHEMA,
    SMOOTHING_STATE_COLUMNS,
    Periods,
    with_indicators,
)
from wickline.plans.ranking import top_n
from wickline.schemas import SERIES_KEY
from wickline.session import cached
from wickline.sources.tables import AppendTable, SnapshotTable
from wickline.streaming.runner import LogSource, TriggerConfig, for_each_batch

INDICATOR_STATE_SCHEMA = f"{schemas.KEY_COLUMNS}, close_price double, batch_no bigint, seq bigint, {SMOOTHING_STATE_COLUMNS}"


def stream_indicators(
    spark: SparkSession,
    candles: str,
    output: str,
    periods: Periods = Periods(),
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Publish RSI, MACD and Bollinger Bands for each new candle in a series.

    Appends to ``indicators`` under ``output`` and stores each series' most recent candles and
    moving average state in ``tails``. Duplicate and out-of-order windows are skipped, so published
    values are never revised.
    """
    indicators_table = AppendTable(spark, f"{output}/indicators", INDICATOR_SCHEMA)
    state_table = SnapshotTable(spark, f"{output}/tails", INDICATOR_STATE_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        series = append_to_series_tails(
            state_table.read(before=batch_no), batch_df, batch_no
        )
        with cached(with_indicators(series, periods).frame) as indicators_df:
            indicators_table.append(
                indicators_df.where(col("batch_no") == batch_no), batch_no
            )
            state_table.replace(
                top_n(
                    indicators_df, SERIES_KEY, [desc("window_start")], periods.lookback
                ),
                batch_no,
            )

    for_each_batch(
        LogSource(spark, candles, schemas.CANDLE_ARCHIVE, ordered=True),
        process_batch,
        output,
        pace,
    )
    return indicators_table.read()
