"""Batch job that builds a technical indicator table from trades."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wickline import schemas
from wickline.functions.intervals import INTERVALS
from wickline.operators.candles import build_candles
from wickline.operators.indicators import INDICATOR_SCHEMA, Periods, with_indicators
from wickline.plans.ordered import OrderedFrame
from wickline.session import cached
from wickline.sources.files import read_files
from wickline.sources.tables import SnapshotTable


def build_indicator_table(
    spark: SparkSession,
    trades: str,
    output: str,
    intervals: Sequence[str] = INTERVALS,
    periods: Periods = Periods(),
) -> DataFrame:
    """Compute close prices with RSI, MACD and Bollinger Bands for each interval.

    Overwrites ``indicators`` under ``output``, partitioned by interval.
    """
    table = SnapshotTable(
        spark,
        f"{output}/indicators",
        INDICATOR_SCHEMA,
        split_by=["interval_label"],
        few_splits=True,
    )
    candles_df = build_candles(
        read_files(spark, trades, schemas.TRADE_SCHEMA), intervals
    )
    with cached(candles_df.select(*schemas.CANDLE_KEY, "close_price")) as closes_df:
        series = OrderedFrame.by(closes_df, schemas.SERIES_KEY, ["window_start"])
        table.replace(with_indicators(series, periods).frame)
    return table.read()
