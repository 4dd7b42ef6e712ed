"""Batch job that backtests trading strategies and stores the results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wickline import schemas
from wickline.operators import backtest
from wickline.operators.candles import build_candle_series
from wickline.sources.files import read_files
from wickline.sources.tables import SnapshotTable


def backtest_strategy(
    spark: SparkSession,
    archive: str,
    output: str,
    fast: Sequence[int] = (6, 12, 24),
    slow: Sequence[int] = (26, 52, 104),
    fee: float = 0.001,
    train_share: float = 0.75,
) -> DataFrame:
    """Grid-search the periods of a MACD trend strategy and evaluate the best pair out of sample.

    Overwrites ``results`` under ``output``.
    """
    results_table = SnapshotTable(spark, f"{output}/results", backtest.RESULT_SCHEMA)
    series = build_candle_series(read_files(spark, archive, schemas.CANDLE_ARCHIVE))
    results_table.replace(backtest.backtest_trend(series, fast, slow, fee, train_share))
    return results_table.read()
