"""Candle archive readers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from wickline.operators.candles import (
    build_candle_series,
    deduplicate_keep_last,
    filter_by_intervals,
)
from wickline.plans.ordered import OrderedFrame
from wickline.sources.files import read_dataset


def read_archived_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive, keeping each candle's latest version with finite values."""
    return deduplicate_keep_last(read_dataset(spark, data_dir, "candle_archive"))


def read_archived_series(
    spark: SparkSession, data_dir: str, *intervals: str
) -> OrderedFrame:
    """Read archived candles as time-ordered series, optionally filtered to ``intervals``."""
    archive_df = read_dataset(spark, data_dir, "candle_archive")
    return build_candle_series(
        filter_by_intervals(archive_df, *intervals) if intervals else archive_df
    )
