"""The serving store: one time series per symbol, interval and candle field."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, desc, lit, try_subtract, when

from wickline.functions import ohlcv
from wickline.functions.intervals import (
    CHART_CANDLES,
    INTERVALS,
    interval_duration_column,
)
from wickline.operators.candles import filter_by_intervals
from wickline.plans.joins import summary_join
from wickline.plans.ranking import top_n
from wickline.schemas import CANDLE_KEY, FIELDS, SERIES_KEY

FIELD_SERIES_KEY = (*SERIES_KEY, "field_name")


def to_samples(candles: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot each candle into one sample per field."""
    fields = [col(column).alias(field) for field, column in FIELDS.items()]
    return candles.unpivot(
        [*CANDLE_KEY, *extra_columns], fields, "field_name", "sample_value"
    )


def align_fields(samples: DataFrame, *extra_columns: str) -> DataFrame:
    """Pivot samples back into candles. Fields with no sample for a window are null.

    ``extra_columns`` are passed through and must be the same for all samples of a candle.
    """
    measures = (
        F.max(when(col("field_name") == field, col("sample_value"))).alias(column)
        for field, column in FIELDS.items()
    )
    return (
        samples.where(col("field_name").isin(*FIELDS))
        .groupBy(*CANDLE_KEY, *extra_columns)
        .agg(*measures, F.count("*").cast("int").alias("field_count"))
    )


def apply_retention(
    df: DataFrame,
    series_keys: Sequence[str] = FIELD_SERIES_KEY,
    retention: int = CHART_CANDLES,
    intervals: Sequence[str] = INTERVALS,
    only: Column | None = None,
) -> DataFrame:
    """Keep rows at most ``retention`` interval widths older than the latest row of their series.

    Series outside ``intervals`` have no known width and are dropped. If ``only`` is given,
    retention applies only to series with at least one row matching that predicate.
    """
    filtered = filter_by_intervals(df, *intervals)
    should_trim = lit(True) if only is None else bool_or(only)
    latest_start = when(should_trim, F.max("window_start")).alias("newest_start")
    latest_per_series = filtered.groupBy(*series_keys).agg(latest_start)
    age_ms = try_subtract(coalesce("newest_start", "window_start"), "window_start")
    return (
        summary_join(filtered, latest_per_series, series_keys, spread_by="window_start")
        .where(age_ms <= interval_duration_column(intervals) * retention)
        .select(df.columns)
    )


def add_samples(
    stored: DataFrame,
    incoming: DataFrame,
    retention: int = CHART_CANDLES,
    intervals: Sequence[str] = INTERVALS,
) -> DataFrame:
    """Add samples, keeping the first write by ``seq``, and trim series that received any."""
    combined = stored.withColumn("is_new", lit(False)).unionByName(
        incoming.withColumn("is_new", lit(True))
    )
    # Apply retention before the shuffle, because most of a backlog has already expired on arrival.
    return (
        apply_retention(
            combined, FIELD_SERIES_KEY, retention, intervals, only=col("is_new")
        )
        .groupBy(*FIELD_SERIES_KEY, "window_start")
        .agg(*ohlcv.first_by(ohlcv.write_order(), ("sample_value", "seq")))
    )


def get_latest_samples(samples: DataFrame, count: int = CHART_CANDLES) -> DataFrame:
    """Return the latest ``count`` samples per field series. ``recency_rank`` 1 is the latest."""
    return top_n(
        samples, FIELD_SERIES_KEY, [desc("window_start")], count, "recency_rank"
    )


def get_latest_candles(samples: DataFrame, count: int = CHART_CANDLES) -> DataFrame:
    """Build candles from each field's latest samples. May exceed ``count`` if fields misalign."""
    return align_fields(get_latest_samples(samples, count)).drop("field_count")


def scan_series(
    samples: DataFrame,
    symbol: str,
    interval: str,
    field: str,
    count: int = CHART_CANDLES,
) -> DataFrame:
    """Return the latest samples of one series, newest first, or no rows if it does not exist."""
    return (
        filter_by_intervals(samples, interval)
        .where((col("symbol") == symbol) & (col("field_name") == field))
        .select("window_start", "sample_value")
        .orderBy(desc("window_start"))
        .limit(max(count, 0))
    )
