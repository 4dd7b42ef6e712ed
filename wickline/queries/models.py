"""Machine learning queries. They have no SQL equivalent, so tests check model quality instead."""

from pyspark.sql import DataFrame, SparkSession

from wickline.models import (
    anomalies,
    next_minute,
    patterns,
    price_levels,
    recommendations,
    regimes,
)
from wickline.queries.inputs import read_archived_candles, read_archived_series
from wickline.sources.files import read_dataset


def support_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three support/resistance levels per symbol at prices where volume is concentrated."""
    return price_levels.find_support_levels(read_archived_candles(spark, data_dir))


def next_candle_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that the next 1m candle is up, for the held-out last hour."""
    return next_minute.predict_direction(read_archived_candles(spark, data_dir))


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next minute's price range for the held-out last hour."""
    return next_minute.forecast_range(read_archived_candles(spark, data_dir))


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each hourly candle with one of four learned market regimes."""
    return regimes.label_regimes(read_archived_candles(spark, data_dir))


def watchlist_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new symbols per user, alongside a held-out symbol for evaluation."""
    return recommendations.evaluate_recommendations(
        read_dataset(spark, data_dir, "watchlists")
    )


def unusual_market_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each traded minute from price, volume and buying pressure."""
    return anomalies.score_minutes(read_dataset(spark, data_dir, "trades"))


def chart_pattern_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect double tops, triangles, head-and-shoulders and other chart patterns in each series."""
    return patterns.detect_patterns(read_archived_series(spark, data_dir))
