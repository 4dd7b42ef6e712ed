"""Forecast each symbol's next one-minute candle with a model shared across all symbols.

An example is a candle that has a successor exactly one minute later. The last hour is held out:
models are trained only on earlier examples, and features never use data after their own candle.
"""

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    first,
    greatest,
    lit,
    sqrt,
    stddev_pop,
    tanh,
    try_divide,
)

from wickline.functions import ohlcv
from wickline.functions.intervals import HOUR, MINUTE
from wickline.functions.numbers import log_ratio, all_positive
from wickline.operators.candles import filter_by_intervals
from wickline.plans.time_blocks import with_time_window_columns
from wickline.schemas import PRICES
from wickline.session import materialize

HOLDOUT_MS = HOUR

_KEY = ("symbol", "window_start")
_MEMORY_MINUTES = 60
# Just enough regularization to keep the fit stable when features are collinear.
_REGULARISATION = 1e-3


def predict_direction(candles: DataFrame, holdout_ms: int = HOLDOUT_MS) -> DataFrame:
    """For each holdout candle, return the probability that the next is up and the true outcome."""
    log_return = col("move")
    went_up = col("went_up")

    def build_features(window: WindowSpec) -> list[Column]:
        volatility = sqrt(
            avg(log_return * log_return).over(_trailing_window(window, 30))
        )
        scaled_return = coalesce(tanh(try_divide(log_return, 2 * volatility)), lit(0.0))
        flat_fraction = avg((log_return == 0).cast("double")).over(
            _trailing_window(window, 30)
        )
        return [scaled_return, went_up, flat_fraction]

    minutes = filter_by_intervals(candles, "1m").where(all_positive(*PRICES))
    returns = minutes.select(
        *_KEY,
        log_ratio("close_price", "open_price").alias("move"),
        ohlcv.is_up().cast("double").alias("went_up"),
    )
    train_df, test_df = _build_train_test_sets(
        returns, build_features, went_up, holdout_ms
    )
    probability = lit(0.5)
    if not train_df.isEmpty():
        estimator = LogisticRegression(
            family="binomial", regParam=_REGULARISATION, tol=1e-4
        )
        test_df = estimator.fit(train_df).transform(test_df)
        probability = vector_to_array(col("probability"))[1]
    next_is_up = (col("label") == 1).alias("next_is_up")
    return test_df.select(*_KEY, next_is_up, probability.alias("prob_up"))


def forecast_range(candles: DataFrame, holdout_ms: int = HOLDOUT_MS) -> DataFrame:
    """For each holdout candle, return the predicted and actual log range of the next candle.

    The forecast combines mean ranges over several horizons, following Corsi's HAR model (2009).
    """
    log_range = col("this_range")

    def build_features(window: WindowSpec) -> list[Column]:
        horizons = (5, 20, _MEMORY_MINUTES)
        return [
            log_range,
            *(
                avg(log_range).over(_trailing_window(window, horizon))
                for horizon in horizons
            ),
        ]

    is_valid = all_positive("low_price") & (col("low_price") <= col("high_price"))
    minutes = filter_by_intervals(candles, "1m").where(is_valid)
    ranges = minutes.select(
        *_KEY, log_ratio("high_price", "low_price").alias("this_range")
    )
    train_df, test_df = _build_train_test_sets(
        ranges, build_features, log_range, holdout_ms
    )
    forecast = log_range
    mean, stddev = train_df.agg(avg("label"), stddev_pop("label")).first()
    if stddev:
        estimator = LinearRegression(solver="normal", regParam=_REGULARISATION * stddev)
        test_df = estimator.fit(train_df).transform(test_df)
        forecast = greatest("prediction", lit(0.0))
    elif mean is not None:
        forecast = lit(mean)
    next_range = col("label").alias("next_range")
    return test_df.select(
        *_KEY, log_range, next_range, forecast.alias("predicted_range")
    )


def _trailing_window(window: WindowSpec, num_minutes: int) -> WindowSpec:
    return window.rangeBetween(1 - num_minutes * MINUTE, 0)


def _build_train_test_sets(
    minutes: DataFrame,
    build_features: Callable[[WindowSpec], list[Column]],
    target: Column,
    holdout_ms: int,
) -> tuple[DataFrame, DataFrame]:
    """Return train and test sets with ``features`` and the next minute's target as ``label``."""

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        label = first(target).over(window.rangeBetween(MINUTE, MINUTE))
        return {"label": label, "features": array(*build_features(window))}

    lookback_ms = _MEMORY_MINUTES * MINUTE
    features_df = materialize(
        with_time_window_columns(
            minutes, ["symbol"], build_columns, lookback_ms, after_ms=MINUTE
        )
    )
    latest_start = features_df.agg(F.max("window_start")).first()[0]
    is_holdout = col("window_start") >= (latest_start or 0) - holdout_ms
    examples = features_df.where(col("label").isNotNull())
    examples = examples.withColumn("features", array_to_vector(col("features")))
    return examples.where(~is_holdout), examples.where(is_holdout)
