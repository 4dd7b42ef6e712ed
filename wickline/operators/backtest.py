"""Backtesting an EMA crossover strategy: stay long while the fast EMA is above the slow EMA."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count_if,
    floor,
    lag,
    lit,
    ln,
    posexplode,
    struct,
    transform,
    when,
)

from wickline.plans.ordered import LAST_ROW, OrderedFrame, Smoothing, running_count
from wickline.schemas import SERIES_KEY

RESULT_SCHEMA = (
    "symbol string, interval_label string, fast_period int, slow_period int, switch_count bigint, "
    "train_gain double, test_gain double, is_chosen boolean"
)

# EMAs within this fraction of the close count as equal, so rounding errors cannot open a position.
_CROSSOVER_TOLERANCE = 1e-9
_GAIN_DECIMALS = 9


def backtest_trend(
    series: OrderedFrame,
    fast_periods: Sequence[int],
    slow_periods: Sequence[int],
    fee: float,
    train_fraction: float,
) -> DataFrame:
    """Compute log returns per series and period pair on a chronological train/test split.

    A position is taken at a close and earns the next candle's return, and each change of position
    costs ``fee``. ``is_chosen`` marks the pair with the best training return, with ties going to
    the shortest periods. The whole grid is computed in one pass, without a row per pair.
    """
    if min([*fast_periods, *slow_periods]) < 1 or not 0 <= train_fraction <= 1:
        raise ValueError(
            "Periods must be positive, and the training share between 0 and 1"
        )
    row_number = col("number")
    close = col("close_price")
    previous_close = col("previous_close")
    # EMAs of the lagged close give the previous position without a second shuffle.
    emas = {
        f"{prefix}_{period}": Smoothing(
            value, when(row_number == 1, 1.0).otherwise(2 / (period + 1))
        )
        for prefix, value in (("now", close), ("before", previous_close))
        for period in {*fast_periods, *slow_periods}
    }
    candles = (
        series.keep("close_price")
        .where(close > 0)
        .running(number=running_count(), length=running_count(LAST_ROW))
        .nearby(lambda window: {"previous_close": lag(close).over(window)}, before=1)
        .with_columns(previous_close=coalesce(previous_close, close))
        .smooth(**emas)
    )
    is_training = row_number <= floor(col("length") * train_fraction)

    def aggregate_metrics(fast_period: int, slow_period: int) -> Column:
        is_long, was_long = (
            col(f"{prefix}_{fast_period}") - col(f"{prefix}_{slow_period}")
            > _CROSSOVER_TOLERANCE * price
            for prefix, price in (("now", close), ("before", previous_close))
        )
        gross_return = when(was_long, ln(close) - ln(previous_close)).otherwise(0.0)
        net_return = gross_return - when(is_long != was_long, fee).otherwise(0.0)
        return struct(
            lit(fast_period).alias("fast_period"),
            lit(slow_period).alias("slow_period"),
            count_if(is_long != was_long).alias("switch_count"),
            F.sum(when(is_training, net_return).otherwise(0.0)).alias("train_gain"),
            F.sum(when(is_training, 0.0).otherwise(net_return)).alias("test_gain"),
        )

    grid = sorted(set(itertools.product(fast_periods, slow_periods)))
    scores = transform(
        "outcomes", lambda outcome: F.round(outcome["train_gain"], _GAIN_DECIMALS)
    )
    return (
        candles.frame.groupBy(*SERIES_KEY)
        .agg(array(*itertools.starmap(aggregate_metrics, grid)).alias("outcomes"))
        .withColumn("best", array_position(scores, array_max(scores)) - 1)
        .select(*SERIES_KEY, "best", posexplode("outcomes").alias("place", "outcome"))
        .select(
            *SERIES_KEY, "outcome.*", (col("place") == col("best")).alias("is_chosen")
        )
    )
