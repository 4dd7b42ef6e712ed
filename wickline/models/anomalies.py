"""Multivariate anomaly detection on each symbol's per-minute price, volume and buying pressure.

Each symbol's baseline is a three-dimensional Gaussian fitted with standard aggregations, and each
minute is scored by its Mahalanobis distance from that baseline. This also detects unusual
combinations of ordinary values, such as a rising price under heavy selling. The baseline is
refitted without the first pass's outliers, so a few bad ticks cannot mask other anomalies.

Every fit uses a prior of a few pseudo-observations from the market median, so a thinly traded
symbol's baseline comes mostly from the market and an actively traded one's from its own data.
"""

import itertools

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    greatest,
    lag,
    lit,
    ln,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from wickline.functions.intervals import HOUR, MINUTE
from wickline.functions.numbers import all_finite
from wickline.operators.trade_flow import group_by_minute, turnover, volume_by_taker
from wickline.plans.joins import summary_join
from wickline.plans.time_blocks import with_time_window_columns
from wickline.session import checkpoint, materialize

# Minimum standard deviation per feature, so a symbol with zero variance can still be scored.
FEATURES = {"price_move": 1e-5, "log_volume": 0.05, "buy_pressure": 0.05}

# A three-dimensional Gaussian exceeds this Mahalanobis distance with probability 0.001.
ANOMALY_THRESHOLD = 4.033

# Weight of the market prior, in equivalent minutes of a symbol's own data.
MARKET_MINUTES = 5

# Shrink correlations slightly towards zero to keep the correlation matrix invertible.
_SHRINKAGE = 0.98


def score_minutes(trades: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Score every minute with trades and report the feature with the largest absolute z-score."""
    minutes = materialize(_minute_features(trades))
    first_pass = _with_scores(minutes, _fit_baselines(minutes, all_finite(*FEATURES)))
    scored = _with_scores(
        minutes, _fit_baselines(first_pass, col("score") <= ANOMALY_THRESHOLD)
    )
    factors = (
        struct(F.abs(_z_score(n)).alias("size"), lit(n).alias("name")) for n in FEATURES
    )
    return scored.select(
        *minutes.columns,
        "score",
        (col("score") > threshold).alias("is_unusual"),
        greatest(*factors)["name"].alias("main_factor"),
    )


def _minute_features(trades: DataFrame) -> DataFrame:
    """Aggregate trades into features per symbol and minute.

    ``price_move`` is the VWAP log return since the previous traded minute, scaled to a one-minute
    horizon. It is zero if there is no traded minute in the preceding hour.
    """
    minutes = group_by_minute(trades).agg(
        count("*").alias("trade_count"),
        F.sum("trade_size").alias("volume"),
        turnover(),
        *volume_by_taker(),
    )
    log_vwap = ln("turnover") - ln("volume")
    start = col("window_start")

    def compute_price_move(window: WindowSpec) -> dict[str, Column]:
        elapsed = start - lag(start).over(window)
        scaled_return = (log_vwap - lag(log_vwap).over(window)) / sqrt(elapsed / MINUTE)
        return {"price_move": coalesce(when(elapsed <= HOUR, scaled_return), lit(0.0))}

    return with_time_window_columns(
        minutes, ["symbol"], compute_price_move, before_ms=HOUR
    ).select(
        "symbol",
        "window_start",
        "trade_count",
        "price_move",
        ln("volume").alias("log_volume"),
        ((col("buy_volume") - col("sell_volume")) / col("volume")).alias(
            "buy_pressure"
        ),
    )


def _fit_baselines(minutes: DataFrame, is_inlier: Column) -> DataFrame:
    """Estimate each symbol's means, standard deviations and correlations from its inliers."""
    values = {name: when(is_inlier, col(name)) for name in FEATURES}
    symbol_stats = checkpoint(
        minutes.groupBy("symbol").agg(
            count_if(is_inlier).alias("count"),
            avg("log_volume").alias("any_volume"),
            *(avg(value).alias(name) for name, value in values.items()),
            *(
                covar_pop(values[a], values[b]).alias(f"{a}_{b}")
                for a, b in itertools.combinations_with_replacement(FEATURES, 2)
            ),
        )
    )
    medians = (
        percentile_approx(n, 0.5).alias(n) for a in FEATURES for n in (a, f"{a}_{a}")
    )
    market_prior = (
        symbol_stats.where(col("count") > 1).agg(*medians).fillna(0.0).first().asDict()
    )
    # Symbols are traded in different units, so the market prior does not apply to mean volume.
    market_prior["log_volume"] = coalesce("log_volume", "any_volume")

    def shrink_to_prior(name: str) -> Column:
        evidence = coalesce(col("count") * col(name), lit(0.0))
        prior = MARKET_MINUTES * market_prior.get(name, 0.0)
        return (evidence + prior) / (col("count") + MARKET_MINUTES)

    stddevs = {
        name: greatest(sqrt(shrink_to_prior(f"{name}_{name}")), lit(min_stddev))
        for name, min_stddev in FEATURES.items()
    }
    correlations = (
        _SHRINKAGE * shrink_to_prior(f"{a}_{b}") / (stddevs[a] * stddevs[b])
        for a, b in itertools.combinations(FEATURES, 2)
    )
    return symbol_stats.select(
        "symbol",
        *(shrink_to_prior(name).alias(f"{name}_mean") for name in FEATURES),
        *(stddev.alias(f"{name}_deviation") for name, stddev in stddevs.items()),
        array(*correlations).alias("correlations"),
    )


def _with_scores(minutes: DataFrame, baselines: DataFrame) -> DataFrame:
    """Join each symbol's baseline and add the Mahalanobis distance (closed-form 3x3 inverse)."""
    x, y, z = map(_z_score, FEATURES)
    xy, xz, yz = (col("correlations")[index] for index in range(3))
    determinant = 1 + 2 * xy * xz * yz - xy * xy - xz * xz - yz * yz
    squared_terms = (
        (1 - yz * yz) * x * x + (1 - xz * xz) * y * y + (1 - xy * xy) * z * z
    )
    cross_terms = (
        (xz * yz - xy) * x * y + (xy * yz - xz) * x * z + (xy * xz - yz) * y * z
    )
    distance = sqrt((squared_terms + 2 * cross_terms) / determinant)
    joined = summary_join(minutes, baselines, ["symbol"], spread_by="window_start")
    return joined.withColumn("score", distance)


def _z_score(name: str) -> Column:
    return (col(name) - col(f"{name}_mean")) / col(f"{name}_deviation")
