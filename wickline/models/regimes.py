"""Market regime detection using k-means on hourly return, range and volume."""

import itertools
import warnings

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, avg, col, lit, stddev_pop

from wickline.functions.numbers import log_ratio, all_positive
from wickline.operators.candles import filter_by_intervals
from wickline.plans.joins import salted_join
from wickline.schemas import MEASURES
from wickline.session import materialize

FEATURES = ("log_return", "log_range", "log_volume")

# Restart with a new seed if the fraction of unexplained variance exceeds this threshold.
_GOOD_ENOUGH = 0.45
# Stop early after this many consecutive restarts without improvement.
_PATIENCE = 5
# Warn of a poor fit if the fraction of unexplained variance exceeds this threshold.
_USEFUL = 0.5
# Centroids have converged once they move less than this many standard deviations per iteration.
_CONVERGENCE_TOLERANCE = 0.01


def label_regimes(candles: DataFrame, num_regimes: int = 4) -> DataFrame:
    """Label every valid hourly candle with a regime, numbered from 1 by ascending mean range."""
    features = materialize(_build_features(candles))
    count, means, stddevs = features.agg(
        F.count("*"), array(*map(avg, FEATURES)), array(*map(stddev_pop, FEATURES))
    ).first()
    standardised = [
        (col(name) - mean) / stddev
        for name, mean, stddev in zip(FEATURES, means, stddevs)
        if stddev
    ]
    if not standardised:
        return features.withColumn("regime", lit(1))

    points = features.withColumn("features", array_to_vector(array(*standardised)))
    clustered = _fit_best_model(
        points, num_regimes, count * len(standardised)
    ).transform(points)
    mean_ranges = dict(clustered.groupBy("prediction").agg(avg("log_range")).collect())
    clusters_by_range = lit(sorted(mean_ranges, key=mean_ranges.get))
    regime = array_position(clusters_by_range, col("prediction")).cast("int")
    return clustered.select(*features.columns, regime.alias("regime"))


def _build_features(candles: DataFrame) -> DataFrame:
    is_valid = all_positive(*MEASURES) & (col("high_price") >= col("low_price"))
    hourly_candles = filter_by_intervals(candles, "1h").where(is_valid)
    mean_volumes = hourly_candles.groupBy("symbol").agg(
        avg("volume").alias("mean_volume")
    )
    return salted_join(
        hourly_candles, mean_volumes, ["symbol"], spread_by="window_start"
    ).select(
        "symbol",
        "window_start",
        log_ratio("close_price", "open_price").alias("log_return"),
        log_ratio("high_price", "low_price").alias("log_range"),
        log_ratio("volume", "mean_volume").alias("log_volume"),
    )


def _fit_best_model(
    points: DataFrame, num_regimes: int, total_variance: float
) -> KMeansModel:
    """Fit k-means to convergence with restarts, preferring fewer empty clusters, then lower cost."""

    def evaluate_fit(model: KMeansModel) -> tuple[int, float]:
        num_empty = num_regimes - sum(size > 0 for size in model.summary.clusterSizes)
        return num_empty, round(model.summary.trainingCost / total_variance, 3)

    fits = []
    for seed in itertools.count():
        model = KMeans(
            k=num_regimes, seed=seed, tol=_CONVERGENCE_TOLERANCE, maxIter=2**31 - 1
        ).fit(points)
        fits.append((evaluate_fit(model), seed, model))
        (num_empty, unexplained), best_seed, best_model = min(fits)
        if (num_empty, unexplained) <= (
            0,
            _GOOD_ENOUGH,
        ) or seed - best_seed >= _PATIENCE:
            break
    if unexplained > _USEFUL:
        message = f"The best {num_regimes} regimes leave {unexplained:.0%} of the variance unexplained"
        warnings.warn(message, stacklevel=3)
    return best_model
