"""Find three price levels per symbol around which its volume is concentrated.

Runs one-dimensional volume-weighted k-means for all symbols at once. Centroids are initialized
from the optimal clustering of a small histogram, then refined with Lloyd iterations over the exact
close prices until they converge.
"""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    greatest,
    inline,
    least,
    lit,
    pandas_udf,
    size,
    sort_array,
    struct,
    when,
)

from wickline.functions.numbers import all_of, all_positive
from wickline.operators.candles import filter_by_intervals
from wickline.plans.joins import summary_join
from wickline.session import checkpoint, materialize

# Maximum distance from a converged level to its cluster mean, relative to the symbol's price range.
CONVERGENCE_TOLERANCE = 0.004

_LEVELS = range(3)


def find_support_levels(candles: DataFrame, bins: int = 512) -> DataFrame:
    """Return levels, lowest first, for each symbol with at least three distinct minute closes."""
    closes = materialize(
        filter_by_intervals(candles, "1m")
        .where(all_positive("close_price", "volume"))
        .select("symbol", col("close_price").alias("close"), "volume")
    )
    levels = _initialize_levels(closes, bins)
    converged_dfs = []
    # Terminates because each iteration lowers a symbol's weighted variance, which can take only
    # finitely many values.
    while True:
        clusters = checkpoint(_assign_to_levels(closes, levels))
        converged_dfs.append(clusters.where("is_settled"))
        unconverged = clusters.where(~col("is_settled"))
        if unconverged.isEmpty():
            return _explode_levels(reduce(DataFrame.unionByName, converged_dfs))
        levels = unconverged.select("symbol", _update_levels().alias("levels"))


def _initialize_levels(closes: DataFrame, bins: int) -> DataFrame:
    close = col("close")
    low = col("low")
    high = col("high")
    bounds = closes.groupBy("symbol").agg(
        F.min(close).alias("low"), F.max(close).alias("high")
    )
    # The min and max each get their own bin, so three distinct closes fill at least three bins.
    bin_index = (
        when(close == low, -1)
        .when(close == high, bins + 1)
        .otherwise(floor((close - low) / (high - low) * bins))
    )
    mean = F.sum(close * col("volume")) / F.sum("volume")
    optimal_levels_udf = pandas_udf(
        lambda prices, weights: pd.Series(
            [*map(_find_optimal_levels, prices, weights)]
        ),
        "array<double>",
    )
    return (
        summary_join(closes, bounds, ["symbol"], spread_by="volume")
        .groupBy("symbol", bin_index)
        .agg(
            _clamp(mean, F.min(close), F.max(close)).alias("price"),
            F.sum("volume").alias("weight"),
        )
        .groupBy("symbol")
        .agg(sort_array(collect_list(struct("price", "weight"))).alias("bins"))
        .where(size("bins") >= len(_LEVELS))
        .select(
            "symbol", optimal_levels_udf("bins.price", "bins.weight").alias("levels")
        )
    )


def _find_optimal_levels(prices: np.ndarray, weights: np.ndarray) -> list[float]:
    """Return the means of the three contiguous bin clusters that minimize weighted variance."""
    cum_weight = np.cumsum(weights)
    cum_moment = np.cumsum(weights * (prices - np.average(prices, weights=weights)))
    first, second = np.triu_indices(len(prices) - 1, k=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        explained_variance = sum(
            np.nan_to_num(cluster_moment**2 / cluster_weight, posinf=0.0)
            for cluster_moment, cluster_weight in (
                (cum_moment[first], cum_weight[first]),
                (
                    cum_moment[second] - cum_moment[first],
                    cum_weight[second] - cum_weight[first],
                ),
                (
                    cum_moment[-1] - cum_moment[second],
                    cum_weight[-1] - cum_weight[second],
                ),
            )
        )
    best_split = np.argmax(explained_variance)
    clusters = np.split(
        np.arange(len(prices)), [first[best_split] + 1, second[best_split] + 1]
    )
    return [
        np.average(prices[indices], weights=weights[indices]).clip(
            *prices[indices[[0, -1]]]
        )
        for indices in clusters
    ]


def _assign_to_levels(closes: DataFrame, levels: DataFrame) -> DataFrame:
    """Assign closes to the nearest level and return cluster stats and convergence per symbol."""
    low_dist, mid_dist, high_dist = (
        F.abs(col("close") - col("levels")[index]) for index in _LEVELS
    )
    nearest = (
        when(low_dist <= least(mid_dist, high_dist), 0)
        .when(mid_dist <= high_dist, 1)
        .otherwise(2)
    )

    def summarize_cluster(index: int) -> Column:
        close, volume = (
            when(col("nearest") == index, col(n)) for n in ("close", "volume")
        )
        return struct(
            count(close).alias("count"),
            F.sum(volume).alias("volume"),
            _clamp(
                F.sum(close * volume) / F.sum(volume), F.min(close), F.max(close)
            ).alias("mean"),
            F.min(close).alias("low"),
            F.max(close).alias("high"),
        )

    clusters = col("groups")
    tolerance = CONVERGENCE_TOLERANCE * (clusters[2]["high"] - clusters[0]["low"])
    is_within_tolerance = all_of(
        F.abs(col("levels")[index] - clusters[index]["mean"]) <= tolerance
        for index in _LEVELS
    )
    is_unchanged = _update_levels() == col("levels")
    return (
        summary_join(closes, levels, ["symbol"], spread_by="volume")
        .withColumn("nearest", nearest)
        .groupBy("symbol", "levels")
        .agg(array(*map(summarize_cluster, _LEVELS)).alias("groups"))
        .withColumn(
            "is_settled", coalesce(is_within_tolerance | is_unchanged, lit(False))
        )
    )


def _update_levels() -> Column:
    """Move each level to its cluster mean.

    Only the middle cluster can become empty. Its level is then reinitialized at the inner boundary
    of whichever neighboring cluster extends further inward from its own mean.
    """
    low, middle, high = (col("groups")[index] for index in _LEVELS)
    low_extends_further = low["high"] - low["mean"] >= high["mean"] - high["low"]
    fallback_level = when(low_extends_further, low["high"]).otherwise(high["low"])
    return array(low["mean"], coalesce(middle["mean"], fallback_level), high["mean"])


def _explode_levels(converged: DataFrame) -> DataFrame:
    clusters = col("groups")
    total_volume = sum(clusters[index]["volume"] for index in _LEVELS)
    rows = (
        struct(
            lit(index + 1).alias("level_no"),
            col("levels")[index].alias("level_price"),
            clusters[index]["count"].alias("candle_count"),
            (clusters[index]["volume"] / total_volume).alias("volume_share"),
        )
        for index in _LEVELS
    )
    return converged.select("symbol", inline(array(*rows)))


def _clamp(value: Column, low: Column, high: Column) -> Column:
    """Clamp ``value`` to ``[low, high]``, as rounding can push a mean outside its input range."""
    return least(greatest(value, low), high)
