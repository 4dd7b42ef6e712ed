"""Validate models against holdout data, brute-force references and synthetic examples."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.support import (
    assert_same_rows,
    make_flat_candles,
    frame,
    run_sql,
    to_sorted_tuples,
)
from wickline import schemas
from wickline.functions.intervals import MINUTE
from wickline.models import (
    anomalies,
    next_minute,
    patterns,
    price_levels,
    recommendations,
    regimes,
)
from wickline.operators.candles import build_candle_series
from wickline.operators.watchlists import get_watched_symbols
from wickline.queries import models
from wickline.queries import sql_parts as sql
from wickline.queries.inputs import read_archived_candles
from wickline.sources.files import read_dataset


def load_minute_examples(data_dir, condition, label_expr) -> pd.DataFrame:
    statement = f"""
        WITH {sql.CANDLES},
        used AS (SELECT *, {label_expr} AS outcome FROM candles
            WHERE interval_label = '1m' AND {condition})
        SELECT a.symbol, a.window_start, a.outcome AS current, b.outcome AS following,
            a.window_start >= (SELECT max(window_start) FROM used) - 3600000 AS is_held_out
        FROM used a JOIN used b
            ON a.symbol = b.symbol AND a.window_start + 60000 = b.window_start"""
    return run_sql(data_dir, statement).to_pandas()


def join_holdout_predictions(predictions, examples) -> pd.DataFrame:
    predicted = predictions.toPandas()
    holdout = examples[examples.is_held_out]
    merged = predicted.merge(holdout, on=["symbol", "window_start"])
    assert len(predicted) == len(holdout) == len(merged) >= 1000
    return merged


def test_direction_auc_beats_chance_on_holdout(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    examples = load_minute_examples(
        data_dir, f"least({sql.PRICES}) > 0", "close_price >= open_price"
    )
    rows = join_holdout_predictions(
        models.next_candle_direction(spark, data_dir), examples
    )
    assert (rows.next_is_up == rows.following).all() and rows.prob_up.between(
        0, 1
    ).all()
    up_count = rows.next_is_up.sum()
    down_count = (~rows.next_is_up).sum()
    area_under_roc = (
        rows.prob_up.rank()[rows.next_is_up].sum() - up_count * (up_count + 1) / 2
    ) / (up_count * down_count)
    assert area_under_roc >= 0.56


def test_range_forecast_beats_persistence_and_mean_baselines(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    is_valid = "0 < low_price AND low_price <= high_price"
    examples = load_minute_examples(data_dir, is_valid, "ln(high_price / low_price)")
    rows = join_holdout_predictions(
        models.volatility_forecast(spark, data_dir), examples
    )
    np.testing.assert_allclose(
        rows[["this_range", "next_range"]], rows[["current", "following"]]
    )

    def mse(forecast):
        return ((forecast - rows.next_range) ** 2).mean()

    training_mean = examples.following[~examples.is_held_out].mean()
    assert (rows.predicted_range >= 0).all()
    assert mse(rows.predicted_range) < 0.9 * min(
        mse(rows.this_range), mse(training_mean)
    )


@pytest.mark.parametrize(
    "predict", [next_minute.predict_direction, next_minute.forecast_range]
)
def test_forecasts_have_no_lookahead_bias(spark, data_root, predict):
    candles = read_archived_candles(spark, str(data_root / "sf0.01")).where(
        "interval_label = '1m'"
    )
    is_future = (
        col("window_start")
        > candles.agg(F.max("window_start")).first()[0] - 30 * MINUTE
    )
    factor = when(is_future, 2).otherwise(1)
    perturbed = candles.withColumns(
        {n: col(n) * factor for n in ("close_price", "high_price")}
    )
    expected, actual = (predict(df).where(~is_future) for df in (candles, perturbed))
    assert_same_rows(
        expected.drop("next_is_up", "next_range"),
        actual.drop("next_is_up", "next_range"),
    )


def test_forecasts_without_training_examples(spark):
    candles = make_flat_candles(spark, [1, 2, 3]).withColumn("high_price", lit(4.0))
    assert to_sorted_tuples(next_minute.predict_direction(candles), "prob_up") == [
        (0.5,),
        (0.5,),
    ]
    ranges = next_minute.forecast_range(candles)
    assert to_sorted_tuples(ranges, "predicted_range") == to_sorted_tuples(
        ranges, "this_range"
    )


@pytest.mark.parametrize("open_price, probability", [(1.0, 1), (2.0, 0)])
def test_forecasts_with_identical_training_examples(spark, open_price, probability):
    candles = make_flat_candles(spark, [1] * 70).withColumn(
        "open_price", lit(open_price)
    )
    assert set(to_sorted_tuples(next_minute.predict_direction(candles), "prob_up")) == {
        (probability,)
    }
    assert set(
        to_sorted_tuples(next_minute.forecast_range(candles), "predicted_range")
    ) == {(0,)}


def test_regimes_are_compact_and_ordered_by_range(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labelled = models.market_regimes(spark, data_dir).toArrow()
    statement = f"""WITH {sql.CANDLES}
        SELECT symbol, window_start, ln(close_price / open_price) AS log_return,
            ln(high_price / low_price) AS log_range,
            ln(volume / avg(volume) OVER (PARTITION BY symbol)) AS log_volume
        FROM candles
        WHERE interval_label = '1h' AND least({sql.MEASURES}) > 0 AND high_price >= low_price"""
    assert_same_rows(labelled.drop_columns("regime"), run_sql(data_dir, statement))

    rows = labelled.to_pandas()
    features = rows[list(regimes.FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(rows.regime).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids.log_range.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) + 1 == rows.regime).mean() >= 0.97
    assert distances[rows.index, rows.regime - 1].sum() <= 0.5 * scaled.size


@pytest.mark.parametrize("highs, expected", [([1, 1], [1, 1]), ([1, 3, 1], [1, 2, 1])])
def test_regimes_with_fewer_distinct_rows_than_clusters(spark, highs, expected):
    candles = make_flat_candles(spark, highs, "1h").withColumn("low_price", lit(1.0))
    labelled = to_sorted_tuples(
        regimes.label_regimes(candles), "window_start", "regime"
    )
    assert [regime for _, regime in labelled] == expected


def assert_valid_levels(levels: pd.DataFrame, minute_candles: pd.DataFrame):
    by_symbol = {
        s: rows
        for s, rows in minute_candles.groupby("symbol")
        if rows.close_price.nunique() >= 3
    }
    assert set(levels.symbol) == set(by_symbol)
    for symbol, actual in levels.sort_values("level_no").groupby("symbol"):
        closes, volumes = by_symbol[symbol][["close_price", "volume"]].to_numpy().T
        assert (
            list(actual.level_no) == [1, 2, 3]
            and (np.diff(actual.level_price) > 0).all()
        )
        nearest = np.abs(closes[:, None] - actual.level_price.to_numpy()).argmin(axis=1)
        weights = np.bincount(nearest, volumes)
        assert list(actual.candle_count) == list(np.bincount(nearest))
        np.testing.assert_allclose(actual.volume_share, weights / volumes.sum())
        centroids = np.bincount(nearest, closes * volumes) / weights
        assert (np.abs(centroids - actual.level_price) <= 0.005 * np.ptp(closes)).all()


def test_price_levels_converge(spark, any_data_dir):
    statement = f"""WITH {sql.CANDLES}
        FROM candles WHERE interval_label = '1m' AND close_price > 0 AND volume > 0"""
    levels = models.support_price_levels(spark, any_data_dir).toPandas()
    assert_valid_levels(levels, run_sql(any_data_dir, statement).to_pandas())


def test_price_levels_converge_when_middle_cluster_starts_empty(spark):
    candles = make_flat_candles(spark, [1, 2, 3, 98, 99, 100])
    assert_valid_levels(
        price_levels.find_support_levels(candles, bins=1).toPandas(), candles.toPandas()
    )


def test_recommendations_match_brute_force_scoring(
    spark, awkward_dir, large_scale_plans
):
    watched = get_watched_symbols(read_dataset(spark, awkward_dir, "watchlists"))
    users, symbols = recommendations.fit_latent_factors(
        watched, recommendations.FactorizationParams()
    )
    watched_pairs = set(to_sorted_tuples(watched))
    candidates = symbols.collect()
    assert {symbol for _, symbol in watched_pairs} == {row.symbol for row in candidates}

    scores = {
        user.user_id: {
            row.symbol: np.dot(user.features, row.features)
            for row in candidates
            if (user.user_id, row.symbol) not in watched_pairs
        }
        for user in users.collect()
    }
    actual = defaultdict(list)
    for user_id, _, symbol in to_sorted_tuples(
        recommendations.rank_candidates(watched, users, symbols, 5)
    ):
        actual[user_id].append(scores[user_id][symbol])
    for user_id in {user_id for user_id, _ in watched_pairs}:
        assert actual[user_id] == pytest.approx(
            sorted(scores[user_id].values(), reverse=True)[:5]
        )


def test_recommendations_beat_popularity_baseline_on_holdout(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    statement = """
        SELECT user_id, symbol, count(*) OVER (PARTITION BY user_id) >= 3 AND row_number() OVER (
            PARTITION BY user_id ORDER BY min(added_at) DESC NULLS LAST, symbol) = 1 AS is_held_out
        FROM watchlists WHERE symbol NOTNULL GROUP BY user_id, symbol"""
    pairs = run_sql(data_dir, statement).to_pandas()
    holdout = dict(pairs.loc[pairs.is_held_out, ["user_id", "symbol"]].to_numpy())
    training = pairs[~pairs.is_held_out]
    watched = training.groupby("user_id").symbol.agg(set)
    counts = Counter(training.symbol)
    popular = sorted(counts, key=lambda symbol: (-counts[symbol], symbol))

    rows = models.watchlist_recommendations(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == list(
        itertools.product(watched.index, range(1, 6))
    )
    assert all(row.held_out_symbol == holdout.get(row.user_id) for row in rows)
    assert all(
        row.symbol in counts and row.symbol not in watched[row.user_id] for row in rows
    )
    baseline_hits = sum(
        s in [p for p in popular if p not in watched[user]][:5]
        for user, s in holdout.items()
    )
    assert sum(row.symbol == row.held_out_symbol for row in rows) > 1.3 * baseline_hits


def test_flags_price_rise_under_sell_pressure_despite_price_outlier(spark):
    rng = random.Random(4)
    rows = [(0, "NEW", 1.0, 1.0, 0, None, True)]
    price = 100.0
    for minute in range(400):
        imbalance = rng.uniform(-0.8, 0.8)
        price_return = 0.01 * imbalance + rng.gauss(0, 0.0005)
        if minute == 200:
            imbalance, price_return = -0.6, 0.006
        price *= 10 if minute == 300 else 1 + price_return
        volume = rng.uniform(5, 10)
        for is_taker_sell, weight in ((False, 1 + imbalance), (True, 1 - imbalance)):
            rows.append(
                (
                    len(rows),
                    "ABC",
                    price,
                    volume * weight,
                    minute * MINUTE,
                    None,
                    is_taker_sell,
                )
            )
    scored = anomalies.score_minutes(frame(spark, rows, schemas.TRADES)).collect()
    flagged = {row.window_start // MINUTE: row for row in scored if row.is_unusual}
    assert len(scored) == 401 and set(flagged) == {200, 300}
    assert flagged[300].main_factor == "price_move"
    assert all(row.score >= 0 for row in scored)


def test_anomaly_score_is_mahalanobis_distance_from_trimmed_pooled_fit(
    spark, any_data_dir
):
    rows = models.unusual_market_activity(spark, any_data_dir).toPandas()
    features = rows[list(anomalies.FEATURES)]
    prior_weight = anomalies.MARKET_MINUTES

    def compute_distances(is_inlier):
        inliers = features[is_inlier].groupby(rows.symbol)
        market_mean, market_variance = (
            values[inliers.size() > 1].quantile(0.5, interpolation="lower").to_numpy()
            for values in (inliers.mean(), inliers.var(ddof=0))
        )
        sq_distances = pd.Series(np.nan, rows.index)
        for symbol, points in features.groupby(rows.symbol):
            sample = inliers.get_group(symbol).to_numpy()
            symbol_weight = len(sample) / (len(sample) + prior_weight)
            mean = (
                symbol_weight * sample.mean(axis=0) + (1 - symbol_weight) * market_mean
            )
            mean[1] = sample[:, 1].mean()
            variance = (
                symbol_weight * sample.var(axis=0)
                + (1 - symbol_weight) * market_variance
            )
            covariance = 0.98 * symbol_weight * np.cov(sample.T, ddof=0)
            min_variance = np.square([*anomalies.FEATURES.values()])
            np.fill_diagonal(covariance, np.maximum(variance, min_variance))
            centred = points.to_numpy() - mean
            sq_distances[points.index] = (
                centred @ np.linalg.inv(covariance) * centred
            ).sum(axis=1)
        return np.sqrt(sq_distances)

    assert rows.score.notna().all() and rows.is_unusual.mean() < 0.05
    assert not rows.duplicated(["symbol", "window_start"]).any()
    is_inlier = compute_distances(rows.score.notna()) <= anomalies.ANOMALY_THRESHOLD
    np.testing.assert_allclose(rows.score, compute_distances(is_inlier), rtol=1e-6)


CHART_PATTERNS = {
    "head_and_shoulders": [110, 100, 120, 100.5, 110.5],
    "inverse_head_and_shoulders": [110, 120, 100, 120.5, 109.5],
    "double_top": [100, 120, 112, 120.5, 102],
    "double_bottom": [120, 100, 108, 100.5, 118],
    "ascending_triangle": [120, 100, 120.5, 110, 120],
    "descending_triangle": [100, 120, 100.5, 110, 100],
    "symmetrical_triangle": [120, 100, 116, 105, 112],
    "broadening": [112, 105, 116, 100, 120],
    "rectangle": [120, 100, 120.5, 100.5, 120],
    "uptrend": [105, 100, 115, 110, 125],
}


def test_detects_synthetic_chart_patterns(spark, large_scale_plans):
    rows = []
    for name, pivots in CHART_PATTERNS.items():
        padded_pivots = [pivots[1], *pivots, pivots[-2]]
        closes = np.interp(range(37), range(0, 37, 6), padded_pivots)
        rows += [
            (0, name, "1m", n * MINUTE, 0, *[close] * 5)
            for n, close in enumerate(closes)
        ]
    actual = patterns.detect_patterns(
        build_candle_series(frame(spark, rows, schemas.CANDLE_ARCHIVE))
    )
    expected = [
        (name, name, bias, 6 * MINUTE, 30 * MINUTE)
        for name, bias in patterns.BIAS.items()
    ]
    assert to_sorted_tuples(
        actual, "symbol", "pattern", "bias", "first_start", "last_start"
    ) == sorted(expected)


def find_turning_points(closes: list[float], radius: int = 3) -> list[int]:
    extrema = []
    for index, sign in itertools.product(range(radius, len(closes) - radius), (1, -1)):
        window = [sign * close for close in closes[index - radius : index + radius + 1]]
        if window.index(max(window)) == radius:
            extrema.append((sign, window[radius], index))
    return [
        max(swing)[2]
        for _, swing in itertools.groupby(extrema, key=lambda point: point[0])
    ]


def test_patterns_match_reference_pivots_regardless_of_slicing(
    spark, awkward_dir, request
):
    statement = (
        f"WITH {sql.CANDLES} FROM candles WHERE close_price > 0 ORDER BY window_start"
    )
    spans, double_tops = set(), set()
    for key, rows in (
        run_sql(awkward_dir, statement).to_pandas().groupby(list(schemas.SERIES_KEY))
    ):
        pivots = rows.iloc[find_turning_points(list(rows.close_price))]
        for start in range(len(pivots) - 4):
            window = pivots[start : start + 5]
            a, b, c, d, e = prices = list(window.close_price)
            span = (
                *key,
                window.window_start.min(),
                window.window_start.max(),
                min(prices),
                max(prices),
            )
            spans.add(span)
            if a < b > c and abs(b - d) <= 0.12 * np.ptp(prices) < c - max(a, e):
                double_tops.add(span)

    actual = models.chart_pattern_detection(spark, awkward_dir)
    columns = (
        *schemas.SERIES_KEY,
        "first_start",
        "last_start",
        "low_price",
        "high_price",
    )
    assert set(to_sorted_tuples(actual, *columns)) <= spans
    assert (
        set(to_sorted_tuples(actual.where("pattern = 'double_top'"), *columns))
        == double_tops
        != set()
    )

    unsliced = actual.toArrow()
    request.getfixturevalue("large_scale_plans")
    assert_same_rows(models.chart_pattern_detection(spark, awkward_dir), unsliced)
