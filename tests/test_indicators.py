"""Worked examples for the technical indicators, including non-default periods."""

import numpy as np
import pandas as pd
import pytest

from tests.support import make_flat_candles
from wickline.operators import indicators
from wickline.operators.candles import build_candle_series
from wickline.operators.indicators import Periods
from wickline.plans.slicing import SLICE_ROWS_SETTING


def collect_columns(df):
    return df.toArrow().sort_by("window_start").to_pydict()


def test_short_periods_match_hand_computed_values(spark):
    series = build_candle_series(make_flat_candles(spark, [10, 11, 12, 11, 13, 12]))
    periods = Periods(rsi=3, fast=2, slow=3, signal=2, bands=3)
    actual = collect_columns(indicators.with_indicators(series, periods).frame)
    expected = {
        "rsi": [None, None, None, 66.666667, 83.333333, 60.606061],
        "slow_ema": [10, 10.5, 11.25, 11.125, 12.0625, 12.03125],
        "macd_line": [0, 0.166667, 0.305556, 0.060185, 0.332562, 0.100437],
        "signal_line": [0, 0.111111, 0.240741, 0.120370, 0.261831, 0.154235],
        "middle_band": [None, None, 11, 11.333333, 12, 12],
        "upper_band": [None, None, 12.632993, 12.276142, 13.632993, 13.632993],
    }
    for name, values in expected.items():
        assert actual[name] == pytest.approx(values, abs=1e-6), name


def test_indicators_for_constant_price(spark):
    actual = collect_columns(
        indicators.with_indicators(
            build_candle_series(make_flat_candles(spark, [0.1] * 30))
        ).frame
    )
    assert actual["rsi"] == [None] * 14 + [50] * 16
    assert actual["upper_band"] == actual["middle_band"] == actual["lower_band"]
    assert actual["macd_line"] == pytest.approx([0] * 30, abs=1e-15)


def test_rsi_is_stable_over_long_constant_price_run(spark, configure):
    configure(SLICE_ROWS_SETTING, "2000")
    series = build_candle_series(make_flat_candles(spark, [10, 13] + [12] * 20_000))
    assert collect_columns(indicators.rsi(series))["rsi"][14:] == pytest.approx(
        [75] * 19_988
    )


def test_sliced_moving_averages_keep_precision_during_price_crash(spark, configure):
    configure(SLICE_ROWS_SETTING, "300")
    closes = pd.Series(
        1e6 * np.exp(np.random.default_rng(0).normal(-0.01, 0.02, 3000).cumsum())
    )
    series = build_candle_series(make_flat_candles(spark, closes))
    actual = collect_columns(
        indicators.moving_averages(series, (7, 205), exponential=90, weighted=3)
    )
    expected = {
        "sma_7": closes.rolling(7).apply(np.mean, raw=True),
        "sma_205": closes.rolling(205).apply(np.mean, raw=True),
        "ema_90": closes.ewm(span=90, adjust=False).mean(),
        "vwma_3": closes.rolling(3).apply(np.mean, raw=True),
    }
    for name, values in expected.items():
        np.testing.assert_allclose(
            np.array(actual[name], dtype=float), values, rtol=1e-11
        )


@pytest.mark.parametrize(
    "periods", [Periods(fast=50, slow=80, signal=n) for n in (1, 49, 50)]
)
def test_sliced_macd_signal_line_matches_pandas(spark, configure, periods):
    configure(SLICE_ROWS_SETTING, "40")
    closes = pd.Series(100 + np.random.default_rng(1).normal(size=500).cumsum())
    actual = collect_columns(
        indicators.macd(build_candle_series(make_flat_candles(spark, closes)), periods)
    )

    def ema(values, period):
        return values.ewm(span=period, adjust=False).mean()

    macd_line = ema(closes, periods.fast) - ema(closes, periods.slow)
    np.testing.assert_allclose(
        actual["signal_line"], ema(macd_line, periods.signal), atol=1e-10
    )


def test_periods_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        Periods(rsi=0)
