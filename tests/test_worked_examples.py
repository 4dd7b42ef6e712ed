"""Test queries on small literal datasets against hand-calculated results."""

from datetime import datetime

import pytest

from tests.support import candle_json, to_sorted_tuples, write_rows
from wickline.functions.intervals import HOUR, MINUTE
from wickline.queries import get_catalog
from wickline.schemas import DATASETS, FIELDS


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query_name, **tables):
        for name, rows in tables.items():
            write_rows(tmp_path / f"{name}.parquet", rows, DATASETS[name])
        return to_sorted_tuples(get_catalog()[query_name](spark, str(tmp_path)))

    return run_query


def series(symbol, closes, interval="1m", interval_ms=MINUTE, volume=1.0):
    return [
        (
            n,
            symbol,
            interval,
            n * interval_ms,
            (n + 1) * interval_ms,
            *[float(close)] * 4,
            volume,
        )
        for n, close in enumerate(closes)
    ]


# The max event time is 1,100 when the trade at 900 arrives, and 1,700 for the trade at 20.
DISORDERED = [
    (seq, symbol, 1.0, 1.0, time)
    for seq, (symbol, time) in enumerate(
        [
            ("A", 10),
            ("B", 1099),
            ("B", 500),
            ("A", 1100),
            ("A", 900),
            ("A", 1700),
            ("C", 20),
        ]
    )
]


def test_late_trades(answer):
    assert answer("late_trade_audit", trades=DISORDERED) == [
        (4, "1s", "A", 900, 0, 0),
        (6, "1s", "C", 20, 0, 600),
    ]


def test_close_delays(answer):
    assert answer("candle_close_delay", trades=DISORDERED) == [
        ("1h", 0, None, None, 3),
        ("1m", 0, None, None, 3),
        ("1s", 0, 3, 100, 2),
        ("1s", 1000, None, None, 2),
    ]


def test_allowed_lateness_tuning(answer):
    results = answer("disorder_allowance_tuning", trades=DISORDERED)
    assert {row[2:] for row in results[:10]} == {(7, 0, 0, 0)}
    assert results[10:] == [
        ("1s", 0, 7, 3, 3, 2),
        ("1s", 100, 7, 2, 2, 1),
        ("1s", 500, 7, 1, 1, 1),
        ("1s", 2000, 7, 0, 0, 0),
        ("1s", 60_000, 7, 0, 0, 0),
    ]


def test_drawdowns(answer):
    archive = series("BACK", [8, 10, 10, 5, 9, 5, 10])
    archive += series("DOWN", [4, 1]) + series("UP", [1, 2])
    assert answer("max_drawdown", candle_archive=archive) == [
        ("BACK", "1m", 0.5, MINUTE, 3 * MINUTE, 6 * MINUTE),
        ("DOWN", "1m", 0.75, 0, MINUTE, None),
        ("UP", "1m", 0, None, None, None),
    ]


def test_watchlist_returns_start_from_last_closed_hourly_candle(answer):
    entries = [
        (1, 1, "A", datetime(1970, 1, 1, 1, 59, 59)),
        (1, 1, "A", datetime(1970, 1, 1, 3)),
        (2, 1, "A", datetime(1970, 1, 1, 2)),
        (3, 1, "A", None),
        (3, 1, "UNKNOWN", datetime(1970, 1, 1)),
    ]
    archive = series("A", [10, 20, 30], "1h", HOUR)
    assert answer("watchlist_returns", watchlists=entries, candle_archive=archive) == [
        (1, 1, "A", 2 * HOUR - 1000, 10, 30, 2),
        (2, 1, "A", 2 * HOUR, 20, 30, 0.5),
        (3, 1, "A", None, None, 30, None),
        (3, 1, "UNKNOWN", 0, None, None, None),
    ]


def test_price_spike_deviates_more_than_25_percent_from_median(answer):
    prices = [100] * 20 + [900, 125, 126, 75, 74]
    trades = [(seq, "A", float(price), 1.0, seq) for seq, price in enumerate(prices)]
    assert answer("price_spike_trades", trades=trades) == [
        (22, "A", 22, 126, 100),
        (24, "A", 24, 74, 100),
    ]


def test_overview_downsamples_225_candles_into_150_buckets(answer):
    buckets = answer("chart_overview", candle_archive=series("A", range(1, 226)))
    assert len(buckets) == 150
    assert [row[2:] for row in (buckets[0], buckets[1], buckets[-1])] == [
        (0, 0, MINUTE, 1, 2, 1, 2, 2, 2),
        (1, 2 * MINUTE, 2 * MINUTE, 3, 3, 3, 3, 1, 1),
        (149, 224 * MINUTE, 224 * MINUTE, 225, 225, 225, 225, 1, 1),
    ]


def test_reconciles_hourly_candles_with_minute_candles(answer):
    archive = [row for symbol in "ABCD" for row in series(symbol, [5, 5])]
    for symbol, close, volume in [
        ("A", 5, 2.0),
        ("B", 6, 2.0),
        ("C", 5, 3.0),
        ("E", 5, 4.0),
    ]:
        archive += series(symbol, [close], "1h", HOUR, volume)
    assert answer("cross_interval_reconciliation", candle_archive=archive) == [
        ("A", 0, 2, "agrees", 2, 2),
        ("B", 0, 2, "price_differs", 2, 2),
        ("C", 0, 2, "volume_differs", 3, 2),
        ("D", 0, 2, "no_hour", None, 2),
        ("E", 0, 0, "no_minutes", 4, None),
    ]


def test_reconciles_store_with_log(answer):
    base_candle = dict.fromkeys(FIELDS, 1.0)
    log = [
        (n, "candles.1m", None, candle_json(start=n * MINUTE, **base_candle))
        for n in range(5)
    ]
    stored_candles = [base_candle, {**base_candle, "low": 0.5}, {"open": 1.0}]
    samples = [
        ("ABC", "1m", field, n * MINUTE, value)
        for n, candle in enumerate(stored_candles)
        for field, value in candle.items()
    ]
    results = answer("store_log_reconciliation", candle_log=log, field_samples=samples)
    assert results == [("ABC", "1m", 2, 1, 1, 1, 2 * MINUTE)]


def test_backtest_buys_once_and_holds_on_rising_prices(answer):
    results = answer("strategy_backtest_job", candle_archive=series("A", [1, 2, 4, 16]))
    assert len(results) == 9
    assert [row[2:4] for row in results if row[-1]] == [(6, 26)]
    for *_, position_changes, train_return, test_return, _ in results:
        assert (position_changes, train_return, test_return) == pytest.approx(
            (1, 0.692147, 1.386294)
        )


def test_alerts_have_one_hour_cooldown_per_user(answer):
    archive = series("A", [1] * 60 + list(range(2, 72)))
    entries = [
        (1, 1, "A", None),
        (1, 2, "A", None),
        (2, 1, "A", datetime(1970, 1, 1, 1, 4, 0, 1)),
    ]
    assert answer(
        "watchlist_alert_job", candle_archive=archive, watchlists=entries
    ) == [
        (1, "A", 60 * MINUTE, "up", 2),
        (1, "A", 120 * MINUTE, "up", 62),
        (2, "A", 65 * MINUTE, "up", 7),
        (2, "A", 125 * MINUTE, "up", 67),
    ]
