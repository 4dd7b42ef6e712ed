"""Example-based tests for building, merging and serving candles."""

from datetime import UTC, date, datetime

import pytest

from tests.support import assert_same_rows, make_flat_candles, frame, to_sorted_tuples
from wickline import schemas
from wickline.functions.intervals import HOUR, parse_interval_ms
from wickline.operators import candles, charts, lateness, partials, resampling, store
from wickline.schemas import CANDLE_KEY, MEASURES
from wickline.sources.files import read_dataset


def make_trades(spark, *time_price_pairs):
    rows = [
        (seq, "ABC", price, 1.0, time)
        for seq, (time, price) in enumerate(time_price_pairs)
    ]
    return frame(spark, rows, schemas.TRADE_SCHEMA)


@pytest.mark.parametrize("label", ["", "m", "0s", "1M", "1.5h", " 1m"])
def test_rejects_malformed_interval_labels(label):
    with pytest.raises(ValueError, match="Interval"):
        parse_interval_ms(label)


def test_open_and_close_use_arrival_order_unless_event_time_is_requested(spark):
    trades = make_trades(spark, (11_050, 2.0), (10_500, 1.0))
    assert to_sorted_tuples(candles.build_candles(trades, ["1m"]), *MEASURES) == [
        (2, 2, 1, 1, 2)
    ]
    event_time_candles = candles.build_event_time_candles(trades, ["1m"])
    assert to_sorted_tuples(event_time_candles, *MEASURES, "open_differs") == [
        (1, 2, 1, 2, 2, True)
    ]


def test_windows_are_half_open_and_round_down(spark):
    candles_df = candles.build_candles(
        make_trades(spark, (-1, 1.0), (0, 2.0), (999, 3.0), (1000, 4.0)), ["1s"]
    )
    bounds = to_sorted_tuples(candles_df, "window_start", "window_end", "trade_count")
    assert bounds == [(-1000, 0, 1), (0, 1000, 2), (1000, 2000, 1)]


def test_timestamp_overflow_does_not_affect_other_candles(spark):
    candles_df = candles.build_candles(
        make_trades(spark, (2**63 - 1, 1.0), (5, 2.0)), ["1s"]
    )
    assert to_sorted_tuples(candles_df, "window_end", "close_price") == [
        (None, 1.0),
        (1000, 2.0),
    ]


def test_rolled_up_partials_match_candles_built_from_trades(spark, awkward_dir):
    trades = read_dataset(spark, awkward_dir, "trades")
    partial_candles = candles.build_candles(trades, ["1s"]).selectExpr(
        "*", "first_seq AS partial_id"
    )
    rolled_up = partials.roll_up_partials(partial_candles)
    assert_same_rows(
        rolled_up, candles.build_candles(trades, ["1m", "1h"]).select(rolled_up.columns)
    )


def test_trade_lateness_is_evaluated_per_interval(spark):
    trades = make_trades(
        spark, (11_099, 1.0), (10_500, 1.0), (11_100, 1.0), (10_999, 1.0)
    )
    assert to_sorted_tuples(
        lateness.find_late_trades(trades), "seq", "interval_label", "overdue_ms"
    ) == [(3, "1s", 0)]


def test_volume_bars_stay_exact_beyond_64_bits_and_accept_any_finite_size(spark):
    sizes = {
        "A": [1e18, 0.001, 1e18],
        "B": [1e25, 0.001, 1e25],
        "C": [1e308] * 3,
        "D": [1.0, 2.0],
    }
    rows = [
        (seq, symbol, 1.0, size, 0)
        for symbol in sizes
        for seq, size in enumerate(sizes[symbol])
    ]
    bars = to_sorted_tuples(
        candles.build_volume_bars(frame(spark, rows, schemas.TRADE_SCHEMA)),
        "symbol",
        "bar_no",
    )
    assert [bar_no for _, bar_no in bars] == [0, 74, 75, 0, 74, 75, 0, 50, 100, 0, 50]


def test_duplicate_candles_resolve_by_keep_first_keep_last_or_last_arrived(spark):
    candles_df = make_flat_candles(spark, [1, 2, 2, 3], starts=[0, 60_000, 60_000, 0])
    columns = ("window_start", "close_price")
    assert to_sorted_tuples(candles.deduplicate_keep_first(candles_df), *columns) == [
        (0, 1),
        (60_000, 2),
    ]
    assert to_sorted_tuples(candles.deduplicate_keep_last(candles_df), *columns) == [
        (0, 3),
        (60_000, 2),
    ]
    assert to_sorted_tuples(
        candles.get_last_arrived_candles(candles_df), *columns, "is_behind"
    ) == [(0, 3, True)]


def test_retention_is_time_based_and_view_limit_is_count_based(spark):
    candles_df = make_flat_candles(
        spark, [1] * 4, "1s", starts=[0, 49_000, 50_000, 200_000]
    )
    assert to_sorted_tuples(
        store.apply_retention(candles_df, schemas.SERIES_KEY), "window_start"
    ) == [(50_000,), (200_000,)]
    assert charts.upsert_view(candles_df.limit(0), candles_df).count() == 4


def test_to_samples_and_align_fields_round_trip(spark, awkward_dir):
    original = candles.deduplicate_keep_last(
        read_dataset(spark, awkward_dir, "candle_archive")
    )
    rebuilt = store.align_fields(store.to_samples(original)).drop("field_count")
    assert_same_rows(rebuilt, original.select(*CANDLE_KEY, *MEASURES))


@pytest.fixture
def ragged_samples(spark):
    times = {"open": (1000, 2000, 3000), "close": (1000, 2000)}
    rows = [
        ("ABC", "1s", field, time, time / 1000)
        for field in times
        for time in times[field]
    ]
    return frame(spark, rows, schemas.FIELD_SAMPLES)


def test_misaligned_fields_return_more_candles_than_requested(ragged_samples):
    latest = to_sorted_tuples(
        store.get_latest_candles(ragged_samples, 2),
        "window_start",
        "open_price",
        "close_price",
    )
    assert latest == [(1000, None, 1), (2000, 2, 2), (3000, 3, None)]


def test_scan_series_returns_latest_samples_and_is_case_sensitive(ragged_samples):
    latest = store.scan_series(ragged_samples, "ABC", "1s", "open", count=2)
    assert list(map(tuple, latest.collect())) == [(3000, 3), (2000, 2)]
    assert store.scan_series(ragged_samples, "abc", "1s", "open").isEmpty()


def test_chart_filter_matches_exact_symbol_and_defaults_to_1m(spark):
    minute_candles = make_flat_candles(spark, [1])
    second_candles = make_flat_candles(spark, [2], "1s")
    all_candles = minute_candles.union(second_candles).union(
        make_flat_candles(spark, [3], symbol="abc")
    )
    assert to_sorted_tuples(
        charts.filter_chart_candles(all_candles, "ABC"), "close_price"
    ) == [(1,)]


def test_fill_gaps_skips_gaps_longer_than_max_gap(spark):
    sparse = make_flat_candles(spark, [1, 2, 3], "1s", starts=[0, 3000, 7000])
    filled = to_sorted_tuples(
        resampling.fill_gaps(sparse, max_gap=2), "window_start", "close_price", "volume"
    )
    assert filled == [(0, 1, 1), (1000, 1, 0), (2000, 1, 0), (3000, 2, 1), (7000, 3, 1)]


def test_local_day_has_23_hours_at_dst_start(spark):
    midnight_ms = int(datetime(2025, 3, 9, 5, tzinfo=UTC).timestamp()) * 1000
    hourly_candles = make_flat_candles(
        spark, [1] * 47, "1h", starts=range(midnight_ms, midnight_ms + 47 * HOUR, HOUR)
    )
    daily_candles = resampling.local_day_candles(hourly_candles, ["America/New_York"])
    assert to_sorted_tuples(daily_candles, "local_date", "candle_count") == [
        (date(2025, 3, 9), 23),
        (date(2025, 3, 10), 24),
    ]
