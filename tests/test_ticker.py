"""Test the sliding ticker's caching, shuffles, window boundaries and edge-case trades."""

import re
from collections import Counter

import pytest

from tests.support import FileStreamSource, to_sorted_tuples
from wickline import schemas
from wickline.functions.intervals import HOUR, MINUTE, parse_interval_ms
from wickline.sources.tables import PartitionedTable
from wickline.streaming.trades import track_sliding_ticker


def test_steps_are_exploded_into_windows_after_cache_and_shuffle(
    spark, tmp_path, output, monkeypatch, capsys
):
    row_counts = []
    original_merge = PartitionedTable.merge

    def merge_spy(table, updates_df, combine, revision):
        row_counts.append(updates_df.count())
        combine(table.read(revision)).explain()
        original_merge(table, updates_df, combine, revision)

    monkeypatch.setattr(PartitionedTable, "merge", merge_spy)
    source = FileStreamSource(tmp_path, schemas.TRADE_SCHEMA)
    for _ in range(2):
        trades_path = source.add(
            *(("ABC", 1.0, 1.0, HOUR + n * MINUTE) for n in range(30))
        )
        assert track_sliding_ticker(spark, trades_path, output).count() == 34
    assert row_counts == [30, 30]
    assert not re.search(
        r"Exchange .*window_start#\w+, period", capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "length, step", [("5m", "1m"), ("14m", "7m"), ("1d", "1h"), ("2d", "1d")]
)
def test_boundary_null_and_duplicate_trades_each_count_once_per_window(
    spark, tmp_path, output, length, step
):
    boundary_times = [6 * HOUR + n * MINUTE for n in range(-1, 6)]
    times = [
        *boundary_times,
        0,
        0,
        -1,
        None,
        -(2**63),
        -(2**63) + 2 * MINUTE,
        2**63 - 1,
    ]
    trades = [(symbol, time) for symbol in ("ABC", "", None) for time in times]
    source = FileStreamSource(tmp_path, schemas.TRADE_SCHEMA)
    for price in (None, 1.0, 3.0):
        trades_path = source.add(
            *((symbol, price, 1.0, time) for symbol, time in trades)
        )
        ticker_df = track_sliding_ticker(spark, trades_path, output, length, step)

    def get_window_start(time, offset):
        start = None if time is None else time - time % parse_interval_ms(step) - offset
        return None if start is None or start < -(2**63) else start

    offsets = range(0, parse_interval_ms(length), parse_interval_ms(step))
    window_counts = Counter(
        (symbol, get_window_start(time, offset))
        for symbol, time in trades
        for offset in offsets
    )
    assert Counter(to_sorted_tuples(ticker_df)) == Counter(
        (*window, 1, 3, 1, 3, 2 * count, 2, 2 * count)
        for window, count in window_counts.items()
    )
