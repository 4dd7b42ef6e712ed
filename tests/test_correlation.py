import math
import random
import tracemalloc
import uuid

import pandas as pd
import pytest

from tests.support import assert_same_rows, run_sql, to_sorted_tuples, write_rows
from wickline.functions.intervals import HOUR
from wickline.operators import correlation
from wickline.plans import tiles
from wickline.queries import market, get_reference_sql
from wickline.schemas import CANDLE_ARCHIVE


@pytest.fixture
def linked_dir(spark, tmp_path):
    """Write hourly candles with chained overlapping, identical and near-constant return series."""
    rng = random.Random(5)
    noise = [rng.gauss(0, 0.01) for _ in range(2200)]
    symbol_ids = rng.sample(range(100), 12)
    returns = {
        f"CHAIN{symbol_id}": {
            hour: noise[hour] for hour in range(100 * step, 100 * step + 124)
        }
        for step, symbol_id in enumerate(symbol_ids)
    }
    returns |= {
        f"TWIN{n}": {hour: noise[hour] for hour in range(2000, 2100)} for n in range(8)
    }
    returns["ONE_HOUR_SHORT"] = {hour: noise[hour] for hour in range(2077, 2200)}
    returns["STEADY"] = {
        hour: 0.01 if hour < 2100 else 0.02 for hour in range(2000, 2102)
    }
    returns["NEARLY_STEADY"] = {
        hour: 0.01 + 1e-5 * noise[hour] for hour in range(2000, 2050)
    }
    returns["FLAT"] = dict.fromkeys(range(200), 0.0)
    rows = [
        (
            0,
            symbol,
            "1h",
            hour * HOUR,
            (hour + 1) * HOUR,
            1.0,
            2.0,
            0.5,
            math.exp(log_return),
            1.0,
        )
        for symbol, series in returns.items()
        for hour, log_return in series.items()
    ]
    write_rows(tmp_path / "candle_archive.parquet", rows, CANDLE_ARCHIVE)
    return str(tmp_path)


def test_correlated_peers_match_pairwise_reference(spark, linked_dir):
    query = market.correlated_peers
    assert_same_rows(
        query(spark, linked_dir), run_sql(linked_dir, get_reference_sql(query))
    )


def test_clusters_merge_transitively_across_tiles(spark, linked_dir):
    query = market.correlation_clusters
    clusters = query(spark, linked_dir).toArrow()
    assert_same_rows(clusters, run_sql(linked_dir, get_reference_sql(query)))
    assert set(clusters["cluster_size"].to_pylist()) == {1, 9, 12}


def write_random_returns(data_dir, window_starts) -> str:
    """Write a random hourly candle per symbol and window start, and return the directory."""
    rng = random.Random(7)
    windows = (
        (symbol, start) for symbol, starts in window_starts.items() for start in starts
    )
    rows = [
        (
            seq,
            symbol,
            "1h",
            start,
            start + HOUR,
            1.0,
            2.0,
            0.5,
            rng.uniform(0.9, 1.1),
            1.0,
        )
        for seq, (symbol, start) in enumerate(windows)
    ]
    write_rows(data_dir / "candle_archive.parquet", rows, CANDLE_ARCHIVE)
    return str(data_dir)


@pytest.fixture
def tile_peak_mb(tmp_path, monkeypatch):
    """Force all symbols into one tile and return a callable reporting peak task memory in MiB."""
    reduce_tiles = tiles.reduce_tiles

    def traced_reduce_tiles(df, part_col, reducer, schema):
        def traced_reducer(parts):
            tracemalloc.start()
            try:
                result = reducer(parts)
                _, peak_bytes = tracemalloc.get_traced_memory()
            finally:
                tracemalloc.stop()
            (tmp_path / f"{uuid.uuid4()}.peak").write_text(str(peak_bytes))
            return result

        return reduce_tiles(df, part_col, traced_reducer, schema)

    monkeypatch.setattr(tiles, "reduce_tiles", traced_reduce_tiles)
    monkeypatch.setattr(tiles, "block_count", lambda spark, symbols: 1)
    return (
        lambda: max(int(path.read_text()) for path in tmp_path.glob("*.peak")) / 2**20
    )


@pytest.mark.parametrize(
    "query", [market.correlated_peers, market.correlation_clusters]
)
def test_full_tile_peak_memory_is_under_twice_moments_size(
    spark, tmp_path, tile_peak_mb, query
):
    # Each group of 16 symbols shares 12 hours in each of two time spans.
    window_starts = {
        f"S{n}": [
            (base + n // 16 * 12 + hour) * HOUR
            for base in (0, 1024)
            for hour in range(12)
        ]
        for n in range(1024)
    }
    data_dir = write_random_returns(tmp_path, window_starts)
    assert_same_rows(
        query(spark, data_dir), run_sql(data_dir, get_reference_sql(query))
    )
    moments_mb = 6 * 8 * len(window_starts) ** 2 / 2**20
    assert tile_peak_mb() < 2 * moments_mb


def test_unaligned_windows_do_not_inflate_tile_memory(spark, tmp_path, tile_peak_mb):
    window_starts = {
        f"S{n}": [hour * HOUR + (n + 1 if hour % 10 else 0) for hour in range(300)]
        for n in range(150)
    }
    data_dir = write_random_returns(tmp_path, window_starts)
    query = market.correlated_peers
    assert_same_rows(
        query(spark, data_dir), run_sql(data_dir, get_reference_sql(query))
    )
    assert tile_peak_mb() < 50


@pytest.mark.parametrize(
    "query", [market.correlated_peers, market.correlation_clusters]
)
def test_small_strip_size_does_not_change_results(
    spark, linked_dir, monkeypatch, query
):
    monkeypatch.setattr(correlation, "_STRIP_SYMBOLS", 3)
    assert_same_rows(
        query(spark, linked_dir), run_sql(linked_dir, get_reference_sql(query))
    )


def test_tile_reducer_receives_complete_parts_in_order(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    df = spark.range(600).selectExpr(f"id % 5 AS {tiles.TILE}", "id % 3 AS part")

    def summarize_parts(parts):
        return pd.DataFrame(
            {"seen": [" ".join(f"{p['part'].max()}:{len(p)}" for p in parts)]}
        )

    summaries = tiles.reduce_tiles(df, "part", summarize_parts, "seen string")
    assert to_sorted_tuples(summaries) == [("0:40 1:40 2:40",)] * 5
