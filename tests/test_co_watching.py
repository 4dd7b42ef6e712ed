from pyspark.sql.functions import format_string, lit

from tests.support import assert_same_rows, frame, run_sql, to_sorted_tuples
from wickline.operators.co_watching import find_co_watched_symbols
from wickline.plans import tiles
from wickline.queries.users import CO_WATCHED_SYMBOLS_SQL, co_watched_symbols


def test_per_tile_top_k_contains_global_top_k(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_SYMBOLS", 15)
    expected = run_sql(awkward_dir, CO_WATCHED_SYMBOLS_SQL)
    assert_same_rows(co_watched_symbols(spark, awkward_dir), expected)


def test_handles_large_watchlist_of_single_user_symbols(spark):
    symbol_col = format_string("S%06d", "id").alias("symbol")
    large_watchlist = spark.range(200_000).select(lit(0).alias("user_id"), symbol_col)
    watchlists = large_watchlist.union(
        frame(spark, [(1, "S100000"), (1, "S150000")], "user_id int, symbol string")
    )
    co_watched = find_co_watched_symbols(watchlists, count=2).where(
        "symbol IN ('S000001', 'S100000', 'S199999')"
    )
    assert to_sorted_tuples(co_watched) == [
        ("S000001", 1, "S000000", 1, 1.0),
        ("S000001", 2, "S000002", 1, 1.0),
        ("S100000", 1, "S150000", 2, 1.0),
        ("S100000", 2, "S000000", 1, 0.5),
        ("S199999", 1, "S000000", 1, 1.0),
        ("S199999", 2, "S000001", 1, 1.0),
    ]
