"""Test that jobs share one serving store and batches access only the affected partitions."""

from pathlib import Path

import pytest

from tests.support import (
    FileStreamSource,
    candle_json,
    frame,
    to_sorted_tuples,
    write_rows,
)
from wickline import schemas
from wickline.functions.intervals import HOUR, MINUTE
from wickline.jobs import serving, upkeep
from wickline.sources.tables import BUCKETS_SETTING, AppendTable, read_current
from wickline.streaming import board, live, store, trades

SYMBOLS = [f"S{n}" for n in range(40)]


def message(symbol="ABC", start=0, close=1.0, interval="1m"):
    return "candles.1m", None, candle_json(symbol, interval, start, close)


def count_splits_per_revision(output, table):
    """Return the number of partitions in each revision of a table, oldest first."""
    revisions = sorted(Path(output, table).glob("revision=*"))
    return [len(list(revision.glob("**/bucket_dir=*"))) for revision in revisions]


def test_load_write_and_compaction_jobs_share_one_store(spark, tmp_path, output):
    source = FileStreamSource(tmp_path, schemas.CANDLE_LOG)
    store_path = f"{output}/samples"

    def load(close, *minutes):
        rows = [(1, "ABC", "1m", n * MINUTE, 0, *[close] * 5) for n in minutes]
        archive_path = write_rows(
            tmp_path / f"archive-{close}", rows, schemas.CANDLE_ARCHIVE
        )
        return serving.load_samples(spark, archive_path, output)

    def write(close, *minutes):
        log_path = source.add(
            *(message(start=n * MINUTE, close=close) for n in minutes)
        )
        store.write_store(spark, log_path, output)

    load(1.0, 0)
    write(2.0, 0, 1)
    serving.compact_store(spark, store_path, output)
    write(3.0, 1, 2)
    write(4.0, 3)
    assert load(5.0, 3, 4).dropna().count() == 25

    expected_closes = [(n + 1, n * MINUTE, n + 1) for n in range(5)]
    chart_df = serving.look_up_symbol(spark, store_path, "ABC")
    assert (
        to_sorted_tuples(chart_df, "point_no", "window_start", "close_price")
        == expected_closes
    )
    requests_path = write_rows(
        tmp_path / "calls", [(1, None, None, ["ABC"])], schemas.HISTORY_REQUESTS
    )
    responses_df = serving.answer_requests(
        spark, store_path, requests_path, str(tmp_path / "answers"), ["1m"]
    )
    assert [candle.close_price for candle in responses_df.first().candles] == [
        1,
        2,
        3,
        4,
        5,
    ]

    superseded = [
        folder
        for (folder,) in to_sorted_tuples(upkeep.list_superseded(spark, store_path))
    ]
    assert len(superseded) == 4
    assert not any(
        folder in file for folder in superseded for file in chart_df.inputFiles()
    )


def test_lookup_reads_one_bucket_and_retention_applies_only_to_written_series(
    spark, tmp_path, output, capsys
):
    rows = [
        (symbol, "1m", "open", start, 1.0)
        for symbol in SYMBOLS
        for start in (0, 9 * HOUR)
    ]
    dump_path = write_rows(tmp_path / "dump", rows, schemas.FIELD_SAMPLES)
    serving.import_samples(spark, dump_path, output)
    chart_df = serving.look_up_symbol(spark, f"{output}/samples", "S7")
    chart_df.explain("formatted")
    assert "EqualTo(symbol,S7)" in capsys.readouterr().out
    assert (chart_df.count(), len(chart_df.inputFiles())) == (2, 1)

    log_path = FileStreamSource(tmp_path, schemas.CANDLE_LOG).add(
        message("S7", 9 * HOUR)
    )
    assert (
        store.write_store(spark, log_path, output).where("window_start = 0").count()
        == 39
    )
    assert count_splits_per_revision(output, "samples") == [4, 1]


@pytest.mark.parametrize("table", ["history", "view"])
def test_one_candle_rewrites_one_bucket_using_initial_bucket_count(
    spark, tmp_path, output, configure, table
):
    source = FileStreamSource(tmp_path, schemas.CANDLE_LOG)
    empty_store_path = write_rows(tmp_path / "samples", [], schemas.FIELD_SAMPLES)
    for num_buckets, symbols in (("5", SYMBOLS), ("2", ["S7"])):
        configure(BUCKETS_SETTING, num_buckets)
        log_path = source.add(*(message(symbol, source.count) for symbol in symbols))
        if table == "history":
            result_df = store.write_history(spark, log_path, output)
        else:
            result_df = live.maintain_charts(spark, empty_store_path, log_path, output)
    assert result_df.count() == 41
    assert count_splits_per_revision(output, table)[-2:] == [5, 1]


@pytest.mark.parametrize(
    "job, table",
    [(trades.track_sliding_ticker, "ticker"), (trades.track_bursts, "runs")],
)
def test_one_trade_rewrites_one_period_of_one_bucket(
    spark, tmp_path, output, job, table
):
    source = FileStreamSource(tmp_path, schemas.TRADE_SCHEMA)
    initial_trades = (
        (symbol, 1.0, 1.0, hour * HOUR) for symbol in SYMBOLS for hour in (3, 9, 15)
    )
    job(spark, source.add(*initial_trades), output)
    job(spark, source.add(("S7", 1.0, 1.0, 9 * HOUR)), output)
    assert count_splits_per_revision(output, table) == [12, 1]


def test_board_updates_on_single_quote_or_watchlist_edit_alone(spark, tmp_path, output):
    source = FileStreamSource(tmp_path, schemas.CANDLE_LOG)
    watchlists_dir = tmp_path / "my lists"
    entries = [(user_id, 1, symbol) for user_id, symbol in enumerate(SYMBOLS)]
    write_rows(watchlists_dir / "old", entries, schemas.WATCHLISTS)

    def run(*messages):
        board_df = board.maintain_watchlist_board(
            spark, source.add(*messages), str(watchlists_dir), output
        )
        return to_sorted_tuples(board_df.where("user_id = 7"))

    assert run(*map(message, SYMBOLS)) == [(7, 1, 1, 1, 0, 0)]
    assert run(message("S7", MINUTE, close=0.5)) == [(7, 1, 1, 0, 1, MINUTE)]
    assert (
        count_splits_per_revision(output, "board")
        == count_splits_per_revision(output, "quotes")
        == [4, 1]
    )
    write_rows(watchlists_dir / "new", [(7, 1, "S8")], schemas.WATCHLISTS)
    assert run(message(interval="1h")) == [(7, 1, 2, 1, 1, MINUTE)]


def test_duplicate_lookup_prunes_by_bucket_and_id_range(
    spark, tmp_path, output, capsys
):
    backlog = (
        (symbol, 1.0, 1.0, 0, trade_id) for symbol in SYMBOLS for trade_id in range(50)
    )
    trades.drop_resent_trades(
        spark, FileStreamSource(tmp_path, schemas.TRADES).add(*backlog), output
    )
    candidates_df = trades._find_duplicate_candidates(
        AppendTable(spark, f"{output}/trades", schemas.TRADES, bucket_by=["symbol"]),
        read_current(spark, f"{output}/id_ranges", trades.ID_RANGES_SCHEMA),
        frame(spark, [("S7", 48, 60), ("S8", 50, 60)], trades.ID_RANGES_SCHEMA),
    )
    candidates_df.explain("formatted")
    assert "GreaterThanOrEqual(trade_id,48)" in capsys.readouterr().out
    assert len(candidates_df.inputFiles()) == 1
    assert to_sorted_tuples(candidates_df, "symbol", "trade_id") == [
        ("S7", 48),
        ("S7", 49),
    ]
