"""Tests for batch job output and idempotency."""

import json

import pytest

from tests.support import (
    assert_same_rows,
    candle_json,
    run_sql,
    trade_json,
    to_sorted_tuples,
    write_rows,
)
from wickline import schemas
from wickline.functions.intervals import DAY
from wickline.jobs import candle_tables, logs, serving
from wickline.jobs.indicator_table import build_indicator_table
from wickline.queries.logs import TRADE_REJECTS_SQL
from wickline.sources.files import get_dataset_path
from wickline.sources.quarantine import BadMessageError
from wickline.sources.tables import read_current


def test_undecodable_trades_are_quarantined_with_their_payload(
    spark, awkward_dir, output, caplog
):
    caplog.set_level("INFO", "wickline")
    trades = logs.decode_trade_log(
        spark, get_dataset_path(awkward_dir, "trade_log"), output
    )
    assert f"Decoded {trades.count()} messages" in caplog.text
    rejects = read_current(spark, f"{output}/rejects", schemas.REJECT_SCHEMA)
    assert_same_rows(rejects, run_sql(awkward_dir, TRADE_REJECTS_SQL))


def test_strict_mode_fails_and_writes_nothing(spark, awkward_dir, tmp_path):
    with pytest.raises(BadMessageError):
        logs.decode_trade_log(
            spark,
            get_dataset_path(awkward_dir, "trade_log"),
            str(tmp_path),
            strict=True,
        )
    assert list(tmp_path.iterdir()) == []


def test_backfill_overwrites_only_affected_dates(spark, tmp_path, output):
    def backfill(name, *events):
        rows = [
            (seq, "trades.X", None, None, event) for seq, event in enumerate(events)
        ]
        log_path = write_rows(tmp_path / name, rows, schemas.TRADE_LOG)
        return candle_tables.backfill_candles(spark, log_path, output, ["1d"])

    backfill("first", trade_json("A", 1, time=0), trade_json("B", 2, time=DAY))
    table = backfill("second", trade_json("A", 3, time=DAY))
    closes = to_sorted_tuples(table, *schemas.CANDLE_KEY, "close_price")
    assert closes == [("A", "1d", 0, 1), ("A", "1d", DAY, 3)]


def test_upsert_is_idempotent_after_failure_and_ignores_stale_log(
    spark, tmp_path, output, stop_before_write
):
    archive_rows = [
        (99, "ABC", "1m", start, start + 60_000, *[1.0] * 5) for start in (0, DAY)
    ]
    archive_path = write_rows(
        tmp_path / "archive", archive_rows, schemas.CANDLE_ARCHIVE
    )

    def upsert(seq):
        payloads = [candle_json(start=start, close=seq) for start in (0, 60_000)]
        rows = [
            (seq + n, "candles.1m", None, payload) for n, payload in enumerate(payloads)
        ]
        log_path = write_rows(tmp_path / f"log-{seq}", rows, schemas.CANDLE_LOG)
        table = candle_tables.upsert_candles(spark, archive_path, log_path, output)
        return to_sorted_tuples(table, "window_start", "close_price", "change_kind")

    stop_before_write(3)
    with pytest.raises(OSError, match="stopped"):
        upsert(20)
    expected = [(0, 20, "replaced"), (60_000, 20, "inserted"), (DAY, 1, "kept")]
    assert upsert(20) == upsert(20) == upsert(10) == expected


def test_merge_trades_applies_each_batch_once(spark, tmp_path, output):
    partial_candle = (1, "ABC", "1m", 0, 60_000, 5.0, 6.0, 4.0, 5.0, 10.0, 900, 901)
    partials_path = write_rows(
        tmp_path / "pieces", [partial_candle], schemas.PARTIAL_CANDLES
    )

    def merge_batch(batch_id, price):
        trades_path = write_rows(
            tmp_path / f"d{batch_id}",
            [(batch_id, "ABC", price, 1.0, 7)],
            schemas.TRADE_SCHEMA,
        )
        table = candle_tables.merge_trades(
            spark, partials_path, trades_path, output, batch_id
        )
        return to_sorted_tuples(table, *schemas.MEASURES, "change_kind")

    assert merge_batch(1, 7.0) == merge_batch(1, 7.0) == [(5, 7, 4, 7, 11, "updated")]
    assert merge_batch(2, 3.0) == merge_batch(1, 7.0) == [(5, 7, 3, 3, 12, "updated")]


def test_load_samples_keeps_first_write_per_window(spark, tmp_path, output):
    def load(close, *starts):
        rows = [(1, "ABC", "1s", start, start + 1000, *[close] * 5) for start in starts]
        archive_path = write_rows(
            tmp_path / f"archive-{close}", rows, schemas.CANDLE_ARCHIVE
        )
        return to_sorted_tuples(
            serving.load_samples(spark, archive_path, output),
            "window_start",
            "sample_value",
        )

    assert load(1.0, 0) == load(1.0, 0) == [(0, 1)] * 5
    assert load(2.0, 0, 1000) == [(0, 1)] * 5 + [(1000, 2)] * 5


def test_in_place_compaction_is_idempotent(spark, awkward_dir, output):
    compacted = serving.compact_store(
        spark, get_dataset_path(awkward_dir, "field_samples"), output
    ).toArrow()
    assert_same_rows(
        serving.compact_store(spark, f"{output}/samples", output), compacted
    )


def test_rebuild_overwrites_indicator_table(spark, awkward_dir, output):
    trades_path = get_dataset_path(awkward_dir, "trades")
    initial_table = build_indicator_table(spark, trades_path, output, ["1m", "1h"])
    expected = initial_table.where("interval_label = '1m'").toArrow()
    assert_same_rows(
        build_indicator_table(spark, trades_path, output, ["1m"]), expected
    )


def test_responses_are_nested_json_with_explicit_nulls(spark, tmp_path, output):
    samples_path = write_rows(
        tmp_path / "store", [('A"', "1s", "open", 0, 1.5)], schemas.FIELD_SAMPLES
    )
    request_rows = [
        (1, None, None, ['A"', "NEW", 'A"', None], None),
        (2, None, None, [], 5),
    ]
    requests_path = write_rows(
        tmp_path / "requests", request_rows, schemas.HISTORY_REQUESTS
    )
    serving.answer_requests(spark, samples_path, requests_path, output)

    ((request_id, response),) = read_current(
        spark, f"{output}/responses", serving.RESPONSE_SCHEMA
    ).collect()
    candle = {"window_start": 0, **dict.fromkeys(schemas.FIELDS), "open": 1.5}
    empty_history = {"1s": [], "1m": [], "1h": []}
    assert (request_id, json.loads(response)) == (
        1,
        {'A"': {**empty_history, "1s": [candle]}, "NEW": empty_history},
    )
