import json
from datetime import datetime

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests.support import candle_json, frame, run_sql, trade_json, to_sorted_tuples
from wickline import schemas
from wickline.operators import messages
from wickline.queries.logs import ingest_frames_job, publish_candle_messages


def trade_log(spark, *payloads):
    rows = [
        (seq, "trades.ABC", "ABC", datetime(2025, 1, 1), text)
        for seq, text in enumerate(payloads)
    ]
    return frame(spark, rows, schemas.TRADE_LOG)


def test_event_time_is_parsed_from_uppercase_e_key(spark):
    event = trade_json(
        "ABC", 41.25, 7.5, 1742860800417, e="fill", T=1742860800388, P="9"
    )
    decoded = messages.decode_trades(trade_log(spark, event))
    assert to_sorted_tuples(decoded) == [(0, "ABC", 41.25, 7.5, 1742860800417)]


def test_numbers_may_be_quoted_signed_or_zero(spark):
    event = '{"s": "\\u00d6 ", "p": -1.5e2, "q": "0", "E": "9223372036854775807"}'
    decoded = messages.decode_trades(trade_log(spark, event))
    assert to_sorted_tuples(decoded) == [(0, "Ö ", -150, 0, 2**63 - 1)]


def test_accepts_string_symbols_that_resemble_other_json_types(spark):
    symbols = ["", "12", "-1.5E30", "true", "null", '["A"]', "{}", '"NaN"', "Ö€😀"]
    decoded = messages.decode_trades(trade_log(spark, *map(trade_json, symbols)))
    assert to_sorted_tuples(decoded, "seq", "symbol") == list(enumerate(symbols))


def test_rejected_trades_report_reason_and_first_invalid_key(spark):
    # Synthetic malformed messages.
    cases = {
        None: ("not_an_object", None),
        "[]": ("not_an_object", None),
        trade_json()[:-1]: ("not_an_object", None),
        trade_json() + "}": ("not_an_object", None),
        f"{trade_json()},{trade_json()}": ("not_an_object", None),
        "{}": ("missing", "s"),
        trade_json(symbol=None): ("missing", "s"),
        trade_json(symbol=12): ("bad_value", "s"),
        trade_json(symbol=-1.5e30): ("bad_value", "s"),
        trade_json(symbol=float("inf")): ("bad_value", "s"),
        trade_json(symbol=True): ("bad_value", "s"),
        trade_json(symbol=["A"]): ("bad_value", "s"),
        trade_json(symbol={}): ("bad_value", "s"),
        trade_json(price="inf", size="many"): ("bad_value", "p"),
        trade_json(size="1,5"): ("bad_value", "q"),
        trade_json(time=None): ("missing", "E"),
        trade_json(time=2**63): ("bad_value", "E"),
    }
    rejects = messages.filter_rejected_messages(
        messages.parse_trades(trade_log(spark, *cases))
    )
    assert {
        row.payload: (row.reason, row.bad_key) for row in rejects.collect()
    } == cases


def test_strict_decoding_raises_even_on_count(spark):
    log = trade_log(spark, trade_json(), '{"s": "QRS", "p": "8.25", "q": "40"}')
    with pytest.raises(PySparkException, match="message 1 missing E"):
        messages.decode_trades(log, strict=True).count()


def test_malformed_candle_does_not_affect_adjacent_rows(spark):
    # The two malformed messages are synthetic.
    payloads = [
        candle_json(close=2),
        candle_json(close="2"),
        "oops",
        candle_json(close=3.5, note=[]),
    ]
    log = [(seq, "candles.1m", None, text) for seq, text in enumerate(payloads)]
    decoded = messages.decode_candles(frame(spark, log, schemas.CANDLE_LOG))
    assert to_sorted_tuples(decoded, "seq", "close_price") == [(0, 2.0), (3, 3.5)]


def test_ingest_routes_exactly_the_subscribed_events_unchanged(spark, any_data_dir):
    subscribed_symbols = run_sql(any_data_dir, "FROM subscriptions")[
        "symbol"
    ].to_pylist()
    expected = {}
    for row in run_sql(any_data_dir, "FROM feed_frames").to_pylist():
        try:
            event = json.loads(row["payload"])["data"]
            if event["s"].lower() in map(str.lower, subscribed_symbols):
                expected[row["seq"]] = (f"trades.{event['s']}", event["s"], event)
        except (TypeError, ValueError, KeyError, AttributeError):
            continue
    rows = ingest_frames_job(spark, any_data_dir).collect()
    assert len(rows) == len(expected) > 0
    assert {
        row.seq: (row.topic, row.msg_key, json.loads(row.payload)) for row in rows
    } == expected


def test_published_messages_match_archive_at_float32_precision(spark, any_data_dir):
    expected = {}
    for row in run_sql(any_data_dir, "FROM candle_archive").to_pylist():
        measures = np.float32([row[name] for name in schemas.MEASURES])
        if np.isfinite(measures).all():
            expected[row["seq"]] = [
                row[name] for name in (*schemas.CANDLE_KEY, "window_end")
            ], measures
    rows = publish_candle_messages(spark, any_data_dir).collect()
    assert sorted(row.seq for row in rows) == sorted(expected)
    for row in rows:
        header, measures = expected[row.seq]
        keys, values = zip(*json.loads(row.payload).items())
        assert keys == (
            "symbol",
            "interval",
            "window_start",
            "window_end",
            *schemas.FIELDS,
        )
        assert list(values[:4]) == header
        assert row.topic == f"candles.{header[1]}"
        assert list(np.float32(values[4:])) == list(measures) == list(row[3:])
