"""Small edge-case versions of every dataset. All data is synthetic, including the corrupted text.

Timestamps span the Unix epoch, one hot symbol accounts for about half of the rows, ties and
duplicates are common, and numeric values include zeros, negatives, NaN and infinities.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import candle_json, trade_json, write_rows
from wickline.schemas import DATASETS, FIELDS

EDGE_CASE_SYMBOLS = ["HOT"] * 7 + [
    "hot",
    "HOT ",
    "ÖL-EUR",
    "",
    "A/B:C",
    "1000",
    "Z" * 300,
]
INTERVAL_DURATIONS_MS = {
    "1s": 1_000,
    "1m": 60_000,
    "1h": 3_600_000,
    "5m": 300_000,
    "1M": 60_000,
}
EDGE_CASE_NUMBERS = [0.0, -3.0, math.nan, math.inf, -math.inf]
BASE_TIME = datetime(2025, 3, 18, 12)

MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "[]",
    "{}",
    "7",
    '"text"',
    "timed out",
    '{"s": "HOT"',
]
EDGE_CASE_EVENTS = [
    '{"s": 1000, "p": "1", "q": "1", "E": 1}',
    '{"s": null, "p": "1", "q": "1", "E": 1}',
    '{"S": "HOT", "p": "1", "q": "1", "E": 1}',
    '{"s": "HOT", "p": "nan", "q": "1", "E": 1}',
    '{"s": "HOT", "p": "1.5d", "q": "1", "E": 1}',
    '{"s": "HOT", "p": "1e999", "q": "1", "E": 1}',
    '{"s": "HOT", "p": "1", "q": true, "E": 1}',
    '{"s": "HOT", "p": "1", "q": "", "E": 1}',
    '{"s": "HOT", "p": "1", "q": "1", "E": 1.5}',
    '{"s": "HOT", "p": "1", "q": "1", "E": "9223372036854775808"}',
    '{"s": "HOT", "p": "1", "q": "1", "e": 1}',
    '{"s": "HOT", "p": "1", "q": "1", "E": 1} and more',
    "{'s': 'HOT', 'p': '1', 'q': '1', 'E': 1}",
    '[{"s": "HOT", "p": "1", "q": "1", "E": 1}]',
    '{"x": {"s": "INNER"}, "E": "-5", "q": 2.5e-1, "p": "+.5", "s": "\\u00d6L-EUR"}',
]
EDGE_CASE_CANDLES = [
    candle_json(close=math.nan),
    candle_json(close="2"),
    candle_json(close=None),
    candle_json(symbol=7),
    candle_json(window_start="0"),
    candle_json(window_end=0.5),
    candle_json(interval="", note="x" * 500),
    candle_json("HOT", close=3),
    candle_json() + "}",
]


def write_datasets(output_dir: Path, empty: bool = False) -> str:
    """Write every dataset to ``output_dir`` with edge-case rows, or with no rows if ``empty``."""
    generator = _DatasetGenerator(random.Random(7))
    for name, schema in DATASETS.items():
        rows = [] if empty else getattr(generator, name)()
        generator.random.shuffle(rows)
        write_rows(output_dir / f"{name}.parquet", rows, schema)
    return str(output_dir)


class _DatasetGenerator:
    """Generate synthetic rows, with one method per dataset."""

    def __init__(self, source: random.Random):
        self.random = source

    def _sometimes(self, default, edge_cases, share=0.08):
        return (
            self.random.choice(edge_cases) if self.random.random() < share else default
        )

    def _symbol(self):
        return self.random.choice(EDGE_CASE_SYMBOLS)

    def _number(self, share=0.03):
        return self._sometimes(
            self.random.randint(80, 120) / 8, EDGE_CASE_NUMBERS, share
        )

    def _event_times(self, count):
        current_ms = -3_700_000
        for _ in range(count):
            current_ms += self._sometimes(
                self.random.choice([0, 50, 100, 1000]), [1001, 59_000, 600_000]
            )
            current_ms -= self._sometimes(0, [current_ms % 1000])
            yield current_ms - self._sometimes(0, [100, 1100, 61_000, 3_700_000])

    def _moment(self):
        return BASE_TIME + timedelta(seconds=self.random.randint(-20, 200))

    def _window(self, max_offset):
        interval = self._sometimes(self.random.choice(["1s", "1m", "1h"]), ["5m", "1M"])
        window_index = self._sometimes(
            self.random.randint(-max_offset, max_offset), [900, 1051, 1203], 0.02
        )
        return interval, window_index * INTERVAL_DURATIONS_MS[
            interval
        ] + self._sometimes(0, [1, 500], 0.03)

    def _events(self, count):
        for event_time in self._event_times(count):
            event = trade_json(
                self._symbol(), self._number(), self._number(), event_time
            )
            yield self._sometimes(event, MALFORMED_PAYLOADS)
        yield from EDGE_CASE_EVENTS

    def subscriptions(self):
        return list(
            enumerate(
                ["hot", "HOT", "öl-eur", "", " 1000", "a/b:c", "z" * 300, "SILENT"]
            )
        )

    def feed_frames(self):
        rows = []
        received_at = datetime(2025, 3, 9, 1, 50)
        for seq, event in enumerate(self._events(400)):
            received_at += timedelta(
                microseconds=self.random.choice([0, 700, 15_000_000, 15_001_000])
            )
            payload = self._sometimes(
                f'{{"data": {event}}}', [event, json.dumps({"data": event})]
            )
            rows.append((seq, self._sometimes(0, [1, 2], 0.3), received_at, payload))
        return rows

    def trade_log(self):
        topics = ["trades.", "Trades.X", "tradesX", "test.trades.X"]
        return [
            (seq**3 - 999, self._sometimes("trades.X", topics), None, BASE_TIME, event)
            for seq, event in enumerate(self._events(400))
        ]

    def trades(self):
        rows = []
        for seq, event_time in enumerate(self._event_times(700)):
            trade_id = self._sometimes(seq // 2, [None, 5, 2**50])
            quantity = self._sometimes(self._number(), [0.0004, 0.0005, 0.0025, 900.0])
            is_maker = self.random.choice([True, False, None])
            rows.append(
                (
                    seq**3 - 999,
                    self._symbol(),
                    self._number(),
                    quantity,
                    event_time,
                    trade_id,
                    is_maker,
                )
            )
        return rows

    def partial_candles(self):
        rows = []
        for partial_id in range(300):
            interval, start = self._window(2)
            measures = [self._number() for _ in FIELDS]
            populated_state = [
                *measures,
                self.random.randint(0, 3),
                self.random.randint(3, 6),
            ]
            state = self._sometimes(
                populated_state, [[None, -math.inf, math.inf, None, 0.0, None, None]]
            )
            rows.append(
                (
                    partial_id,
                    self._symbol(),
                    interval,
                    start,
                    start + INTERVAL_DURATIONS_MS[interval],
                    *state,
                )
            )
        return rows

    def candle_log(self):
        payloads = [
            self._sometimes(
                candle_json(self._symbol(), *self._window(200), close),
                MALFORMED_PAYLOADS,
            )
            for close in self.random.choices([0.5, 1.0, 2.0], k=1500)
        ]
        topics = ["candles.1s", "candles.5m", "Candles.1m", "candles_retry"]
        return [
            (seq, self._sometimes("candles.1m", topics), self._moment(), payload)
            for seq, payload in enumerate(payloads + EDGE_CASE_CANDLES)
        ]

    def candle_archive(self):
        windows = [self._window(140) for _ in range(2800)]
        windows.sort(
            key=lambda w: w[1] / INTERVAL_DURATIONS_MS[w[0]]
            + self._sometimes(0, [3, 40])
        )
        rows = []
        for seq, (interval, start) in enumerate(windows):
            symbol = self._symbol()
            measures = [5.0 if symbol == "1000" else self._number(0.01) for _ in FIELDS]
            end = start + self._sometimes(INTERVAL_DURATIONS_MS[interval], [0], 0.02)
            rows.append((seq, symbol, interval, start, end, *measures))
        return rows

    def field_samples(self):
        windows = sorted({(self._symbol(), *self._window(120)) for _ in range(1500)})
        return [
            (symbol, interval, field, start, self._sometimes(value, EDGE_CASE_NUMBERS))
            for symbol, interval, start in windows
            for field, value in zip([*FIELDS, "ticks"], [1.0, 9.0, 0.5, 2.0, 2.0, 4.0])
            if self.random.random() < 0.9
        ]

    def history_requests(self):
        return [
            (
                request_id,
                self._sometimes(self.random.randint(1, 9), [None]),
                BASE_TIME + timedelta(hours=self.random.randint(0, 60)),
                self._sometimes(
                    self.random.choices([*EDGE_CASE_SYMBOLS, None, "NEW"], k=3),
                    [None, []],
                ),
                self.random.choice([None, -5, 0, 1, 2, 3, 64, 2**31 - 1]),
            )
            for request_id in range(40)
        ]

    def chart_sessions(self):
        return [
            (
                session_id,
                self._sometimes(self.random.randint(1, 30), [None]),
                self._sometimes(self._symbol(), [None, "*"]),
                self._moment(),
                self._sometimes(self._moment(), [None], 0.2),
            )
            for session_id in range(150)
        ]

    def crosshair_probes(self):
        rows = []
        for probe_id in range(250):
            interval, start = self._window(150)
            point = self._sometimes(interval, [None]), self._sometimes(
                start // 1000, [None, 0, 60], 0.4
            )
            offset = self.random.choice([None, -480, 345])
            rows.append(
                (
                    probe_id,
                    None,
                    self._sometimes(self._symbol(), [None], 0.3),
                    *point,
                    offset,
                )
            )
        return rows + rows[:20]

    def watchlists(self):
        rows = []
        for _ in range(400):
            user_id = self._sometimes(self.random.randint(1, 60), [0], 0.33)
            rare_symbol = self._sometimes(f"RARE{self.random.randint(0, 70)}", [None])
            symbol = self._sometimes(
                self._symbol(), [rare_symbol], 0.9 if user_id == 0 else 0.2
            )
            added_at = datetime(1970, 1, 1) + timedelta(
                hours=self.random.randint(-150, 150),
                microseconds=self.random.choice([-1, 0, 999]),
            )
            rows.append(
                (
                    user_id,
                    self.random.randint(1, 2),
                    symbol,
                    self._sometimes(added_at, [None]),
                )
            )
        return rows + rows[:20] + [(99, 1, None, None)]
