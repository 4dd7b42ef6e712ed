"""Fuzz test message decoding against Python's JSON parser using corrupted payloads."""

import json
import math
import random
import re

import pytest

from tests.support import candle_json, frame, trade_json
from wickline.functions import wire

EVENT = trade_json("Ö", 1.5, 20, 1700, extra={"s": [1, {"p": None}]}, t=7)
JSON_FRAGMENTS = [*'{}[]",:\\ .-+e01', "", "null", "true", '"s":', '"x":1', "\n"]
# Suffixes that would be valid if the payload were embedded in a larger JSON document.
JSON_INJECTIONS = [
    '],"x":[1',
    ',{}],"x":[1',
    '],"values":[{}',
    ",{}",
    "]}",
    ",{}]}",
    '],"complete":true}',
]


def make_corrupted_payloads(text: str) -> list[str]:
    """Return all prefixes of ``text``, suffix injections, and copies with 1-2 random edits."""
    rng = random.Random(6)
    payloads = {text[:length] for length in range(len(text) + 1)}
    for _ in range(8000):
        mutated = text
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(mutated))
            mutated = (
                mutated[:pos]
                + rng.choice(JSON_FRAGMENTS)
                + mutated[pos + rng.randint(0, 2) :]
            )
        payloads.add(mutated)
    return sorted(payloads | {text + suffix for suffix in JSON_INJECTIONS})


def parse_value(value, kind):
    text = value if isinstance(value, str) else json.dumps(value)
    if kind is wire.TEXT:
        return value if isinstance(value, str) else None
    if isinstance(value, str) and kind in (
        wire.UNQUOTED_DECIMAL,
        wire.UNQUOTED_INTEGER,
    ):
        return None
    if kind in (wire.INTEGER, wire.UNQUOTED_INTEGER):
        return int(text) if re.fullmatch(r"[+-]?\d+", text) else None
    return float(text) if text == text.strip() and math.isfinite(float(text)) else None


def parse_message(payload, fields, parent_key):
    try:
        body = json.loads(payload)[parent_key] if parent_key else json.loads(payload)
        values = tuple(parse_value(body[field.key], field.kind) for field in fields)
    except (ValueError, TypeError, KeyError):
        return None
    return None if None in values else values


@pytest.mark.parametrize(
    "text, fields, under",
    [
        (EVENT, wire.TRADE_FIELDS, None),
        (candle_json(note=[{}]), wire.CANDLE_FIELDS, None),
        (f'{{"stream": "x", "data": {EVENT}}}', [wire.SYMBOL], "data"),
    ],
    ids=["trade", "candle", "frame"],
)
def test_accepts_valid_and_rejects_invalid_messages(spark, text, fields, under):
    payloads_df = frame(
        spark,
        [(payload,) for payload in make_corrupted_payloads(text)],
        "payload string",
    )
    for payload, *values, reason, _ in wire.parse_payload(
        payloads_df, fields, under
    ).collect():
        actual = None if reason else tuple(values)
        assert actual == parse_message(payload, fields, under), payload


def test_malformed_json_is_reported_as_not_an_object(spark):
    def is_object(payload):
        try:
            return isinstance(json.loads(payload), dict)
        except ValueError:
            return False

    payloads_df = frame(
        spark,
        [(payload,) for payload in make_corrupted_payloads(EVENT)],
        "payload string",
    )
    for row in wire.parse_payload(payloads_df, wire.TRADE_FIELDS).collect():
        assert (row.reason != "not_an_object") == is_object(row.payload), row.payload
