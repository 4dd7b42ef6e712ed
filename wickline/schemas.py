"""Column groups and table schemas.

``event_ts``, ``window_start`` and ``window_end`` are epoch milliseconds. ``seq`` is arrival order
within one table. Timestamps are declared as instants, so values stored without a time zone are read
as UTC regardless of the session time zone.
"""

SERIES_KEY = ("symbol", "interval_label")
CANDLE_KEY = (*SERIES_KEY, "window_start")
PRICES = ("open_price", "high_price", "low_price", "close_price")
MEASURES = (*PRICES, "volume")

# Maps each field name used in messages and the serving store to its measure column.
FIELDS = dict(zip(("open", "high", "low", "close", "volume"), MEASURES))

KEY_COLUMNS = "symbol string, interval_label string, window_start bigint"
MEASURE_COLUMNS = ", ".join(f"{name} double" for name in MEASURES)

TRADE_SCHEMA = (
    "seq bigint, symbol string, price double, trade_size double, event_ts bigint"
)
CANDLE_SCHEMA = f"{KEY_COLUMNS}, window_end bigint, {MEASURE_COLUMNS}"
PARTIAL_CANDLE_SCHEMA = (
    f"{CANDLE_SCHEMA}, trade_count bigint, first_seq bigint, last_seq bigint"
)
REJECT_SCHEMA = (
    "seq bigint, topic string, reason string, bad_key string, payload string"
)

SUBSCRIPTIONS = "entry_id bigint, symbol string"
FEED_FRAMES = "seq bigint, receiver int, received_at timestamp, payload string"
TRADE_LOG = (
    "seq bigint, topic string, msg_key string, logged_at timestamp, payload string"
)
TRADES = f"{TRADE_SCHEMA}, trade_id bigint, buyer_maker boolean"
PARTIAL_CANDLES = (
    f"partial_id bigint, {CANDLE_SCHEMA}, first_seq bigint, last_seq bigint"
)
CANDLE_LOG = "seq bigint, topic string, logged_at timestamp, payload string"
CANDLE_ARCHIVE = f"seq bigint, {CANDLE_SCHEMA}"
FIELD_SAMPLES = (
    "symbol string, interval_label string, field_name string, window_start bigint, "
    "sample_value double"
)
HISTORY_REQUESTS = (
    "request_id bigint, user_id bigint, requested_at timestamp, symbols array<string>, "
    "candle_count int"
)
CHART_SESSIONS = "session_id bigint, user_id bigint, symbol string, connected_at timestamp, closed_at timestamp"
CROSSHAIR_PROBES = (
    "probe_id bigint, user_id bigint, symbol string, interval_label string, time_s bigint, "
    "utc_offset_min int"
)
WATCHLISTS = "user_id bigint, list_id bigint, symbol string, added_at timestamp"

DATASETS = {
    "subscriptions": SUBSCRIPTIONS,
    "feed_frames": FEED_FRAMES,
    "trade_log": TRADE_LOG,
    "trades": TRADES,
    "partial_candles": PARTIAL_CANDLES,
    "candle_log": CANDLE_LOG,
    "candle_archive": CANDLE_ARCHIVE,
    "field_samples": FIELD_SAMPLES,
    "history_requests": HISTORY_REQUESTS,
    "chart_sessions": CHART_SESSIONS,
    "crosshair_probes": CROSSHAIR_PROBES,
    "watchlists": WATCHLISTS,
}


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema string."""
    return [column.split()[0] for column in schema.split(",")]
