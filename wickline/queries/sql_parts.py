"""Column lists and common table expressions shared by the SQL queries."""

PRICES = "open_price, high_price, low_price, close_price"
MEASURES = f"{PRICES}, volume"
CANDLE_KEY = "symbol, interval_label, window_start"
SERIES_WINDOW_SPEC = "PARTITION BY symbol, interval_label ORDER BY window_start"

ALL_FINITE = """(isfinite(open_price) AND isfinite(high_price) AND isfinite(low_price)
    AND isfinite(close_price) AND isfinite(volume))"""

OHLCV_FROM_TRADES = """arg_min(price, seq) AS open_price, max(price) AS high_price,
    min(price) AS low_price, arg_max(price, seq) AS close_price, sum(trade_size) AS volume"""

OHLCV_FROM_CANDLES = """arg_min(c.open_price, c.window_start) AS open_price,
    max(c.high_price) AS high_price, min(c.low_price) AS low_price,
    arg_max(c.close_price, c.window_start) AS close_price, sum(c.volume) AS volume"""


def floor_sql(time_expr: str, width: str | int) -> str:
    return f"({time_expr} - ({time_expr} % {width} + {width}) % {width})"


def date_sql(time_expr: str) -> str:
    return f"epoch_ms({time_expr})::DATE"


def _number(key: str, pattern: str, sql_type: str) -> str:
    text_expr = f"doc ->> '$.{key}'"
    is_valid = f"regexp_full_match({text_expr}, '{pattern}')"
    return f"CASE WHEN {is_valid} THEN try_cast({text_expr} AS {sql_type}) END"


def _events(source_sql: str) -> str:
    """Build SQL that parses the JSON column ``doc`` as trade events. Invalid values become null."""
    decimal_pattern = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
    integer_pattern = r"[+-]?\d+"
    return f"""
    SELECT * EXCLUDE (p, q),
        CASE WHEN isfinite(p) THEN p END AS price, CASE WHEN isfinite(q) THEN q END AS trade_size
    FROM (
        SELECT *,
            CASE WHEN json_type(doc, '$.s') = 'VARCHAR' THEN doc ->> '$.s' END AS symbol,
            {_number("p", decimal_pattern, "DOUBLE")} AS p, {_number("q", decimal_pattern, "DOUBLE")} AS q,
            {_number("E", integer_pattern, "BIGINT")} AS event_ts
        FROM ({source_sql}))"""


WIDTHS = """widths(interval_label, width) AS (
    VALUES ('1s', 1000), ('1m', 60000), ('1h', 3600000))"""

LOGGED_EVENTS = "events AS ({})".format(
    _events(
        "SELECT *, try_cast(payload AS JSON) AS doc FROM trade_log WHERE topic ^@ 'trades.'"
    )
)

FRAMED_EVENTS = "events AS ({})".format(
    _events("SELECT *, try_cast(payload AS JSON) -> '$.data' AS doc FROM feed_frames")
)

DECODED_TRADES = """used AS (
    SELECT seq, symbol, price, trade_size, event_ts FROM events
    WHERE symbol NOTNULL AND price NOTNULL AND trade_size NOTNULL AND event_ts NOTNULL)"""

FINITE_TRADES = (
    """used AS (SELECT * FROM trades WHERE isfinite(price) AND isfinite(trade_size))"""
)

POSITIVE_TRADES = """used AS (
    SELECT * FROM trades
    WHERE isfinite(price) AND isfinite(trade_size) AND price > 0 AND trade_size > 0)"""

WINDOWED_TRADES = f"""{WIDTHS},
clocked AS (
    SELECT *,
        max(event_ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS seen_ts
    FROM used),
windowed AS (
    SELECT *, {floor_sql("event_ts", "width")} AS window_start, window_start + width AS window_end
    FROM clocked, widths)"""

MESSAGES = f"""messages AS (
    SELECT * FROM (
        SELECT seq, topic, logged_at,
            doc ->> '$.symbol' AS symbol, doc ->> '$.interval' AS interval_label,
            try_cast(doc ->> '$.window_start' AS BIGINT) AS window_start,
            try_cast(doc ->> '$.window_end' AS BIGINT) AS window_end,
            try_cast(doc ->> '$.open' AS DOUBLE) AS open_price,
            try_cast(doc ->> '$.high' AS DOUBLE) AS high_price,
            try_cast(doc ->> '$.low' AS DOUBLE) AS low_price,
            try_cast(doc ->> '$.close' AS DOUBLE) AS close_price,
            try_cast(doc ->> '$.volume' AS DOUBLE) AS volume
        FROM (SELECT *, try_cast(payload AS JSON) AS doc FROM candle_log WHERE topic ^@ 'candles.')
        WHERE json_type(doc, ['$.symbol', '$.interval']) = ['VARCHAR', 'VARCHAR']
            AND json_type(doc, ['$.window_start', '$.window_end']) <@ ['BIGINT', 'UBIGINT']
            AND json_type(doc, ['$.open', '$.high', '$.low', '$.close', '$.volume'])
                <@ ['BIGINT', 'UBIGINT', 'DOUBLE'])
    WHERE window_start NOTNULL AND window_end NOTNULL AND {ALL_FINITE})"""

CANDLES = f"""candles AS (
    SELECT * FROM candle_archive WHERE {ALL_FINITE}
    QUALIFY row_number() OVER (PARTITION BY {CANDLE_KEY} ORDER BY seq DESC) = 1)"""

FIELD_NAMES = "('open', 'high', 'low', 'close', 'volume')"

OHLCV_FROM_SAMPLES = """max(sample_value) FILTER (field_name = 'open') AS open_price,
    max(sample_value) FILTER (field_name = 'high') AS high_price,
    max(sample_value) FILTER (field_name = 'low') AS low_price,
    max(sample_value) FILTER (field_name = 'close') AS close_price,
    max(sample_value) FILTER (field_name = 'volume') AS volume"""

ALIGNED_CANDLES = f"""aligned AS (
    SELECT {CANDLE_KEY}, {OHLCV_FROM_SAMPLES}, count(*)::INT AS field_count
    FROM field_samples WHERE field_name IN {FIELD_NAMES} GROUP BY ALL)"""

UNPIVOT_TO_SAMPLES = f"""unnest(['open', 'high', 'low', 'close', 'volume']) AS field_name,
    unnest([{MEASURES}]) AS sample_value"""
