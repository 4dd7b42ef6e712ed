"""Queries that aggregate trades, partial candles and finer candles into OHLCV candles."""

from pyspark.sql import DataFrame, SparkSession

from wickline.jobs import candle_tables
from wickline.operators import candles, partials, resampling
from wickline.queries import sql_parts as sql
from wickline.queries.inputs import read_archived_candles
from wickline.session import make_temp_path
from wickline.sources.files import get_dataset_path, read_dataset
from wickline.streaming import candles as live_candles
from wickline.streaming import watermarked
from wickline.streaming.trades import drop_resent_trades, track_forming_candles


def multi_interval_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 1s, 1m and 1h candles from typed trades, taking open and close in arrival order."""
    candles_df = candles.build_candles(read_dataset(spark, data_dir, "trades"))
    return candles_df.drop("first_seq", "last_seq")


MULTI_INTERVAL_CANDLES_SQL = f"""
WITH {sql.FINITE_TRADES}, {sql.WINDOWED_TRADES}
SELECT {sql.CANDLE_KEY}, window_end, {sql.OHLCV_FROM_TRADES}, count(*) AS trade_count
FROM windowed GROUP BY ALL
"""


def event_time_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build candles in event-time order, flagging opens and closes that differ by arrival order."""
    return candles.build_event_time_candles(read_dataset(spark, data_dir, "trades"))


EVENT_TIME_CANDLES_SQL = f"""
WITH {sql.FINITE_TRADES}, {sql.WINDOWED_TRADES}
SELECT {sql.CANDLE_KEY},
    first(price ORDER BY event_ts, seq) AS open_price, max(price) AS high_price,
    min(price) AS low_price, last(price ORDER BY event_ts, seq) AS close_price,
    sum(trade_size) AS volume,
    open_price <> arg_min(price, seq) AS open_differs,
    close_price <> arg_max(price, seq) AS close_differs
FROM windowed GROUP BY {sql.CANDLE_KEY}
"""


def candle_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trade log into closed candles, dropping late trades, and publish them."""
    log_path = get_dataset_path(data_dir, "trade_log")
    return live_candles.stream_candles(
        spark, log_path, make_temp_path(spark, "candle-stream")
    )


CANDLE_STREAM_JOB_SQL = f"""
WITH {sql.LOGGED_EVENTS}, {sql.DECODED_TRADES}, {sql.WINDOWED_TRADES}
SELECT {sql.CANDLE_KEY}, window_end, {sql.OHLCV_FROM_TRADES}
FROM windowed
WHERE (seen_ts ISNULL OR seen_ts < window_end + 100)
    AND window_end + 100 <= (SELECT max(event_ts) FROM used)
GROUP BY ALL
"""


def stream_watermarked_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trades into closed 1s, 1m and 1h candles using Spark's watermark and state store."""
    trades_path = get_dataset_path(data_dir, "trades")
    return watermarked.stream_watermarked_candles(
        spark, trades_path, make_temp_path(spark, "watermarked")
    )


STREAM_WATERMARKED_CANDLES_SQL = f"""
WITH {sql.FINITE_TRADES}, {sql.WINDOWED_TRADES}
SELECT {sql.CANDLE_KEY}, window_end, {sql.OHLCV_FROM_TRADES}, count(*) AS trade_count
FROM windowed WHERE window_end + 100 <= (SELECT max(event_ts) FROM used) GROUP BY ALL
"""


def stream_cascaded_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trades into 1s partial candles and roll them up into closed 1m and 1h candles."""
    trades_path = get_dataset_path(data_dir, "trades")
    return live_candles.stream_cascaded_candles(
        spark, trades_path, make_temp_path(spark, "cascade")
    )


STREAM_CASCADED_CANDLES_SQL = f"""
WITH {sql.FINITE_TRADES}, {sql.WINDOWED_TRADES}
SELECT {sql.CANDLE_KEY}, window_end, {sql.OHLCV_FROM_TRADES},
    count(DISTINCT {sql.floor_sql("event_ts", 1000)}) AS active_seconds
FROM windowed
WHERE interval_label <> '1s' AND window_end + 100 <= (SELECT max(event_ts) FROM used)
GROUP BY ALL
"""


def stream_inflight_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the in-progress candle for each symbol and interval from the trade stream."""
    trades_path = get_dataset_path(data_dir, "trades")
    return track_forming_candles(spark, trades_path, make_temp_path(spark, "forming"))


STREAM_INFLIGHT_CANDLES_SQL = f"""
SELECT * FROM ({MULTI_INTERVAL_CANDLES_SQL})
QUALIFY row_number() OVER ({sql.SERIES_WINDOW_SPEC} DESC) = 1
"""


def stream_trade_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trade stream so that redelivered trades do not double-count volume."""
    trades_path = get_dataset_path(data_dir, "trades")
    return drop_resent_trades(
        spark, trades_path, make_temp_path(spark, "distinct-trades")
    )


STREAM_TRADE_DEDUP_SQL = """
SELECT * FROM trades
QUALIFY trade_id ISNULL OR row_number() OVER (PARTITION BY symbol, trade_id ORDER BY seq) = 1
"""


def candle_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the candle table from the trade log in one batch, including late trades."""
    log_path = get_dataset_path(data_dir, "trade_log")
    return candle_tables.backfill_candles(
        spark, log_path, make_temp_path(spark, "backfill")
    )


CANDLE_BACKFILL_JOB_SQL = f"""
WITH {sql.LOGGED_EVENTS}, {sql.DECODED_TRADES}, {sql.WINDOWED_TRADES}
SELECT {sql.CANDLE_KEY}, window_end, {sql.OHLCV_FROM_TRADES}, count(*) AS trade_count,
    {sql.date_sql("window_start")} AS candle_date
FROM windowed GROUP BY ALL
"""


def candle_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert published candles and corrections into the archived candles (last write wins)."""
    archive_path = get_dataset_path(data_dir, "candle_archive")
    log_path = get_dataset_path(data_dir, "candle_log")
    upserted_df = candle_tables.upsert_candles(
        spark, archive_path, log_path, make_temp_path(spark, "upsert")
    )
    return upserted_df.drop("seq", "candle_date")


CANDLE_TABLE_UPSERT_SQL = f"""
WITH {sql.CANDLES}, {sql.MESSAGES},
writes AS (
    SELECT *, false AS is_message FROM candles
    UNION ALL BY NAME SELECT *, true AS is_message FROM messages)
SELECT {sql.CANDLE_KEY}, window_end, {sql.MEASURES},
    CASE WHEN NOT is_message THEN 'kept'
        WHEN bool_and(is_message) OVER (PARTITION BY {sql.CANDLE_KEY}) THEN 'inserted'
        ELSE 'replaced' END AS change_kind
FROM writes
QUALIFY row_number() OVER (PARTITION BY {sql.CANDLE_KEY} ORDER BY is_message DESC, seq DESC) = 1
"""


def merge_partial_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each window's stored partial candles into one candle that can be merged again."""
    return partials.merge_partials(read_dataset(spark, data_dir, "partial_candles"))


_PIECES = f"""pieces AS (
    SELECT * FROM partial_candles
    WHERE first_seq NOTNULL AND last_seq NOTNULL AND {sql.ALL_FINITE})"""

_FROM_PIECES = """first(p.open_price ORDER BY p.first_seq, partial_id) AS open_price,
    max(p.high_price) AS high_price, min(p.low_price) AS low_price,
    last(p.close_price ORDER BY p.last_seq, partial_id) AS close_price, sum(p.volume) AS volume"""

MERGE_PARTIAL_CANDLES_SQL = f"""
WITH {_PIECES}
SELECT {sql.CANDLE_KEY}, {_FROM_PIECES},
    min(first_seq) AS first_seq, max(last_seq) AS last_seq, count(*) AS piece_count
FROM pieces p GROUP BY ALL
"""


def rollup_partial_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up fine-grained partial candles to 1m and 1h candles without rereading trades."""
    return partials.roll_up_partials(read_dataset(spark, data_dir, "partial_candles"))


ROLLUP_PARTIAL_CANDLES_SQL = f"""
WITH {_PIECES}, {sql.WIDTHS}
SELECT symbol, w.interval_label, {sql.floor_sql("p.window_start", "width")} AS window_start,
    {sql.floor_sql("p.window_start", "width")} + width AS window_end, {_FROM_PIECES}
FROM pieces p, widths w
WHERE p.interval_label IN ('1s', '1m') AND w.interval_label <> '1s'
GROUP BY ALL
"""


def incremental_candle_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge new trades into the stored partial 1m candles."""
    partials_path = get_dataset_path(data_dir, "partial_candles")
    trades_path = get_dataset_path(data_dir, "trades")
    merged_df = candle_tables.merge_trades(
        spark, partials_path, trades_path, make_temp_path(spark, "merge"), delivery=1
    )
    return merged_df.drop("interval_label", "candle_date")


INCREMENTAL_CANDLE_MERGE_SQL = f"""
WITH saved AS (SELECT * FROM ({MERGE_PARTIAL_CANDLES_SQL}) WHERE interval_label = '1m'),
fresh AS (SELECT * FROM ({MULTI_INTERVAL_CANDLES_SQL}) WHERE interval_label = '1m')
SELECT symbol, window_start,
    coalesce(saved.open_price, fresh.open_price) AS open_price,
    greatest(saved.high_price, fresh.high_price) AS high_price,
    least(saved.low_price, fresh.low_price) AS low_price,
    coalesce(fresh.close_price, saved.close_price) AS close_price,
    coalesce(saved.volume, 0) + coalesce(fresh.volume, 0) AS volume,
    CASE WHEN fresh.volume ISNULL THEN 'kept' WHEN saved.volume ISNULL THEN 'inserted'
        ELSE 'updated' END AS change_kind
FROM saved FULL JOIN fresh USING (symbol, window_start)
"""


def resample_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample archived 1m candles to 5m and 15m, and archived 1h candles to 4h and 1d."""
    return resampling.resample(read_archived_candles(spark, data_dir))


RESAMPLE_CANDLES_SQL = f"""
WITH {sql.CANDLES},
targets(target, origin, width) AS (VALUES
    ('5m', '1m', 300000), ('15m', '1m', 900000), ('4h', '1h', 14400000), ('1d', '1h', 86400000))
SELECT symbol, target AS interval_label, {sql.floor_sql("c.window_start", "width")} AS window_start,
    {sql.floor_sql("c.window_start", "width")} + width AS window_end,
    {sql.OHLCV_FROM_CANDLES}, count(*) AS candle_count
FROM candles c JOIN targets ON c.interval_label = origin
GROUP BY ALL
"""


def local_day_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build DST-aware daily candles for the New York, Berlin and Tokyo time zones."""
    return resampling.local_day_candles(read_archived_candles(spark, data_dir))


LOCAL_DAY_CANDLES_SQL = f"""
WITH {sql.CANDLES},
zones(zone_name) AS (VALUES ('America/New_York'), ('Europe/Berlin'), ('Asia/Tokyo'))
SELECT symbol, zone_name,
    timezone(zone_name, timezone('UTC', epoch_ms(window_start)))::DATE AS local_date,
    {sql.OHLCV_FROM_CANDLES}, count(*) AS candle_count
FROM candles c, zones WHERE interval_label = '1h' GROUP BY ALL
"""


def gap_filled_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candles on a regular time grid, forward-filling short gaps with the previous close."""
    return resampling.fill_gaps(read_archived_candles(spark, data_dir))


GAP_FILLED_CANDLES_SQL = f"""
WITH {sql.CANDLES}, {sql.WIDTHS},
gridded AS (
    SELECT *, lead(window_start) OVER ({sql.SERIES_WINDOW_SPEC}) AS next_start
    FROM candles JOIN widths USING (interval_label) WHERE window_start % width = 0)
SELECT {sql.CANDLE_KEY}, {sql.MEASURES}, false AS is_filled FROM gridded
UNION ALL
SELECT symbol, interval_label, unnest(range(window_start + width, next_start, width)),
    close_price, close_price, close_price, close_price, 0, true
FROM gridded WHERE next_start - window_start <= 151 * width
"""


def volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each symbol's trades into 150 bars of approximately equal volume."""
    return candles.build_volume_bars(read_dataset(spark, data_dir, "trades"))


VOLUME_BARS_SQL = f"""
WITH {sql.FINITE_TRADES},
sized AS (SELECT *, try_cast(round(trade_size * 1000) AS HUGEINT) AS units FROM used),
barred AS (
    SELECT *, 150 * (sum(units) OVER (PARTITION BY symbol ORDER BY seq) - units)
        // sum(units) OVER (PARTITION BY symbol) AS bar
    FROM sized WHERE units >= 1)
SELECT symbol, bar::INT AS bar_no, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
    {sql.OHLCV_FROM_TRADES}, count(*) AS trade_count
FROM barred GROUP BY ALL
"""
