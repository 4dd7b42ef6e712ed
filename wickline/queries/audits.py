"""Queries that measure lateness and check the data quality of feeds, trades and candles."""

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import candle_checks, feed_health, lateness, messages
from wickline.queries import sql_parts as sql
from wickline.queries.inputs import read_archived_candles
from wickline.sources.files import read_dataset, ensure_min_partitions


def late_trade_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades dropped from live candles because they arrived after their window closed."""
    return lateness.find_late_trades(read_dataset(spark, data_dir, "trades"))


LATE_TRADE_AUDIT_SQL = f"""
WITH {sql.FINITE_TRADES}, {sql.WINDOWED_TRADES}
SELECT seq, interval_label, symbol, event_ts, window_start, seen_ts - window_end - 100 AS overdue_ms
FROM windowed WHERE overdue_ms >= 0
"""


def disorder_allowance_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trades and candles that would be lost under each candidate lateness allowance."""
    return lateness.evaluate_lateness_allowances(
        read_dataset(spark, data_dir, "trades")
    )


DISORDER_ALLOWANCE_TUNING_SQL = f"""
WITH {sql.FINITE_TRADES}, {sql.WINDOWED_TRADES},
choices AS (SELECT interval_label, unnest([0, 100, 500, 2000, 60000]) AS allowance_ms FROM widths),
outcomes AS (
    SELECT {sql.CANDLE_KEY}, allowance_ms, count(*) AS total,
        count(*) FILTER (seen_ts >= window_end + allowance_ms) AS dropped
    FROM windowed JOIN choices USING (interval_label) GROUP BY ALL)
SELECT interval_label, allowance_ms, coalesce(sum(total), 0)::BIGINT AS trade_count,
    coalesce(sum(dropped), 0)::BIGINT AS dropped_trades,
    count(*) FILTER (dropped > 0) AS affected_candles,
    count(*) FILTER (dropped = total) AS lost_candles
FROM choices LEFT JOIN outcomes USING (interval_label, allowance_ms) GROUP BY ALL
"""


def candle_close_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trade that closes each window, the close delay, and windows still open."""
    return lateness.compute_close_delays(read_dataset(spark, data_dir, "trades"))


CANDLE_CLOSE_DELAY_SQL = f"""
WITH {sql.FINITE_TRADES}, {sql.WINDOWED_TRADES},
records AS (SELECT seq, event_ts FROM clocked WHERE seen_ts ISNULL OR event_ts > seen_ts)
SELECT interval_label, window_start, r.seq AS closing_seq, r.event_ts - window_end AS wait_ms,
    count(DISTINCT symbol) FILTER (r.seq ISNULL OR w.seq < r.seq) AS candle_count
FROM windowed w ASOF LEFT JOIN records r ON w.window_end + 100 <= r.event_ts
GROUP BY ALL
"""


def trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing exchange trade ids, such as those lost during a reconnect."""
    return feed_health.find_trade_id_gaps(read_dataset(spark, data_dir, "trades"))


TRADE_ID_GAPS_SQL = """
WITH ids AS (
    SELECT symbol, trade_id, min(event_ts) AS first_ts
    FROM trades WHERE trade_id NOTNULL GROUP BY ALL)
SELECT symbol, trade_id + 1 AS first_missing, lead(trade_id) OVER by_id - 1 AS last_missing,
    last_missing - trade_id AS missing_count, first_ts AS before_ts,
    lead(first_ts) OVER by_id AS after_ts
FROM ids WINDOW by_id AS (PARTITION BY symbol ORDER BY trade_id) QUALIFY missing_count > 0
"""


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a feed connection was idle for longer than its keep-alive interval."""
    return feed_health.find_feed_silences(read_dataset(spark, data_dir, "feed_frames"))


FEED_SILENCES_SQL = f"""
WITH timed AS (
    SELECT *, {sql.floor_sql("epoch_us(received_at)", 1000)} // 1000 AS received FROM feed_frames)
SELECT receiver, lag(received) OVER (PARTITION BY receiver ORDER BY received, seq) AS silent_from,
    received AS silent_until, received - silent_from AS silence_ms, seq AS resume_seq
FROM timed QUALIFY silence_ms > 15000
"""


def approx_feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of the latency from event time to receipt, per connection."""
    return feed_health.feed_latency(
        ensure_min_partitions(read_dataset(spark, data_dir, "feed_frames"))
    )


def price_spike_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier trades priced far from the recent median, which would distort a high or low."""
    return feed_health.find_price_spikes(read_dataset(spark, data_dir, "trades"))


PRICE_SPIKE_TRADES_SQL = f"""
WITH {sql.FINITE_TRADES}
SELECT seq, symbol, event_ts, price, median(price) OVER recent AS median_price
FROM used
WINDOW recent AS (
    PARTITION BY symbol ORDER BY event_ts, seq ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 21 AND abs(price - median_price) > abs(median_price) / 4
"""


def candle_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the integrity rules that each archived candle violates."""
    return candle_checks.find_integrity_violations(
        read_dataset(spark, data_dir, "candle_archive")
    )


CANDLE_INTEGRITY_CHECK_SQL = f"""
WITH {sql.WIDTHS},
checked AS (
    SELECT *, {sql.ALL_FINITE} AS is_finite
    FROM candle_archive LEFT JOIN widths USING (interval_label))
SELECT * FROM (
    SELECT seq, unnest([
            CASE WHEN width ISNULL THEN 'unknown_interval' END,
            CASE WHEN window_start % width <> 0 THEN 'misaligned' END,
            CASE WHEN window_end - window_start <> width THEN 'wrong_width' END,
            CASE WHEN NOT is_finite THEN 'non_finite' END,
            CASE WHEN is_finite AND high_price < low_price THEN 'high_below_low' END,
            CASE WHEN is_finite AND NOT (open_price BETWEEN low_price AND high_price
                AND close_price BETWEEN low_price AND high_price) THEN 'outside_range' END,
            CASE WHEN is_finite AND least({sql.PRICES}) <= 0 THEN 'non_positive_price' END,
            CASE WHEN is_finite AND volume < 0 THEN 'negative_volume' END]) AS rule_name,
        symbol, interval_label
    FROM checked)
WHERE rule_name NOTNULL
"""


def candle_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows published more than once and flag where the store and live chart would differ."""
    return candle_checks.find_version_conflicts(
        read_dataset(spark, data_dir, "candle_archive")
    )


CANDLE_VERSION_CONFLICTS_SQL = f"""
SELECT {sql.CANDLE_KEY}, count(*) AS arrival_count,
    count(DISTINCT (window_end, {sql.MEASURES})) AS version_count,
    arg_min(close_price, seq) AS first_close, arg_max(close_price, seq) AS last_close,
    arg_min(volume, seq) AS first_volume, arg_max(volume, seq) AS last_volume,
    arg_min([{sql.MEASURES}], seq) <> arg_max([{sql.MEASURES}], seq) AS views_disagree
FROM candle_archive WHERE {sql.ALL_FINITE} GROUP BY ALL HAVING count(*) > 1
"""


def cross_interval_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each hourly candle against its minute candles, which are built separately."""
    return candle_checks.reconcile_intervals(read_archived_candles(spark, data_dir))


CROSS_INTERVAL_RECONCILIATION_SQL = f"""
WITH {sql.CANDLES},
h AS (SELECT * FROM candles WHERE interval_label = '1h'),
m AS (
    SELECT symbol, {sql.floor_sql("c.window_start", 3600000)} AS window_start,
        {sql.OHLCV_FROM_CANDLES}, count(*) AS minute_count
    FROM candles c WHERE interval_label = '1m' GROUP BY ALL)
SELECT symbol, window_start, coalesce(minute_count, 0) AS minute_count,
    CASE WHEN m.volume ISNULL THEN 'no_minutes' WHEN h.volume ISNULL THEN 'no_hour'
        WHEN [h.open_price, h.high_price, h.low_price, h.close_price]
            <> [m.open_price, m.high_price, m.low_price, m.close_price] THEN 'price_differs'
        WHEN abs(h.volume - m.volume) > 1e-9 * greatest(abs(h.volume), abs(m.volume))
            THEN 'volume_differs'
        ELSE 'agrees' END AS verdict,
    h.volume AS hour_volume, m.volume AS minute_volume
FROM h FULL JOIN m USING (symbol, window_start)
"""


def store_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the store with the candle log, reporting lag and missing or mismatched candles."""
    published_df = messages.decode_candles(
        ensure_min_partitions(read_dataset(spark, data_dir, "candle_log"))
    )
    return candle_checks.reconcile_store(
        published_df, read_dataset(spark, data_dir, "field_samples")
    )


STORE_LOG_RECONCILIATION_SQL = f"""
WITH {sql.MESSAGES}, {sql.ALIGNED_CANDLES},
firsts AS (
    SELECT *, [{sql.MEASURES}] AS sent FROM messages WHERE interval_label IN ('1s', '1m', '1h')
    QUALIFY row_number() OVER (PARTITION BY {sql.CANDLE_KEY} ORDER BY seq) = 1),
held AS (SELECT {sql.CANDLE_KEY}, field_count, [{sql.MEASURES}] AS kept FROM aligned),
newest AS (
    SELECT symbol, interval_label, max(window_start) AS newest_start FROM aligned GROUP BY ALL)
SELECT symbol, interval_label, count(*) FILTER (field_count ISNULL) AS absent_count,
    count(*) FILTER (field_count < 5) AS ragged_count,
    count(*) FILTER (field_count = 5 AND sent <> kept) AS differing_count,
    count(*) FILTER (field_count = 5 AND sent = kept) AS matching_count,
    max(window_start) - max(newest_start) AS lag_ms
FROM firsts LEFT JOIN held USING ({sql.CANDLE_KEY}) LEFT JOIN newest USING (symbol, interval_label)
GROUP BY ALL
"""
