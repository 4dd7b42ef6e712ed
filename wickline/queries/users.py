"""Queries about watchlists and viewers."""

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import audience, watchlists
from wickline.operators.co_watching import find_co_watched_symbols
from wickline.queries import sql_parts as sql
from wickline.session import materialize, make_temp_path
from wickline.sources.files import get_dataset_path, read_dataset
from wickline.streaming.alerts import alert_watchers
from wickline.streaming.board import maintain_watchlist_board
from wickline.streaming.live import count_deliveries


def watchlist_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest one-minute candle for each symbol on each user's watchlists."""
    watchlists_df = read_dataset(spark, data_dir, "watchlists")
    return watchlists.quotes(
        watchlists_df, read_dataset(spark, data_dir, "candle_archive")
    )


WATCHLIST_QUOTES_SQL = f"""
WITH {sql.CANDLES},
newest AS (
    SELECT *, CASE WHEN close_price >= open_price THEN 'up' ELSE 'down' END AS direction
    FROM candles WHERE interval_label = '1m'
    QUALIFY row_number() OVER ({sql.SERIES_WINDOW_SPEC} DESC) = 1)
SELECT DISTINCT user_id, list_id, symbol, window_start, {sql.MEASURES}, direction
FROM watchlists LEFT JOIN newest USING (symbol) WHERE symbol NOTNULL
"""


def watchlist_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watched symbol's price return since the user first added it."""
    watchlists_df = read_dataset(spark, data_dir, "watchlists")
    return watchlists.returns_since_added(
        watchlists_df, read_dataset(spark, data_dir, "candle_archive")
    )


WATCHLIST_RETURNS_SQL = f"""
WITH {sql.CANDLES},
entries AS (
    SELECT user_id, list_id, symbol,
        {sql.floor_sql("epoch_us(min(added_at))", 1000)} // 1000 AS added_ms
    FROM watchlists WHERE symbol NOTNULL GROUP BY ALL),
priced AS (
    SELECT entries.*,
        arg_max(close_price, window_start) FILTER (window_start + 3600000 <= added_ms)
            AS entry_price,
        arg_max(close_price, window_start) AS last_price
    FROM entries LEFT JOIN candles c ON c.symbol = entries.symbol AND interval_label = '1h'
    GROUP BY ALL)
SELECT *, CASE WHEN entry_price > 0 AND last_price > 0 THEN last_price / entry_price - 1 END
    AS change_ratio
FROM priced
"""


def co_watched_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each symbol, return the ten other symbols most often watched by the same users."""
    watched_df = watchlists.get_watched_symbols(
        read_dataset(spark, data_dir, "watchlists")
    )
    return find_co_watched_symbols(materialize(watched_df))


CO_WATCHED_SYMBOLS_SQL = """
WITH watched AS (
    SELECT *, count(*) OVER (PARTITION BY symbol) AS watchers
    FROM (SELECT DISTINCT user_id, symbol FROM watchlists WHERE symbol NOTNULL)),
pairs AS (
    SELECT a.symbol, b.symbol AS other_symbol, a.watchers + b.watchers AS both_sides,
        count(*) AS shared_users
    FROM watched a JOIN watched b ON a.user_id = b.user_id AND a.symbol <> b.symbol GROUP BY ALL)
SELECT symbol,
    (row_number() OVER (PARTITION BY symbol ORDER BY shared_users DESC, other_symbol))::INT
        AS pair_rank,
    other_symbol, shared_users, shared_users / (both_sides - shared_users) AS overlap_ratio
FROM pairs QUALIFY pair_rank <= 10
"""


def stream_watchlist_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a streaming summary of how many symbols are up or down in each watchlist."""
    log_path = get_dataset_path(data_dir, "candle_log")
    watchlists_path = get_dataset_path(data_dir, "watchlists")
    return maintain_watchlist_board(
        spark, log_path, watchlists_path, make_temp_path(spark, "board")
    )


STREAM_WATCHLIST_BOARD_SQL = f"""
WITH {sql.MESSAGES},
newest AS (
    SELECT * FROM messages WHERE interval_label = '1m'
    QUALIFY row_number() OVER ({sql.SERIES_WINDOW_SPEC} DESC, seq DESC) = 1)
SELECT user_id, list_id, count(symbol) AS symbol_count,
    count(*) FILTER (close_price >= open_price) AS up_count,
    count(*) FILTER (close_price < open_price) AS down_count, max(window_start) AS newest_start
FROM (SELECT DISTINCT user_id, list_id, symbol FROM watchlists) LEFT JOIN newest USING (symbol)
GROUP BY ALL
"""


def watchlist_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit breakout alerts for watched symbols, at most once an hour per user and symbol."""
    archive_path, watchlists_path = (
        get_dataset_path(data_dir, name) for name in ("candle_archive", "watchlists")
    )
    return alert_watchers(
        spark, archive_path, watchlists_path, make_temp_path(spark, "alerts")
    )


WATCHLIST_ALERT_JOB_SQL = f"""
WITH RECURSIVE accepted AS (
    SELECT * FROM candle_archive WHERE interval_label = '1m' AND {sql.ALL_FINITE}
    QUALIFY coalesce(window_start > max(window_start) OVER (
        PARTITION BY symbol ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)),
breakouts AS MATERIALIZED (
    SELECT symbol, window_start, close_price,
        CASE WHEN close_price > max(high_price) OVER recent THEN 'up'
            WHEN close_price < min(low_price) OVER recent THEN 'down' END AS direction
    FROM accepted
    WINDOW recent AS (PARTITION BY symbol ORDER BY seq ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
    QUALIFY direction NOTNULL AND count(*) OVER recent = 60),
alerted AS (
    SELECT user_id, symbol, min(window_start) AS window_start
    FROM watchlists JOIN breakouts USING (symbol)
    WHERE added_at ISNULL OR epoch_us(added_at) <= window_start::HUGEINT * 1000 GROUP BY ALL
    UNION ALL
    SELECT user_id, symbol, min(b.window_start) FROM alerted a JOIN breakouts b USING (symbol)
    WHERE b.window_start >= a.window_start + 3600000 GROUP BY ALL)
SELECT user_id, symbol, window_start, direction, close_price
FROM alerted JOIN breakouts USING (symbol, window_start)
"""


def stream_session_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the live candle messages sent to each chart session and how many it could display."""
    log_path = get_dataset_path(data_dir, "candle_log")
    sessions_path = get_dataset_path(data_dir, "chart_sessions")
    return count_deliveries(
        spark, log_path, sessions_path, make_temp_path(spark, "deliveries")
    )


STREAM_SESSION_DELIVERIES_SQL = f"""
WITH {sql.MESSAGES},
sent AS (
    SELECT session_id, seq, m.symbol = s.symbol AND interval_label IN ('1s', '1m', '1h') AS is_shown
    FROM chart_sessions s
    LEFT JOIN (FROM messages WHERE topic IN ('candles.1s', 'candles.1m', 'candles.1h')) m
        ON connected_at <= logged_at AND logged_at < coalesce(closed_at, 'infinity'))
SELECT session_id, count(seq) AS sent_count, count(*) FILTER (is_shown) AS shown_count,
    max(seq) FILTER (is_shown) AS last_shown_seq
FROM sent GROUP BY ALL
"""


def approx_symbol_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct viewers for each symbol."""
    requests_df = read_dataset(spark, data_dir, "history_requests")
    return audience.estimate_symbol_viewers(
        requests_df, read_dataset(spark, data_dir, "chart_sessions")
    )
