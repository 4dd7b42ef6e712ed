"""Queries for trade flow and market statistics."""

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import correlation, market, trade_flow
from wickline.queries import sql_parts as sql
from wickline.queries.inputs import read_archived_candles, read_archived_series
from wickline.session import make_temp_path
from wickline.sources.files import get_dataset_path, read_dataset
from wickline.streaming.trades import track_bursts, track_sliding_ticker

_PRICED_HOURS = f"""{sql.CANDLES},
hours AS (
    SELECT * FROM candles WHERE interval_label = '1h' AND open_price > 0 AND close_price > 0)"""

_CORRELATIONS = f"""{_PRICED_HOURS},
moves AS (SELECT symbol, window_start, ln(close_price / open_price) AS move FROM hours),
pairs AS (
    SELECT a.symbol, b.symbol AS peer_symbol, corr(a.move, b.move) AS correlation,
        count(*) AS shared_hours
    FROM moves a JOIN moves b ON a.window_start = b.window_start AND a.symbol <> b.symbol
    GROUP BY ALL
    HAVING count(*) >= 24 AND min(a.move) < max(a.move) AND min(b.move) < max(b.move))"""


def daily_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume-weighted average price per minute and cumulatively per UTC day."""
    return trade_flow.daily_vwap(read_dataset(spark, data_dir, "trades"))


DAILY_VWAP_SQL = f"""
WITH {sql.POSITIVE_TRADES},
minutes AS (
    SELECT symbol, {sql.floor_sql("event_ts", 60000)} AS window_start,
        sum(trade_size) AS volume, sum(price * trade_size) AS turnover
    FROM used GROUP BY ALL)
SELECT *, turnover / volume AS minute_vwap,
    sum(turnover) OVER so_far / sum(volume) OVER so_far AS day_vwap
FROM minutes
WINDOW so_far AS (PARTITION BY symbol, {sql.date_sql("window_start")} ORDER BY window_start)
"""


def taker_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buyer- and seller-initiated volume per minute, with the cumulative buy share."""
    return trade_flow.taker_flow(read_dataset(spark, data_dir, "trades"))


TAKER_FLOW_SQL = f"""
WITH {sql.POSITIVE_TRADES},
minutes AS (
    SELECT symbol, {sql.floor_sql("event_ts", 60000)} AS window_start,
        coalesce(sum(trade_size) FILTER (NOT buyer_maker), 0) AS buy_volume,
        coalesce(sum(trade_size) FILTER (buyer_maker), 0) AS sell_volume,
        coalesce(sum(trade_size) FILTER (buyer_maker ISNULL), 0) AS unknown_volume
    FROM used GROUP BY ALL)
SELECT *, sum(buy_volume) OVER so_far / nullif(sum(buy_volume + sell_volume) OVER so_far, 0)
    AS running_buy_share
FROM minutes WINDOW so_far AS (PARTITION BY symbol ORDER BY window_start)
"""


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traded volume per symbol and day into price buckets about 0.1% wide."""
    return trade_flow.volume_profile(read_dataset(spark, data_dir, "trades"))


VOLUME_PROFILE_SQL = f"""
WITH {sql.POSITIVE_TRADES},
bands AS (
    SELECT symbol, {sql.date_sql("event_ts")} AS trade_date,
        floor(1000 * ln(price))::INT AS band_no,
        min(price) AS low_price, max(price) AS high_price, sum(trade_size) AS volume,
        count(*) AS trade_count
    FROM used GROUP BY ALL)
SELECT *, volume / sum(volume) OVER (PARTITION BY symbol, trade_date) AS volume_share FROM bands
"""


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate trade size quantiles for each symbol."""
    return trade_flow.size_quantiles(read_dataset(spark, data_dir, "trades"))


def stream_sliding_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream per-symbol ticker statistics over a five-minute window that slides every minute."""
    return track_sliding_ticker(
        spark, get_dataset_path(data_dir, "trades"), make_temp_path(spark, "ticker")
    )


STREAM_SLIDING_TICKER_SQL = f"""
WITH {sql.POSITIVE_TRADES}
SELECT symbol, {sql.floor_sql("event_ts", 60000)} - 60000 * back AS window_start, {sql.OHLCV_FROM_TRADES},
    sum(price * trade_size) / sum(trade_size) AS vwap, count(*) AS trade_count
FROM used, range(5) steps(back) GROUP BY ALL
"""


def stream_trade_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts in the stream: sessions of at least ten trades with no gap over one second."""
    return track_bursts(
        spark, get_dataset_path(data_dir, "trades"), make_temp_path(spark, "bursts")
    )


STREAM_TRADE_BURSTS_SQL = f"""
WITH {sql.POSITIVE_TRADES},
gaps AS (
    SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY symbol ORDER BY event_ts) AS gap
    FROM used),
runs AS (
    SELECT *, count(*) FILTER (gap > 1000) OVER (PARTITION BY symbol ORDER BY event_ts) AS run_no
    FROM gaps)
SELECT symbol, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS trade_count,
    sum(trade_size) AS volume, min(price) AS low_price, max(price) AS high_price
FROM runs GROUP BY symbol, run_no HAVING count(*) >= 10
"""


def rolling_24h_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 24-hour change, high, low and volume for each symbol and hour."""
    return market.rolling_ticker(read_archived_candles(spark, data_dir))


ROLLING_24H_TICKER_SQL = f"""
WITH {sql.CANDLES}
SELECT symbol, window_start, close_price AS last_price, max(high_price) OVER span AS high_24h,
    min(low_price) OVER span AS low_24h, sum(volume) OVER span AS volume_24h,
    count(*) OVER span AS candle_count,
    CASE WHEN close_price > 0 AND first(open_price) OVER span > 0
        THEN close_price / first(open_price) OVER span - 1 END AS change_ratio
FROM candles WHERE interval_label = '1h'
WINDOW span AS ({sql.SERIES_WINDOW_SPEC} RANGE 86399999 PRECEDING)
"""


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each day."""
    return market.top_movers(read_archived_candles(spark, data_dir))


TOP_MOVERS_SQL = f"""
WITH {_PRICED_HOURS},
moves AS (
    SELECT symbol, {sql.date_sql("window_start")} AS candle_date,
        arg_max(close_price, window_start) / arg_min(open_price, window_start) - 1 AS change_ratio
    FROM hours GROUP BY ALL)
SELECT candle_date, CASE WHEN change_ratio > 0 THEN 'gainers' ELSE 'losers' END AS board,
    (row_number() OVER (
        PARTITION BY candle_date, board ORDER BY abs(change_ratio) DESC, symbol))::INT
        AS mover_rank,
    symbol, change_ratio
FROM moves WHERE change_ratio <> 0 QUALIFY mover_rank <= 10
"""


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly advance/decline counts and an equal-weighted market index."""
    return market.market_breadth(read_archived_candles(spark, data_dir))


MARKET_BREADTH_SQL = f"""
WITH {_PRICED_HOURS},
breadth AS (
    SELECT window_start, count(*) FILTER (close_price >= open_price) AS up_count,
        count(*) FILTER (close_price < open_price) AS down_count,
        avg(close_price / open_price) AS mean_growth
    FROM hours WHERE window_start % 3600000 = 0 GROUP BY ALL)
SELECT *, 100 * product(mean_growth) OVER (ORDER BY window_start) AS index_level FROM breadth
"""


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realized volatility from its 1m log returns."""
    return market.realized_volatility(read_archived_candles(spark, data_dir))


REALIZED_VOLATILITY_SQL = f"""
WITH {sql.CANDLES},
minutes AS (SELECT * FROM candles WHERE interval_label = '1m' AND close_price > 0),
moves AS (
    SELECT b.symbol, b.window_start, ln(b.close_price / a.close_price) AS move
    FROM minutes a JOIN minutes b
        ON a.symbol = b.symbol AND a.window_start + 60000 = b.window_start)
SELECT symbol, {sql.date_sql("window_start")} AS candle_date, count(*) AS return_count,
    sqrt(sum(move * move)) AS volatility, max(abs(move)) AS largest_move
FROM moves GROUP BY ALL
"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum drawdown of each series, with its peak, trough and recovery times."""
    return market.max_drawdown(read_archived_series(spark, data_dir))


MAX_DRAWDOWN_SQL = f"""
WITH {sql.CANDLES},
falls AS (
    SELECT *, max(close_price) OVER ({sql.SERIES_WINDOW_SPEC}) AS peak,
        1 - close_price / peak AS drawdown
    FROM candles WHERE close_price > 0),
worst AS (
    SELECT * FROM falls QUALIFY row_number() OVER (
        PARTITION BY symbol, interval_label ORDER BY drawdown DESC, window_start) = 1)
SELECT w.symbol, w.interval_label, w.drawdown,
    min(c.window_start) FILTER (c.close_price = w.peak) AS peak_start,
    CASE WHEN w.drawdown > 0 THEN w.window_start END AS trough_start,
    min(c.window_start) FILTER (c.window_start > w.window_start AND c.close_price >= w.peak)
        AS recovery_start
FROM worst w
LEFT JOIN falls c ON c.symbol = w.symbol AND c.interval_label = w.interval_label AND w.drawdown > 0
GROUP BY ALL
"""


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's top five peers by correlation of hourly returns."""
    return correlation.correlated_peers(read_archived_candles(spark, data_dir))


CORRELATED_PEERS_SQL = f"""
WITH {_CORRELATIONS}
SELECT symbol,
    (row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 9) DESC, peer_symbol))::INT
        AS peer_rank,
    peer_symbol, correlation, shared_hours
FROM pairs QUALIFY peer_rank <= 5
"""


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into the connected components of the graph of highly correlated pairs."""
    return correlation.cluster_by_correlation(read_archived_candles(spark, data_dir))


CORRELATION_CLUSTERS_SQL = f"""
WITH RECURSIVE {_CORRELATIONS},
links AS MATERIALIZED (SELECT symbol, peer_symbol FROM pairs WHERE round(correlation, 9) >= 0.7),
reached AS (
    SELECT DISTINCT symbol, symbol AS member FROM moves
    UNION SELECT r.symbol, peer_symbol FROM reached r JOIN links ON links.symbol = member),
clusters AS (SELECT symbol, min(member) AS cluster_symbol, count(*) AS cluster_size FROM reached
    GROUP BY symbol)
SELECT *, (SELECT count(*) FROM links WHERE links.symbol = clusters.symbol) AS link_count
FROM clusters
"""
