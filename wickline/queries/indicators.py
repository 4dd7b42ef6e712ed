"""Queries for technical indicators."""

from pyspark.sql import DataFrame, SparkSession

from wickline.jobs.backtests import backtest_strategy
from wickline.jobs.indicator_table import build_indicator_table
from wickline.operators import indicators
from wickline.operators.watchlists import with_watcher_counts
from wickline.queries import sql_parts as sql
from wickline.queries.inputs import read_archived_series
from wickline.session import make_temp_path
from wickline.sources.files import get_dataset_path, read_dataset
from wickline.streaming import indicators as live_indicators

_NUMBERED = f"""numbered AS MATERIALIZED (
    SELECT *, row_number() OVER series AS n, lag(close_price) OVER series AS previous_close
    FROM candles WINDOW series AS ({sql.SERIES_WINDOW_SPEC}))"""

# Recursive CTE step: join the previous state ``s`` to the next candle ``c`` in the same series.
_STEP = """JOIN numbered c
        ON c.symbol = s.symbol AND c.interval_label = s.interval_label AND c.n = s.n + 1"""

_INDICATORS = f"""{_NUMBERED},
averages AS (
    SELECT symbol, interval_label, n, 0::DOUBLE AS gain, 0::DOUBLE AS loss,
        close_price AS fast, close_price AS slow, 0::DOUBLE AS signal_line
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT symbol, interval_label, n,
        CASE WHEN n <= 15 THEN gain + rise / 14 ELSE (13 * gain + rise) / 14 END,
        CASE WHEN n <= 15 THEN loss + fall / 14 ELSE (13 * loss + fall) / 14 END,
        fast, slow, signal_line + (fast - slow - signal_line) * 2 / 10
    FROM (
        SELECT c.symbol, c.interval_label, c.n, gain, loss, signal_line,
            greatest(close_price - previous_close, 0) AS rise,
            greatest(previous_close - close_price, 0) AS fall,
            s.fast + (close_price - s.fast) * 2 / 13 AS fast,
            s.slow + (close_price - s.slow) * 2 / 27 AS slow
        FROM averages s {_STEP})),
indicators AS (
    SELECT {sql.CANDLE_KEY}, close_price,
        CASE WHEN n < 15 THEN NULL WHEN gain + loss = 0 THEN 50
            ELSE 100 * gain / (gain + loss) END AS rsi,
        fast - slow AS macd_line, signal_line,
        CASE WHEN n >= 20 THEN avg(close_price) OVER last_20 END AS middle_band,
        2 * stddev_pop(close_price) OVER last_20 AS margin
    FROM numbered JOIN averages USING (symbol, interval_label, n)
    WINDOW last_20 AS ({sql.SERIES_WINDOW_SPEC} ROWS 19 PRECEDING))"""

_BANDS = "middle_band + margin AS upper_band, middle_band - margin AS lower_band"


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-period relative strength index (RSI) for each candle series."""
    return indicators.rsi(read_archived_series(spark, data_dir))


RSI_SQL = f"""
WITH RECURSIVE {sql.CANDLES}, {_INDICATORS}
SELECT {sql.CANDLE_KEY}, close_price, rsi FROM indicators
"""


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MACD (12, 26, 9) with its signal line and histogram for each candle series."""
    return indicators.macd(read_archived_series(spark, data_dir))


MACD_SQL = f"""
WITH RECURSIVE {sql.CANDLES}, {_INDICATORS}
SELECT {sql.CANDLE_KEY}, close_price, macd_line, signal_line, macd_line - signal_line AS histogram
FROM indicators
"""


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands (20, 2) for each candle series."""
    return indicators.bollinger_bands(read_archived_series(spark, data_dir))


BOLLINGER_BANDS_SQL = f"""
WITH RECURSIVE {sql.CANDLES}, {_INDICATORS}
SELECT {sql.CANDLE_KEY}, close_price, middle_band, {_BANDS} FROM indicators
"""


def indicator_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store a table of close prices, RSI, MACD and Bollinger Bands from trades."""
    trades_path = get_dataset_path(data_dir, "trades")
    return build_indicator_table(
        spark, trades_path, make_temp_path(spark, "indicators")
    )


INDICATOR_TABLE_JOB_SQL = f"""
WITH RECURSIVE {sql.FINITE_TRADES}, {sql.WINDOWED_TRADES},
candles AS (SELECT {sql.CANDLE_KEY}, arg_max(price, seq) AS close_price FROM windowed GROUP BY ALL),
{_INDICATORS}
SELECT {sql.CANDLE_KEY}, close_price, rsi, macd_line, signal_line, {_BANDS} FROM indicators
"""


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit RSI, MACD and Bollinger Bands as candles arrive; emitted rows are never updated."""
    archive_path = get_dataset_path(data_dir, "candle_archive")
    return live_indicators.stream_indicators(
        spark, archive_path, make_temp_path(spark, "live-indicators")
    )


STREAM_INDICATORS_SQL = f"""
WITH RECURSIVE candles AS (
    SELECT * FROM candle_archive WHERE {sql.ALL_FINITE}
    QUALIFY coalesce(window_start > max(window_start) OVER (
        PARTITION BY symbol, interval_label ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)),
{_INDICATORS}
SELECT {sql.CANDLE_KEY}, close_price, rsi, macd_line, signal_line, {_BANDS} FROM indicators
"""


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple, exponential and volume-weighted moving averages for each candle series."""
    return indicators.moving_averages(read_archived_series(spark, data_dir))


MOVING_AVERAGES_SQL = f"""
WITH RECURSIVE {sql.CANDLES}, {_NUMBERED},
smoothed AS (
    SELECT symbol, interval_label, n, close_price AS ema_200 FROM numbered WHERE n = 1
    UNION ALL
    SELECT c.symbol, c.interval_label, c.n, ema_200 + (close_price - ema_200) * 2 / 201
    FROM smoothed s {_STEP})
SELECT {sql.CANDLE_KEY},
    CASE WHEN n >= 50 THEN avg(close_price) OVER (series ROWS 49 PRECEDING) END AS sma_50,
    CASE WHEN n >= 200 THEN avg(close_price) OVER (series ROWS 199 PRECEDING) END AS sma_200,
    ema_200,
    CASE WHEN n >= 20 THEN sum(close_price * greatest(volume, 0)) OVER (series ROWS 19 PRECEDING)
        / nullif(sum(greatest(volume, 0)) OVER (series ROWS 19 PRECEDING), 0) END AS vwma_20
FROM numbered JOIN smoothed USING (symbol, interval_label, n)
WINDOW series AS ({sql.SERIES_WINDOW_SPEC})
"""


def average_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-period average true range (ATR) for each candle series."""
    return indicators.average_true_range(read_archived_series(spark, data_dir))


AVERAGE_TRUE_RANGE_SQL = f"""
WITH RECURSIVE {sql.CANDLES}, {_NUMBERED},
ranges AS (
    SELECT {sql.CANDLE_KEY}, n, high_price - low_price AS true_range, true_range / 14 AS level
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT c.symbol, c.interval_label, c.window_start, c.n,
        greatest(high_price - low_price, abs(high_price - previous_close),
            abs(low_price - previous_close)) AS widest,
        CASE WHEN c.n <= 14 THEN level + widest / 14 ELSE (13 * level + widest) / 14 END
    FROM ranges s {_STEP})
SELECT {sql.CANDLE_KEY}, true_range, CASE WHEN n >= 14 THEN level END AS atr FROM ranges
"""


def stochastic_oscillator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stochastic oscillator (14, 3): the close relative to the recent price range."""
    return indicators.stochastic_oscillator(read_archived_series(spark, data_dir))


STOCHASTIC_OSCILLATOR_SQL = f"""
WITH {sql.CANDLES}, {_NUMBERED},
placed AS (
    SELECT *, max(high_price) OVER last_14 AS top, min(low_price) OVER last_14 AS bottom,
        CASE WHEN n < 14 THEN NULL WHEN top <= bottom THEN 50
            ELSE 100 * (close_price - bottom) / (top - bottom) END AS percent_k
    FROM numbered WINDOW last_14 AS ({sql.SERIES_WINDOW_SPEC} ROWS 13 PRECEDING))
SELECT {sql.CANDLE_KEY}, percent_k,
    CASE WHEN n >= 16 THEN avg(percent_k) OVER ({sql.SERIES_WINDOW_SPEC} ROWS 2 PRECEDING) END
        AS percent_d
FROM placed
"""


def on_balance_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-balance volume per series: a running sum of volume signed by the close change."""
    return indicators.on_balance_volume(read_archived_series(spark, data_dir))


ON_BALANCE_VOLUME_SQL = f"""
WITH {sql.CANDLES}, {_NUMBERED},
signed AS (
    SELECT *, coalesce(sign(close_price - previous_close), 0)::INT AS move_sign FROM numbered)
SELECT {sql.CANDLE_KEY}, move_sign, sum(move_sign * volume) OVER ({sql.SERIES_WINDOW_SPEC}) AS obv
FROM signed
"""


def heikin_ashi_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed Heikin-Ashi candles for each series."""
    return indicators.heikin_ashi(read_archived_series(spark, data_dir))


HEIKIN_ASHI_CANDLES_SQL = f"""
WITH RECURSIVE {sql.CANDLES}, {_NUMBERED},
bodies AS (
    SELECT symbol, interval_label, n, (open_price + close_price) / 2 AS ha_open,
        (open_price + high_price + low_price + close_price) / 4 AS ha_close
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT c.symbol, c.interval_label, c.n, (ha_open + ha_close) / 2,
        (open_price + high_price + low_price + close_price) / 4
    FROM bodies s {_STEP})
SELECT {sql.CANDLE_KEY}, ha_open, greatest(high_price, ha_open, ha_close) AS ha_high,
    least(low_price, ha_open, ha_close) AS ha_low, ha_close
FROM numbered JOIN bodies USING (symbol, interval_label, n)
"""


def rsi_signal_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RSI crossings into overbought or oversold, with their 10-candle forward returns."""
    return indicators.rsi_signals(read_archived_series(spark, data_dir))


RSI_SIGNAL_RETURNS_SQL = f"""
WITH zoned AS (
    SELECT *, CASE WHEN round(rsi, 6) > 70 THEN 'overbought' WHEN round(rsi, 6) < 30 THEN 'oversold'
            WHEN rsi NOTNULL THEN 'neutral' END AS signal_kind,
        lead(close_price, 10) OVER ({sql.SERIES_WINDOW_SPEC}) AS later_close
    FROM ({RSI_SQL}))
SELECT {sql.CANDLE_KEY}, signal_kind, rsi,
    CASE WHEN close_price > 0 AND later_close > 0 THEN later_close / close_price - 1 END
        AS forward_return
FROM zoned
QUALIFY signal_kind <> 'neutral' AND signal_kind <> lag(signal_kind) OVER ({sql.SERIES_WINDOW_SPEC})
"""


def indicator_screener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag symbols that are overbought or oversold on both 1m and 1h, and add watcher counts."""
    screened_df = indicators.screen_rsi(
        read_archived_series(spark, data_dir, "1m", "1h")
    )
    return with_watcher_counts(screened_df, read_dataset(spark, data_dir, "watchlists"))


INDICATOR_SCREENER_SQL = f"""
WITH latest AS (
    SELECT symbol, last(rsi ORDER BY window_start) FILTER (interval_label = '1m') AS rsi_1m,
        last(rsi ORDER BY window_start) FILTER (interval_label = '1h') AS rsi_1h
    FROM ({RSI_SQL}) WHERE interval_label IN ('1m', '1h') GROUP BY symbol)
SELECT *,
    CASE WHEN rsi_1m ISNULL OR rsi_1h ISNULL THEN 'unknown'
        WHEN round(rsi_1m, 6) > 70 AND round(rsi_1h, 6) > 70 THEN 'overbought'
        WHEN round(rsi_1m, 6) < 30 AND round(rsi_1h, 6) < 30 THEN 'oversold'
        ELSE 'neutral' END AS verdict,
    (SELECT count(DISTINCT user_id) FROM watchlists w WHERE w.symbol = latest.symbol)
        AS watcher_count
FROM latest
"""


def strategy_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a MACD trend strategy over a period grid with a chronological train/test split."""
    archive_path = get_dataset_path(data_dir, "candle_archive")
    return backtest_strategy(spark, archive_path, make_temp_path(spark, "backtest"))


STRATEGY_BACKTEST_JOB_SQL = f"""
WITH RECURSIVE {sql.CANDLES},
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER ({sql.SERIES_WINDOW_SPEC}) AS n,
        n <= 3 * count(*) OVER (PARTITION BY symbol, interval_label) // 4 AS is_training
    FROM candles WHERE close_price > 0),
steps AS (
    SELECT symbol, interval_label, fast_period, slow_period, n, is_training, close_price,
        close_price AS fast, close_price AS slow
    FROM numbered, (VALUES (6), (12), (24)) f(fast_period),
        (VALUES (26), (52), (104)) s(slow_period)
    WHERE n = 1
    UNION ALL
    SELECT c.symbol, c.interval_label, fast_period, slow_period, c.n, c.is_training, c.close_price,
        fast + (c.close_price - fast) * 2 / (fast_period + 1),
        slow + (c.close_price - slow) * 2 / (slow_period + 1)
    FROM steps s {_STEP}),
gains AS (
    SELECT *, (fast - slow > 1e-9 * close_price)::INT AS holds,
        holds <> lag(holds) OVER run AS switches,
        lag(holds) OVER run * ln(close_price / lag(close_price) OVER run) - 0.001 * switches::INT
            AS gain
    FROM steps
    WINDOW run AS (PARTITION BY symbol, interval_label, fast_period, slow_period ORDER BY n)),
totals AS (
    SELECT symbol, interval_label, fast_period, slow_period,
        count(*) FILTER (switches) AS switch_count,
        coalesce(sum(gain) FILTER (is_training), 0) AS train_gain,
        coalesce(sum(gain) FILTER (NOT is_training), 0) AS test_gain
    FROM gains GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY symbol, interval_label
    ORDER BY round(train_gain, 9) DESC, fast_period, slow_period) = 1 AS is_chosen
FROM totals
"""
