"""Queries that provide data for candlestick charts."""

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.intervals import CHART_INTERVAL
from wickline.operators import charts
from wickline.queries import sql_parts as sql
from wickline.queries.inputs import read_archived_series
from wickline.session import make_temp_path
from wickline.sources.files import get_dataset_path, read_dataset
from wickline.streaming.live import maintain_charts


def live_chart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert live candles into the stored snapshot and return the latest 150 per chart."""
    snapshot_path = get_dataset_path(data_dir, "field_samples")
    log_path = get_dataset_path(data_dir, "candle_log")
    return maintain_charts(
        spark, snapshot_path, log_path, make_temp_path(spark, "charts")
    )


LIVE_CHART_JOB_SQL = f"""
WITH {sql.MESSAGES}, {sql.ALIGNED_CANDLES},
winners AS (
    SELECT * FROM (SELECT * FROM aligned UNION ALL BY NAME SELECT * FROM messages)
    WHERE interval_label IN ('1s', '1m', '1h')
    QUALIFY row_number() OVER (PARTITION BY {sql.CANDLE_KEY} ORDER BY seq DESC NULLS LAST) = 1),
kept AS (SELECT * FROM winners QUALIFY row_number() OVER ({sql.SERIES_WINDOW_SPEC} DESC) <= 150)
SELECT {sql.CANDLE_KEY}, (row_number() OVER ({sql.SERIES_WINDOW_SPEC}))::INT AS point_no,
    {sql.MEASURES}, seq NOTNULL AS is_live
FROM kept
"""


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's 1m candles as numbered chart points with an up/down direction."""
    series = read_archived_series(spark, data_dir, CHART_INTERVAL)
    return charts.build_chart_points(series).drop("interval_label")


CHART_SERIES_SQL = f"""
WITH {sql.CANDLES}
SELECT symbol, row_number() OVER ({sql.SERIES_WINDOW_SPEC}) AS point_no,
    {sql.floor_sql("window_start", 1000)} // 1000 AS time_s, {sql.PRICES},
    CASE WHEN close_price >= open_price THEN 'up' ELSE 'down' END AS direction
FROM candles WHERE interval_label = '1m'
"""


def chart_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series to at most 150 candles for a zoomed-out chart."""
    return charts.downsample_series(read_archived_series(spark, data_dir))


CHART_OVERVIEW_SQL = f"""
WITH {sql.CANDLES},
numbered AS (
    SELECT *, row_number() OVER ({sql.SERIES_WINDOW_SPEC}) - 1 AS i,
        count(*) OVER (PARTITION BY symbol, interval_label) AS n
    FROM candles)
SELECT symbol, interval_label, (CASE WHEN n <= 150 THEN i ELSE 150 * i // n END)::INT AS bucket_no,
    min(window_start) AS first_start, max(window_start) AS last_start,
    {sql.OHLCV_FROM_CANDLES}, count(*) AS candle_count
FROM numbered c GROUP BY ALL
"""


def crosshair_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the candle starting exactly at each crosshair time, with the viewer's local time."""
    probes_df = read_dataset(spark, data_dir, "crosshair_probes")
    return charts.exact_lookup(
        probes_df, read_dataset(spark, data_dir, "candle_archive")
    )


CROSSHAIR_LOOKUP_SQL = f"""
WITH {sql.CANDLES}
SELECT probe_id, window_start NOTNULL AS is_found, window_start,
    strftime(epoch_ms(window_start + 60000::BIGINT * coalesce(utc_offset_min, 0)),
        '%Y-%m-%d %H:%M:%S')
        AS local_text,
    {sql.MEASURES}
FROM (SELECT DISTINCT * FROM crosshair_probes) p
LEFT JOIN candles c ON c.symbol = p.symbol AND c.interval_label = coalesce(p.interval_label, '1m')
    AND window_start = nullif(time_s, 0) * 1000
"""


def asof_candle_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the latest candle at or before each crosshair time, so gaps still show a price."""
    probes_df = read_dataset(spark, data_dir, "crosshair_probes")
    return charts.asof_lookup(
        probes_df, read_dataset(spark, data_dir, "candle_archive")
    )


ASOF_CANDLE_LOOKUP_SQL = f"""
WITH {sql.CANDLES}
SELECT probe_id, max(c.window_start) AS window_start,
    arg_max(c.close_price, c.window_start) AS close_price,
    min(time_s * 1000 - c.window_start) AS age_ms
FROM crosshair_probes p
LEFT JOIN candles c ON c.symbol = p.symbol AND c.interval_label = coalesce(p.interval_label, '1m')
    AND c.window_start <= time_s * 1000
GROUP BY probe_id
"""
