"""Queries that load, compact and read the serving store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import min_by, upper

from wickline.functions.names import series_key
from wickline.jobs import serving
from wickline.operators import candles, store
from wickline.queries import sql_parts as sql
from wickline.session import make_temp_path
from wickline.sources.files import get_dataset_path, read_dataset
from wickline.streaming.catch_up import catch_up
from wickline.streaming.store import write_history, write_store


def store_writer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the candle log into per-field series (first write wins, 150-interval retention)."""
    log_path = get_dataset_path(data_dir, "candle_log")
    return write_store(spark, log_path, make_temp_path(spark, "store")).drop("seq")


STORE_WRITER_JOB_SQL = f"""
WITH {sql.MESSAGES}, {sql.WIDTHS},
kept AS (
    SELECT * FROM messages JOIN widths USING (interval_label)
    QUALIFY row_number() OVER (PARTITION BY {sql.CANDLE_KEY} ORDER BY seq) = 1
        AND window_start
            >= max(window_start) OVER (PARTITION BY symbol, interval_label) - 150 * width)
SELECT symbol, interval_label, field_name, window_start, sample_value
FROM (SELECT *, {sql.UNPIVOT_TO_SAMPLES} FROM kept)
"""


def frames_to_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process raw frames through the trade log, candle log and store; return the latest candles."""
    subscriptions_df = read_dataset(spark, data_dir, "subscriptions")
    frames_path = get_dataset_path(data_dir, "feed_frames")
    return catch_up(
        spark, frames_path, make_temp_path(spark, "catch-up"), subscriptions_df
    )


FRAMES_TO_STORE_JOB_SQL = f"""
WITH {sql.FRAMED_EVENTS},
used AS (
    SELECT seq, symbol, price, trade_size, event_ts FROM events
    WHERE price NOTNULL AND trade_size NOTNULL AND event_ts NOTNULL
        AND lower(symbol) IN (SELECT lower(symbol) FROM subscriptions)),
{sql.WINDOWED_TRADES},
closed AS (
    SELECT {sql.CANDLE_KEY}, width, {sql.OHLCV_FROM_TRADES}
    FROM windowed WHERE window_end + 100 <= (SELECT max(event_ts) FROM used) GROUP BY ALL)
SELECT * EXCLUDE (width) FROM closed
WINDOW newest_first AS ({sql.SERIES_WINDOW_SPEC} DESC)
QUALIFY window_start >= max(window_start) OVER newest_first - 150 * width
    AND row_number() OVER newest_first <= 150
"""


def history_sink_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retain the latest 500 candle messages and the current candle for each series."""
    log_path = get_dataset_path(data_dir, "candle_log")
    return write_history(spark, log_path, make_temp_path(spark, "history"))


HISTORY_SINK_JOB_SQL = f"""
WITH {sql.MESSAGES},
entries AS (
    SELECT {sql.CANDLE_KEY}, payload, max(seq) AS last_seq
    FROM messages JOIN candle_log USING (seq) GROUP BY ALL)
SELECT symbol, interval_label,
    (row_number() OVER ({sql.SERIES_WINDOW_SPEC} DESC, payload DESC))::INT AS recency_rank,
    window_start, payload,
    last_seq = max(last_seq) OVER (PARTITION BY symbol, interval_label) AS is_current
FROM entries QUALIFY recency_rank <= 500
"""


def history_request_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every history request with the latest candles of its symbols at all intervals."""
    samples_path = get_dataset_path(data_dir, "field_samples")
    requests_path = get_dataset_path(data_dir, "history_requests")
    return serving.answer_requests(
        spark, samples_path, requests_path, make_temp_path(spark, "responses")
    )


HISTORY_REQUEST_JOB_SQL = f"""
WITH {sql.WIDTHS},
asked AS (
    SELECT DISTINCT request_id, symbol, interval_label, coalesce(candle_count, 150) AS wanted
    FROM (SELECT *, unnest(symbols) AS symbol FROM history_requests), widths WHERE symbol NOTNULL),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, interval_label, field_name ORDER BY window_start DESC) AS place
    FROM field_samples WHERE field_name IN {sql.FIELD_NAMES}),
taken AS (
    SELECT request_id, {sql.CANDLE_KEY}, {sql.OHLCV_FROM_SAMPLES}
    FROM asked JOIN ranked USING (symbol, interval_label) WHERE place <= wanted GROUP BY ALL),
listed AS (
    SELECT request_id, symbol, interval_label,
        list(struct_pack(window_start, {sql.MEASURES}) ORDER BY window_start) AS found
    FROM taken GROUP BY ALL)
SELECT request_id, symbol, interval_label, coalesce(found, []) AS candles
FROM asked LEFT JOIN listed USING (request_id, symbol, interval_label)
"""


def rebuild_field_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the per-field series from the archive (first write wins, no retention limit)."""
    archive_path = get_dataset_path(data_dir, "candle_archive")
    samples_df = serving.load_samples(
        spark, archive_path, make_temp_path(spark, "series")
    )
    return samples_df.select(
        series_key().alias("series_key"), "window_start", "sample_value"
    )


REBUILD_FIELD_SERIES_SQL = f"""
WITH firsts AS (
    SELECT * FROM candle_archive WHERE interval_label IN ('1s', '1m', '1h') AND {sql.ALL_FINITE}
    QUALIFY row_number() OVER (PARTITION BY {sql.CANDLE_KEY} ORDER BY seq) = 1)
SELECT concat_ws(':', 'ohlcv', symbol, interval_label, field_name) AS series_key,
    window_start, sample_value
FROM (SELECT *, {sql.UNPIVOT_TO_SAMPLES} FROM firsts)
"""


def align_field_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the store's five per-field series back into candles."""
    return store.align_fields(read_dataset(spark, data_dir, "field_samples"))


ALIGN_FIELD_SERIES_SQL = f"WITH {sql.ALIGNED_CANDLES} SELECT * FROM aligned"


def latest_field_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 150 samples of each stored series, as a reverse range scan would."""
    return store.get_latest_samples(read_dataset(spark, data_dir, "field_samples"))


LATEST_FIELD_SAMPLES_SQL = """
SELECT *, (row_number() OVER (
    PARTITION BY symbol, interval_label, field_name ORDER BY window_start DESC))::INT
    AS recency_rank
FROM field_samples QUALIFY recency_rank <= 150
"""


def symbol_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the store and look up the first configured symbol's chart data without a full scan."""
    output_path = make_temp_path(spark, "lookup")
    serving.import_samples(
        spark, get_dataset_path(data_dir, "field_samples"), output_path
    )
    subscriptions_df = read_dataset(spark, data_dir, "subscriptions")
    (symbol,) = subscriptions_df.agg(upper(min_by("symbol", "entry_id"))).first()
    return serving.look_up_symbol(spark, f"{output_path}/samples", symbol)


SYMBOL_LOOKUP_JOB_SQL = f"""
WITH taken AS (
    SELECT * FROM field_samples
    WHERE symbol = (SELECT upper(arg_min(symbol, entry_id)) FROM subscriptions)
        AND interval_label IN ('1s', '1m', '1h') AND field_name IN {sql.FIELD_NAMES}
    QUALIFY row_number() OVER (
        PARTITION BY interval_label, field_name ORDER BY window_start DESC) <= 150)
SELECT {sql.CANDLE_KEY}, (row_number() OVER ({sql.SERIES_WINDOW_SPEC}))::INT AS point_no,
    {sql.OHLCV_FROM_SAMPLES}
FROM taken GROUP BY {sql.CANDLE_KEY}
"""


def retention_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the store, retaining samples within 150 intervals of each series' latest sample."""
    samples_path = get_dataset_path(data_dir, "field_samples")
    return serving.compact_store(
        spark, samples_path, make_temp_path(spark, "compacted")
    )


RETENTION_COMPACTION_SQL = f"""
WITH {sql.WIDTHS}
SELECT field_samples.* FROM field_samples JOIN widths USING (interval_label)
QUALIFY window_start
    >= max(window_start) OVER (PARTITION BY symbol, interval_label, field_name) - 150 * width
"""


def current_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last candle to arrive in each series, flagged if a later window exists."""
    return candles.get_last_arrived_candles(
        read_dataset(spark, data_dir, "candle_archive")
    )


CURRENT_CANDLES_SQL = f"""
SELECT * EXCLUDE (seq), 'candles:current:' || interval_label || ':' || symbol AS current_key,
    window_start < max(window_start) OVER (PARTITION BY symbol, interval_label) AS is_behind
FROM candle_archive WHERE {sql.ALL_FINITE}
QUALIFY row_number() OVER (PARTITION BY symbol, interval_label ORDER BY seq DESC) = 1
"""
