"""Queries that move data between feed frames, message logs and typed tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_millis

from wickline.functions.names import CANDLE_TOPIC_PREFIX, TRADE_TOPIC_PREFIX
from wickline.jobs import logs
from wickline.operators import feed_health, messages
from wickline.queries import sql_parts as sql
from wickline.session import make_temp_path
from wickline.sources.files import get_dataset_path, read_dataset, ensure_min_partitions
from wickline.streaming.ingest import ingest_frames
from wickline.streaming.kafka import relay_log
from wickline.streaming.live import tail_candles

TAIL_START = datetime(2025, 3, 18, 12, tzinfo=UTC)


def ingest_frames_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest feed frames for subscribed symbols into a trade log with one topic per symbol."""
    subscriptions_df = read_dataset(spark, data_dir, "subscriptions")
    frames_path = get_dataset_path(data_dir, "feed_frames")
    output_path = make_temp_path(spark, "ingest")
    return ingest_frames(spark, frames_path, output_path, subscriptions_df).drop(
        "logged_at"
    )


def decode_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the trade log into a typed table, quarantining invalid messages."""
    log_path = get_dataset_path(data_dir, "trade_log")
    return logs.decode_trade_log(
        spark, log_path, make_temp_path(spark, "decoded-trades")
    )


DECODE_TRADES_SQL = f"WITH {sql.LOGGED_EVENTS}, {sql.DECODED_TRADES} SELECT * FROM used"


def trade_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return undecodable trade messages with their rejection reason and first invalid key."""
    log_df = ensure_min_partitions(read_dataset(spark, data_dir, "trade_log"))
    return messages.filter_rejected_messages(messages.parse_trades(log_df))


TRADE_REJECTS_SQL = f"""
WITH {sql.LOGGED_EVENTS},
checked AS (
    SELECT *, coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
        CASE WHEN symbol ISNULL THEN 's' WHEN price ISNULL THEN 'p'
            WHEN trade_size ISNULL THEN 'q' WHEN event_ts ISNULL THEN 'E' END AS failed
    FROM events)
SELECT seq, topic,
    CASE WHEN NOT is_object THEN 'not_an_object'
        WHEN coalesce(json_type(doc, '$.' || failed), 'NULL') = 'NULL' THEN 'missing'
        ELSE 'bad_value' END AS reason,
    CASE WHEN is_object THEN failed END AS bad_key, payload
FROM checked WHERE failed NOTNULL
"""


def decode_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full candle log into a typed table, quarantining invalid messages."""
    log_path = get_dataset_path(data_dir, "candle_log")
    return logs.decode_candle_log(
        spark, log_path, make_temp_path(spark, "decoded-candles")
    )


DECODE_CANDLES_SQL = (
    f"WITH {sql.MESSAGES} SELECT * EXCLUDE (topic, logged_at) FROM messages"
)


def publish_candle_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish archived candles as messages with 32-bit OHLCV values, one topic per interval."""
    archive_path = get_dataset_path(data_dir, "candle_archive")
    return logs.publish_candles(
        spark, archive_path, make_temp_path(spark, "published")
    ).drop("logged_at")


def ordered_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the trade log through Kafka-format records, preserving per-topic order."""
    relayed_df = relay_log(
        spark, get_dataset_path(data_dir, "trade_log"), make_temp_path(spark, "relay")
    )
    return relayed_df.select(
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("record_offset"),
        "msg_key",
        "payload",
        unix_millis("logged_at").alias("logged_ms"),
        col("seq").alias("landed_seq"),
    )


ORDERED_PUBLISH_JOB_SQL = f"""
WITH sent AS (
    SELECT topic, 0 AS partition_no, row_number() OVER in_topic - 1 AS record_offset, msg_key,
        payload, {sql.floor_sql("epoch_us(logged_at)", 1000)} // 1000 AS logged_ms,
        max(logged_ms) OVER in_topic AS steady_ms
    FROM trade_log WHERE topic ^@ 'trades.' WINDOW in_topic AS (PARTITION BY topic ORDER BY seq))
SELECT * EXCLUDE (steady_ms),
    row_number() OVER (ORDER BY steady_ms, topic, record_offset) AS landed_seq
FROM sent
"""


def live_tail_job(
    spark: SparkSession, data_dir: str, start: datetime = TAIL_START
) -> DataFrame:
    """Tail the candle log, forwarding every candle published at or after ``start``."""
    log_path = get_dataset_path(data_dir, "candle_log")
    return tail_candles(spark, log_path, make_temp_path(spark, "tail"), start)


LIVE_TAIL_JOB_SQL = f"""
WITH {sql.MESSAGES}
SELECT * EXCLUDE (topic, logged_at) FROM messages
WHERE topic IN ('candles.1s', 'candles.1m', 'candles.1h') AND logged_at >= '2025-03-18 12:00:00'
"""


def topic_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trade and candle log topics with their sizes and whether the jobs select them."""

    def summarize_log(log_name: str, prefix: str) -> DataFrame:
        summary_df = feed_health.topic_catalog(
            read_dataset(spark, data_dir, log_name), prefix
        )
        return summary_df.select(lit(log_name).alias("log_name"), "*")

    return summarize_log("trade_log", TRADE_TOPIC_PREFIX).union(
        summarize_log("candle_log", CANDLE_TOPIC_PREFIX)
    )


TOPIC_CATALOG_SQL = """
WITH logged AS (
    SELECT 'trade_log' AS log_name, 'trades.' AS wanted, seq, topic, payload FROM trade_log
    UNION ALL SELECT 'candle_log', 'candles.', seq, topic, payload FROM candle_log)
SELECT log_name, topic, topic ^@ wanted AS is_selected,
    CASE WHEN topic ^@ wanted THEN topic[length(wanted) + 1:] END AS suffix,
    count(*) AS message_count, sum(coalesce(strlen(payload), 0))::BIGINT AS payload_bytes,
    min(seq) AS first_seq, max(seq) AS last_seq
FROM logged GROUP BY ALL
"""


def subscription_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile subscriptions with the feed to find idle subscriptions and unsubscribed symbols."""
    frames_df = ensure_min_partitions(read_dataset(spark, data_dir, "feed_frames"))
    return feed_health.subscription_coverage(
        read_dataset(spark, data_dir, "subscriptions"), frames_df
    )


SUBSCRIPTION_COVERAGE_SQL = f"""
WITH {sql.FRAMED_EVENTS},
asked AS (SELECT lower(symbol) AS name, count(*) AS entries FROM subscriptions GROUP BY ALL),
sent AS (
    SELECT lower(symbol) AS name, count(*) AS frames, max(seq) AS last_seq
    FROM events WHERE symbol NOTNULL GROUP BY ALL)
SELECT name || '@trade' AS stream_name, coalesce(entries, 0) AS entry_count,
    coalesce(frames, 0) AS frame_count, last_seq
FROM asked FULL JOIN sent USING (name)
"""
