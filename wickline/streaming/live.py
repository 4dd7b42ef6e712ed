"""Candle log consumers that maintain the live user-facing views."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number, unix_millis

from wickline import schemas
from wickline.functions.clock import utc_date
from wickline.functions.intervals import CHART_CANDLES, INTERVALS
from wickline.functions.names import DEFAULT_PARTITION_NAME
from wickline.operators import audience
from wickline.operators.candles import filter_by_intervals
from wickline.operators.charts import upsert_view
from wickline.operators.messages import filter_live_topics, parse_candles
from wickline.operators.store import align_fields
from wickline.plans.ranking import top_n
from wickline.schemas import CANDLE_KEY, MEASURES, SERIES_KEY
from wickline.session import cached
from wickline.sources.tables import AppendTable, PartitionedTable, read_current
from wickline.streaming.runner import LogSource, TriggerConfig, for_each_decoded_batch

LIVE_VIEW_SCHEMA = f"{schemas.KEY_COLUMNS}, {schemas.MEASURE_COLUMNS}, seq bigint"
DELIVERIES_SCHEMA = (
    "session_id bigint, sent_count bigint, shown_count bigint, last_shown_seq bigint, "
    "closed_date date"
)

_OPEN_SESSIONS_PARTITION = (DEFAULT_PARTITION_NAME,)


def tail_candles(
    spark: SparkSession,
    log: str,
    output: str,
    start: datetime,
    intervals: Sequence[str] = INTERVALS,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Forward every candle logged at or after ``start``, without replaying older ones.

    Appends to ``feed`` and ``rejects`` under ``output``. A naive ``start`` is interpreted as UTC.
    """
    feed = AppendTable(spark, f"{output}/feed", schemas.CANDLE_ARCHIVE)
    cutoff = start if start.tzinfo else start.replace(tzinfo=UTC)

    def parse_batch(batch_df: DataFrame) -> DataFrame:
        return parse_candles(
            filter_live_topics(
                batch_df.where(col("logged_at") >= lit(cutoff)), intervals
            )
        )

    for_each_decoded_batch(
        LogSource(spark, log, schemas.CANDLE_LOG),
        parse_batch,
        feed.append,
        output,
        pace,
    )
    return feed.read()


def maintain_charts(
    spark: SparkSession,
    store: str,
    log: str,
    output: str,
    view_size: int = CHART_CANDLES,
    intervals: Sequence[str] = INTERVALS,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the latest candles for each chart using last-write-wins upserts.

    Writes ``view`` and ``rejects`` under ``output``. The first run bootstraps the view from the
    store. Each batch rewrites only the buckets containing its series.
    """
    view = PartitionedTable(
        spark, f"{output}/view", LIVE_VIEW_SCHEMA, bucket_by=SERIES_KEY
    )
    if not view.numbers():
        samples = filter_by_intervals(
            read_current(spark, store, schemas.FIELD_SAMPLES), *intervals
        )
        snapshot = top_n(
            align_fields(samples), SERIES_KEY, [desc("window_start")], view_size
        )
        view.replace_splits(snapshot.withColumn("seq", lit(None).cast("bigint")))

    def upsert_batch(candles: DataFrame, batch_no: int) -> None:
        updates_df = filter_by_intervals(candles, *intervals)
        view.merge(
            updates_df,
            lambda existing_df: upsert_view(existing_df, updates_df, view_size),
            batch_no,
        )

    for_each_decoded_batch(
        LogSource(spark, log, schemas.CANDLE_LOG),
        parse_candles,
        upsert_batch,
        output,
        pace,
    )

    # Each window partition contains at most ``view_size`` candles.
    point_no = row_number().over(
        Window.partitionBy(*SERIES_KEY).orderBy("window_start")
    )
    is_live = col("seq").isNotNull()
    return view.read().select(
        *CANDLE_KEY, point_no.alias("point_no"), *MEASURES, is_live.alias("is_live")
    )


def count_deliveries(
    spark: SparkSession,
    log: str,
    sessions: str,
    output: str,
    intervals: Sequence[str] = INTERVALS,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Count the candles sent to each chart session and how many it could display.

    Writes ``deliveries`` and ``rejects`` under ``output``. Sessions are reloaded for every batch.
    Totals are partitioned by session close date, so historical partitions are never rewritten.
    """
    totals = PartitionedTable(
        spark, f"{output}/deliveries", DELIVERIES_SCHEMA, split_by=["closed_date"]
    )

    def update_totals(candles: DataFrame, batch_no: int) -> None:
        sessions_df = read_current(spark, sessions, schemas.CHART_SESSIONS)
        active_sessions = audience.filter_overlapping_sessions(sessions_df, candles)
        close_dates = active_sessions.select(
            "session_id", utc_date(unix_millis("closed_at")).alias("closed_date")
        )
        # Sessions closed since the last batch must be removed from the open sessions partition.
        affected_partitions = totals.splits_of(close_dates) | {_OPEN_SESSIONS_PARTITION}
        existing_df = totals.read(before=batch_no, splits=affected_partitions)
        with cached(
            audience.build_delivery_timeline(candles, active_sessions, intervals)
        ) as timeline:
            merged_df = audience.merge_deliveries(
                existing_df,
                close_dates,
                audience.summarize_session_deliveries(timeline),
            )
            totals.replace_splits(merged_df, batch_no, affected_partitions)

    def parse_batch(batch_df: DataFrame) -> DataFrame:
        return parse_candles(filter_live_topics(batch_df, intervals))

    for_each_decoded_batch(
        LogSource(spark, log, schemas.CANDLE_LOG),
        parse_batch,
        update_totals,
        output,
        pace,
    )
    all_session_ids = read_current(spark, sessions, schemas.CHART_SESSIONS).select(
        "session_id"
    )
    return audience.merge_deliveries(totals.read().drop("closed_date"), all_session_ids)
