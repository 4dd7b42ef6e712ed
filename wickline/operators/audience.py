"""Symbol viewership and live feed delivery metrics."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    timestamp_micros,
    unix_micros,
    unix_millis,
    when,
)

from wickline.functions.clock import utc_date
from wickline.functions.intervals import INTERVALS
from wickline.functions.sketches import distinct_sketch
from wickline.plans.ordered import LAST_ROW, OrderedFrame, running_sum
from wickline.plans.range_max import range_maxima

_NEVER = 2**63 - 1
# Channel that carries all messages. Per-symbol channels are named ":<symbol>".
_ALL_SYMBOLS = "*"


def estimate_symbol_viewers(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count views and estimate daily and cumulative distinct viewers per symbol and UTC day."""
    views = (
        requests.select(explode("symbols").alias("symbol"), "user_id", "requested_at")
        .union(sessions.select("symbol", "user_id", "connected_at"))
        .toDF("symbol", "user_id", "viewed_at")
        .dropna(subset=["symbol", "user_id"])
    )
    daily_views = views.groupBy(
        "symbol", utc_date(unix_millis("viewed_at")).alias("view_date")
    ).agg(count("*").alias("view_count"), distinct_sketch("user_id").alias("viewers"))
    # Each partition holds one sketch per day, so popular symbols do not cause skew.
    cumulative_window = Window.partitionBy("symbol").orderBy("view_date")
    return daily_views.select(
        "symbol",
        "view_date",
        "view_count",
        hll_sketch_estimate("viewers").alias("day_viewers"),
        hll_sketch_estimate(hll_union_agg("viewers").over(cumulative_window)).alias(
            "total_viewers"
        ),
    )


def filter_overlapping_sessions(sessions: DataFrame, candles: DataFrame) -> DataFrame:
    """Keep sessions that were open at any time between the first and last message."""
    logged_us = unix_micros("logged_at")
    first_logged_at, last_logged_at = (
        timestamp_micros(lit(time_us).cast("bigint"))
        for time_us in candles.agg(F.min(logged_us), F.max(logged_us)).first()
    )
    closed_at = col("closed_at")
    return sessions.where(
        (col("connected_at") <= last_logged_at)
        & (closed_at.isNull() | (closed_at > first_logged_at))
    )


def build_delivery_timeline(
    candles: DataFrame, sessions: DataFrame, intervals: Sequence[str] = INTERVALS
) -> DataFrame:
    """Union candle messages with session start and end events, and add a running message count.

    There is one timeline for the whole feed and one per symbol. A session's message count is the
    difference between the running counts at its boundaries, which avoids a per-session fan-out.
    """
    symbol_channel = concat(lit(":"), "symbol")
    display_channel = when(col("interval_label").isin(*intervals), symbol_channel)
    messages = candles.select(
        explode(array(lit(_ALL_SYMBOLS), display_channel)).alias("channel"),
        unix_micros("logged_at").alias("time"),
        lit(1).alias("is_message"),
        col("seq").alias("id"),
    )
    connected_us = unix_micros("connected_at")
    closed_us = greatest(connected_us, coalesce(unix_micros("closed_at"), lit(_NEVER)))
    boundaries = sessions.withColumn(
        "time", explode(array(connected_us, closed_us))
    ).select(
        explode(array(lit(_ALL_SYMBOLS), symbol_channel)).alias("channel"),
        "time",
        lit(0).alias("is_message"),
        col("session_id").alias("id"),
    )
    events = messages.unionByName(boundaries).where(col("channel").isNotNull())
    return (
        OrderedFrame.by(events, ["channel"], ["time", "is_message", "id"])
        .running(
            count=running_sum("is_message"), size=running_sum("is_message", LAST_ROW)
        )
        .select("channel", "is_message", "id", "count", "size")
    )


def summarize_session_deliveries(timeline: DataFrame) -> DataFrame:
    """Summarize sent and displayable messages per session.

    ``timeline`` should be the cached output of ``build_delivery_timeline``.
    """
    is_message = col("is_message") == 1
    is_feed = col("channel") == _ALL_SYMBOLS
    spans = (
        timeline.where(~is_message)
        .groupBy(col("id").alias("session_id"), "channel")
        .agg(F.min("count").alias("start"), F.max("count").alias("stop"))
    )
    shown_messages = timeline.where(is_message & ~is_feed).select(
        "channel", "size", (col("count") - 1).alias("index"), col("id").alias("value")
    )
    # Log time need not follow arrival order, so the highest seq may lie anywhere in a span.
    last_shown = range_maxima(
        shown_messages, spans.where(~is_feed), ["channel"], "session_id"
    )
    message_count = col("stop") - col("start")
    counts = spans.select(
        "session_id",
        when(is_feed, message_count).alias("sent_count"),
        when(~is_feed, message_count).alias("shown_count"),
    )
    return merge_deliveries(
        counts, last_shown.withColumnRenamed("value", "last_shown_seq")
    )


def merge_deliveries(*partials: DataFrame) -> DataFrame:
    """Merge per-session metrics, summing the counts and taking the maximum of other columns."""
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), partials)
    count_columns = ("sent_count", "shown_count")
    return combined.groupBy("session_id").agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns),
        *(
            F.max(name).alias(name)
            for name in combined.drop("session_id", *count_columns).columns
        ),
    )
