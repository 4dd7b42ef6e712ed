"""Data quality checks for the exchange feed: coverage, gaps, silences, latency and price spikes."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    lag,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    substr,
    try_subtract,
    unix_millis,
    when,
)

from wickline.functions import names, wire
from wickline.functions.intervals import HOUR, floor_to_window
from wickline.functions.sketches import approx_percentiles
from wickline.operators.candles import filter_finite_trades
from wickline.operators.messages import (
    ENVELOPE_KEY,
    filter_valid_messages,
    parse_frames,
)
from wickline.plans.ordered import OrderedFrame
from wickline.session import materialize

KEEP_ALIVE_MS = 15_000


def topic_catalog(log: DataFrame, prefix: str) -> DataFrame:
    """Return each topic's message and byte totals, sequence range and match against ``prefix``."""
    topic = col("topic")
    is_selected = topic.startswith(prefix)
    totals = log.groupBy(topic).agg(
        count("*").alias("message_count"),
        coalesce(F.sum(octet_length("payload")), lit(0)).alias("payload_bytes"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    return totals.select(
        topic,
        is_selected.alias("is_selected"),
        when(is_selected, substr(topic, lit(len(prefix) + 1))).alias("suffix"),
        *totals.columns[1:],
    )


def subscription_coverage(subscriptions: DataFrame, frames: DataFrame) -> DataFrame:
    """Count the subscriptions and delivered frames for each stream."""
    subscribed = subscriptions.select("symbol")
    delivered = filter_valid_messages(parse_frames(frames)).select("symbol", "seq")
    return (
        delivered.unionByName(subscribed, allowMissingColumns=True)
        .groupBy(names.stream_name().alias("stream_name"))
        .agg(
            count_if(col("seq").isNull()).alias("entry_count"),
            count("seq").alias("frame_count"),
            F.max("seq").alias("last_seq"),
        )
    )


def find_trade_id_gaps(trades: DataFrame) -> DataFrame:
    """Find ranges of missing trade IDs per symbol, with the event times before and after each."""
    trades_with_id = trades.where(col("trade_id").isNotNull())
    distinct_ids = trades_with_id.groupBy("symbol", "trade_id").agg(
        F.min("event_ts").alias("after_ts")
    )
    with_previous = OrderedFrame.by(
        distinct_ids, ["symbol"], ["trade_id"], sample_from=trades
    ).nearby(
        lambda window: {
            "previous_id": lag("trade_id").over(window),
            "before_ts": lag("after_ts").over(window),
        },
        before=1,
    )
    first_missing = col("previous_id") + 1
    return with_previous.where(first_missing < col("trade_id")).select(
        "symbol",
        first_missing.alias("first_missing"),
        (col("trade_id") - 1).alias("last_missing"),
        try_subtract("trade_id", first_missing).alias("missing_count"),
        "before_ts",
        "after_ts",
    )


def find_feed_silences(
    frames: DataFrame, keep_alive_ms: int = KEEP_ALIVE_MS
) -> DataFrame:
    """Find periods in which a connection received no frames for longer than ``keep_alive_ms``."""
    received_ms = unix_millis("received_at")
    # A silence cannot fit within one keep-alive period, so only its first and last frames matter.
    periods = materialize(
        frames.groupBy(
            "receiver", floor_to_window(received_ms, keep_alive_ms).alias("period")
        ).agg(
            F.min(struct(received_ms.alias("received"), "seq")).alias("first_frame"),
            F.max(received_ms).alias("last_received"),
        )
    )
    silence_ms = col("first_frame.received") - col("silent_from")
    return (
        OrderedFrame.by(periods, ["receiver"], ["period"])
        .nearby(
            lambda window: {"silent_from": lag("last_received").over(window)}, before=1
        )
        .where(silence_ms > keep_alive_ms)
        .select(
            "receiver",
            "silent_from",
            col("first_frame.received").alias("silent_until"),
            silence_ms.alias("silence_ms"),
            col("first_frame.seq").alias("resume_seq"),
        )
    )


def feed_latency(frames: DataFrame) -> DataFrame:
    """Compute hourly percentiles of the latency from event time to receipt, per connection."""
    received_ms = unix_millis("received_at")
    delay_ms = try_subtract(received_ms, "event_ts")
    return (
        filter_valid_messages(
            wire.parse_payload(frames, [wire.EVENT_TIME], under=ENVELOPE_KEY)
        )
        .groupBy("receiver", floor_to_window(received_ms, HOUR).alias("hour_start"))
        .agg(
            count("*").alias("frame_count"),
            F.max(delay_ms).alias("max_delay_ms"),
            *approx_percentiles(delay_ms),
        )
    )


def find_price_spikes(
    trades: DataFrame, lookback: int = 21, tolerance: float = 0.25
) -> DataFrame:
    """Find trades whose price deviates from the median of the previous ``lookback`` trades.

    ``tolerance`` is the largest allowed deviation, as a fraction of the median.
    """
    if lookback % 2 == 0:
        raise ValueError(
            "The lookback must be odd, so that the median is a traded price"
        )
    if not 0 <= tolerance < 1:
        raise ValueError(
            "The tolerance is a share of the median, from 0 up to but not including 1"
        )

    def collect_recent_prices(window: WindowSpec) -> dict[str, Column]:
        return {"recent": collect_list("price").over(window.rowsBetween(-lookback, -1))}

    def exceeds_tolerance(reference_price: Column) -> Column:
        return F.abs(col("price") - reference_price) > tolerance * F.abs(
            reference_price
        )

    # Within tolerance of both min and max implies the same for the median, so most rows need no sort.
    may_be_spike = exceeds_tolerance(array_min("recent")) | exceeds_tolerance(
        array_max("recent")
    )
    median = get(sort_array("recent"), lookback // 2)
    return (
        OrderedFrame.by(
            filter_finite_trades(trades),
            ["symbol"],
            ["event_ts", "seq"],
            sample_from=trades,
        )
        .keep("price")
        .nearby(collect_recent_prices, before=lookback)
        .where((size("recent") == lookback) & may_be_spike & exceeds_tolerance(median))
        .select("seq", "symbol", "event_ts", "price", median.alias("median_price"))
    )
