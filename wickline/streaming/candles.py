"""The main streaming job: aggregate the trade log into a log of closed candles.

Spark's watermark advances only between micro-batches, so which trades it drops depends on batch
boundaries. These jobs instead track event time and open windows in a state table, and produce the
same candles regardless of batching. See ``watermarked`` for the built-in watermark version.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    lit,
    monotonically_increasing_id,
    now,
    when,
)

from wickline import schemas
from wickline.functions import ohlcv
from wickline.functions.intervals import (
    ALLOWED_LATENESS_MS,
    INTERVALS,
    is_window_closed,
    with_windows,
)
from wickline.operators import messages
from wickline.operators.candles import (
    roll_up_second_bitmaps,
    merge_second_bitmaps,
    build_second_bitmaps,
)
from wickline.operators.lateness import with_lateness
from wickline.session import cached
from wickline.sources.files import ensure_min_partitions
from wickline.sources.tables import AppendTable, StagingTable, SnapshotTable
from wickline.streaming.runner import (
    LogSource,
    TriggerConfig,
    for_each_batch,
    for_each_decoded_batch,
)

OPEN_WINDOWS_SCHEMA = f"{schemas.PARTIAL_CANDLE_SCHEMA}, newest_ts bigint"
CASCADED_CANDLES_SCHEMA = f"{schemas.CANDLE_SCHEMA}, active_seconds bigint"
OPEN_PARTIALS_SCHEMA = (
    f"symbol string, piece_start bigint, {schemas.MEASURE_COLUMNS}, trade_count bigint, "
    "first_seq bigint, last_seq bigint, seconds bigint, newest_ts bigint"
)

_WINDOW_KEY = (*schemas.CANDLE_KEY, "window_end")


def stream_candles(
    spark: SparkSession,
    log: str,
    output: str,
    intervals: Sequence[str] = INTERVALS,
    allowance_ms: int = ALLOWED_LATENESS_MS,
    strict: bool = False,
    backlog: bool = False,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Publish each candle once, when a trade of any symbol is ``allowance_ms`` past its end.

    Writes ``candle_log``, ``open_windows``, ``late`` and ``rejects`` under ``output``. A trade is
    excluded from any window that closed before it arrived, and ``late`` aggregates these trades
    per window. With ``strict``, an undecodable trade fails the job.

    With ``backlog``, windows close only after all new files are read, so trades in those files
    cannot make each other late. Until then, each batch stages its partial candles in ``held``.
    """
    candle_log = AppendTable(
        spark,
        f"{output}/candle_log",
        schemas.CANDLE_LOG,
        split_by=["topic"],
        few_splits=True,
    )
    open_windows = SnapshotTable(spark, f"{output}/open_windows", OPEN_WINDOWS_SCHEMA)
    late_table = AppendTable(spark, f"{output}/late", schemas.PARTIAL_CANDLE_SCHEMA)
    staging_table = StagingTable(spark, f"{output}/held", OPEN_WINDOWS_SCHEMA)

    def build_partials(decoded_df: DataFrame) -> DataFrame:
        trades = decoded_df.select(schemas.column_names(schemas.TRADE_SCHEMA))
        if backlog:
            windowed = _mark_on_time(with_windows(trades, "event_ts", intervals))
        else:
            windowed = with_lateness(trades, intervals, allowance_ms)
        return windowed.withColumns(
            {**ohlcv.trade_as_partial(), "newest_ts": col("event_ts")}
        )

    def stage_batch(decoded_df: DataFrame, batch_no: int) -> None:
        staging_table.append(
            _merge_window_partials(build_partials(decoded_df)), batch_no
        )

    def process_batch(decoded_df: DataFrame, batch_no: int) -> None:
        with staging_table.released(open_windows, batch_no) as staged_df:
            on_time_df = _mark_on_time(staged_df)
            close_windows(
                on_time_df.union(build_partials(decoded_df).select(on_time_df.columns)),
                batch_no,
            )

    def close_windows(new_partials: DataFrame, batch_no: int) -> None:
        state_df = _mark_on_time(open_windows.read(before=batch_no))
        is_late = col("is_late") | is_window_closed(
            _max_event_time(state_df), allowance_ms
        )
        with cached(
            _merge_window_partials(
                state_df.union(new_partials.withColumn("is_late", is_late))
            )
        ) as windows:
            is_on_time = ~col("is_late")
            max_event_ts, min_window_end, has_late = windows.agg(
                F.max("newest_ts"),
                F.min(when(is_on_time, col("window_end"))),
                bool_or(~is_on_time),
            ).first()
            on_time_df = windows.where(is_on_time)
            is_closed = is_window_closed(lit(max_event_ts), allowance_ms)
            if (
                min_window_end is not None
                and max_event_ts >= min_window_end + allowance_ms
            ):
                _publish_candles(on_time_df.where(is_closed), candle_log, batch_no)
            if has_late:
                late_table.append(
                    windows.where(~is_on_time).hint("rebalance"), batch_no
                )
            open_windows.replace(
                on_time_df.where(~is_closed).hint("rebalance"), batch_no
            )

    candle_log.create()
    late_table.create()
    source = LogSource(spark, log, schemas.TRADE_LOG, ordered=not backlog)
    for_each_decoded_batch(
        source,
        messages.parse_trades,
        process_batch,
        output,
        pace,
        strict,
        hold=stage_batch if backlog else None,
    )
    return messages.decode_candles(ensure_min_partitions(candle_log.read())).drop("seq")


def stream_cascaded_candles(
    spark: SparkSession,
    trades: str,
    output: str,
    intervals: Sequence[str] = ("1m", "1h"),
    allowance_ms: int = ALLOWED_LATENESS_MS,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Aggregate typed trades into closed candles, counting the seconds with at least one trade.

    Writes ``candles``, ``open_pieces`` and ``late`` under ``output``. Partial candles are staged in
    ``held`` until all new files are read, so a trade can be late only for a window published by an
    earlier run or trigger.
    """
    candles = AppendTable(spark, f"{output}/candles", CASCADED_CANDLES_SCHEMA)
    open_partials = SnapshotTable(spark, f"{output}/open_pieces", OPEN_PARTIALS_SCHEMA)
    late_table = AppendTable(spark, f"{output}/late", CASCADED_CANDLES_SCHEMA)
    staging_table = StagingTable(spark, f"{output}/held", OPEN_PARTIALS_SCHEMA)

    def stage_batch(batch_df: DataFrame, batch_no: int) -> None:
        staging_table.append(build_second_bitmaps(batch_df, intervals), batch_no)

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        state_df = open_partials.read(before=batch_no)
        is_published = is_window_closed(_max_event_time(state_df), allowance_ms)
        with (
            staging_table.released(open_partials, batch_no) as staged_df,
            cached(
                merge_second_bitmaps(
                    staged_df.union(build_second_bitmaps(batch_df, intervals))
                )
            ) as new_partials,
        ):
            combined = state_df.unionByName(new_partials)
            is_closed = is_window_closed(_max_event_time(combined), allowance_ms)
            partials = merge_second_bitmaps(combined)
            candles.append(
                roll_up_second_bitmaps(partials, intervals).where(
                    is_closed & ~is_published
                ),
                batch_no,
            )
            late_table.append(
                roll_up_second_bitmaps(new_partials, intervals).where(is_published),
                batch_no,
            )
            retained_df = with_windows(partials, "piece_start", intervals).where(
                ~is_closed
            )
            open_partials.replace(
                retained_df.dropDuplicates(["symbol", "piece_start"]), batch_no
            )

    for_each_batch(
        LogSource(spark, trades, schemas.TRADE_SCHEMA),
        process_batch,
        output,
        pace,
        stage_batch,
    )
    return candles.read()


def _mark_on_time(partials: DataFrame) -> DataFrame:
    return partials.withColumn("is_late", lit(False))


def _merge_window_partials(partials: DataFrame) -> DataFrame:
    """Merge partial candles per window, aggregating on-time and late data separately."""
    return partials.groupBy(*_WINDOW_KEY, "is_late").agg(
        *ohlcv.merge_partials(), F.max("newest_ts").alias("newest_ts")
    )


def _max_event_time(windows: DataFrame) -> Column:
    """Return the maximum event time so far. The latest trade's window is always still open."""
    return lit(windows.agg(F.max("newest_ts")).first()[0]).cast("bigint")


def _publish_candles(
    candles: DataFrame, candle_log: AppendTable, batch_no: int
) -> None:
    """Append candles with a ``seq`` that is unique in the log and increases as windows close.

    The log has no empty batches, so the last batch always contains the maximum ``seq``.
    """
    previous_batch_nos = candle_log.numbers(before=batch_no)[-1:]
    last_seq = (
        candle_log.read(previous_batch_nos).agg(F.max("seq")).first()[0]
        if previous_batch_nos
        else 0
    )
    sorted_df = candles.orderBy("window_end", "interval_label", "symbol")
    numbered_df = sorted_df.withColumn(
        "seq", monotonically_increasing_id() + last_seq + 1
    )
    candle_log.append(
        messages.encode_candles(numbered_df).withColumn("logged_at", now()), batch_no
    )
