"""Live views of the trade stream that never drop late trades.

Without a watermark, Spark's state store would have to retain every window indefinitely. These jobs
use their output table as the state instead, and read only the part of it that a batch can change.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    exists,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_subtract,
)

from wickline import schemas
from wickline.functions import ohlcv
from wickline.functions.clock import periods_since_epoch
from wickline.functions.intervals import HOUR, INTERVALS, parse_interval_ms
from wickline.functions.numbers import any_of, bit_length
from wickline.operators import bursts
from wickline.operators.candles import deduplicate_trades, update_forming_candles
from wickline.operators.trade_flow import (
    explode_sliding_windows,
    build_sliding_partials,
)
from wickline.schemas import MEASURES
from wickline.session import cached
from wickline.sources.tables import (
    AppendTable,
    SnapshotTable,
    PartitionKey,
    PartitionedTable,
)
from wickline.streaming.runner import LogSource, TriggerConfig, for_each_batch

TICKER_SCHEMA = (
    f"symbol string, window_start bigint, {schemas.MEASURE_COLUMNS}, turnover double, "
    "trade_count bigint, first_seq bigint, last_seq bigint, period bigint"
)
RUNS_SCHEMA = (
    "symbol string, first_ts bigint, last_ts bigint, trade_count bigint, volume double, "
    "low_price double, high_price double, period bigint"
)
ID_RANGES_SCHEMA = "symbol string, least_id bigint, greatest_id bigint, first_batch bigint, last_batch bigint"

# The ticker and runs tables are partitioned by periods of this length and by symbol bucket.
_PERIOD_MS = 6 * HOUR
# Maximum number of ID range predicates pushed down into one scan.
_SCAN_RANGES = 32


def track_forming_candles(
    spark: SparkSession,
    trades: str,
    output: str,
    intervals: Sequence[str] = INTERVALS,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Keep the forming candle of every symbol and interval up to date.

    Maintains ``candles`` under ``output``. Late trades from older windows have no effect.
    """
    forming = SnapshotTable(spark, f"{output}/candles", schemas.PARTIAL_CANDLE_SCHEMA)

    def upsert_batch(batch: DataFrame, batch_no: int) -> None:
        forming.replace(
            update_forming_candles(batch, forming.read(before=batch_no), intervals),
            batch_no,
        )

    for_each_batch(
        LogSource(spark, trades, schemas.TRADE_SCHEMA), upsert_batch, output, pace
    )
    return forming.read().drop("first_seq", "last_seq")


def track_sliding_ticker(
    spark: SparkSession,
    trades: str,
    output: str,
    length: str = "5m",
    step: str = "1m",
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Compute a ticker over windows of duration ``length`` that slide by ``step``.

    Maintains ``ticker`` under ``output``, rewriting only the partitions affected by each batch.
    """
    ticker = PartitionedTable(
        spark, f"{output}/ticker", TICKER_SCHEMA, ["period"], bucket_by=["symbol"]
    )
    length_ms = parse_interval_ms(length)
    step_ms = parse_interval_ms(step)

    def upsert_batch(batch: DataFrame, batch_no: int) -> None:
        partials = build_sliding_partials(batch, length_ms, step_ms)
        first_start = try_subtract("window_start", "reach_ms")
        last_start = col("window_start")
        periods = sequence(_period_index(first_start), _period_index(last_start))
        with cached(partials.withColumn("period", explode(periods))) as new_partials:
            ticker.merge(
                new_partials,
                lambda stored: _merge_ticker_windows(stored, new_partials, step_ms),
                batch_no,
            )

    for_each_batch(
        LogSource(spark, trades, schemas.TRADE_SCHEMA), upsert_batch, output, pace
    )
    vwap = (col("turnover") / col("volume")).alias("vwap")
    return ticker.read().select(
        "symbol", "window_start", *MEASURES, vwap, "trade_count"
    )


def track_bursts(
    spark: SparkSession,
    trades: str,
    output: str,
    max_gap_ms: int = bursts.MAX_GAP_MS,
    min_trades: int = 10,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Detect runs of at least ``min_trades`` trades with no gap longer than ``max_gap_ms``.

    Maintains ``runs`` under ``output``, partitioned by end period and symbol bucket. Short runs are
    stored as well, because a late trade can merge them into a burst.
    """
    runs = PartitionedTable(
        spark, f"{output}/runs", RUNS_SCHEMA, ["period"], bucket_by=["symbol"]
    )
    end_period = _period_index(col("last_ts"))

    def find_affected_partitions(
        new_runs: DataFrame, batch_no: int
    ) -> set[PartitionKey]:
        """Return the partitions of the new runs and of stored runs that may merge with them."""
        batch_partitions = runs.splits_of(new_runs)
        periods = {int(period) for period, _ in batch_partitions}
        buckets = {bucket for _, bucket in batch_partitions}
        # A new run spans at most max_gap_ms and can merge with runs up to another max_gap_ms away.
        margin_ms = 2 * max_gap_ms
        min_period = min(periods, default=0) - 1 - margin_ms // _PERIOD_MS
        candidate_partitions = [
            (period, bucket)
            for period, bucket in runs.splits(before=batch_no)
            if int(period) >= min_period and bucket in buckets
        ]
        if not candidate_partitions:
            return batch_partitions
        lower = _period_index(col("first_ts") - margin_ms)
        upper = _period_index(col("last_ts") + margin_ms)
        may_merge = exists(
            lit(sorted(periods)), lambda period: period.between(lower, upper)
        )
        return batch_partitions | runs.splits_of(
            runs.read(before=batch_no, splits=candidate_partitions).where(may_merge)
        )

    def merge_batch(batch: DataFrame, batch_no: int) -> None:
        partial_runs = bursts.build_partial_runs(batch, max_gap_ms)
        with cached(partial_runs.withColumn("period", end_period)) as new_runs:
            affected_partitions = find_affected_partitions(new_runs, batch_no)
            combined_runs = runs.read(
                before=batch_no, splits=affected_partitions
            ).unionByName(new_runs)
            merged_runs = bursts.merge_runs(combined_runs, max_gap_ms).withColumn(
                "period", end_period
            )
            runs.replace_splits(merged_runs, batch_no, affected_partitions)

    for_each_batch(
        LogSource(spark, trades, schemas.TRADE_SCHEMA), merge_batch, output, pace
    )
    return runs.read().where(col("trade_count") >= min_trades).drop("period")


def drop_resent_trades(
    spark: SparkSession, trades: str, output: str, pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Deduplicate by symbol and trade ID, keeping the first arrival however late a duplicate is.

    Appends to ``trades`` under ``output``, bucketed by symbol and sorted by symbol and ID.
    ``id_ranges`` maps ID ranges to the batches that contained them. A new batch reads only the
    batches and buckets that may contain its IDs, and only the matching pages within their files.
    """
    trades_table = AppendTable(
        spark,
        f"{output}/trades",
        schemas.TRADES,
        bucket_by=["symbol"],
        sort_by=["symbol", "trade_id"],
    )
    id_ranges = SnapshotTable(spark, f"{output}/id_ranges", ID_RANGES_SCHEMA)

    def append_batch(batch: DataFrame, batch_no: int) -> None:
        stored_ranges = id_ranges.read(before=batch_no)
        new_ranges = batch.groupBy("symbol").agg(
            F.min("trade_id").alias("least_id"),
            F.max("trade_id").alias("greatest_id"),
            lit(batch_no).alias("first_batch"),
            lit(batch_no).alias("last_batch"),
        )
        trades_table.append(
            deduplicate_trades(
                batch,
                _find_duplicate_candidates(trades_table, stored_ranges, new_ranges),
            ),
            batch_no,
        )
        id_ranges.replace(
            _compact_id_ranges(stored_ranges.unionByName(new_ranges), batch_no),
            batch_no,
        )

    for_each_batch(
        LogSource(spark, trades, schemas.TRADES, ordered=True),
        append_batch,
        output,
        pace,
    )
    return trades_table.read()


def _period_index(epoch_ms: Column) -> Column:
    return coalesce(
        periods_since_epoch(epoch_ms, _PERIOD_MS), lit(-(2**63) // _PERIOD_MS)
    )


def _merge_ticker_windows(
    stored: DataFrame, new_partials: DataFrame, step_ms: int
) -> DataFrame:
    """Merge partial aggregates, supplied once per ``period`` they affect, into the stored windows.

    Repartitions by symbol and period before exploding partials into windows, so exploded rows are
    not shuffled. Each key has at most one partial and one window per step, regardless of volume.
    """
    partials = stored.withColumn("reach_ms", lit(0)).unionByName(new_partials)
    # A task holds its windows in both the partial and final aggregates, so halve the data per task.
    num_partitions = 2 * max(partials.rdd.getNumPartitions(), 1)
    return (
        explode_sliding_windows(
            partials.repartition(num_partitions, "symbol", "period"), step_ms
        )
        .where(_period_index(col("window_start")) == col("period"))
        .groupBy("symbol", "window_start", "period")
        .agg(*ohlcv.merge_partials(), F.sum("turnover").alias("turnover"))
    )


def _find_duplicate_candidates(
    trades_table: AppendTable, stored_ranges: DataFrame, new_ranges: DataFrame
) -> DataFrame:
    """Return stored trades covering the overlap between each symbol's stored and new ID ranges."""
    new_bounds = new_ranges.select("symbol", "least_id", "greatest_id").toDF(
        "symbol", "low", "high"
    )
    overlaps = (
        stored_ranges.join(new_bounds, "symbol")
        .where((col("least_id") <= col("high")) & (col("greatest_id") >= col("low")))
        .withColumns(
            {"low": greatest("low", "least_id"), "high": least("high", "greatest_id")}
        )
    )
    scan_ranges = overlaps.groupBy(
        pmod(F.hash("symbol", "last_batch"), lit(_SCAN_RANGES))
    ).agg(F.min("symbol"), F.max("symbol"), F.min("low"), F.max("high"))
    predicates = [
        col("symbol").between(min_symbol, max_symbol)
        & col("trade_id").between(min_id, max_id)
        for _, min_symbol, max_symbol, min_id, max_id in scan_ranges.collect()
    ]
    if not predicates:
        return trades_table.read([])
    batches = overlaps.select(explode(sequence("first_batch", "last_batch"))).distinct()
    batch_numbers = [batch_no for (batch_no,) in batches.collect()]
    return trades_table.read(batch_numbers, trades_table.splits_of(overlaps)).where(
        any_of(predicates)
    )


def _compact_id_ranges(id_ranges: DataFrame, batch_no: int) -> DataFrame:
    """Merge older ID ranges into coarser ones, keeping O(log n) ranges per symbol for n batches."""
    level = greatest(bit_length(batch_no - col("last_batch")) - 2, lit(0))
    compaction_key = struct(
        level, call_function("shiftright", col("last_batch"), level)
    )
    return id_ranges.groupBy("symbol", compaction_key.alias("era")).agg(
        F.min("least_id").alias("least_id"),
        F.max("greatest_id").alias("greatest_id"),
        F.min("first_batch").alias("first_batch"),
        F.max("last_batch").alias("last_batch"),
    )
