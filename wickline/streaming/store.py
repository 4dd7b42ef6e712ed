"""Streaming consumers of the candle log that maintain the serving tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from wickline import schemas
from wickline.functions.intervals import CHART_CANDLES, INTERVALS
from wickline.operators.messages import parse_candles
from wickline.operators.store import add_samples, to_samples
from wickline.plans.ranking import top_n
from wickline.schemas import CANDLE_KEY, SERIES_KEY
from wickline.sources.store import open_store
from wickline.sources.tables import PartitionedTable
from wickline.streaming.runner import LogSource, TriggerConfig, for_each_decoded_batch

HISTORY_SIZE = 500

HISTORY_SCHEMA = "symbol string, interval_label string, recency_rank int, window_start bigint, payload string"
CURRENT_CANDLES_SCHEMA = f"{schemas.CANDLE_ARCHIVE}, payload string"


def write_store(
    spark: SparkSession,
    log: str,
    output: str,
    retention: int = CHART_CANDLES,
    intervals: Sequence[str] = INTERVALS,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Write one time series per candle field to the serving store (first write wins).

    Maintains ``samples`` and ``rejects`` under ``output``. Each series retains ``retention``
    intervals, measured back from its latest sample. A batch rewrites only the partitions that
    contain its series, and the store may be loaded or compacted between runs.
    """
    store = open_store(spark, f"{output}/samples")

    def merge_batch(candles: DataFrame, _: int) -> None:
        # Adding samples is idempotent, so the revision does not need a batch ID.
        new_samples = to_samples(candles, "seq")
        store.merge(
            candles,
            lambda stored: add_samples(stored, new_samples, retention, intervals),
        )

    source = LogSource(spark, log, schemas.CANDLE_LOG)
    for_each_decoded_batch(
        source, lambda df: parse_candles(df, intervals), merge_batch, output, pace
    )
    return store.read()


def write_history(
    spark: SparkSession,
    log: str,
    output: str,
    history_size: int = HISTORY_SIZE,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Store the latest distinct messages and the last received message for each series.

    Maintains ``history``, ``current`` and ``rejects`` under ``output``. Different versions of the
    same window are separate history entries. Returns the history with the current message flagged.
    """
    history = PartitionedTable(
        spark, f"{output}/history", HISTORY_SCHEMA, bucket_by=SERIES_KEY
    )
    current = PartitionedTable(
        spark, f"{output}/current", CURRENT_CANDLES_SCHEMA, bucket_by=SERIES_KEY
    )

    def merge_batch(candles: DataFrame, batch_no: int) -> None:
        def merge_history(stored: DataFrame) -> DataFrame:
            entry_columns = (*CANDLE_KEY, "payload")
            entries = (
                stored.select(*entry_columns)
                .union(candles.select(*entry_columns))
                .distinct()
            )
            newest_first = [desc("window_start"), desc("payload")]
            return top_n(
                entries, SERIES_KEY, newest_first, history_size, "recency_rank"
            )

        def merge_current(stored: DataFrame) -> DataFrame:
            return top_n(
                stored.union(candles.select(stored.columns)),
                SERIES_KEY,
                [desc("seq")],
                1,
            )

        history.merge(candles, merge_history, batch_no)
        current.merge(candles, merge_current, batch_no)

    source = LogSource(spark, log, schemas.CANDLE_LOG)
    for_each_decoded_batch(
        source, parse_candles, merge_batch, output, pace, keep_payload=True
    )

    current_payloads = current.read().select(
        *SERIES_KEY, col("payload").alias("last_payload")
    )
    is_current = (col("payload") == col("last_payload")).alias("is_current")
    joined = history.read().join(current_payloads, list(SERIES_KEY))
    return joined.select(*schemas.column_names(HISTORY_SCHEMA), is_current)
