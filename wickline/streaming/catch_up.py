"""Run the end-to-end pipeline: frames, trade log, candle log, store, latest candles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.intervals import ALLOWED_LATENESS_MS, CHART_CANDLES, INTERVALS
from wickline.operators.store import get_latest_candles
from wickline.streaming.candles import stream_candles
from wickline.streaming.ingest import ingest_frames
from wickline.streaming.store import write_store


def catch_up(
    spark: SparkSession,
    frames: str,
    output: str,
    symbols: Sequence[str] | DataFrame,
    intervals: Sequence[str] = INTERVALS,
    allowance_ms: int = ALLOWED_LATENESS_MS,
    retention: int = CHART_CANDLES,
    count: int = CHART_CANDLES,
) -> DataFrame:
    """Process a backlog of raw frames into the store and return its latest candles.

    The stages write their tables and checkpoints to ``ingest``, ``candles`` and ``store`` under
    ``output``, so each resumes independently. No trade in the backlog is dropped as late.
    """
    ingest_dir, candles_dir, store_dir = (
        f"{output}/{stage}" for stage in ("ingest", "candles", "store")
    )
    ingest_frames(spark, frames, ingest_dir, symbols)
    stream_candles(
        spark,
        f"{ingest_dir}/trade_log",
        candles_dir,
        intervals,
        allowance_ms,
        backlog=True,
    )
    samples = write_store(
        spark, f"{candles_dir}/candle_log", store_dir, retention, intervals
    )
    return get_latest_candles(samples, count)
