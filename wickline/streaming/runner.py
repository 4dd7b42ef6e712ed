"""Run file-based streaming jobs, checkpointed in their output directory.

A delivery is the set of new files that Spark's file source reports in one trigger. Each delivery is
split into batches by ``seq`` range, so rows are processed in order regardless of file layout.

A job stores its checkpoint alongside its tables, so they can only be moved or reset together.
Batches are numbered from 1. A job reads its state from before the batch and writes under the
batch number, so replaying a batch after a restart is idempotent.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wickline import schemas
from wickline.sources.files import (
    escape_glob_path,
    ensure_min_partitions,
    stream_file_metadata,
)
from wickline.sources.folders import Folder
from wickline.sources.quarantine import REJECTS, sifted
from wickline.sources.tables import AppendTable

BatchHandler = Callable[[DataFrame, int], None]

_BATCH_BYTES_PER_CORE = 128 << 20
_MIN_SEQ = -(2**63)


class OutOfOrderError(ValueError):
    """Raised when an order-dependent job receives rows at or before the last processed ``seq``."""


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings. By default, a job processes the backlog and returns.

    Setting ``every`` to a trigger interval, such as ``"5 seconds"``, keeps the job running.
    ``max_files`` and ``max_bytes`` set approximate batch size limits (default: 128 MB per core).
    With ``any_order``, out-of-order rows are treated as the latest arrivals.
    """

    every: str | None = None
    max_files: int | None = None
    max_bytes: int | None = None
    any_order: bool = False

    def batch_count(self, spark: SparkSession, files: Sequence[Row]) -> int:
        max_bytes = (
            self.max_bytes
            or spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
        )
        batches_by_size = sum(file.length for file in files) / max_bytes
        return math.ceil(
            max(1, batches_by_size, len(files) / (self.max_files or math.inf))
        )


@dataclass(frozen=True)
class LogSource:
    """A Parquet file source with a ``seq`` column.

    Set ``ordered`` if the job's results depend on deliveries arriving in ``seq`` order.
    """

    spark: SparkSession
    path: str
    schema: str
    ordered: bool = False


def start(
    writer: DataStreamWriter, output: str, trigger_config: TriggerConfig
) -> StreamingQuery:
    """Start a streaming query, resuming from its checkpoint if one exists."""
    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{output}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def await_termination(query: StreamingQuery) -> None:
    """Block until the query terminates, and stop it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_trigger(
    stream: DataFrame, handler: BatchHandler, output: str, trigger_config: TriggerConfig
) -> None:
    """Call ``handler`` with each Spark micro-batch and its 1-based number."""
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, batch_id: handler(batch_df, batch_id + 1)
    )
    await_termination(start(writer, output, trigger_config))


def for_each_delivery(
    spark: SparkSession,
    path: str,
    handler: Callable[[list[Row], int], None],
    output: str,
    trigger_config: TriggerConfig,
) -> None:
    """Call ``handler`` with each delivery's file metadata (``path``, ``length``) and number."""

    def process_listing(listing_df: DataFrame, delivery_no: int) -> None:
        if files := listing_df.where(col("length") > 0).collect():
            handler(files, delivery_no)

    for_each_trigger(
        stream_file_metadata(spark, path), process_listing, output, trigger_config
    )


def for_each_batch(
    source: LogSource,
    handler: BatchHandler,
    output: str,
    trigger_config: TriggerConfig,
    hold: BatchHandler | None = None,
) -> None:
    """Call ``handler`` with each batch and its number, earliest first.

    Jobs that operate on whole deliveries can pass ``hold``, which is called instead of ``handler``
    for all but the last batch of each delivery.
    """
    checkpoint = _BatchCheckpoint(Folder(source.spark, f"{output}/_progress"))

    def dispatch_batch(df: DataFrame, batch: _Batch, is_last: bool) -> None:
        batch_handler = handler if is_last or not hold else hold
        batch_handler(batch.of(df), batch.number)

    def process_delivery(files: list[Row], delivery_no: int) -> None:
        df = source.spark.read.schema(source.schema).parquet(
            *(escape_glob_path(f.path) for f in files)
        )
        batch = checkpoint.last()
        first_seq = _MIN_SEQ
        pending_df = df
        is_resumed = batch and batch.delivery == delivery_no
        if is_resumed:
            first_seq = batch.last_seq + 1
            pending_df = df.where(col("seq") > batch.last_seq)
        min_seq, upper_bounds = _compute_seq_boundaries(
            pending_df, trigger_config.batch_count(source.spark, files)
        )
        if is_resumed:
            dispatch_batch(df, batch, is_last=not upper_bounds)
        if (
            source.ordered
            and not trigger_config.any_order
            and batch
            and upper_bounds
            and min_seq <= batch.last_seq
        ):
            raise OutOfOrderError(
                f"{source.path} has a new row with seq {min_seq}, after {batch.last_seq} was taken in. "
                "Set any_order to treat such rows as the newest arrivals."
            )
        for last_seq in upper_bounds:
            batch = _Batch(
                batch.number + 1 if batch else delivery_no,
                delivery_no,
                first_seq,
                last_seq,
            )
            checkpoint.begin(batch)
            dispatch_batch(df, batch, is_last=last_seq == upper_bounds[-1])
            first_seq = last_seq + 1

    for_each_delivery(
        source.spark, source.path, process_delivery, output, trigger_config
    )


def for_each_decoded_batch(
    source: LogSource,
    parse: Callable[[DataFrame], DataFrame],
    handler: BatchHandler,
    output: str,
    trigger_config: TriggerConfig,
    strict: bool = False,
    keep_payload: bool = False,
    hold: BatchHandler | None = None,
) -> None:
    """Call ``handler`` with each batch's valid messages and append invalid ones to ``rejects``."""
    rejects = AppendTable(source.spark, f"{output}/{REJECTS}", schemas.REJECT_SCHEMA)

    def decode_batch(
        batch_handler: BatchHandler, batch_df: DataFrame, batch_no: int
    ) -> None:
        write_rejects = partial(rejects.append, batch_no=batch_no)
        with sifted(
            parse(ensure_min_partitions(batch_df)), write_rejects, strict, keep_payload
        ) as valid_df:
            batch_handler(valid_df, batch_no)

    rejects.create()
    for_each_batch(
        source,
        partial(decode_batch, handler),
        output,
        trigger_config,
        hold and partial(decode_batch, hold),
    )


def get_committed_seq(spark: SparkSession, output: str) -> int | None:
    """Return a job's last committed ``seq``, or None if it has not started or is mid-delivery."""
    batch = _BatchCheckpoint(Folder(spark, f"{output}/_progress")).last()
    if (
        batch
        and Folder(spark, f"{output}/_checkpoint/commits/{batch.delivery - 1}").exists()
    ):
        return batch.last_seq
    return None


def _compute_seq_boundaries(
    df: DataFrame, num_batches: int
) -> tuple[int | None, list[int]]:
    """Return the minimum ``seq`` and the inclusive upper bounds of up to ``num_batches`` ranges.

    The ranges have approximately equal row counts.
    """
    percentiles = [i / num_batches for i in range(1, num_batches)]
    percentiles_expr = (
        percentile_approx("seq", percentiles) if percentiles else lit(None)
    )
    min_seq, max_seq, split_points = df.agg(
        F.min("seq"), F.max("seq"), percentiles_expr
    ).first()
    if min_seq is None:
        return None, []
    return min_seq, sorted(
        {min(bound, max_seq) for bound in [*(split_points or ()), max_seq]}
    )


class _Batch(NamedTuple):
    number: int
    delivery: int
    first_seq: int
    last_seq: int

    def of(self, df: DataFrame) -> DataFrame:
        """Filter to this batch's rows. Rows with a null ``seq`` go in a delivery's first batch."""
        include_null_seq = col("seq").isNull() & lit(self.first_seq == _MIN_SEQ)
        return df.where(
            col("seq").between(self.first_seq, self.last_seq) | include_null_seq
        )


class _BatchCheckpoint:
    """Tracks the most recently started batch, encoded in the name of an empty marker directory."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._own_mark: Folder | None = None

    def last(self) -> _Batch | None:
        batches = (
            _Batch(*map(int, name.split("_"))) for name in self._folder.names("")
        )
        return max(batches, default=None)

    def begin(self, batch: _Batch) -> None:
        marker = self._folder / "_".join(map(str, batch))
        marker.create()
        if self._own_mark:
            self._own_mark.remove()
        self._own_mark = marker
