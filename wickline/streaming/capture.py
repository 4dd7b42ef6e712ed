"""Import a JSON Lines capture of raw frames, which has no sequence numbers, into the trade log.

A capture is a directory with one text file per UTC minute, named like ``2025-03-29T1407.jsonl``,
and one frame per line. A line's ``seq`` is derived only from its minute and line number, so it
does not depend on when the file is imported.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    raise_error,
    substring_index,
    timestamp_millis,
    try_to_timestamp,
    unix_millis,
)

from wickline import schemas
from wickline.functions.intervals import MINUTE
from wickline.operators.messages import (
    filter_valid_messages,
    parse_frames,
    route_events,
    filter_subscribed,
)
from wickline.plans.joins import summary_join
from wickline.session import staging
from wickline.sources.files import escape_glob_path
from wickline.sources.quarantine import REJECTS
from wickline.sources.tables import AppendTable
from wickline.streaming.ingest import to_symbols_df
from wickline.streaming.runner import TriggerConfig, for_each_delivery

MINUTE_FORMAT = "yyyy-MM-dd'T'HHmm"

IMPORTED_LOG_SCHEMA = f"{schemas.TRADE_LOG}, minute_start bigint, line_no bigint"
REJECTED_LINES_SCHEMA = (
    "file string, line_no bigint, reason string, bad_key string, payload string"
)

_LINES_PER_MINUTE = 10**9


def import_capture(
    spark: SparkSession,
    capture: str,
    output: str,
    symbols: Sequence[str] | DataFrame,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Route the frames in a capture's new text files to per-symbol trade topics.

    Appends to ``trade_log`` and ``rejects`` under ``output``; ``rejects`` records the file name and
    line number of each invalid line. Files must be fully written when they appear, and a file name
    that does not match ``MINUTE_FORMAT`` fails the job.
    """
    log = AppendTable(
        spark, f"{output}/trade_log", IMPORTED_LOG_SCHEMA, ["topic"], sort_by=["seq"]
    )
    rejects = AppendTable(spark, f"{output}/{REJECTS}", REJECTED_LINES_SCHEMA)

    def process_delivery(files: list[Row], delivery_no: int) -> None:
        lines = spark.read.text([escape_glob_path(file.path) for file in files]).select(
            col("value").alias("payload"),
            col("_metadata.file_name").alias("file"),
            col("_metadata.file_path").alias("path"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("place"),
        )
        with staging(spark) as stage:
            frames = _add_line_numbers(stage(parse_frames(lines)))
            rejects.append(
                frames.where(col("reason").isNotNull()).hint("rebalance"), delivery_no
            )
            subscribed_df = filter_subscribed(
                filter_valid_messages(frames), to_symbols_df(spark, symbols)
            )
            log.append(
                route_events(subscribed_df, "minute_start", "line_no"), delivery_no
            )

    log.create()
    for_each_delivery(spark, capture, process_delivery, output, pace)
    return log.read()


def _add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add line numbers without shuffling the lines, even if a file is read in multiple blocks.

    ``place`` is consecutive within a block. Numbering continues across files for the same minute,
    in path order.
    """
    minute_window = Window.partitionBy("minute").orderBy("path", "block")
    preceding_lines = F.sum("lines").over(minute_window) - col("lines")
    block_offsets = (
        lines.groupBy("file", "path", "block")
        .agg(F.min("place").alias("first_place"), count("*").alias("lines"))
        .withColumn("minute", _parse_file_minute(col("file")))
        .select(
            "path",
            "block",
            "minute",
            (preceding_lines + 1 - col("first_place")).alias("shift"),
        )
    )
    line_no = col("place") + col("shift")
    return summary_join(
        lines, block_offsets, ["path", "block"], spread_by="place"
    ).withColumns(
        {
            "line_no": line_no,
            "seq": col("minute") * _LINES_PER_MINUTE + line_no,
            "minute_start": col("minute") * MINUTE,
            "received_at": timestamp_millis(col("minute") * MINUTE),
        }
    )


def _parse_file_minute(file_name: Column) -> Column:
    """Parse a capture file name into minutes since the Unix epoch."""
    timestamp_str = concat(substring_index(file_name, ".", 1), lit("Z"))
    start_ms = unix_millis(try_to_timestamp(timestamp_str, lit(f"{MINUTE_FORMAT}X")))
    invalid_name_error = raise_error(
        concat(file_name, lit(f" is not named like {MINUTE_FORMAT}"))
    )
    return coalesce(call_function("div", start_ms, lit(MINUTE)), invalid_name_error)
