"""Batch jobs that convert between message logs and typed tables."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import now

from wickline import schemas
from wickline.operators import messages
from wickline.sources.files import read_files, ensure_min_partitions
from wickline.sources.quarantine import REJECTS, sifted
from wickline.sources.tables import AppendTable, SnapshotTable

PUBLISHED_LOG_SCHEMA = ", ".join(
    [schemas.CANDLE_LOG, *(f"{name} float" for name in schemas.MEASURES)]
)


def read_logged_trades(
    spark: SparkSession, log: str, output: str, strict: bool = False
) -> AbstractContextManager[DataFrame]:
    """Read all valid trades from a log, overwriting ``rejects`` with the invalid messages."""
    parsed_df = messages.parse_trades(
        ensure_min_partitions(read_files(spark, log, schemas.TRADE_LOG))
    )
    return sifted(parsed_df, _rejects_table(spark, output).replace, strict)


def read_logged_candles(
    spark: SparkSession, log: str, output: str
) -> AbstractContextManager[DataFrame]:
    """Read all valid candles from a log, overwriting ``rejects`` with the invalid messages."""
    parsed_df = messages.parse_candles(
        ensure_min_partitions(read_files(spark, log, schemas.CANDLE_LOG))
    )
    return sifted(parsed_df, _rejects_table(spark, output).replace)


def decode_trade_log(
    spark: SparkSession, log: str, output: str, strict: bool = False
) -> DataFrame:
    """Decode a trade log into a table of typed trades.

    Writes ``trades`` and ``rejects`` under ``output``. With ``strict``, any invalid message fails
    the job instead.
    """
    table = SnapshotTable(spark, f"{output}/trades", schemas.TRADE_SCHEMA)
    with read_logged_trades(spark, log, output, strict) as trades_df:
        table.replace(trades_df)
    return table.read()


def decode_candle_log(spark: SparkSession, log: str, output: str) -> DataFrame:
    """Decode a candle log into a table of typed candles, including duplicates and revisions.

    Writes ``candles`` and ``rejects`` under ``output``.
    """
    table = SnapshotTable(spark, f"{output}/candles", schemas.CANDLE_ARCHIVE)
    with read_logged_candles(spark, log, output) as candles_df:
        table.replace(candles_df)
    return table.read()


def publish_candles(
    spark: SparkSession, archive: str, output: str, batch_no: int | None = None
) -> DataFrame:
    """Publish typed candles as messages with float32 measures, one topic per interval.

    Appends to ``candle_log`` under ``output``. Pass ``batch_no`` to make retries idempotent.
    """
    log_table = AppendTable(
        spark, f"{output}/candle_log", PUBLISHED_LOG_SCHEMA, ["topic"], few_splits=True
    )
    candles_df = messages.round_measures_to_float32(
        ensure_min_partitions(read_files(spark, archive, schemas.CANDLE_ARCHIVE))
    )
    log_table.append(
        messages.encode_candles(candles_df).withColumn("logged_at", now()), batch_no
    )
    return log_table.read()


def _rejects_table(spark: SparkSession, output: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{output}/{REJECTS}", schemas.REJECT_SCHEMA)
