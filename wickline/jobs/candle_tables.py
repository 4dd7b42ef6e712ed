"""Long-term candle tables, partitioned by interval and date so that writes touch few files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from wickline import schemas
from wickline.functions import ohlcv
from wickline.functions.clock import utc_date
from wickline.functions.intervals import INTERVALS
from wickline.jobs.logs import read_logged_candles, read_logged_trades
from wickline.operators.candles import (
    build_candles,
    deduplicate_keep_last,
    filter_by_intervals,
)
from wickline.operators.partials import extend_candles, merge_partials
from wickline.schemas import CANDLE_KEY, MEASURES
from wickline.session import cached
from wickline.sources.files import read_files
from wickline.sources.tables import PartitionedTable

BACKFILL_SCHEMA = f"{schemas.CANDLE_SCHEMA}, trade_count bigint, candle_date date"
UPSERT_SCHEMA = (
    f"{schemas.CANDLE_SCHEMA}, change_kind string, seq bigint, candle_date date"
)
MERGE_SCHEMA = f"{schemas.KEY_COLUMNS}, {schemas.MEASURE_COLUMNS}, change_kind string, candle_date date"


def candle_table(spark: SparkSession, output: str, schema: str) -> PartitionedTable:
    """Return the partitioned ``candles`` table under ``output``."""
    return PartitionedTable(
        spark,
        f"{output}/candles",
        schema,
        split_by=["interval_label", "candle_date"],
        sort_by=["symbol", "window_start"],
    )


def backfill_candles(
    spark: SparkSession, log: str, output: str, intervals: Sequence[str] = INTERVALS
) -> DataFrame:
    """Rebuild candles from a trade log in one batch, including late trades.

    Writes ``candles`` and ``rejects`` under ``output``. Only the date partitions covered by the
    log are overwritten.
    """
    table = candle_table(spark, output, BACKFILL_SCHEMA)
    with read_logged_trades(spark, log, output) as trades_df:
        table.replace_splits(_with_candle_date(build_candles(trades_df, intervals)))
    return table.read()


def upsert_candles(
    spark: SparkSession, archive: str, log: str, output: str
) -> DataFrame:
    """Upsert published candles and corrections into the long-term table (last write wins).

    Writes ``candles`` and ``rejects`` under ``output``. The first run initializes the table from
    the archive. Rows store the ``seq`` of their last write, so replaying a log is idempotent.
    """
    table = candle_table(spark, output, UPSERT_SCHEMA)
    if not table.numbers():
        archive_df = deduplicate_keep_last(
            read_files(spark, archive, schemas.CANDLE_ARCHIVE)
        )
        initial_metadata = {"change_kind": lit("kept"), "seq": lit(None).cast("bigint")}
        table.replace_splits(
            _with_candle_date(archive_df).withColumns(initial_metadata)
        )

    was_archived = bool_or(col("change_kind").isin("kept", "replaced"))
    change_kind = (
        when(F.max("seq").isNull(), "kept")
        .when(was_archived, "replaced")
        .otherwise("inserted")
    )
    with read_logged_candles(spark, log, output) as candles_df:
        updates_df = _with_candle_date(
            candles_df.select(schemas.column_names(schemas.CANDLE_ARCHIVE))
        )
        table.replace_splits(
            table.read(splits=table.splits_of(updates_df))
            .unionByName(updates_df, allowMissingColumns=True)
            .groupBy(*CANDLE_KEY, "candle_date")
            .agg(
                *ohlcv.last_by(ohlcv.write_order(), ("window_end", *MEASURES, "seq")),
                change_kind.alias("change_kind"),
            )
        )
    return table.read()


def merge_trades(
    spark: SparkSession,
    pieces: str,
    trades: str,
    output: str,
    delivery: int,
    interval: str = "1m",
) -> DataFrame:
    """Merge a batch of new trades into stored partial candles.

    Writes ``candles`` under ``output``. The first run initializes the table from the partial
    candles in ``pieces``. ``delivery`` is an increasing batch number starting at 1. Batches that
    were already applied are skipped, so retries do not double-count volume. ``change_kind``
    records how the latest batch for a date affected each window.
    """
    if delivery < 1:
        raise ValueError("Deliveries are numbered from 1")
    table = candle_table(spark, output, MERGE_SCHEMA)
    if not table.numbers():
        partials_df = filter_by_intervals(
            read_files(spark, pieces, schemas.PARTIAL_CANDLES), interval
        )
        table.replace_splits(
            _with_candle_date(merge_partials(partials_df)).withColumn(
                "change_kind", lit("kept")
            )
        )

    if delivery not in table.numbers():
        trades_df = read_files(spark, trades, schemas.TRADE_SCHEMA)
        with cached(
            _with_candle_date(build_candles(trades_df, [interval]))
        ) as updates_df:
            existing_df = table.read(splits=table.splits_of(updates_df))
            table.replace_splits(
                _with_candle_date(extend_candles(existing_df, updates_df)), delivery
            )
    return table.read()


def _with_candle_date(candles_df: DataFrame) -> DataFrame:
    return candles_df.withColumn("candle_date", utc_date("window_start"))
