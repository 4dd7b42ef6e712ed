"""Incrementally maintained watchlist summaries.

Quotes change far more often than watchlists, so the job keeps a symbol-to-watchlist index. Each
batch looks up the watchlists containing symbols whose quote changed and updates their counts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from wickline import schemas
from wickline.functions import ohlcv
from wickline.functions.intervals import CHART_INTERVAL
from wickline.operators.candles import filter_by_intervals
from wickline.operators.messages import parse_candles
from wickline.operators.watchlists import (
    ENTRY_KEY,
    apply_summary_deltas,
    summarize_watchlists,
    compute_summary_deltas,
)
from wickline.plans.ranking import top_n
from wickline.session import cached
from wickline.sources.files import fingerprint_input_files
from wickline.sources.tables import SnapshotTable, PartitionedTable, read_current
from wickline.streaming.runner import LogSource, TriggerConfig, for_each_decoded_batch

QUOTES_SCHEMA = "symbol string, window_start bigint, is_up boolean, seq bigint"
WATCHLIST_ENTRIES_SCHEMA = "user_id bigint, list_id bigint, symbol string"
BOARD_SCHEMA = (
    "user_id bigint, list_id bigint, symbol_count bigint, up_count bigint, down_count bigint, "
    "newest_start bigint"
)


def maintain_watchlist_board(
    spark: SparkSession,
    log: str,
    watchlists: str,
    output: str,
    interval: str = CHART_INTERVAL,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain per-watchlist counts of symbols that are up or down on their latest candle.

    Writes ``board``, ``quotes``, ``entries``, ``indexed`` and ``rejects`` under ``output``. Each
    batch reloads the watchlists only if their files have changed.
    """
    tables = _Board(spark, output)

    def upsert_batch(candles: DataFrame, batch_no: int) -> None:
        new_quotes = filter_by_intervals(candles, interval).select(
            "symbol", "window_start", ohlcv.is_up().alias("is_up"), "seq"
        )
        tables.add_quotes(new_quotes, batch_no)
        watchlists_df = read_current(spark, watchlists, schemas.WATCHLISTS)
        if tables.note_edits(watchlists_df, batch_no):
            tables.rebuild(watchlists_df, batch_no)
        else:
            tables.adjust(new_quotes, batch_no)

    for_each_decoded_batch(
        LogSource(spark, log, schemas.CANDLE_LOG),
        parse_candles,
        upsert_batch,
        output,
        pace,
    )
    if not tables.board.numbers():
        tables.rebuild(read_current(spark, watchlists, schemas.WATCHLISTS), 0)
    return tables.board.read()


class _Board:
    def __init__(self, spark: SparkSession, output: str):
        self.quotes = PartitionedTable(
            spark, f"{output}/quotes", QUOTES_SCHEMA, bucket_by=["symbol"]
        )
        self.entries = PartitionedTable(
            spark, f"{output}/entries", WATCHLIST_ENTRIES_SCHEMA, bucket_by=["symbol"]
        )
        self.board = PartitionedTable(
            spark, f"{output}/board", BOARD_SCHEMA, bucket_by=["user_id"]
        )
        self.indexed = SnapshotTable(spark, f"{output}/indexed", "digest bigint")

    def add_quotes(self, new_quotes: DataFrame, batch_no: int) -> None:
        def get_latest_quotes(existing_df: DataFrame) -> DataFrame:
            latest_first = [desc("window_start"), desc("seq")]
            return top_n(
                existing_df.unionByName(new_quotes), ["symbol"], latest_first, 1
            )

        self.quotes.merge(new_quotes, get_latest_quotes, batch_no)

    def note_edits(self, watchlists_df: DataFrame, batch_no: int) -> bool:
        """Return whether this batch must rebuild the index, persisting that first for replays."""
        digest = fingerprint_input_files(watchlists_df)
        last_indexed = self.indexed.read().first()
        if not last_indexed or last_indexed.digest != digest:
            single_row_df = watchlists_df.sparkSession.range(1, numPartitions=1)
            self.indexed.replace(
                single_row_df.withColumn("digest", lit(digest).cast("bigint")), batch_no
            )
        return batch_no in self.indexed.numbers()

    def rebuild(self, watchlists_df: DataFrame, revision: int) -> None:
        entries = watchlists_df.select(*ENTRY_KEY).distinct()
        self.entries.replace_splits(entries, revision, self.entries.splits())
        summaries = summarize_watchlists(self.entries.read(), self.quotes.read())
        self.board.replace_splits(summaries, revision, self.board.splits())

    def adjust(self, new_quotes: DataFrame, batch_no: int) -> None:
        affected_partitions = self.quotes.splits_of(new_quotes)
        before, after = (
            self.quotes.read(end, affected_partitions)
            for end in (batch_no, batch_no + 1)
        )
        entries = self.entries.read(splits=self.entries.splits_of(new_quotes))
        with cached(compute_summary_deltas(entries, before, after)) as deltas:
            self.board.merge(
                deltas,
                lambda existing_df: apply_summary_deltas(existing_df, deltas),
                batch_no,
            )
