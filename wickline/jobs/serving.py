"""Batch jobs that load, compact and query the serving store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, explode, lit, row_number

from wickline import schemas
from wickline.functions.intervals import CHART_CANDLES, INTERVALS
from wickline.operators import history
from wickline.operators.candles import deduplicate_keep_first, filter_by_intervals
from wickline.operators.store import (
    FIELD_SERIES_KEY,
    get_latest_candles,
    apply_retention,
    to_samples,
)
from wickline.session import checkpoint
from wickline.sources.files import read_files
from wickline.sources.store import SAMPLES_SCHEMA, open_store
from wickline.sources.tables import SnapshotTable, read_current

RESPONSE_SCHEMA = "request_id bigint, response string"


def load_samples(
    spark: SparkSession, archive: str, output: str, intervals: Sequence[str] = INTERVALS
) -> DataFrame:
    """Bulk-load archived candles into per-field series without applying retention.

    Inserts into ``samples`` under ``output``. The first write wins: windows already in the store
    are not updated.
    """
    candles_df = filter_by_intervals(
        read_files(spark, archive, schemas.CANDLE_ARCHIVE), *intervals
    )
    return _insert_new_samples(
        to_samples(deduplicate_keep_first(candles_df)), output, schemas.CANDLE_KEY
    )


def import_samples(spark: SparkSession, samples: str, output: str) -> DataFrame:
    """Import a table of samples, such as a dump of another store, without applying retention.

    Inserts into ``samples`` under ``output``. Samples already in the store are not updated.
    """
    key_columns = [*FIELD_SERIES_KEY, "window_start"]
    deduplicated_df = read_current(
        spark, samples, schemas.FIELD_SAMPLES
    ).dropDuplicates(key_columns)
    return _insert_new_samples(deduplicated_df, output, key_columns)


def compact_store(
    spark: SparkSession,
    store: str,
    output: str,
    retention: int = CHART_CANDLES,
    intervals: Sequence[str] = INTERVALS,
) -> DataFrame:
    """Copy the store, dropping samples older than the retention period.

    Overwrites ``samples`` under ``output``, which may be the source store. The previous version
    stays current until the new one is committed. The store's writer must not run concurrently.
    """
    target_store = open_store(spark, f"{output}/samples")
    retained_df = apply_retention(
        read_current(spark, store, SAMPLES_SCHEMA),
        retention=retention,
        intervals=intervals,
    )
    target_store.replace_splits(retained_df, splits=target_store.splits())
    return target_store.read().drop("seq")


def look_up_symbol(
    spark: SparkSession,
    store: str,
    symbol: str,
    count: int = CHART_CANDLES,
    intervals: Sequence[str] = INTERVALS,
) -> DataFrame:
    """Return a symbol's latest candles for each interval, numbered from oldest to newest.

    Reads only the symbol's bucket, where sorted files let the scan skip other symbols.
    """
    table = open_store(spark, store)
    if not table.numbers():
        raise FileNotFoundError(f"{store} holds no serving store")
    series_keys_df = spark.range(1, numPartitions=1).select(
        lit(symbol).alias("symbol"),
        explode(lit(list(intervals))).alias("interval_label"),
    )
    samples_df = table.read(splits=table.splits_of(series_keys_df)).where(
        col("symbol") == symbol
    )
    point_no = row_number().over(
        Window.partitionBy(*schemas.SERIES_KEY).orderBy("window_start")
    )
    return get_latest_candles(samples_df, count).select(
        *schemas.CANDLE_KEY, point_no.alias("point_no"), *schemas.MEASURES
    )


def answer_requests(
    spark: SparkSession,
    store: str,
    requests: str,
    output: str,
    intervals: Sequence[str] = INTERVALS,
) -> DataFrame:
    """Serve all history requests with the latest candles for the requested symbols.

    Writes one JSON document per served request to ``responses`` under ``output``, and returns the
    same candles as one row per request, symbol and interval.
    """
    requests_df = read_files(spark, requests, schemas.HISTORY_REQUESTS)
    samples_df = read_current(spark, store, schemas.FIELD_SAMPLES)
    history_df = checkpoint(
        history.lookup_candle_history(requests_df, samples_df, intervals)
    )
    responses_table = SnapshotTable(spark, f"{output}/responses", RESPONSE_SCHEMA)
    responses_table.replace(history.build_json_responses(requests_df, history_df))
    return history.build_candle_lists(requests_df, history_df)


def _insert_new_samples(
    samples: DataFrame, output: str, key_columns: Sequence[str]
) -> DataFrame:
    store = open_store(samples.sparkSession, f"{output}/samples")
    samples = samples.withColumn("seq", lit(None).cast("bigint"))

    def append_new_samples(existing_df: DataFrame) -> DataFrame:
        return existing_df.unionByName(
            samples.join(existing_df, list(key_columns), "left_anti")
        )

    if store.numbers():
        store.merge(samples, append_new_samples)
    else:
        store.replace_splits(samples)
    return store.read().drop("seq")
