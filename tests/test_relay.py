"""Test record publishing and ingestion, covering read counts and edge-case rows."""

from datetime import datetime

import pytest
from pyspark.sql.functions import greatest, lit, udf

from tests.support import FileStreamSource, to_sorted_tuples, write_rows
from wickline import schemas
from wickline.plans.slicing import (
    SLICE_ROWS_SETTING,
    find_slice_boundaries,
    rows_to_sample,
)
from wickline.sources.tables import read_current
from wickline.streaming import kafka, runner


def test_batch_of_small_topics_is_read_once_to_count_and_once_to_publish(
    spark, tmp_path, output, configure, monkeypatch
):
    configure(SLICE_ROWS_SETTING, "3")
    read_count = spark.sparkContext.accumulator(0)
    original_batch_of = runner._Batch.of

    def count_read():
        read_count.add(1)
        return True

    count_read_udf = udf(count_read, "boolean").asNondeterministic()
    monkeypatch.setattr(
        runner._Batch,
        "of",
        lambda *args: original_batch_of(*args).where(count_read_udf()),
    )
    log_path = FileStreamSource(tmp_path, schemas.TRADE_LOG).add(
        *((f"trades.{n % 10}",) for n in range(40))
    )
    assert kafka.publish_records(spark, log_path, output).count() == 40
    assert read_count.value == 2 * 40


@pytest.mark.parametrize("largest", [12, 13])
def test_counted_rows_are_sampled_only_when_a_key_needs_slicing(
    spark, configure, largest
):
    configure(SLICE_ROWS_SETTING, "3")
    df = spark.range(40).withColumn("key", greatest("id", lit(largest - 1)))
    is_sliced = bool(find_slice_boundaries(df, ["key"], ["id"]).starts)
    assert is_sliced == (largest == 13)
    assert rows_to_sample(df, 40, largest).count() == (40 if is_sliced else 0)


@pytest.mark.parametrize("slice_rows", ["1", "1000"])
def test_null_empty_and_duplicate_rows_get_consecutive_offsets_across_runs(
    spark, tmp_path, output, configure, slice_rows
):
    configure(SLICE_ROWS_SETTING, slice_rows)
    early = datetime(2025, 1, 1)
    late = datetime(2025, 1, 2)

    def relay(name, *rows):
        write_rows(tmp_path / "log" / name, rows, schemas.TRADE_LOG)
        return kafka.relay_log(spark, str(tmp_path / "log"), output)

    duplicates = [(2, "trades.A", "", early, "")] * 5
    relay(
        "first",
        (1, "trades.A", None, late, None),
        *duplicates,
        (3, "trades.", "K", None, "x"),
    )
    relay("foreign", (4, None), (5, "Trades.A"))
    ingested_df = relay("last", (6, "trades.A", "K", early, "y"))
    assert to_sorted_tuples(
        ingested_df, "seq", "topic", "offset", "msg_key", "payload"
    ) == [
        (1, "trades.", 0, "K", "x"),
        (2, "trades.A", 0, None, None),
        *((2 + offset, "trades.A", offset, "", "") for offset in range(1, 6)),
        (8, "trades.A", 6, "K", "y"),
    ]
    offsets_df = read_current(
        spark, f"{output}/sent/offsets", "topic string, sent bigint"
    )
    assert to_sorted_tuples(offsets_df) == [("trades.", 1), ("trades.A", 7)]
