"""Test streaming jobs on incremental input, with failures, restarts and replays."""

import threading
import time
from datetime import datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    FileStreamSource,
    assert_same_rows,
    candle_json,
    run_sql,
    trade_json,
    to_sorted_tuples,
    write_rows,
)
from wickline import schemas
from wickline.functions.intervals import DAY
from wickline.queries import get_catalog, get_reference_sql
from wickline.queries.logs import TAIL_START
from wickline.sources.files import get_dataset_path, read_files, stream_files
from wickline.sources.tables import PartitionedTable, read_current
from wickline.streaming import alerts, board, kafka, live, store, trades
from wickline.streaming.candles import stream_candles, stream_cascaded_candles
from wickline.streaming.catch_up import catch_up
from wickline.streaming.indicators import stream_indicators
from wickline.streaming.runner import TriggerConfig

# Query name -> (job, {parameter: dataset}). The first dataset is the streaming input.
JOBS = {
    "candle_stream_job": (stream_candles, {"log": "trade_log"}),
    "store_writer_job": (store.write_store, {"log": "candle_log"}),
    "history_sink_job": (store.write_history, {"log": "candle_log"}),
    "live_tail_job": (
        partial(live.tail_candles, start=TAIL_START),
        {"log": "candle_log"},
    ),
    "live_chart_job": (
        live.maintain_charts,
        {"log": "candle_log", "store": "field_samples"},
    ),
    "stream_session_deliveries": (
        live.count_deliveries,
        {"log": "candle_log", "sessions": "chart_sessions"},
    ),
    "stream_watchlist_board": (
        board.maintain_watchlist_board,
        {"log": "candle_log", "watchlists": "watchlists"},
    ),
    "watchlist_alert_job": (
        alerts.alert_watchers,
        {"candles": "candle_archive", "watchlists": "watchlists"},
    ),
    "stream_indicators": (stream_indicators, {"candles": "candle_archive"}),
    "stream_inflight_candles": (trades.track_forming_candles, {"trades": "trades"}),
    "stream_sliding_ticker": (trades.track_sliding_ticker, {"trades": "trades"}),
    "stream_trade_bursts": (trades.track_bursts, {"trades": "trades"}),
    "stream_trade_dedup": (trades.drop_resent_trades, {"trades": "trades"}),
}
# All other jobs write multiple tables per batch, so the failure is injected between two writes.
SINGLE_TABLE_JOBS = {
    "stream_inflight_candles",
    "stream_sliding_ticker",
    "stream_trade_bursts",
}


class StreamingJobHarness:
    """Run a job on streaming input delivered to a directory in chunks, sorted by ``seq``."""

    def __init__(self, spark, name, data_dir, work_dir):
        job, datasets = JOBS[name]
        paths = {
            parameter: get_dataset_path(data_dir, dataset)
            for parameter, dataset in datasets.items()
        }
        stream_parameter = next(iter(paths))
        self.rows = pq.read_table(paths[stream_parameter]).sort_by("seq")
        self.inbox = work_dir / "inbox"
        self.inbox.mkdir()
        paths |= {stream_parameter: str(self.inbox), "output": str(work_dir / "output")}
        self.expected = run_sql(data_dir, get_reference_sql(get_catalog()[name]))
        self.run = lambda: job(spark, **paths).select(self.expected.column_names)

    def deliver(self, start_fraction, stop_fraction):
        start, stop = (
            int(fraction * len(self.rows))
            for fraction in (start_fraction, stop_fraction)
        )
        pq.write_table(self.rows[start:stop], self.inbox / f"{start}-{stop}.parquet")


@pytest.mark.parametrize("name", JOBS)
def test_output_is_unaffected_by_batch_boundaries_and_mid_batch_failure(
    spark, awkward_dir, tmp_path, stop_before_write, name
):
    harness = StreamingJobHarness(spark, name, awkward_dir, tmp_path)
    harness.deliver(0, 0.45)
    harness.run()
    harness.deliver(0.45, 1)
    stop_before_write(1 if name in SINGLE_TABLE_JOBS else 2)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        harness.run()
    assert_same_rows(harness.run(), harness.expected)


@pytest.mark.parametrize(
    "name",
    [
        "store_writer_job",
        "history_sink_job",
        "live_chart_job",
        "stream_watchlist_board",
    ],
)
def test_output_is_unaffected_by_replayed_and_out_of_order_messages(
    spark, awkward_dir, tmp_path, name
):
    harness = StreamingJobHarness(spark, name, awkward_dir, tmp_path)
    harness.deliver(0.3, 1)
    harness.run()
    harness.deliver(0, 0.7)
    assert_same_rows(harness.run(), harness.expected)


def test_indicators_resume_on_sliced_series(
    spark, awkward_dir, tmp_path, large_scale_plans
):
    harness = StreamingJobHarness(spark, "stream_indicators", awkward_dir, tmp_path)
    harness.deliver(0, 0.5)
    harness.run()
    harness.deliver(0.5, 1)
    assert_same_rows(harness.run(), harness.expected)
    assert harness.expected["upper_band"].null_count < len(harness.expected) / 2


def test_streaming_rsi_is_stable_over_long_run_of_flat_prices(spark, tmp_path, output):
    source = FileStreamSource(tmp_path, schemas.CANDLE_ARCHIVE)
    for closes in ([10.0, 13.0] + [12.0] * 20_000, [12.0] * 50):
        rows = [
            ("ABC", "1s", source.count + n, 0, *[close] * 5)
            for n, close in enumerate(closes)
        ]
        indicators_df = stream_indicators(spark, source.add(*rows), output)
    assert indicators_df.selectExpr("min(rsi)", "max(rsi)").first() == pytest.approx(
        (75, 75)
    )


def make_trade_log_row(time_ms, price=1.0):
    return "trades.ABC", "ABC", None, trade_json(price=price, time=time_ms)


def test_window_closes_exactly_at_end_plus_allowed_lateness(
    spark, tmp_path, output, stop_before_write
):
    source = FileStreamSource(tmp_path, schemas.TRADE_LOG)

    def run(log_path):
        return to_sorted_tuples(
            stream_candles(spark, log_path, output, ["1s"]),
            "window_start",
            *schemas.MEASURES,
        )

    assert (
        run(source.add(make_trade_log_row(10_900, 5), make_trade_log_row(11_099))) == []
    )
    log_path = source.add(
        make_trade_log_row(10_100, 4),
        make_trade_log_row(11_100),
        make_trade_log_row(10_200, 9),
    )
    stop_before_write(3)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run(log_path)
    assert (
        run(log_path)
        == run(source.add(make_trade_log_row(10_300)))
        == [(10_000, 5, 5, 4, 4, 2)]
    )


def test_strict_mode_fails_stream_on_malformed_message(spark, tmp_path, output):
    log_path = FileStreamSource(tmp_path, schemas.TRADE_LOG).add(
        make_trade_log_row(0), make_trade_log_row(None)
    )
    with pytest.raises(StreamingQueryException, match="Cannot decode message 1"):
        stream_candles(spark, log_path, output, strict=True)


def test_store_writer_records_rejected_messages(spark, tmp_path, output):
    # The two invalid messages are synthetic.
    payloads = [candle_json(), candle_json(interval="5m"), candle_json(close="high")]
    log_path = FileStreamSource(tmp_path, schemas.CANDLE_LOG).add(
        *(("candles.1m", None, payload) for payload in payloads)
    )
    assert store.write_store(spark, log_path, output).count() == 5
    rejects = to_sorted_tuples(
        read_files(spark, f"{output}/rejects", schemas.REJECT_SCHEMA),
        "seq",
        "reason",
        "bad_key",
    )
    assert rejects == [(1, "unknown_interval", None), (2, "bad_value", "close")]


def test_history_keeps_both_versions_and_last_arrival_is_current(
    spark, tmp_path, output
):
    updates = [(60_000, 1), (60_000, 2), (60_000, 2), (0, 3)]
    rows = (
        ("candles.1m", None, candle_json(start=start, close=close))
        for start, close in updates
    )
    history_df = store.write_history(
        spark, FileStreamSource(tmp_path, schemas.CANDLE_LOG).add(*rows), output, 2
    )
    assert (
        to_sorted_tuples(history_df, "window_start", "is_current")
        == [(60_000, False)] * 2
    )
    current_df = read_current(spark, f"{output}/current", store.CURRENT_CANDLES_SCHEMA)
    assert to_sorted_tuples(
        current_df, "window_start", "window_end", "close_price"
    ) == [(0, 60_000, 3)]


def test_session_keeps_totals_when_closed_between_batches(spark, tmp_path, output):
    source = FileStreamSource(tmp_path, schemas.CANDLE_LOG)

    def run(closed_at, *days):
        session = (1, None, "ABC", datetime(2025, 1, 1), closed_at)
        sessions_path = write_rows(
            tmp_path / f"sessions-{days[0]}", [session], schemas.CHART_SESSIONS
        )
        log_path = source.add(
            *(("candles.1m", datetime(2025, 1, day), candle_json()) for day in days)
        )
        return to_sorted_tuples(
            live.count_deliveries(spark, log_path, sessions_path, output)
        )

    assert run(None, 1, 2) == [(1, 2, 2, 1)]
    assert (
        run(datetime(2025, 1, 4), 3, 4)
        == run(datetime(2025, 1, 4), 5)
        == [(1, 3, 3, 2)]
    )
    table = PartitionedTable(
        spark, f"{output}/deliveries", live.DELIVERIES_SCHEMA, ["closed_date"]
    )
    assert table.read().count() == 1
    assert table.splits()["2025-01-04",] == 2


def test_late_trade_merges_two_bursts_across_midnight(spark, tmp_path, output):
    source = FileStreamSource(tmp_path, schemas.TRADE_SCHEMA)

    def run(*offsets):
        path = source.add(*(("ABC", 1.0, 1.0, DAY + offset) for offset in offsets))
        bursts_df = trades.track_bursts(spark, path, output, min_trades=2)
        return to_sorted_tuples(bursts_df, "first_ts", "last_ts", "trade_count")

    assert run(-1500, -900, 900, 1000) == [
        (DAY - 1500, DAY - 900, 2),
        (DAY + 900, DAY + 1000, 2),
    ]
    assert run(-100) == [(DAY - 1500, DAY + 1000, 5)]


def test_duplicate_is_detected_many_batches_later(spark, tmp_path, output):
    source = FileStreamSource(tmp_path, schemas.TRADES)
    for trade_id in range(12):
        path = source.add(("ABC", 1.0, 1.0, 0, trade_id))
    trades.drop_resent_trades(spark, path, output, TriggerConfig(max_files=1))
    assert (
        read_current(spark, f"{output}/id_ranges", trades.ID_RANGES_SCHEMA).count() < 12
    )

    source.add(
        ("ABC", 2.0, 1.0, 0, 1), ("XYZ", 2.0, 1.0, 0, 1), ("ABC", 2.0, 1.0, 0, None)
    )
    deduplicated_df = trades.drop_resent_trades(spark, path, output)
    assert to_sorted_tuples(deduplicated_df, "seq") == [
        (seq,) for seq in (*range(12), 13, 14)
    ]


def test_cascaded_windows_stay_open_across_restart(spark, tmp_path, output):
    source = FileStreamSource(tmp_path, schemas.TRADE_SCHEMA)

    def run(*ticks):
        path = source.add(*(("ABC", price, 1.0, time_ms) for time_ms, price in ticks))
        closed_df = stream_cascaded_candles(spark, path, output, ["11m"])
        return to_sorted_tuples(
            closed_df, "window_start", *schemas.MEASURES, "active_seconds"
        )

    assert run((5000, 2.0), (1000, 1.0)) == []
    assert (
        run((5500, 3.0), (660_100, 9.0)) == run((2000, 7.0)) == [(0, 2, 3, 1, 3, 3, 2)]
    )


def test_catch_up_resumes_every_stage(spark, tmp_path, output):
    source = FileStreamSource(tmp_path, schemas.FEED_FRAMES)

    def run(*times):
        events = (f'{{"data": {trade_json(time=time_ms)}}}' for time_ms in times)
        frames_path = source.add(*((0, None, event) for event in events))
        return to_sorted_tuples(
            catch_up(spark, frames_path, output, ["abc"], ["1s"]),
            "window_start",
            "volume",
        )

    assert run(0, 1500, 10, None) == [(0, 2)]
    assert run(1600, 9000) == run() == [(0, 2), (1000, 2)]
    assert to_sorted_tuples(
        read_files(spark, f"{output}/candles/rejects", schemas.REJECT_SCHEMA), "seq"
    ) == [(3,)]


def test_job_keeps_running_with_processing_time_trigger(spark, tmp_path, output):
    source = FileStreamSource(tmp_path, schemas.TRADE_SCHEMA)
    source.add(("ABC", 1.0, 1.0, 0))
    path = source.add(("ABC", 2.0, 1.0, 1))
    trigger = TriggerConfig(every="100 milliseconds", max_files=1)
    job_thread = threading.Thread(
        target=trades.track_forming_candles, args=(spark, path, output, ["1s"], trigger)
    )
    job_thread.start()
    deadline = time.monotonic() + 120
    while (
        not (tmp_path / "output/candles/version=2").exists()
        and time.monotonic() < deadline
    ):
        time.sleep(0.1)
    (query,) = spark.streams.active
    query.stop()
    job_thread.join()
    partial_candles_df = read_current(
        spark, f"{output}/candles", schemas.PARTIAL_CANDLE_SCHEMA
    )
    assert to_sorted_tuples(partial_candles_df, *schemas.MEASURES) == [(1, 2, 1, 2, 2)]


def test_kafka_source_subscribes_by_topic_prefix_or_name():
    prefix_options = kafka.build_source_options("broker:9092")
    assert prefix_options["subscribePattern"] == r"trades\..*"
    assert prefix_options["startingOffsets"] == "earliest"
    topic_options = kafka.build_source_options(
        "broker:9092", topics=["t1", "t2"], latest=True
    )
    assert (topic_options["subscribe"], topic_options["startingOffsets"]) == (
        "t1,t2",
        "latest",
    )


def test_ingestion_preserves_order_within_kafka_partition(spark, tmp_path, output):
    schema = "offset bigint, topic string, partition int, timestamp timestamp, key binary, value binary"
    source = FileStreamSource(tmp_path, schema)

    def ingest(*records):
        rows = (
            (topic, 0, datetime(2025, 1, day), b"K", value)
            for topic, day, value in records
        )
        return kafka.ingest_records(
            stream_files(spark, source.add(*rows), schema), output
        )

    ingest(("a", 3, b"second"), ("a", 1, b"third"), ("b", 2, b"first"))
    log_df = ingest(("b", 1, b"fourth"))
    assert to_sorted_tuples(log_df, "seq", "payload") == [
        (1, "first"),
        (2, "second"),
        (3, "third"),
        (4, "fourth"),
    ]
    assert to_sorted_tuples(kafka.to_kafka_records(log_df))[0] == ("a", b"K", b"second")
