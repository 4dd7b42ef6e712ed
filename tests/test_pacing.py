"""Tests for streaming file ingestion: rate limits, old files and out-of-order detection."""

import os
import time
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import FileStreamSource, trade_json, to_sorted_tuples, write_rows
from wickline import schemas
from wickline.jobs.upkeep import list_consumed
from wickline.sources.files import read_files, stream_files
from wickline.streaming import kafka, watermarked
from wickline.streaming.candles import stream_candles, stream_cascaded_candles
from wickline.streaming.capture import REJECTED_LINES_SCHEMA, import_capture
from wickline.streaming.runner import LogSource, TriggerConfig, for_each_batch
from wickline.streaming.trades import drop_resent_trades


def logged(seq, symbol, time_ms):
    return seq, f"trades.{symbol}", symbol, None, trade_json(symbol, seq, time=time_ms)


def typed(seq, symbol, time_ms):
    return seq, symbol, float(seq), 1.0, time_ms


def test_topic_partitioned_log_yields_same_candles_for_any_batch_size(spark, tmp_path):
    for offset, symbol in enumerate("ABC"):
        rows = [logged(seq, symbol, 200 * seq) for seq in range(offset, 60, 3)]
        write_rows(
            tmp_path / f"log/topic [{symbol}]/rows.parquet", rows, schemas.TRADE_LOG
        )

    def run(name, trigger):
        output = str(tmp_path / name)
        candles = to_sorted_tuples(
            stream_candles(spark, str(tmp_path / "log"), output, ["1s"], pace=trigger)
        )
        return candles, to_sorted_tuples(
            read_files(spark, f"{output}/candle_log", schemas.CANDLE_LOG)
        )

    (expected, expected_log), (actual, actual_log) = run("whole", TriggerConfig()), run(
        "paced", TriggerConfig(max_files=1)
    )
    assert expected == actual and len(expected) == 33
    assert len(list(tmp_path.glob("paced/candle_log/batch=*"))) == 3
    assert len({seq for seq, *_ in actual_log}) == 33
    assert [row[-1] for row in actual_log] == [row[-1] for row in expected_log]


@pytest.mark.parametrize(
    ("job", "schema", "row_of", "stopped_write"),
    [
        (partial(stream_candles, backlog=True), schemas.TRADE_LOG, logged, 4),
        (partial(stream_candles, backlog=True), schemas.TRADE_LOG, logged, 7),
        (stream_cascaded_candles, schemas.TRADE_SCHEMA, typed, 2),
    ],
    ids=["while holding", "while closing", "cascade"],
)
def test_batched_backlog_recovers_from_failure_without_marking_trades_late(
    spark, tmp_path, output, stop_before_write, job, schema, row_of, stopped_write
):
    def write_trades(seq, *times):
        rows = [
            row_of(seq + offset, "A", time_ms) for offset, time_ms in enumerate(times)
        ]
        write_rows(tmp_path / f"log/{seq}.parquet", rows, schema)

    def run():
        candles = job(
            spark,
            str(tmp_path / "log"),
            output,
            ["1m"],
            pace=TriggerConfig(max_files=1),
        )
        return to_sorted_tuples(
            candles, "window_start", "open_price", "close_price", "volume"
        )

    write_trades(1, 10, 130_000)
    write_trades(3, 20, 60_000)
    write_trades(5, 60_001, 30)
    stop_before_write(stopped_write)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run()
    assert os.path.isdir(f"{output}/held/batch=1")
    assert run() == [(0, 1, 6, 3), (60_000, 4, 5, 2)]

    write_trades(7, 40, 200_000)
    write_trades(9, 50, 130_001)
    assert run() == [(0, 1, 6, 3), (60_000, 4, 5, 2), (120_000, 2, 10, 2)]
    late = read_files(spark, f"{output}/late", "window_start bigint, volume double")
    assert to_sorted_tuples(late) == [(0, 2)]
    assert not os.path.exists(f"{output}/held/batch=4")


def test_restart_keeps_committed_batches_when_trigger_config_changes(
    spark, tmp_path, output
):
    path = write_rows(tmp_path / "log", [(None,), *zip(range(9))], "seq bigint")
    batches = []

    def process_batch(batch_df, batch_id):
        batches.append((batch_id, [seq for (seq,) in to_sorted_tuples(batch_df)]))
        if len(batches) == 2:
            raise OSError("stopped by the test")

    limited_trigger = TriggerConfig(max_bytes=os.path.getsize(path) // 3 + 1)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        for_each_batch(
            LogSource(spark, path, "seq bigint"), process_batch, output, limited_trigger
        )
    for_each_batch(
        LogSource(spark, path, "seq bigint"), process_batch, output, TriggerConfig()
    )
    assert batches == [
        (1, [None, 0, 1, 2]),
        (2, [3, 4, 5]),
        (2, [3, 4, 5]),
        (3, [6, 7, 8]),
    ]


def test_batches_processed_by_all_consumers_are_listed_for_expiry(spark, tmp_path):
    log, fast, slow, new = (
        str(tmp_path / name) for name in ("log", "quick", "slow", "new")
    )
    for batch_id, consumers in enumerate([[], [fast, slow], [fast]]):
        write_rows(
            tmp_path / f"log/batch={batch_id}/rows.parquet", [(batch_id,)], "seq bigint"
        )
        for output in consumers:
            for_each_batch(
                LogSource(spark, log, "seq bigint"),
                lambda *_: None,
                output,
                TriggerConfig(),
            )
    assert to_sorted_tuples(list_consumed(spark, log, [fast, slow])) == [
        (f"{log}/batch=0", 0)
    ]
    assert to_sorted_tuples(list_consumed(spark, log, [fast, new])) == []


def test_reads_new_file_with_old_modification_time(spark, tmp_path, output):
    source = FileStreamSource(tmp_path, schemas.TRADES)
    drop_resent_trades(spark, source.add(("ABC", 1.0, 1.0, 0, 1)), output)
    path = source.add(("ABC", 1.0, 1.0, 0, 2))
    old_mtime = time.time() - 400 * 86_400
    os.utime(source.folder / "1.parquet", (old_mtime, old_mtime))
    assert to_sorted_tuples(drop_resent_trades(spark, path, output), "seq") == [
        (0,),
        (1,),
    ]


def test_out_of_order_file_fails_job_or_is_treated_as_late_data(
    spark, tmp_path, output
):
    log = str(tmp_path / "log")
    write_rows(
        tmp_path / "log/new",
        [logged(5, "A", 0), logged(6, "A", 9000)],
        schemas.TRADE_LOG,
    )
    published = to_sorted_tuples(stream_candles(spark, log, output, ["1s"]))
    write_rows(tmp_path / "log/old", [logged(2, "A", 10)], schemas.TRADE_LOG)
    with pytest.raises(StreamingQueryException, match="seq 2, after 6"):
        stream_candles(spark, log, output, ["1s"])
    lenient = TriggerConfig(any_order=True)
    assert (
        to_sorted_tuples(stream_candles(spark, log, output, ["1s"], pace=lenient))
        == published
    )
    late = read_files(spark, f"{output}/late", schemas.PARTIAL_CANDLE_SCHEMA)
    assert to_sorted_tuples(late, "window_start", "trade_count", "first_seq") == [
        (0, 1, 2)
    ]


@pytest.mark.parametrize(
    "job", [stream_cascaded_candles, watermarked.stream_watermarked_candles]
)
def test_out_of_range_timestamps_do_not_fail_job(spark, tmp_path, output, job):
    times = [0, -(2**62), 1_742_860_800_000_000_000, 2**63 - 1]
    path = FileStreamSource(tmp_path, schemas.TRADE_SCHEMA).add(
        *(("ABC", 1.0, 1.0, time_ms) for time_ms in times)
    )
    assert (0, 1) in to_sorted_tuples(
        job(spark, path, output, ["1m"]), "window_start", "volume"
    )


def test_watermarked_intervals_share_one_persistent_state_store(
    spark, tmp_path, output, capsys
):
    source = FileStreamSource(tmp_path, schemas.TRADE_SCHEMA)

    def run(*times):
        path = source.add(*(("ABC", 1.0, 1.0, time_ms) for time_ms in times))
        closed = watermarked.stream_watermarked_candles(
            spark, path, output, ["1s", "1m"]
        )
        return to_sorted_tuples(closed, "interval_label", "window_start", "trade_count")

    assert run(0, 1100) == [("1s", 0, 1)]
    assert run(5, 60_100) == [("1m", 0, 3), ("1s", 0, 1), ("1s", 1000, 1)]
    watermarked.build_windowed_candles(
        stream_files(spark, str(source.folder), schemas.TRADE_SCHEMA)
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("StateStoreSave") == plan.count("StreamingRelation") == 1


def test_relay_preserves_record_order_and_resumes_offsets(spark, tmp_path, output):
    def relay(name, *seqs):
        rows = [(seq, f"trades.{seq % 2}", None, None, str(seq)) for seq in seqs]
        write_rows(tmp_path / "log" / name, rows, schemas.TRADE_LOG)
        return kafka.relay_log(spark, str(tmp_path / "log"), output)

    relay("first", 4, 1, 2)
    published = to_sorted_tuples(
        relay("second", 9, 8, 5), "topic", "seq", "offset", "payload"
    )
    assert [row[2:] for row in published] == [*enumerate("248"), *enumerate("159")]

    log = read_files(spark, str(tmp_path / "log"), schemas.TRADE_LOG).repartition(3)
    records = (
        kafka.to_kafka_records(log)
        .selectExpr("*", "spark_partition_id() AS task")
        .toPandas()
    )
    assert records.groupby("topic").task.nunique().max() == 1
    assert records.groupby("topic").value.agg(b"".join).tolist() == [b"248", b"159"]


def test_text_capture_is_sequenced_by_file_and_line(spark, tmp_path, output, configure):
    configure("spark.sql.files.maxPartitionBytes", "500")
    capture_dir = tmp_path / "capture"
    capture_dir.mkdir()

    def run(name, lines):
        (capture_dir / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
        return import_capture(spark, str(capture_dir), output, ["ö"])

    def make_frame(price):
        return f'{{"data": {trade_json("Ö", price, time=100 * price)}}}'

    initial_rows = to_sorted_tuples(
        run("1970-01-01T0001.jsonl", ["", *map(make_frame, range(2, 30)), "cut {"])
    )
    log = run("1970-01-01T0002.jsonl", [make_frame(40)])
    assert to_sorted_tuples(log)[:-1] == initial_rows
    positions = [
        row[1:] for row in to_sorted_tuples(log, "seq", "minute_start", "line_no")
    ]
    assert positions == [*((60_000, line_no) for line_no in range(2, 30)), (120_000, 1)]
    rejects = to_sorted_tuples(
        read_files(spark, f"{output}/rejects", REJECTED_LINES_SCHEMA), "file", "line_no"
    )
    assert rejects == [("1970-01-01T0001.jsonl", 1), ("1970-01-01T0001.jsonl", 30)]
    candles = stream_candles(
        spark, f"{output}/trade_log", str(tmp_path / "candles"), ["1s"]
    )
    assert to_sorted_tuples(candles, "open_price", "close_price") == [
        (2, 9),
        (10, 19),
        (20, 29),
    ]
