"""Tests for JSON history responses: partitioning across tasks and edge-case requests."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import frame, to_sorted_tuples
from wickline import schemas
from wickline.operators import history
from wickline.session import checkpoint


def build_responses(spark, request_specs, samples):
    rows = [
        (request_id, None, None, symbols, count)
        for request_id, symbols, count in request_specs
    ]
    requests = frame(spark, rows, schemas.HISTORY_REQUESTS)
    candle_history = history.lookup_candle_history(
        requests, frame(spark, samples, schemas.FIELD_SAMPLES), ["1m"]
    )
    return history.build_json_responses(requests, checkpoint(candle_history))


@pytest.mark.parametrize("symbols", [["A"], ["A", "B"]])
def test_partitions_by_response_size_even_for_identical_requests(
    spark, configure, monkeypatch, symbols
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(history, "_CANDLES_PER_TASK", 1000, raising=False)
    samples = [
        (symbol, "1m", "open", start, 1.0) for symbol in symbols for start in range(20)
    ]
    responses = build_responses(spark, [(i, symbols, 20) for i in range(1000)], samples)
    row_counts = [
        count for _, count in responses.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(row_counts) == 1000
    assert max(row_counts) * len(samples) < 4000


def test_json_is_not_aggregated_before_shuffle(spark, capsys):
    build_responses(
        spark, [(1, ["A", "B"], 5)], [("A", "1m", "open", 0, 1.0)]
    ).explain()
    plan = capsys.readouterr().out
    assert re.search(
        r"partial_collect_list\(member.*\n.*Exchange \w+\(request_id", plan
    )


def test_merges_duplicate_and_null_request_ids_and_skips_empty_requests(spark):
    request_specs = [
        (None, ["Y"], 1),
        (None, ["X"], 1),
        (1, ["X"], None),
        (1, ["X"], None),
        (2, ["X", None, "X"], 3),
        (3, ["A", ""], -1),
        (4, [], 1),
        (5, None, 1),
        (6, [None], 1),
    ]
    assert to_sorted_tuples(
        build_responses(spark, request_specs, [("A", "1m", "open", 0, 1.0)])
    ) == [
        (None, '{"X":{"1m":[]},"Y":{"1m":[]}}'),
        (1, '{"X":{"1m":[]},"X":{"1m":[]}}'),
        (2, '{"X":{"1m":[]}}'),
        (3, '{"":{"1m":[]},"A":{"1m":[]}}'),
    ]
