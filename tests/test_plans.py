"""Test plan building blocks against plain Python references and under data skew."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, lit, spark_partition_id, when

from tests.support import frame, to_sorted_tuples
from wickline.plans import joins, slicing
from wickline.plans.components import find_component_roots
from wickline.plans.joins import asof_join, salted_join
from wickline.plans.ordered import (
    LAST_ROW,
    PREVIOUS_ROW,
    OrderedFrame,
    Smoothing,
    running_max,
    running_sum,
)
from wickline.plans.range_max import range_maxima
from wickline.plans.ranking import top_n
from wickline.plans.recurrence import scan

SCHEMA = "key string, position bigint, value bigint"
ROWS_PER_KEY = {"hot": 90, None: 40, "Ö": 20, "short": 2}


@pytest.fixture
def values():
    rng = random.Random(1)
    return {
        key: [rng.randint(-9, 9) for _ in range(length)]
        for key, length in ROWS_PER_KEY.items()
    }


@pytest.fixture(params=["sampled slices", "divided ranges"])
def ordered(request, spark, values, large_scale_plans, monkeypatch):
    if request.param == "divided ranges":
        monkeypatch.setattr(slicing, "MAX_RANGES", 8)
        monkeypatch.setattr("wickline.plans.ordered._BROADCAST_SLICES", 0)
    rows = [
        (key, index, value)
        for key, series in values.items()
        for index, value in enumerate(series)
    ]
    result = OrderedFrame.by(frame(spark, rows, SCHEMA), ["key"], ["position"])
    assert result.cut_rows is not None
    return result


def test_running_aggregates_continue_across_slices(ordered, values):
    totals = ordered.running(
        so_far=running_sum("value"),
        whole=running_sum("value", LAST_ROW),
        peak=running_max(when(col("value") > 6, col("value")), PREVIOUS_ROW),
    )
    rows = totals.frame.collect()
    assert len(rows) == sum(ROWS_PER_KEY.values())
    for row in rows:
        series = values[row.key]
        assert row.so_far == sum(series[: row.position + 1])
        assert row.whole == sum(series)
        assert row.peak == max(
            (value for value in series[: row.position] if value > 6), default=None
        )


def test_bounded_windows_span_short_and_empty_slices(ordered, values):
    result = ordered.where(col("value") > 2).nearby(
        lambda window: {
            "around": collect_list("position").over(window.rowsBetween(-7, 4))
        },
        before=7,
        after=4,
    )
    expected = {}
    for key, series in values.items():
        positions = [index for index, value in enumerate(series) if value > 2]
        expected |= {
            (key, index): positions[max(n - 7, 0) : n + 5]
            for n, index in enumerate(positions)
        }
    rows = result.frame.collect()
    assert len(rows) == len(expected)
    assert {(row.key, row.position): row.around for row in rows} == expected


def test_smoothing_uses_full_history_of_each_key(ordered, values):
    rows = ordered.smooth(level=Smoothing(col("value"), lit(0.001))).frame.collect()
    for key, series in values.items():
        expected = itertools.accumulate(
            series, lambda y, x: y + (x - y) / 1000, initial=0
        )
        actual = sorted((row.position, row.level) for row in rows if row.key == key)
        assert [level for _, level in actual] == pytest.approx(
            list(expected)[1:], abs=1e-14
        )


def test_splits_only_hot_keys_into_balanced_slices(spark):
    row_id = col("id")
    key = when(row_id % 3 == 0, "hot").otherwise((row_id % 100).cast("string"))
    # Half of the rows tie on the first sort column, and the rest are heavily skewed.
    time = when(row_id % 2 == 0, 0).otherwise(row_id * row_id * row_id)
    df = spark.range(900_000).select(key.alias("key"), time.alias("time"), "id")
    boundaries = slicing.find_slice_boundaries(df, ["key"], ["time", "id"])
    assert {boundary.key for boundary in boundaries.starts} == {"hot"}
    sliced_df = slicing.with_slice_number(
        df, "slice", boundaries, ["key"], ["time", "id"]
    )
    assert (
        sliced_df.groupBy("key", "slice").count().agg(F.max("count")).first()[0]
        < 110_000
    )


def test_slice_size_stays_bounded_when_table_exceeds_sample_limit(
    spark, configure, monkeypatch
):
    configure(slicing.SLICE_ROWS_SETTING, "2000")
    monkeypatch.setattr(slicing, "MAX_RANGES", 16)
    df = spark.range(600_000).withColumn("key", col("id") % 3)
    boundaries = slicing.find_slice_boundaries(df, ["key"], ["id"])
    sliced_df = slicing.with_slice_number(df, "slice", boundaries, ["key"], ["id"])
    assert len(boundaries.starts) < 30
    assert (
        sliced_df.groupBy("key", "slice").count().agg(F.max("count")).first()[0] < 8000
    )


def test_small_keys_are_not_sliced(spark):
    df = spark.range(200_000).withColumn("key", col("id") % 50)
    assert OrderedFrame.by(df, ["key"], ["id"]).cut_rows is None


@given(
    st.lists(st.tuples(st.floats(0, 1), st.floats(-1e6, 1e6)), min_size=1),
    st.floats(-1e6, 1e6),
)
def test_vectorized_scan_matches_sequential_loop(steps, start):
    decay, terms = map(np.array, zip(*steps))
    expected = itertools.accumulate(
        steps, lambda y, step: step[0] * y + step[1], initial=start
    )
    assert scan(decay, terms, start) == pytest.approx(list(expected)[1:], abs=1e-6)


def test_scan_overflow_does_not_propagate_past_reset():
    assert scan(np.array([0.0, 0.0, 0.5]), np.array([np.inf, 2.0, 1.0]), 0.0)[
        1:
    ].tolist() == [2, 2]


@pytest.mark.parametrize("count", [2, 1500])
def test_top_n_below_and_above_group_limit(spark, count):
    df = spark.range(5_000).withColumn("key", col("id") % 2)
    expected = [
        (key, rank, 5000 + key - 2 * rank)
        for key in (0, 1)
        for rank in range(1, count + 1)
    ]
    assert (
        to_sorted_tuples(top_n(df, ["key"], [desc("id")], count), "key", "rank", "id")
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("fixed_salt_cores", [0, 1000])
def test_salted_join_matches_unsalted_join(
    spark, large_scale_plans, monkeypatch, fixed_salt_cores, how
):
    monkeypatch.setattr(joins, "_FIXED_SALT_CORES", fixed_salt_cores)
    keys = [7] * 30 + [None] * 9 + [1, 2, 3, 3, 3]
    df = spark.createDataFrame(list(enumerate(keys)), "id int, key int")
    lookup_rows = [
        (7, "hot"),
        (7, "twice"),
        (1, "rare"),
        (None, "null"),
        (2**40, "unused"),
    ]
    lookup_df = spark.createDataFrame(lookup_rows, "key bigint, value string")
    assert to_sorted_tuples(
        salted_join(df, lookup_df, ["key"], "id", how)
    ) == to_sorted_tuples(df.join(lookup_df, "key", how))


def test_salted_join_spreads_hot_key_across_partitions_on_large_cluster(
    spark, large_scale_plans, configure
):
    configure("spark.sql.shuffle.partitions", "40")
    configure("spark.sql.adaptive.enabled", "false")
    df = spark.range(3000).selectExpr("id", "least(id, 1) AS key")
    joined_df = salted_join(df, spark.range(2).toDF("key"), ["key"], "id")
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 3000
        and len(partition_sizes) > 30
        and max(partition_sizes) < 300
    )


def test_asof_join_matches_latest_row_at_or_before_timestamp(spark):
    right_df = frame(spark, [("a", 10, 1), ("a", 20, 2), ("b", 0, 3)], SCHEMA)
    left_rows = [
        (1, "a", 9),
        (2, "a", 10),
        (3, "a", 19),
        (4, "a", 99),
        (5, "a", None),
        (6, None, 50),
    ]
    left_df = frame(spark, left_rows, "id int, key string, time bigint")
    joined_df = asof_join(left_df, right_df, ["key"], col("time"), col("position"))
    assert to_sorted_tuples(joined_df, "id", "value") == [
        (1, None),
        (2, 1),
        (3, 1),
        (4, 2),
        (5, None),
        (6, None),
    ]


def test_range_maxima_of_every_range(spark):
    series = random.Random(2).sample(range(1000), 37)
    spans = list(itertools.product(range(len(series) + 1), repeat=2))
    points = [("k", index, len(series), value) for index, value in enumerate(series)]
    ranges = [("k", range_id, *span) for range_id, span in enumerate(spans)]
    maxima_df = range_maxima(
        frame(spark, points, "key string, index bigint, size bigint, value bigint"),
        frame(spark, ranges, "key string, id int, start bigint, stop bigint"),
        ["key"],
        "id",
    )
    assert to_sorted_tuples(maxima_df) == [
        (n, max(series[a:b])) for n, (a, b) in enumerate(spans) if a < b
    ]


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(3).sample(range(40), 40)
    edges = [
        *itertools.pairwise(chain),
        *((150, leaf) for leaf in range(100, 150)),
        (200, 200),
    ]
    roots_df = find_component_roots(frame(spark, edges, "node int, other int"))
    assert to_sorted_tuples(roots_df) == [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in range(101, 151)
    ]
