"""Tests for the execution plan properties that queries rely on at scale."""

import re

import pytest

from wickline.plans.slicing import SLICE_ROWS_SETTING
from wickline.queries import get_catalog


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(name):
        get_catalog()[name](spark, str(data_root / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_multi_interval_candles_use_one_scan_one_shuffle_and_no_python_udfs(plan_of):
    plan = plan_of("multi_interval_candles")
    assert (
        parse_operators(plan).count("Scan")
        == parse_operators(plan).count("Exchange")
        == 1
    )
    assert parse_operators(plan).count("HashAggregate") == 2
    assert "Python" not in plan
    assert "trade_id" not in plan


@pytest.mark.parametrize(
    "name", ["trade_rejects", "store_log_reconciliation", "approx_feed_latency"]
)
def test_payloads_are_parsed_once_unless_type_is_ambiguous(plan_of, name):
    plan = plan_of(name)
    conditional_parses = plan.count("THEN from_json(")
    assert conditional_parses <= 1
    assert plan.count("from_json(") - conditional_parses == 1


@pytest.mark.parametrize("name", ["top_movers", "chart_series", "realized_volatility"])
def test_interval_filter_is_pushed_down(plan_of, name):
    assert re.search(r"PushedFilters: .*EqualTo\(interval_label,1[mh]\)", plan_of(name))


def test_window_group_limit_is_applied_before_shuffle(plan_of):
    operators = parse_operators(plan_of("latest_field_samples"))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize(
    "name", ["macd", "on_balance_volume", "chart_pattern_detection"]
)
def test_ordered_operators_share_one_shuffle_after_deduplication(plan_of, name):
    operators = parse_operators(plan_of(name))
    assert (operators.count("Exchange"), operators.count("Sort")) == (2, 1)


@pytest.mark.parametrize(
    "name",
    ["late_trade_audit", "market_breadth", "asof_candle_lookup", "correlated_peers"],
)
def test_plan_has_no_single_partition_exchange_or_cross_join(plan_of, name):
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop", plan_of(name))


@pytest.mark.parametrize(
    "name", ["late_trade_audit", "disorder_allowance_tuning", "candle_close_delay"]
)
def test_sliced_lateness_windows_use_aggregates_not_raw_trades(
    spark, data_root, configure, name
):
    configure(SLICE_ROWS_SETTING, "100")
    result = get_catalog()[name](spark, str(data_root / "sf0.001"))

    def find_windows(node):
        if node.nodeName() == "Window":
            return [node.toString()]
        children = node.children()
        return [
            plan
            for i in range(children.size())
            for plan in find_windows(children.apply(i))
        ]

    windows = find_windows(result._jdf.queryExecution().optimizedPlan())
    assert windows and all(
        "_slice" in window and "trade_size" not in window for window in windows
    )


def test_sliced_ema_does_not_reshuffle_input_rows(plan_of, configure):
    configure(SLICE_ROWS_SETTING, "10")
    plan = plan_of("macd")
    assert (
        len(
            re.findall(
                r"hashpartitioning\(symbol#\d+, interval_label#\d+, _slice", plan
            )
        )
        == 1
    )
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|collect_list", plan
    )
