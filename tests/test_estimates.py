"""Compare sketch-based estimates with exact results."""

import bisect

from pyspark.sql.functions import col, desc, floor, lit, timestamp_seconds

from tests.support import run_sql
from wickline.operators.audience import estimate_symbol_viewers
from wickline.queries import sql_parts as sql
from wickline.queries.audits import approx_feed_latency
from wickline.queries.market import approx_trade_size_quantiles
from wickline.queries.users import approx_symbol_viewers


def assert_percentiles_within_tolerance(row, values):
    assert values[0] <= row.p50 <= row.p90 <= row.p99 <= values[-1]
    for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert (
            bisect.bisect_left(values, estimate) <= (quantile + 0.005) * len(values) + 1
        )
        assert (
            bisect.bisect_right(values, estimate)
            >= (quantile - 0.005) * len(values) - 1
        )


def test_trade_size_percentiles(spark, any_data_dir):
    statement = f"""WITH {sql.POSITIVE_TRADES}
        SELECT symbol, list(trade_size ORDER BY trade_size) AS sizes FROM used GROUP BY ALL"""
    exact = {
        row["symbol"]: row["sizes"]
        for row in run_sql(any_data_dir, statement).to_pylist()
    }
    rows = approx_trade_size_quantiles(spark, any_data_dir).collect()
    assert sorted(row.symbol for row in rows) == sorted(exact)
    for row in rows:
        assert row.trade_count == len(exact[row.symbol])
        assert_percentiles_within_tolerance(row, exact[row.symbol])


def test_feed_latency_percentiles(spark, any_data_dir):
    statement = f"""WITH {sql.FRAMED_EVENTS}
        SELECT receiver, received // 3600000 * 3600000 AS hour_start,
            list(received - event_ts) AS delays
        FROM (SELECT *, epoch_us(received_at) // 1000 AS received
            FROM events WHERE event_ts NOTNULL)
        GROUP BY ALL"""
    groups = run_sql(any_data_dir, statement).to_pylist()
    exact = {
        (row["receiver"], row["hour_start"]): sorted(row["delays"]) for row in groups
    }
    rows = approx_feed_latency(spark, any_data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact)
    for row in rows:
        delays = exact[row[:2]]
        assert (row.frame_count, row.max_delay_ms) == (len(delays), delays[-1])
        assert_percentiles_within_tolerance(row, delays)


def test_viewer_counts(spark, any_data_dir):
    statement = """
        WITH seen AS (
            SELECT * FROM (
                SELECT unnest(symbols) AS symbol, requested_at::DATE AS view_date, user_id
                FROM history_requests
                UNION ALL SELECT symbol, connected_at::DATE, user_id FROM chart_sessions)
            WHERE symbol NOTNULL AND user_id NOTNULL)
        SELECT symbol, view_date, count(*) AS views, count(DISTINCT user_id) AS today,
            (SELECT count(DISTINCT user_id) FROM seen s
                WHERE s.symbol = seen.symbol AND s.view_date <= seen.view_date) AS so_far
        FROM seen GROUP BY symbol, view_date"""
    daily_counts = run_sql(any_data_dir, statement).to_pylist()
    exact = {(row["symbol"], row["view_date"]): row for row in daily_counts}
    rows = approx_symbol_viewers(spark, any_data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact)
    for row in rows:
        expected = exact[row[:2]]
        assert row.view_count == expected["views"]
        for estimate, exact_count in (
            (row.day_viewers, expected["today"]),
            (row.total_viewers, expected["so_far"]),
        ):
            assert estimate >= 1 and abs(estimate - exact_count) <= max(
                2, 0.05 * exact_count
            )


def test_viewer_counts_at_high_cardinality(spark):
    sessions = spark.range(300_000).select(
        lit("ABC").alias("symbol"),
        (col("id") % 200_000).alias("user_id"),
        timestamp_seconds(floor(col("id") / 150_000) * 86_400).alias("connected_at"),
    )
    requests = sessions.selectExpr(
        "array(symbol) symbols", "user_id", "connected_at requested_at"
    )
    latest = (
        estimate_symbol_viewers(requests, sessions).orderBy(desc("view_date")).first()
    )
    assert latest.view_count == 300_000
    assert (
        abs(latest.day_viewers / 150_000 - 1) < 0.05
        and abs(latest.total_viewers / 200_000 - 1) < 0.05
    )
