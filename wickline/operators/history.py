"""Serve requests for the latest candles of multiple symbols from the serving store.

Many requests overlap, so they are deduplicated into distinct (symbol, count) queries. Each query is
evaluated once, and the results are joined back to the requests.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    create_map,
    explode,
    flatten,
    greatest,
    least,
    length,
    lit,
    map_values,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    when,
)

from wickline.functions.intervals import CHART_CANDLES, INTERVALS
from wickline.functions.numbers import bit_length
from wickline.operators.candles import filter_by_intervals
from wickline.operators.store import align_fields
from wickline.plans.joins import balanced_join, summary_join
from wickline.plans.ordered import OrderedFrame, running_sum
from wickline.schemas import FIELDS, MEASURES, SERIES_KEY

_QUESTION = ("symbol", "candle_count")
# A candle is about 110 bytes of JSON, so each task handles roughly 55 MB of responses.
_CANDLES_PER_TASK = 500_000


def explode_requested_symbols(requests: DataFrame) -> DataFrame:
    """Return one row per request and distinct symbol, with the requested candle count."""
    candle_count = greatest(coalesce("candle_count", lit(CHART_CANDLES)), lit(0))
    return requests.select(
        "request_id",
        explode(array_distinct("symbols")).alias("symbol"),
        candle_count.alias("candle_count"),
    ).where(col("symbol").isNotNull())


def lookup_candle_history(
    requests: DataFrame, samples: DataFrame, intervals: Sequence[str] = INTERVALS
) -> DataFrame:
    """Return ``charts`` per requested symbol and count: a map of interval to candles, oldest first.

    The count applies per field, so misaligned fields can produce extra candles containing nulls.
    """
    queries = explode_requested_symbols(requests).select(*_QUESTION).distinct()
    candle_count = col("candle_count")
    # Join on power-of-two tiers so that a small request skips most of a long series.
    query_tiers = queries.withColumn(
        "tier", explode(sequence(lit(1), bit_length(candle_count)))
    )
    candles = _get_recent_candles(filter_by_intervals(samples, *intervals), queries)
    candles = candles.withColumn("tier", bit_length(col("recency")))

    candle = struct(
        "window_start",
        *(
            when(col(_recency_column_name(name)) <= candle_count, col(name)).alias(name)
            for name in MEASURES
        ),
    )
    chart_entries = []
    for label in intervals:
        is_selected = (col("interval_label") == label) & (
            col("recency") <= candle_count
        )
        chart_entries += [
            lit(label),
            sort_array(collect_list(when(is_selected, candle))),
        ]
    return (
        query_tiers.join(candles, ["symbol", "tier"], "left")
        .groupBy(*_QUESTION)
        .agg(create_map(*chart_entries).alias("charts"))
    )


def build_candle_lists(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Return one row per request, symbol and interval, with its list of ``candles``."""
    return _join_results_to_requests(
        explode_requested_symbols(requests), results
    ).select(
        "request_id", "symbol", explode("charts").alias("interval_label", "candles")
    )


def build_json_responses(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Build one JSON ``response`` per request, with candle lists nested by symbol and interval.

    Responses are much larger than the input requests and results, so the task count is based on
    the estimated output size.
    """
    candle_schema = ", ".join(
        ["window_start: bigint", *(f"{field}: double" for field in FIELDS)]
    )
    charts = col("charts").cast(f"map<string, array<struct<{candle_schema}>>>")
    document = to_json(create_map("symbol", charts), {"ignoreNullFields": "false"})
    # Strip the outer braces so that a symbol's JSON can be concatenated into any response.
    serialized = results.select(*_QUESTION, document.alias("document")).select(
        *_QUESTION, substring("document", 2, length("document") - 2).alias("member")
    )
    requested_symbols = explode_requested_symbols(requests)
    tasks = _estimate_response_tasks(requested_symbols, results)
    is_single_symbol = count("*").over(Window.partitionBy("request_id")) == 1
    members = _join_results_to_requests(
        requested_symbols.withColumn("is_alone", is_single_symbol), serialized, tasks
    )
    response = concat(lit("{"), "members", lit("}"))
    return _concat_json_members(members, tasks).select(
        "request_id", response.alias("response")
    )


def _join_results_to_requests(
    requested_symbols: DataFrame, results: DataFrame, tasks: int | None = None
) -> DataFrame:
    return balanced_join(
        requested_symbols, results, _QUESTION, spread_by="request_id", tasks=tasks
    )


def _estimate_response_tasks(requested_symbols: DataFrame, results: DataFrame) -> int:
    """Estimate the task count from the total candles, adding one per result for JSON overhead."""
    result_size = size(flatten(map_values("charts"))) + 1
    result_sizes = results.select(*_QUESTION, result_size.alias("size"))
    query_stats = (
        requested_symbols.groupBy(*_QUESTION)
        .count()
        .join(result_sizes, list(_QUESTION))
    )
    (total_candles,) = query_stats.agg(F.sum(col("count") * col("size"))).first()
    parallelism = requested_symbols.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, math.ceil((total_candles or 0) / _CANDLES_PER_TASK))


def _concat_json_members(members: DataFrame, tasks: int) -> DataFrame:
    """Concatenate each request's JSON ``members``. Single-member requests skip the shuffle."""
    single_member = members.where(col("is_alone")).select(
        "request_id", col("member").alias("members")
    )
    # Repartition first: map-side aggregation would sort all the text without reducing its size.
    multi_member = (
        members.where(~col("is_alone"))
        .repartition(tasks, "request_id")
        .groupBy("request_id")
        .agg(array_join(sort_array(collect_list("member")), ",").alias("members"))
    )
    return single_member.unionByName(multi_member)


def _get_recent_candles(samples: DataFrame, queries: DataFrame) -> DataFrame:
    """Return the candles needed by any query, ranking each field's samples from newest to oldest.

    ``recency`` is the minimum rank across a candle's non-null fields.
    """
    depths = queries.groupBy("symbol").agg(F.max("candle_count").alias("depth"))
    requested_samples = summary_join(
        samples, depths, ["symbol"], spread_by="window_start"
    )
    descending_key = bitwise_not("window_start")
    candles = OrderedFrame.by(
        align_fields(requested_samples, "depth").withColumn(
            "backwards", descending_key
        ),
        SERIES_KEY,
        ["backwards"],
        sample_from=samples.withColumn("backwards", descending_key),
    ).running(
        **{
            _recency_column_name(m): running_sum(col(m).isNotNull().cast("int"))
            for m in MEASURES
        }
    )
    field_ranks = (
        when(col(name).isNotNull(), col(_recency_column_name(name)))
        for name in MEASURES
    )
    ranked = candles.frame.withColumn("recency", least(*field_ranks))
    return ranked.where(col("recency") <= col("depth"))


def _recency_column_name(measure: str) -> str:
    return f"{measure}_recency"
