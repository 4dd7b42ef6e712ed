"""Approximate aggregates using mergeable sketches whose size does not grow with the group."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, percentile_approx

PERCENTILE_RANKS = (50, 90, 99)

# Maximum rank error of an approximate percentile, as a fraction of the group size.
RANK_ERROR = 0.001

# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_PRECISION = 14


def approx_percentiles(column: Column) -> list[Column]:
    """Return approximate ``p50``, ``p90`` and ``p99`` aggregates computed from a single sketch."""
    quantiles = [percentile / 100 for percentile in PERCENTILE_RANKS]
    estimates = percentile_approx(
        column.cast("double"), quantiles, round(1 / RANK_ERROR)
    )
    return [
        estimates[index].alias(f"p{percentile}")
        for index, percentile in enumerate(PERCENTILE_RANKS)
    ]


def distinct_sketch(column: Column | str) -> Column:
    """Return a HyperLogLog sketch aggregate for approximate distinct counts."""
    return hll_sketch_agg(column, DISTINCT_PRECISION)
