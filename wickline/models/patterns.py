"""Detect chart patterns from five consecutive turning points.

Patterns are defined by alternating local extrema, following Lo, Mamaysky and Wang, "Foundations of
Technical Analysis" (2000). Tolerances here are fractions of the pattern's height, so the same
rules apply to every symbol and interval.
"""

import itertools

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    create_map,
    explode,
    greatest,
    lead,
    least,
    lit,
    struct,
    when,
)

from wickline.functions.numbers import all_of
from wickline.plans.ordered import OrderedFrame, running_max
from wickline.schemas import SERIES_KEY

# The directional bias conventionally associated with each pattern.
BIAS = {
    "head_and_shoulders": "bearish",
    "inverse_head_and_shoulders": "bullish",
    "double_top": "bearish",
    "double_bottom": "bullish",
    "ascending_triangle": "bullish",
    "descending_triangle": "bearish",
    "symmetrical_triangle": "neutral",
    "broadening": "neutral",
    "rectangle": "neutral",
}

# Patterns keyed by the directions of their upper and lower trendlines.
_CHANNELS = {
    ("level", "rising"): "ascending_triangle",
    ("falling", "level"): "descending_triangle",
    ("falling", "rising"): "symmetrical_triangle",
    ("rising", "falling"): "broadening",
    ("level", "level"): "rectangle",
}

_POINTS = [f"point_{number}" for number in range(1, 6)]


def detect_patterns(
    series: OrderedFrame, radius: int = 3, tolerance: float = 0.12
) -> DataFrame:
    """Return one row per detected pattern, with its time span, price range and relative height.

    A turning point is the highest or lowest close within ``radius`` candles on either side. Prices
    count as level if they differ by at most ``tolerance`` times the pattern's height.
    """
    max_lag = len(_POINTS) - 1

    def lag_turning_points(window: WindowSpec) -> dict[str, Column]:
        prices = {
            name: F.lag("turn.close_price", max_lag - n)
            for n, name in enumerate(_POINTS)
        }
        lags = {**prices, "first_start": F.lag("turn.window_start", max_lag)}
        return {name: lag.over(window) for name, lag in lags.items()}

    high = col("high_price")
    low = col("low_price")
    bias = create_map(*(lit(text) for item in BIAS.items() for text in item))
    return (
        _find_turning_points(series, radius)
        .nearby(lag_turning_points, before=max_lag)
        .frame.where(col("first_start").isNotNull())
        .withColumns({"high_price": greatest(*_POINTS), "low_price": least(*_POINTS)})
        .withColumn("slack", tolerance * (high - low))
        .withColumns(
            {
                "outer_trend": _classify_trend(_POINTS[0::2]),
                "inner_trend": _classify_trend(_POINTS[1::2]),
            }
        )
        .withColumn("pattern", explode(array_compact(array(_classify_pattern()))))
        .select(
            *SERIES_KEY,
            "first_start",
            col("turn.window_start").alias("last_start"),
            "pattern",
            bias[col("pattern")].alias("bias"),
            low,
            high,
            (high / low - 1).alias("height_ratio"),
        )
    )


def _find_turning_points(series: OrderedFrame, radius: int) -> OrderedFrame:
    """Return alternating peaks (``side`` 1) and troughs (-1), each with its candle in ``turn``."""
    close, side = col("close_price"), col("side")

    def flag_local_extrema(window: WindowSpec) -> dict[str, Column]:
        before = window.rowsBetween(-radius, -1)
        after = window.rowsBetween(1, radius)
        return {
            "is_peak": (close > F.max(close).over(before))
            & (close >= F.max(close).over(after)),
            "is_trough": (close < F.min(close).over(before))
            & (close <= F.min(close).over(after)),
            "is_inside": count("*").over(window.rowsBetween(-radius, radius))
            == 2 * radius + 1,
        }

    def mark_swing_boundaries(window: WindowSpec) -> dict[str, Column]:
        is_swing_start = ~side.eqNullSafe(F.lag(side).over(window))
        return {
            "opened_at": when(is_swing_start, col("window_start")),
            "ends_swing": ~side.eqNullSafe(lead(side).over(window)),
        }

    # Consecutive extrema on the same side form one swing; keep only the most extreme.
    candidate = struct("swing", (side * close).alias("extent"), "window_start", close)
    return (
        series.keep("close_price")
        .where(close > 0)
        .nearby(flag_local_extrema, before=radius, after=radius)
        .where(col("is_inside") & (col("is_peak") | col("is_trough")))
        .with_columns(side=when(col("is_peak"), 1).otherwise(-1))
        .store_cut_rows()
        .nearby(mark_swing_boundaries, before=1, after=1)
        .running(swing=running_max("opened_at"))
        .running(turn=running_max(candidate))
        .where(col("ends_swing"))
    )


def _classify_trend(price_cols: list[str]) -> Column:
    """Classify prices as ``level``, ``rising`` or ``falling``, or null if the trend is mixed."""
    deltas = [
        col(later) - col(earlier) for earlier, later in itertools.pairwise(price_cols)
    ]
    return (
        when(greatest(*price_cols) - least(*price_cols) <= col("slack"), "level")
        .when(all_of(delta > 0 for delta in deltas), "rising")
        .when(all_of(delta < 0 for delta in deltas), "falling")
    )


def _classify_pattern() -> Column:
    """Return the five-point pattern's name, or null. Points 1, 3 and 5 share the row's ``side``."""
    side, tolerance = col("side"), col("slack")
    outer = col("outer_trend")
    inner = col("inner_trend")

    def select_by_side(if_peak: Column | str, if_trough: Column | str) -> Column:
        return when(side == 1, if_peak).otherwise(if_trough)

    left, middle, right = (side * col(name) for name in _POINTS[0::2])
    has_head = (middle - greatest(left, right) > tolerance) & (
        F.abs(left - right) <= tolerance
    )
    has_dip = least(left, right) - middle > tolerance
    pattern = when(
        has_head & (inner == "level"),
        select_by_side("head_and_shoulders", "inverse_head_and_shoulders"),
    ).when(has_dip & (inner == "level"), select_by_side("double_bottom", "double_top"))
    upper_trend = select_by_side(outer, inner)
    lower_trend = select_by_side(inner, outer)
    for (expected_upper, expected_lower), name in _CHANNELS.items():
        pattern = pattern.when(
            (upper_trend == expected_upper) & (lower_trend == expected_lower), name
        )
    return pattern
