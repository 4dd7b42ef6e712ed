"""Data quality and reconciliation checks for stored candles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    try_subtract,
    when,
)

from wickline.functions.intervals import INTERVALS, interval_duration_column
from wickline.functions.numbers import any_of, all_finite
from wickline.operators.candles import (
    filter_finite_candles,
    deduplicate_keep_first,
    filter_by_intervals,
)
from wickline.operators.resampling import resample
from wickline.operators.store import align_fields
from wickline.schemas import CANDLE_KEY, MEASURES, PRICES, SERIES_KEY

# Relative tolerance for floating-point error when volumes are summed in a different order.
VOLUME_TOLERANCE = 1e-9


def find_integrity_violations(
    arrivals: DataFrame, intervals: Sequence[str] = INTERVALS
) -> DataFrame:
    """Return one row per candle and violated rule."""
    duration_ms = interval_duration_column(intervals)
    open_, high, low, close, volume = map(col, MEASURES)
    is_finite = all_finite(*MEASURES)
    rules = {
        "unknown_interval": duration_ms.isNull(),
        "misaligned": col("window_start") % duration_ms != 0,
        "wrong_width": coalesce(try_subtract("window_end", "window_start"), lit(0))
        != duration_ms,
        "non_finite": ~is_finite,
        "high_below_low": is_finite & (high < low),
        "outside_range": is_finite
        & ((greatest(open_, close) > high) | (least(open_, close) < low)),
        "non_positive_price": is_finite & (least(*PRICES) <= 0),
        "negative_volume": is_finite & (volume < 0),
    }
    violations = array(
        *(when(is_violated, name) for name, is_violated in rules.items())
    )
    return (
        arrivals.where(any_of(rules.values()))
        .select("seq", explode(violations).alias("rule_name"), *SERIES_KEY)
        .where(col("rule_name").isNotNull())
    )


def find_version_conflicts(arrivals: DataFrame) -> DataFrame:
    """Find windows received more than once, flagging those whose first and last versions differ."""
    versions = (
        filter_finite_candles(arrivals)
        .groupBy(*CANDLE_KEY, "window_end", *MEASURES)
        .agg(
            count("*").alias("copies"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )
    first = {name: min_by(name, "first_seq") for name in MEASURES}
    last = {name: max_by(name, "last_seq") for name in MEASURES}
    return (
        versions.groupBy(*CANDLE_KEY)
        .agg(
            F.sum("copies").alias("arrival_count"),
            count("*").alias("version_count"),
            first["close_price"].alias("first_close"),
            last["close_price"].alias("last_close"),
            first["volume"].alias("first_volume"),
            last["volume"].alias("last_volume"),
            any_of(first[name] != last[name] for name in MEASURES).alias(
                "views_disagree"
            ),
        )
        .where(col("arrival_count") > 1)
    )


def reconcile_intervals(candles: DataFrame) -> DataFrame:
    """Compare each hourly candle with the rollup of its minute candles."""
    join_keys = ["symbol", "window_start"]
    hourly_candles = filter_by_intervals(candles, "1h").select(
        *join_keys, *(col(name).alias(f"hour_{name}") for name in MEASURES)
    )
    minute_rollups = resample(candles, {"1h": "1m"}).select(
        *join_keys,
        "candle_count",
        *(col(name).alias(f"minute_{name}") for name in MEASURES),
    )
    hour_volume = col("hour_volume")
    minute_volume = col("minute_volume")
    tolerance = VOLUME_TOLERANCE * greatest(F.abs(hour_volume), F.abs(minute_volume))
    status = (
        when(minute_volume.isNull(), "no_minutes")
        .when(hour_volume.isNull(), "no_hour")
        .when(
            any_of(col(f"hour_{p}") != col(f"minute_{p}") for p in PRICES),
            "price_differs",
        )
        .when(F.abs(hour_volume - minute_volume) > tolerance, "volume_differs")
        .otherwise("agrees")
    )
    return hourly_candles.join(minute_rollups, join_keys, "full").select(
        *join_keys,
        coalesce("candle_count", lit(0)).alias("minute_count"),
        status.alias("verdict"),
        hour_volume,
        minute_volume,
    )


def reconcile_store(
    published: DataFrame, samples: DataFrame, intervals: Sequence[str] = INTERVALS
) -> DataFrame:
    """Compare each published series with the store, reporting counts by match status and lag."""
    expected = deduplicate_keep_first(filter_by_intervals(published, *intervals))
    stored = align_fields(filter_by_intervals(samples, *intervals)).withColumnsRenamed(
        {name: f"stored_{name}" for name in MEASURES}
    )
    is_published = col("seq").isNotNull()
    is_stored = col("field_count").isNotNull()
    status = (
        when(~is_published, None)
        .when(~is_stored, "absent")
        .when(col("field_count") < len(MEASURES), "ragged")
        .when(
            any_of(col(name) != col(f"stored_{name}") for name in MEASURES), "differing"
        )
        .otherwise("matching")
    )
    counts = (
        count_if(col("finding") == kind).alias(f"{kind}_count")
        for kind in ("absent", "ragged", "differing", "matching")
    )
    return (
        expected.join(stored, list(CANDLE_KEY), "full")
        .withColumn("finding", status)
        .groupBy(*SERIES_KEY)
        .agg(
            *counts,
            F.max(when(is_published, col("window_start"))).alias("newest_published"),
            F.max(when(is_stored, col("window_start"))).alias("newest_stored"),
        )
        .where(col("newest_published").isNotNull())
        .withColumn("lag_ms", try_subtract("newest_published", "newest_stored"))
        .drop("newest_published", "newest_stored")
    )
