"""Window functions over a bounded time range, partitioned into time blocks."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    lit,
    try_add,
    try_subtract,
)

from wickline.functions.intervals import floor_to_window

# Block length as a multiple of the window span. About one row in this many is replicated.
_REACHES_PER_BLOCK = 64


def with_time_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    before_ms: Column | int = 0,
    after_ms: Column | int = 0,
    time_col: str = "window_start",
) -> DataFrame:
    """Add window columns that depend only on rows from ``before_ms`` earlier to ``after_ms`` later.

    ``build_columns`` receives a window spec ordered by ``time_col``. Each window partition is one
    time block plus boundary rows replicated from adjacent blocks, so its size does not grow with a
    key's history.
    """
    block_ms = lit(before_ms + after_ms).cast("bigint") * _REACHES_PER_BLOCK
    source_block = floor_to_window(time_col, block_ms)
    target_blocks = array(
        floor_to_window(try_subtract(time_col, lit(after_ms)), block_ms),
        source_block,
        floor_to_window(try_add(time_col, lit(before_ms)), block_ms),
    )
    df = df.withColumn("_block", explode(array_distinct(target_blocks)))
    df = df.withColumns(
        build_columns(Window.partitionBy(*keys, "_block").orderBy(time_col))
    )
    return df.where(col("_block").eqNullSafe(source_block)).drop("_block")
