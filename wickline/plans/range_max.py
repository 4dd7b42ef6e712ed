"""Range maximum queries over many overlapping ranges, without a range join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    lit,
    sequence,
    when,
)

from wickline.functions.numbers import bit_length


def range_maxima(
    points_df: DataFrame, ranges_df: DataFrame, keys: Sequence[str], range_id_col: str
) -> DataFrame:
    """Return the maximum ``value`` of the points in each non-empty range.

    ``points_df`` has the keys, ``value``, ``index`` (zero-based within a key) and ``size`` (the
    key's point count). ``ranges_df`` has the keys, the range id and the indexes ``start``
    (inclusive) and ``stop`` (exclusive).

    Points are pre-aggregated into aligned blocks of 1, 2, 4, ... points, as in a segment tree. A
    range decomposes into at most two blocks of each length, so it costs a logarithmic number of
    equi-join lookups.
    """
    level = col("level")

    def explode_levels(count: Column) -> Column:
        return explode(sequence(lit(0), bit_length(count) - 1))

    def get_block_index(index: Column) -> Column:
        return call_function("shiftright", index, level)

    block_max_df = (
        points_df.withColumn("level", explode_levels(col("size")))
        .groupBy(*keys, "level", get_block_index(col("index")).alias("block"))
        .agg(F.max("value").alias("value"))
    )

    # A range fully contains the blocks in [first_block, end_block). Only an edge block whose
    # sibling is not among them is left uncovered by the next level.
    first_block = get_block_index(col("start") - 1) + 1
    end_block = get_block_index(col("stop"))
    edge_blocks = array(
        when(first_block % 2 == 1, first_block), when(end_block % 2 == 1, end_block - 1)
    )
    range_blocks_df = (
        ranges_df.where(col("start") < col("stop"))
        .withColumn("level", explode_levels(col("stop") - col("start")))
        .where(first_block < end_block)
        .withColumn("block", explode(edge_blocks))
        .where(col("block").isNotNull())
    )

    # A derived join key forces a new shuffle of both sides, so Spark can split skewed partitions.
    join_key = (col("block") * 64 + level).alias("address")
    return (
        range_blocks_df.select(range_id_col, *keys, join_key)
        .join(block_max_df.select(*keys, join_key, "value"), [*keys, "address"])
        .groupBy(range_id_col)
        .agg(F.max("value").alias("value"))
    )
