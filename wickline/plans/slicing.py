"""Split the rows of large keys into ordered slices of similar size.

Slice boundaries come from a sample, as in range partitioning. They affect only how work is
distributed across tasks: any set of boundaries gives the same results.
"""

import itertools
import json
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    from_json,
    get,
    least,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import ArrayType

from wickline.functions.numbers import all_of

# Session setting that overrides the rows per slice. The default depends on data and cluster size.
SLICE_ROWS_SETTING = "spark.wickline.sliceRows"

# Maximum number of ranges derived from the sample. Larger ranges are split evenly into slices.
MAX_RANGES = 32_768

_MIN_SLICE_ROWS = 20_000
_MAX_SLICE_ROWS = 1_000_000
_SAMPLES_PER_SLICE = 24
# Target number of slices per core. A key that fits in this many slices is not split.
_SLICES_PER_CORE = 4


class SliceBoundaries(NamedTuple):
    """The ascending ``(*keys, *order)`` range start values and the number of slices per range."""

    starts: list[Row]
    parts: int = 1


def find_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> SliceBoundaries:
    """Sample slice boundaries for large keys, if any. Unkeyed data has no minimum slice size."""
    spark = df.sparkSession
    total = df.count()
    balanced_rows = total / (_SLICES_PER_CORE * spark.sparkContext.defaultParallelism)
    default_rows = min(
        max(balanced_rows, _MIN_SLICE_ROWS if keys else 1), _MAX_SLICE_ROWS
    )
    slice_rows = float(spark.conf.get(SLICE_ROWS_SETTING, None) or default_rows)
    if total <= _SLICES_PER_CORE * slice_rows:
        return SliceBoundaries([])

    slices_per_range = math.ceil(total / MAX_RANGES / slice_rows)
    fraction = min(1.0, _SAMPLES_PER_SLICE / (slices_per_range * slice_rows))
    step = min(_SAMPLES_PER_SLICE, math.ceil(slices_per_range * slice_rows))
    sample = df.select(*keys, *order).sample(fraction, seed=0).toArrow()
    sort_keys = [(name, "ascending") for name in sample.column_names]
    sample = sample.sort_by(sort_keys, null_placement="at_start")
    key_counts = [
        len(list(group))
        for _, group in itertools.groupby(_iter_tuples(sample.select(keys)))
    ]
    starts = []
    for first, stop in itertools.pairwise([0, *itertools.accumulate(key_counts)]):
        if stop - first > _SLICES_PER_CORE * step / slices_per_range:
            indices = [first, *range(first + step, stop, step), stop - 1]
            low, *key_starts, high = _iter_tuples(sample.take(indices))
            # A range can be subdivided only if both of its bounds belong to the same key.
            if (
                slices_per_range > 1
                and sample.schema.field(order[0]).type == pa.int64()
            ):
                low, high = _widen_bounds(low, high, len(keys), step / (stop - first))
                key_starts = [low, *key_starts, high]
            starts += key_starts
    return SliceBoundaries(
        [Row(*sample.column_names)(*start) for start in dict.fromkeys(starts)],
        slices_per_range,
    )


def rows_to_sample(df: DataFrame, total: int, max_key_rows: int) -> DataFrame:
    """Return the input for ``find_slice_boundaries``: ``df``, or no rows if no key needs slicing.

    ``total`` is the total row count and ``max_key_rows`` is an upper bound on the rows per key.
    """
    spark = df.sparkSession
    balanced_rows = total / (_SLICES_PER_CORE * spark.sparkContext.defaultParallelism)
    default_rows = min(max(balanced_rows, _MIN_SLICE_ROWS), _MAX_SLICE_ROWS)
    slice_rows = float(spark.conf.get(SLICE_ROWS_SETTING, None) or default_rows)
    return df if max_key_rows > _SLICES_PER_CORE * slice_rows else df.limit(0)


def _widen_bounds(
    low: tuple, high: tuple, order_index: int, share: float
) -> tuple[tuple, tuple]:
    """Widen a key's sampled minimum and maximum to cover rows outside the sampled range."""
    if low[order_index] is None:
        return low, high
    margin = int((high[order_index] - low[order_index]) * share)

    def shift_bound(row: tuple, offset: int) -> tuple:
        value = min(max(row[order_index] + offset, -(2**63)), 2**63 - 1)
        return *row[:order_index], value, *row[order_index + 1 :]

    return shift_bound(low, -margin), shift_bound(high, margin)


def _iter_tuples(table: pa.Table) -> Iterator[tuple]:
    columns = [column.to_pylist() for column in table.columns]
    return zip(*columns) if columns else itertools.repeat((), len(table))


def sliced_key_filter(range_starts: Sequence[Row], keys: Sequence[str]) -> Column:
    """Build a filter that matches every row of a sliced key and supports predicate pushdown."""
    conditions = [lit(True)]
    for key in keys:
        values = {start[key] for start in range_starts}
        in_values = col(key).isin(sorted(values - {None}))
        conditions.append(
            in_values | col(key).isNull() if None in values else in_values
        )
    return all_of(conditions)


def with_slice_number(
    df: DataFrame,
    name: str,
    boundaries: SliceBoundaries,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add each row's slice number, finding its range by a binary search that compiles to JVM code.

    Each step determines one bit of the range number from a constant array of candidate pivots.
    """
    pivots_type = ArrayType(df.select(*keys, *order).schema)
    df = df.withColumns({"_place": struct(*keys, *order), name: lit(0)})
    for bit in reversed(range(len(boundaries.starts).bit_length())):
        pivots_json = json.dumps(
            [
                start.asDict()
                for start in boundaries.starts[2**bit - 1 :: 2 ** (bit + 1)]
            ]
        )
        in_upper_half = get(from_json(lit(pivots_json), pivots_type), name) <= col(
            "_place"
        )
        df = df.withColumn(name, 2 * col(name) + when(in_upper_half, 1).otherwise(0))
    if boundaries.parts > 1:
        df = df.withColumn(
            name,
            boundaries.parts * col(name)
            + _position_in_range(name, boundaries, keys, order[0]),
        )
    # The generator blocks predicate pushdown, which would inline each search step into the next.
    return df.withColumn(name, explode(array(name))).drop("_place")


def _position_in_range(
    range_col: str, boundaries: SliceBoundaries, keys: Sequence[str], order_col: str
) -> Column:
    """Interpolate a row's slice within its range from the first order column, if integer-typed."""

    def get_bounds(low: Row, high: Row) -> list[int] | None:
        is_splittable = low[: len(keys)] == high[: len(keys)] and isinstance(
            low[order_col], int
        )
        return [low[order_col], high[order_col]] if is_splittable else None

    bounds_json = json.dumps(
        [None, *itertools.starmap(get_bounds, itertools.pairwise(boundaries.starts))]
    )
    bounds = get(from_json(lit(bounds_json), "array<array<double>>"), range_col)
    fraction = try_divide(
        col(order_col).try_cast("double") - bounds[0], bounds[1] - bounds[0]
    )
    slice_index = coalesce(floor(fraction * boundaries.parts), lit(0))
    return least(slice_index, lit(boundaries.parts - 1)).cast("int")
