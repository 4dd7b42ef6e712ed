"""Exact running totals, moving windows and recursive averages over keys of any size.

A plain ``Window.partitionBy(key)`` sorts all rows of a key in one task. Here a large key is split
into slices that run in parallel, and each slice receives only the state it needs from the others:
a running total, a few boundary rows, or the initial value of an average. When no key is large,
every step is an ordinary window, and consecutive steps share one shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    product,
    row_number,
    sequence,
    struct,
    try_add,
    try_sum,
    when,
)

from wickline.plans import slicing
from wickline.plans.ranking import top_n
from wickline.plans.recurrence import decay_of, solve_recurrences
from wickline.session import checkpoint, materialize

PREVIOUS_ROW = -1
THIS_ROW = Window.currentRow
LAST_ROW = Window.unboundedFollowing

_BROADCAST_SLICES = 250_000

_KEY = "_key"
_SLICE = "_slice"
_ROW_NO = "_row_no"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` from a key's first row through ``upto``. Nulls are skipped."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    value: Column | str
    upto: int


def running_sum(value: Column | str, upto: int = THIS_ROW) -> RunningAggregate:
    return RunningAggregate(F.sum, lambda a, b: coalesce(a + b, a, b), value, upto)


def running_try_sum(value: Column | str, upto: int = THIS_ROW) -> RunningAggregate:
    """Build a running sum that does not raise on overflow. An overflowed result is undefined."""
    return RunningAggregate(
        try_sum, lambda a, b: coalesce(try_add(a, b), a, b), value, upto
    )


def running_product(value: Column | str, upto: int = THIS_ROW) -> RunningAggregate:
    return RunningAggregate(product, lambda a, b: coalesce(a * b, a, b), value, upto)


def running_max(value: Column | str, upto: int = THIS_ROW) -> RunningAggregate:
    return RunningAggregate(F.max, greatest, value, upto)


def running_min(value: Column | str, upto: int = THIS_ROW) -> RunningAggregate:
    return RunningAggregate(F.min, least, value, upto)


def running_count(upto: int = THIS_ROW) -> RunningAggregate:
    return running_sum(lit(1), upto)


@dataclass(frozen=True)
class Smoothing:
    """A recursive average, ``y[i] = (1 - weight) * y[i - 1] + weight * value``, starting from zero.

    Neither ``value`` nor ``weight`` may be null.
    """

    value: Column
    weight: Column


@dataclass(frozen=True)
class OrderedFrame:
    """A DataFrame whose rows are processed in ascending ``order`` within each key.

    ``cut_rows`` is the same DataFrame filtered to the sliced keys, or None if there are none. Only
    these rows are read a second time, to compute the state carried between slices. ``most_slices``
    is an upper bound on the number of slices across these keys.
    """

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    cut_rows: DataFrame | None = None
    most_slices: int = 0

    @classmethod
    def by(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sample_from: DataFrame | None = None,
    ) -> OrderedFrame:
        """Create an ``OrderedFrame``, using the row count and a sample to detect large keys.

        Key and order columns must be strings or integers. If ``df`` is expensive to compute, pass
        as ``sample_from`` a cheaper DataFrame with about the same keys, such as the source table
        before deduplication.
        """
        keys, order = tuple(keys), tuple(order)
        boundaries = slicing.find_slice_boundaries(
            df if sample_from is None else sample_from, keys, order
        )
        if not boundaries.starts:
            return cls(df, keys, order)
        sliced_df = slicing.with_slice_number(df, _SLICE, boundaries, keys, order)
        large_keys_df = sliced_df.where(
            slicing.sliced_key_filter(boundaries.starts, keys)
        )
        return cls(
            sliced_df,
            keys,
            order,
            large_keys_df,
            2 * len(boundaries.starts) * boundaries.parts,
        )

    def select(self, *columns: Column | str) -> DataFrame:
        """Return the given columns as a plain DataFrame."""
        return self.frame.select(*columns)

    def keep(self, *names: str) -> OrderedFrame:
        """Drop all columns except the key, order and named columns."""
        selected_cols = dict.fromkeys((*self._group, *self.order, *names))
        return self._then(lambda df: df.select(*selected_cols))

    def where(self, condition: Column) -> OrderedFrame:
        return self._then(lambda df: df.drop(_ROW_NO).where(condition))

    def with_columns(self, **columns: Column) -> OrderedFrame:
        return self._then(lambda df: df.withColumns(columns))

    def store_cut_rows(self) -> OrderedFrame:
        """Materialize the rows of sliced keys so that later steps do not recompute them."""
        if self.cut_rows is None:
            return self
        # Materializing does not preserve the partitioning and sort order of the slices.
        unnumbered = self._then(lambda df: df.drop(_ROW_NO))
        return replace(unnumbered, cut_rows=materialize(unnumbered.cut_rows))

    def running(self, **aggregates: RunningAggregate) -> OrderedFrame:
        """Add running aggregates."""
        local_cols = {}
        slice_aggs = []
        carry_cols = {}
        combined_cols = {}
        for name, spec in aggregates.items():
            is_unbounded = spec.upto == LAST_ROW
            carry_window = _cumulative_window(
                _cross_slice_window(), LAST_ROW if is_unbounded else PREVIOUS_ROW
            )
            local_cols[name] = spec.aggregate(spec.value).over(
                _cumulative_window(self._window, spec.upto)
            )
            slice_aggs.append(spec.aggregate(spec.value).alias(name))
            carry_cols[_carry_column_name(name)] = spec.aggregate(name).over(
                carry_window
            )
            combine = coalesce if is_unbounded else spec.combine
            combined_cols[name] = combine(col(_carry_column_name(name)), col(name))

        result = self.with_columns(**local_cols)
        if self.cut_rows is None:
            return result
        return result._hand_over(
            self._summarize(self.cut_rows, slice_aggs), carry_cols, combined_cols
        )

    def nearby(
        self,
        *steps: Callable[[WindowSpec], Mapping[str, Column]],
        before: int = 0,
        after: int = 0,
    ) -> OrderedFrame:
        """Add window columns that read at most ``before`` preceding and ``after`` following rows.

        Each step receives the window spec to use. It may reference the columns of earlier steps,
        as long as the combined lookback and lookahead stay within these limits.
        """
        overlaps = () if self.cut_rows is None else ((before, True), (after, False))
        overlap_dfs = [
            self._lend(num_rows, forwards)
            for num_rows, forwards in overlaps
            if num_rows
        ]

        def add_columns(df: DataFrame) -> DataFrame:
            df = df.withColumn("_borrowed", lit(False))
            for overlap_df in overlap_dfs:
                df = df.unionByName(overlap_df.withColumn("_borrowed", lit(True)))
            for step in steps:
                df = df.withColumns(step(self._window))
            return df.where(~col("_borrowed")).drop("_borrowed", _ROW_NO)

        return self._then(add_columns)

    def smooth(self, **averages: Smoothing) -> OrderedFrame:
        """Add recursive averages, each over all earlier rows of its key.

        If a column of the same name already exists, its non-null values are preserved and seed
        the average for later rows. This lets a stream resume from stored rows.
        """
        terms = {}
        for name, average in averages.items():
            value, weight = average.value, average.weight
            if name in self.frame.columns:
                value = coalesce(name, value)
                weight = when(col(name).isNull(), weight).otherwise(1.0)
            terms[name] = (weight * value).cast("double")
            terms[decay_of(name)] = (1 - weight).cast("double")

        names = list(averages)
        prepared = self._then(self._arrange).with_columns(**terms)
        if self.cut_rows is not None:
            prepared = prepared._with_start_levels(names)
        return prepared._then(
            lambda df: solve_recurrences(df, names, col(_ROW_NO) == 1)
        )

    @property
    def _group(self) -> tuple[str, ...]:
        return self.keys if self.cut_rows is None else (*self.keys, _SLICE)

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._group).orderBy(*self.order)

    @property
    def _key(self) -> Column:
        """The key columns combined into a single null-safe join key."""
        return struct(*self.keys) if self.keys else lit(0)

    def _then(self, transform: Callable[[DataFrame], DataFrame]) -> OrderedFrame:
        large_keys_df = None if self.cut_rows is None else transform(self.cut_rows)
        return replace(self, frame=transform(self.frame), cut_rows=large_keys_df)

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Partition by slice, then sort and number the rows of each slice.

        Steps that could invalidate this layout drop the row number column, so a DataFrame that
        still has it is already partitioned and sorted.
        """
        if _ROW_NO in df.columns:
            return df
        numbered_df = df.withColumn(_ROW_NO, row_number().over(self._window))
        return numbered_df.sortWithinPartitions(*self._group, *self.order)

    def _summarize(
        self, large_keys_df: DataFrame, aggregates: Sequence[Column]
    ) -> DataFrame:
        """Aggregate to one row per slice, checkpointed so chained steps do not double the plan."""
        summary_df = large_keys_df.groupBy(*self._group).agg(*aggregates)
        return checkpoint(summary_df.withColumn(_KEY, self._key))

    def _hand_over(
        self,
        summary_df: DataFrame,
        carry_cols: Mapping[str, Column],
        updates: Mapping[str, Column],
    ) -> OrderedFrame:
        """Compute ``carry_cols`` over the slice summaries, join them back and apply ``updates``."""
        slice_count = count("*").over(Window.partitionBy(_KEY))
        carry_df = (
            summary_df.withColumns({**carry_cols, "_slice_count": slice_count})
            .where(col("_slice_count") > 1)
            .select(_KEY, col(_SLICE).alias("_receiver"), *carry_cols)
        )
        if self.most_slices <= _BROADCAST_SLICES:
            carry_df = broadcast(carry_df)
        join_condition = (self._key == col(_KEY)) & (col(_SLICE) == col("_receiver"))

        def apply_carry(df: DataFrame) -> DataFrame:
            joined_df = df.join(carry_df, join_condition, "left").withColumns(updates)
            joined_df = joined_df.drop(_KEY, "_receiver", *carry_cols)
            if self.most_slices > _BROADCAST_SLICES and _ROW_NO in df.columns:
                return self._arrange(joined_df.drop(_ROW_NO))
            return joined_df

        return self._then(apply_carry)

    def _lend(self, num_rows: int, forwards: bool) -> DataFrame:
        """Replicate boundary rows to each later (or earlier) slice within ``num_rows`` rows."""
        rank_order, copy_order = (desc, asc) if forwards else (asc, desc)
        boundary_df = top_n(
            self.cut_rows,
            self._group,
            [*map(rank_order, self.order)],
            num_rows,
            "_depth",
        )
        # A slice may have fewer than num_rows rows, so a row may be needed in several slices.
        copy_window = Window.partitionBy(_KEY).orderBy(*map(copy_order, self.order))
        last_slice = last(_SLICE).over(_cumulative_window(copy_window, LAST_ROW))
        return (
            checkpoint(boundary_df.withColumn(_KEY, self._key))
            .withColumn(
                "_reach", coalesce(lead(_SLICE, num_rows).over(copy_window), last_slice)
            )
            .withColumn("_receiver", explode(sequence(_SLICE, "_reach")))
            .where(col("_receiver") != col(_SLICE))
            .withColumn(_SLICE, col("_receiver"))
            .select(self.frame.columns)
        )

    def _with_start_levels(self, names: Sequence[str]) -> OrderedFrame:
        """Seed the first row of each slice with the averages carried over from earlier slices.

        A slice maps an initial value ``y`` to ``decay * y + offset``, where ``offset`` is its final
        value when starting from zero. This is itself a linear recurrence, with one row per slice.
        """
        factors = {}
        slice_aggs = []
        lagged_cols = {}
        seeded_terms = {}
        for name in names:
            factors[f"_factor_{name}"] = col(decay_of(name))
            slice_aggs.append(product(f"_factor_{name}").alias(decay_of(name)))
            slice_aggs.append(max_by(name, _ROW_NO).alias(name))
            for col_name in (name, decay_of(name)):
                lagged_cols[col_name] = lag(col_name, 1, 0.0).over(
                    _cross_slice_window()
                )
            carry_term = when(
                col(_ROW_NO) == 1, col(decay_of(name)) * col(_carry_column_name(name))
            )
            seeded_terms[name] = col(name) + coalesce(carry_term, lit(0.0))

        terms_df = self.cut_rows.select(
            *self._group, _ROW_NO, *names, *map(decay_of, names)
        )
        zero_seeded_df = solve_recurrences(
            terms_df.withColumns(factors), names, col(_ROW_NO) == 1
        )
        summary_df = self._summarize(zero_seeded_df, slice_aggs).withColumns(
            lagged_cols
        )
        seeds_df = solve_recurrences(
            summary_df.sortWithinPartitions(_KEY, _SLICE), names, lit(False)
        )
        return self._hand_over(
            seeds_df,
            {_carry_column_name(name): col(name) for name in names},
            seeded_terms,
        )


def _carry_column_name(name: str) -> str:
    return f"_handed_{name}"


def _cross_slice_window() -> WindowSpec:
    return Window.partitionBy(_KEY).orderBy(_SLICE)


def _cumulative_window(window: WindowSpec, upto: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, upto)
