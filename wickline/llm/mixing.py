"""Mix sources by target weight into shards that are each a representative sample of the mix.

Each source's documents are concatenated in a seeded random order and split into blocks, and its
target is converted to an exact block quota. The shard range is bisected recursively, with one
multivariate hypergeometric draw per node splitting all quotas between the two halves. Each shard
computes its quotas from its own path in that tree, takes that many blocks from its slice of each
source's permutation, and shuffles its rows. There is no global sort, and shards are independent.
"""

import itertools
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from wickline.llm.arrays import concat_ranges
from wickline.llm.rows import pack_rows, unpack_rows
from wickline.plans.joins import summary_join
from wickline.session import materialize

# Sources are listed by name in the mix configuration, so their totals are collected to the driver.
MAX_SOURCES = 100_000

# NumPy's hypergeometric sampler requires a population of less than one billion.
_MAX_BLOCKS = 500_000_000
_MIN_SHARDS = 8
_MAX_FILLERS = 4

Source = str | None
Weights = Mapping[Source, float]


class MixResult(NamedTuple):
    """The mixed dataset and its sampling statistics.

    ``shards`` has one row per sampled occurrence of a document, in training order, with its
    ``shard`` and ``epoch``.

    ``ledger`` has one row per input row, with its ``size``, its source's ``source_size`` and
    ``target``, and ``taken``, the total size sampled from it including repeats.
    """

    shards: DataFrame
    ledger: DataFrame


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")


def repeating_weights(*pattern: float) -> Callable[[Sequence[Source]], Weights]:
    """Return a function that cycles ``pattern`` over the sources (code point order, null last)."""
    return lambda sources: dict(zip(sources, itertools.cycle(pattern)))


def mix_sources(
    documents: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    size: Column | None = None,
    identity: Sequence[str] = ("doc_id", "text"),
    share: float = 1.0,
    max_epochs: int = 3,
    shard_size: int = 1 << 22,
    block_size: int = 1 << 11,
    seed: int = 0,
) -> MixResult:
    """Sample a fraction ``share`` of the corpus size, split across ``source`` values by weight.

    ``size`` defaults to the word count of ``text``. No document is sampled more than
    ``max_epochs`` times, and any resulting shortfall is redistributed to the other sources.
    Documents are never split, sample counts within a source differ by at most one, and each source
    misses its target by at most half the size of its largest document. Randomness comes from a
    hash of ``seed`` and the ``identity`` columns, so the result does not depend on partitioning.

    A null source is treated like any other. Sources without a weight and zero-size documents are
    not sampled. Duplicate rows count as separate documents, and any column may be null. Empty
    input returns an empty mix. Other columns are preserved unless their names collide with an
    output column.
    """
    spark = documents.sparkSession
    size = (
        word_count(col("text")) if size is None else greatest(size.cast("long"), lit(0))
    )
    rows = pack_rows(
        documents,
        source=col("source").cast("string"),
        size=size,
        turn=xxhash64(lit(seed), *identity),
    )
    plan = _build_sampling_plan(rows, weights, Fraction(share), max_epochs)
    total_target = sum(source["target"] for source in plan)
    block_size = max(block_size, math.ceil(total_target / _MAX_BLOCKS))
    rows_with_offsets = materialize(
        _with_source_offsets(rows, _broadcast_plan(spark, plan))
    )
    _add_fillers(rows_with_offsets, plan)
    for source in plan:
        epoch_blocks, remainder_blocks = (
            math.ceil(source[name] / block_size) for name in ("source_size", "rest")
        )
        source.update(
            blocks=epoch_blocks,
            quota=source["epochs"] * epoch_blocks + remainder_blocks,
        )

    num_shards = max(_MIN_SHARDS, math.ceil(total_target / shard_size))
    rows_with_plan = rows_with_offsets.join(_broadcast_plan(spark, plan), "number")
    assignments = _assign_blocks_to_shards(
        spark,
        np.array([source["quota"] for source in plan], np.int64),
        num_shards,
        seed,
    )
    sampled = summary_join(
        _explode_epochs(rows_with_plan, block_size),
        assignments,
        ["number", "block"],
        spread_by="offset",
    )
    shuffled = sampled.repartitionById(num_shards, "shard").sortWithinPartitions(
        "shard", xxhash64(lit(seed), "number", "offset", "epoch")
    )
    sample_counts = sampled.groupBy("number", "offset").count()
    return MixResult(
        unpack_rows(shuffled, shard=col("shard"), epoch=col("epoch")),
        unpack_rows(
            rows_with_plan.join(sample_counts, ["number", "offset"], "left"),
            size=col("size"),
            source_size=col("source_size"),
            target=col("target"),
            taken=col("size") * coalesce("count", lit(0)),
        ),
    )


def compute_source_targets(
    sizes: Mapping[Source, int], weights: Weights, budget: Fraction, max_epochs: int
) -> dict[Source, Fraction]:
    """Allocate ``budget`` by weight, capping each source at ``max_epochs`` times its size."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative")
    positive_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        uncapped_target = budget * positive_weights[source] / remaining_weight
        targets[source] = min(uncapped_target, Fraction(max_epochs * sizes[source]))
        budget -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


def compute_shard_quotas(
    quotas: np.ndarray, num_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts assigned to preceding shards and to this shard."""
    total_blocks = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low, high = 0, num_shards
    while high - low > 1:
        middle = (low + high) // 2
        left_capacity = (
            total_blocks * middle // num_shards - total_blocks * low // num_shards
        )
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, left_capacity)
        if shard < middle:
            high, quotas = middle, left_quotas
        else:
            low = middle
            quotas = quotas - left_quotas
            offsets = offsets + left_quotas
    return offsets, quotas


_PLAN_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "number": pa.int32(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "lanes": pa.int64(),
        "epochs": pa.int32(),
        "rest": pa.int64(),
        "fillers": pa.list_(pa.int64()),
        "gap": pa.int64(),
        "blocks": pa.int64(),
        "quota": pa.int64(),
    }
)


def _broadcast_plan(spark: SparkSession, plan: list[dict]) -> DataFrame:
    return broadcast(spark.createDataFrame(pa.Table.from_pylist(plan, _PLAN_SCHEMA)))


def _build_sampling_plan(
    rows: DataFrame, weights, share: Fraction, max_epochs: int
) -> list[dict]:
    """Compute each source's target as full ``epochs`` plus a partial epoch of size ``rest``."""
    totals = (
        rows.groupBy("source").agg(F.sum("size"), F.count("*")).take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"Cannot mix more than {MAX_SOURCES} sources")
    totals.sort(key=lambda row: (row.source is None, row.source))
    sizes = {source: size for source, size, _ in totals}
    weights = weights(list(sizes)) if callable(weights) else weights
    targets = compute_source_targets(
        sizes, weights, share * sum(sizes.values()), max_epochs
    )
    return [
        {
            "source": source,
            "number": source_id,
            "source_size": size,
            "target": float(targets[source]),
            "lanes": math.isqrt(count),
            "epochs": round(targets[source]) // max(size, 1),
            "rest": round(targets[source]) % max(size, 1),
            "fillers": [],
        }
        for source_id, (source, size, count) in enumerate(totals)
    ]


def _with_source_offsets(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add each row's cumulative ``offset`` within its source.

    Prefix sums are computed per hash bucket (``lane``), so no task processes an entire source.
    """
    bucket_keys = ["number", "lane"]
    rows = rows.join(plan, rows["source"].eqNullSafe(plan["source"])).select(
        "row", "size", "turn", "number", pmod("turn", "lanes").alias("lane")
    )

    def exclusive_prefix_sum(partition_keys: list[str], *sort_keys: str) -> Column:
        window = (
            Window.partitionBy(partition_keys)
            .orderBy(*sort_keys)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - col("size")

    buckets = rows.groupBy(bucket_keys).agg(F.sum("size").alias("size"))
    buckets = buckets.select(
        *bucket_keys, exclusive_prefix_sum(["number"], "lane").alias("lane_offset")
    )
    offset = col("lane_offset") + exclusive_prefix_sum(bucket_keys, "turn", "size")
    return summary_join(rows, buckets, bucket_keys, spread_by="turn").select(
        "row", "number", "size", offset.alias("offset")
    )


def _in_partial_epoch() -> Column:
    within_remainder = col("offset") + col("size") <= col("rest")
    return within_remainder | array_contains("fillers", col("offset"))


def _add_fillers(rows_with_offsets: DataFrame, plan: list[dict]) -> None:
    """Add a few best-fit documents to ``plan`` to bring each partial epoch closer to its target.

    Only the last document added may overshoot the target.
    """
    spark = rows_with_offsets.sparkSession
    size = col("size")
    gap = col("gap")
    partial_epoch_size = F.sum(when(_in_partial_epoch(), size).otherwise(0))
    rows_with_plan = rows_with_offsets.join(_broadcast_plan(spark, plan), "number")
    for source_id, sampled_size in (
        rows_with_plan.groupBy("number").agg(partial_epoch_size).collect()
    ):
        plan[source_id]["gap"] = plan[source_id]["rest"] - sampled_size
    for remaining in reversed(range(_MAX_FILLERS)):
        best_fits = (
            rows_with_offsets.join(_broadcast_plan(spark, plan), "number")
            .where(
                ~_in_partial_epoch()
                & size.between(1, gap if remaining else 2 * gap - 1)
            )
            .groupBy("number")
            .agg(F.min(struct(F.abs(size - gap), "offset", size)))
        )
        for source_id, (_, offset, filler_size) in best_fits.collect():
            plan[source_id]["fillers"].append(offset)
            plan[source_id]["gap"] -= filler_size
        if all(source["gap"] <= 0 for source in plan):
            return


def _explode_epochs(rows_with_plan: DataFrame, block_size: int) -> DataFrame:
    """Return one row per document and sampled epoch, with its ``block`` in the source's quota."""
    num_epochs = when(
        col("size") > 0, col("epochs") + _in_partial_epoch().cast("int")
    ).otherwise(0)
    block = col("epoch") * col("blocks") + expr(f"offset div {block_size}")
    epoch = explode(when(num_epochs > 0, sequence(lit(0), num_epochs - 1)))
    return rows_with_plan.withColumn("epoch", epoch).select(
        "row",
        "number",
        "offset",
        "epoch",
        least(block, col("quota") - 1).alias("block"),
    )


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, num_shards: int, seed: int
) -> DataFrame:
    """Assign every ``block`` in each source's quota to a ``shard``."""
    # A stride that is coprime with the quota visits every block exactly once.
    rng = np.random.default_rng(seed)
    shifts, strides = rng.integers(np.maximum(quotas, 1), size=(2, len(quotas)))
    while (not_coprime := np.gcd(strides, np.maximum(quotas, 1)) != 1).any():
        strides += not_coprime

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            offsets, counts = compute_shard_quotas(quotas, num_shards, shard, seed)
            source_ids = np.repeat(np.arange(len(quotas), dtype=np.int32), counts)
            positions = concat_ranges(offsets, counts)
            blocks = (positions * strides[source_ids] + shifts[source_ids]) % quotas[
                source_ids
            ]
            shard_column = np.full(len(blocks), shard, np.int32)
            yield pa.record_batch(
                {"number": source_ids, "block": blocks, "shard": shard_column}
            )

    return spark.range(num_shards).mapInArrow(
        assign_blocks, "number int, block long, shard int"
    )
