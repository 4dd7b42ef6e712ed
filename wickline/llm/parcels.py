"""Batched shuffle for records, such as shingles, that are too small and numerous for one row each.

Each task serializes its records for a bucket into a compressed payload (a ``parcel``), and Spark
shuffles the payloads. The bucket count scales with the data, so a bucket always fits in one task.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, octet_length, rand, when

from wickline.llm.arrays import release_memory, mark_run_starts

BUCKET_BYTES = 16 << 20

# Limit each shuffle pass to a fan-out of 2**10, or payloads would shrink to single records.
_DIGIT_BITS = 10
_HELD_BYTES = 16 << 20
_SAMPLED_SHARE = 0.02
_MOST_HOT_KEYS = 1_000_000
_PARCEL_SCHEMA = "bin long, parcel binary"

Batches = Iterator[pa.RecordBatch]


def shuffle_records(
    frame: DataFrame,
    mapper: Callable[[Batches], Iterable[pa.Table]],
    num_buckets: int,
    combiner: Callable[[pa.Table], pa.Table] = lambda records: records,
) -> DataFrame:
    """Apply ``mapper`` to each partition and shuffle its output by the ``bucket`` column.

    More than 1,024 buckets require multiple radix passes, starting with the most significant
    digit of the bucket. Read the result with ``received``.

    ``combiner`` pre-aggregates before every pass. If it reassigns buckets, ``frame`` must be
    sorted within partitions so that a retried task produces the same payloads.
    """

    def make_serializer(
        read_tables: Callable[[Batches], Iterable[pa.Table]], digit: int
    ):
        def serialize_partition(batches: Batches) -> Batches:
            combined = map(combiner, _coalesce_tables(read_tables(batches)))
            for payload_batch in map(
                partial(_serialize_by_bin, shift=digit * _DIGIT_BITS), combined
            ):
                release_memory()
                yield payload_batch

        return serialize_partition

    num_digits = max(1, math.ceil((num_buckets - 1).bit_length() / _DIGIT_BITS))
    payloads = frame.mapInArrow(make_serializer(mapper, num_digits - 1), _PARCEL_SCHEMA)
    for digit in reversed(range(num_digits - 1)):
        payloads = payloads.hint("rebalance", "bin").sortWithinPartitions(
            "bin", "parcel"
        )
        payloads = payloads.mapInArrow(
            make_serializer(_deserialize_tables, digit), _PARCEL_SCHEMA
        )
    return repartition_by_bucket(payloads)


def repartition_by_bucket(payloads: DataFrame) -> DataFrame:
    """Colocate each bucket's payloads. This must be repeated after reading them from storage."""
    return payloads.repartition("bin").sortWithinPartitions("bin")


def received(batches: Batches) -> Iterator[pa.Table]:
    """Yield one table per complete bucket from a partition of ``shuffle_records`` output."""
    for _, bucket_items in itertools.groupby(
        _deserialize_batches(batches), key=lambda item: item[0]
    ):
        yield _flush_buffer([records for _, records in bucket_items])


def compute_bucket_count(
    frame: DataFrame, total_bytes: float, bucket_bytes: int
) -> int:
    """Return the number of buckets needed for ``total_bytes``, with at least one per core."""
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, math.ceil(total_bytes / bucket_bytes))


def assign_buckets(records: pa.Table, hashes: np.ndarray, num_buckets: int) -> pa.Table:
    """Set each record's ``bucket`` to its hash modulo ``num_buckets``."""
    records = records.select(
        [name for name in records.column_names if name != "bucket"]
    )
    return records.append_column(
        "bucket", pa.array((hashes % np.uint64(num_buckets)).astype(np.int32))
    )


def profile_size_and_hot_keys(
    texts: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    min_count: float,
) -> tuple[int, np.ndarray]:
    """Return the total size of ``content`` in bytes and a sorted array of hot keys.

    Hot keys are those estimated from a sample to occur at least ``min_count`` times, and their
    number is capped. They affect only how records are partitioned, never the results.
    """

    def profile_partition(batches: Batches) -> Batches:
        batch_bytes = []

        def iter_sampled_keys() -> Iterator[pa.Table]:
            for batch in batches:
                batch_bytes.append(batch["bytes"].sum().as_py() or 0)
                yield from (
                    pa.table({"key": keys.view(np.int64)})
                    for keys in extract_keys(batch)
                )

        for table in _coalesce_tables(iter_sampled_keys()):
            keys, counts = np.unique(table["key"].to_numpy(), return_counts=True)
            yield pa.record_batch({"key": keys, "total": counts}).filter(counts > 1)
        yield pa.record_batch(
            {"key": pa.nulls(1, pa.int64()), "total": [sum(batch_bytes)]}
        )

    sampled_content = when(rand(seed=0) < _SAMPLED_SHARE, col("content"))
    is_size_row = col("key").isNull()
    totals = dict(
        texts.withColumns(
            {"bytes": octet_length("content"), "content": sampled_content}
        )
        .mapInArrow(profile_partition, "key long, total long")
        .groupBy("key")
        .agg(F.sum("total").alias("total"))
        .where(is_size_row | (col("total") >= min_count * _SAMPLED_SHARE))
        .orderBy(is_size_row.desc(), desc("total"))
        .take(_MOST_HOT_KEYS)
    )
    total_bytes = totals.pop(None, 0)
    return total_bytes, np.sort(np.array(list(totals), np.int64).view(np.uint64))


def _coalesce_tables(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for table in filter(len, tables):
        buffer.append(table)
        buffered_bytes += table.nbytes
        if buffered_bytes >= _HELD_BYTES:
            buffered_bytes = 0
            yield _flush_buffer(buffer)
    if buffer:
        yield _flush_buffer(buffer)


def _flush_buffer(tables: list[pa.Table]) -> pa.Table:
    records = pa.concat_tables(tables).combine_chunks()
    tables.clear()
    release_memory()
    return records


def _serialize_by_bin(records: pa.Table, shift: int) -> pa.RecordBatch:
    bins = records["bucket"].to_numpy() >> shift
    order = np.argsort(bins.astype(np.min_scalar_type(bins.max())), kind="stable")
    records, bins = records.take(order), bins[order]
    starts = np.flatnonzero(mark_run_starts(bins))
    stops = [*starts[1:], len(bins)]
    payloads = [
        _serialize_records(records[start:stop]) for start, stop in zip(starts, stops)
    ]
    return pa.record_batch({"bin": bins[starts].astype(np.int64), "parcel": payloads})


def _serialize_records(records: pa.Table) -> bytes:
    encodings = {
        field.name: (
            "BYTE_STREAM_SPLIT"
            if pa.types.is_integer(field.type)
            else "DELTA_LENGTH_BYTE_ARRAY"
        )
        for field in records.schema
    }
    sink = pa.BufferOutputStream()
    pq.write_table(
        records,
        sink,
        compression="zstd",
        column_encoding=encodings,
        use_dictionary=False,
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def _deserialize_batches(batches: Batches) -> Iterator[tuple[int, pa.Table]]:
    for batch in batches:
        for bin_id, payload in zip(batch["bin"].to_pylist(), batch["parcel"]):
            reader = pq.ParquetFile(pa.BufferReader(payload.as_buffer()))
            yield bin_id, reader.read(use_threads=False)


def _deserialize_tables(batches: Batches) -> Iterator[pa.Table]:
    return (records for _, records in _deserialize_batches(batches))
