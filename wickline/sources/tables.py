"""Output tables stored as numbered Parquet directories.

Each write goes to a hidden directory and is committed by renaming it with its commit ID. Readers
therefore never see a partial write, and rewriting an existing commit ID is a no-op, which makes
micro-batch replays idempotent. As with Spark's streaming checkpoints, the file system must support
atomic renames, and a table must have only one writer at a time.
"""

import logging
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from wickline.functions.names import safe_partition_name
from wickline.schemas import column_names
from wickline.sources.files import read_files
from wickline.sources.folders import Folder

# Partition values as they appear in directory names, such as ("1m", "2025-03-28").
PartitionKey = tuple[str, ...]

# Session setting for the bucket count of new tables. Defaults to one bucket per core.
BUCKETS_SETTING = "spark.wickline.buckets"

_BUCKETS_MARKER_PREFIX = "_buckets-"

logger = logging.getLogger(__name__)


class _Table:
    """Base class for tables partitioned by ``split_by``, with each file sorted by ``sort_by``.

    ``bucket_by`` adds a partition level based on a hash of those columns. The number of buckets is
    fixed when the table is first used.

    Rows are shuffled by partition key before they are written. ``few_splits`` skips the shuffle, so
    every task writes a file to each partition.
    """

    _prefix: str

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        split_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        few_splits: bool = False,
        bucket_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.root = Folder(spark, path)
        self.schema = schema
        self.split_by = tuple(split_by)
        self.sort_by = tuple(sort_by)
        self.few_splits = few_splits
        self.bucket_by = tuple(bucket_by)
        self._levels = (*split_by, "bucket") if bucket_by else self.split_by
        # Superseded data is deleted only if this instance wrote it.
        self._own_numbers: set[int] = set()

    def numbers(self, before: int | None = None) -> list[int]:
        """Return the commit IDs of completed writes in ascending order."""
        commit_ids = (
            int(name.removeprefix(self._prefix))
            for name in self.root.names(self._prefix)
        )
        return sorted(
            commit_id
            for commit_id in commit_ids
            if before is None or commit_id < before
        )

    @cached_property
    def buckets(self) -> int:
        if not self.root.names(_BUCKETS_MARKER_PREFIX):
            parallelism = self.spark.sparkContext.defaultParallelism
            num_buckets = self.spark.conf.get(BUCKETS_SETTING, str(parallelism))
            (self.root / f"{_BUCKETS_MARKER_PREFIX}{num_buckets}").create()
        return int(
            self.root.names(_BUCKETS_MARKER_PREFIX)[0].removeprefix(
                _BUCKETS_MARKER_PREFIX
            )
        )

    def splits_of(self, df: DataFrame) -> set[PartitionKey]:
        """Return the distinct partition keys in ``df``, collecting only one row per partition."""
        return set(
            map(tuple, df.select(*self._split_columns().values()).distinct().collect())
        )

    def _folder(self, commit_id: int, partition: PartitionKey = ()) -> str:
        return "/".join([f"{self._prefix}{commit_id}", *self._split_names(partition)])

    def _split_names(self, partition: PartitionKey) -> list[str]:
        return [f"{name}_dir={value}" for name, value in zip(self._levels, partition)]

    def _split_columns(self) -> dict[str, Column]:
        columns = {
            f"{name}_dir": safe_partition_name(col(name)) for name in self.split_by
        }
        if self.bucket_by:
            bucket = pmod(xxhash64(*self.bucket_by), lit(self.buckets))
            columns["bucket_dir"] = bucket.cast("string")
        return columns

    @cached_property
    def _listings(self) -> dict[int, set[PartitionKey]]:
        return {}

    def _splits_in(self, commit_id: int) -> set[PartitionKey]:
        """List a commit's partitions. The result is cached, as a commit never gains partitions."""
        if commit_id not in self._listings:
            partitions: set[PartitionKey] = {()}
            for name in self._levels:
                prefix = f"{name}_dir="
                partitions = {
                    (*partition, child.removeprefix(prefix))
                    for partition in partitions
                    for child in (self.root / self._folder(commit_id, partition)).names(
                        prefix
                    )
                }
            self._listings[commit_id] = partitions
        return self._listings[commit_id]

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*(f"{self.root.path}/{folder}" for folder in folders))

    def _next_number(self, requested_id: int | None = None) -> int:
        """Return the next commit ID, or ``requested_id`` after checking it is not out of order."""
        commit_ids = self.numbers()
        next_id = max(commit_ids, default=-1) + 1
        if requested_id is None:
            return next_id
        if requested_id < next_id and requested_id not in commit_ids:
            raise ValueError(
                f"{self.root.path} already holds a write later than number {requested_id}"
            )
        return requested_id

    def _write(
        self, df: DataFrame, commit_id: int, splits: Collection[PartitionKey] = ()
    ) -> None:
        """Commit ``df`` unless ``commit_id`` exists. ``splits`` get directories even if empty."""
        target_dir = self.root / self._folder(commit_id)
        if target_dir.exists():
            logger.info("Skipped %s, which was written before", target_dir.path)
            return
        df = df.select(column_names(self.schema))
        partition_columns = self._split_columns()
        df = df.withColumns(partition_columns)
        if partition_columns and not self.few_splits:
            # Rebalancing writes one file per small partition and spreads large ones across tasks.
            df = df.hint("rebalance", *partition_columns)
        if self.sort_by:
            df = df.sortWithinPartitions(*partition_columns, *self.sort_by)
        pending_dir = self.root / f"_pending-{uuid.uuid4().hex}"
        df.write.partitionBy(list(partition_columns)).parquet(pending_dir.path)
        for partition in splits:
            (pending_dir / "/".join(self._split_names(partition))).create()
        pending_dir.rename(target_dir)
        self._own_numbers.add(commit_id)
        logger.info("Wrote %s", target_dir.path)

    def _remove_own(self, commit_id: int) -> None:
        self._own_numbers.remove(commit_id)
        (self.root / self._folder(commit_id)).remove()


class AppendTable(_Table):
    """An append-only table whose directory can be read or streamed as plain Parquet."""

    _prefix = "batch="

    def create(self) -> None:
        """Create the table directory so a streaming reader can start before the first write."""
        self.root.create()

    def append(self, df: DataFrame, batch_no: int | None = None) -> None:
        """Append ``df`` as the next batch, or as ``batch_no`` unless that batch already exists."""
        self._write(df, self._next_number() if batch_no is None else batch_no)

    def read(
        self,
        batches: Collection[int] | None = None,
        splits: Collection[PartitionKey] | None = None,
    ) -> DataFrame:
        """Read the table, optionally restricted to the given batches and partitions."""
        batches = self.numbers() if batches is None else batches
        if splits is None:
            return self._read([self._folder(batch_no) for batch_no in batches])
        locations = (
            (n, key) for n in batches for key in self._splits_in(n).intersection(splits)
        )
        return self._read([self._folder(*location) for location in locations])


class SnapshotTable(_Table):
    """A table that each write fully overwrites.

    The previous version is retained for in-flight readers and micro-batch replays.
    """

    _prefix = "version="

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Write ``df`` as the next snapshot, or as ``version`` unless it already exists."""
        self._write(df, self._next_number(version))
        for commit_id in self._own_numbers.difference(self.numbers()[-2:]):
            self._remove_own(commit_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the latest one preceding version ``before``."""
        return self._read(
            [self._folder(commit_id) for commit_id in self.numbers(before)[-1:]]
        )


class StagingTable(AppendTable):
    """A table that stages partial results until a later batch merges them into a snapshot."""

    @contextmanager
    def released(self, target: SnapshotTable, batch_no: int) -> Iterator[DataFrame]:
        """Yield rows staged since the last version of ``target``. The caller writes the next one."""
        last_merged_id = max(target.numbers(before=batch_no), default=-1)
        pending_ids = [n for n in self.numbers(before=batch_no) if n > last_merged_id]
        yield self.read(pending_ids)
        for commit_id in self._own_numbers.intersection(pending_ids):
            self._remove_own(commit_id)


class PartitionedTable(_Table):
    """A large table where each write overwrites only the affected partitions, such as some dates.

    The state before the latest revision stays readable, like the previous version of a snapshot.
    """

    _prefix = "revision="

    def replace_splits(
        self,
        df: DataFrame,
        revision: int | None = None,
        splits: Collection[PartitionKey] = (),
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others in ``splits``."""
        self._write(df, self._next_number(revision), splits)
        self._remove_superseded()

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        revision: int | None = None,
    ) -> None:
        """Rewrite the partitions affected by ``updates_df``, applying ``merge_fn`` to stored rows.

        No other partition is read or written.
        """
        if partitions := self.splits_of(updates_df):
            self.replace_splits(
                merge_fn(self.read(revision, partitions)), revision, partitions
            )

    def read(
        self, before: int | None = None, splits: Collection[PartitionKey] | None = None
    ) -> DataFrame:
        """Read all or selected partitions, optionally as they were prior to revision ``before``."""
        revisions = self.splits(before)
        partitions = revisions if splits is None else revisions.keys() & splits
        return self._read([self._folder(revisions[key], key) for key in partitions])

    def splits(self, before: int | None = None) -> dict[PartitionKey, int]:
        """Map each partition to the latest revision that contains it."""
        return {
            key: revision
            for revision in self.numbers(before)
            for key in self._splits_in(revision)
        }

    def _remove_superseded(self) -> None:
        revisions = self.numbers()
        candidates = self._own_numbers.difference(revisions[-2:])
        active_revisions = self.splits(before=revisions[-1]) if candidates else {}
        for revision in candidates:
            partitions = self._splits_in(revision)
            for partition in [
                key for key in partitions if active_revisions[key] != revision
            ]:
                (self.root / self._folder(revision, partition)).remove()
                partitions.remove(partition)
            if not partitions:
                self._remove_own(revision)


def read_current(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the current state of any table type, falling back to plain Parquet."""
    for table in (
        SnapshotTable(spark, path, schema),
        _open_partitioned_table(spark, path, schema),
    ):
        if table.numbers():
            return table.read()
    return read_files(spark, path, schema)


def find_obsolete_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the table directories no longer needed by readers or micro-batch replays."""
    snapshots = SnapshotTable(spark, path, "")
    table = _open_partitioned_table(spark, path, "")
    folders = [snapshots._folder(version) for version in snapshots.numbers()[:-2]]
    if revisions := table.numbers():
        active_revisions = table.splits(before=revisions[-1])
        locations = ((n, key) for n in revisions[:-2] for key in table._splits_in(n))
        folders += [
            table._folder(n, key) for n, key in locations if active_revisions[key] != n
        ]
    return sorted(f"{table.root.path}/{folder}" for folder in folders)


def _open_partitioned_table(
    spark: SparkSession, path: str, schema: str
) -> PartitionedTable:
    """Open a table for reading, inferring its partition columns from the directory layout."""

    def infer_partition_columns(folder: Folder) -> list[str]:
        name = next((name for name in folder.names("") if "_dir=" in name), None)
        return (
            [name.partition("_dir=")[0], *infer_partition_columns(folder / name)]
            if name
            else []
        )

    root = Folder(spark, path)
    layouts = (
        infer_partition_columns(root / name)
        for name in root.names(PartitionedTable._prefix)
    )
    return PartitionedTable(spark, path, schema, next(filter(None, layouts), ()))
