"""SparkSession setup and the shared directory for checkpoints and temporary output."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wickline.sources.folders import Folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_COALESCE_CACHED_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Market data is highly compressible, so even a small shuffle block is expensive to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. Results do not depend on any of them."""
    builder = SparkSession.builder.appName("wickline")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then gets a temporary folder that lasts
    until the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wickline-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a small DataFrame to shared storage so it survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize(frame: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but for large DataFrames: Parquet is compact and allows column pruning.

    The files are deleted when the application exits.
    """
    staging_dir = Folder(
        frame.sparkSession, make_temp_path(frame.sparkSession, "stage")
    )
    materialized_df = _write_and_reload(frame, staging_dir.path)
    staging_dir.remove_at_exit()
    return materialized_df


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize`` whose files are deleted when the context exits."""
    staging_dir = Folder(spark, make_temp_path(spark, "stage"))
    try:
        yield lambda frame: _write_and_reload(
            frame, f"{staging_dir.path}/{uuid.uuid4().hex}"
        )
    finally:
        staging_dir.remove()


def _write_and_reload(frame: DataFrame, path: str) -> DataFrame:
    spark = frame.sparkSession
    # The upstream shuffle files are no longer needed once the write completes.
    with setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it when the context exits."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is preserved, so lost blocks are recomputed."""
    # Without coalescing, a small cached DataFrame writes one file per shuffle partition.
    with setting(frame.sparkSession, _COALESCE_CACHED_SETTING, "true"):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
