"""Batch and streaming Parquet readers with explicit schemas."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from wickline.schemas import DATASETS
from wickline.sources.folders import Folder

# By default, Spark skips new files over a week older than the latest one, such as restored files.
_MAX_FILE_AGE = "36500000d"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def get_dataset_path(data_dir: str, name: str) -> str:
    """Return the path of a dataset's Parquet file or directory under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset registered in ``DATASETS`` from ``data_dir``."""
    return read_files(spark, get_dataset_path(data_dir, name), DATASETS[name])


def read_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file, or recursively read a directory of Parquet files."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so Spark treats the path literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def stream_files(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Stream a file, or all files that arrive under a directory, regardless of file age."""
    options = {"recursiveFileLookup": True, "maxFileAge": _MAX_FILE_AGE}
    if Folder(spark, path).is_file():
        # The file source treats a plain path as a directory, so use a glob to match a single file.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**options)
        .load(path)
    )


def stream_file_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Like ``stream_files``, but emit each file's ``path`` and ``length`` without opening it."""
    return stream_files(spark, path, _BINARY_FILE_SCHEMA, "binaryFile").select(
        "path", "length"
    )


def fingerprint_input_files(df: DataFrame) -> int:
    """Hash the metadata of a DataFrame's input files to detect changes without opening them."""
    paths = [escape_glob_path(unquote(path)) for path in df.inputFiles()]
    if not paths:
        return 0
    files_df = df.sparkSession.read.format("binaryFile").load(paths)
    return files_df.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition across all cores if a scan has too few partitions for downstream parsing."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() <= parallelism // 2
        else df
    )
