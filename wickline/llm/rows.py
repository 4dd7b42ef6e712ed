"""Helpers for assigning reliable row keys and returning results alongside the input columns.

Operators pack the caller's columns into a single ``row`` struct to avoid column name collisions.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when, xxhash64

from wickline.llm.arrays import mix64
from wickline.session import materialize

# Sentinel for null ids, so that they sort last.
MAX_ID = 2**63 - 1
KEY_COLUMNS = ["id", "version"]
KEY_SCHEMA = "id long, version long"

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class KeyedRows(NamedTuple):
    """``rows`` holds every input row as ``row``; ``distinct`` holds one ``content`` per key.

    The key is ``(id, version)``. The version is 0 for a unique id, and a hash of the content when
    several rows share the id.
    """

    rows: DataFrame
    distinct: DataFrame


def assign_row_keys(frame: DataFrame, id_column: str, content: Column) -> KeyedRows:
    """Assign row keys, allowing null or duplicate ids. Content is hashed only for duplicate ids."""
    rows = pack_rows(
        frame, id=coalesce(col(id_column).cast("long"), lit(MAX_ID)), content=content
    )
    duplicate_ids = materialize(rows.groupBy("id").count().where(col("count") > 1))
    if duplicate_ids.isEmpty():
        rows = rows.withColumn("version", lit(0).cast("long"))
        return KeyedRows(rows, rows.select(*KEY_COLUMNS, "content"))
    has_unique_id = col("count").isNull()
    rows = rows.join(duplicate_ids, "id", "left").withColumn(
        "version", when(has_unique_id, 0).otherwise(xxhash64("content"))
    )
    unique_rows = rows.where(has_unique_id).select(*KEY_COLUMNS, "content")
    deduped_rows = (
        rows.where(~has_unique_id)
        .select(*KEY_COLUMNS, "content")
        .dropDuplicates(KEY_COLUMNS)
    )
    return KeyedRows(rows.drop("count"), unique_rows.unionByName(deduped_rows))


def pack_rows(frame: DataFrame, **derived_columns: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct and add the derived columns alongside it."""
    columns = (column.alias(name) for name, column in derived_columns.items())
    return frame.select(struct("*").alias("row"), *columns)


def unpack_rows(frame: DataFrame, **results: Column) -> DataFrame:
    """Expand the ``row`` struct and append the results, replacing columns with the same names."""
    names = [
        name
        for name in frame.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return frame.select(
        *(col("row")[name].alias(name) for name in names),
        *(column.alias(name) for name, column in results.items()),
    )


def hash_keys(records: pa.Table) -> np.ndarray:
    """Hash each record's ``(id, version)`` key."""
    return mix64(records["id"].to_numpy() ^ records["version"].to_numpy())


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless the session already sets a limit.

    At Spark's default of 64 MB, a batch of text expands to several hundred MB of worker arrays.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, "4m")
