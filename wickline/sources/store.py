"""On-disk layout of the serving store, shared by its loaders, writer, compaction and readers."""

from pyspark.sql import SparkSession

from wickline import schemas
from wickline.sources.tables import PartitionedTable

# ``seq`` identifies a sample's source message. It is null for bulk-loaded rows, which sort first.
SAMPLES_SCHEMA = f"{schemas.FIELD_SAMPLES}, seq bigint"


def open_store(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the serving store, partitioned by interval, bucketed by symbol and sorted by series."""
    return PartitionedTable(
        spark,
        path,
        SAMPLES_SCHEMA,
        split_by=["interval_label"],
        bucket_by=["symbol"],
        sort_by=["symbol", "field_name", "window_start"],
    )
