"""Maintenance commands that list table and log directories that are safe to delete.

Jobs only delete data they wrote in the same run. Use these lists to drive storage lifecycle cleanup.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, input_file_name, lit, regexp_extract

from wickline.sources.tables import AppendTable, find_obsolete_folders
from wickline.streaming.runner import get_committed_seq


def list_superseded(spark: SparkSession, table: str) -> DataFrame:
    """List obsolete directories left in a table by previous runs."""
    return spark.createDataFrame(
        zip(find_obsolete_folders(spark, table)), "folder string"
    )


def list_consumed(spark: SparkSession, log: str, consumers: Sequence[str]) -> DataFrame:
    """List the log batches fully processed by all consumers, identified by their output paths.

    The batch containing the last consumed row is excluded because the log's writer resumes from it.
    """
    committed_seqs = [get_committed_seq(spark, output) for output in consumers]
    min_committed_seq = (
        min(committed_seqs) if committed_seqs and None not in committed_seqs else None
    )
    batch_dir = regexp_extract(input_file_name(), r".*(/batch=\d+)/", 1)
    return (
        AppendTable(spark, log, "seq bigint")
        .read()
        .withColumn("folder", concat(lit(log.rstrip("/")), batch_dir))
        .groupBy("folder")
        .agg(F.max("seq").alias("last_seq"))
        .where(col("last_seq") < min_committed_seq)
    )
