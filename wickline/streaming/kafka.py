"""Bridges between Kafka topics and the Parquet logs that the jobs read and write.

``land_topics`` and ``forward_log`` require Spark's Kafka connector on the classpath.
``publish_records`` and ``relay_log`` write the same records to files instead.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_millis, unix_millis

from wickline import schemas
from wickline.functions.names import TRADE_TOPIC_PREFIX
from wickline.plans.joins import summary_join
from wickline.plans.ordered import OrderedFrame, running_count, running_max
from wickline.plans.slicing import rows_to_sample
from wickline.session import cached
from wickline.sources.files import stream_files
from wickline.sources.tables import AppendTable, SnapshotTable
from wickline.streaming.runner import (
    LogSource,
    TriggerConfig,
    for_each_batch,
    for_each_trigger,
)

KAFKA_RECORDS_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"
INGESTED_LOG_SCHEMA = f"{schemas.TRADE_LOG}, partition int, offset bigint"


def build_source_options(
    servers: str,
    prefix: str = TRADE_TOPIC_PREFIX,
    topics: Sequence[str] = (),
    latest: bool = False,
) -> dict[str, str]:
    """Build Kafka options to read ``topics``, or all current and future topics with ``prefix``."""
    pattern = f"{re.escape(prefix)}.*"
    subscription = (
        {"subscribe": ",".join(topics)} if topics else {"subscribePattern": pattern}
    )
    starting_offsets = "latest" if latest else "earliest"
    return {
        "kafka.bootstrap.servers": servers,
        "startingOffsets": starting_offsets,
        **subscription,
    }


def land_topics(
    spark: SparkSession,
    servers: str,
    output: str,
    prefix: str = TRADE_TOPIC_PREFIX,
    topics: Sequence[str] = (),
    latest: bool = False,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Ingest Kafka topics into one Parquet log, from the earliest offsets on the first run.

    Appends to ``log`` under ``output``. With ``latest``, the first run skips existing messages.
    """
    options = build_source_options(servers, prefix, topics, latest)
    return ingest_records(
        spark.readStream.format("kafka").options(**options).load(), output, pace
    )


def ingest_records(
    records: DataFrame, output: str, pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Append a stream of Kafka records to a log, assigning global sequence numbers.

    Offsets only order records within a partition. Partitions are interleaved by the running
    maximum of their record timestamps, which preserves the offset order within each one.
    """
    spark = records.sparkSession
    log = AppendTable(spark, f"{output}/log", INGESTED_LOG_SCHEMA)
    counter = SnapshotTable(spark, f"{output}/landed", "landed bigint")
    partition_cols = ["topic", "partition"]

    def ingest_batch(batch_df: DataFrame, batch_no: int) -> None:
        (ingested_count,) = counter.read(before=batch_no).first() or (0,)
        with cached(
            batch_df.withColumn("time", unix_millis("timestamp"))
        ) as records_df:
            total, max_count = _get_total_and_max_counts(
                records_df.groupBy(*partition_cols).count()
            )
            by_partition = OrderedFrame.by(
                records_df,
                partition_cols,
                ["offset"],
                rows_to_sample(records_df, total, max_count),
            )
            monotonic = by_partition.running(time=running_max("time"))
            merged = OrderedFrame.by(
                monotonic.select(*records_df.columns),
                [],
                ["time", *partition_cols, "offset"],
                records_df,
            )
            messages = merged.running(position=running_count()).select(
                (col("position") + ingested_count).alias("seq"),
                *partition_cols,
                "offset",
                col("key").cast("string").alias("msg_key"),
                col("timestamp").alias("logged_at"),
                col("value").cast("string").alias("payload"),
            )
            log.append(messages, batch_no)
        updated_count = lit(ingested_count + total).cast("bigint").alias("landed")
        counter.replace(spark.range(1, numPartitions=1).select(updated_count), batch_no)

    log.create()
    for_each_trigger(records, ingest_batch, output, pace)
    return log.read()


def to_kafka_records(log: DataFrame) -> DataFrame:
    """Convert log rows to the Kafka sink schema, with each topic's rows sorted in a single task.

    Open and close prices depend on arrival order, and Kafka only preserves order per producer.
    """
    sorted_df = log.repartition("topic").sortWithinPartitions("topic", "seq")
    return sorted_df.select("topic", *_key_value_columns())


def forward_log(
    spark: SparkSession,
    log: str,
    servers: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> None:
    """Send the messages of a trade or candle log to their Kafka topics in order, at least once.

    Only the checkpoint is stored under ``output``.
    """
    options = {"kafka.bootstrap.servers": servers, "kafka.enable.idempotence": "true"}

    def send_batch(batch_df: DataFrame, _: int) -> None:
        to_kafka_records(batch_df).write.format("kafka").options(**options).save()

    for_each_batch(
        LogSource(spark, log, schemas.TRADE_LOG, ordered=True), send_batch, output, pace
    )


def publish_records(
    spark: SparkSession,
    log: str,
    output: str,
    prefix: str = TRADE_TOPIC_PREFIX,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Write a log's new rows as Kafka records, assigning per-topic offsets in ``seq`` order.

    Appends to ``records`` under ``output`` and stores each topic's next offset in ``offsets``. Each
    topic has one Kafka partition, but offsets for a high-volume topic are assigned in parallel.
    """
    records = AppendTable(
        spark, f"{output}/records", KAFKA_RECORDS_SCHEMA, sort_by=["topic", "offset"]
    )
    offsets = SnapshotTable(spark, f"{output}/offsets", "topic string, sent bigint")

    def publish_batch(batch_df: DataFrame, batch_no: int) -> None:
        messages = batch_df.where(col("topic").startswith(prefix))
        base_offsets = offsets.read(before=batch_no)
        with cached(messages.groupBy("topic").count()) as counts:
            by_topic = OrderedFrame.by(
                messages,
                ["topic"],
                ["seq"],
                rows_to_sample(messages, *_get_total_and_max_counts(counts)),
            )
            numbered_df = by_topic.running(place=running_count()).frame
            new_records = summary_join(
                numbered_df, base_offsets, ["topic"], spread_by="seq", how="left"
            ).select(
                "topic",
                lit(0).alias("partition"),
                (coalesce("sent", lit(0)) + col("place") - 1).alias("offset"),
                timestamp_millis(unix_millis("logged_at")).alias("timestamp"),
                *_key_value_columns(),
            )
            records.append(new_records, batch_no)
            grouped = base_offsets.union(counts).groupBy("topic")
            offsets.replace(grouped.agg(F.sum("sent").alias("sent")), batch_no)

    records.create()
    for_each_batch(
        LogSource(spark, log, schemas.TRADE_LOG, ordered=True),
        publish_batch,
        output,
        pace,
    )
    return records.read()


def relay_log(spark: SparkSession, log: str, output: str) -> DataFrame:
    """Round-trip a trade log through file-based Kafka records, preserving order.

    The two steps write their tables to ``sent`` and ``landed`` under ``output``.
    """
    publish_records(spark, log, f"{output}/sent")
    return ingest_records(
        stream_files(spark, f"{output}/sent/records", KAFKA_RECORDS_SCHEMA),
        f"{output}/landed",
    )


def _get_total_and_max_counts(counts: DataFrame) -> tuple[int, int]:
    """Return the sum and maximum of the per-key ``count`` column."""
    total, max_count = counts.agg(F.sum("count"), F.max("count")).first()
    return total or 0, max_count or 0


def _key_value_columns() -> list[Column]:
    source_cols = {"key": "msg_key", "value": "payload"}
    return [
        col(source).cast("binary").alias(name) for name, source in source_cols.items()
    ]
