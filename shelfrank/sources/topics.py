"""Kafka and file-based event topics. Both return messages that follow MESSAGE_SCHEMA."""

from __future__ import annotations

import json
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.times import timestamp_literal, utc_now
from shelfrank.operators.delivery import pending_messages
from shelfrank.schemas import MESSAGE_SCHEMA
from shelfrank.sources.streams import MAX_BATCH_ROWS, stream_parquet
from shelfrank.sources.tables import BatchTable, table_path

DEFAULT_KAFKA_TOPIC = "user_events"
# Large Kafka partitions are split across tasks, each reading at most this many messages.
MESSAGES_PER_TASK = 2_000_000
# Sentinel for a partition's earliest retained offset.
_EARLIEST_OFFSET = -2


class FolderTopic:
    """A topic backed by Parquet files. Each publishing task writes to its own topic partition."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def publish(self, payloads_df: DataFrame, batch: str) -> None:
        """Append one message per ``payload``. Publishing is idempotent per batch name."""
        table = BatchTable(self._spark, self._path, MESSAGE_SCHEMA)
        first_offset = 0
        if table.batches():
            first_offset = table.read().agg(F.max("offset_no") + 1).first()[0] or 0
        partition_id = F.spark_partition_id().cast("bigint")
        row_in_partition = F.monotonically_increasing_id() - F.shiftleft(
            partition_id, 33
        )
        metadata_cols = {
            "partition_no": partition_id,
            "offset_no": row_in_partition + first_offset,
            "received_at": timestamp_literal(utc_now()),
        }
        table.append(payloads_df.withColumns(metadata_cols), batch)

    def read(self, batch: str | None = None) -> DataFrame:
        """Read all messages, or only those published in ``batch``."""
        if batch is not None:
            return BatchTable(self._spark, self._path, MESSAGE_SCHEMA).read([batch])
        return self._spark.read.schema(MESSAGE_SCHEMA).parquet(self._path).drop("batch")

    def stream(
        self,
        work_dir: str,
        batch_size: int | None = None,
        offsets_df: DataFrame | None = None,
    ) -> DataFrame:
        """Stream messages from a consumer group's offsets, or from the earliest by default."""
        messages_df = stream_parquet(
            self._spark, self._path, MESSAGE_SCHEMA, work_dir, batch_size
        )
        return (
            messages_df
            if offsets_df is None
            else pending_messages(messages_df, offsets_df)
        )


class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    def __init__(self, spark: SparkSession, servers: str, name: str):
        self._spark = spark
        self.servers = servers
        self.name = name

    def publish(self, payloads_df: DataFrame, batch: str) -> None:
        """Send one unkeyed message per ``payload``. Retries may produce duplicates."""
        writer = payloads_df.select(F.col("payload").alias("value")).write.format(
            "kafka"
        )
        writer.options(**self._connection(), topic=self.name).save()

    def read(self, batch: str | None = None) -> DataFrame:
        """Read all retained messages. ``batch`` is ignored because Kafka does not record it."""
        reader = self._spark.read.format("kafka").options(**self.subscription())
        return convert_kafka_records(reader.load())

    def stream(
        self,
        work_dir: str,
        batch_size: int | None = None,
        offsets_df: DataFrame | None = None,
    ) -> DataFrame:
        """Stream messages from a consumer group's offsets, or from the earliest by default."""
        reader = self._spark.readStream.format("kafka").options(
            **self.subscription(offsets_df)
        )
        limit = batch_size or MAX_BATCH_ROWS
        messages_df = convert_kafka_records(
            reader.option("maxOffsetsPerTrigger", limit).load()
        )
        # A restart resumes from the checkpoint, which may lag behind the group's committed offsets.
        return (
            messages_df
            if offsets_df is None
            else pending_messages(messages_df, offsets_df)
        )

    def subscription(self, offsets_df: DataFrame | None = None) -> dict[str, str]:
        """Return the options for Spark's Kafka source. ``offsets_df`` has one row per partition."""
        starting_offsets = "earliest"
        if offsets_df is not None:
            committed = dict(
                offsets_df.select("partition_no", "committed_offset").collect()
            )
            # Spark requires a starting offset for every partition.
            offsets = {
                p: committed.get(p, _EARLIEST_OFFSET)
                for p in range(self.partition_count())
            }
            starting_offsets = json.dumps({self.name: offsets})
        return {
            **self._connection(),
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "maxRecordsPerPartition": str(MESSAGES_PER_TASK),
        }

    def partition_count(self) -> int:
        """Fetch the topic's partition count from the brokers."""
        admin_client_cls = getattr(
            self._spark._jvm, "org.apache.kafka.clients.admin.AdminClient"
        )
        with closing(admin_client_cls.create(self._connection())) as admin:
            descriptions = admin.describeTopics([self.name]).allTopicNames().get()
            return descriptions[self.name].partitions().size()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers}


Topic = FolderTopic | KafkaTopic


def open_topic(spark: SparkSession, base_dir: str, address: str | None = None) -> Topic:
    """Open the topic at ``address``, defaulting to the ``topic_messages`` table in ``base_dir``.

    ``address`` is a path or ``kafka://host:port[,host:port][/topic]``.
    """
    if address is not None and address.startswith("kafka://"):
        servers, _, name = address.removeprefix("kafka://").partition("/")
        return KafkaTopic(spark, servers, name or DEFAULT_KAFKA_TOPIC)
    return FolderTopic(spark, address or table_path(base_dir, "topic_messages"))


def convert_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to MESSAGE_SCHEMA."""
    return records_df.selectExpr(
        "CAST(partition AS bigint) AS partition_no",
        "offset AS offset_no",
        "timestampadd(MICROSECOND, unix_micros(timestamp), TIMESTAMP_NTZ '1970-01-01')"
        " AS received_at",
        "CAST(value AS string) AS payload",
    )
