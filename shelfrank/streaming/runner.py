"""Run streaming queries that write to tables with exactly-once semantics.

Spark's checkpoint records which rows belong to each micro-batch, and incomplete batches are
replayed. Writes are idempotent: tables store each batch by name and skip names already committed.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from shelfrank.operators.validation import MESSAGE_REJECT_SCHEMA, decode_messages
from shelfrank.sources.files import Folder
from shelfrank.sources.scratch import resolve_output_dir
from shelfrank.sources.streams import MAX_BATCH_ROWS, stream_table
from shelfrank.sources.tables import BatchTable, KeyedTable, table_path
from shelfrank.sources.topics import open_topic

# State is unbounded without a watermark, so keep it on disk in RocksDB with changelog checkpoints.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count adds a lookup before every write and is only needed for a metric.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Grace period on shutdown, after which a query that is still processing batches is interrupted.
STOP_TIMEOUT_SECONDS = 60

BatchHandler = Callable[[DataFrame, str], None]


class StreamJob:
    """A named streaming job with the settings common to all streaming jobs."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        output_dir: str | None,
        batch_size: int | None = None,
        poll_seconds: int | None = None,
    ):
        self.spark = spark
        self.name = name
        self.output_dir = resolve_output_dir(spark, output_dir)
        # The initial backlog does not predict a polling stream's load, so don't size batches by it.
        use_max_batch_size = batch_size is None and poll_seconds is not None
        self._batch_size = MAX_BATCH_ROWS if use_max_batch_size else batch_size
        self._poll_seconds = poll_seconds
        self._work_dir = f"{self.output_dir}/streams/{name}"

    def read_table(self, data_dir: str, table_name: str) -> DataFrame:
        """Read an input table as a stream."""
        return stream_table(
            self.spark, data_dir, table_name, self._work_dir, self._batch_size
        )

    def read_topic(
        self, data_dir: str, topic: str | None, offsets_df: DataFrame | None = None
    ) -> DataFrame:
        """Read a topic as a stream, starting from a consumer group's offsets if given."""
        source = open_topic(self.spark, data_dir, topic)
        return source.stream(self._work_dir, self._batch_size, offsets_df)

    def read_decoded_topic(self, data_dir: str, topic: str | None) -> DataFrame:
        """Read a topic as a stream, decoding each message into an event or a rejection reason."""
        return decode_messages(self.read_topic(data_dir, topic))

    def batch_table(self, table_name: str, schema: str) -> BatchTable:
        """Return an append-only output table."""
        return BatchTable(self.spark, table_path(self.output_dir, table_name), schema)

    def keyed_table(self, schema: str | StructType, keys: Sequence[str]) -> KeyedTable:
        """Return the upsert target table, which is named after the job."""
        return KeyedTable(self.spark, f"{self.output_dir}/{self.name}", schema, keys)

    def quarantine(self) -> BatchTable:
        """Return the quarantine table for this job's invalid messages."""
        return self.batch_table(f"{self.name}_rejects", MESSAGE_REJECT_SCHEMA)

    def size_limit_of(self, batch: str) -> int | None:
        """Return the batch size recorded on the first attempt of ``batch``; replays must use it."""
        limits_dir = Folder(self.spark, f"{self._work_dir}/limits")
        if not limits_dir.holds(f"{batch}.json"):
            limits_dir.write_note(f"{batch}.json", {"rows": self._batch_size})
        return limits_dir.read_note(f"{batch}.json")["rows"]

    def run(self, rows: DataFrame, handler: BatchHandler, mode: str = "append") -> None:
        """Run the query, calling ``handler`` with each micro-batch and its name.

        Batch names increase monotonically and are stable across restarts. A polling stream runs
        until ``stop_streams`` is called, then drains the remaining backlog.
        """
        writer = rows.writeStream.outputMode(mode)
        writer = writer.option("checkpointLocation", f"{self._work_dir}/checkpoint")
        writer = writer.foreachBatch(
            lambda batch, batch_id: handler(batch, f"{self.name}-{batch_id:010d}")
        )
        if self._poll_seconds is not None:
            self._run_query(
                writer.trigger(processingTime=f"{self._poll_seconds} seconds")
            )
        self._run_query(writer.trigger(availableNow=True))

    def maintain(self, agg_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert the changed rows of a streaming aggregate into a table, and return that table."""
        table = self.keyed_table(agg_df.schema, keys)

        def upsert_batch(changed_df: DataFrame, batch: str) -> None:
            if table.holds(batch):
                # A replayed batch must still be evaluated, or the state store would not advance.
                changed_df.write.format("noop").mode("append").save()
            table.upsert(changed_df, batch)

        self.run(agg_df, upsert_batch, mode="update")
        return table.read()

    def _run_query(self, writer: DataStreamWriter) -> None:
        with _temporary_conf_defaults(self.spark, STATE_STORE_DEFAULTS):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def stop_streams(spark: SparkSession) -> None:
    """Stop all active queries, between micro-batches if they become idle before the timeout."""
    deadline = time.monotonic() + STOP_TIMEOUT_SECONDS
    for query in spark.streams.active:
        while (
            query.isActive
            and query.status["isTriggerActive"]
            and time.monotonic() < deadline
        ):
            time.sleep(0.05)
        query.stop()


def deduplicate_stream(rows: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Drop duplicate rows from a stream. ``keys`` must determine all other columns.

    ``dropDuplicates`` shuffles every duplicate to the single task that owns the key's state, so
    each Arrow batch is first deduplicated map-side.
    """

    def deduplicate_locally(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.to_batches()

    return rows.mapInArrow(deduplicate_locally, rows.schema).dropDuplicates(
        list(keys or rows.columns)
    )


@contextmanager
def cached(batch: DataFrame) -> Iterator[None]:
    """Persist a micro-batch while it is written to multiple tables."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already set on the session."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
