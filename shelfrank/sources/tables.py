"""Read, overwrite, append to and upsert into Parquet tables with declared schemas.

A table called ``name`` is stored at ``<base_dir>/<name>.parquet``, as a file or a directory.
Inputs and outputs share this layout, so one job's output directory can be the next job's input.
Tables that are only read or overwritten can also be stored in a database, by passing its JDBC URL
instead of the directory.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.functions.times import timestamp_literal, utc_now
from shelfrank.operators.day_spans import get_event_date
from shelfrank.schemas import EVENT_SCHEMA, TABLE_SCHEMAS
from shelfrank.sources.database import Database, is_jdbc_url
from shelfrank.sources.files import Folder
from shelfrank.sources.scratch import materialize

# Batch name for a table's initial load. It sorts before all other batch names.
FIRST_BATCH = "0"


def table_path(base_dir: str, name: str) -> str:
    """Return the path of the table ``name`` under ``base_dir``."""
    if is_jdbc_url(base_dir):
        raise ValueError(f"this job needs a folder for {name}, not a database")
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, location: str, name: str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Read ``columns`` from an input table using its declared schema.

    A date-partitioned table also exposes ``event_date`` for partition pruning. A database table is
    read once and materialized, so that every pass of a job sees the same rows.
    """
    if is_jdbc_url(location):
        df = Database.connect(spark, location).read(
            name, _to_struct_type(TABLE_SCHEMAS[name])
        )
        return materialize(df.select(*columns))
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(location, name))
    return df.drop("batch").select(*columns)


def fingerprint(df: DataFrame, *settings: Any) -> int:
    """Hash the data and settings into an ID that lets a restarted job detect completed work."""
    digest = df.agg(F.expr("sum(CAST(xxhash64(*) AS decimal(38, 0)))")).first()[0] or 0
    return (int(digest) + zlib.crc32(json.dumps(settings).encode())) % 10**15


def group_files_by_arrival(df: DataFrame, log_dir: Folder) -> list[list[str]]:
    """Group an append-only table's files by the call that first saw them, logged in ``log_dir``."""
    file_groups = [
        log_dir.read_note(f"files-{name}")["files"] for name in log_dir.names("files-")
    ]
    known_files = set().union(*file_groups)
    current_files = set(df.inputFiles())
    if not known_files <= current_files:
        raise ValueError(
            f"{min(known_files - current_files)} is gone, so the table has not only grown"
        )
    if new_files := sorted(current_files - known_files):
        log_dir.write_note(f"files-{len(file_groups):08d}.json", {"files": new_files})
        file_groups.append(new_files)
    return file_groups


def replace_table(
    df: DataFrame, location: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a table with ``df`` and return the table as read back from storage.

    A failed write leaves the existing data intact, and ``df`` may be derived from that data.
    """
    if is_jdbc_url(location):
        database = Database.connect(df.sparkSession, location)
        database.replace(materialize(df), name)
        return database.read(name, df.schema)
    path = table_path(location, name)
    with Folder(df.sparkSession, location).replacing(f"{name}.parquet") as staging_path:
        df.write.parquet(staging_path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_serving_table(
    df: DataFrame, location: str, name: str, model_version: str
) -> DataFrame:
    """Overwrite a table of ranked lists, adding model version and timestamp audit columns.

    Returns the lists as read back from storage, without the audit columns.
    """
    audit_cols = {
        "model_version": F.lit(model_version),
        "computed_at": timestamp_literal(utc_now()),
    }
    return replace_table(df.withColumns(audit_cols), location, name).drop(*audit_cols)


def overwrite_date_partitions(
    events_df: DataFrame, base_dir: str, name: str, dates: Sequence[date] | None = None
) -> DataFrame:
    """Write events partitioned by UTC date, and return the full table as read back from storage.

    Only the partitions being written are overwritten; ``dates`` restricts them further. Rebalancing
    writes a small partition as one file and splits a large one across many tasks.
    """
    path = table_path(base_dir, name)
    df = events_df.withColumn("event_date", get_event_date(events_df))
    if dates is not None:
        df = df.filter(F.col("event_date").isin(list(dates)))
    writer = df.hint("rebalance", "event_date").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy="event_date")
    return events_df.sparkSession.read.schema(
        f"{EVENT_SCHEMA}, event_date date"
    ).parquet(path)


class BatchTable:
    """An append-only table of named batches, each stored as a ``batch=<name>`` partition.

    Appends are atomic and idempotent per batch name. A job that derives its batch names from its
    input can therefore be restarted at any point without writing duplicates.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = _to_struct_type(schema)

    def batches(self) -> list[str]:
        """Return the names of the committed batches in sorted order."""
        return self._folder.names("batch=")

    def holds(self, batch: str) -> bool:
        """Return whether ``batch`` has been committed."""
        return self._folder.holds(f"batch={batch}")

    def append(self, df: DataFrame, batch: str) -> None:
        """Append ``df`` as a batch, unless a batch with that name already exists."""
        if not self.holds(batch):
            with self._folder.creating(f"batch={batch}") as staging_path:
                df.select(*self._schema.names).write.parquet(staging_path)

    def read(self, batches: Sequence[str] | None = None) -> DataFrame:
        """Read the given batches, or all currently committed batches by default."""
        return self.read_labelled(self.batches() if batches is None else batches).drop(
            "batch"
        )

    def read_before(self, batch: str) -> DataFrame:
        """Read the batches that sort before ``batch``, so that a replay sees the same rows."""
        return self.read([name for name in self.batches() if name < batch])

    def read_labelled(self, batches: Sequence[str]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        schema = StructType(list(self._schema)).add("batch", "string")
        if not batches:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self._spark.range(1).select(*null_cols).limit(0)
        reader = self._spark.read.schema(schema).option("basePath", self._folder.path)
        return reader.parquet(
            *(f"{self._folder.path}/batch={batch}" for batch in batches)
        )


class KeyedTable:
    """A merge-on-read table that stores batches of changes and returns the latest row per key.

    An upsert writes only the changed rows, regardless of table size. Batch names must increase. A
    snapshot is written every ``snapshot_every`` batches, which limits how many a read must merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
        snapshot_every: int = 32,
    ):
        schema = _to_struct_type(schema)
        storage_schema = StructType(list(schema)).add("deleted", "boolean")
        self._changes = BatchTable(spark, f"{path}/changes", storage_schema)
        self._snapshots = BatchTable(spark, f"{path}/snapshots", storage_schema)
        self._columns = schema.names
        self._keys = list(keys)
        self._snapshot_every = snapshot_every

    def batches(self) -> list[str]:
        """Return the names of the applied batches in sorted order."""
        return self._changes.batches()

    def holds(self, batch: str) -> bool:
        """Return whether ``batch`` has been applied."""
        return self._changes.holds(batch)

    def changes(self, batch: str) -> DataFrame:
        """Read the rows upserted by ``batch``, excluding deletes."""
        return self._changes.read([batch]).filter("NOT deleted").drop("deleted")

    def upsert(self, df: DataFrame, batch: str) -> None:
        """Upsert a batch idempotently. Rows with the optional ``deleted`` flag delete their key."""
        applied_batches = self.batches()
        if batch in applied_batches:
            return
        if applied_batches and batch < applied_batches[-1]:
            raise ValueError(
                f"batch {batch} is older than the applied batch {applied_batches[-1]}"
            )
        self._changes.append(_ensure_deleted_column(df), batch)
        if (len(applied_batches) + 1) % self._snapshot_every == 0:
            self._snapshots.append(_ensure_deleted_column(self.read()), batch)

    def read(
        self,
        before: str | None = None,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current rows, or the table's state just before the batch named ``before``.

        ``narrow`` filters stored rows before the merge to reduce the shuffle. If it keeps one
        version of a key, it must also keep all later versions.
        """

        def filter_batches(batches: list[str]) -> list[str]:
            return [batch for batch in batches if before is None or batch < before]

        snapshot = filter_batches(self._snapshots.batches())[-1:]
        change_batches = [
            batch for batch in filter_batches(self.batches()) if [batch] > snapshot
        ]
        versions_df = self._changes.read_labelled(change_batches)
        if snapshot:
            versions_df = versions_df.unionByName(
                self._snapshots.read_labelled(snapshot)
            )
        if narrow is not None:
            versions_df = narrow(versions_df)
        if len(snapshot) + len(change_batches) > 1:
            # Use lead(): filtering on a rank would add a sort of all rows before the shuffle.
            next_batch = F.lead("batch").over(
                Window.partitionBy(*self._keys).orderBy("batch")
            )
            versions_df = versions_df.withColumn("successor", next_batch).filter(
                "successor IS NULL"
            )
        return versions_df.filter("NOT deleted").select(*self._columns)


def get_or_create_working_copy(
    spark: SparkSession, data_dir: str, output_dir: str, name: str
) -> BatchTable:
    """Return an appendable copy of an input table. Data is copied only on the first call."""
    path = table_path(output_dir, name)
    working_copy = BatchTable(spark, path, TABLE_SCHEMAS[name])
    if not Folder(spark, path).is_same_as(table_path(data_dir, name)):
        working_copy.append(read_table(spark, data_dir, name), FIRST_BATCH)
    elif not working_copy.batches():
        raise ValueError(
            f"{path} is not kept in batches; name another output folder for its copy"
        )
    return working_copy


def _to_struct_type(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _ensure_deleted_column(df: DataFrame) -> DataFrame:
    return df if "deleted" in df.columns else df.withColumn("deleted", F.lit(False))
