"""Streaming readers for Parquet tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.schemas import TABLE_SCHEMAS
from shelfrank.sources.files import Folder
from shelfrank.sources.tables import fingerprint, table_path

# Default number of micro-batches for a backlog. More are used if they would exceed the size limits.
BACKLOG_BATCHES = 3
MAX_BATCH_ROWS = 200_000_000
MAX_BATCH_FILES = 100_000
ROWS_PER_SEGMENT = 10_000
# By default Spark ignores files over a week older than the newest, which could skip restored files.
_UNLIMITED_FILE_AGE = "3650000d"


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    work_dir: str,
    batch_size: int | None = None,
) -> DataFrame:
    """Read an input table as a stream, starting from its first row."""
    path = table_path(data_dir, name)
    return stream_parquet(spark, path, TABLE_SCHEMAS[name], work_dir, batch_size)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    work_dir: str,
    batch_size: int | None = None,
) -> DataFrame:
    """Read Parquet data as a stream, in micro-batches of about ``batch_size`` rows.

    A directory is read in place, and files added later are picked up regardless of their age.
    Spark never splits a file across batches, so each batch contains at least one file. A single
    file is first split into segments under ``work_dir``; it may gain rows between runs.
    """
    if batch_size is not None and batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    backlog_df = _read_parquet_files(spark, path, schema)
    cores = spark.sparkContext.defaultParallelism
    num_rows, num_files = _count_rows_and_files(backlog_df)
    batch_rows = batch_size or min(
        math.ceil(num_rows / BACKLOG_BATCHES), MAX_BATCH_ROWS
    )
    if not Folder(spark, path).exists():
        segment_rows = math.ceil(
            batch_rows / min(math.ceil(batch_rows / ROWS_PER_SEGMENT), cores)
        )
        path = _split_into_segments(backlog_df, path, work_dir, segment_rows)
        num_files = math.ceil(num_rows / segment_rows)
    files_per_batch = min(
        max(round(batch_rows * num_files / num_rows), 1), MAX_BATCH_FILES
    )
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": _UNLIMITED_FILE_AGE}
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return reader.options(**options).parquet(path)


def _read_parquet_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)


def _count_rows_and_files(df: DataFrame) -> tuple[int, int]:
    """Return the row and file counts. Empty input counts as one row in one file."""
    num_rows, num_files = df.agg(
        F.count("*"), F.count_distinct("_metadata.file_path")
    ).first()
    return max(num_rows, 1), max(num_files, 1)


def _split_into_segments(
    df: DataFrame, path: str, work_dir: str, segment_rows: int
) -> str:
    """Write segments for the rows no previous run has written, and return the segment directory."""
    spark = df.sparkSession
    content_key = f"content-{fingerprint(df)}"
    segments_dir = Folder(spark, f"{work_dir}/segments/{path.rsplit('/', 1)[-1]}")
    if not segments_dir.holds(content_key):
        if segments_dir.names("content-"):
            existing_df = _read_parquet_files(
                spark, segments_dir.path, df.schema.toDDL()
            )
            if not existing_df.exceptAll(df).isEmpty():
                raise ValueError(f"{path} has lost rows since this stream last read it")
            df = df.exceptAll(existing_df)
        with segments_dir.creating(content_key) as staging_path:
            df.write.option("maxRecordsPerFile", segment_rows).parquet(staging_path)
    return segments_dir.path
