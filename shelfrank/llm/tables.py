"""Read the input tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources.tables import table_path

_MIN_BYTES_PER_TASK = 1 << 20
_SMALL_TABLE_BYTES_PER_CORE = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with all its columns.

    A small table often has only one row group, which a single task would read and process. Such
    tables are repartitioned across the available cores.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    cores = spark.sparkContext.defaultParallelism
    if 2 * _MIN_BYTES_PER_TASK <= size_bytes <= cores * _SMALL_TABLE_BYTES_PER_CORE:
        return df.repartition(min(cores, size_bytes // _MIN_BYTES_PER_TASK))
    return df
