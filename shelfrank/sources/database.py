"""JDBC reads and writes for relational databases.

Spark tasks commit independently, so a retried task can insert duplicates. Rows are therefore
written to a staging table, validated by row count, and then applied in a single transaction.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from datetime import datetime
from fractions import Fraction
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType, TimestampNTZType

from shelfrank.session import runs_locally

# Environment variables for the connection settings. None of them has a default.
URL_VARIABLE = "SHELFRANK_JDBC_URL"
PROPERTY_VARIABLES = {
    "user": "SHELFRANK_JDBC_USER",
    "password": "SHELFRANK_JDBC_PASSWORD",
    "driver": "SHELFRANK_JDBC_DRIVER",
}

CONNECTIONS_VARIABLE = "SHELFRANK_JDBC_CONNECTIONS"
DEFAULT_CONNECTIONS = 8
# Number of equal-width histogram buckets used to partition a table by an id column.
ID_RANGES = 4096
ROWS_PER_INSERT = 10_000
STAGING_ATTEMPTS = 3

# Column aliases: an event table may use the message field name for its timestamp column.
_OTHER_NAMES = {"event_time": "timestamp"}


def is_jdbc_url(location: str) -> bool:
    """Return whether ``location`` is a JDBC URL rather than a directory path."""
    return location.startswith("jdbc:")


@dataclass(frozen=True)
class Database:
    """A JDBC database client with a limit on concurrent connections."""

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = DEFAULT_CONNECTIONS
    is_temporary: bool = False

    @classmethod
    def connect(
        cls, spark: SparkSession, url: str, connections: int | None = None
    ) -> Database:
        """Create a client for ``url`` using credentials and settings from the environment."""
        properties = {
            option: os.environ[env_var]
            for option, env_var in PROPERTY_VARIABLES.items()
            if env_var in os.environ
        }
        connections = connections or int(
            os.environ.get(CONNECTIONS_VARIABLE, DEFAULT_CONNECTIONS)
        )
        return cls(spark, url, properties, connections)

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read the columns in ``schema`` in parallel, returning each row exactly once.

        The read is partitioned by the first timestamp column, falling back to the first id column.
        """
        column_map = self._stored_names(table, schema)
        time_cols = [
            column_map[f.name] for f in schema if f.dataType == TimestampNTZType()
        ]
        id_cols = [column_map[f.name] for f in schema if f.dataType == LongType()]
        predicates = self._time_slices(table, time_cols[0]) if time_cols else []
        if not predicates and id_cols:
            predicates = self._id_slices(table, id_cols[0])
        columns = (
            F.col(column_map[f.name]).cast(f.dataType).alias(f.name) for f in schema
        )
        return self._query(table, predicates).select(*columns)

    def replace(self, rows: DataFrame, table: str) -> None:
        """Overwrite ``table`` with ``rows``. On failure, the existing data is preserved."""
        staging_table = self._stage(rows, table)
        self.create(table, rows.schema)
        rename_sql = f"ALTER TABLE {staging_table} RENAME TO {table}"
        if self.url.startswith("jdbc:derby"):
            rename_sql = f"RENAME TABLE {staging_table} TO {table}"
        self._transact(f"DROP TABLE {table}", rename_sql)

    def append_once(self, rows: DataFrame, table: str, batch_id: uuid.UUID) -> None:
        """Atomically append ``rows``, unless the batch is already in ``<table>_batches``."""
        batch_table = f"{table}_batches"
        batch_col = self._quoted("batch")
        self.create(
            batch_table, StructType().add("batch", "string"), "batch VARCHAR(36)"
        )
        if self._count(batch_table, f"{batch_col} = '{batch_id}'"):
            return
        staging_table = self._stage(rows, table)
        self.create(table, rows.schema)
        column_map = self._stored_names(table, rows.schema)
        source_cols, target_cols = (
            ", ".join(map(self._quoted, cols))
            for cols in (column_map, column_map.values())
        )
        self._transact(
            f"INSERT INTO {table} ({target_cols}) SELECT {source_cols} FROM {staging_table}",
            f"INSERT INTO {batch_table} ({batch_col}) VALUES ('{batch_id}')",
            f"DROP TABLE {staging_table}",
        )

    def create(
        self, table: str, schema: StructType, column_types: str | None = None
    ) -> None:
        """Create an empty table if it does not exist."""
        null_cols = (F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
        writer = self.spark.range(0).select(*null_cols).write
        if column_types is not None:
            writer = writer.option("createTableColumnTypes", column_types)
        writer.jdbc(self.url, table, "ignore", dict(self.properties))

    def _stage(self, rows: DataFrame, table: str) -> str:
        staging_table = f"{table}_staged"
        expected_count = rows.count()
        writer = rows.write.options(
            batchsize=ROWS_PER_INSERT, numPartitions=self.connections
        )
        for _ in range(STAGING_ATTEMPTS):
            writer.jdbc(self.url, staging_table, "overwrite", dict(self.properties))
            if self._count(staging_table) == expected_count:
                return staging_table
        raise OSError(
            f"{staging_table} never held exactly the {expected_count} rows that were written to it"
        )

    def _stored_names(self, table: str, schema: StructType) -> dict[str, str]:
        """Map each column in ``schema`` to its name in the table, resolving case and aliases."""
        table_cols = {name.lower(): name for name in self._query(table).columns}
        column_map = {
            name: table_cols.get(name.lower())
            or table_cols.get(_OTHER_NAMES.get(name, name))
            for name in schema.names
        }
        if missing := [
            name for name, resolved in column_map.items() if resolved is None
        ]:
            raise ValueError(f"table {table} lacks the columns {', '.join(missing)}")
        return column_map

    def _time_slices(self, table: str, column: str) -> list[str]:
        name = self._quoted(column)
        return self._slices(name, self._histogram(table, name, f"CAST({name} AS DATE)"))

    def _id_slices(self, table: str, column: str) -> list[str]:
        name = self._quoted(column)
        bounds_query = (
            f"(SELECT MIN({name}) AS low, MAX({name}) AS high FROM {table}) extremes"
        )
        low, high = (int(bound or 0) for bound in self._query(bounds_query).first())
        bucket_width = (high - low) // ID_RANGES + 1
        return self._slices(
            name, self._histogram(table, name, f"FLOOR({name} / {bucket_width})")
        )

    def _histogram(
        self, table: str, name: str, bucket_expr: str
    ) -> list[tuple[Any, Any, int]]:
        """Return the min, max and row count of each bucket, aggregated in the database."""
        bucket_sql = f"SELECT {name} AS v, {bucket_expr} AS g FROM {table} WHERE {name} IS NOT NULL"
        stats_sql = f"SELECT MIN(v) AS low, MAX(v) AS high, COUNT(*) AS n FROM ({bucket_sql}) grouped"
        return sorted(self._query(f"({stats_sql} GROUP BY g) histogram").collect())

    def _slices(
        self, name: str, histogram: Sequence[tuple[Any, Any, int]]
    ) -> list[str]:
        """Build range predicates for partitions of similar size; nulls go to the first partition.

        With equal-width ranges, a single outlier would skew nearly all rows onto one connection.
        Buckets larger than the target partition size are split by linear interpolation.
        """
        target_size = Fraction(
            sum(int(count) for _, _, count in histogram), self.connections
        )
        boundaries, split_offset = set(), target_size
        for low, high, count in histogram:
            while split_offset < count:
                ratio = split_offset / int(count)
                split_offset = split_offset + target_size
                boundaries.add(
                    low + (high - low) * ratio.numerator // ratio.denominator
                )
            split_offset -= int(count)
        literals = [
            (
                f"{{ts '{boundary.isoformat(' ')}'}}"
                if isinstance(boundary, datetime)
                else str(boundary)
            )
            for boundary in sorted(boundaries)
        ]
        if not literals:
            return []
        return [
            f"{name} < {literals[0]} OR {name} IS NULL",
            *(
                f"{name} >= {low} AND {name} < {high}"
                for low, high in zip(literals, literals[1:])
            ),
            f"{name} >= {literals[-1]}",
        ]

    def _query(self, table: str, partition_predicates: Sequence[str] = ()) -> DataFrame:
        reader = self.spark.read.options(
            fetchsize=ROWS_PER_INSERT, preferTimestampNTZ=True
        )
        predicates = list(partition_predicates) or None
        return reader.jdbc(
            self.url, table, predicates=predicates, properties=dict(self.properties)
        )

    def _count(self, table: str, condition: str = "1 = 1") -> int:
        count_query = f"(SELECT COUNT(*) AS n FROM {table} WHERE {condition}) counted"
        return int(self._query(count_query).first()[0])

    def _transact(self, *statements: str) -> None:
        with closing(
            _open_connection(self.spark, self.url, self.properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
            except Py4JJavaError:
                connection.rollback()
                raise
            connection.commit()

    def _quoted(self, column: str) -> str:
        quote = "`" if self.url.startswith(("jdbc:mysql", "jdbc:mariadb")) else '"'
        return f"{quote}{column}{quote}"


@contextmanager
def open_database(
    spark: SparkSession, url: str | None = None, connections: int | None = None
) -> Iterator[Database]:
    """Open the database at ``url``, falling back to the URL in the environment.

    If neither is set, a local session gets a temporary in-memory Derby database. That database is
    only visible within its own process, so a missing URL is an error on a cluster.
    """
    url = url or os.environ.get(URL_VARIABLE)
    if url is not None:
        yield Database.connect(spark, url, connections)
        return
    if not runs_locally(spark):
        raise RuntimeError(f"set {URL_VARIABLE} to a database that all executors reach")
    derby_url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    try:
        create_url = f"{derby_url};create=true"
        yield Database(
            spark, create_url, {}, connections or DEFAULT_CONNECTIONS, is_temporary=True
        )
    finally:
        # Derby raises an exception even when the drop succeeds.
        with suppress(Py4JJavaError):
            _open_connection(spark, f"{derby_url};drop=true", {})


class DatabaseTable:
    """A database table with idempotent batch appends, like ``BatchTable``.

    ``writer_id`` namespaces the batch ids so they do not collide with those of other jobs.
    """

    def __init__(self, database: Database, name: str, schema: str, writer_id: str):
        self._database = database
        self._name = name
        self._schema = StructType.fromDDL(schema)
        self._writer = writer_id
        database.create(name, self._schema)

    def append(self, rows: DataFrame, batch_id: str) -> None:
        """Append ``rows`` as a batch, unless ``batch_id`` has already been written."""
        idempotency_key = uuid.uuid5(uuid.NAMESPACE_URL, f"{self._writer}/{batch_id}")
        self._database.append_once(
            rows.select(*self._schema.names), self._name, idempotency_key
        )

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._database.read(self._name, self._schema)


def _open_connection(
    spark: SparkSession, url: str, properties: Mapping[str, str]
) -> Any:
    java = spark._jvm.java
    java_properties = java.util.Properties()
    for name, value in properties.items():
        java_properties.setProperty(name, value)
    if "driver" in properties:
        registry_class = (
            "org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry"
        )
        getattr(spark._jvm, registry_class).register(properties["driver"])
    return java.sql.DriverManager.getConnection(url, java_properties)
