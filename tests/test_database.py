"""Test JDBC reads and writes against an embedded in-memory Derby database."""

import uuid

import pytest
from pyspark.sql import DataFrameWriter
from shelfrank.sources import database
from shelfrank.sources.database import Database, open_database
from shelfrank.sources.tables import read_table
from tests.tables import assert_same_rows, collect_rows


@pytest.fixture
def url():
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.mark.parametrize(
    "columns",
    [
        "*",
        "TIMESTAMP_NTZ '2025-07-05' + make_dt_interval(0, 0, 0, pmod(hash(*), 3600)) AS one_hour",
        "IF(hash(*) % 99 = 0, -9000000000000000000, pmod(hash(*), 5000)) AS id_with_strays",
    ],
)
def test_partitioned_read_is_balanced_and_returns_each_row_once(
    spark, monkeypatch, small_shop, url, columns
):
    monkeypatch.setenv("SHELFRANK_JDBC_CONNECTIONS", "4")
    monkeypatch.setenv(
        "SHELFRANK_JDBC_DRIVER", "org.apache.derby.iapi.jdbc.AutoloadedDriver"
    )
    events_df = read_table(spark, small_shop, "raw_events").selectExpr(columns)
    connection = Database.connect(spark, url)
    connection.replace(events_df, "events")

    stored_df = connection.read("events", events_df.schema)

    assert_same_rows(stored_df, events_df)
    partition_sizes = collect_rows(
        stored_df.selectExpr("spark_partition_id() AS slice").groupBy("slice").count()
    )
    assert [size / events_df.count() for _, size in partition_sizes] == pytest.approx(
        [0.25] * 4, abs=0.05
    )


@pytest.mark.parametrize("doubled_writes", [1, database.STAGING_ATTEMPTS])
def test_duplicate_rows_from_task_retries_are_never_committed(
    spark, monkeypatch, url, doubled_writes
):
    connection = Database.connect(spark, url)
    original_jdbc = DataFrameWriter.jdbc
    duplicated_tables = []
    connection.replace(spark.range(2), "numbers")

    def write_with_duplicates(writer, jdbc_url, table, mode, properties):
        original_jdbc(writer, jdbc_url, table, mode, properties)
        if mode == "overwrite" and len(duplicated_tables) < doubled_writes:
            duplicated_tables.append(table)
            original_jdbc(spark.range(1).write, jdbc_url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_with_duplicates)
    if doubled_writes == database.STAGING_ATTEMPTS:
        with pytest.raises(OSError, match="never held exactly"):
            connection.replace(spark.range(5), "numbers")
        assert_same_rows(spark.read.jdbc(url, "numbers"), spark.range(2))
    else:
        connection.replace(spark.range(5), "numbers")
        assert_same_rows(spark.read.jdbc(url, "numbers"), spark.range(5))


def test_credentials_are_read_from_env_and_omitted_from_repr(spark, monkeypatch):
    # The URL and password are dummy values.
    monkeypatch.setenv("SHELFRANK_JDBC_URL", "jdbc:postgresql://example.invalid/shop")
    monkeypatch.delenv("SHELFRANK_JDBC_USER", raising=False)
    monkeypatch.setenv("SHELFRANK_JDBC_PASSWORD", "made-up")

    with open_database(spark) as connection:
        assert connection.properties == {"password": "made-up"}
        assert "made-up" not in repr(connection)


def test_jdbc_url_is_required_on_a_cluster(spark, monkeypatch):
    monkeypatch.delenv("SHELFRANK_JDBC_URL", raising=False)
    monkeypatch.setattr(database, "runs_locally", lambda session: False)

    with pytest.raises(RuntimeError, match="SHELFRANK_JDBC_URL"), open_database(spark):
        pass
