"""Tests for the output and idempotency of the publishing and event store jobs."""

import json
import logging
from datetime import date
from pathlib import Path

import pytest
from shelfrank.plans.event_store import (
    archive_events_by_day,
    backfill_event_log,
    validate_stored_events,
)
from shelfrank.schemas import EVENT_COLUMNS
from shelfrank.sources.topics import FolderTopic, convert_kafka_records, open_topic
from tests.failures import failing_write
from tests.odd_shop import CSV_HEADER
from tests.tables import (
    assert_same_rows,
    at,
    collect_rows,
    read_table_rows,
    write_table,
)


def write_export(directory, filename, *records):
    Path(directory, filename).write_text("\r\n".join([CSV_HEADER, *records, ""]))


def test_rearchiving_a_day_overwrites_only_its_partition(spark, data_dir, output_dir):
    other_events = [(at(days=-1), 1, "view", 1, None), (None, 2, None, None, None)]
    write_table(data_dir, "raw_events", [*other_events, (at(), 3, "view", 1, None)])
    archive_events_by_day(spark, data_dir, output_dir)
    corrected_events = [(at(), 4, "view", 1, None)] * 2
    write_table(
        data_dir, "raw_events", [*corrected_events, (at(days=-1), 5, "view", 1, None)]
    )

    archive_events_by_day(spark, data_dir, output_dir, days=[date(2025, 7, 5)])

    archive = spark.read.parquet(f"{output_dir}/event_archive.parquet")
    assert_same_rows(archive.select(EVENT_COLUMNS), other_events + corrected_events)


def test_backfill_is_idempotent(spark, odd_shop, output_dir):
    with failing_write("batch=backfill"):
        backfill_event_log(spark, odd_shop, output_dir)

    inserted = collect_rows(backfill_event_log(spark, odd_shop, output_dir))

    assert backfill_event_log(spark, odd_shop, output_dir).isEmpty()
    added = [row[:5] for row in inserted for _ in range(row[5])]
    before, after = (
        read_table_rows(directory, "raw_events") for directory in (odd_shop, output_dir)
    )
    assert_same_rows(after, before + added)


def test_in_place_backfill_rejects_store_not_partitioned_by_batch(spark, data_dir):
    write_table(data_dir, "raw_events", [], part=0)
    write_table(data_dir, "event_log_lines", [])

    with pytest.raises(ValueError, match="not kept in batches"):
        backfill_event_log(spark, data_dir, f"file://{data_dir}/")


def test_open_topic_parses_addresses(spark, data_dir):
    # The broker hostnames are placeholders; no connection is made.
    topic = open_topic(spark, data_dir, "kafka://one:9092,two:9092/clicks")

    assert (topic.servers, topic.name) == ("one:9092,two:9092", "clicks")
    assert open_topic(spark, data_dir, "kafka://one:9092").name == "user_events"
    assert isinstance(open_topic(spark, data_dir, f"{data_dir}/topic"), FolderTopic)


def test_kafka_starts_from_committed_consumer_group_offsets(
    spark, monkeypatch, data_dir
):
    # The broker hostname is a placeholder; no connection is made.
    topic = open_topic(spark, data_dir, "kafka://one:9092/clicks")
    monkeypatch.setattr(topic, "partition_count", lambda: 3)
    offsets = spark.createDataFrame(
        [(0, 17), (2, 5)], "partition_no long, committed_offset long"
    )

    starting_offsets = topic.subscription(offsets)["startingOffsets"]

    assert json.loads(starting_offsets) == {"clicks": {"0": 17, "1": -2, "2": 5}}
    assert topic.subscription()["startingOffsets"] == "earliest"


def test_kafka_records_are_converted_to_messages_with_utc_timestamps(spark):
    records = spark.sql(
        "SELECT 3 AS partition, 9L AS offset, TIMESTAMP '2025-07-05 12:00:00Z' AS timestamp,"
        " binary('{}') AS value"
    )

    assert collect_rows(convert_kafka_records(records)) == [(3, 9, at(), "{}")]
