"""Maintenance jobs for the ``raw_events`` event store."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import delivery
from shelfrank.operators.sketches import find_heavy_hitters
from shelfrank.operators.validation import (
    select_valid_events,
    parse_log_lines,
    rejected,
    select_rejected_lines,
    validate_events,
)
from shelfrank.session import run_concurrently
from shelfrank.sources.event_log import read_event_log
from shelfrank.sources.scratch import resolve_output_dir, scratch_table
from shelfrank.sources.tables import (
    read_table,
    overwrite_date_partitions,
    replace_table,
    get_or_create_working_copy,
)


def validate_stored_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate stored events and return daily row and duplicate counts per verdict.

    Writes valid rows to ``clean_events`` and invalid rows, with their verdict, to
    ``quarantined_events``.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    validated_df = validate_events(read_table(spark, data_dir, "raw_events"))
    invalid_df = rejected(validated_df).withColumnRenamed("reason", "verdict")
    run_concurrently(
        spark,
        lambda: replace_table(
            select_valid_events(validated_df), output_dir, "clean_events"
        ),
        lambda: replace_table(invalid_df, output_dir, "quarantined_events"),
    )
    return delivery.count_verdicts_by_day(validated_df)


def archive_events_by_day(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target: str = "event_archive",
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Archive events to the date-partitioned table ``target`` and return a daily manifest.

    If ``days`` is given, only those partitions are overwritten. An archive named ``raw_events``
    can be used as the event store, which lets jobs benefit from partition pruning.
    """
    events_df = read_table(spark, data_dir, "raw_events")
    archive_df = overwrite_date_partitions(
        events_df, resolve_output_dir(spark, output_dir), target, days
    )
    return delivery.build_daily_manifest(archive_df)


def backfill_event_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    source: str | None = None,
) -> DataFrame:
    """Backfill missing events from CSV exports into a working copy of the store and return them.

    Duplicates follow ``EXCEPT ALL`` semantics: an event is inserted once for each occurrence in
    the exports beyond its count in the store. The append is atomic, so the job is idempotent and
    safe to rerun after a failure.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    store, parsed_df = run_concurrently(
        spark,
        lambda: get_or_create_working_copy(spark, data_dir, output_dir, "raw_events"),
        lambda: scratch_table(parse_log_lines(read_event_log(spark, data_dir, source))),
    )
    missing_df, _ = run_concurrently(
        spark,
        lambda: scratch_table(
            delivery.find_missing_events(select_valid_events(parsed_df), store.read())
        ),
        lambda: replace_table(
            select_rejected_lines(parsed_df), output_dir, "event_log_rejects"
        ),
    )
    store.append(
        delivery.repeat_rows(missing_df, "inserted_copies"),
        f"backfill-{uuid.uuid4().hex}",
    )
    return missing_df


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Find heavy hitters, such as crawlers and best-sellers, with at least ``share`` of events."""
    return find_heavy_hitters(read_table(spark, data_dir, "raw_events"), share)
