"""Test job results and partition pruning on a date-partitioned event store."""

import shutil
from pathlib import Path

import pytest

from shelfrank.jobs import JOBS
from shelfrank.operators.day_spans import (
    DateRanges,
    filter_events_after,
    filter_events_through,
)
from shelfrank.plans.event_store import archive_events_by_day
from shelfrank.sources.tables import read_table
from tests.tables import assert_same_rows, at, run_sql, write_table
from tests.test_jobs_match_sql import SQL_BY_JOB


@pytest.fixture(scope="module")
def daily_shop(spark, odd_shop, tmp_path_factory):
    partitioned_dir = str(tmp_path_factory.mktemp("daily") / "shop")
    shutil.copytree(
        odd_shop, partitioned_dir, ignore=shutil.ignore_patterns("raw_events*")
    )
    archive_events_by_day(spark, odd_shop, partitioned_dir, target="raw_events")
    return partitioned_dir


@pytest.mark.parametrize(
    "name",
    [
        "archive_events_by_day",
        "backfill_event_log",
        "daily_top_items",
        "recommendation_follow_up",
        "stream_cart_conversions",
        "validate_stored_events",
    ],
)
def test_date_partitioned_input_matches_reference_sql(
    spark, odd_shop, daily_shop, name
):
    assert_same_rows(JOBS[name](spark, daily_shop), run_sql(odd_shop, SQL_BY_JOB[name]))


def test_prunes_partitions_outside_date_range(spark, data_dir, output_dir):
    write_table(
        data_dir,
        "raw_events",
        [(at(days=day), 1, "view", 1, None) for day in (-3, 0, 3)],
    )
    archive_events_by_day(spark, data_dir, output_dir, target="raw_events")
    for file in Path(output_dir).glob(
        "raw_events.parquet/event_date=2025-07-0[28]/*.parquet"
    ):
        file.write_text("corrupted for the test")
    events_df = read_table(spark, output_dir, "raw_events")

    in_range_df = filter_events_after(
        filter_events_through(events_df, at(days=1)), at(days=-1)
    )
    same_dates_df = DateRanges.covering(in_range_df, "event_time").select(events_df)

    assert_same_rows(same_dates_df.select("event_time"), [(at(),)])
