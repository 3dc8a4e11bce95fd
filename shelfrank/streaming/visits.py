"""Streaming job that sessionizes each visitor's events into visits.

Spark's session windows emit a visit only after the watermark closes it, but this job accepts
arbitrarily late events. Visits are therefore stored in a table, and each micro-batch is merged into
the visits it affects.

Time is bucketed into slots the length of the inactivity gap. Events with the same visitor and slot
always belong to the same visit, so they are pre-aggregated. This limits skew: a crawler adds only
one row per slot to any sort.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.functions.feedback import (
    TOTAL_COLUMNS,
    event_count_aggs,
    all_not_null,
    event_total_aggs,
)
from shelfrank.functions.times import DAY, time_bucket, seconds
from shelfrank.operators.day_spans import DateRanges
from shelfrank.operators.shuffles import build_key_filter
from shelfrank.sources.scratch import materialize
from shelfrank.streaming.runner import StreamJob

VISIT_GAP_MINUTES = 30

_VISIT = ["visitor_id", "visit_start"]
_PIECE_SCHEMA = (
    "visitor_id bigint, visit_start timestamp_ntz, visit_end timestamp_ntz, total_views bigint, "
    "total_addtocarts bigint, total_transactions bigint"
)
# The date columns enable data skipping, so a batch avoids reading stored rows for unrelated days.
_VISIT_SCHEMA = (
    f"{_PIECE_SCHEMA}, unique_items_interacted bigint, first_day date, last_day date"
)
_SLOT_ITEM_SCHEMA = f"{_PIECE_SCHEMA}, slot bigint, item_id bigint, event_date date"


def stream_visit_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    gap_minutes: int = VISIT_GAP_MINUTES,
    batch_size: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally upsert per-visit features into the ``visits`` table.

    Inactivity longer than ``gap_minutes`` starts a new visit. A late event may extend a visit or
    merge two visits, in which case the superseded rows are deleted. The ``visit_items`` table
    stores the items in each slot, which keeps the distinct counts exact.
    """
    job = StreamJob(spark, "visits", output_dir, batch_size, poll_seconds)
    visits = job.keyed_table(_VISIT_SCHEMA, _VISIT)
    slot_items = job.batch_table("visit_items", _SLOT_ITEM_SCHEMA)
    gap_seconds = gap_minutes * 60
    margin_days = math.ceil(gap_seconds / DAY)

    def merge_batch(events: DataFrame, batch_id: str) -> None:
        slot_items.append(_aggregate_by_slot_and_item(events, gap_seconds), batch_id)
        batch_items = slot_items.read([batch_id])
        date_ranges = DateRanges.covering(batch_items, "event_date").widened(
            margin_days, 2 * margin_days
        )
        filter_to_batch_visitors = build_key_filter(batch_items, "visitor_id")

        # visit_end never decreases, so if one version of a row passes this filter, later ones do.
        def prune_visits(stored_visits: DataFrame) -> DataFrame:
            overlapping = stored_visits.filter(
                date_ranges.overlap(F.col("first_day"), F.col("last_day"))
            )
            return filter_to_batch_visitors(overlapping)

        segments = materialize(
            _sessionize_segments(
                batch_items, visits.read(batch_id, prune_visits), gap_seconds
            )
        )
        items = _filter_items_to_visit_dates(segments, slot_items.read())
        visits.upsert(_build_visit_changes(segments, items, gap_seconds), batch_id)

    events = job.read_table(data_dir, "raw_events")
    job.run(events.filter(all_not_null("visitor_id", "event_time")), merge_batch)
    return visits.read().drop("first_day", "last_day")


def _aggregate_by_slot_and_item(events: DataFrame, gap_seconds: int) -> DataFrame:
    return (
        events.groupBy(
            "visitor_id",
            time_bucket(F.col("event_time"), gap_seconds).alias("slot"),
            "item_id",
        )
        .agg(
            F.min("event_time").alias("visit_start"),
            F.max("event_time").alias("visit_end"),
            *event_count_aggs(),
        )
        .withColumn("event_date", F.col("visit_start").cast("date"))
        .sortWithinPartitions("event_date")
    )


def _sessionize_segments(
    batch_items: DataFrame, stored_visits: DataFrame, gap_seconds: int
) -> DataFrame:
    """Label new slots and the stored visits they affect with their visit's ``merged_start``."""
    new_segments = batch_items.groupBy("visitor_id", "slot").agg(
        F.min("visit_start").alias("visit_start"),
        F.max("visit_end").alias("visit_end"),
        *event_total_aggs(),
        F.lit(True).alias("is_new"),
    )
    stored_segments = stored_visits.select(
        *_VISIT, "visit_end", *TOTAL_COLUMNS, F.lit(False).alias("is_new")
    )
    visitor_window = Window.partitionBy("visitor_id").orderBy("visit_start", "is_new")
    visit_window = Window.partitionBy("visitor_id", "merged_start")
    prev_max_end = F.max("visit_end").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = F.coalesce(
        F.col("visit_start") <= prev_max_end + seconds(gap_seconds), F.lit(False)
    )
    return (
        stored_segments.unionByName(new_segments.drop("slot"))
        .withColumn("opens_at", F.when(~is_within_gap, F.col("visit_start")))
        .withColumn("merged_start", F.max("opens_at").over(visitor_window))
        .withColumn("is_touched", F.max("is_new").over(visit_window))
        .filter("is_touched")
    )


def _filter_items_to_visit_dates(
    segments: DataFrame, slot_items: DataFrame
) -> DataFrame:
    """Filter each visitor's items to the dates of their own visits.

    Filtering per visitor prevents one long visit from widening the date range for everyone else.
    """
    dates_expr = "explode(sequence(date(visit_start), date(visit_end))) AS event_date"
    visitor_dates = segments.selectExpr("visitor_id", dates_expr)
    items_in_range = DateRanges.covering(visitor_dates, "event_date").select(slot_items)
    return build_key_filter(visitor_dates, *visitor_dates.columns)(items_in_range)


def _build_visit_changes(
    segments: DataFrame, slot_items: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return the merged visits, plus a tombstone for each stored visit that now starts earlier."""
    visit_key = ["visitor_id", "merged_start"]
    slots = F.sequence(
        time_bucket(F.col("visit_start"), gap_seconds),
        time_bucket(F.col("visit_end"), gap_seconds),
    )
    item_counts = (
        segments.select(*visit_key, F.explode(slots).alias("slot"))
        .join(
            slot_items.select("visitor_id", "slot", "item_id"), ["visitor_id", "slot"]
        )
        .groupBy(*visit_key)
        .agg(F.count_distinct("item_id").alias("unique_items_interacted"))
    )
    merged = (
        segments.groupBy(*visit_key)
        .agg(
            F.max("visit_end").alias("visit_end"),
            *event_total_aggs(),
            F.lit(False).alias("deleted"),
        )
        .join(item_counts, visit_key)
        .withColumnRenamed("merged_start", "visit_start")
    )
    superseded = segments.filter("NOT is_new AND visit_start != merged_start")
    tombstones = superseded.selectExpr(*_VISIT, "visit_end", "true AS deleted")
    changes = merged.unionByName(tombstones, allowMissingColumns=True)
    dated_changes = changes.selectExpr(
        "*", "date(visit_start) AS first_day", "date(visit_end) AS last_day"
    )
    return dated_changes.sortWithinPartitions("first_day")
