"""Stateful streaming aggregations that upsert the changed keys after each micro-batch."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.functions.feedback import (
    TOTAL_COLUMNS,
    conversion_rate,
    event_count_aggs,
    event_weight,
    all_not_null,
)
from shelfrank.functions.times import hour_start, timestamp_literal, utc_now
from shelfrank.operators.validation import (
    select_valid_events,
    rejected,
    select_rejected_messages,
)
from shelfrank.schemas import ITEM, PAIR_KEY
from shelfrank.session import run_concurrently
from shelfrank.streaming.runner import StreamJob, cached, deduplicate_stream

log = logging.getLogger(__name__)


def stream_ingest_counters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topic: str | None = None,
    batch_size: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Count processed, saved and rejected messages per partition and hour in ``ingest_counters``.

    The running total is computed at read time, so a late message updates only its own row.
    """
    job = StreamJob(spark, "ingest_counters", output_dir, batch_size, poll_seconds)
    counters_df = (
        job.read_decoded_topic(data_dir, topic)
        .groupBy("partition_no", hour_start(F.col("received_at")).alias("hour_start"))
        .agg(
            F.count("*").alias("processed"),
            F.count_if(F.isnull("reason")).alias("saved"),
            F.count("reason").alias("rejected"),
        )
    )
    running_total = F.sum("saved").over(
        Window.partitionBy("partition_no").orderBy("hour_start")
    )
    return job.maintain(counters_df, ["partition_no", "hour_start"]).withColumn(
        "saved_so_far", running_total
    )


def stream_item_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topic: str | None = None,
    batch_size: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update ``live_item_features`` directly from the topic.

    Streaming aggregations do not support distinct counts, so visitor-item pairs are deduplicated
    and then counted. This is exact and avoids storing all of an item's visitors in one state row.
    """
    job = StreamJob(spark, "live_item_features", output_dir, batch_size, poll_seconds)
    decoded_df = job.read_decoded_topic(data_dir, topic)
    events_df = select_valid_events(decoded_df)
    distinct_pairs_df = deduplicate_stream(events_df.select(*PAIR_KEY))
    features_df = (
        events_df.select("item_id", "event_type")
        .unionByName(distinct_pairs_df, allowMissingColumns=True)
        .groupBy("item_id")
        .agg(*event_count_aggs(), F.count("visitor_id").alias(ITEM.unique_partners))
        .select("*", conversion_rate())
    )
    table = job.keyed_table(
        f"{features_df.schema.toDDL()}, updated_at timestamp_ntz", ["item_id"]
    )
    quarantine = job.quarantine()

    def write_batch(batch_df: DataFrame, batch: str) -> None:
        with cached(batch_df):
            changed_df = batch_df.filter("reason IS NULL").withColumn(
                "updated_at", timestamp_literal(utc_now())
            )
            # count() forces evaluation of the batch even when a replay skips both writes.
            log.info("%s: %d items changed", batch, changed_df.count())
            run_concurrently(
                spark,
                lambda: table.upsert(changed_df, batch),
                lambda: quarantine.append(rejected(batch_df), batch),
            )

    combined_df = features_df.unionByName(
        select_rejected_messages(decoded_df), allowMissingColumns=True
    )
    job.run(combined_df, write_batch, mode="update")
    return table.read().drop("updated_at")


def stream_pair_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_size: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update the weighted score of each visitor-item pair in ``pair_scores``."""
    job = StreamJob(spark, "pair_scores", output_dir, batch_size, poll_seconds)
    scores_df = (
        job.read_table(data_dir, "raw_events")
        .filter(all_not_null(*PAIR_KEY))
        .groupBy(*PAIR_KEY)
        .agg(
            F.sum(event_weight()).alias("score"),
            F.count("*").alias("event_count"),
            F.max("event_time").alias("last_event_time"),
        )
    )
    return job.maintain(scores_df, PAIR_KEY)


def stream_item_activity_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    length_hours: int = 24,
    step_hours: int = 6,
    batch_size: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Aggregate each item's weighted activity over sliding windows into ``item_activity``."""
    job = StreamJob(spark, "item_activity", output_dir, batch_size, poll_seconds)
    activity_df = (
        job.read_table(data_dir, "raw_events")
        .filter(all_not_null("item_id", "event_time"))
        .groupBy(
            "item_id",
            F.window("event_time", f"{length_hours} hours", f"{step_hours} hours"),
        )
        .agg(*event_count_aggs(), F.sum(event_weight()).alias("score"))
        .select(
            "item_id",
            F.col("window.start").alias("window_start"),
            *TOTAL_COLUMNS,
            "score",
        )
    )
    return job.maintain(activity_df, ["item_id", "window_start"])
