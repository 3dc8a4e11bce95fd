"""Track consumer offsets and reconcile incoming events with the event store."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.feedback import event_date
from shelfrank.functions.times import seconds, timestamp_literal
from shelfrank.operators.day_spans import DateRanges
from shelfrank.operators.shuffles import broadcast_if_small, materialize_lookup_table
from shelfrank.schemas import EVENT_COLUMNS
from shelfrank.session import get_compute_parallelism

# The consumer group that writes to the event store.
EVENT_CONSUMER_GROUP = "event_processor_v1"


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the most recently committed offset per group and partition, even if it is a rewind."""
    latest_commit = F.max(F.struct("committed_at", "next_offset"))
    return commits.groupBy("group_name", "partition_no").agg(
        latest_commit["next_offset"].alias("committed_offset")
    )


def get_group_offsets(commits: DataFrame, group_name: str) -> DataFrame:
    """Return one consumer group's offset for each partition in which it has committed."""
    group_commits = commits.filter(F.col("group_name") == group_name)
    return materialize_lookup_table(
        get_committed_offsets(group_commits).drop("group_name")
    )


def pending_messages(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return the messages at or above the committed offset, or in a partition with no commit."""
    with_offsets = messages.join(offsets, "partition_no", "left")
    pending = with_offsets.filter(
        "committed_offset IS NULL OR offset_no >= committed_offset"
    )
    return pending.drop("committed_offset")


def filter_acknowledged_messages(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return the messages below the committed offset."""
    with_offsets = messages.join(offsets, "partition_no")
    return with_offsets.filter("offset_no < committed_offset").drop("committed_offset")


def build_next_commits(
    consumed_offsets: DataFrame, commits: DataFrame, group_name: str, now: datetime
) -> DataFrame:
    """Build a commit for the group from the highest ``next_offset`` in each partition.

    Each commit is timestamped after the group's earlier commits, even with clock skew.
    """
    last_committed_at = (
        commits.filter(F.col("group_name") == group_name)
        .agg(F.max("committed_at"))
        .scalar()
    )
    max_offsets = consumed_offsets.groupBy("partition_no").agg(
        F.max("next_offset").alias("next_offset")
    )
    committed_at = F.greatest(timestamp_literal(now), last_committed_at + seconds(1))
    return max_offsets.select(
        F.lit(group_name).alias("group_name"), "*", committed_at.alias("committed_at")
    )


def compute_consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Count the pending messages for each consumer group in each non-empty partition."""
    offsets = materialize_lookup_table(get_committed_offsets(commits))
    is_pending = F.col("offset_no") >= F.col("committed_offset")
    group_lag = (
        messages.join(offsets, "partition_no")
        .groupBy("group_name", "partition_no", "committed_offset")
        .agg(
            F.count_if(is_pending).alias("pending"),
            F.min(F.when(is_pending, F.col("received_at"))).alias("oldest_pending"),
        )
    )
    partition_stats = messages.groupBy("partition_no").agg(
        F.max("offset_no").alias("last_offset"),
        F.count("*").alias("retained"),
        F.min("received_at").alias("oldest_retained"),
    )
    group_names = commits.agg(F.collect_set("group_name")).scalar()
    return (
        partition_stats.withColumn("group_names", group_names)
        .withColumn("group_name", F.explode("group_names"))
        .join(group_lag, ["group_name", "partition_no"], "left")
        .selectExpr(
            "group_name",
            "partition_no",
            "committed_offset",
            "last_offset",
            "coalesce(pending, retained) AS pending_messages",
            "IF(committed_offset IS NULL, oldest_retained, oldest_pending) AS oldest_pending_at",
        )
    )


def reconcile_event_counts(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the ``offered_copies`` and ``stored_copies`` of each distinct incoming event.

    Events are compared on all five fields with null-safe equality. The store scan is pruned to the
    incoming dates; finding them takes an extra pass over ``incoming``, whose event times must not
    be null.
    """
    stored_in_range = DateRanges.covering(incoming, "event_time").select(stored)
    combined = incoming.select(
        *EVENT_COLUMNS, F.lit(True).alias("is_offered")
    ).unionByName(
        stored_in_range.select(*EVENT_COLUMNS, F.lit(False).alias("is_offered"))
    )
    return (
        combined.groupBy(*EVENT_COLUMNS)
        .agg(
            F.count_if("is_offered").alias("offered_copies"),
            F.count_if(~F.col("is_offered")).alias("stored_copies"),
        )
        .filter("offered_copies > 0")
    )


def find_missing_events(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return events with more incoming than stored copies, the difference as ``inserted_copies``."""
    missing = reconcile_event_counts(incoming, stored).filter(
        "offered_copies > stored_copies"
    )
    return missing.selectExpr(
        *EVENT_COLUMNS, "offered_copies - stored_copies AS inserted_copies"
    )


def repair_event_counts(stored: DataFrame, mismatches: DataFrame) -> DataFrame:
    """Return the stored events with exactly ``offered_copies`` of each event in ``mismatches``."""
    mismatched_events = mismatches.select(F.struct(*EVENT_COLUMNS).alias("event"))
    join_condition = F.struct(*EVENT_COLUMNS) == F.col("event")
    unchanged = stored.join(
        broadcast_if_small(mismatched_events), join_condition, "left_anti"
    )
    repaired = repeat_rows(mismatches, "offered_copies")
    return unchanged.select(*EVENT_COLUMNS).unionByName(repaired.select(*EVENT_COLUMNS))


def repeat_rows(df: DataFrame, count_column: str, portion: int = 100_000) -> DataFrame:
    """Repeat each row the number of times given in ``count_column``, which must be positive.

    Copies are generated in chunks of at most ``portion`` rows, repartitioned to avoid skew.
    """
    chunk_starts = F.explode(F.expr(f"sequence(1L, {count_column}, {portion}L)"))
    copy_numbers = F.explode(
        F.expr(f"sequence(_first, least(_first + {portion - 1}, {count_column}))")
    )
    chunks = df.withColumn("_first", chunk_starts).repartition(
        get_compute_parallelism(df.sparkSession)
    )
    return chunks.withColumn("_copy", copy_numbers).drop(
        "_first", "_copy", count_column
    )


def count_verdicts_by_day(validated_events: DataFrame) -> DataFrame:
    """Count total and duplicate rows by date and validation result (``verdict``)."""
    return (
        validated_events.groupBy(*EVENT_COLUMNS, "reason")
        .count()
        .groupBy(event_date(), F.coalesce("reason", F.lit("valid")).alias("verdict"))
        .agg(
            F.sum("count").alias("row_count"),
            F.expr("sum(count - 1)").alias("repeated_rows"),
        )
    )


def build_daily_manifest(archive: DataFrame) -> DataFrame:
    """Summarize an archive by ``event_date``: row count, distinct id counts and time range."""
    return archive.groupBy("event_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("visitor_id").alias("visitor_count"),
        F.count_distinct("item_id").alias("item_count"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
