"""Compare recommendations with events to monitor a model's coverage, exposure and engagement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.feedback import (
    EVENT_TYPES,
    TRANSACTION,
    event_date,
    is_valid_interaction,
    is_event_type,
    all_not_null,
)
from shelfrank.functions.times import DAY, seconds
from shelfrank.operators.day_spans import DateRanges
from shelfrank.schemas import ENTITIES, PAIR_KEY, Factors
from shelfrank.sources.scratch import materialize

_FOLLOW_UP_COLUMNS = ("viewed_items", "carted_items", "bought_items")


def compute_item_exposure(
    recommendations: DataFrame, items: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute recommendation counts, mean rank and distinct visitors for each of ``items``."""
    exposure = recommendations.groupBy("item_id").agg(
        F.count("*").alias("times_listed"),
        F.expr("count_if(item_rank = 1) AS times_first"),
        F.avg("item_rank").alias("mean_rank"),
    )
    visitor_counts = events.groupBy("item_id").agg(
        F.count_distinct("visitor_id").alias("visitor_count")
    )
    return (
        items.select("item_id")
        .join(exposure, "item_id", "left")
        .join(visitor_counts, "item_id", "left")
        .fillna(0, ["times_listed", "times_first", "visitor_count"])
    )


def compute_history_overlap(
    recommendations: DataFrame, visitors: DataFrame, events: DataFrame
) -> DataFrame:
    """Count each visitor's history items and the recommended items they have seen or bought."""
    counts = (
        events.filter(all_not_null(*PAIR_KEY))
        .groupBy(*PAIR_KEY)
        .agg(F.bool_or(is_event_type(TRANSACTION)).alias("bought"))
        .join(recommendations, PAIR_KEY, "left")
        .groupBy("visitor_id")
        .agg(
            F.count("*").alias("history_items"),
            F.count("item_rank").alias("seen_listed"),
            F.expr("count_if(bought AND item_rank IS NOT NULL) AS bought_listed"),
        )
    )
    overlap = visitors.select("visitor_id").join(counts, "visitor_id", "left")
    return overlap.fillna(0, ["history_items", "seen_listed", "bought_listed"])


def compute_daily_coverage(events: DataFrame, model: Factors) -> DataFrame:
    """Count, per day, the events with both ids in the model and the distinct ids not in it."""
    pairs = (
        events.filter(is_valid_interaction()).groupBy(event_date(), *PAIR_KEY).count()
    )
    for entity, vectors in zip(ENTITIES, model):
        known_ids = vectors.select(entity.id, F.lit(True).alias(f"{entity.name}_known"))
        pairs = pairs.join(known_ids, entity.id, "left")
    covered_events = F.expr("sum(IF(visitor_known AND item_known, count, 0))")
    return pairs.groupBy("event_date").agg(
        F.sum("count").alias("event_count"),
        covered_events.alias("covered_events"),
        (covered_events / F.sum("count")).alias("coverage"),
        F.expr(
            "count(DISTINCT IF(visitor_known, NULL, visitor_id)) AS unknown_visitors"
        ),
        F.expr("count(DISTINCT IF(item_known, NULL, item_id)) AS unknown_items"),
    )


def count_follow_up_events(
    requests: DataFrame, recommendations: DataFrame, events: DataFrame
) -> DataFrame:
    """Count the recommended items the visitor viewed, carted and bought within 24 hours of a request.

    ``requests`` has request_id, requested_at, visitor_id and n; ``recommendations`` has the
    ``item_ids`` for each visitor_id and n. The window spans the end of one date and the start of
    the next, so only a pair's last event on the first date and first event on the second matter.
    These are pre-aggregated per list and date, so each request joins to at most one activity row,
    however active its visitor is.
    """
    list_key = ["visitor_id", "n"]
    events_in_range = (
        DateRanges.covering(requests, "requested_at").widened(0, 1).select(events)
    )
    activity = (
        events_in_range.filter(F.col("event_type").isin(*EVENT_TYPES))
        .selectExpr(
            "*", "explode(array(date(event_time), date(event_time) - 1)) AS day"
        )
        .groupBy(*PAIR_KEY, "event_type", "day")
        .agg(
            F.expr("max(IF(date(event_time) = day, event_time, NULL)) AS last_of_day"),
            F.expr(
                "min(IF(date(event_time) > day, event_time, NULL)) AS first_of_next"
            ),
        )
        .join(
            recommendations.select(*list_key, F.explode("item_ids").alias("item_id")),
            PAIR_KEY,
        )
        .groupBy(*list_key, "day")
        .agg(
            F.collect_list(
                F.struct("event_type", "last_of_day", "first_of_next")
            ).alias("steps")
        )
    )

    def count_follow_ups(event_type: str) -> Column:
        def is_follow_up(step: Column) -> Column:
            start = F.col("requested_at")
            end = F.col("requested_at") + seconds(DAY)
            in_window = (step["last_of_day"] > start) | (step["first_of_next"] <= end)
            return (step["event_type"] == event_type) & in_window

        return F.coalesce(F.array_size(F.filter("steps", is_follow_up)), F.lit(0)).cast(
            "bigint"
        )

    list_lengths = recommendations.selectExpr(
        *list_key, "bigint(size(item_ids)) AS listed_items"
    )
    counts = (
        count_follow_ups(t).alias(name)
        for t, name in zip(EVENT_TYPES, _FOLLOW_UP_COLUMNS)
    )
    # Checkpoint first: Spark splits a skewed key only if it shuffles both sides for the join.
    return (
        requests.withColumn("day", F.col("requested_at").cast("date"))
        .join(materialize(activity), [*list_key, "day"], "left")
        .join(list_lengths, list_key)
        .select("request_id", "visitor_id", "listed_items", *counts)
    )
