"""Approximate aggregations using mergeable, bounded-size sketches. Only the sketches are shuffled."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.feedback import (
    conversion_rate,
    event_count_aggs,
    event_date,
    is_valid_interaction,
)
from shelfrank.functions.times import millis_between
from shelfrank.operators.features import FEATURE_COLUMNS, stack_entities
from shelfrank.schemas import ENTITIES, ITEM, VISITOR, Entity

# 2^13 HyperLogLog registers: at most 8 KiB per sketch, and a standard error of about 1.2%.
SKETCH_BITS = 13
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def estimate_features(events: DataFrame) -> DataFrame:
    """Compute visitor and item features with approximate distinct partner counts.

    Spark uses sort-based aggregation when building many sketches, which is much faster with a
    single id as the grouping key. Visitors and items are therefore aggregated separately.
    """

    def aggregate_entity(entity: Entity) -> DataFrame:
        partner_count = F.hll_sketch_estimate(
            F.hll_sketch_agg(entity.partner_id, SKETCH_BITS)
        )
        counts = events.groupBy(entity.id).agg(*event_count_aggs(), partner_count)
        return counts.select("*", conversion_rate())

    return stack_entities(
        aggregate_entity(VISITOR), aggregate_entity(ITEM), *FEATURE_COLUMNS
    )


def build_daily_reach_sketches(events: DataFrame) -> DataFrame:
    """Compute the event count and a HyperLogLog sketch of visitors per item and date."""
    return (
        events.filter(is_valid_interaction())
        .groupBy("item_id", event_date())
        .agg(
            F.count("*").alias("event_count"),
            F.hll_sketch_agg("visitor_id", SKETCH_BITS).alias("visitor_sketch"),
        )
    )


def estimate_reach_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into weekly and monthly reach estimates. Weeks start on Monday."""
    periods = F.expr(
        "stack(2, 'week', trunc(event_date, 'week'), 'month', trunc(event_date, 'month'))"
        " AS (period_kind, period_start)"
    )
    return (
        daily_sketches.select("*", periods)
        .groupBy("item_id", "period_kind", "period_start")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("visitor_sketch")).alias(
                "visitor_estimate"
            ),
        )
    )


def find_heavy_hitters(events: DataFrame, share: float) -> DataFrame:
    """Return every id that occurs in at least ``share`` of the rows, and none below half that share.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count. The
    sketch is sized to keep that below ``share / 4``, and the threshold is ``0.75 * share``.
    """
    if not 2e-5 <= share <= 1:
        raise ValueError("share must lie between 0.00002 and 1")
    top_k = math.ceil(2 / share)
    num_counters = math.ceil(16 / share)
    sketches = events.agg(
        F.count("*").alias("row_count"),
        *(
            F.expr(f"approx_top_k({entity.id}, {top_k}, {num_counters})").alias(
                entity.name
            )
            for entity in ENTITIES
        ),
    )
    return (
        sketches.unpivot(
            "row_count", [entity.name for entity in ENTITIES], "entity", "frequent"
        )
        .selectExpr(
            "row_count", "entity", "inline(frequent) AS (entity_id, event_estimate)"
        )
        .filter(F.isnotnull("entity_id"))
        .filter(F.col("event_estimate") >= F.col("row_count") * (0.75 * share))
        .drop("row_count")
    )


def estimate_delay_percentiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the event arrival delay in milliseconds, per ``received_at`` date."""
    delay_ms = millis_between(F.col("event_time"), F.col("received_at"))
    estimates = F.percentile_approx(
        delay_ms, [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    return events.groupBy(F.col("received_at").cast("date").alias("received_date")).agg(
        F.count("*").alias("message_count"),
        *(
            estimates[index].alias(f"delay_p{percent}_ms")
            for index, percent in enumerate(percentiles)
        ),
    )
