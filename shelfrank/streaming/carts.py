"""Streaming job that matches each add-to-cart event to its purchase.

A stream-stream join would need a watermark to emit abandoned carts, and would pair every cart with
every purchase for a hot visitor-item key. Instead, cart and purchase events are appended to a
table, and each micro-batch recomputes the carts that its events can affect.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.feedback import (
    ADD_TO_CART,
    TRANSACTION,
    event_date,
    is_valid_interaction,
    is_event_type,
)
from shelfrank.functions.times import HOUR, seconds
from shelfrank.operators.day_spans import DateRanges
from shelfrank.operators.ordering import add_next_occurrence_time
from shelfrank.operators.shuffles import distinct_keys_for_skew_join
from shelfrank.schemas import PAIR_KEY
from shelfrank.streaming.runner import StreamJob

_STEP_SCHEMA = (
    "visitor_id bigint, item_id bigint, event_type string, event_time timestamp_ntz, "
    "event_date date"
)
_CART_SCHEMA = "visitor_id bigint, item_id bigint, carted_at timestamp_ntz, bought_at timestamp_ntz"


def stream_cart_conversions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    within_hours: int = 24,
    batch_size: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert each add-to-cart into ``carts`` with its first purchase within ``within_hours``.

    ``bought_at`` is null for abandoned carts. A purchase may arrive before its add-to-cart event or
    long after it, and may convert several carts.
    """
    job = StreamJob(spark, "carts", output_dir, batch_size, poll_seconds)
    carts_table = job.keyed_table(_CART_SCHEMA, [*PAIR_KEY, "carted_at"])
    steps_table = job.batch_table("cart_steps", _STEP_SCHEMA)
    window_days = math.ceil(within_hours / 24)

    def update_carts(batch_df: DataFrame, batch: str) -> None:
        deduped_df = batch_df.distinct().select("*", event_date())
        steps_table.append(deduped_df.sortWithinPartitions("event_date"), batch)
        new_steps_df = steps_table.read([batch])
        cart_dates = DateRanges.covering(new_steps_df, "event_date").widened(
            window_days, 0
        )
        in_range_df = cart_dates.widened(0, window_days).select(steps_table.read())
        affected_df = in_range_df.join(
            distinct_keys_for_skew_join(new_steps_df, *PAIR_KEY), PAIR_KEY, "left_semi"
        )
        # Repartition to avoid skew: the join leaves all events of a hot pair in one task.
        matched_df = match_carts_to_purchases(
            affected_df.repartition(*PAIR_KEY, "event_time"), within_hours
        )
        carts_table.upsert(
            matched_df.filter(cart_dates.hold(F.col("carted_at").cast("date"))), batch
        )

    is_funnel_step = is_valid_interaction() & F.col("event_type").isin(
        ADD_TO_CART, TRANSACTION
    )
    events_df = (
        job.read_table(data_dir, "raw_events")
        .filter(is_funnel_step)
        .drop("transaction_id")
    )
    job.run(events_df, update_carts)
    return carts_table.read()


def match_carts_to_purchases(events_df: DataFrame, within_hours: int) -> DataFrame:
    """Match each distinct add-to-cart to the pair's first purchase in the next ``within_hours``."""
    event_flags_df = events_df.groupBy(*PAIR_KEY, "event_time").agg(
        F.bool_or(is_event_type(ADD_TO_CART)).alias("is_cart"),
        F.bool_or(is_event_type(TRANSACTION)).alias("is_purchase"),
    )
    carts_df = add_next_occurrence_time(
        event_flags_df,
        PAIR_KEY,
        "event_time",
        F.col("is_purchase"),
        "bought_at",
        wanted=F.col("is_cart"),
    )
    is_within_window = F.col("bought_at") <= F.col("event_time") + seconds(
        within_hours * HOUR
    )
    return carts_df.select(
        *PAIR_KEY,
        F.col("event_time").alias("carted_at"),
        F.when(is_within_window, F.col("bought_at")).alias("bought_at"),
    )
