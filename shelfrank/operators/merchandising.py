"""Item metrics computed from events alone: conversion funnels and daily top items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.feedback import (
    ADD_TO_CART,
    EVENT_TYPES,
    TRANSACTION,
    VIEW,
    event_date,
    event_weight,
    is_valid_interaction,
    is_event_type,
    all_not_null,
)
from shelfrank.operators.ordering import top_n_per_group
from shelfrank.operators.shuffles import materialize_lookup_table
from shelfrank.schemas import PAIR_KEY
from shelfrank.sources.scratch import materialize


def compute_conversion_funnel(events: DataFrame) -> DataFrame:
    """Count the visitors at each stage of the view, add-to-cart, purchase funnel, per item.

    A visitor is a buyer if and only if they have a cart event between their first view and their
    last purchase. The first and last cart events almost always determine this. The others are
    checked only when those two enclose the whole window, so no pair's events need to be sorted.
    """
    events = events.filter(
        is_valid_interaction() & F.col("event_type").isin(*EVENT_TYPES)
    )

    def event_time_if(event_type: str) -> Column:
        return F.when(is_event_type(event_type), F.col("event_time"))

    def in_conversion_window(time_column: str) -> Column:
        return F.col(time_column).between(F.col("first_view"), F.col("last_purchase"))

    journeys = materialize(
        events.groupBy(*PAIR_KEY)
        .agg(
            F.min(event_time_if(VIEW)).alias("first_view"),
            F.min(event_time_if(ADD_TO_CART)).alias("first_cart"),
            F.max(event_time_if(ADD_TO_CART)).alias("last_cart"),
            F.max(event_time_if(TRANSACTION)).alias("last_purchase"),
        )
        .filter(all_not_null("first_view"))
    )
    ambiguous_journeys = journeys.filter(
        "first_cart < first_view AND first_view <= last_purchase AND last_purchase < last_cart"
    )
    additional_buyers = (
        events.filter(is_event_type(ADD_TO_CART))
        .join(materialize_lookup_table(ambiguous_journeys), PAIR_KEY)
        .filter(in_conversion_window("event_time"))
        .groupBy("item_id")
        .agg(F.count_distinct("visitor_id").alias("further_buyers"))
    )
    return (
        journeys.groupBy("item_id")
        .agg(
            F.count("*").alias("viewers"),
            F.expr("count_if(last_cart >= first_view) AS carters"),
            F.count_if(
                in_conversion_window("first_cart") | in_conversion_window("last_cart")
            ).alias("buyers"),
        )
        .join(additional_buyers, "item_id", "left")
        .withColumn("buyers", F.expr("buyers + coalesce(further_buyers, 0)"))
        .selectExpr(
            "item_id", "viewers", "carters", "buyers", "buyers / viewers AS funnel_rate"
        )
    )


def rank_daily_top_items(events: DataFrame, n: int) -> DataFrame:
    """Rank the top ``n`` items per day by total event weight, keeping only positive totals."""
    daily_scores = (
        events.filter(is_valid_interaction())
        .groupBy(event_date(), "item_id")
        .agg(
            F.sum(event_weight()).alias("score"),
            F.count_distinct("visitor_id").alias("visitor_count"),
        )
        .filter("score > 0")
    )
    ranked = top_n_per_group(
        daily_scores, ["event_date"], [F.desc("score"), "item_id"], n, "item_rank"
    )
    return ranked.select("event_date", "item_rank", "item_id", "score", "visitor_count")
