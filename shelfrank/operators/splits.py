"""Temporal train/test splits of events, scored per visitor-item pair."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import datetime
from fractions import Fraction
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.feedback import (
    EVENT_WEIGHTS,
    event_weight,
    is_valid_interaction,
    all_not_null,
)
from shelfrank.functions.times import time_bucket, timestamp_literal
from shelfrank.operators.day_spans import (
    get_event_date,
    filter_events_after,
    filter_events_through,
)
from shelfrank.operators.features import ENTITY_KEY, from_both_sides
from shelfrank.operators.shuffles import distinct_keys_for_skew_join
from shelfrank.schemas import ENTITIES, PAIR_KEY
from shelfrank.session import run_concurrently
from shelfrank.sources.scratch import scratch_table

# The fraction of events used for training, and the rank error allowed for an approximate cutoff.
TRAIN_SHARE = 0.8
CUTOFF_ERROR = 0.01

# Time ranges with at most this many events skip the per-second pass and are grouped by timestamp.
SMALL_STRETCH = 100_000


class NoEventsError(ValueError):
    """Raised when no event has a non-null visitor id, item id and timestamp."""

    def __init__(self) -> None:
        super().__init__(
            "cannot split by time: no event has a visitor, an item and a time"
        )


class TimeSplit(NamedTuple):
    """Pair scores for the train period (through the cutoff, inclusive) and the test period after it."""

    train: DataFrame
    test: DataFrame
    cutoff: datetime | None

    def with_stored_train(self) -> TimeSplit:
        """Materialize the train pairs, for jobs that read them more than once."""
        return self._replace(train=scratch_table(self.train))


class _SearchRange(NamedTuple):
    """An inclusive time range, with ``place`` as the 1-based rank of the target event within it."""

    first: datetime
    last: datetime
    event_count: int
    place: int


def get_distinct_pairs(events: DataFrame) -> DataFrame:
    """Return the distinct visitor-item pairs with non-null ids, regardless of event type."""
    return events.filter(all_not_null(*PAIR_KEY)).select(*PAIR_KEY).distinct()


def pair_scores(
    events: DataFrame, weights: Mapping[str, int] = EVENT_WEIGHTS
) -> DataFrame:
    """Sum the event weights per visitor-item pair with non-null ids. Pairs that score 0 are kept."""
    grouped = events.filter(all_not_null(*PAIR_KEY)).groupBy(*PAIR_KEY)
    return grouped.agg(F.sum(event_weight(weights)).alias("score"))


def find_temporal_cutoff(
    events: DataFrame, share: float = TRAIN_SHARE, error: float = 0.0
) -> datetime:
    """Return the ``share`` quantile of event time, within a relative rank error of ``error``.

    An error of 0 gives the exact cutoff. Raises NoEventsError if there are no valid events.
    """
    if not 0 < share <= 1 or not 0 <= error < 1:
        raise ValueError("share must lie in (0, 1] and error in [0, 1)")
    if error == 0:
        cutoff = find_exact_cutoffs(events, [share])[0]
    else:
        # Use a quarter of the allowed error to leave headroom for merging many partial sketches.
        estimate = F.percentile_approx("event_time", float(share), math.ceil(4 / error))
        cutoff = events.filter(is_valid_interaction()).agg(estimate).first()[0]
    if cutoff is None:
        raise NoEventsError
    return cutoff


def find_exact_cutoffs(
    events: DataFrame, quantiles: Sequence[float]
) -> list[datetime | None]:
    """Return, per quantile, the earliest time with at least that fraction of events at or before it.

    Avoids a global sort by counting events per day, then per second of the day containing the
    cutoff, then per timestamp within that second. The number of time buckets bounds the size of
    each result. On a date-partitioned table, only the first pass is a full scan. The cutoffs are
    None if there are no events.
    """
    if not all(0 < quantile <= 1 for quantile in quantiles):
        raise ValueError("a share must lie in (0, 1]")
    event_time = F.col("event_time")
    timestamps = events.filter(is_valid_interaction()).select(
        event_time, get_event_date(events).alias("day")
    )
    days = _count_events_by_time_bucket(timestamps, F.col("day"))
    total = sum(count for _, _, count in days)
    if total == 0:
        return [None] * len(quantiles)
    ranks = (math.ceil(Fraction(str(quantile)) * total) for quantile in quantiles)
    ranges = [
        _narrow_search_range(_SearchRange(days[0][0], days[-1][1], total, rank), days)
        for rank in ranks
    ]
    timestamps = timestamps.filter(
        F.col("day").isin([timestamp_literal(r.first).cast("date") for r in ranges])
    )
    finer_units = [event_time]
    if max(search_range.event_count for search_range in ranges) > SMALL_STRETCH:
        finer_units = [time_bucket(event_time, 1), event_time]
    for unit in finer_units:
        predicates = (
            event_time.between(timestamp_literal(r.first), timestamp_literal(r.last))
            for r in ranges
        )
        buckets = _count_events_by_time_bucket(
            timestamps.filter(reduce(or_, predicates)), unit
        )
        ranges = [
            _narrow_search_range(search_range, buckets) for search_range in ranges
        ]
    return [search_range.first for search_range in ranges]


def score_pairs_by_split(
    events: DataFrame,
    cutoff: datetime | None,
    weights: Mapping[str, int] = EVENT_WEIGHTS,
) -> DataFrame:
    """Score each pair per ``split_name``: 'train' through ``cutoff``, and 'test' after it."""
    split_name = F.when(
        F.col("event_time") <= timestamp_literal(cutoff), "train"
    ).otherwise("test")
    grouped = events.filter(is_valid_interaction()).groupBy(
        split_name.alias("split_name"), *PAIR_KEY
    )
    return grouped.agg(F.sum(event_weight(weights)).alias("score"))


def split_at_cutoff(
    events: DataFrame,
    cutoff: datetime | None,
    weights: Mapping[str, int] = EVENT_WEIGHTS,
) -> TimeSplit:
    """Split events at ``cutoff`` and score each split's pairs using only its own events."""
    train = pair_scores(filter_events_through(events, cutoff), weights)
    return TimeSplit(
        train, pair_scores(filter_events_after(events, cutoff), weights), cutoff
    )


def split_at_exact_quantile(events: DataFrame, share: float = TRAIN_SHARE) -> TimeSplit:
    """Split at the earliest time with at least ``share`` of the events at or before it."""
    return split_at_cutoff(events, *find_exact_cutoffs(events, [share]))


def build_backtest_splits(
    events: DataFrame, train_percents: Sequence[int], test_percent: int
) -> dict[int, TimeSplit]:
    """Split at each of ``train_percents``, testing on the next ``test_percent`` of the events."""
    bounds = sorted({bound for p in train_percents for bound in (p, p + test_percent)})
    cutoffs = dict(
        zip(bounds, find_exact_cutoffs(events, [bound / 100 for bound in bounds]))
    )

    def split_at(percent: int) -> TimeSplit:
        fold_events = filter_events_through(events, cutoffs[percent + test_percent])
        return split_at_cutoff(fold_events, cutoffs[percent]).with_stored_train()

    splits = run_concurrently(
        events.sparkSession, *(partial(split_at, p) for p in train_percents)
    )
    return dict(zip(train_percents, splits))


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the train and test rows, labelling each with ``split_name``."""
    labelled_train = train.select(F.lit("train").alias("split_name"), "*")
    return labelled_train.unionByName(
        test.select(F.lit("test").alias("split_name"), "*")
    )


def filter_known_pairs(
    pairs: DataFrame, visitors: DataFrame, items: DataFrame
) -> DataFrame:
    """Keep the pairs whose visitor is in ``visitors`` and whose item is in ``items``."""
    known_visitor_pairs = pairs.join(
        visitors.select("visitor_id"), "visitor_id", "left_semi"
    )
    return known_visitor_pairs.join(
        items.select("item_id"), "item_id", "left_semi"
    ).select(*pairs.columns)


def drop_cold_start_pairs(test: DataFrame, train: DataFrame) -> DataFrame:
    """Drop the test pairs whose visitor or item does not appear in ``train``."""
    return filter_known_pairs(
        test, *(distinct_keys_for_skew_join(train, entity.id) for entity in ENTITIES)
    )


def summarize_cold_start(split: TimeSplit) -> DataFrame:
    """Count the test pairs by whether their visitor and their item appear in the train split."""
    test_pairs = split.test.join(
        split.train.withColumnRenamed("score", "train_score"), PAIR_KEY, "left"
    )
    for entity in ENTITIES:
        train_ids = distinct_keys_for_skew_join(split.train, entity.id)
        flagged_ids = train_ids.withColumn(f"{entity.name}_known", F.lit(True))
        test_pairs = test_pairs.join(flagged_ids, entity.id, "left")
    group_stats = (
        test_pairs.fillna(False)
        .groupBy("visitor_known", "item_known")
        .agg(
            F.count("*").alias("pair_count"),
            F.count_distinct("visitor_id").alias("visitor_count"),
            F.count_distinct("item_id").alias("item_count"),
            F.sum("score").alias("total_score"),
            F.count("train_score").alias("repeat_pairs"),
        )
    )
    # There are at most four groups, so collecting them into one row is safe.
    stats_with_total = group_stats.agg(
        F.collect_list(F.struct("*")).alias("groups"),
        F.sum("pair_count").alias("all_pairs"),
    )
    return stats_with_total.select(F.inline("groups"), "all_pairs").select(
        *group_stats.columns,
        (F.col("pair_count") / F.col("all_pairs")).alias("pair_share"),
    )


def compute_degree_distribution(events: DataFrame) -> DataFrame:
    """Count visitors and items by degree (number of distinct partners).

    The window partitions for the cumulative shares stay small: they hold one row per distinct
    degree, and n pairs produce at most sqrt(2n) distinct degrees.
    """
    histogram = (
        from_both_sides(get_distinct_pairs(events))
        .groupBy(*ENTITY_KEY)
        .agg(F.count("*").alias("partner_count"))
        .groupBy("entity", "partner_count")
        .agg(F.count("*").alias("id_count"))
    )
    entity_window = Window.partitionBy("entity")

    def cumulative_share(value: Column) -> Column:
        return F.sum(value).over(entity_window.orderBy("partner_count")) / F.sum(
            value
        ).over(entity_window)

    return histogram.select(
        "*",
        cumulative_share(F.col("id_count")).alias("id_share_up_to"),
        cumulative_share(F.col("id_count") * F.col("partner_count")).alias(
            "pair_share_up_to"
        ),
    )


def _count_events_by_time_bucket(
    timestamps: DataFrame, unit: Column
) -> list[tuple[datetime, datetime, int]]:
    """Return (min time, max time, event count) for each ``unit`` bucket, in time order."""
    bucket_stats = timestamps.groupBy(unit.alias("unit")).agg(
        F.min("event_time"), F.max("event_time"), F.count("*")
    )
    return sorted(bucket_stats.drop("unit").collect())


def _narrow_search_range(
    search_range: _SearchRange, buckets: list[tuple[datetime, datetime, int]]
) -> _SearchRange:
    """Narrow the search range to the bucket that contains the target event."""
    buckets_in_range = [
        bucket
        for bucket in buckets
        if search_range.first <= bucket[0] <= search_range.last
    ]
    cumulative_counts = np.cumsum([count for _, _, count in buckets_in_range])
    index = int(np.searchsorted(cumulative_counts, search_range.place))
    first, last, count = buckets_in_range[index]
    return _SearchRange(
        first, last, count, search_range.place - int(cumulative_counts[index] - count)
    )
