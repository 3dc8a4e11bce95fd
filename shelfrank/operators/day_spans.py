"""Date filters that limit scans of a long event history to the relevant days.

Spark can prune partitions and skip Parquet pages by date, but not by a timestamp without a time
zone, so these filters use the ``event_date`` column whenever a table has it.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.times import timestamp_literal

MAX_DATE_RANGES = 16


def get_event_date(events: DataFrame) -> Column:
    """Return the ``event_date`` column if present, otherwise derive it from ``event_time``."""
    has_date_column = "event_date" in events.columns
    return F.col("event_date") if has_date_column else F.col("event_time").cast("date")


def filter_events_through(events: DataFrame, end: datetime | None) -> DataFrame:
    """Return the events at or before ``end``."""
    cutoff = timestamp_literal(end)
    return events.filter(
        (get_event_date(events) <= cutoff.cast("date"))
        & (F.col("event_time") <= cutoff)
    )


def filter_events_after(events: DataFrame, start: datetime | None) -> DataFrame:
    """Return the events after ``start``."""
    cutoff = timestamp_literal(start)
    return events.filter(
        (get_event_date(events) >= cutoff.cast("date")) & (F.col("event_time") > cutoff)
    )


@dataclass(frozen=True)
class DateRanges:
    """Inclusive date ranges, each stored as (start, end) in days since the Unix epoch.

    A single min-to-max range is not enough: one outlier timestamp could extend it over the whole
    history.
    """

    spans: tuple[tuple[int, int], ...]

    @classmethod
    def covering(cls, df: DataFrame, time_column: str) -> DateRanges:
        """Cover every date in ``time_column``, merging the closest ranges beyond MAX_DATE_RANGES."""
        dates = (
            df.select(F.unix_date(F.col(time_column).cast("date"))).dropna().distinct()
        )
        days = np.sort([day for (day,) in dates.collect()])
        gaps = np.diff(days)
        largest_gap_indices = np.argsort(-gaps, kind="stable")[: MAX_DATE_RANGES - 1]
        day_groups = np.split(
            days, np.sort(largest_gap_indices[gaps[largest_gap_indices] > 1]) + 1
        )
        return cls(
            tuple((int(group[0]), int(group[-1])) for group in day_groups if len(group))
        )

    def widened(self, days_before: int, days_after: int) -> DateRanges:
        """Return a copy with every range extended at both ends."""
        return DateRanges(
            tuple((start - days_before, end + days_after) for start, end in self.spans)
        )

    def select(self, events: DataFrame) -> DataFrame:
        """Return the events whose date falls within any range."""
        return events.filter(self.hold(get_event_date(events)))

    def hold(self, day: Column) -> Column:
        """Return a predicate that is true when ``day`` falls within any range."""
        return self.overlap(day, day)

    def overlap(self, first_day: Column, last_day: Column) -> Column:
        """Return a predicate that is true when the inclusive interval overlaps any range."""
        bounds = (
            (_date_literal(start), _date_literal(end)) for start, end in self.spans
        )
        predicates = ((last_day >= start) & (first_day <= end) for start, end in bounds)
        return reduce(or_, predicates, F.lit(False))


def _date_literal(epoch_day: int) -> Column:
    return F.expr(f"date_from_unix_date({epoch_day:d})")
