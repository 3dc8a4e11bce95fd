"""Column expressions that derive implicit feedback from visitor events."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

VIEW = "view"
ADD_TO_CART = "addtocart"
TRANSACTION = "transaction"

# Valid event types, with their implicit feedback weights and count column names.
EVENT_TYPES = (VIEW, ADD_TO_CART, TRANSACTION)
EVENT_WEIGHTS = {VIEW: 1, ADD_TO_CART: 2, TRANSACTION: 5}
TOTAL_COLUMNS = ("total_views", "total_addtocarts", "total_transactions")


def all_not_null(*columns: str) -> Column:
    """Require all ``columns`` to be non-null, in a form that supports predicate pushdown."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def is_valid_interaction() -> Column:
    """Check that an event has a non-null visitor id, item id and event time."""
    return all_not_null("visitor_id", "item_id", "event_time")


def is_event_type(event_type: str) -> Column:
    """Match the event type exactly, without trimming or case folding."""
    return F.col("event_type") == event_type


def event_date() -> Column:
    """Return the UTC date of an event."""
    return F.col("event_time").cast("date").alias("event_date")


def event_weight(weights: Mapping[str, int] = EVENT_WEIGHTS) -> Column:
    """Return the weight of an event's type, or 0 if the type is unknown or null."""
    weight = F.lit(0)
    for event_type, value in reversed(list(weights.items())):
        weight = F.when(is_event_type(event_type), value).otherwise(weight)
    return weight


def event_count_aggs() -> list[Column]:
    """Return aggregate expressions that count the events of each type."""
    return [
        F.count_if(is_event_type(event_type)).alias(name)
        for event_type, name in zip(EVENT_TYPES, TOTAL_COLUMNS)
    ]


def event_total_aggs() -> list[Column]:
    """Return aggregate expressions that roll up pre-aggregated counts per event type."""
    return [F.sum(name).alias(name) for name in TOTAL_COLUMNS]


def conversion_rate() -> Column:
    """Return transactions per view, or 0 if there are no views. The rate may exceed 1."""
    rate = F.try_divide("total_transactions", "total_views")
    return F.coalesce(rate, F.lit(0.0)).alias("conversion_rate")
