"""Response cache entries: an ``endpoint:id:n`` key, a JSON body and a write timestamp."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.parsing import (
    with_pushdown_barrier,
    variant_to_integer,
    variant_to_number,
    with_parsed_json,
)
from shelfrank.functions.times import timestamp_literal
from shelfrank.operators.requests import ENDPOINTS, Endpoint, select_by_endpoint

# Default time to live of a cache entry.
CACHE_TTL_SECONDS = 3600

_KEY_PATTERN = r"\A(recommendations|similar):([+-]?[0-9]+):([+-]?[0-9]+)\z"
_MAX_LIST_LENGTH = 2**31 - 1


def cache_key() -> Column:
    """Return the cache key for a request's response."""
    return F.concat_ws(":", "endpoint", "subject_id", "n").alias("cache_key")


def is_fresh(as_of: datetime, ttl_seconds: int = CACHE_TTL_SECONDS) -> Column:
    """Return whether an entry is less than ``ttl_seconds`` old at ``as_of``."""
    return F.col("stored_at") > timestamp_literal(
        as_of - timedelta(seconds=ttl_seconds)
    )


def response_json() -> Column:
    """Serialize a request's ``answer`` as its JSON response body."""

    def build_body(endpoint: Endpoint) -> Column:
        subject = F.col("subject_id").alias(endpoint.subject.id)
        return F.to_json(F.struct(subject, F.col("answer").alias(endpoint.list_name)))

    return select_by_endpoint(build_body).alias("response_json")


def parse_cache_entries(entries: DataFrame) -> DataFrame:
    """Parse the entries whose key matches the response key format, and drop the rest.

    The key provides ``endpoint``, ``subject_id`` and ``n``. The body provides ``body_id`` and the
    ``cached`` list; each is null if missing or malformed. One invalid element nulls the whole list.
    """

    def extract_key_part(group: int) -> Column:
        return F.regexp_extract("cache_key", _KEY_PATTERN, group)

    def parse_scored_item(element: Column) -> Column:
        return F.struct(
            variant_to_integer(
                F.try_variant_get(element, "$.item_id", "variant")
            ).alias("item_id"),
            variant_to_number(F.try_variant_get(element, "$.score", "variant")).alias(
                "score"
            ),
        )

    fields = [
        name
        for endpoint in ENDPOINTS
        for name in (endpoint.subject.id, endpoint.list_name)
    ]
    list_length = F.greatest(
        F.least(extract_key_part(3).try_cast("double"), F.lit(_MAX_LIST_LENGTH)),
        F.lit(0),
    )
    with_key_parts = entries.filter(F.col("cache_key").rlike(_KEY_PATTERN)).withColumns(
        {
            "endpoint": extract_key_part(1),
            "subject_id": extract_key_part(2).try_cast("bigint"),
            "n": list_length.cast("int"),
        }
    )
    body = F.col("body")
    elements = select_by_endpoint(lambda endpoint: body[endpoint.list_name]).try_cast(
        "array<variant>"
    )
    parsed = with_pushdown_barrier(
        with_parsed_json(with_key_parts, "body", F.col("response_json"), fields),
        body_id=variant_to_integer(
            select_by_endpoint(lambda endpoint: body[endpoint.subject.id])
        ),
        elements=F.transform(elements, parse_scored_item),
    )
    all_valid = F.expr(
        "forall(elements, one -> one.item_id IS NOT NULL AND one.score IS NOT NULL)"
    )
    return parsed.withColumn("cached", F.when(all_valid, F.col("elements"))).drop(
        "body", "elements"
    )


def compare_with_model_results(entries: DataFrame) -> DataFrame:
    """Compare each entry's ``cached`` list with the model's current ``answer``."""
    id_lists = entries.selectExpr(
        "cache_key",
        "subject_id",
        "cached.item_id AS cached_ids",
        "coalesce(answer.item_id, array()) AS current_ids",
    )
    return id_lists.selectExpr(
        "cache_key",
        "subject_id",
        "bigint(size(cached_ids)) AS cached_items",
        "bigint(size(current_ids)) AS current_items",
        "bigint(size(array_intersect(cached_ids, current_ids))) AS shared_items",
        "cached_ids != current_ids AS is_stale",
    )
