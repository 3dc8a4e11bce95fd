"""Simulate a TTL cache over a batch of requests to determine cache hits and writes.

The writes for a key form a chain: each is the first request at least one TTL after the previous
write. Only that chain is computed sequentially, and it has at most one write per TTL. Once it is
known, every request is matched to its cache entry with a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.times import time_bucket, seconds
from shelfrank.operators.cache_entries import CACHE_TTL_SECONDS, cache_key
from shelfrank.operators.ordering import add_next_occurrence_time
from shelfrank.operators.shuffles import materialize_lookup_table
from shelfrank.sources.scratch import materialize

# Keys with more distinct request timestamps than this are never collected into a single row.
HOT_KEY_THRESHOLD = 20_000
# The requests may span only a few hours, so hot keys are split into short time buckets.
HOT_KEY_BUCKET_SECONDS = 5


def simulate_cache(
    requests: DataFrame,
    cache: DataFrame,
    ttl_seconds: int = CACHE_TTL_SECONDS,
    quiet_key_instants: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Add ``cache_key``, ``outcome`` and the ``stored_at`` of the entry read or written.

    ``requests`` must be valid and include ``is_known``; they are applied in order of time, then id.
    The outcome is 'hit', 'computed' or 'unknown'. Hits do not refresh the TTL. ``was_stored``
    indicates whether the entry comes from ``cache`` rather than from a request in this batch.
    """
    if ttl_seconds < 1:
        raise ValueError("an entry must live for at least one second")
    requested_at = F.col("requested_at")
    ttl = seconds(ttl_seconds)
    keyed_requests = requests.select("*", cache_key())
    lookups = materialize(
        keyed_requests.join(cache.select("cache_key", "stored_at"), "cache_key", "left")
        .withColumn(
            "found_at",
            F.when(requested_at < F.col("stored_at") + ttl, F.col("stored_at")),
        )
        .drop("stored_at")
    )
    misses = materialize(
        lookups.filter("is_known AND found_at IS NULL")
        .groupBy("cache_key", requested_at.alias("written_at"))
        .agg(F.min("request_id").alias("writer_id"))
    )
    # An entry's TTL spans the time bucket in which it is written and the next one.
    write_bucket = time_bucket(F.col("written_at"), ttl_seconds)
    entries = (
        misses.join(
            _find_cache_writes(misses, ttl, quiet_key_instants),
            ["cache_key", "written_at"],
        )
        .withColumn("period", F.explode(F.array(write_bucket, write_bucket + 1)))
        .withColumnRenamed("cache_key", "entry_key")
    )
    is_served_by_entry = (
        (F.col("cache_key") == F.col("entry_key"))
        & (time_bucket(requested_at, ttl_seconds) == F.col("period"))
        & (requested_at >= F.col("written_at"))
        & (requested_at < F.col("written_at") + ttl)
    )
    stored_at = F.coalesce("found_at", "written_at")
    outcome = (
        F.when(F.expr("request_id = writer_id"), "computed")
        .when(stored_at.isNotNull(), "hit")
        .otherwise("unknown")
    )
    return lookups.join(entries, is_served_by_entry, "left").select(
        *keyed_requests.columns,
        outcome.alias("outcome"),
        stored_at.alias("stored_at"),
        F.isnotnull("found_at").alias("was_stored"),
    )


def _find_cache_writes(
    misses: DataFrame, ttl: Column, quiet_key_instants: int
) -> DataFrame:
    """Return the timestamps at which a cache entry is written for each key."""
    miss_times = misses.select("cache_key", "written_at")
    hot_keys = (
        miss_times.groupBy("cache_key")
        .count()
        .filter(F.col("count") > quiet_key_instants)
    )
    if hot_keys.isEmpty():
        return _find_writes_sequentially(miss_times, ttl)
    hot_keys = materialize_lookup_table(hot_keys)
    cold_key_writes = _find_writes_sequentially(
        miss_times.join(hot_keys, "cache_key", "left_anti"), ttl
    )
    return cold_key_writes.unionByName(
        _find_writes_by_pointer_jumping(
            miss_times.join(hot_keys, "cache_key", "left_semi"), ttl
        )
    )


def _find_writes_sequentially(miss_times: DataFrame, ttl: Column) -> DataFrame:
    """Find cache writes by folding over each key's sorted timestamps."""

    def append_if_expired(acc: Column, timestamp: Column) -> Column:
        is_cached = timestamp < F.try_element_at(acc, F.lit(-1)) + ttl
        return F.when(is_cached, acc).otherwise(F.array_append(acc, timestamp))

    sorted_times = F.sort_array(F.collect_list("written_at"))
    write_times = F.aggregate(
        sorted_times, F.array().cast("array<timestamp_ntz>"), append_if_expired
    )
    writes_by_key = miss_times.groupBy("cache_key").agg(write_times.alias("chain"))
    return writes_by_key.select("cache_key", F.explode("chain").alias("written_at"))


def _find_writes_by_pointer_jumping(miss_times: DataFrame, ttl: Column) -> DataFrame:
    """Find cache writes for hot keys by pointer jumping, distributing timestamps across all tasks.

    Each timestamp points to the one that would write next. Every iteration doubles the distance
    the pointers cover, so a chain of a thousand writes takes ten iterations.
    """
    key_columns = ["cache_key", "written_at"]
    expiries = miss_times.withColumn("moment", F.col("written_at") + ttl)
    timeline = expiries.unionByName(
        miss_times.toDF("cache_key", "moment"), allowMissingColumns=True
    )
    is_request = F.isnull("written_at")
    with_next_request = add_next_occurrence_time(
        timeline,
        ["cache_key"],
        "moment",
        is_request,
        "next_at",
        ~is_request,
        HOT_KEY_BUCKET_SECONDS,
    )
    pointers = materialize(with_next_request.select(*key_columns, "next_at").dropna())
    writes = miss_times.groupBy("cache_key").agg(
        F.min("written_at").alias("written_at")
    )
    while not pointers.isEmpty():
        next_writes = writes.join(pointers, key_columns).select("cache_key", "next_at")
        writes = materialize(writes.union(next_writes))
        next_pointers = pointers.toDF("cache_key", "next_at", "after_next")
        two_hop_pointers = pointers.join(next_pointers, ["cache_key", "next_at"])
        pointers = materialize(
            two_hop_pointers.selectExpr(*key_columns, "after_next AS next_at")
        )
    return writes
