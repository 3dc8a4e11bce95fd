"""Broadcast and partitioning helpers for cases where Spark's default plan would cause skew."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.session import get_compute_parallelism
from shelfrank.sources.scratch import materialize

MAX_BROADCAST_ROWS = 1_000_000


def materialize_lookup_table(rows: DataFrame) -> DataFrame:
    """Materialize a narrow table and broadcast it if it has at most MAX_BROADCAST_ROWS rows.

    Spark overestimates the size of a small aggregate of a large table. It would shuffle the other
    side of a join, often on a low-cardinality key, before runtime statistics correct the estimate.
    """
    return broadcast_if_small(materialize(rows))


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Count a narrow, materialized table and broadcast it if it is within MAX_BROADCAST_ROWS."""
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= MAX_BROADCAST_ROWS
        else materialized_df
    )


def build_key_filter(
    batch_df: DataFrame, *keys: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that applies a null-safe semi join against ``batch_df`` on ``keys``.

    When the keys are few enough to broadcast, a large history table is filtered before any shuffle,
    so the shuffle size scales with the batch.
    """
    renamed_keys = batch_df.selectExpr(*(f"{key} AS wanted_{key}" for key in keys))
    batch_keys = materialize_lookup_table(renamed_keys.distinct())
    join_condition = F.expr(" AND ".join(f"{key} <=> wanted_{key}" for key in keys))
    return lambda rows: rows.join(batch_keys, join_condition, "left_semi")


def distinct_keys_for_skew_join(rows: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct ``keys``, for joining with a table that may be skewed on them.

    Spark splits a skewed key only if it shuffles both sides for the join itself. After a plain
    ``distinct`` it would reuse that side's partitioning, so the keys are grouped with their hash.
    """
    return rows.select(*keys, F.xxhash64(*keys)).distinct().select(*keys)


def repartition_evenly(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows evenly across all tasks by a hash of nearly unique ``keys``.

    Repartitioning by the keys themselves is not enough. Spark skips that shuffle after a join on
    them, and if the join then becomes a broadcast join, all rows stay in the few input partitions.
    """
    return rows.repartition(
        get_compute_parallelism(rows.sparkSession), F.xxhash64(*keys)
    )
