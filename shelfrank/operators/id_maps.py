"""Mappings between 64-bit ids and dense codes (the row indices of a model or matrix)."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.feedback import all_not_null
from shelfrank.operators.ordering import with_global_index
from shelfrank.operators.shuffles import broadcast_if_small
from shelfrank.schemas import ENTITIES, PAIR_KEY, Entity, Factors
from shelfrank.session import run_concurrently


def assign_codes(rows: DataFrame, entity: Entity, first_code: int = 0) -> DataFrame:
    """Assign consecutive codes in ascending id order. The ids in ``rows`` must be unique."""
    indexed = with_global_index(rows, [entity.id], entity.code)
    other_columns = [name for name in rows.columns if name != entity.id]
    return indexed.select(
        entity.id, (F.col(entity.code) + first_code).alias(entity.code), *other_columns
    )


def with_codes(model: Factors) -> Factors:
    """Build factor tables for a new model by assigning codes to its visitor and item vectors."""
    tasks = (
        partial(assign_codes, rows, entity) for rows, entity in zip(model, ENTITIES)
    )
    return Factors(*run_concurrently(model.items.sparkSession, *tasks))


def assign_next_codes(
    rows: DataFrame, existing: DataFrame, entity: Entity
) -> DataFrame:
    """Assign codes starting after the maximum code in ``existing``."""
    max_code = existing.agg(F.max(entity.code)).first()[0]
    return assign_codes(rows, entity, 0 if max_code is None else max_code + 1)


def find_unmapped_ids(
    events: DataFrame, existing: DataFrame, entity: Entity
) -> DataFrame:
    """Return the distinct non-null ids in ``events`` that are missing from ``existing``."""
    ids = events.filter(all_not_null(entity.id)).select(entity.id).distinct()
    return ids.join(existing, entity.id, "left_anti")


def upsert_rows(existing: DataFrame, updates: DataFrame, entity: Entity) -> DataFrame:
    """Upsert ``updates`` into ``existing`` by id. Small updates are broadcast to avoid a shuffle."""
    unchanged = existing.join(
        broadcast_if_small(updates.select(entity.id)), entity.id, "left_anti"
    )
    return unchanged.unionByName(updates)


def encode_pairs(
    pairs: DataFrame, visitor_map: DataFrame, item_map: DataFrame
) -> DataFrame:
    """Replace visitor and item ids with their codes. Pairs with an unmapped id are dropped."""
    return (
        pairs.join(visitor_map, "visitor_id").join(item_map, "item_id").drop(*PAIR_KEY)
    )


def decode_pairs(
    encoded_pairs: DataFrame, visitor_map: DataFrame, item_map: DataFrame
) -> DataFrame:
    """Add the original ids to rows keyed by visitor and item code."""
    return encoded_pairs.join(visitor_map, "visitor_code").join(item_map, "item_code")
