"""Exact co-purchase counts for orders of any size.

An order of m items yields m * (m - 1) pairs, so pairs are only enumerated for small orders. Large
orders contribute only the few pairs that can reach the top n; see ``_LargeOrderCooccurrence``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.feedback import TRANSACTION, is_event_type, all_not_null
from shelfrank.operators.ordering import top_n_per_group, with_global_index
from shelfrank.operators.shuffles import materialize_lookup_table
from shelfrank.session import get_compute_parallelism
from shelfrank.sources.scratch import materialize

SMALL_ORDER = 100
STRIPE_FAMILIES = 1024


def rank_co_purchased_items(
    events: DataFrame, n: int, max_small_order_size: int = SMALL_ORDER
) -> DataFrame:
    """For each item, rank the ``n`` other items that share the most orders with it.

    ``max_small_order_size`` only selects the counting strategy; it does not affect the result.
    """
    purchases = events.filter(
        is_event_type(TRANSACTION) & all_not_null("item_id", "transaction_id")
    )
    order_lines = materialize(purchases.select("transaction_id", "item_id").distinct())
    order_sizes = order_lines.groupBy("transaction_id").agg(
        F.count("*").alias("order_size")
    )
    large_orders = order_sizes.filter(F.col("order_size") > max_small_order_size)
    if large_orders.isEmpty():
        pair_counts = _count_pairs(order_lines)
    else:
        large_orders = materialize_lookup_table(large_orders)
        small_order_counts = _count_pairs(
            order_lines.join(large_orders, "transaction_id", "left_anti")
        )
        pair_counts = _LargeOrderCooccurrence(
            order_lines.join(large_orders, "transaction_id"), n + 1
        ).add_to(small_order_counts)
    sort_keys = [F.desc("shared_orders"), "other_item_id"]
    return (
        top_n_per_group(pair_counts, ["item_id"], sort_keys, n, "item_rank")
        .join(
            order_lines.groupBy("item_id").agg(F.count("*").alias("orders")), "item_id"
        )
        .selectExpr(
            "item_id",
            "item_rank",
            "other_item_id",
            "shared_orders",
            "shared_orders / orders AS order_share",
        )
    )


def _count_pairs(small_order_lines: DataFrame) -> DataFrame:
    baskets = small_order_lines.groupBy("transaction_id").agg(
        F.collect_list("item_id").alias("basket")
    )
    return (
        baskets.select(F.explode("basket").alias("item_id"), "basket")
        .select("item_id", F.explode("basket").alias("other_item_id"))
        .filter("item_id != other_item_id")
        .groupBy("item_id", "other_item_id")
        .agg(F.count("*").alias("shared_orders"))
    )


class _LargeOrderCooccurrence:
    """Counts item co-occurrences in large orders without enumerating each order's pairs.

    Items that appear in the same set of large orders, compared by a 128-bit hash of that set, form
    an equivalence class (``family``) identified by its lowest id. Members have identical counts and
    ties are broken by lower id, so a family's ``depth`` lowest ids represent the whole family.

    Families are partitioned into blocks (``stripe``). A task computes the co-occurrence matrix of
    two stripes, a tile, and emits only the top ``depth`` for each family. No tile is created for a
    family's largest order alone: families that co-occur only there all tie, so the lowest ids win.
    """

    def __init__(self, order_lines: DataFrame, depth: int):
        hash_halves = (
            F.bit_xor(F.xxhash64(F.lit(salt), "transaction_id")) for salt in (0, 1)
        )
        items = materialize(
            order_lines.groupBy("item_id").agg(
                F.concat_ws(":", *hash_halves).alias("orders"),
                F.count("*").alias("order_count"),
                F.expr(
                    "max((order_size, transaction_id)).transaction_id AS largest_order"
                ),
                F.expr(
                    "min((order_size, transaction_id)).transaction_id AS smallest_order"
                ),
            )
        )
        families = items.groupBy(*items.columns[1:]).agg(
            F.min("item_id").alias("family")
        )
        # These sort keys cluster the families of each order into few stripes.
        families = with_global_index(
            families, ["largest_order", "smallest_order", "family"], "place"
        )
        self._depth = depth
        self._members = materialize(
            items.join(families.select("orders", "family"), "orders").select(
                "item_id", "family", "order_count"
            )
        )
        self._lines = materialize(
            families.join(
                order_lines.withColumnRenamed("item_id", "family"), "family"
            ).selectExpr(
                "transaction_id",
                "family",
                "place",
                "transaction_id = largest_order AS is_largest",
            )
        )

    def add_to(self, small_order_counts: DataFrame) -> DataFrame:
        """Combine small-order and large-order counts for all pairs that can reach the top n.

        An item that shares no small order with a given item and is not among the top co-purchases
        of that item's family ranks below all of those, so the pair can be skipped.
        """
        large_order_counts = self._members.join(self._best_companions(), "family")
        large_order_counts = large_order_counts.filter(
            "item_id != other_item_id"
        ).select(small_order_counts.columns)
        small_order_counts = materialize(small_order_counts)
        pair_columns = ["item_id", "other_item_id"]
        partial_counts = small_order_counts.unionByName(
            self._shared_by(small_order_counts)
        )
        total_counts = partial_counts.groupBy(*pair_columns).agg(
            F.sum("shared_orders").alias("shared_orders")
        )
        counts = total_counts.unionByName(large_order_counts)
        return counts.groupBy(*pair_columns).agg(
            F.max("shared_orders").alias("shared_orders")
        )

    def _shared_by(self, pairs: DataFrame) -> DataFrame:
        """Return one row per large order shared by a pair, joining on its less frequent item first."""
        other_members = self._members.toDF(
            "other_item_id", "other_family", "other_count"
        )
        is_less_frequent = "order_count <= other_count"
        family_pairs = (
            pairs.join(self._members, "item_id")
            .join(other_members, "other_item_id")
            .selectExpr(
                "item_id",
                "other_item_id",
                f"IF({is_less_frequent}, family, other_family) AS family",
                f"IF({is_less_frequent}, other_family, family) AS other_family",
            )
        )
        other_lines = self._lines.selectExpr("transaction_id", "family AS other_family")
        shared_orders = family_pairs.join(self._lines, "family").join(
            other_lines, other_lines.columns, "left_semi"
        )
        return shared_orders.selectExpr(
            "item_id", "other_item_id", "1L AS shared_orders"
        )

    def _best_companions(self) -> DataFrame:
        """Return each family's top co-purchased items, counting only large orders."""
        lowest_id_families = top_n_per_group(
            self._lines, ["transaction_id"], ["family"], self._depth, "rank"
        )
        largest_order_pairs = (
            self._lines.filter("is_largest")
            .join(
                lowest_id_families.selectExpr(
                    "transaction_id", "family AS other_family"
                ),
                "transaction_id",
            )
            .selectExpr("family", "other_family", "1L AS shared_orders")
        )
        family_pairs = (
            self._best_in_tiles()
            .unionByName(largest_order_pairs)
            .groupBy("family", "other_family")
        )
        family_pairs = family_pairs.agg(F.max("shared_orders").alias("shared_orders"))
        lowest_id_members = top_n_per_group(
            self._members, ["family"], ["item_id"], self._depth, "rank"
        )
        items = lowest_id_members.selectExpr(
            "family AS other_family", "item_id AS other_item_id"
        )
        candidates = self._best(family_pairs, "other_family").join(
            items, "other_family"
        )
        return self._best(candidates, "other_item_id")

    def _best(self, counts: DataFrame, other: str) -> DataFrame:
        sort_keys = [F.desc("shared_orders"), other]
        return top_n_per_group(counts, ["family"], sort_keys, self._depth, "rank").drop(
            "rank"
        )

    def _best_in_tiles(self) -> DataFrame:
        """Compute each tile's top co-occurrences from the orders shared by its two stripes."""
        striped_lines = self._lines.selectExpr(
            "*", f"place DIV {STRIPE_FAMILIES} AS stripe"
        )
        family_slots = F.expr(
            f"collect_list((place % {STRIPE_FAMILIES} AS slot, family))"
        )
        left = striped_lines.groupBy("transaction_id", "stripe", "is_largest").agg(
            family_slots.alias("ours")
        )
        right = striped_lines.groupBy(
            "transaction_id", F.col("stripe").alias("other_stripe")
        )
        left = materialize(left)
        right = materialize(right.agg(family_slots.alias("theirs")))
        tile_keys = ["stripe", "other_stripe"]
        smaller_orders = left.filter("NOT is_largest").join(right, "transaction_id")
        largest_orders = (
            left.filter("is_largest")
            .join(
                materialize_lookup_table(smaller_orders.select(*tile_keys).distinct()),
                "stripe",
            )
            .join(right, ["transaction_id", "other_stripe"])
        )
        depth = self._depth

        def count_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield _count_tile_cooccurrences(STRIPE_FAMILIES, depth, batches)

        tile_inputs = smaller_orders.unionByName(largest_orders).repartition(
            get_compute_parallelism(left.sparkSession), *tile_keys
        )
        schema = "family bigint, other_family bigint, shared_orders bigint"
        return tile_inputs.groupBy(*tile_keys).applyInArrow(count_tile, schema)


def _count_tile_cooccurrences(
    size: int, depth: int, batches: Iterator[pa.RecordBatch]
) -> pa.RecordBatch:
    """Accumulate a tile's co-occurrence matrix batch by batch and return the top ``depth`` per row."""
    counts = np.zeros((size, size), np.int64)
    families = np.zeros((2, size), np.int64)
    for batch in batches:
        slots_by_axis = []
        for axis, column_name in enumerate(("ours", "theirs")):
            slots, family_ids = (
                field.to_numpy() for field in batch[column_name].flatten().flatten()
            )
            families[axis, slots] = family_ids
            slots_by_axis.append(
                np.split(
                    slots, batch[column_name].value_lengths().to_numpy().cumsum()[:-1]
                )
            )
        for rows, columns in zip(*slots_by_axis):
            counts[np.ix_(rows, columns)] += 1
    rows = np.flatnonzero(counts.any(axis=1))
    columns_by_id = np.argsort(families[1])
    top_columns = columns_by_id[
        np.argsort(-counts[np.ix_(rows, columns_by_id)], axis=1, kind="stable")[
            :, :depth
        ]
    ]
    rows = np.repeat(rows, top_columns.shape[1])
    top_columns = top_columns.ravel()
    columns = [families[0, rows], families[1, top_columns], counts[rows, top_columns]]
    top_pairs = pa.record_batch(columns, ["family", "other_family", "shared_orders"])
    return top_pairs.filter(columns[2] > 0)
