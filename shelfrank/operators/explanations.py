"""Explain each recommendation by the history item that contributes most to its score.

Follows Hu, Koren and Volinsky, "Collaborative Filtering for Implicit Feedback Datasets" (2008): a
visitor's least-squares vector is linear in their history, so the score of item i is a sum over the
history items j of c_j * y_i' A^-1 y_j, where A is the visitor's normal-equation matrix.

Histories and recommendations are hash-partitioned by visitor into bounded blocks, without their
vectors. Each item vector is sent once per block, however many of the block's visitors need it.

Most histories fit in one block, which computes A locally. Very long ones (e.g. crawlers) are split
into slices: their partial updates to A are summed first, then each slice is searched independently.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.scoring import ROUNDING_SCALE
from shelfrank.functions.vectors import binary_to_array, unpack_lists
from shelfrank.operators.als import DEFAULT_REGULARIZATION
from shelfrank.operators.gram import gram_matrix
from shelfrank.operators.shuffles import materialize_lookup_table
from shelfrank.operators.splits import filter_known_pairs
from shelfrank.schemas import PAIR_KEY, Factors
from shelfrank.session import run_concurrently
from shelfrank.sources.scratch import scratch_table

ITEMS_PER_SLICE = 20_000
ROWS_PER_BLOCK = 500_000

_RECOMMENDATION_COLUMNS = ["visitor_id", "item_rank", "item_id"]
_EXPLANATION_SCHEMA = (
    "because_item_id bigint, contribution double, total_contribution double"
)


def explain_recommendations(
    recommendations: DataFrame,
    scores: DataFrame,
    model: Factors,
    regularization: float = DEFAULT_REGULARIZATION,
    items_per_slice: int = ITEMS_PER_SLICE,
) -> DataFrame:
    """Add ``because_item_id``, ``contribution`` and ``total_contribution`` to each recommendation.

    Contributions are compared at nine decimals, with ties broken by the lower item id. All three
    columns are null for visitors with no history.
    """
    spark = recommendations.sparkSession
    vectors = model.items.select("item_id", "factors")
    positive_scores = scores.filter("score > 0").select(*PAIR_KEY, "score")
    recommendations, history, gram = run_concurrently(
        spark,
        partial(scratch_table, recommendations.select(*_RECOMMENDATION_COLUMNS)),
        lambda: scratch_table(filter_known_pairs(positive_scores, *model)),
        lambda: gram_matrix(vectors),
    )
    required_slices = F.ceil(F.count("*") / items_per_slice).alias("slices")
    hot_visitors = materialize_lookup_table(
        history.groupBy("visitor_id").agg(required_slices).filter("slices > 1")
    )
    entries = history.unionByName(recommendations, allowMissingColumns=True)
    num_blocks = max(
        math.ceil(entries.count() / ROWS_PER_BLOCK),
        spark.sparkContext.defaultParallelism,
    )
    apply_in_blocks = partial(_apply_in_blocks, vectors, num_blocks)
    explain = partial(_explain_block, gram + regularization * np.eye(len(gram)))
    schema = f"{entries.select(*_RECOMMENDATION_COLUMNS).schema.toNullable().toDDL()}, {_EXPLANATION_SCHEMA}"

    unsliced_entries = entries.join(hot_visitors, "visitor_id", "left_anti").withColumn(
        "slice", F.lit(0)
    )
    explained = apply_in_blocks(unsliced_entries, explain, schema)
    if hot_visitors.isEmpty():
        return explained

    slice_count = F.least("slices", F.lit(num_blocks))
    slice_id = F.pmod(F.xxhash64("item_id"), slice_count)
    sliced_history = history.join(hot_visitors, "visitor_id").withColumn(
        "slice", slice_id
    )
    partial_updates = apply_in_blocks(
        sliced_history,
        _compute_partial_gram_updates,
        "visitor_id bigint, surplus binary",
    )
    gram_updates = scratch_table(
        partial_updates.groupBy("visitor_id").applyInArrow(
            _sum_gram_updates, partial_updates.schema
        )
    )
    queries = recommendations.unionByName(gram_updates, allowMissingColumns=True).join(
        hot_visitors, "visitor_id"
    )
    queries = queries.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), slice_count - 1))
    )
    slice_results = apply_in_blocks(
        sliced_history.unionByName(queries, allowMissingColumns=True), explain, schema
    )
    sort_key = (
        f"(0 - rint(contribution * {ROUNDING_SCALE}D), because_item_id, contribution)"
    )
    top_contributor = f"min(IF(because_item_id IS NULL, NULL, {sort_key}))"
    merged = slice_results.groupBy(*_RECOMMENDATION_COLUMNS).agg(
        F.expr(f"{top_contributor}.because_item_id AS because_item_id"),
        F.expr(f"{top_contributor}.contribution AS contribution"),
        F.sum("total_contribution").alias("total_contribution"),
    )
    return explained.unionByName(merged)


class _VisitorBlock:
    """Rows for a block of visitors. History rows have a ``score``; recommendation rows do not."""

    def __init__(self, entries: pa.Table, items: pa.Table):
        values, lengths = unpack_lists(items["factors"])
        self._vectors = values.reshape(len(lengths), lengths.max(initial=0))
        self.entries = entries.append_column(
            "row", pc.index_in(entries["item_id"], items["id"])
        )
        history = self.entries.select([*PAIR_KEY, "score", "row"]).drop_null()
        history = history.sort_by([(name, "ascending") for name in PAIR_KEY])
        visitor_ids, *self._history = (column.to_numpy() for column in history.columns)
        self.visitors = _find_group_slices(visitor_ids)

    def vectors(self, row_indices: np.ndarray) -> np.ndarray:
        """Return the item vectors at the given ``row`` indices, as float64."""
        return self._vectors[row_indices].astype(np.float64)

    def history(self, visitor_id: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ids, scores and vectors of a visitor's items in this block, sorted by id."""
        item_ids, scores, row_indices = (
            column[self.visitors[visitor_id]] for column in self._history
        )
        return item_ids, scores, self.vectors(row_indices)


def _apply_in_blocks(
    vectors: DataFrame,
    count: int,
    entries: DataFrame,
    work: Callable[[_VisitorBlock], pa.Table],
    schema: str,
) -> DataFrame:
    """Partition entries into ``count`` blocks by visitor and ``slice``; apply ``work`` to each."""

    def process_block(block_entries: pa.Table, items: pa.Table) -> pa.Table:
        return work(_VisitorBlock(block_entries, items))

    block = F.expr(f"int(pmod(bigint(hash(visitor_id)) + slice, {count}))")
    assigned_entries = entries.withColumn("block", block).drop("slice", "slices")
    block_vectors = (
        assigned_entries.select("block", "item_id").distinct().join(vectors, "item_id")
    )
    block_vectors = block_vectors.selectExpr(
        "block AS own_block", "item_id AS id", "factors"
    )
    grouped_entries = assigned_entries.repartitionById(count, "block").groupBy("block")
    grouped_vectors = block_vectors.repartitionById(count, "own_block").groupBy(
        "own_block"
    )
    return grouped_entries.cogroup(grouped_vectors).applyInArrow(process_block, schema)


def _find_group_slices(sorted_keys: np.ndarray) -> dict[int, slice]:
    """Map each distinct value of a sorted array to the slice it occupies."""
    values, starts, counts = np.unique(
        sorted_keys, return_index=True, return_counts=True
    )
    return dict(
        zip(values.tolist(), map(slice, starts.tolist(), (starts + counts).tolist()))
    )


def _compute_gram_update(scores: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return Y' (C - I) Y, the history's update to A beyond every item's baseline weight of 1."""
    return (vectors.T * (scores - 1)) @ vectors


def _compute_partial_gram_updates(block: _VisitorBlock) -> pa.Table:
    parts = [
        _compute_gram_update(*block.history(visitor_id)[1:]).tobytes()
        for visitor_id in block.visitors
    ]
    return pa.table({"visitor_id": list(block.visitors), "surplus": parts})


def _sum_gram_updates(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0.0
    for batch in parts:
        total += (
            binary_to_array(batch["surplus"], np.float64)
            .reshape(batch.num_rows, -1)
            .sum(axis=0)
        )
    yield pa.record_batch(
        {"visitor_id": batch["visitor_id"][:1], "surplus": [total.tobytes()]}
    )


def _explain_block(base: np.ndarray, block: _VisitorBlock) -> pa.Table:
    recommendations, gram_updates = (
        block.entries.filter(pc.is_null(block.entries["score"])),
        {},
    )
    if "surplus" in recommendations.column_names:
        serialized_updates = (
            recommendations.select(["visitor_id", "surplus"]).drop_null().to_pydict()
        )
        gram_updates = dict(
            zip(
                serialized_updates["visitor_id"],
                map(np.frombuffer, serialized_updates["surplus"]),
            )
        )
        recommendations = recommendations.filter(pc.is_null(recommendations["surplus"]))
    queries = recommendations.select(["visitor_id", "row"]).append_column(
        "place", [np.arange(len(recommendations))]
    )
    queries = queries.drop_null().sort_by("visitor_id")
    visitor_ids, row_indices, positions = (
        column.to_numpy() for column in queries.columns
    )
    top_item_ids = np.zeros(len(recommendations), np.int64)
    null_mask = np.ones(len(recommendations), bool)
    top_contributions, totals = np.zeros((2, len(recommendations)))
    for visitor_id, visitor_slice in _find_group_slices(visitor_ids).items():
        if visitor_id not in block.visitors:
            continue
        item_ids, scores, vectors = block.history(visitor_id)
        gram_update = (
            gram_updates[visitor_id]
            if visitor_id in gram_updates
            else _compute_gram_update(scores, vectors)
        )
        solution = np.linalg.solve(
            base + gram_update.reshape(base.shape),
            block.vectors(row_indices[visitor_slice]).T,
        )
        contributions = scores[:, None] * (vectors @ solution)
        top_idx = np.rint(contributions * ROUNDING_SCALE).argmax(axis=0)
        out_idx = positions[visitor_slice]
        top_item_ids[out_idx], top_contributions[out_idx] = (
            item_ids[top_idx],
            contributions[top_idx, np.arange(len(out_idx))],
        )
        totals[out_idx], null_mask[out_idx] = contributions.sum(axis=0), False
    results = {
        "because_item_id": top_item_ids,
        "contribution": top_contributions,
        "total_contribution": totals,
    }
    columns = {
        name: pa.array(values, mask=null_mask) for name, values in results.items()
    }
    return pa.table(
        {**{name: recommendations[name] for name in _RECOMMENDATION_COLUMNS}, **columns}
    )
