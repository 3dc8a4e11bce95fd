"""Compute connected components, both locally within a task and across a DataFrame of edges."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.sources.scratch import Materializer

# The summary that a task emits for each linked ``node`` instead of the full edge list.
LINK_SUMMARY_SCHEMA = "node long, id long, root long, n_links long"
_SUMMARY_COLUMNS = ["node", "id", "root", "n_links"]


def summarize_links(
    table: pa.Table, left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> pa.RecordBatch:
    """Reduce the adjacency matrix between ``left`` and ``right`` rows to one row per linked node.

    ``table`` has columns ``node``, ``id`` and ``copies``. ``root`` is the smallest reachable id, so
    the (id, root) edges give the same components as the full matrix. ``n_links`` is the sum of
    ``copies`` over the node's neighbors. The edge list is never materialized: in each iteration,
    every row follows a single edge out of its current component.
    """
    nodes, ids, copies = (table[name].to_numpy() for name in ("node", "id", "copies"))
    degrees = np.zeros(len(ids), np.int64)
    degrees[left] += np.einsum("ij,j->i", adjacency, copies[right])
    degrees[right] += np.einsum("ij,i->j", adjacency, copies[left])
    unique_ids, inverse = np.unique(ids, return_inverse=True)
    roots = np.arange(len(unique_ids))
    left_roots = inverse[left]
    right_roots = inverse[right]
    while (adjacency := adjacency & (left_roots[:, None] != right_roots)).any():
        left_mask = adjacency.any(axis=1)
        right_mask = adjacency.any(axis=0)
        src = np.append(left_roots[left_mask], right_roots[right_mask])
        dst = np.append(
            right_roots[adjacency.argmax(axis=1)[left_mask]],
            left_roots[adjacency.argmax(axis=0)[right_mask]],
        )
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        left_roots = roots[left_roots]
        right_roots = roots[right_roots]
    columns = [nodes, ids, unique_ids[roots[inverse]], degrees]
    return pa.record_batch(
        [column[degrees > 0] for column in columns], _SUMMARY_COLUMNS
    )


def connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Map ids to the smallest id in their component, omitting that smallest id itself.

    ``edges`` has columns ``id`` and ``root``. Each iteration points every id at its smallest
    neighbor, resolves the resulting chains by pointer jumping, and contracts the edges. Every two
    iterations at least halve the number of ids. Neighbors are only aggregated, never collected,
    so an id may have any degree.
    """
    components = None
    edges = materialize(_drop_self_loops(edges))
    while components is None or not edges.isEmpty():
        parents = materialize(edges.groupBy("id").agg(F.min("root").alias("root")))
        while not parents.join(
            parents.selectExpr("id AS root"), "root", "semi"
        ).isEmpty():
            parents = materialize(_remap_ids(parents, "root", parents))
        components = (
            parents
            if components is None
            else _remap_ids(components, "root", parents).union(parents)
        )
        edges = materialize(
            _drop_self_loops(
                _remap_ids(_remap_ids(edges, "id", parents), "root", parents)
            )
        )
    return components.withColumnRenamed("root", "component_id")


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("id", "root").alias("id"), F.least("id", "root").alias(
        "root"
    )
    return edges.filter("id != root").select(*endpoints).distinct()


def _remap_ids(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the ids in ``column`` using ``mapping``, leaving unmapped ids unchanged."""
    joined = df.join(mapping.toDF(column, "moved_to"), column, "left")
    return joined.withColumn(column, F.coalesce("moved_to", column)).select(
        "id", "root"
    )
