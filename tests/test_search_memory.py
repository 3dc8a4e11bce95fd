"""Peak memory stays low when searching a full shard, even if most candidates tie."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.functions.scoring import (
    COSINE,
    DOT,
    best_candidates,
    build_shard,
    count_ahead,
)
from shelfrank.functions.vectors import from_matrix
from shelfrank.operators.catalogue import Catalogue
from shelfrank.operators.tiles import make_ranking_search, search_in_portions


def measure_peak_memory_mb(func, *args):
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


@pytest.fixture(scope="module")
def vectors():
    """Return integer-valued vectors (exact scores in any summation order), 25% duplicates."""
    matrix = np.random.default_rng(0).integers(-9, 10, (80_000, 50)).astype(np.float32)
    matrix[::4] = matrix[0]
    return matrix


@pytest.fixture(scope="module")
def candidates(vectors):
    return pa.table(
        {"candidate_id": np.arange(len(vectors)), "factors": from_matrix(vectors)}
    )


def test_full_ranking_keeps_one_score_block_in_memory(vectors, candidates):
    scores = np.float64(vectors[:130] @ vectors.T)
    target_ids = [5, 40_000]
    excluded_ids = [1, 79_999]
    query_data = {
        "query_id": range(130),
        "factors": from_matrix(vectors[:130]),
        "target_ids": [target_ids] * 130,
        "target_scores": from_matrix(scores[:, target_ids]),
        "excluded": [excluded_ids] * 130,
    }

    result, peak_mb = measure_peak_memory_mb(
        count_ahead, build_shard(candidates, DOT), pa.table(query_data)
    )

    scores[:, excluded_ids] = -np.inf
    ranks = np.argsort(np.argsort(-scores, axis=1, kind="stable"), axis=1)
    assert result["ahead"].to_pylist() == ranks[:, target_ids].ravel().tolist()
    assert peak_mb < 20


def test_top_k_excludes_candidates_below_score_threshold(vectors, candidates):
    scores = np.float64(vectors[:130] @ vectors.T)
    top_ids = np.argsort(-scores, axis=1, kind="stable")[:, :10]
    thresholds = [row[ids[i % 10]] for i, (row, ids) in enumerate(zip(scores, top_ids))]
    queries = pa.table(
        {"factors": from_matrix(vectors[:130]), "depth": [10] * 130, "bar": thresholds}
    )

    result, peak_mb = measure_peak_memory_mb(
        best_candidates, build_shard(candidates, DOT), queries
    )

    actual_ids = [
        [entry["candidate_id"] for entry in entries] for entries in result.to_pylist()
    ]
    assert actual_ids == [
        ids[row[ids] >= threshold].tolist()
        for row, ids, threshold in zip(scores, top_ids, thresholds)
    ]
    assert peak_mb < 20


def test_build_shard_avoids_extra_copy_of_vectors(vectors, candidates):
    shard, peak_mb = measure_peak_memory_mb(build_shard, candidates, DOT)

    assert np.array_equal(shard.exact, vectors[shard.ids])
    assert shard.earlier_copies[shard.by_id[::4]].tolist() == list(range(20_000))
    assert peak_mb < 65


def test_full_tile_is_searched_in_chunks(vectors, candidates):
    shard = build_shard(candidates[:300], DOT)
    search = make_ranking_search("depth")
    query_data = {"query_id": range(50_000), "factors": from_matrix(vectors[:50_000])}
    queries = pa.table({**query_data, "depth": [3] * 50_000})

    result, peak_mb = measure_peak_memory_mb(search_in_portions, search, shard, queries)

    assert result.equals(pa.table(search(shard, queries)))
    assert peak_mb < 10


@pytest.mark.parametrize("measure", [DOT, COSINE])
def test_mixed_depth_queries_keep_one_score_block_in_memory(
    vectors, candidates, measure
):
    depths = [20] * 130 + [1, 5, 100, 700]
    excluded_ids = [0, 9_000, 79_999]
    query_data = {
        "factors": from_matrix(vectors[:134]),
        "depth": depths,
        "excluded": [excluded_ids] * 134,
    }

    result, peak_mb = measure_peak_memory_mb(
        best_candidates, build_shard(candidates, measure), pa.table(query_data)
    )

    matrix = np.float64(vectors)
    if measure.normalized:
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    scores = (matrix[:134] @ matrix.T).round(9)
    scores[:, excluded_ids] = -np.inf
    ranked_ids = np.argsort(-scores, axis=1, kind="stable")
    actual_ids = [
        [entry["candidate_id"] for entry in entries] for entries in result.to_pylist()
    ]
    assert actual_ids == [
        ids[:depth].tolist() for ids, depth in zip(ranked_ids, depths)
    ]
    assert peak_mb < 30


def test_ties_between_distinct_vectors_are_resolved_in_chunks(vectors):
    scaled_vectors = vectors.copy()
    scaled_vectors[::4] *= np.random.default_rng(1).uniform(0.5, 2, (20_000, 1))
    table = pa.table(
        {
            "candidate_id": np.arange(len(vectors)),
            "factors": from_matrix(scaled_vectors),
        }
    )
    query_data = {
        "factors": from_matrix(scaled_vectors[:520:4]),
        "depth": [10] * 130,
        "excluded": [[0]] * 130,
    }

    result, peak_mb = measure_peak_memory_mb(
        best_candidates, build_shard(table, COSINE), pa.table(query_data)
    )

    actual_ids = [
        [entry["candidate_id"] for entry in entries] for entries in result.to_pylist()
    ]
    assert actual_ids == [list(range(4, 44, 4))] * 130
    assert peak_mb < 40


def test_float32_candidates_are_not_upcast_and_match_float64_scores():
    matrix = np.random.default_rng(2).normal(size=(80_000, 50)).astype(np.float32)
    queries = pa.table({"factors": from_matrix(matrix[:130]), "depth": [20] * 130})

    float32_shard, float64_shard = (
        build_shard(
            pa.table({"candidate_id": range(80_000), "factors": from_matrix(factors)}),
            DOT,
        )
        for factors in (matrix, np.float64(matrix))
    )

    assert best_candidates(float32_shard, queries).equals(
        best_candidates(float64_shard, queries)
    )
    assert sum(np.asarray(field).nbytes for field in float32_shard) < 36e6


def test_large_depth_queries_are_searched_in_small_chunks(vectors, candidates):
    shard = build_shard(candidates[:1000], DOT)
    search = make_ranking_search("depth")
    query_data = {"query_id": range(900), "factors": from_matrix(vectors[:900])}
    queries = pa.table({**query_data, "depth": [3, 700, 2**31 - 1] * 300})

    result, peak_mb = measure_peak_memory_mb(search_in_portions, search, shard, queries)

    assert result.equals(pa.table(search(shard, queries)))
    assert search_in_portions(search, shard, queries[:0]).equals(result[:0])
    assert peak_mb < 25


def test_broadcast_shard_receives_large_depth_queries_in_small_chunks(spark):
    items = spark.range(4000).selectExpr("id AS item_id", "array(float(id)) AS factors")
    queries = items.selectExpr("item_id AS query_id", "factors", "1000 AS depth")

    def count_requested_entries(shard, query_chunk):
        return pa.record_batch({"entries": [sum(query_chunk["depth"].to_pylist())]})

    result = Catalogue(items, "item_id")._search_first(
        queries, None, count_requested_entries, "entries bigint"
    )

    entry_counts = [row.entries for row in result.collect()]
    assert sum(entry_counts) == 4000 * 1000
    assert max(entry_counts) <= 100_000
