"""Tests that multi-index deduplication has high recall and no false positives vs. brute force."""

from collections import Counter

import numpy as np
import pytest

from shelfrank.llm import embedding_dedup, queries
from shelfrank.llm.embedding_dedup import find_near_duplicates, measure_recall
from shelfrank.llm.multi_index import MultiIndex
from tests.llm.corpus import find_connected_components
from tests.tables import assert_same_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, label int"


def unit(vectors):
    vectors = np.asarray(vectors, np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def groups(sizes, noise, width=32):
    rng = np.random.default_rng(len(sizes))
    centroids = np.repeat(unit(rng.standard_normal((len(sizes), width))), sizes, axis=0)
    return (centroids + noise * unit(rng.standard_normal(centroids.shape))).astype(
        np.float32
    )


def table(spark, vectors, labels):
    rows = list(zip(range(len(vectors)), vectors.tolist(), map(int, labels)))
    return spark.createDataFrame(rows, EMBEDDING_SCHEMA)


def all_pairs(vectors, labels):
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.93) & (labels[:, None] == labels)
    edges = np.argwhere(np.triu(adjacency, 1)).tolist()
    components = find_connected_components(range(len(vectors)), edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (n, degrees[n], components[n], components[n] == n) for n in range(len(vectors))
    ]


def test_cells_are_visited_in_order_of_distance():
    vectors = unit(groups([1] * 300, 0))
    index = MultiIndex.fit(vectors, 6, 0.93, 0.9)
    centroids = np.array(
        [np.append(a, b) for a in index.codebooks[0] for b in index.codebooks[1]]
    )

    visited = np.stack(list(index.traverse(vectors)), axis=1)

    assert np.array_equal(
        visited, np.linalg.norm(vectors[:, None] - centroids, axis=2).argsort(axis=1)
    )
    assert 1 < index.visits < 12


def test_pairs_near_threshold_reach_target_recall(spark):
    vectors = groups([4] * 1000, noise=0.27, width=64)
    labels = np.zeros(len(vectors), int)
    embeddings = table(spark, vectors, labels)
    true_counts = np.array([row[1] for row in all_pairs(vectors, labels)])

    result = find_near_duplicates(
        embeddings, target_recall=0.95, sample_rows=2000, cell_rows=16
    )

    counts = np.array([row.n_links for row in result.orderBy("vec_id").collect()])
    assert (counts <= true_counts).all() and 0.93 < counts.sum() / true_counts.sum() < 1
    recall = measure_recall(embeddings, result, query_every=5, stripe_rows=500)
    assert recall == pytest.approx(counts[::5].sum() / true_counts[::5].sum())


def test_counts_each_edge_once_across_duplicates_cores_and_stripes(spark):
    vectors = np.concatenate(
        [groups([150, 3, 2, 1], 0.02), groups([60, 1, 1, 1], 0.22)]
    )
    vectors = np.concatenate([vectors, vectors[::7], 3 * vectors[::11]])
    labels = np.arange(len(vectors)) % 2

    result = find_near_duplicates(
        table(spark, vectors, labels), target_recall=1, stripe_rows=16
    )

    assert_same_rows(result, all_pairs(vectors, labels))


def test_skips_pairwise_comparison_in_core_of_large_cluster(spark, monkeypatch):
    rows_in_tiles = spark.sparkContext.accumulator(0)
    verify_tiles = embedding_dedup._verify_tiles

    def verify_tiles_spy(threshold, batches):
        return verify_tiles(
            threshold, (rows_in_tiles.add(batch.num_rows) or batch for batch in batches)
        )

    monkeypatch.setattr(embedding_dedup, "_verify_tiles", verify_tiles_spy)

    result = find_near_duplicates(
        table(spark, groups([900], 0.05), [1] * 900), stripe_rows=50
    )

    assert {(row.n_links, row.component_id) for row in result.collect()} == {(899, 0)}
    assert rows_in_tiles.value == 0


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [3e38, 1e37], 1),
        (3, [1e-44, 0.0], 1),
    ]
    rows += [(4, [1.0, 0.0, 0.0], 1), (5, [1.0, 0.0], 2), (None, [1.0, 0.0], 1)]
    rows += [(6, [1.0, 0.0], None), (7, [1.0, 0.0], None), (8, [2.0], 1), (9, [5.0], 1)]
    embeddings = spark.createDataFrame(rows, EMBEDDING_SCHEMA).selectExpr(
        "*", "0 AS kept", "0 AS id"
    )

    result = find_near_duplicates(embeddings)

    duplicates = [(1, 3, 1, True), (1, 3, 1, True), (2, 3, 1, False), (3, 3, 1, False)]
    singletons = [(n, 0, n, True) for n in [4, 5, 6, 7, None, *range(10, 22)]]
    assert_same_rows(
        result, [*duplicates, (8, 1, 8, True), (9, 1, 8, False), *singletons]
    )


def test_empty_input_returns_empty_result(spark):
    assert (
        find_near_duplicates(spark.createDataFrame([], EMBEDDING_SCHEMA)).collect()
        == []
    )


def test_query_matches_brute_force(spark, medium_shop):
    rows = (
        spark.read.parquet(f"{medium_shop}/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    expected = all_pairs(
        [row.embedding for row in rows], np.array([row.label for row in rows])
    )

    assert_same_rows(queries.near_duplicate_vectors(spark, medium_shop), expected)
