"""Tests that the Jaccard similarity join exactly matches a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfrank.llm import jaccard, queries
from shelfrank.llm.components import connected_components
from shelfrank.llm.incidence import count_overlaps
from shelfrank.llm.jaccard import drop_near_duplicates, jaccard_join
from shelfrank.llm.queries_sql import NEAR_DUPLICATE_CLASSES
from shelfrank.sources.scratch import workspace
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    prose,
    find_connected_components,
)
from tests.tables import assert_same_rows, run_sql


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + width])
        for n in range(max(1, len(words) - width + 1))
        if words
    }


def all_pairs(texts, width, threshold):
    shingle_sets = [shingles(text, width) for text in texts]
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2)
        if set_a and len(set_a & set_b) >= Fraction(str(threshold)) * len(set_a | set_b)
    ]
    components = find_connected_components(range(len(texts)), edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (n, len(shingle_set), components[n], degrees[n])
        for n, shingle_set in enumerate(shingle_sets)
    ]


def make_near_duplicate_texts():
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "two  words", "É", "é"]
    for seed, (n_words, size) in enumerate(
        [(12, 6), (35, 12), (66, 12), (128, 60), (900, 5)]
    ):
        original = prose(seed, n_words)
        texts += [
            apply_random_edits(original, n, rng.randint(0, 1 + n_words // 25))
            for n in range(size)
        ]
    revision = prose(9, 100)
    texts += [revision := apply_random_edits(revision, n, 1) for n in range(25)]
    texts += [
        prose(50, 60) + " " + prose(100 + n, rng.randint(1, 40)) for n in range(25)
    ]
    texts += [" ".join(rng.choices("abc", k=rng.randint(3, 40))) for _ in range(30)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "width, threshold, stripe_rows", [(3, 0.9, 1500), (5, 0.8, 8), (1, 0.5, 20)]
)
def test_join_matches_brute_force(spark, width, threshold, stripe_rows):
    texts = make_near_duplicate_texts()

    result = jaccard_join(
        documents(spark, texts), width, threshold, stripe_rows=stripe_rows
    )

    assert_same_rows(result.drop("tag"), all_pairs(texts, width, threshold))


def test_large_block_pivots_preserve_components(spark):
    texts = make_near_duplicate_texts()

    result = jaccard_join(
        documents(spark, texts), 3, 0.9, count_links=False, stripe_rows=4
    )

    assert_same_rows(result.drop("tag"), [row[:3] for row in all_pairs(texts, 3, 0.9)])


@pytest.fixture
def rows_in_tiles(spark, monkeypatch):
    row_count = spark.sparkContext.accumulator(0)
    multiply_tiles = jaccard._multiply_tiles

    def multiply_tiles_spy(bound, batches):
        return multiply_tiles(
            bound, (row_count.add(batch.num_rows) or batch for batch in batches)
        )

    monkeypatch.setattr(jaccard, "_multiply_tiles", multiply_tiles_spy)
    return row_count


def test_concatenated_documents_are_not_compared_once_per_shared_passage(
    spark, rows_in_tiles
):
    passages = [prose(n, 30) for n in range(300)]
    texts = [*passages, " ".join(passages), " ".join(passages[1:])]

    result = jaccard_join(documents(spark, texts))

    assert_same_rows(
        result.filter("n_links > 0").select("component_id"), [(300,), (300,)]
    )
    assert rows_in_tiles.value <= 4


def test_skips_pairwise_comparison_in_large_near_duplicate_cluster(
    spark, rows_in_tiles
):
    texts = [f"{prose(1, 200)} ending{n}" for n in range(600)]

    result = jaccard_join(documents(spark, texts), count_links=False, stripe_rows=20)

    assert {row.component_id for row in result.collect()} == {0}
    assert rows_in_tiles.value == 0


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(22)]
    texts = [" ".join(words), " ".join(words[:20]), " ".join(words[3:])]

    result = jaccard_join(documents(spark, texts), 3, 0.9)

    assert_same_rows(result.drop("tag"), [(0, 20, 0, 1), (1, 18, 0, 1), (2, 17, 2, 0)])


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    long_text = prose(1, 150_000)
    short_text = prose(2, 50)
    texts = [
        long_text,
        apply_random_edits(long_text, 1, 20),
        short_text,
        short_text,
        short_text,
        short_text,
        prose(3, 50),
        None,
        None,
    ]
    docs = documents(spark, texts, ids=[1, 2, 3, 3, 4, None, 4, 5, 6])
    docs = docs.withColumns(
        {name: F.lit(name) for name in ("tag", "component_id", "digest")}
    )

    deduped = drop_near_duplicates(docs)

    assert deduped.schema == docs.schema
    assert_same_rows(
        deduped, [tuple(row) for n, row in enumerate(docs.collect()) if n not in (1, 4)]
    )


def test_empty_input_returns_empty_result(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_overlap_counts_match_matrix_product_for_sparse_and_dense_columns():
    rng = np.random.default_rng(0)
    left, right = (
        rng.random((n_rows, 900)) < np.geomspace(0.001, 0.9, 900)
        for n_rows in (150, 170)
    )

    counts = count_overlaps(
        *(pa.array(map(np.flatnonzero, matrix)) for matrix in (left, right))
    )

    assert np.array_equal(counts, left.astype(int) @ right.T.astype(int))


def test_connected_components_converges_quickly_on_long_chains(spark):
    edges = [(n + 1, n) for n in range(60)] + [(n, 1000) for n in range(900, 1100)]
    edges += pairwise(random.Random(0).sample(range(200, 300), 100))
    store_calls = []

    with workspace(spark) as store:
        result = connected_components(
            spark.createDataFrame(edges, "id long, root long"),
            lambda df: store_calls.append(1) or store(df),
        ).collect()

    expected_roots = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert dict(result) == {
        node: root for node, root in expected_roots.items() if node != root
    }
    assert len(store_calls) < 30


def test_query_counts_edges_per_document(spark, data_dir):
    texts = make_near_duplicate_texts()
    documents(spark, texts).write.parquet(f"{data_dir}/documents.parquet")

    result = queries.near_duplicate_classes(spark, data_dir)

    assert result.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert_same_rows(result, all_pairs(texts, 3, 0.9))


def test_query_matches_reference_sql(spark, medium_shop):
    expected = run_sql(medium_shop, NEAR_DUPLICATE_CLASSES, ["documents"])

    assert_same_rows(queries.near_duplicate_classes(spark, medium_shop), expected)
