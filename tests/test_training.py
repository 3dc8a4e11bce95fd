"""Tests for the model quality, saved artifacts and logging of training jobs."""

import json
from collections import defaultdict

import numpy as np
import pytest
from shelfrank.operators.explanations import explain_recommendations
from shelfrank.plans import updating
from shelfrank.plans.datasets_sql import EXACT_TRAIN_TEST_PAIRS
from shelfrank.sources.models import open_model_store
from tests import dense
from tests.failures import failing_write
from tests.tables import (
    assert_same_rows,
    at,
    collect_rows,
    run_sql,
    read_table_rows,
    write_table,
)


def count_hits(recommendations, test_pairs):
    return len(
        {(row[0], row[2]) for row in recommendations} & {row[:2] for row in test_pairs}
    )


def build_popularity_baseline(train_pairs, exclude_seen):
    """Recommend the top 10 items by total score to each visitor with a nonzero training score."""
    totals = defaultdict(int)
    seen = {row[:2] for row in train_pairs if exclude_seen}
    for _, item, score in train_pairs:
        totals[item] += score
    ranked_items = sorted(
        filter(totals.get, totals), key=lambda item: (-totals[item], item)
    )
    return [
        (visitor, None, item)
        for visitor in {visitor for visitor, _, score in train_pairs if score}
        for item in [item for item in ranked_items if (visitor, item) not in seen][:10]
    ]


def get_exact_train_test_pairs(dataset_dir):
    pairs = collect_rows(run_sql(dataset_dir, EXACT_TRAIN_TEST_PAIRS))
    return [
        [row[1:4] for row in pairs if row[0] == split] for split in ("train", "test")
    ]


@pytest.mark.parametrize("shop", ["small_shop", "odd_shop"])
def test_continue_training_resumes_after_failure(
    spark, request, shop, output_dir, caplog
):
    dataset_dir = request.getfixturevalue(shop)
    with failing_write("training_progress", "batch=000003"):
        updating.continue_training(spark, dataset_dir, output_dir)

    with caplog.at_level("INFO", "shelfrank"):
        result = updating.continue_training(spark, dataset_dir, output_dir)

    assert caplog.messages[-2:] == [
        "finished iteration 3 of 5",
        "finished iteration 4 of 5",
    ]
    assert "finished iteration 2 of 5" not in caplog.messages
    scores = dense.compute_pair_scores(read_table_rows(dataset_dir, "raw_events"))
    items = dense.read_vectors(dataset_dir, "item")
    for _ in range(5):
        visitors, items = dense.run_als_iteration(scores, items)
    for actual, expected in zip(
        dense.split_vectors_by_entity(result), (visitors, items)
    ):
        dense.assert_vectors_close(actual, expected)


@pytest.mark.parametrize("shop", ["small_shop", "odd_shop"])
def test_training_stops_at_first_converged_iteration(spark, request, shop, output_dir):
    dataset_dir = request.getfixturevalue(shop)

    history = sorted(
        collect_rows(updating.train_until_stable(spark, dataset_dir, output_dir))
    )

    scores = dense.compute_pair_scores(read_table_rows(dataset_dir, "raw_events"))
    items = dense.read_vectors(dataset_dir, "item")
    expected = []
    while len(expected) < 20 and not (expected and expected[-1][2]):
        visitors, items = dense.run_als_iteration(scores, items)
        loss = float(dense.objective(scores, visitors, items))
        has_converged = bool(expected) and loss > 0.99 * expected[-1][1]
        expected.append((len(expected) + 1, loss, has_converged))
    assert_same_rows(history, expected)
    store = open_model_store(spark, output_dir)
    saved = store.load(*store.versions())
    dense.assert_vectors_close(dense.read_vectors(saved.path, "item"), items, 1e-6)
    with open(f"{saved.path}/manifest.json") as manifest:
        assert json.load(manifest)["iterations"] == len(history)
