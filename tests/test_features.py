"""Tests for rebuilding and merging into the feature store tables."""

import pytest

from shelfrank.plans.feature_store import FeatureStore
from shelfrank.schemas import EVENT_SCHEMA, VISITOR
from tests.metrics import shuffled
from tests.tables import at, write_table


def test_merge_updates_only_ids_in_batch(spark, output_dir):
    def merge_and_read(batch_name, *visitor_ids):
        events = [(at(), visitor_id, "view", 9, None) for visitor_id in visitor_ids]
        store.merge(spark.createDataFrame(events, EVENT_SCHEMA), batch_name)
        return {row.visitor_id: row for row in store.read(VISITOR).collect()}

    store = FeatureStore(spark, output_dir)
    before = merge_and_read("a", 1, 2)
    after = merge_and_read("b", 2, 3)

    assert [after[id_].change_kind for id_ in (1, 2, 3)] == [
        "unchanged",
        "updated",
        "inserted",
    ]
    assert after[1].updated_at == before[1].updated_at < after[2].updated_at
    assert (after[2].total_views, after[2].unique_items_interacted) == (2, 1)
    assert merge_and_read("b", 2, 3) == after


def test_small_batch_shuffles_only_stored_rows_with_matching_keys(spark, output_dir):
    events = spark.range(50_000).selectExpr(
        "id AS visitor_id", "id AS item_id", "'view' AS event_type"
    )
    store = FeatureStore(spark, output_dir)
    store.merge(events, "a")
    store.merge(events.filter("visitor_id % 2 = 0"), "b")

    with shuffled(spark) as shuffle_metrics:
        store.merge(events.filter("visitor_id < 10"), "c")

    assert 0 < shuffle_metrics.rows < 500
    assert store.read(VISITOR).filter("visitor_id = 4").first()[1:5] == (3, 0, 0, 1)
