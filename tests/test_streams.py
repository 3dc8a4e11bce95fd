"""Streaming jobs produce the same tables regardless of micro-batch boundaries and restarts."""

import json
import os
import time
from pathlib import Path

import pytest

from shelfrank.jobs import JOBS
from shelfrank.plans.repair import repair_store_and_features
from shelfrank.sources.models import open_model_store
from shelfrank.streaming import streams_sql
from shelfrank.streaming.answers import stream_request_answers
from shelfrank.streaming.carts import stream_cart_conversions
from shelfrank.streaming.model_updates import stream_model_updates
from shelfrank.streaming.runner import StreamJob
from shelfrank.streaming.visits import stream_visit_features
from tests import dense
from tests.failures import failing_write
from tests.tables import assert_same_rows, at, run_sql, write_table

STREAMS = sorted(name for name in JOBS if hasattr(streams_sql, name.upper()))
SECOND_BATCH_SUFFIX = "-0000000001"


def run_reference_sql(dataset_dir, job_name):
    return run_sql(dataset_dir, getattr(streams_sql, job_name.upper()))


def message(offset, event_time, visitor_id, event_type, item_id):
    body = dict(
        timestamp=event_time.isoformat(),
        visitor_id=visitor_id,
        event_type=event_type,
        item_id=item_id,
    )
    return (0, offset, event_time, json.dumps(body))


@pytest.mark.parametrize("name", STREAMS)
def test_output_is_unchanged_by_failures_and_restarts(
    spark, monkeypatch, odd_shop, output_dir, name
):
    """Fail the second micro-batch once before its write and once after it."""
    original_run = StreamJob.run

    def run_with_injected_failure(job, stream_df, process_batch, **options):
        def process_then_fail(batch_df, batch_name):
            process_batch(batch_df, batch_name)
            assert not batch_name.endswith(
                SECOND_BATCH_SUFFIX
            ), "stop staged by the test"

        original_run(job, stream_df, process_then_fail, **options)

    with failing_write(SECOND_BATCH_SUFFIX):
        JOBS[name](spark, odd_shop, output_dir)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stop staged by the test"
    ):
        patch.setattr(StreamJob, "run", run_with_injected_failure)
        JOBS[name](spark, odd_shop, output_dir)

    assert_same_rows(
        JOBS[name](spark, odd_shop, output_dir), run_reference_sql(odd_shop, name)
    )


def wait_for_batches(future, output_dir, count):
    deadline = time.monotonic() + 120
    while len(list(Path(output_dir, "raw_events.parquet").glob("batch=*"))) < count:
        assert time.monotonic() < deadline and not future.done()
        time.sleep(0.02)


def test_responses_above_long_list_threshold_match_sql(spark, monkeypatch, odd_shop):
    monkeypatch.setattr("shelfrank.operators.tiles.SHARD_ROWS", 15)
    monkeypatch.setattr("shelfrank.operators.requests.LONG_LIST", 5)

    responses = stream_request_answers(spark, odd_shop, batch_size=1000)

    assert_same_rows(responses, run_reference_sql(odd_shop, "stream_request_answers"))


def test_late_events_extend_and_merge_visits(spark, data_dir, output_dir):
    def ingest_events(part, *minutes_and_items):
        events = [
            (at(hours=11, minutes=m), 1, "view", item, None)
            for m, item in minutes_and_items
        ]
        write_table(data_dir, "raw_events", events, part)
        return stream_visit_features(spark, data_dir, output_dir)

    def make_visit(start_minute, end_minute, views, unique_items):
        return (
            1,
            at(hours=11, minutes=start_minute),
            at(hours=11, minutes=end_minute),
            views,
            0,
            0,
            unique_items,
        )

    assert_same_rows(
        ingest_events(0, (30, 5), (90, 5)),
        [make_visit(30, 30, 1, 1), make_visit(90, 90, 1, 1)],
    )
    assert_same_rows(ingest_events(1, (60, 6)), [make_visit(30, 90, 3, 2)])
    assert_same_rows(
        ingest_events(2, (0, 5), (121, 5)),
        [make_visit(0, 90, 4, 2), make_visit(121, 121, 1, 1)],
    )


def test_multi_day_visit_retains_early_items(spark, data_dir, output_dir):
    events = [
        (at(minutes=30 * step), 1, "view", step % 400, None) for step in range(500)
    ]
    write_table(data_dir, "raw_events", events[:-1], part=0)
    stream_visit_features(spark, data_dir, output_dir)
    write_table(data_dir, "raw_events", events[-1:], part=1)

    visits = stream_visit_features(spark, data_dir, output_dir)

    assert_same_rows(visits, [(1, events[0][0], events[-1][0], 500, 0, 0, 400)])


def test_late_purchases_update_cart_conversions(spark, data_dir, output_dir):
    def ingest_events(part, event_type, *hours):
        write_table(
            data_dir,
            "raw_events",
            [(at(hours=h), 1, event_type, 2, None) for h in hours],
            part,
        )
        return stream_cart_conversions(spark, data_dir, output_dir).select(
            "carted_at", "bought_at"
        )

    assert_same_rows(
        ingest_events(0, "addtocart", 0, 30), [(at(), None), (at(hours=30), None)]
    )
    conversions = [(at(), at(hours=24)), (at(hours=30), at(hours=54))]
    assert_same_rows(ingest_events(1, "transaction", 24, 54), conversions)
    assert_same_rows(
        ingest_events(2, "transaction", 1), [(at(), at(hours=1)), conversions[1]]
    )


def test_model_updates_refit_affected_ids_and_are_served(spark, data_dir, output_dir):
    stored_events = [(at(), 1, "view", 10, None), (at(), 2, "addtocart", 11, None)]
    new_events = [
        (at(hours=1), 1, "transaction", 12, None),
        (at(hours=1), 3, "view", 10, None),
    ]
    write_table(data_dir, "raw_events", stored_events)
    write_table(data_dir, "visitor_factors", [(1, 1, [1.0, 0.5]), (2, 0, [0.0, 1.0])])
    write_table(data_dir, "item_factors", [(10, 0, [1.0, 0.0]), (11, 4, [0.5, 1.0])])
    write_table(data_dir, "api_requests", [(1, at(), "recommendations", 3, None, 5)])
    messages = [
        message(offset, *event[:4])
        for offset, event in enumerate(stored_events + new_events)
    ]
    write_table(data_dir, "topic_messages", [*messages, (0, 9, at(), None)], part=0)

    with failing_write("published-00000002"):
        stream_model_updates(spark, data_dir, output_dir)
    result = stream_model_updates(spark, data_dir, output_dir)

    scores = dense.compute_pair_scores(stored_events + new_events)
    visitors, items = (
        dense.read_vectors(data_dir, entity) for entity in ("visitor", "item")
    )
    visitors |= {id_: dense.solve_factors(scores, items)[id_] for id_ in (1, 3)}
    items |= {
        id_: dense.solve_factors(dense.transpose_scores(scores), visitors)[id_]
        for id_ in (10, 12)
    }
    for actual, expected in zip(
        dense.split_vectors_by_entity(result), (visitors, items)
    ):
        dense.assert_vectors_close(actual, expected)
    expected_codes = [(1, 1), (2, 0), (3, 2), (10, 0), (11, 4), (12, 5)]
    assert_same_rows(result.select("entity_id", "entity_code"), expected_codes)
    responses = stream_request_answers(
        spark, data_dir, model_dir=open_model_store(spark, output_dir).path
    )
    assert_same_rows(
        responses.select("item_id", "score"), dense.ranking(visitors[3], items)
    )
