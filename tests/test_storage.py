"""Tests for table storage, model bundles, the response cache and the checkpoint directory."""

import json
import os
from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfrank.plans import cache_sql
from shelfrank.plans.cache import (
    answer_requests_through_cache,
    open_cache,
    read_fresh_responses,
    refresh_response_cache,
    serve_through_cache,
)
from shelfrank.plans.serving import (
    answer_health_requests,
    answer_recommendation_requests,
)
from shelfrank.plans.updating import extend_model_id_maps
from shelfrank.schemas import Factors
from shelfrank.sources.models import (
    CorruptModelError,
    ModelNotLoadedError,
    ModelStore,
    load_model,
)
from shelfrank.sources.scratch import resolve_output_dir, get_checkpoint_dir
from shelfrank.sources.tables import BatchTable, KeyedTable, replace_table
from tests.failures import failing_write
from tests.tables import (
    assert_same_rows,
    at,
    collect_rows,
    run_sql,
    read_table_rows,
    write_table,
)


def test_batch_append_is_atomic_and_idempotent(spark, output_dir):
    table = BatchTable(spark, output_dir, "id bigint")
    table.append(spark.range(2), "a")

    with failing_write("batch=b"):
        table.append(spark.range(5), "b")
    table.append(spark.range(9), "a")

    assert table.read().count() == spark.read.parquet(output_dir).count() == 2


def test_failed_replace_preserves_existing_table(spark, output_dir):
    original_df = replace_table(spark.range(3), output_dir, "numbers")

    with pytest.raises(Exception, match="staged by the test"):
        failing_df = spark.range(5).filter(
            "assert_true(id < 4, 'staged by the test') IS NULL"
        )
        replace_table(failing_df, output_dir, "numbers")
    with failing_write("numbers"):
        replace_table(spark.range(5), output_dir, "numbers")

    assert_same_rows(read_table_rows(output_dir, "numbers"), spark.range(3))
    assert_same_rows(
        replace_table(original_df.filter("id > 0"), output_dir, "numbers"), [(1,), (2,)]
    )


def test_upserts_and_deletes_persist_across_snapshots(spark, output_dir):
    table = KeyedTable(
        spark, output_dir, "key int, value int", ["key"], snapshot_every=2
    )
    state, rows_before_batch = {}, {}
    for step in range(5):
        changes = [(None, step, False), (step, step, False), (step - 2, None, True)]
        rows_before_batch[f"{step:03d}"] = list(state.items())
        state = {**state, None: step, step: step}
        state.pop(step - 2, None)
        changes_df = spark.createDataFrame(
            changes, "key int, value int, deleted boolean"
        )
        table.upsert(changes_df, f"{step:03d}")

    assert_same_rows(table.read(), list(state.items()))
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) == 2
    for batch_name, expected in rows_before_batch.items():
        assert_same_rows(table.read(before=batch_name), expected)
    with pytest.raises(ValueError, match="older"):
        table.upsert(changes_df, "0005")


def make_small_model(spark, visitors=((1, 0, [1.0]),), items=((2, 0, [2.0]),)):
    return Factors(
        spark.createDataFrame(
            visitors, "visitor_id long, visitor_code long, factors array<float>"
        ),
        spark.createDataFrame(
            items, "item_id long, item_code long, factors array<float>"
        ),
    )


def test_model_save_and_load_round_trip(spark, odd_shop, output_dir):
    deployed = load_model(spark, odd_shop).both()

    saved = ModelStore(spark, output_dir).save(deployed, "one")

    loaded = load_model(spark, saved.path)
    assert loaded.version == "one"
    for loaded_df, original_df in zip(loaded.both(), deployed):
        assert sorted(collect_rows(loaded_df)) == sorted(collect_rows(original_df))


def test_serving_loads_published_version_and_never_a_partial_model(spark, output_dir):
    store = ModelStore(spark, output_dir)
    for version in ("old", "new"):
        store.save(make_small_model(spark), version)
    with failing_write("version=half"):
        store.save(make_small_model(spark), "half")

    for operation in (
        lambda: load_model(spark, output_dir),
        lambda: store.publish("half"),
    ):
        with pytest.raises(ModelNotLoadedError):
            operation()
    for version in ("old", "new", "old"):
        store.publish(version)
        assert load_model(spark, output_dir).version == version


@pytest.mark.parametrize(
    "items",
    [
        [(2, 0, [1.0]), (2, 1, [1.0])],
        [(2, 0, [1.0]), (3, 0, [1.0])],
        [(2, 0, [1.0, 2.0])],
    ],
    ids=["repeated id", "repeated code", "other length"],
)
def test_load_rejects_corrupt_model(spark, output_dir, items):
    store = ModelStore(spark, output_dir)
    store.save(make_small_model(spark, items=items), "bad")

    with pytest.raises(CorruptModelError):
        store.load("bad")


def test_load_rejects_truncated_manifest(spark, output_dir):
    saved = ModelStore(spark, output_dir).save(make_small_model(spark), "one")
    os.truncate(Path(saved.path, "manifest.json"), 9)

    with pytest.raises(CorruptModelError):
        load_model(spark, saved.path)


def test_missing_model_is_reported_by_health_check_and_fails_requests(
    spark, odd_shop, output_dir
):
    health = answer_health_requests(spark, odd_shop, model_dir=output_dir)

    assert collect_rows(health.select("status", "model_loaded").distinct()) == [
        ("ok", False)
    ]
    with pytest.raises(ModelNotLoadedError, match="model not loaded"):
        answer_recommendation_requests(spark, odd_shop, model_dir=output_dir)


@pytest.mark.parametrize(
    "vector", [[float("nan")], [float("-inf")], [None], None, "cut off"]
)
def test_health_check_reports_corrupt_model_as_not_loaded(
    spark, odd_shop, data_dir, vector
):
    write_table(data_dir, "visitor_factors", [(1, 0, [1.0])])
    write_table(
        data_dir, "item_factors", [(2, 0, [1.0] if vector == "cut off" else vector)]
    )
    if vector == "cut off":
        os.truncate(Path(data_dir, "item_factors.parquet"), 100)

    health = answer_health_requests(spark, odd_shop, model_dir=data_dir)

    assert collect_rows(health.select("model_loaded").distinct()) == [(False,)]


def test_extending_id_maps_preserves_existing_codes(spark, data_dir, output_dir):
    def extend_id_maps(*visitor_ids):
        write_table(
            data_dir,
            "raw_events",
            [(None, id_, None, None, None) for id_ in visitor_ids],
        )
        return extend_model_id_maps(spark, data_dir, output_dir).select(
            "entity_id", "entity_code"
        )

    write_table(data_dir, "visitor_factors", [(50, 7, [1.0])])
    write_table(data_dir, "item_factors", [])

    for _ in range(2):
        assert_same_rows(extend_id_maps(90, 20), [(50, 7), (20, 8), (90, 9)])
    assert_same_rows(extend_id_maps(10), [(50, 7), (20, 8), (90, 9), (10, 10)])


@pytest.fixture
def cached_shop(data_dir):
    """Write one known visitor and item. Cached bodies are placeholders, not valid responses."""
    write_table(data_dir, "visitor_factors", [(1, 0, [2.0])])
    write_table(data_dir, "item_factors", [(5, 0, [0.25])])
    requests = [
        (at(), "recommendations", 1, None, None),
        (at(hours=1), "recommendations", 1, None, 10),
        (at(), "recommendations", 404, None, None),
        (at(), "similar", None, 5, 3),
    ]
    write_table(
        data_dir,
        "api_requests",
        [(id_, *request) for id_, request in enumerate(requests)],
    )
    entries = [
        ("similar:5:3", "fresh", at(minutes=-59)),
        ("similar:5:4", "expired", at(hours=-1)),
    ]
    write_table(data_dir, "cached_responses", entries)
    return data_dir


def read_cache_entries(spark, data_dir, output_dir):
    return {
        row[0]: row[1:]
        for row in collect_rows(open_cache(spark, data_dir, output_dir).read())
    }


RESPONSE = {"visitor_id": 1, "recommendations": [{"item_id": 5, "score": 0.5}]}
RESPONSE_TEXT = json.dumps(RESPONSE, separators=(",", ":"))


def test_serving_caches_latest_response_for_known_ids(spark, cached_shop, output_dir):
    serve_through_cache(spark, cached_shop, output_dir)

    assert read_cache_entries(spark, cached_shop, output_dir) == {
        "similar:5:3": ("fresh", at(minutes=-59)),
        "similar:5:4": ("expired", at(hours=-1)),
        "recommendations:1:10": (RESPONSE_TEXT, at(hours=1)),
    }


@pytest.mark.parametrize("job", [serve_through_cache, answer_requests_through_cache])
def test_requests_are_served_exactly_once(spark, odd_shop, output_dir, job):
    with failing_write("response_cache", "batch=0000000001"):
        job(spark, odd_shop, output_dir)

    for _ in range(2):
        expected = run_sql(odd_shop, getattr(cache_sql, job.__name__.upper()))
        assert_same_rows(job(spark, odd_shop, output_dir), expected)


def test_cache_hits_are_served_without_a_model(spark, cached_shop, output_dir):
    answer_requests_through_cache(spark, cached_shop, output_dir)
    requests = [
        (10, at(minutes=90), "recommendations", 1, None, None),
        (11, at(hours=2), "recommendations", 1, None, None),
        (12, at(), "recommendations", None, 5, 1),
        (13, at(), "recommendations", 1, None, 0),
    ]
    write_table(cached_shop, "api_requests", requests)

    responses = answer_requests_through_cache(
        spark, cached_shop, output_dir, model_dir=output_dir
    )

    assert sorted(collect_rows(responses.drop("cache_key"))) == [
        (0, "computed", [(5, 0.5)]),
        (1, "computed", [(5, 0.5)]),
        (2, "unknown", []),
        (3, "error", None),
        (10, "hit", [(5, 0.5)]),
        (11, "unavailable", None),
    ]
    rejection_reasons = {
        row[0]: row[-1] for row in read_table_rows(output_dir, "invalid_requests")
    }
    assert rejection_reasons == {12: "missing_id", 13: "bad_n"}


def test_cache_refresh_is_idempotent(spark, cached_shop, output_dir):
    for _ in range(2):
        refresh_response_cache(spark, cached_shop, output_dir)

        assert read_cache_entries(spark, cached_shop, output_dir) == {
            "similar:5:3": ("fresh", at(minutes=-59)),
            "recommendations:1:10": (RESPONSE_TEXT, at()),
        }


def test_invalid_responses_are_quarantined_as_of_given_time(
    spark, cached_shop, output_dir
):
    fresh_df = read_fresh_responses(
        spark, cached_shop, output_dir, clock=at(hours=1), lifetime=7200
    )

    assert fresh_df.isEmpty()
    (invalid_row,) = read_table_rows(output_dir, "invalid_responses")
    assert invalid_row == ("similar:5:3", "fresh", at(minutes=-59))


def test_default_output_dir_is_under_checkpoint_dir(spark):
    assert Path(resolve_output_dir(spark, None)).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
