"""Response cache jobs.

The ``cached_responses`` table is never modified. Jobs that update the cache keep a copy,
``response_cache``, in their output directory and resume from it on later runs. The outcome of each
request is logged in ``served_requests`` so that no request is served twice.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.times import timestamp_literal
from shelfrank.operators import cache_entries
from shelfrank.operators.cache_entries import (
    CACHE_TTL_SECONDS,
    cache_key,
    is_fresh,
    response_json,
)
from shelfrank.operators.cache_traffic import simulate_cache
from shelfrank.operators.requests import (
    ANSWER_TYPE,
    RECOMMENDATIONS,
    SUBJECT_KEY,
    RequestScorer,
    flatten_answers,
    select_by_endpoint,
    invalid_requests,
    parse_ranking_requests,
)
from shelfrank.operators.shuffles import build_key_filter, repartition_evenly
from shelfrank.schemas import TABLE_SCHEMAS
from shelfrank.session import run_concurrently
from shelfrank.sources.models import CorruptModelError, ModelNotLoadedError, load_model
from shelfrank.sources.scratch import materialize, resolve_output_dir
from shelfrank.sources.tables import (
    FIRST_BATCH,
    BatchTable,
    KeyedTable,
    read_table,
    replace_table,
    table_path,
)

log = logging.getLogger(__name__)

# The time at which the cached_responses snapshot was taken.
SNAPSHOT_TIME = datetime(2025, 7, 5, 12)

_SERVED_SCHEMA = (
    "request_id bigint, cache_key string, endpoint string, subject_id bigint, n int, "
    "outcome string, stored_at timestamp_ntz, was_stored boolean"
)
_RESPONSE_SCHEMA = (
    f"request_id bigint, cache_key string, outcome string, items {ANSWER_TYPE}"
)


def serve_through_cache(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    lifetime: int = CACHE_TTL_SECONDS,
) -> DataFrame:
    """Serve the valid requests through the cache, and return the cache outcome of each.

    Only missing and expired responses are computed, and the latest response per key is stored.
    Nothing is cached for ids unknown to the model.
    """
    scorer = RequestScorer(load_model(spark, model_dir or data_dir).factors)
    service = _CachedService(
        spark, data_dir, resolve_output_dir(spark, output_dir), scorer
    )
    service.serve_new(
        read_table(spark, data_dir, "api_requests"), lifetime, F.lit(True)
    )
    return service.served.read().select(
        "request_id", "cache_key", "outcome", "stored_at"
    )


def answer_requests_through_cache(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    lifetime: int = CACHE_TTL_SECONDS,
) -> DataFrame:
    """Serve the valid requests through the cache, and return the ranked items for each.

    A hit returns the cached list even if it is stale. An empty body counts as a miss, and a
    malformed body yields an 'error'. Without a usable model, hits are still served and misses
    are 'unavailable'. Responses are appended to ``responses``, and invalid requests are written
    to ``invalid_requests``.
    """
    output_dir, scorer = resolve_output_dir(spark, output_dir), None
    try:
        scorer = RequestScorer(load_model(spark, model_dir or data_dir).factors)
    except (ModelNotLoadedError, CorruptModelError) as exc:
        log.warning("%s; only the cache can answer", exc)
    service = _CachedService(spark, data_dir, output_dir, scorer)
    requests = read_table(spark, data_dir, "api_requests")
    run_concurrently(
        spark,
        lambda: service.serve_new(requests, lifetime, F.col("response_json") != ""),
        lambda: replace_table(
            invalid_requests(requests), output_dir, "invalid_requests"
        ),
    )
    responses = BatchTable(spark, table_path(output_dir, "responses"), _RESPONSE_SCHEMA)
    for batch in sorted(set(service.served.batches()) - set(responses.batches())):
        responses.append(service.responses(batch), batch)
    return responses.read()


def read_fresh_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    clock: datetime = SNAPSHOT_TIME,
    lifetime: int = CACHE_TTL_SECONDS,
) -> DataFrame:
    """Flatten the responses that are still fresh at ``clock`` into ranked rows.

    Fresh entries with a malformed body are written to ``invalid_responses``.
    """
    fresh_entries = read_table(spark, data_dir, "cached_responses").filter(
        is_fresh(clock, lifetime)
    )
    parsed_entries = materialize(cache_entries.parse_cache_entries(fresh_entries))
    is_valid = F.expr("body_id IS NOT NULL AND cached IS NOT NULL")
    invalid_entries = parsed_entries.filter(~is_valid).select(fresh_entries.columns)
    replace_table(
        invalid_entries, resolve_output_dir(spark, output_dir), "invalid_responses"
    )
    valid_entries = parsed_entries.filter(is_valid).selectExpr(
        "cache_key", "body_id", "cached AS answer"
    )
    return flatten_answers(valid_entries, "cache_key", "body_id").selectExpr(
        "cache_key", "item_rank", "body_id AS subject_id", "item_id", "score"
    )


def refresh_response_cache(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    clock: datetime = SNAPSHOT_TIME,
    lifetime: int = CACHE_TTL_SECONDS,
) -> DataFrame:
    """Warm the cache for all requested keys, and return the ``change_kind`` of each remaining entry.

    Fresh entries are left unchanged. Other requested keys are computed and stored at ``clock``, and
    expired entries that are not requested are evicted.
    """
    scorer = RequestScorer(load_model(spark, model_dir or data_dir).factors)
    cache = open_cache(spark, data_dir, resolve_output_dir(spark, output_dir))
    existing = cache.read().select(
        "cache_key", "stored_at", is_fresh(clock, lifetime).alias("fresh")
    )
    valid_requests = parse_ranking_requests(
        read_table(spark, data_dir, "api_requests")
    ).filter("is_valid")
    keys_to_refresh = (
        valid_requests.select(cache_key(), *SUBJECT_KEY, "n")
        .distinct()
        .join(existing, "cache_key", "left")
        .filter("fresh IS NOT TRUE")
        .withColumn("stored_at", timestamp_literal(clock))
    )
    computed = materialize(
        scorer.answer(materialize(keys_to_refresh)).filter("answer IS NOT NULL")
    )
    keys_to_evict = existing.filter("NOT fresh").join(
        computed, "cache_key", "left_anti"
    )
    upserts = computed.select(
        "cache_key", response_json(), "stored_at", F.expr("false AS deleted")
    )
    deletes = keys_to_evict.selectExpr("cache_key", "true AS deleted")
    _upsert_cache_changes(cache, upserts.unionByName(deletes, allowMissingColumns=True))

    unchanged = existing.filter("fresh").selectExpr(
        "cache_key", "'kept' AS change_kind", "stored_at"
    )
    refreshed = computed.selectExpr(
        "cache_key",
        "IF(fresh IS NULL, 'inserted', 'replaced') AS change_kind",
        "stored_at",
        "answer.item_id AS item_ids",
    )
    return refreshed.unionByName(unchanged, allowMissingColumns=True)


def stale_cache_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    clock: datetime = SNAPSHOT_TIME,
    lifetime: int = CACHE_TTL_SECONDS,
) -> DataFrame:
    """Compare unexpired cached recommendations with those of the deployed model."""
    scorer = RequestScorer(
        load_model(spark, model_dir or data_dir).factors, [RECOMMENDATIONS]
    )
    fresh_entries = read_table(spark, data_dir, "cached_responses").filter(
        is_fresh(clock, lifetime)
        & F.col("cache_key").startswith(f"{RECOMMENDATIONS.name}:")
    )
    entries = cache_entries.parse_cache_entries(fresh_entries).select(
        "cache_key", *SUBJECT_KEY, "n", "cached"
    )
    valid_entries = materialize(
        entries.filter("n > 0 AND subject_id IS NOT NULL AND cached IS NOT NULL")
    )
    comparison = cache_entries.compare_with_model_results(scorer.answer(valid_entries))
    return comparison.withColumnRenamed("subject_id", "visitor_id")


def open_cache(spark: SparkSession, data_dir: str, output_dir: str) -> KeyedTable:
    """Return the cache table in ``output_dir``, seeded from ``cached_responses`` on first use."""
    schema = TABLE_SCHEMAS["cached_responses"]
    cache = KeyedTable(spark, f"{output_dir}/response_cache", schema, ["cache_key"])
    cache.upsert(read_table(spark, data_dir, "cached_responses"), FIRST_BATCH)
    return cache


def _upsert_cache_changes(
    cache: KeyedTable, changes: DataFrame, label: str = "refresh"
) -> None:
    cache.upsert(changes, f"{len(cache.batches()):010d}-{label}")


class _CachedService:
    """The response cache and a write-ahead log of the requests served through it.

    Each batch of requests is logged first, then applied to the cache under the batch's name. If an
    earlier run left a logged batch unapplied, it is replayed before new requests are served.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        responder: RequestScorer | None,
    ):
        self._responder = responder
        self._cache = open_cache(spark, data_dir, output_dir)
        self.served = BatchTable(
            spark, table_path(output_dir, "served_requests"), _SERVED_SCHEMA
        )

    def serve_new(
        self, requests: DataFrame, lifetime: int, entry_filter: Column
    ) -> None:
        """Serve the valid requests not yet logged, using the cache rows that match ``entry_filter``."""
        pending_requests = parse_ranking_requests(requests).filter("is_valid")
        if logged_batches := self.served.batches():
            self._store_computed(logged_batches[-1])
            pending_requests = pending_requests.join(
                self.served.read(logged_batches), "request_id", "left_anti"
            )
            if pending_requests.isEmpty():
                return
        entries = self._cache.read().filter(entry_filter)
        if self._responder is None:
            outcomes = simulate_cache(
                pending_requests.withColumn("is_known", F.lit(False)), entries, lifetime
            )
            outcomes = outcomes.replace("unknown", "unavailable", "outcome")
        else:
            outcomes = simulate_cache(
                self._responder.recognise(pending_requests), entries, lifetime
            )
        # The name sorts just before the next cache batch, so it identifies the snapshot this batch read.
        batch = f"{len(self._cache.batches()):010d}"
        self.served.append(outcomes, batch)
        self._store_computed(batch)

    def responses(self, batch: str) -> DataFrame:
        """Return the responses for a served batch, parsing each body once regardless of hit count."""
        served = self.served.read([batch])
        cache_batch = self._change_of(batch)
        existing = self._cache.read(
            batch, build_key_filter(served.filter("was_stored"), "cache_key")
        )
        entries = existing.withColumn("was_stored", F.lit(True)).unionByName(
            self._cache.changes(cache_batch).withColumn("was_stored", F.lit(False))
        )
        parsed_entries = cache_entries.parse_cache_entries(
            repartition_evenly(entries, "cache_key")
        ).selectExpr(
            "cache_key", "was_stored", "IF(body_id IS NULL, NULL, cached) AS cached"
        )
        outcome = (
            F.when(F.expr("outcome = 'hit' AND cached IS NULL"), "error")
            .when(
                F.col("outcome") == "unknown",
                select_by_endpoint(lambda endpoint: F.lit(endpoint.unknown_status)),
            )
            .otherwise(F.col("outcome"))
        )
        items = F.when(outcome == "unknown", F.array().cast(ANSWER_TYPE)).otherwise(
            F.col("cached")
        )
        joined = served.join(parsed_entries, ["cache_key", "was_stored"], "left")
        return joined.withColumns({"outcome": outcome, "items": items})

    def _change_of(self, batch: str) -> str | None:
        return next(
            (name for name in self._cache.batches() if name.endswith(f"-{batch}")), None
        )

    def _store_computed(self, batch: str) -> None:
        if self._change_of(batch) is not None:
            return
        latest_per_key = (
            self.served.read([batch])
            .filter("outcome = 'computed'")
            .groupBy("cache_key", *SUBJECT_KEY, "n")
            .agg(F.max("stored_at").alias("stored_at"))
        )
        if self._responder is not None:
            entries = self._responder.answer(latest_per_key).select(
                "*", response_json()
            )
        elif latest_per_key.isEmpty():
            entries = latest_per_key.withColumn("response_json", F.lit(""))
        else:
            raise ModelNotLoadedError(
                "model not loaded, and an interrupted run still needs it"
            )
        _upsert_cache_changes(self._cache, entries, batch)
