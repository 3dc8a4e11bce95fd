"""Streaming job that incrementally updates the served model between training runs."""

from __future__ import annotations

import logging
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.feedback import event_date, event_weight
from shelfrank.operators.als import DEFAULT_REGULARIZATION, fold_in
from shelfrank.operators.day_spans import DateRanges
from shelfrank.operators.features import stack_entities
from shelfrank.operators.gram import gram_matrix
from shelfrank.operators.id_maps import assign_next_codes, upsert_rows
from shelfrank.operators.shuffles import build_key_filter
from shelfrank.operators.splits import pair_scores
from shelfrank.operators.validation import select_valid_events, select_rejected_messages
from shelfrank.schemas import (
    ENTITIES,
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    ITEM,
    PAIR_KEY,
    PAIR_SCORE_SCHEMA,
    VISITOR,
    Entity,
    Factors,
)
from shelfrank.session import run_concurrently
from shelfrank.sources.models import (
    ModelStore,
    StoredModel,
    load_model,
    open_model_store,
)
from shelfrank.sources.scratch import materialize
from shelfrank.sources.tables import FIRST_BATCH, read_table
from shelfrank.streaming.runner import StreamJob, cached

log = logging.getLogger(__name__)

DEFAULT_WHOLE_EVERY = 16

_CREDIT_SCHEMA = f"{EVENT_SCHEMA}, event_date date, credit bigint"


def stream_model_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topic: str | None = None,
    model_dir: str | None = None,
    regularization: float = DEFAULT_REGULARIZATION,
    whole_every: int = DEFAULT_WHOLE_EVERY,
    batch_size: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Update the factors of IDs with new events, publish each version, and return the latest.

    Each micro-batch recomputes the factors of its visitors, then of its items, from their full
    history; all other factors and all existing codes are unchanged. Versions are stored as deltas,
    with a full snapshot every ``whole_every`` versions. Serving jobs pick up the updates if their
    ``model_dir`` points to ``models`` in this job's output directory.

    The history is bootstrapped from ``raw_events`` on the first run. To avoid double counting, each
    of those rows is a credit that cancels one identical message. All other messages are counted,
    even if another job also stores them.
    """
    job = StreamJob(spark, "model_updates", output_dir, batch_size, poll_seconds)
    store = open_model_store(spark, job.output_dir)
    quarantine = job.quarantine()
    credits_table = job.batch_table("event_credits", _CREDIT_SCHEMA)
    history_table = job.batch_table("score_history", PAIR_SCORE_SCHEMA)
    raw_events_df = read_table(spark, data_dir, "raw_events")
    credits_table.append(
        _materialize_sorted_by_date(raw_events_df.withColumn("credit", F.expr("1L"))),
        FIRST_BATCH,
    )
    history_table.append(pair_scores(credits_table.read([FIRST_BATCH])), FIRST_BATCH)
    if store.published_version() is None:
        deployed_model = load_model(spark, model_dir or data_dir)
        store.publish(store.save(deployed_model.both(), deployed_model.version).version)

    def update_model(decoded_df: DataFrame, batch: str) -> None:
        with cached(decoded_df):
            quarantine.append(select_rejected_messages(decoded_df), batch)
            counts_df = materialize(
                _count_cancelled_duplicates(
                    select_valid_events(decoded_df), credits_table.read_before(batch)
                )
            )
        used_credits_df = counts_df.filter("cancelled > 0").withColumn(
            "credit", -F.col("cancelled")
        )
        score = F.sum(event_weight() * F.expr("copies - cancelled")).alias("score")
        scores_df = counts_df.filter("copies > cancelled").groupBy(*PAIR_KEY).agg(score)
        run_concurrently(
            spark,
            lambda: credits_table.append(
                _materialize_sorted_by_date(used_credits_df), batch
            ),
            lambda: history_table.append(scores_df, batch),
        )
        new_scores_df = history_table.read([batch])
        if new_scores_df.isEmpty():
            return
        if batch not in store.versions():
            update = _FactorUpdate(store.open(), regularization)
            for entity, partner in ((VISITOR, ITEM), (ITEM, VISITOR)):
                update.solve(
                    entity,
                    partner,
                    build_key_filter(new_scores_df, entity.id)(history_table.read()),
                )
            update.save(store, batch, whole_every)
        store.publish(batch)
        log.info("now serving version %s", batch)

    job.run(job.read_decoded_topic(data_dir, topic), update_model)
    latest_model = store.open()
    factors_df = stack_entities(*latest_model.both(), "entity_code", "factors")
    return factors_df.withColumns(
        {
            "factors": F.col("factors").cast("array<double>"),
            "model_version": F.lit(latest_model.version),
        }
    )


def _materialize_sorted_by_date(df: DataFrame) -> DataFrame:
    """Sort credits by date within partitions, so that reads can skip data from other dates."""
    return df.select(*EVENT_COLUMNS, event_date(), "credit").sortWithinPartitions(
        "event_date"
    )


def _count_cancelled_duplicates(
    events_df: DataFrame, credits_df: DataFrame
) -> DataFrame:
    """Count the ``copies`` of each distinct event, and how many are ``cancelled`` by credits."""
    in_range_df = DateRanges.covering(events_df, "event_time").select(credits_df)
    pair_credits_df = build_key_filter(events_df, *PAIR_KEY)(in_range_df).selectExpr(
        *EVENT_COLUMNS, "credit"
    )
    combined_df = events_df.unionByName(pair_credits_df, allowMissingColumns=True)
    copies = F.count_if(F.isnull("credit"))
    cancelled = F.least(copies, F.coalesce(F.sum("credit"), F.lit(0)))
    return combined_df.groupBy(*EVENT_COLUMNS).agg(
        copies.alias("copies"), cancelled.alias("cancelled")
    )


class _FactorUpdate:
    """Tracks one micro-batch's factor changes and updates the Gram matrices incrementally."""

    def __init__(self, base_model: StoredModel, regularization: float):
        self._served = base_model
        self._regularization = regularization
        self._tables = dict(zip(ENTITIES, base_model.both()))
        self._changed: dict[Entity, DataFrame] = {}
        gram_tasks = (
            partial(gram_matrix, factors_df) for factors_df in self._tables.values()
        )
        grams = base_model.manifest().get("grams") or run_concurrently(
            base_model.spark, *gram_tasks
        )
        self._grams = dict(zip(ENTITIES, map(np.array, grams)))

    def solve(self, entity: Entity, partner: Entity, history_df: DataFrame) -> None:
        """Recompute the ``entity`` factors in ``history_df``, holding ``partner`` factors fixed."""
        scores_df = materialize(
            history_df.groupBy(*PAIR_KEY).agg(F.sum("score").alias("score"))
        )
        partner_factors_df = materialize(
            build_key_filter(scores_df, partner.id)(self._tables[partner])
        )
        solved_df = fold_in(
            scores_df,
            entity,
            partner_factors_df,
            self._regularization,
            self._grams[partner],
        )
        factors_df = self._tables[entity]
        previous_df = materialize(build_key_filter(solved_df, entity.id)(factors_df))
        inserted_df, solved_gram, previous_gram = run_concurrently(
            self._served.spark,
            lambda: assign_next_codes(
                solved_df.join(previous_df, entity.id, "left_anti"), factors_df, entity
            ),
            lambda: gram_matrix(solved_df),
            lambda: gram_matrix(previous_df),
        )
        changed_df = (
            previous_df.drop("factors")
            .join(solved_df, entity.id)
            .unionByName(inserted_df)
        )
        self._changed[entity] = materialize(changed_df)
        self._tables[entity] = upsert_rows(factors_df, self._changed[entity], entity)
        self._grams[entity] = self._grams[entity] + solved_gram - previous_gram

    def save(self, store: ModelStore, version: str, whole_every: int) -> None:
        """Save a delta, or periodically a full snapshot that resets accumulated rounding error."""
        metadata = {"updates": self._served.version}
        if len(self._served.layers()) + 1 >= whole_every:
            store.save(Factors(*self._tables.values()), version, **metadata)
        else:
            grams = [gram.tolist() for gram in self._grams.values()]
            changed_factors = Factors(*self._changed.values())
            store.save_changes(
                self._served, changed_factors, version, grams=grams, **metadata
            )
