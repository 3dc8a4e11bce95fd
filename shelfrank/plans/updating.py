"""Jobs that incrementally update the deployed model without retraining from scratch.

New versions are saved under ``models`` in the output directory; the deployed model is not modified.
"""

from __future__ import annotations

import logging
from contextlib import closing
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import als, id_maps
from shelfrank.operators.als import DEFAULT_REGULARIZATION, Interactions
from shelfrank.operators.features import stack_entities
from shelfrank.operators.splits import pair_scores
from shelfrank.schemas import ENTITIES, ITEM, VISITOR, Entity, Factors
from shelfrank.session import run_concurrently
from shelfrank.sources.models import load_model, open_model_store
from shelfrank.sources.scratch import IterationTables, resolve_output_dir, scratch_table
from shelfrank.sources.tables import (
    FIRST_BATCH,
    BatchTable,
    fingerprint,
    read_table,
    table_path,
)

log = logging.getLogger(__name__)

_PROGRESS_SCHEMA = "item_id bigint, factors array<double>"


def continue_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    iterations: int = 5,
    regularization: float = DEFAULT_REGULARIZATION,
) -> DataFrame:
    """Warm-start ALS from the deployed item factors and return the updated factors.

    Item factors are checkpointed after every iteration. A job restarted with the same data, model
    and output directory resumes from the latest checkpoint.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    output_dir = resolve_output_dir(spark, output_dir)
    deployed = load_model(spark, model_dir or data_dir)
    deployed_items = deployed.factors(ITEM)
    data = _build_interactions_for_items(
        deployed_items, read_table(spark, data_dir, "raw_events")
    )
    training_id = fingerprint(data.pairs, deployed.version, regularization)
    progress = BatchTable(
        spark, f"{output_dir}/training_progress/{training_id}", _PROGRESS_SCHEMA
    )
    # Always compute the last iteration, since its visitor factors are part of the result.
    completed = progress.batches()[: iterations - 1]
    initial_items = progress.read(completed[-1:]) if completed else deployed_items
    with (
        closing(IterationTables(spark)) as tables,
        closing(als.iterate_from(data, initial_items, regularization, tables)) as steps,
    ):
        for iteration_no in range(len(completed) + 1, iterations):
            progress.append(next(steps).factors().items, f"{iteration_no:06d}")
            log.info("finished iteration %d of %d", iteration_no, iterations)
        saved_model = open_model_store(spark, output_dir).save(
            _build_factor_tables(next(steps).factors(), deployed_items),
            f"{training_id}-continued-{iterations}",
            continues=deployed.version,
            regularization=regularization,
        )
    visitors, items = saved_model.both()
    return stack_entities(
        visitors.drop("visitor_code"), items.drop("item_code"), "factors"
    )


def train_until_stable(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    tolerance: float = 0.01,
    max_iterations: int = 20,
    regularization: float = DEFAULT_REGULARIZATION,
) -> DataFrame:
    """Train from the deployed item factors until convergence and return the objective history.

    Training has converged once the relative decrease in the objective is below ``tolerance``.
    """
    if max_iterations < 1:
        raise ValueError("at least one iteration is needed")
    deployed = load_model(spark, model_dir or data_dir)
    items = deployed.factors(ITEM)
    data = _build_interactions_for_items(
        items, read_table(spark, data_dir, "raw_events")
    )
    history: list[tuple[int, float, bool]] = []
    prev_objective = None
    with (
        closing(IterationTables(spark)) as tables,
        closing(als.iterate_from(data, items, regularization, tables)) as iterations,
    ):
        for iteration in islice(iterations, max_iterations):
            objective = iteration.objective()
            is_stable = (
                prev_objective is not None
                and prev_objective - objective < tolerance * prev_objective
            )
            history.append((len(history) + 1, objective, is_stable))
            if is_stable:
                break
            prev_objective = objective
        open_model_store(spark, resolve_output_dir(spark, output_dir)).save(
            _build_factor_tables(iteration.factors(), items),
            continues=deployed.version,
            regularization=regularization,
            iterations=len(history),
        )
    return spark.createDataFrame(
        history, "round_no int, objective double, is_stable boolean"
    )


def fold_in_new_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    regularization: float = DEFAULT_REGULARIZATION,
) -> DataFrame:
    """Fold in the visitors and items missing from the model and return their factors.

    Each new vector is solved with the stored factors of the other entity held fixed.
    """
    deployed = load_model(spark, model_dir or data_dir)
    stored = deployed.both()
    scores = scratch_table(pair_scores(read_table(spark, data_dir, "raw_events")))

    def fold_in_missing(
        entity: Entity, existing: DataFrame, fixed_factors: DataFrame
    ) -> DataFrame:
        unmatched_scores = scores.join(existing, entity.id, "left_anti")
        new_factors = als.fold_in(
            unmatched_scores, entity, fixed_factors, regularization
        )
        return id_maps.assign_next_codes(new_factors, existing, entity)

    visitors, items = run_concurrently(
        spark,
        partial(fold_in_missing, VISITOR, stored.visitors, stored.items),
        partial(fold_in_missing, ITEM, stored.items, stored.visitors),
    )
    extended = Factors(
        visitors.unionByName(stored.visitors), items.unionByName(stored.items)
    )
    open_model_store(spark, resolve_output_dir(spark, output_dir)).save(
        extended, extends=deployed.version
    )
    return stack_entities(
        visitors.drop("visitor_code"), items.drop("item_code"), "factors"
    )


def extend_model_id_maps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Assign the next available codes to unmapped ids in the events and return both id maps.

    ``visitor_id_map`` and ``item_id_map`` are seeded from the model and are append-only.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    deployed = load_model(spark, model_dir or data_dir)
    events = read_table(spark, data_dir, "raw_events")

    def extend_id_map(entity: Entity) -> DataFrame:
        schema = f"{entity.id} bigint, {entity.code} bigint, is_new boolean"
        id_map = BatchTable(spark, table_path(output_dir, f"{entity.id}_map"), schema)
        id_map.append(
            deployed.factors(entity).withColumn("is_new", F.lit(False)), FIRST_BATCH
        )
        mapped = id_map.read()
        unmapped = id_maps.find_unmapped_ids(events, mapped, entity).withColumn(
            "is_new", F.lit(True)
        )
        batch_id = f"{len(id_map.batches()):06d}"
        id_map.append(id_maps.assign_next_codes(unmapped, mapped, entity), batch_id)
        return id_map.read()

    extended_maps = run_concurrently(
        spark, *(partial(extend_id_map, entity) for entity in ENTITIES)
    )
    return stack_entities(*extended_maps, "entity_code", "is_new")


def _build_interactions_for_items(items: DataFrame, events: DataFrame) -> Interactions:
    return Interactions(
        scratch_table(pair_scores(events).join(items, "item_id", "left_semi"))
    )


def _build_factor_tables(trained: Factors, deployed_items: DataFrame) -> Factors:
    """Assign visitor codes and keep all deployed items, zero-filling those without scores."""
    zeros = F.array_repeat(F.lit(0.0), F.size("factors"))
    items = deployed_items.join(
        trained.items.toDF("item_id", "trained"), "item_id", "left"
    )
    return Factors(
        id_maps.assign_codes(trained.visitors, VISITOR),
        items.withColumn("factors", F.coalesce("trained", zeros)),
    )
