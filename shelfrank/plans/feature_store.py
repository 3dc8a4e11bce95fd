"""Feature tables that update incrementally without reprocessing historical events."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.feedback import TOTAL_COLUMNS
from shelfrank.functions.times import utc_now
from shelfrank.operators import features
from shelfrank.operators.shuffles import build_key_filter
from shelfrank.schemas import ENTITIES, PAIR_KEY, Entity
from shelfrank.session import run_concurrently
from shelfrank.sources.scratch import scratch_table
from shelfrank.sources.tables import BatchTable, KeyedTable, table_path


class FeatureStore:
    """Visitor and item feature tables, plus the seen pairs needed for exact distinct counts."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._pairs = BatchTable(
            spark,
            table_path(base_dir, "seen_pairs"),
            "visitor_id bigint, item_id bigint",
        )
        self._tables = {
            entity: KeyedTable(
                spark,
                f"{base_dir}/{entity.feature_table}",
                _schema(entity),
                [entity.id],
            )
            for entity in ENTITIES
        }

    def holds(self, batch_id: str) -> bool:
        """Return whether the batch has been fully merged."""
        return self._pairs.holds(batch_id)

    def merge(self, events_df: DataFrame, batch_id: str) -> None:
        """Merge a batch of events, upserting only the affected visitor and item rows.

        Batch IDs must be in ascending order, and an already merged batch is skipped. The seen
        pairs are committed last, so an interrupted merge is safe to retry.
        """
        if self.holds(batch_id):
            return
        totals_df = scratch_table(features.pair_totals(events_df))
        seen_pairs_df = build_key_filter(totals_df, *PAIR_KEY)(self._pairs.read())
        pairs_df = scratch_table(features.flag_new_pairs(totals_df, seen_pairs_df))
        increments_df = features.features_from_pairs(pairs_df)
        now = utc_now()

        def upsert(entity: Entity) -> None:
            table = self._tables[entity]
            existing_df = table.read(
                before=batch_id, narrow=build_key_filter(totals_df, entity.id)
            )
            delta_df = features.feature_table(increments_df, entity, now)
            updated_df = features.add_features(existing_df, delta_df, entity)
            table.upsert(updated_df.withColumn("changed_in", F.lit(batch_id)), batch_id)

        run_concurrently(self._spark, *(partial(upsert, entity) for entity in ENTITIES))
        self._pairs.append(pairs_df.filter("is_new"), batch_id)

    def read(self, entity: Entity) -> DataFrame:
        """Read a feature table, with each row's ``change_kind`` relative to the latest batch."""
        in_latest_batch = F.col("changed_in") == max(
            self._pairs.batches(), default=None
        )
        change_kind = F.when(in_latest_batch, F.col("change_kind")).otherwise(
            "unchanged"
        )
        return (
            self._tables[entity]
            .read()
            .withColumn("change_kind", change_kind)
            .drop("changed_in")
        )


def _schema(entity: Entity) -> str:
    bigint_fields = ", ".join(
        f"{name} bigint" for name in (entity.id, *TOTAL_COLUMNS, entity.unique_partners)
    )
    audit_fields = "updated_at timestamp_ntz, change_kind string, changed_in string"
    return f"{bigint_fields}, conversion_rate double, {audit_fields}"
