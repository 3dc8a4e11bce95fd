"""Recovery job for lost and duplicated insert batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.times import utc_now
from shelfrank.operators import delivery
from shelfrank.operators.delivery import EVENT_CONSUMER_GROUP
from shelfrank.operators.features import ENTITY_KEY, from_both_sides
from shelfrank.operators.validation import (
    select_valid_events,
    decode_messages,
    select_rejected_messages,
)
from shelfrank.plans.features import write_feature_tables
from shelfrank.schemas import EVENT_SCHEMA, TABLE_SCHEMAS
from shelfrank.session import run_concurrently
from shelfrank.sources.files import Folder
from shelfrank.sources.scratch import materialize, resolve_output_dir, scratch_table
from shelfrank.sources.tables import (
    FIRST_BATCH,
    BatchTable,
    replace_table,
    table_path,
    get_or_create_working_copy,
)
from shelfrank.sources.topics import open_topic


def repair_store_and_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topic: str | None = None,
    group: str = EVENT_CONSUMER_GROUP,
    table: str = "raw_events",
) -> DataFrame:
    """Repair a copy of the event ``table`` from the topic and return the corrected features.

    Each event still retained in the topic ends up with one row per valid message; other rows are
    unchanged. Both feature tables are rebuilt, and each ID is returned with its inserted and
    deleted row counts relative to the table in ``data_dir``. The consumer group's end offsets are
    committed last, so ``resume_consumer_group`` with the same output directory continues from them.

    Each step replaces its table atomically, so an interrupted repair is safe to rerun. The consumer
    must be stopped during the repair. Invalid messages are written to ``repair_rejects``.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    decoded_df = decode_messages(open_topic(spark, data_dir, topic).read())
    # Snapshot the topic once so the committed offsets match the messages used for the repair.
    decoded_df = scratch_table(
        decoded_df.withColumn("payload", F.expr("nvl2(reason, payload, NULL)"))
    )

    def read_events(base_dir: str) -> DataFrame:
        return spark.read.schema(EVENT_SCHEMA).parquet(table_path(base_dir, table))

    def find_count_mismatches(base_dir: str) -> DataFrame:
        counts_df = delivery.reconcile_event_counts(
            select_valid_events(decoded_df), read_events(base_dir)
        )
        return scratch_table(counts_df.filter("offered_copies != stored_copies"))

    mismatches_df, _ = run_concurrently(
        spark,
        lambda: find_count_mismatches(data_dir),
        lambda: replace_table(
            select_rejected_messages(decoded_df), output_dir, "repair_rejects"
        ),
    )
    output_folder = Folder(spark, output_dir)
    has_copy = output_folder.holds(f"{table}.parquet")
    to_repair_df = find_count_mismatches(output_dir) if has_copy else mismatches_df
    if not (has_copy and to_repair_df.isEmpty()):
        stored_df = read_events(output_dir if has_copy else data_dir)
        with output_folder.replacing(f"{table}.parquet") as path:
            repaired_df = delivery.repair_event_counts(stored_df, to_repair_df)
            repaired_df.write.parquet(f"{path}/batch={FIRST_BATCH}")
    features_df = write_feature_tables(read_events(output_dir), output_dir, utc_now())
    _commit_end_offsets(decoded_df, data_dir, output_dir, group)
    return _add_correction_counts(features_df, mismatches_df)


def _commit_end_offsets(
    messages_df: DataFrame, data_dir: str, output_dir: str, group: str
) -> None:
    """Commit each partition's end offset for the group, skipping partitions already at it."""
    spark = messages_df.sparkSession
    table_name = "offset_commits"
    if Folder(spark, data_dir).holds(f"{table_name}.parquet"):
        commits_table = get_or_create_working_copy(
            spark, data_dir, output_dir, table_name
        )
    else:
        commits_table = BatchTable(
            spark, table_path(output_dir, table_name), TABLE_SCHEMAS[table_name]
        )
    end_offsets_df = messages_df.groupBy("partition_no").agg(
        F.expr("max(offset_no) + 1 AS next_offset")
    )
    changed_offsets_df = materialize(
        end_offsets_df.subtract(delivery.get_group_offsets(commits_table.read(), group))
    )
    if not changed_offsets_df.isEmpty():
        new_commits_df = delivery.build_next_commits(
            changed_offsets_df, commits_table.read(), group, utc_now()
        )
        commits_table.append(
            new_commits_df, f"repair-{len(commits_table.batches()):08d}"
        )


def _add_correction_counts(
    features_df: DataFrame, mismatches_df: DataFrame
) -> DataFrame:
    deltas_df = from_both_sides(
        mismatches_df, F.expr("offered_copies - stored_copies AS lacking")
    )
    corrections_df = deltas_df.groupBy(F.struct(*ENTITY_KEY).alias("subject")).agg(
        F.expr("sum(greatest(lacking, 0)) AS inserted_rows"),
        F.expr("sum(greatest(-lacking, 0)) AS deleted_rows"),
    )
    joined_df = features_df.join(
        corrections_df, F.struct(*ENTITY_KEY) == F.col("subject"), "left"
    )
    return joined_df.drop("subject").fillna(0, ["inserted_rows", "deleted_rows"])
