"""Model registry jobs for saved models and their training run history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.vectors import norm
from shelfrank.schemas import ITEM, VISITOR, Entity
from shelfrank.sources.models import StoredModel, load_model, open_model_store
from shelfrank.sources.scratch import resolve_output_dir
from shelfrank.sources.tables import read_table, replace_table


def save_and_load_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    version: str | None = None,
    publish: bool = False,
) -> DataFrame:
    """Save a model and its ID mappings as a versioned bundle, then reload and summarize it."""
    source_model = load_model(spark, model_dir or data_dir)
    store = open_model_store(spark, resolve_output_dir(spark, output_dir))
    loaded_model = store.load(
        store.save(source_model.both(), version, copied_from=source_model.path).version
    )
    if publish:
        store.publish(loaded_model.version)
    return _summarize_factors(loaded_model, VISITOR).unionByName(
        _summarize_factors(loaded_model, ITEM)
    )


def _summarize_factors(model: StoredModel, entity: Entity) -> DataFrame:
    factors_df = model.factors(entity).withColumn("norm", norm("factors"))
    return factors_df.select(
        F.lit(entity.name).alias("entity"),
        F.count("*").alias("id_count"),
        F.min(entity.code).alias("lowest_code"),
        F.max(entity.code).alias("highest_code"),
        F.max(F.size("factors")).alias("vector_length"),
        F.expr(
            "count_if(array_min(factors) = 0 AND array_max(factors) = 0) AS zero_vectors"
        ),
        F.avg("norm").alias("mean_norm"),
        F.max("norm").alias("max_norm"),
    )
