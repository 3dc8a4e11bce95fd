"""Item reports that do not require a trained model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators.companions import rank_co_purchased_items
from shelfrank.operators.merchandising import (
    compute_conversion_funnel,
    rank_daily_top_items,
)
from shelfrank.operators.ranking import DEFAULT_TOP_N
from shelfrank.sources.tables import read_table


def item_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visitors per item at each ordered funnel stage: view, add to cart, purchase."""
    return compute_conversion_funnel(read_table(spark, data_dir, "raw_events"))


def daily_top_items(
    spark: SparkSession, data_dir: str, *, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Rank each day's most popular items as a fallback for cold-start visitors."""
    return rank_daily_top_items(read_table(spark, data_dir, "raw_events"), n)


def items_bought_together(
    spark: SparkSession, data_dir: str, *, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the ``n`` most frequently co-purchased items for each item."""
    return rank_co_purchased_items(read_table(spark, data_dir, "raw_events"), n)
