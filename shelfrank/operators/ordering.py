"""Order-dependent operations that avoid sorting a whole table or a hot key in a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.times import HOUR, time_bucket
from shelfrank.sources.scratch import materialize

# monotonically_increasing_id() stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def with_global_index(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add a consecutive zero-based row index sorted by ``order_by``, which must have no ties.

    Rows are numbered within each range partition, then offset by the sizes of earlier partitions.
    The partitions are checkpointed first, because their sampled bounds could change on a retry.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = materialize(
        sorted_df.withColumn(output_column, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_column, _ROW_BITS).cast("int")
    sizes = dict(numbered.groupBy(partition_id).count().collect())
    offsets = np.cumsum([0, *(sizes.get(i, 0) for i in range(max(sizes, default=0)))])
    local_index = F.col(output_column).bitwiseAND((1 << _ROW_BITS) - 1)
    return numbered.withColumn(
        output_column, F.get(F.lit(offsets), partition_id) + local_index
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Keep the first ``limit`` rows of each group, with their one-based rank in ``rank_column``.

    Spark also applies a constant rank limit before the shuffle, so large groups are pruned on the
    map side.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, rank).filter(F.col(rank_column) <= limit)


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    slice_id: Column,
    value_columns: Sequence[str],
    wanted: Column,
) -> DataFrame:
    """Return the rows matching ``wanted``, with a per-key ``<column>_so_far`` for each value column.

    The running totals include all rows up to and including the current ``order_by`` value.
    ``slice_id`` must be non-decreasing in ``order_by``. It splits a hot key's rows into slices that
    are summed independently.
    """

    def add_totals(slice_total: Column, prior_total: Column) -> Column:
        return slice_total + F.coalesce(prior_total, F.lit(0))

    output_names = {column: f"{column}_so_far" for column in value_columns}
    return _add_cumulative_aggregates(
        df, keys, F.asc(order_by), slice_id, wanted, output_names, F.sum, add_totals
    )


def add_next_occurrence_time(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    condition: Column,
    output_column: str,
    wanted: Column,
    slice_seconds: int = HOUR,
) -> DataFrame:
    """Return the rows matching ``wanted``, with the next time at which ``condition`` holds.

    ``output_column`` is the key's earliest such time at or after the current row's. A hot key's
    rows are split into slices of ``slice_seconds``, which are searched independently.
    """
    marked = df.withColumn("_occurs_at", F.when(condition, F.col(time_column)))
    reversed_slice_id = -time_bucket(F.col(time_column), slice_seconds)
    result = _add_cumulative_aggregates(
        marked,
        keys,
        F.desc(time_column),
        reversed_slice_id,
        wanted,
        {"_occurs_at": output_column},
        F.min,
        F.least,
    )
    return result.drop("_occurs_at")


def _add_cumulative_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    slice_id: Column,
    wanted: Column,
    output_names: dict[str, str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Combine a running aggregate within each slice with the aggregate of the preceding slices."""
    # A nullable slice id would get a not-null filter on only one side of the join, and Spark would
    # then compute ``df`` twice instead of reusing its shuffle.
    sliced = df.withColumn("_slice", F.coalesce(slice_id, F.lit(0)))
    slice_keys = [*keys, "_slice"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        sliced.groupBy(*slice_keys)
        .agg(
            *(aggregate(c).alias(c) for c in output_names),
            F.bool_or(wanted).alias("_is_wanted"),
        )
        .withColumns(
            {f"_before{c}": aggregate(c).over(preceding_window) for c in output_names}
        )
        .filter("_is_wanted")
        .drop("_is_wanted", *output_names)
    )
    slice_window = Window.partitionBy(*slice_keys).orderBy(order_by)
    cumulative_columns = {
        name: combine(aggregate(source).over(slice_window), F.col(f"_before{source}"))
        for source, name in output_names.items()
    }
    # The join drops slices with no row matching ``wanted``, so the window never processes them.
    accumulated = sliced.join(prefix_aggregates, slice_keys).withColumns(
        cumulative_columns
    )
    return accumulated.filter(wanted).select(*df.columns, *cumulative_columns)
