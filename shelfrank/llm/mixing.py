"""Mix corpus sources to target weights using full epochs plus a weighted sample."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.batches import WORD_PATTERN, text_or_empty, text_hash
from shelfrank.operators.ordering import add_running_totals, with_global_index
from shelfrank.operators.shuffles import broadcast_if_small
from shelfrank.sources.scratch import scratch_table

SourceWeights = Mapping[str | None, float] | Sequence[float]

# Approximate maximum number of documents per sort bucket, regardless of source size.
ROWS_PER_SLICE = 50_000
_MIN_SLICES = 64


def word_count() -> Column:
    """Return the number of words in the ``text`` column."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))


def prose_quality_weight() -> Column:
    """Return a cheap quality weight: the squared fraction of letters and whitespace in the text."""
    non_prose_chars = F.regexp_count("text", F.lit(r"[^\p{L}\p{M}\s]"))
    return F.pow(1 - F.try_divide(non_prose_chars, F.length("text")), 2)


def plan_mixture(
    docs: DataFrame,
    weights: SourceWeights = (3, 1, 2),
    budget_share: float = 1.5,
    max_epochs: int = 2,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each row of ``docs``, which must have a ``source`` column.

    The total budget, ``budget_share`` times the corpus size, is allocated to sources by
    ``weights``: either a mapping, where missing sources have weight 0, or a sequence cycled over
    the sources in code point order. Each ``target`` is capped at ``max_epochs`` times the source
    size, and the excess is redistributed to the other sources by weight. A source first contributes
    as many full epochs as fit its target. The remainder is filled by weighted sampling without
    replacement (Efraimidis-Spirakis): each document gets an exponential key divided by its
    ``quality``, and documents are selected in key order while that moves the source closer to its
    target. Each source therefore deviates from its target by at most half a document.

    ``size`` defaults to the word count and can also be a column of token counts. ``quality``
    defaults to ``prose_quality_weight``. Keys are hash-based, so results are deterministic for a
    given seed.

    Returns one row per input row: ``doc_id``, ``tag`` (the text hash), ``source``, ``size``,
    ``source_size``, ``target``, ``copies`` and ``taken`` (copies times size).

    A null source is treated as a separate source that sorts last. Rows with null or empty text, or
    a null or negative size, get size 0 and no copies. Rows with null, NaN or non-positive quality
    are sampled last. Rows with a null id are included. Rows with the same id, text and source share
    a key and are selected together, as are rows with tied keys. Empty input gives an empty result.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or not all(
        0 <= value < math.inf for value in [*weight_values, budget_share]
    ):
        raise ValueError(
            "there must be weights, and neither they nor the budget may be negative"
        )
    keyed_df = scratch_table(_with_sampling_key(docs, size, quality, seed))
    budgets_df = _allocate_source_budgets(keyed_df, weights, budget_share, max_epochs)
    join_condition = keyed_df["source"].eqNullSafe(budgets_df["name"])
    joined_df = keyed_df.join(broadcast_if_small(budgets_df), join_condition)

    # Log-transformed exponential keys span only a few units, regardless of the weights.
    n_slices = F.greatest(F.col("n_rows") / ROWS_PER_SLICE, F.lit(_MIN_SLICES))
    slice_id = F.floor(F.col("log_key") * n_slices)
    cumulative_df = add_running_totals(
        joined_df, ["source_no"], "log_key", slice_id, ["size"], F.lit(True)
    )
    epochs = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0)))
    remainder = F.col("target") - epochs * F.col("source_size")
    is_sampled = F.col("size_so_far") - F.col("size") / 2 < remainder
    copies = F.when(F.col("size") > 0, epochs + is_sampled.cast("long")).otherwise(0)
    base_cols = ["doc_id", "tag", "source", "size", "source_size", "target"]
    sampled_size = copies * F.col("size")
    return cumulative_df.select(
        *base_cols, copies.alias("copies"), sampled_size.alias("taken")
    )


def mix_sources(docs: DataFrame, **kwargs: object) -> DataFrame:
    """Replicate each row, with all its columns, by its copy count from ``plan_mixture``."""
    sampled_df = plan_mixture(docs, **kwargs).filter("copies > 0")
    plan_df = scratch_table(
        sampled_df.groupBy("doc_id", "tag", "source").agg(F.max("copies").alias("n"))
    )
    join_conditions = [
        docs[name].eqNullSafe(plan_df[name]) for name in ("doc_id", "source")
    ]
    joined_df = docs.join(
        plan_df.hint("shuffle_hash"), [*join_conditions, text_hash() == plan_df["tag"]]
    )
    repeated_rows = F.array_repeat(F.struct(docs["*"]), plan_df["n"].cast("int"))
    return joined_df.select(F.inline(repeated_rows))


def _with_sampling_key(
    docs: DataFrame, size: Column | None, quality: Column | None, seed: int
) -> DataFrame:
    """Select the columns needed for planning and add the log of each row's sampling key."""
    size = word_count() if size is None else size
    quality = (prose_quality_weight() if quality is None else quality).cast("double")
    weight = F.least(
        F.greatest(F.nanvl(quality, F.lit(0.0)), F.lit(1e-300)), F.lit(1e300)
    )
    hash_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", text_hash()), 12)
    exponential = -F.log((hash_bits + 0.5) / 2.0**52)
    return docs.select(
        "doc_id",
        text_hash().alias("tag"),
        "source",
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        (F.log(exponential) - F.log(weight)).alias("log_key"),
    )


def _allocate_source_budgets(
    keyed_df: DataFrame, weights: SourceWeights, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget across an arbitrary number of sources."""
    totals_df = keyed_df.groupBy(F.col("source").alias("name")).agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_rows")
    )
    sources_df = with_global_index(totals_df, [F.asc_nulls_last("name")], "source_no")
    if isinstance(weights, Mapping):
        weight_cases = [
            F.when(F.col("name").eqNullSafe(name), weights[name]) for name in weights
        ]
        weight = F.coalesce(*weight_cases, F.lit(0)).cast("double")
    else:
        weight_cycle = F.array(*(F.lit(float(value)) for value in weights))
        weight = F.get(weight_cycle, (F.col("source_no") % len(weights)).cast("int"))
    cap = F.col("source_size").cast("double") * max_epochs

    # Water-filling: raise ``level``, the budget per unit weight, until no more sources hit the cap.
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        remaining = F.sum("source_size") * budget_share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources_df.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources_df.withColumn("target", F.least(weight * level, cap))
        level = next_level
