"""An exact Jaccard self-join of documents, as a blocked product of their n-gram incidence matrix.

Pairwise overlaps are the product of the document-by-shingle matrix with its transpose. Bounds
derived from the set sizes prune all but a few blocks of that product:

1. Prefix filtering: a set of n shingles shares at least ceil(t * n) with any match. The remainder
   is its *slack*. Under a global shingle order, matching sets therefore share many of their first
   shingles, so only these prefixes are counted over the corpus.
2. Candidate selection: only the slack + 1 rarest shingles of a prefix are needed, since matching
   sets share one of them. A set is pruned if no other document has any, as most sets are.
3. Blocking: each such shingle maps to a block, identified by the first set of a similar size that
   also uses it as a key. Near-duplicates share most shingles, so each lands in only a few blocks.
4. Verification: within a block the full sets are multiplied in tiles of bounded size, and pairs
   below the overlap required for their sizes are dropped. A tile emits one row per document
   rather than per pair.

Shingles are compared by 56-bit hashes and their lengths, full sets by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    iter_group_tables,
    text_hash,
    apply_text_kernel,
)
from shelfrank.llm.components import (
    LINK_SUMMARY_SCHEMA,
    connected_components,
    summarize_links,
)
from shelfrank.llm.incidence import (
    count_overlaps,
    build_shingle_sets,
    jaccard_match_mask,
)
from shelfrank.operators.shuffles import broadcast_if_small
from shelfrank.sources.scratch import Materializer, scratch_table, workspace

# Each row counts as at least this many shingles, which bounds both a stripe's rows and its bytes.
_SHINGLES_PER_ROW = 512
_SET = ["node", "id", "copies", "n_shingles"]
_TILE = ["block", "low_stripe", "high_stripe"]


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    stripe_rows: int = 1500,
) -> DataFrame:
    """Link documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``, ``tag`` (a hash of its text), ``n_shingles``,
    ``component_id`` (the smallest id in its connected component) and ``n_links`` (its number of
    direct matches). There are no false negatives, and the threshold is inclusive. Identical sets
    are deduplicated before comparison. If ``count_links`` is false, ``n_links`` is omitted, and
    members of a large block that match its pivot are not compared with each other, only with the
    members that do not.

    A null text or one without words has no shingles and is its own component. A row with a null
    id has no links and a null component. Duplicate rows are treated like any other duplicates,
    and links of rows with the same id belong to the same component. Texts are never truncated,
    other columns are ignored, and an empty input gives an empty result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("the threshold must lie in (0, 1], and a shingle needs a word")
    bound = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    with workspace(docs.sparkSession) as materialize:
        prefixes = materialize(
            _shingle_texts(texts.withColumn("tag", text_hash()), shingle_words, bound)
        )
        shared_shingles, candidate_ids = _count_prefixes(prefixes, bound, materialize)
        candidate_texts = texts.join(
            broadcast_if_small(candidate_ids), "doc_id", "semi"
        )
        sets = materialize(
            _deduplicate_sets(_shingle_texts(candidate_texts, shingle_words))
        )
        members = materialize(
            _assign_blocks(
                materialize(_select_blocking_keys(sets, shared_shingles, bound)),
                materialize,
            )
        )
        summaries = materialize(
            _compare_within_blocks(
                sets, members, bound, count_links, stripe_rows, materialize
            )
        )
        components = connected_components(summaries.select("id", "root"), materialize)

        link_counts = summaries.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        set_results = sets.join(link_counts, "node", "left").join(
            components, "id", "left"
        )
        # Null out the join key of rows without an id so that they match nothing.
        keyed = prefixes.withColumn(
            "digest", F.when(F.isnotnull("doc_id"), F.col("digest"))
        )
        n_links = F.coalesce("n_links", F.lit(0)) + F.coalesce(
            F.col("copies") - 1, F.lit(0)
        )
        result = keyed.join(set_results, "digest", "left").select(
            "doc_id",
            "tag",
            keyed["n_shingles"],
            F.coalesce("component_id", "id", "doc_id").alias("component_id"),
            *([n_links.alias("n_links")] if count_links else []),
        )
        return scratch_table(result)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each connected component of ``jaccard_join``.

    All columns are preserved. Rows with a null id or without words are always kept, as are exact
    duplicates of a kept row.
    """
    components = jaccard_join(docs, shingle_words, threshold, count_links=False)
    duplicates = scratch_table(
        components.filter("doc_id != component_id").select("doc_id", "tag")
    )
    is_duplicate = (docs["doc_id"] == duplicates["doc_id"]) & (
        text_hash() == duplicates["tag"]
    )
    return docs.join(broadcast_if_small(duplicates), is_duplicate, "anti")


def _prefix_size(size: int, bound: Fraction) -> int:
    """Return the prefix length: the slack plus the overlap required between matching prefixes."""
    min_overlap = ceil(size * bound)
    return min(size, size - min_overlap + max(1, ceil(min_overlap * (1 - bound))))


def _max_missing_shingles(bound: Fraction) -> Column:
    """Return the slack: the maximum number of a set's shingles that a matching set can lack."""
    return F.expr(
        f"n_shingles * {bound.denominator - bound.numerator} DIV {bound.denominator}"
    )


def _shingle_texts(
    texts: DataFrame, width: int, prefix_bound: Fraction | None = None
) -> DataFrame:
    """Replace each text with its shingle set's size, digest and shingles (or only their prefix)."""

    def shingle_batch(batch: pa.Array) -> list:
        sets = build_shingle_sets(batch, width)
        sizes = list(map(len, sets))
        digests = list(map(xxhash.xxh3_128_digest, sets))
        if prefix_bound is not None:
            sets = [
                shingles[: _prefix_size(len(shingles), prefix_bound)]
                for shingles in sets
            ]
        return [
            sizes,
            digests,
            to_list_array(np.concatenate(sets), sizes_to_offsets(list(map(len, sets)))),
        ]

    schema = "n_shingles long, digest binary, shingles array<long>"
    return apply_text_kernel(texts, schema, lambda: shingle_batch).drop("text")


def _count_prefixes(
    prefixes: DataFrame, bound: Fraction, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the shingles that occur in multiple prefixes, and the ids that may have a match."""
    valid_prefixes = prefixes.filter("doc_id IS NOT NULL AND n_shingles > 0")
    entries = valid_prefixes.select("doc_id", F.explode("shingles").alias("shingle"))
    shingle_counts = entries.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("doc_id")
    )
    # Shingles unique to one document are aggregated into a single row for that document.
    shingle_if_shared = F.expr("IF(holders > 1, shingle, NULL) AS shingle")
    id_if_unique = F.expr("IF(holders = 1, doc_id, NULL) AS doc_id")
    counts = materialize(
        shingle_counts.groupBy(shingle_if_shared, id_if_unique).agg(
            F.sum("holders").alias("holders")
        )
    )
    unique_counts = counts.filter("shingle IS NULL").selectExpr(
        "doc_id", "holders AS n_own"
    )
    by_id = valid_prefixes.groupBy("doc_id").agg(
        F.max(_max_missing_shingles(bound)).alias("slack"), F.expr("count(*) n")
    )
    candidates = by_id.join(unique_counts, "doc_id", "left").filter(
        "coalesce(n_own, 0) <= slack OR n > 1"
    )
    return counts.filter("shingle IS NOT NULL").drop("doc_id"), materialize(
        candidates.select("doc_id")
    )


def _deduplicate_sets(shingled: DataFrame) -> DataFrame:
    sets = shingled.groupBy("digest", "n_shingles").agg(
        F.min("doc_id").alias("id"),
        F.count("*").alias("copies"),
        F.first("shingles").alias("shingles"),
    )
    return sets.withColumn("node", F.monotonically_increasing_id())


def _select_blocking_keys(
    sets: DataFrame, shared_shingles: DataFrame, bound: Fraction
) -> DataFrame:
    """Return blocking ``keys`` per set and size class, from the shared ones of its rarest shingles.

    A size class spans a power of two. A set is assigned to its own class and to those of all larger
    sets it could match.
    """
    min_overlap = F.col("n_shingles") - _max_missing_shingles(bound)
    ceil_numerator = (
        min_overlap * (bound.denominator - bound.numerator) + bound.denominator - 1
    )
    prefix_overlap = F.greatest(
        F.call_function("div", ceil_numerator, F.lit(bound.denominator)), F.lit(1)
    )
    prefix = F.slice(
        "shingles", 1, (_max_missing_shingles(bound) + prefix_overlap).cast("int")
    )
    entries = sets.select("node", F.explode(prefix).alias("shingle")).join(
        shared_shingles, "shingle"
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("holders", "shingle")))[
        "shingle"
    ]
    sorted_shingles = (
        entries.repartition("node").groupBy("node").agg(rarest_first.alias("shingles"))
    )
    # Unshared shingles are the rarest but are not in the list, so count the cutoff from the end.
    n_keys = F.greatest(F.size("shingles") - prefix_overlap + 1, F.lit(0)).cast("int")

    def build_keys(size_class: Column) -> Column:
        return F.transform(
            F.slice("shingles", 1, n_keys),
            lambda shingle: F.xxhash64(shingle, size_class),
        )

    max_match_size = F.expr(f"n_shingles * {bound.denominator} DIV {bound.numerator}")
    size_classes = F.sequence(
        F.length(F.bin("n_shingles")), F.length(F.bin(max_match_size))
    )
    by_size_class = sorted_shingles.join(sets.select(_SET), "node").withColumn(
        "class", F.explode(size_classes)
    )
    return by_size_class.select(
        *_SET, "class", build_keys(F.col("class")).alias("keys")
    )


def _assign_blocks(blocking_keys: DataFrame, materialize: Materializer) -> DataFrame:
    """Return one row for each set and each ``block`` that it belongs to."""
    entries = blocking_keys.withColumn("key", F.explode("keys"))
    leaders = entries.groupBy("key").agg(
        F.min("id").alias("leader"), F.count("*").alias("n")
    )
    with_leaders = entries.join(materialize(leaders.filter("n > 1").drop("n")), "key")
    return with_leaders.select(
        *_SET, F.xxhash64("leader", "class").alias("block")
    ).distinct()


def _compare_within_blocks(
    sets: DataFrame,
    members: DataFrame,
    bound: Fraction,
    count_links: bool,
    stripe_rows: int,
    materialize: Materializer,
) -> DataFrame:
    """Compare the sets within each block pairwise and summarize the links.

    A block is partitioned into stripes, and each pair of stripes forms a tile. Members attached to
    their block's pivot go into separate stripes, which are not compared with each other.
    """
    full_sets = sets.select("node", "shingles")
    load = F.greatest("n_shingles", F.lit(_SHINGLES_PER_ROW)) / (
        _SHINGLES_PER_ROW * stripe_rows
    )
    members = members.withColumn("load", F.least(load, F.lit(1.0)))
    if count_links:
        members = members.withColumn("pivot_id", F.lit(None).cast("long"))
        memberships = members.groupBy("node").agg(
            F.collect_list("block").alias("blocks")
        )
        full_sets = full_sets.join(memberships, "node")
    else:
        members = materialize(_with_pivots(members, full_sets, bound, materialize))
    is_attached = F.isnotnull("pivot_id")
    stripe_counts = members.groupBy("block").agg(
        F.ceil(F.sum(F.when(~is_attached, F.col("load")).otherwise(0))).alias(
            "n_loose"
        ),
        F.ceil(F.sum(F.when(is_attached, F.col("load")).otherwise(0))).alias(
            "n_attached"
        ),
    )
    members_to_compare = members.join(
        materialize(stripe_counts.filter("n_loose > 0")), "block"
    )
    n_loose = F.col("n_loose")
    n_attached = F.col("n_attached")
    node_hash = F.xxhash64("node")
    stripe = F.when(is_attached, n_loose + F.pmod(node_hash, n_attached)).otherwise(
        F.pmod(node_hash, n_loose)
    )
    paired_stripes = F.sequence(
        F.lit(0), F.when(is_attached, n_loose).otherwise(n_loose + n_attached) - 1
    )
    tiles = (
        members_to_compare.join(full_sets, "node")
        .select("*", stripe.alias("stripe"), F.explode(paired_stripes).alias("other"))
        .withColumn("low_stripe", F.least("stripe", "other"))
        .withColumn("high_stripe", F.greatest("stripe", "other"))
        .select(*_TILE, "stripe", "id", "copies", *full_sets.columns)
    )
    by_tile = tiles.repartition(*_TILE).sortWithinPartitions(*_TILE)
    summaries = by_tile.mapInArrow(partial(_multiply_tiles, bound), LINK_SUMMARY_SCHEMA)
    return summaries.union(
        members.filter(is_attached).select("node", "id", "pivot_id", F.lit(0))
    )


def _with_pivots(
    members: DataFrame, full_sets: DataFrame, bound: Fraction, materialize: Materializer
) -> DataFrame:
    """Add ``pivot_id`` to members that match a large block's pivot, its most duplicated set."""
    pivot = F.min_by(F.struct("node", "id"), F.struct(-F.col("copies"), "id", "node"))
    blocks = members.groupBy("block").agg(
        F.sum("load").alias("load"), pivot.alias("pivot")
    )
    large_blocks = materialize(blocks.filter("load > 1").select("block", "pivot.*"))
    large_block_members = materialize(
        members.join(large_blocks, "block", "semi").select(
            "block", "node", "n_shingles"
        )
    )
    # Large blocks are rare, so broadcast them to avoid shuffling the sets of all other blocks.
    pivots = full_sets.join(broadcast_if_small(large_blocks), "node")
    pivots = materialize(
        pivots.selectExpr("block", "id AS pivot_id", "shingles AS pivot_shingles")
    )
    pivot_pairs = full_sets.join(broadcast_if_small(large_block_members), "node").join(
        pivots, "block"
    )
    overlap = F.size(F.array_intersect("shingles", "pivot_shingles")).cast("long")
    total_size = F.col("n_shingles") + F.size("pivot_shingles")
    is_match = (
        overlap * (bound.numerator + bound.denominator) >= total_size * bound.numerator
    )
    attached_members = pivot_pairs.filter(is_match).select("block", "node", "pivot_id")
    return members.join(attached_members, ["block", "node"], "left")


def _multiply_tiles(
    bound: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile in iter_group_tables(batches, _TILE):
        stripes = tile["stripe"].to_numpy()
        low, high = (tile[name][0].as_py() for name in _TILE[1:])
        sides = np.flatnonzero(stripes == low), np.flatnonzero(stripes == high)
        if min(map(len, sides)) == 0:
            continue
        match_mask = jaccard_match_mask(
            *map(tile["shingles"].combine_chunks().take, sides), bound
        )
        if low == high:
            match_mask = np.triu(match_mask, 1)
        if "blocks" in tile.column_names:
            match_mask &= _first_shared_block_mask(tile, sides)
        if match_mask.any():
            yield summarize_links(tile, *sides, match_mask)


def _first_shared_block_mask(
    tile: pa.Table, sides: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Return a mask of the pairs that share no earlier block, so each link is counted only once."""
    memberships = tile["blocks"].combine_chunks()
    blocks = memberships.flatten().to_numpy()
    offsets = sizes_to_offsets(memberships.value_lengths())
    is_earlier = blocks < tile["block"][0].as_py()
    earlier_blocks = to_list_array(
        blocks[is_earlier], sizes_to_offsets(is_earlier)[offsets]
    )
    return count_overlaps(*map(earlier_blocks.take, sides)) == 0
