"""Find near-duplicate embeddings with an inverted multi-index and exact pair verification."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.batches import to_list_array, iter_group_tables
from shelfrank.llm.components import (
    LINK_SUMMARY_SCHEMA,
    connected_components,
    summarize_links,
)
from shelfrank.llm.multi_index import MultiIndex, normalize_embeddings
from shelfrank.operators.shuffles import broadcast_if_small
from shelfrank.session import get_compute_parallelism
from shelfrank.sources.scratch import Materializer, scratch_table, workspace

MIN_CENTROIDS, MAX_CENTROIDS = 4, 1024

_log = logging.getLogger(__name__)
_ROWS_PER_STEP = 2048
# ``space`` is the blocking key: only vectors with the same label and dimension are compared.
_CELL = ["space", "cell"]


def find_near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.93,
    target_recall: float = 0.99,
    sample_rows: int = 20_000,
    cell_rows: int = 256,
    stripe_rows: int = 1500,
) -> DataFrame:
    """Link and cluster vectors whose cosine similarity is at least ``threshold``.

    ``vectors`` has columns ``vec_id``, ``embedding`` and ``label``. Returns one row per input row
    with ``vec_id``, ``n_links``, ``component_id`` (the smallest id in its connected component) and
    ``kept``. Only vectors with the same label and dimension are compared.

    The codebooks are trained on at most ``sample_rows`` vectors, with enough centroids for about
    ``cell_rows`` vectors per cell in the largest label. Each vector is assigned to its nearest cell
    and probes enough nearby cells to reach ``target_recall`` for pairs exactly at the threshold;
    recall is higher for closer pairs. Queries are verified against a cell's candidates in double
    precision, ``stripe_rows`` of each at a time, so there are no false positives. Exact duplicates
    are indexed once, and links within the core of a very large cluster are counted without
    pairwise comparison.

    A row has no links if its id or label is null, or if its vector is null, empty, all zeros or
    has a null or non-finite element. A row with a null id gets a null ``component_id`` and is kept.
    Duplicate rows link to each other. Other columns are ignored, and empty input gives empty output.
    """
    if not (0 < threshold <= 1 and 0 < target_recall <= 1):
        raise ValueError("the threshold and the target recall must lie in (0, 1]")
    rows = _with_fingerprint(vectors)
    with workspace(vectors.sparkSession) as materialize:
        nodes = materialize(_deduplicate_vectors(rows))
        summaries = vectors.sparkSession.createDataFrame([], LINK_SUMMARY_SCHEMA)
        if index := _fit_index(nodes, threshold, target_recall, sample_rows, cell_rows):
            indexed = materialize(_with_cells(nodes, index))
            candidates = indexed.withColumn("cell", F.col("home"))
            queries = indexed.withColumn("cell", F.explode("cells")).drop("cells")
            tiles = _build_tiles(candidates, queries, stripe_rows, materialize)
            verified = tiles.mapInArrow(
                partial(_verify_tiles, threshold), LINK_SUMMARY_SCHEMA
            )
            summaries = materialize(
                verified.union(_links_in_cores(indexed, materialize))
            )
        components = connected_components(summaries.select("id", "root"), materialize)
        link_counts = summaries.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        node_results = nodes.join(link_counts, "node", "left").join(
            components, "id", "left"
        )
        component_id = F.coalesce("component_id", "id", "vec_id")
        n_links = F.coalesce("n_links", F.lit(0)) + F.coalesce(
            F.col("copies") - 1, F.lit(0)
        )
        result = rows.join(node_results, ["space", "fingerprint"], "left").select(
            "vec_id",
            n_links.alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
        return scratch_table(result)


def measure_recall(
    vectors: DataFrame,
    dedup_result: DataFrame,
    threshold: float = 0.93,
    query_every: int = 50,
    stripe_rows: int = 1500,
) -> float:
    """Return the recall of ``dedup_result``, the output of ``find_near_duplicates``.

    Ground truth comes from a tiled brute-force comparison of each vector whose id is divisible by
    ``query_every`` against all vectors with the same label. Returns 1 if there are no true links.
    """
    rows = _with_fingerprint(vectors).filter("fingerprint IS NOT NULL")
    candidates = rows.select(
        "space", "embedding", F.col("vec_id").alias("node"), F.lit(0).alias("cell")
    ).withColumn("core", F.lit(-1))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in iter_group_tables(batches, ["tile"]):
            yield pa.record_batch(
                {"pairs": [int(_compare_tile(tile, threshold)[2].sum())]}
            )

    with workspace(vectors.sparkSession) as materialize:
        queries = candidates.filter(F.col("node") % query_every == 0)
        pair_counts = _build_tiles(
            candidates, queries, stripe_rows, materialize
        ).mapInArrow(count_pairs, "pairs long")
        true_links = (pair_counts.agg(F.sum("pairs")).first()[0] or 0) - queries.count()
    found_links = (
        dedup_result.filter(F.col("vec_id") % query_every == 0)
        .agg(F.sum("n_links"))
        .first()[0]
    )
    return found_links / true_links if true_links > 0 else 1.0


def _with_fingerprint(vectors: DataFrame) -> DataFrame:
    """Add the ``space`` key and a 96-bit ``fingerprint``, null for rows that cannot be linked."""
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = is_finite & F.exists("embedding", lambda x: x != 0)
    can_link = F.isnotnull("vec_id") & F.isnotnull("label") & is_valid
    hashes = F.struct(
        F.xxhash64("embedding").alias("high"), F.hash("embedding").alias("low")
    )
    return vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        "embedding",
        F.struct("label", F.size("embedding").alias("length")).alias("space"),
        F.when(can_link, hashes).alias("fingerprint"),
    )


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    grouped = rows.filter("fingerprint IS NOT NULL").groupBy(
        "space", "fingerprint", "embedding"
    )
    nodes = grouped.agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    return nodes.withColumn("node", F.monotonically_increasing_id())


def _fit_index(
    nodes: DataFrame,
    threshold: float,
    target_recall: float,
    sample_rows: int,
    cell_rows: int,
) -> MultiIndex | None:
    space_counts = nodes.groupBy("space").count()
    max_count, max_dim = space_counts.agg(F.max("count"), F.max("space.length")).first()
    if max_count is None:
        return None
    sample = (
        nodes.orderBy("fingerprint", "id")
        .limit(sample_rows)
        .select("embedding")
        .toArrow()
    )
    n_centroids = min(
        max(math.ceil(math.sqrt(max_count / cell_rows)), MIN_CENTROIDS), MAX_CENTROIDS
    )
    unit_vectors = normalize_embeddings(sample["embedding"].combine_chunks(), max_dim)
    index = MultiIndex.fit(unit_vectors, n_centroids, threshold, target_recall)
    _log.info("each vector visits %d of %d cells", index.visits, n_centroids**2)
    return index


def _with_cells(nodes: DataFrame, index: MultiIndex) -> DataFrame:
    """Add each vector's nearest cell (``home``), the ``cells`` it probes, and its ``core``."""

    @F.arrow_udf("home long, cells array<long>, core long")
    def assign_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_STEP):
                unit_vectors = normalize_embeddings(
                    batch.slice(start, _ROWS_PER_STEP), index.width()
                )
                cells = index.nearest_cells(unit_vectors)
                cell_lists = to_list_array(
                    cells.ravel(), np.arange(len(cells) + 1) * cells.shape[1]
                )
                fields = [cells[:, 0], cell_lists, index.cores(unit_vectors)]
                yield pa.StructArray.from_arrays(fields, ["home", "cells", "core"])

    return nodes.drop("fingerprint").select(
        "*", F.inline(F.array(assign_cells("embedding")))
    )


def _links_in_cores(indexed: DataFrame, materialize: Materializer) -> DataFrame:
    members = indexed.filter("core >= 0")
    cores = members.groupBy("space", "core").agg(
        F.min("id").alias("root"), F.sum("copies").alias("n")
    )
    joined = members.join(broadcast_if_small(materialize(cores)), ["space", "core"])
    return joined.select("node", "id", "root", F.col("n") - F.col("copies"))


def _build_tiles(
    candidates: DataFrame,
    queries: DataFrame,
    stripe_rows: int,
    materialize: Materializer,
) -> DataFrame:
    """Partition rows into tiles, each pairing a cell's candidate stripe with a query stripe.

    A stripe is a hash bucket of vectors that all belong to the same core, or to no core. Pairs of
    stripes from the same core are skipped.
    """
    rows = candidates.withColumn("resides", F.lit(True)).unionByName(
        queries.withColumn("resides", F.lit(False)), allowMissingColumns=True
    )
    group_keys = [*_CELL, "core", "resides"]
    stripe_counts = rows.groupBy(*group_keys).agg(
        F.ceil(F.count("*") / stripe_rows).alias("n_stripes")
    )
    stripe = F.explode(F.sequence(F.lit(0), F.col("n_stripes") - 1)).alias("stripe")
    stripes = (stripe_counts := materialize(stripe_counts)).select("*", stripe)
    stripe_key = F.struct("core", "resides", "stripe")
    candidate_stripes = stripes.filter("resides").select(
        *_CELL, stripe_key.alias("host")
    )
    query_stripes = stripes.filter("NOT resides").select(
        *_CELL, stripe_key.alias("guest")
    )
    pairs = candidate_stripes.join(query_stripes, _CELL).filter(
        "host.core < 0 OR host.core != guest.core"
    )
    tile_pairs = pairs.withColumn("tile", F.monotonically_increasing_id())
    tile_lookup = materialize(
        tile_pairs.select(*_CELL, "tile", F.inline(F.array("host", "guest")))
    )
    striped = rows.join(broadcast_if_small(stripe_counts), group_keys).withColumn(
        "stripe", F.pmod(F.xxhash64("node"), "n_stripes")
    )
    assigned = striped.join(broadcast_if_small(tile_lookup), [*group_keys, "stripe"])
    tiles = assigned.drop(*_CELL, "stripe", "n_stripes")
    return tiles.repartition(
        get_compute_parallelism(rows.sparkSession), "tile"
    ).sortWithinPartitions("tile")


def _compare_tile(
    tile: pa.Table, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's query indices, candidate indices, and mask of pairs meeting ``threshold``."""
    unit_vectors = normalize_embeddings(tile["embedding"].combine_chunks())
    is_candidate = tile["resides"].to_numpy()
    is_match = unit_vectors[~is_candidate] @ unit_vectors[is_candidate].T >= threshold
    return np.flatnonzero(~is_candidate), np.flatnonzero(is_candidate), is_match


def _verify_tiles(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile in iter_group_tables(batches, ["tile"]):
        queries, candidates, adjacency = _compare_tile(tile, threshold)
        nodes, cores, home_cells = (
            tile[name].to_numpy() for name in ("node", "core", "home")
        )
        adjacency &= (cores[queries, None] != cores[candidates]) | (
            cores[candidates] < 0
        )
        # If two vectors probe each other's cells, count the pair once, with the lower node as query.
        probed_cells = (
            tile["cells"].combine_chunks().take(candidates).flatten().to_numpy()
        )
        query_cells, inverse = np.unique(home_cells[queries], return_inverse=True)
        positions = np.searchsorted(query_cells[:-1], probed_cells)
        hits = np.flatnonzero(query_cells[positions] == probed_cells)
        is_mutual = np.zeros((len(query_cells), len(candidates)), bool)
        is_mutual[
            positions[hits], hits * len(candidates) // max(len(probed_cells), 1)
        ] = True
        adjacency &= ~is_mutual[inverse] | (nodes[queries, None] < nodes[candidates])
        if adjacency.any():
            yield summarize_links(tile, queries, candidates, adjacency)
