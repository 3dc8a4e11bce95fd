"""Approximate top-N search: queries with similar directions share a shortlist of candidates.

Queries are clustered into cells around centroids. A candidate's affinity to a cell is its score
against the centroid, and the cell's shortlist holds the candidates with the highest affinity. The
required length depends on the data, so it is calibrated by running exact search on a sample of
queries and choosing the length that meets the target recall. Each query is then routed only to its
own cell. All reported scores are exact. The less clustered the vectors are, the longer the
shortlists become; their size as a fraction of the catalogue is logged.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.scoring import COSINE, DOT, SimilarityMetric, to_scoring_matrix
from shelfrank.functions.vectors import (
    count_prior_duplicates,
    fit_spherical_kmeans,
    to_matrix,
    normalize_rows,
)
from shelfrank.operators.ordering import top_n_per_group
from shelfrank.operators.tiles import (
    RANKING_SCHEMA,
    Tiling,
    merge_rankings,
    make_ranking_search,
    get_shard_capacity,
)
from shelfrank.session import run_concurrently
from shelfrank.sources.scratch import materialize

log = logging.getLogger(__name__)

DEFAULT_RECALL = 0.96
MAX_CELLS = 1024
SAMPLED_QUERIES_PER_CELL = 30
SAMPLED_CANDIDATES = 20_000
# Number of queries searched exactly to calibrate the shortlist length.
NUM_PROBE_QUERIES = 1000


class _CellIndex(NamedTuple):
    """Per-cell centroids and affinity thresholds (``bars``), for rankings up to ``depth`` long."""

    centres: np.ndarray
    bars: np.ndarray
    shortlist_length: int
    depth: int


def approximate_top_n(
    queries: DataFrame,
    vectors: DataFrame,
    id_column: str,
    metric: SimilarityMetric = DOT,
    recall: float = DEFAULT_RECALL,
    seed: int = 0,
) -> DataFrame:
    """Approximate ``Catalogue.best`` over ``vectors``, targeting the given ``recall``."""
    if not 0 < recall <= 1:
        raise ValueError("recall must lie in (0, 1]")
    candidates = vectors.select(F.col(id_column).alias("candidate_id"), "factors")
    cell_index = _build_cell_index(queries, candidates, metric, recall, seed)
    num_cells, num_factors = cell_index.centres.shape

    # Split a shortlist across several shards if it exceeds the capacity of one.
    shards_per_cell = math.ceil(
        cell_index.shortlist_length / get_shard_capacity(num_factors)
    )
    routed_queries = materialize(
        _assign_nearest_cell(queries, cell_index.centres)
    ).selectExpr(
        *queries.columns,
        f"explode(sequence(cell * {shards_per_cell}, (cell + 1) * {shards_per_cell} - 1)) AS shard",
    )
    shard_id = F.expr(
        f"cell * {shards_per_cell} + pmod(hash(candidate_id), {shards_per_cell})"
    )
    shortlists = _build_cell_shortlists(candidates, cell_index, metric).withColumn(
        "shard", shard_id
    )
    tiling = Tiling(routed_queries, num_cells * shards_per_cell)
    rankings = tiling.search(
        routed_queries, shortlists, metric, make_ranking_search("depth"), RANKING_SCHEMA
    )
    return rankings if shards_per_cell == 1 else merge_rankings(rankings, metric)


def _build_cell_index(
    queries: DataFrame,
    candidates: DataFrame,
    metric: SimilarityMetric,
    recall: float,
    seed: int,
) -> _CellIndex:
    """Fit cell centroids and affinity thresholds on bounded samples of queries and candidates."""
    (num_candidates, candidate_dim), (num_queries, depth, query_dim) = run_concurrently(
        queries.sparkSession,
        candidates.selectExpr("count(*)", "max(size(factors))").first,
        queries.selectExpr(
            "count(*)", "coalesce(max(depth), 1)", "max(size(factors))"
        ).first,
    )
    num_cells = min(math.isqrt(num_candidates), MAX_CELLS)
    train_size = num_cells * SAMPLED_QUERIES_PER_CELL
    query_sample, candidate_sample = run_concurrently(
        queries.sparkSession,
        lambda: _sample_vectors(
            queries,
            (train_size + NUM_PROBE_QUERIES) / max(num_queries, 1),
            COSINE,
            seed,
        ),
        lambda: _sample_vectors(
            candidates, SAMPLED_CANDIDATES / max(num_candidates, 1), metric, seed
        ),
    )
    query_sample = query_sample[query_sample.any(axis=1)]
    if num_candidates == 0 or len(query_sample) == 0:
        # Nothing to cluster on, so fall back to a single cell that accepts every candidate.
        return _CellIndex(
            np.zeros((1, candidate_dim or query_dim or 1)),
            np.zeros(1),
            max(num_candidates, 1),
            depth,
        )

    centroids = fit_spherical_kmeans(query_sample[:train_size], num_cells)
    sorted_affinities = np.sort(centroids @ candidate_sample.T, axis=1)
    exact_neighbors = _compute_exact_neighbor_affinities(
        candidates, metric, query_sample[-NUM_PROBE_QUERIES:], depth, centroids
    )
    ranks = [
        len(candidate_sample) - sorted_affinities[cell].searchsorted(affinity)
        for cell, affinity in exact_neighbors
    ]
    cutoff_rank = max(depth, int(np.quantile(ranks, recall, method="higher")) + 1)
    fraction = min(cutoff_rank / len(candidate_sample), 1.0)
    tolerance = 1e-12 * normalize_rows(candidate_sample)[1].max()
    thresholds = (
        sorted_affinities[:, -cutoff_rank] - tolerance
        if fraction < 1
        else np.full(len(centroids), -np.inf)
    )
    log.info(
        "searching %d shortlists of about %.1f%% of the catalogue",
        len(centroids),
        100 * fraction,
    )
    return _CellIndex(
        centroids, thresholds, math.ceil(fraction * num_candidates), depth
    )


def _sample_vectors(
    df: DataFrame, fraction: float, metric: SimilarityMetric, seed: int
) -> np.ndarray:
    """Collect roughly ``fraction`` of the vectors to the driver, in random order."""
    sample = df.select("factors").sample(min(fraction, 1.0), seed).toArrow()
    return np.random.default_rng(seed).permutation(
        to_scoring_matrix(sample, metric.normalized)
    )


def _compute_exact_neighbor_affinities(
    candidates: DataFrame,
    metric: SimilarityMetric,
    probes: np.ndarray,
    depth: int,
    centroids: np.ndarray,
) -> Iterator[tuple[int, float]]:
    """Return (probe's cell, affinity to that cell) for each probe's top ``depth`` candidates."""
    probe_cells = (probes @ centroids.T).argmax(axis=1)
    probe_centroids = centroids[probe_cells]

    def select_top_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_scoring_matrix(batch, metric.normalized)
            scores = probes @ vectors.T
            k = min(depth, len(vectors))
            probe_idx = np.repeat(np.arange(len(probes)), k)
            top_idx = np.argpartition(scores, -k, axis=1)[:, -k:].ravel()
            affinity = (probe_centroids[probe_idx] * vectors[top_idx]).sum(axis=1)
            yield pa.record_batch(
                {
                    "probe": probe_idx,
                    "score": scores[probe_idx, top_idx],
                    "own": affinity,
                }
            )

    batch_neighbors = candidates.mapInArrow(
        select_top_per_batch, "probe bigint, score double, own double"
    )
    neighbors = top_n_per_group(
        batch_neighbors, ["probe"], [F.desc("score")], depth, "place"
    ).toArrow()
    return zip(probe_cells[neighbors["probe"].to_numpy()], neighbors["own"].to_numpy())


def _assign_nearest_cell(queries: DataFrame, centroids: np.ndarray) -> DataFrame:
    @F.arrow_udf("int")
    def find_nearest_centroid(factors: pa.Array) -> pa.Array:
        return pa.array((to_matrix(factors) @ centroids.T).argmax(axis=1), pa.int32())

    return queries.withColumn("cell", find_nearest_centroid("factors"))


def _build_cell_shortlists(
    candidates: DataFrame, cell_index: _CellIndex, metric: SimilarityMetric
) -> DataFrame:
    """Replicate each candidate to every ``cell`` whose affinity threshold it meets.

    A ranking needs at most ``depth`` identical vectors, so each batch drops excess duplicates first.
    """

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            # Ties are broken by the lower id, so keep the duplicates with the lowest ids.
            batch = input_batch.sort_by("candidate_id")
            vectors = to_scoring_matrix(batch, metric.normalized)
            retained_idx = np.flatnonzero(
                count_prior_duplicates(vectors) < cell_index.depth
            )
            row_idx, cell_ids = np.nonzero(
                vectors[retained_idx] @ cell_index.centres.T >= cell_index.bars
            )
            for start in range(0, len(row_idx), batch.num_rows):
                chunk = slice(start, start + batch.num_rows)
                yield batch.take(retained_idx[row_idx[chunk]]).append_column(
                    "cell", np.int32(cell_ids[chunk])
                )

    return candidates.mapInArrow(assign_cells, f"{candidates.schema.toDDL()}, cell int")
