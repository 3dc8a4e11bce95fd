"""Cogroup queries with the candidate shards they are scored against.

A tile is one shard paired with a bounded number of its queries, which spreads a hot shard across
many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from shelfrank.functions.scoring import (
    RANKING_TYPE,
    ROUNDING_SCALE,
    SimilarityMetric,
    CandidateShard,
    best_candidates,
    build_shard,
)
from shelfrank.functions.vectors import ArrowRows
from shelfrank.session import get_compute_parallelism

# Maximum vectors and total vector elements per shard. A full shard takes 48 MB once built.
SHARD_ROWS = 100_000
SHARD_NUMBERS = 4_000_000
MAX_QUERIES_PER_TILE = 50_000
# A tile returns all of its rankings at once; this many entries take 32 MB.
MAX_ENTRIES_PER_TILE = 2_000_000
# Below this many queries, shuffling and building another shard replica is not worth the cost.
MIN_QUERIES_PER_TILE = 3_000
# Maximum queries and ranking entries per search batch, to bound working memory.
QUERIES_PER_SEARCH = 3_000
ENTRIES_PER_SEARCH = 100_000

RANKING_SCHEMA = f"query_id bigint, depth int, ranking {RANKING_TYPE}"

SearchFunction = Callable[[CandidateShard, ArrowRows], pa.RecordBatch]


def get_shard_capacity(vector_length: int) -> int:
    """Return the maximum number of vectors of the given length per shard."""
    return max(min(SHARD_ROWS, SHARD_NUMBERS // vector_length), 1)


def get_query_key_columns(queries: DataFrame) -> list[str]:
    """Return the key columns of ``queries``. A large query may span several rows, one per ``part``."""
    return [name for name in ("query_id", "part") if name in queries.columns]


class Tiling:
    """Assigns consecutively numbered tiles to queries that have been routed to a ``shard``."""

    def __init__(self, routed_queries: DataFrame, shard_count: int):
        ranking_length = (
            F.least("depth", F.lit(SHARD_ROWS))
            if "depth" in routed_queries.columns
            else F.lit(0)
        )
        shard_stats = routed_queries.groupBy("shard").agg(
            F.count("*"), F.sum(ranking_length)
        )
        query_counts, entry_counts = np.zeros((2, shard_count), np.int64)
        for shard, query_count, entry_count in shard_stats.collect():
            query_counts[shard], entry_counts[shard] = query_count, entry_count
        parallelism = get_compute_parallelism(routed_queries.sparkSession)
        tile_size = min(
            max(query_counts.sum() / parallelism, MIN_QUERIES_PER_TILE),
            MAX_QUERIES_PER_TILE,
        )
        required_tiles = np.maximum(
            query_counts / tile_size, entry_counts / MAX_ENTRIES_PER_TILE
        )
        tile_counts = np.ceil(required_tiles).astype(np.int32)
        tile_offsets = np.cumsum(tile_counts, dtype=np.int32) - tile_counts
        self._tasks = int(np.clip(tile_counts.sum(), 1, 2 * parallelism))
        self._tile_count = F.get(F.lit(tile_counts), "shard")
        self._first_tile = F.get(F.lit(tile_offsets), "shard")

    def search(
        self,
        routed_queries: DataFrame,
        candidates: DataFrame,
        metric: SimilarityMetric,
        how: SearchFunction,
        schema: str,
    ) -> DataFrame:
        """Apply ``how`` to each tile: a subset of a shard's queries and all of its candidates."""

        def search_tile(queries: pa.Table, shard_candidates: pa.Table) -> pa.Table:
            return search_in_portions(
                how, build_shard(shard_candidates, metric), queries
            )

        offset, count = self._first_tile, self._tile_count
        tiled_queries = routed_queries.withColumn(
            "tile",
            offset + F.pmod(F.hash(*get_query_key_columns(routed_queries)), count),
        )
        replicated_candidates = candidates.filter(count > 0).select(
            F.explode(F.sequence(offset, offset + count - 1)).alias("own_tile"),
            "candidate_id",
            F.col("factors").alias("factors"),
        )
        tiles = self._deal_out(tiled_queries, "tile").cogroup(
            self._deal_out(replicated_candidates, "own_tile")
        )
        return tiles.applyInArrow(search_tile, schema)

    def _deal_out(self, rows: DataFrame, tile_col: str) -> GroupedData:
        """Assign tiles to partitions round-robin; hashing so few keys would leave some tasks idle."""
        return rows.repartitionById(self._tasks, tile_col).groupBy(tile_col)


def split_query_batches(
    shard: CandidateShard, queries: ArrowRows
) -> Iterator[ArrowRows]:
    """Yield one or more query batches, each within the search limits or holding a single query."""
    has_depths = "depth" in queries.column_names
    depths = queries["depth"].to_numpy() if has_depths else np.zeros(queries.num_rows)
    entry_offsets = np.append(0, np.clip(depths, 0, len(shard.ids)).cumsum())
    start = 0
    while start < max(queries.num_rows, 1):
        max_queries = (
            entry_offsets.searchsorted(
                entry_offsets[start] + ENTRIES_PER_SEARCH, "right"
            )
            - 1
            - start
        )
        batch_size = int(np.clip(max_queries, 1, QUERIES_PER_SEARCH))
        yield queries.slice(start, batch_size)
        start += batch_size


def search_in_portions(
    how: SearchFunction, shard: CandidateShard, queries: pa.Table
) -> pa.Table:
    """Apply ``how`` to all of a tile's queries, one batch at a time."""
    results = [how(shard, batch) for batch in split_query_batches(shard, queries)]
    # The worker is reused for other tiles, and Arrow's pool would otherwise retain this tile's memory.
    pa.default_memory_pool().release_unused()
    return pa.Table.from_batches(results)


def make_ranking_search(*passthrough_cols: str) -> SearchFunction:
    """Build a search function that returns query_id, ``passthrough_cols`` and the query's ranking."""

    def search(shard: CandidateShard, queries: ArrowRows) -> pa.RecordBatch:
        projected = pa.table(queries.select(["query_id", *passthrough_cols]))
        columns = [column.combine_chunks() for column in projected.columns]
        ranking = best_candidates(shard, queries)
        return pa.record_batch(
            [*columns, ranking], [*projected.column_names, "ranking"]
        )

    return search


def merge_rankings(shard_rankings: DataFrame, metric: SimilarityMetric) -> DataFrame:
    """Merge each query's partial rankings, at most one per shard, and keep the top ``depth`` entries."""
    score_expr = (
        f"rint(one.score * {ROUNDING_SCALE}D)" if metric.rounded else "one.score"
    )
    sortable_expr = f"transform(flatten(parts), one -> struct(0 - {score_expr} AS lack, one AS entry))"
    merged_expr = f"slice(sort_array({sortable_expr}).entry, 1, depth)"
    return (
        shard_rankings.groupBy("query_id", "depth")
        .agg(F.collect_list("ranking").alias("parts"))
        .selectExpr(
            "query_id",
            "depth",
            f"IF(size(parts) = 1, parts[0], {merged_expr}) AS ranking",
        )
    )
