"""Exact top-k vector search for tables of any size.

Candidates are partitioned into shards of bounded size, in descending order of norm. The first shard
is broadcast and every query is ranked against it locally. If that shard holds the whole catalogue,
the search is complete and no scores are shuffled.

Otherwise a query's k-th best score becomes its pruning threshold (the ``bar`` column). A dot product
cannot exceed the product of the two norms, so the query is routed only to shards whose norms are
large enough to meet the threshold, and only candidates that meet it are returned. The cross join of
queries and candidates is never materialized as rows.

Norms do not bound cosine similarity. For that metric, candidates are sharded by direction instead,
and a query takes its threshold from its nearest shard; see ``cones``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import scoring
from shelfrank.functions.parsing import with_pushdown_barrier
from shelfrank.functions.scoring import (
    DOT,
    RANKING_TYPE,
    ROUNDING_SCALE,
    SimilarityMetric,
    CandidateShard,
)
from shelfrank.functions.vectors import dot, norm
from shelfrank.operators.cones import ConeIndex
from shelfrank.operators.ordering import with_global_index
from shelfrank.operators.shuffles import materialize_lookup_table, repartition_evenly
from shelfrank.operators.tiles import (
    RANKING_SCHEMA,
    SearchFunction,
    Tiling,
    merge_rankings,
    split_query_batches,
    get_query_key_columns,
    make_ranking_search,
    get_shard_capacity,
)
from shelfrank.sources.scratch import materialize

# Lowers a threshold by more than any rounding error, so tied candidates are never pruned.
_SCORE_TOLERANCE = 2 / ROUNDING_SCALE


class Catalogue:
    """Candidate vectors ranked by dot product or cosine similarity, with ties broken by lower id."""

    def __init__(
        self,
        vectors: DataFrame,
        id_column: str,
        metric: SimilarityMetric = DOT,
        rows_per_shard: int | None = None,
    ):
        candidates = vectors.select(F.col(id_column).alias("candidate_id"), "factors")
        num_candidates, dimension = candidates.selectExpr(
            "count(*)", "max(size(factors))"
        ).first()
        rows_per_shard = rows_per_shard or get_shard_capacity(dimension or 1)
        self._measure, self._size = metric, num_candidates
        self._shard_count = math.ceil(num_candidates / rows_per_shard)
        self._cones = None
        if metric.normalized and self._shard_count > 1:
            self._cones = ConeIndex(
                candidates, num_candidates, dimension, rows_per_shard
            )
            self._placed, self._shard_count = (
                self._cones.placed,
                self._cones.shard_count,
            )
        else:
            self._placed = self._place_by_length(candidates, rows_per_shard)
            first_shard = scoring.build_shard(
                self._placed.filter("shard = 0").toArrow(), metric
            )
            self._first_shard = vectors.sparkSession.sparkContext.broadcast(
                tuple(first_shard)
            )

    def best(self, queries: DataFrame, excluded: DataFrame | None = None) -> DataFrame:
        """Return the ``ranking`` of the top ``depth`` candidates for each ``query_id``.

        ``queries`` has the columns query_id, factors and depth. ``excluded`` holds the
        (query_id, candidate_id) pairs to omit from the results.
        """
        shard_rankings = self._rank_by_shard(queries, excluded)
        return (
            shard_rankings
            if self._shard_count <= 1
            else merge_rankings(shard_rankings, self._measure)
        )

    def entries(self, queries: DataFrame) -> DataFrame:
        """Like ``best``, but return rows of query_id, ``place`` (1-based), candidate_id and score.

        The sort is distributed across all tasks, so a ranking may be as long as the catalogue.
        """
        scored = self._rank_by_shard(queries, None).select(
            "query_id", "depth", F.inline("ranking")
        )
        sort_score = (
            F.rint(F.col("score") * ROUNDING_SCALE)
            if self._measure.rounded
            else F.col("score")
        )
        sort_keys = ["query_id", 0 - sort_score, "candidate_id"]
        indexed = with_global_index(materialize(scored), sort_keys, "place")
        query_offsets = materialize_lookup_table(
            indexed.groupBy("query_id").agg(F.min("place").alias("first"))
        )
        ranked = indexed.join(query_offsets, "query_id").withColumn(
            "place", F.expr("place - first + 1")
        )
        return ranked.filter("place <= depth").select(
            "query_id", "place", "candidate_id", "score"
        )

    def places(
        self, queries: DataFrame, targets: DataFrame, excluded: DataFrame
    ) -> DataFrame:
        """Compute the rank of each pair in ``targets`` within its query's full dot product ranking.

        Adds ``score``, ``place`` (1-based) and ``candidate_count``. Each shard only reports how
        many of its candidates outrank the target, so the full ranking is never materialized.
        Shards that cannot reach a query's lowest target score are pruned.
        """
        if self._measure != DOT:
            raise ValueError(
                "places are only defined for a catalogue ranked by dot product"
            )
        target_queries = self._with_targets(queries, targets)
        excluded = self._exclusions_by_shard(excluded)
        search_args = (excluded, scoring.count_ahead, scoring.TARGET_RANKS_SCHEMA)
        if self._shard_count <= 1:
            counts = self._search_first(target_queries, *search_args)
        else:
            routing_columns = {
                "shard": F.lit(0),
                "bar": _tie_threshold(F.array_min("target_scores")),
            }
            target_queries = materialize(target_queries.withColumns(routing_columns))
            excluded_counts = excluded.groupBy("query_id").agg(
                F.sum(F.size("excluded")).alias("hidden")
            )
            counts = (
                self._search_first(target_queries, *search_args)
                .unionByName(
                    self._search_routed(
                        self._route_by_bar(target_queries), *search_args
                    )
                )
                .groupBy("query_id", "candidate_id", "score")
                .agg(F.sum("ahead").alias("ahead"))
                .join(materialize(excluded_counts), "query_id", "left")
                .withColumn("ranked", self._size - F.coalesce("hidden", F.lit(0)))
            )
        return counts.selectExpr(
            "query_id",
            "candidate_id",
            "score",
            "ahead + 1 AS place",
            "ranked AS candidate_count",
        )

    def _rank_by_shard(
        self, queries: DataFrame, excluded: DataFrame | None
    ) -> DataFrame:
        """Return each query's partial ranking from every shard that can contribute to its top k."""
        excluded = self._exclusions_by_shard(excluded)
        if self._shard_count <= 1:
            return self._search_first(
                queries, excluded, make_ranking_search("depth"), RANKING_SCHEMA
            )
        shard_queries = queries.select("query_id", "factors", "depth")
        if self._cones is None:
            shard_queries = shard_queries.withColumn("shard", F.lit(0))
            search_initial_shard = self._search_first
        else:
            shard_queries = materialize(
                shard_queries.withColumn("shard", self._cones.nearest())
            )
            search_initial_shard = self._search_routed
        schema = f"{shard_queries.schema.toNullable().toDDL()}, ranking {RANKING_TYPE}"
        search_fn = make_ranking_search("factors", "depth", "shard")
        initial_rankings = materialize(
            search_initial_shard(shard_queries, excluded, search_fn, schema)
        )
        with_threshold = initial_rankings.withColumn(
            "bar", _tie_threshold(F.try_element_at("ranking", "depth")["score"])
        )
        routed_queries = self._route_by_bar(with_threshold.drop("ranking"))
        other_rankings = self._search_routed(
            routed_queries, excluded, make_ranking_search("depth"), RANKING_SCHEMA
        )
        return initial_rankings.drop("factors", "shard").unionByName(
            other_rankings.filter("size(ranking) > 0")
        )

    def _place_by_length(self, candidates: DataFrame, rows_per_shard: int) -> DataFrame:
        if self._shard_count <= 1:
            return candidates.withColumn("shard", F.lit(0))
        # Materialize first: the sort samples its input, which would compute every norm twice.
        with_norms = materialize(candidates.withColumn("length", norm("factors")))
        indexed = with_global_index(
            with_norms, [F.desc("length"), F.asc("candidate_id")], "position"
        )
        return indexed.withColumn(
            "shard", F.expr(f"int(position div {rows_per_shard})")
        )

    def _with_targets(self, queries: DataFrame, targets: DataFrame) -> DataFrame:
        """Add target ids and scores to each query, with one row per target shard (``part``)."""
        candidates = self._placed.selectExpr("candidate_id", "shard AS part", "factors")
        scores = F.transform(
            "targets", lambda target: dot("factors", target["factors"])
        )
        return (
            targets.join(candidates, "candidate_id")
            .groupBy("query_id", "part")
            .agg(F.collect_list(F.struct("candidate_id", "factors")).alias("targets"))
            .join(queries, "query_id")
            .withColumns(
                {"target_ids": F.col("targets.candidate_id"), "target_scores": scores}
            )
            .drop("targets")
        )

    def _exclusions_by_shard(self, excluded: DataFrame | None) -> DataFrame | None:
        """Collect excluded ids per query and shard, so that no array exceeds the shard size."""
        if excluded is None:
            return None
        exclusion_lists = (
            excluded.join(self._placed.select("candidate_id", "shard"), "candidate_id")
            .groupBy("query_id", "shard")
            .agg(F.collect_set("candidate_id").alias("excluded"))
        )
        return (
            exclusion_lists if self._shard_count <= 1 else materialize(exclusion_lists)
        )

    def _route_by_bar(self, queries: DataFrame) -> DataFrame:
        """Replicate each query to every other shard that can meet its score threshold (``bar``)."""
        if self._cones is not None:
            shards = self._cones.within_reach()
        else:
            max_norm_rows = self._placed.groupBy("shard").agg(F.max("length")).collect()
            max_norms = F.lit(
                np.array([max_norm for _, max_norm in sorted(max_norm_rows)])
            )
            # Norms are in descending order, so the qualifying shards form a prefix.
            queries = with_pushdown_barrier(queries, length=norm("factors"))
            qualifying_norms = F.filter(
                max_norms, lambda max_norm: max_norm * F.col("length") >= F.col("bar")
            )
            shards = F.transform(qualifying_norms, lambda _, shard: shard)
        routed_queries = queries.select("*", F.explode(shards).alias("other")).filter(
            "other != shard"
        )
        return routed_queries.drop("shard", "length").withColumnRenamed(
            "other", "shard"
        )

    def _search_first(
        self,
        queries: DataFrame,
        excluded: DataFrame | None,
        search_fn: SearchFunction,
        schema: str,
    ) -> DataFrame:
        broadcast_shard = self._first_shard

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shard = CandidateShard(*broadcast_shard.value)
            return (
                search_fn(shard, chunk)
                for batch in batches
                for chunk in split_query_batches(shard, batch)
            )

        if excluded is not None:
            queries = queries.join(
                excluded.filter("shard = 0").drop("shard"), "query_id", "left"
            )
        return repartition_evenly(queries, *get_query_key_columns(queries)).mapInArrow(
            search_batches, schema
        )

    def _search_routed(
        self,
        routed_queries: DataFrame,
        excluded: DataFrame | None,
        search_fn: SearchFunction,
        schema: str,
    ) -> DataFrame:
        tiling = Tiling(routed_queries, self._shard_count)
        if excluded is not None:
            routed_queries = routed_queries.join(
                excluded, ["query_id", "shard"], "left"
            )
        return tiling.search(
            routed_queries, self._placed, self._measure, search_fn, schema
        )


def _tie_threshold(score: Column) -> Column:
    """Return the lower bound for a tie with ``score``, or negative infinity if it is null."""
    return F.coalesce(score - _SCORE_TOLERANCE * (1 + F.abs(score)), F.lit(-math.inf))
