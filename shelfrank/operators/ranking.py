"""Top-N rankings computed from factor tables, with one row per ranked entry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.scoring import COSINE, SimilarityMetric
from shelfrank.operators.catalogue import Catalogue

DEFAULT_TOP_N = 10


def recommend_items(
    visitors: DataFrame,
    items: DataFrame,
    n: int = DEFAULT_TOP_N,
    exclude_seen: DataFrame | None = None,
) -> DataFrame:
    """Return each visitor's top ``n`` items by dot product, excluding pairs in ``exclude_seen``."""
    return _rank_top_candidates(
        visitors, "visitor_id", items, "item_id", "item_rank", n, exclude_seen
    )


def recommend_visitors(
    items: DataFrame,
    visitors: DataFrame,
    n: int = DEFAULT_TOP_N,
    exclude: DataFrame | None = None,
) -> DataFrame:
    """Return each item's top ``n`` visitors by dot product, excluding pairs in ``exclude``."""
    return _rank_top_candidates(
        items, "item_id", visitors, "visitor_id", "visitor_rank", n, exclude
    )


def find_similar_items(
    query_items: DataFrame,
    items: DataFrame,
    n: int = DEFAULT_TOP_N,
    include_self: bool = True,
    metric: SimilarityMetric = COSINE,
) -> DataFrame:
    """Return the ``n`` nearest ``items`` to each query item, by cosine similarity by default."""
    self_pairs = query_items.selectExpr(
        "item_id AS query_id", "item_id AS candidate_id"
    )
    rankings = Catalogue(items, "item_id", metric).best(
        build_top_n_queries(query_items, "item_id", n),
        None if include_self else self_pairs,
    )
    return flatten(rankings, "item_id", "item_rank", "similar_item_id")


def build_top_n_queries(vectors: DataFrame, id_column: str, n: int) -> DataFrame:
    """Build a top-``n`` query for every row of a factor table."""
    if n < 1:
        raise ValueError("a list needs a length of at least 1")
    return vectors.select(
        F.col(id_column).alias("query_id"), "factors", F.lit(n).alias("depth")
    )


def flatten(
    rankings: DataFrame, query_column: str, rank_column: str, candidate_column: str
) -> DataFrame:
    """Explode rankings into rows of query id, one-based rank, candidate id and ``score``."""
    return rankings.selectExpr(
        "query_id", "posexplode(ranking) AS (index, entry)"
    ).selectExpr(
        f"query_id AS {query_column}",
        f"index + 1 AS {rank_column}",
        f"entry.candidate_id AS {candidate_column}",
        "entry.score",
    )


def _rank_top_candidates(
    query_vectors: DataFrame,
    query_column: str,
    candidates: DataFrame,
    candidate_column: str,
    rank_column: str,
    n: int,
    excluded: DataFrame | None,
) -> DataFrame:
    if excluded is not None:
        excluded = excluded.selectExpr(
            f"{query_column} AS query_id", f"{candidate_column} AS candidate_id"
        )
    rankings = Catalogue(candidates, candidate_column).best(
        build_top_n_queries(query_vectors, query_column, n), excluded
    )
    return flatten(rankings, query_column, rank_column, candidate_column)
