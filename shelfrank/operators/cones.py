"""Shard vectors by direction and prune shards for cosine similarity search.

Vectors are clustered around centroids, and each cluster (cone) is split into shards by angle to its
centroid. Angles obey the triangle inequality, so a query's angle to the centroid and a shard's
minimum and maximum angles bound every cosine in the shard. The centroids are fitted on a sample and
only affect how much is pruned; the bounds are computed over all vectors and are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.parsing import with_pushdown_barrier
from shelfrank.functions.vectors import (
    fit_spherical_kmeans,
    pack_lists,
    to_matrix,
    normalize_rows,
)
from shelfrank.operators.ordering import with_global_index
from shelfrank.sources.scratch import materialize

MAX_CENTROIDS = 1024
CENTROIDS_PER_SHARD = 2
SAMPLES_PER_CENTROID = 30

# arccos is only accurate to about 1e-8 for inputs near 1.
_ANGLE_MARGIN = 1e-6
_CELLS_PER_CHUNK = 2_000_000


class ConeIndex:
    """Index that shards candidates by direction; ``placed`` holds the shard assignments."""

    def __init__(
        self, candidates: DataFrame, size: int, length: int, rows_per_shard: int
    ):
        num_centroids = min(
            CENTROIDS_PER_SHARD * -(-size // rows_per_shard), MAX_CENTROIDS
        )
        sample = candidates.sample(
            min(num_centroids * SAMPLES_PER_CENTROID / size, 1.0), 0
        ).toArrow()
        unit_vectors = np.random.default_rng(0).permutation(
            normalize_rows(to_matrix(sample["factors"]))[0]
        )
        unit_vectors = unit_vectors[unit_vectors.any(axis=1)]
        centroids = (
            fit_spherical_kmeans(unit_vectors, num_centroids)
            if len(unit_vectors)
            else np.eye(1, length)
        )

        indexed = with_global_index(
            materialize(_assign_cones(candidates, centroids)),
            ["cone", "angle", "candidate_id"],
            "place",
        )
        cone_sizes = np.zeros(len(centroids), np.int64)
        for cone, cone_size in indexed.groupBy("cone").count().collect():
            cone_sizes[cone] = cone_size
        shard_counts = -(-cone_sizes // rows_per_shard)
        row_offset = F.get(F.lit(cone_sizes.cumsum() - cone_sizes), "cone")
        shard_offset = F.get(F.lit(shard_counts.cumsum() - shard_counts), "cone")
        shard = shard_offset + F.floor((F.col("place") - row_offset) / rows_per_shard)
        self.placed = indexed.withColumn("shard", shard.cast("int"))
        self.shard_count = int(shard_counts.sum())

        angle_bounds = self.placed.groupBy("shard", "cone").agg(
            F.min("angle"), F.max("angle")
        )
        _, cones, min_angles, max_angles = map(
            np.array, zip(*sorted(angle_bounds.collect()))
        )
        self._rings = (
            centroids,
            cones,
            min_angles - _ANGLE_MARGIN,
            max_angles + _ANGLE_MARGIN,
        )

    def nearest(self) -> Column:
        """Return the shard most likely to contain the nearest neighbours of ``factors``."""
        centroids, cones, min_angles, max_angles = self._rings

        @F.arrow_udf("int")
        def nearest_shard(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for factors in batches:
                for _, angles in _iter_centroid_angles(factors, centroids, len(cones)):
                    angle_gaps = np.maximum(
                        angles[:, cones] - max_angles, min_angles - angles[:, cones]
                    )
                    angle_gaps[cones != angles.argmin(axis=1)[:, None]] = np.inf
                    yield pa.array(angle_gaps.argmin(axis=1), pa.int32())

        return nearest_shard("factors")

    def within_reach(self) -> Column:
        """Return the shards whose cosine upper bound for ``factors`` meets the threshold ``bar``."""
        centroids, cones, min_angles, max_angles = self._rings

        @F.arrow_udf("array<int>")
        def reachable_shards(factors: pa.Array, thresholds: pa.Array) -> pa.Array:
            shard_lists = []
            for rows, angles in _iter_centroid_angles(factors, centroids, len(cones)):
                angle_gaps = np.maximum(
                    angles[:, cones] - max_angles, min_angles - angles[:, cones]
                )
                meets_threshold = (
                    np.cos(np.maximum(angle_gaps, 0))
                    >= thresholds[rows].to_numpy()[:, None]
                )
                shard_lists.append(
                    pack_lists(
                        np.int32(meets_threshold.nonzero()[1]),
                        meets_threshold.sum(axis=1),
                    )
                )
            return pa.concat_arrays(shard_lists)

        return reachable_shards("factors", "bar")


def _assign_cones(candidates: DataFrame, centroids: np.ndarray) -> DataFrame:
    @F.arrow_udf("cone int, angle double")
    def nearest_centroid(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for factors in batches:
            for _, angles in _iter_centroid_angles(factors, centroids, len(centroids)):
                nearest = [np.int32(angles.argmin(axis=1)), angles.min(axis=1)]
                yield pa.StructArray.from_arrays(nearest, ["cone", "angle"])

    assigned = with_pushdown_barrier(candidates, nearest=nearest_centroid("factors"))
    return assigned.select(*candidates.columns, "nearest.*")


def _iter_centroid_angles(
    factors: pa.Array, centroids: np.ndarray, num_columns: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield row slices with their angles to all centroids; zero vectors get an angle of pi / 2."""
    chunk_size = max(1, _CELLS_PER_CHUNK // max(num_columns, len(centroids)))
    for start in range(0, len(factors), chunk_size):
        rows = slice(start, start + chunk_size)
        yield rows, np.arccos(
            np.clip(normalize_rows(to_matrix(factors[rows]))[0] @ centroids.T, -1, 1)
        )
