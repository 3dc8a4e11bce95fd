"""Inverted multi-index for unit vectors (Babenko and Lempitsky).

Each half of a vector has its own codebook, and the cells are the Cartesian product of the two.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa

MAX_CORES = 256
_MIN_CORE_SAMPLES = 16
_KMEANS_ITERATIONS = 12
_CALIBRATION_PAIRS = 4000
_ROWS_PER_CHUNK = 4096
# Prevents rounding error from assigning two vectors that fail the exact check to the same core.
_CORE_MARGIN = 1e-9


class MultiIndex(NamedTuple):
    """Two codebooks, the number of cells to probe per vector, and the centroids of dense clusters.

    A *core* is the set of vectors within half the threshold angle of a dense cluster's centroid. By
    the triangle inequality they all match each other, so pairwise comparison can be skipped.
    """

    codebooks: tuple[np.ndarray, np.ndarray]
    visits: int
    centres: np.ndarray
    core_cosine: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, centroids: int, threshold: float, target_recall: float
    ) -> MultiIndex:
        """Train on a sample of unit vectors and calibrate the probe count to ``target_recall``."""
        rng = np.random.default_rng(0)
        core_cosine = np.sqrt((1 + threshold) / 2) + _CORE_MARGIN
        core_centroids, unassigned = _find_dense_centroids(sample, core_cosine)
        sample = np.concatenate([core_centroids, unassigned])
        halves = np.array_split(sample, 2, axis=1)
        codebooks = tuple(
            _fit_kmeans(half, min(centroids, len(sample)), rng) for half in halves
        )
        index = cls(codebooks, 1, core_centroids, core_cosine)
        return index._replace(
            visits=index._visits_for(sample, threshold, target_recall, rng)
        )

    def width(self) -> int:
        """Return the vector dimension covered by the codebooks."""
        return sum(codebook.shape[1] for codebook in self.codebooks)

    def nearest_cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cells to probe for each vector, starting with its assigned (nearest) cell."""
        return np.stack(list(islice(self.traverse(vectors), self.visits)), axis=1)

    def cores(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's core index, or -1 if it is not in a core."""
        in_core = vectors @ self.centres.T >= self.core_cosine
        return np.column_stack([~in_core.any(axis=1), in_core]).argmax(axis=1) - 1

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each vector's next-nearest cell using the multi-sequence algorithm.

        With both codebooks sorted by distance, the visited cells form a prefix of each grid row.
        The next cell is the nearest among the first unvisited cells of the rows.
        """
        distances = list(
            map(_centroid_distances, np.array_split(vectors, 2, axis=1), self.codebooks)
        )
        first_order, second_order = (
            half.argsort(axis=1, kind="stable") for half in distances
        )
        first_dists, second_dists = (np.sort(half, axis=1) for half in distances)
        height = first_dists.shape[1]
        width = second_dists.shape[1]
        second_dists = np.column_stack([second_dists, np.full(len(vectors), np.inf)])
        frontier = first_dists + second_dists[:, :1]
        n_visited = np.zeros(first_dists.shape, np.int64)
        vec_idx = np.arange(len(vectors))
        for step in range(height * width):
            row = frontier[:, : step + 1].argmin(axis=1)
            column = n_visited[vec_idx, row]
            yield first_order[vec_idx, row] * width + second_order[vec_idx, column]
            n_visited[vec_idx, row] += 1
            frontier[vec_idx, row] = (
                first_dists[vec_idx, row] + second_dists[vec_idx, column + 1]
            )

    def _visits_for(
        self,
        sample: np.ndarray,
        threshold: float,
        recall: float,
        rng: np.random.Generator,
    ) -> int:
        """Return the probe count that reaches ``recall`` on pairs exactly at the threshold.

        These pairs are the worst case. A sample of a large table contains few real matches, so
        pairs are synthesized by rotating each sampled vector towards another one, which follows the
        data distribution.
        """
        queries, directions = sample[
            rng.integers(len(sample), size=(2, _CALIBRATION_PAIRS))
        ]
        directions = directions + 1e-3 * rng.standard_normal(queries.shape)
        directions -= queries * (queries * directions).sum(axis=1, keepdims=True)
        neighbours = threshold * queries + np.sqrt(1 - threshold**2) * _l2_normalize(
            directions
        )
        query_cells = next(self.traverse(queries))
        neighbour_cells = next(self.traverse(neighbours))
        is_recalled = np.zeros(len(queries), bool)
        n_probes = 0
        for query_probes, neighbour_probes in zip(
            self.traverse(queries), self.traverse(neighbours)
        ):
            is_recalled |= (query_probes == neighbour_cells) | (
                neighbour_probes == query_cells
            )
            n_probes += 1
            if is_recalled.mean() >= recall:
                break
        return n_probes


def normalize_embeddings(embeddings: pa.Array, width: int | None = None) -> np.ndarray:
    """L2-normalize finite-valued embeddings in double precision, zero-padded to ``width``."""
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max() if width is None else width))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return _l2_normalize(matrix)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 0.5)


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, minus each point's squared norm."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _fit_kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), n_clusters, replace=False)]
    chunks = np.array_split(points, 1 + len(points) // _ROWS_PER_CHUNK)
    for _ in range(_KMEANS_ITERATIONS):
        labels = np.concatenate(
            [_centroid_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=n_clusters)[:, None]
        np.add.at(sums, labels, points)
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


def _find_dense_centroids(
    sample: np.ndarray, core_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroids of dense clusters in the sample, and the unassigned vectors."""
    centroids = [sample[:0]]
    is_unassigned = np.ones(len(sample), bool)
    for row, vector in enumerate(sample[:MAX_CORES]):
        is_member = is_unassigned & (sample @ vector >= core_cosine)
        if is_unassigned[row] and is_member.sum() >= _MIN_CORE_SAMPLES:
            centroids.append(
                _l2_normalize(sample[is_member].mean(axis=0, keepdims=True))
            )
            is_unassigned &= ~is_member
    return np.concatenate(centroids), sample[is_unassigned]
