"""Vector arithmetic as column expressions, and conversions between Arrow columns and numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ArrowColumn = pa.Array | pa.ChunkedArray
ArrowRows = pa.Table | pa.RecordBatch

_ROWS_PER_COMPARISON = 4096


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product in double precision, summed left to right."""
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def norm(vector: Column | str) -> Column:
    """Return the L2 norm in double precision."""

    def add_square(acc: Column, x: Column) -> Column:
        return acc + x.cast("double") * x

    return F.sqrt(F.aggregate(vector, F.lit(0.0), add_square))


def unpack_lists(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list (0 if null)."""
    lists = _combine_chunks(column)
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths


def pack_lists(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_matrix(column: ArrowColumn, dtype: str | type = np.float64) -> np.ndarray:
    """Stack a column of equal-length vectors into a matrix."""
    values, lengths = unpack_lists(column)
    dim = lengths.max(initial=0)
    if (lengths != dim).any():
        raise ValueError("all vectors must be equally long")
    return values.astype(dtype).reshape(len(lengths), dim)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to a column of vectors."""
    return pack_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def matrix_to_binary(
    matrix: np.ndarray, row_counts: np.ndarray | list[int]
) -> pa.Array:
    """Serialize a matrix to a binary column of raw bytes, with ``row_counts[i]`` rows in value i."""
    end_offsets = np.cumsum(row_counts) * (matrix.shape[1] * matrix.itemsize)
    offsets = np.concatenate([[0], end_offsets]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(matrix))]
    return pa.Array.from_buffers(pa.binary(), len(row_counts), buffers)


def binary_to_array(column: ArrowColumn, dtype: str | type) -> np.ndarray:
    """Read the raw bytes of a binary column as a flat array. The column must not be empty."""
    array = _combine_chunks(column)
    _, offsets, data = array.buffers()
    start, end = np.frombuffer(offsets, np.int32)[
        [array.offset, array.offset + len(array)]
    ]
    return np.frombuffer(data[start:end], dtype)


def compress(array: np.ndarray, row_counts: np.ndarray | list[int]) -> pa.Array:
    """Losslessly compress an array into a binary column, with ``row_counts[i]`` rows in value i.

    Each value is byte-shuffled: the first bytes of all its numbers, then the second bytes, and so
    on. Signs, exponents and the high bytes of ids repeat, but only compress well when contiguous.
    """
    codec = pa.Codec("zstd", compression_level=1)
    data = bytearray()
    offsets = [0]
    for chunk in np.split(np.ascontiguousarray(array), np.cumsum(row_counts)[:-1]):
        for plane in _to_byte_planes(chunk):
            data += codec.compress(np.ascontiguousarray(plane), asbytes=True)
        offsets.append(len(data))
    return matrix_to_binary(np.frombuffer(data, np.uint8)[:, None], np.diff(offsets))


def decompress_into(out: np.ndarray, value: pa.BinaryScalar) -> None:
    """Decompress ``value`` into ``out``, a contiguous array of the original size and dtype."""
    data = pa.decompress(value.as_buffer(), out.nbytes, "zstd", asbytes=True)
    planes = np.frombuffer(data, np.uint8).reshape(out.itemsize, out.size)
    for target, plane in zip(_to_byte_planes(out), planes):
        target[:] = plane


def normalize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized rows and their original norms. Zero rows stay zero."""
    norms = np.sqrt((matrix * matrix).sum(axis=1))
    return matrix / np.where(norms > 0, norms, 1.0)[:, None], norms


def index_within_groups(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run of equal values in a sorted array."""
    starts = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
    return np.arange(len(groups)) - np.repeat(
        starts, np.diff(starts, append=len(groups))
    )


def count_prior_duplicates(matrix: np.ndarray) -> np.ndarray:
    """Return, for each row of a matrix, the number of identical rows that precede it."""
    counts = np.zeros(len(matrix), np.int64)
    if matrix.size:
        row_bytes = np.ascontiguousarray(matrix).view(f"V{matrix[0].nbytes}").ravel()
        order = np.argsort(row_bytes, kind="stable")
        is_new_group = np.zeros(len(matrix), bool)
        for start in range(1, len(matrix), _ROWS_PER_COMPARISON):
            rows = row_bytes[order[start - 1 : start + _ROWS_PER_COMPARISON]]
            is_new_group[start : start + _ROWS_PER_COMPARISON] = rows[1:] != rows[:-1]
        counts[order] = index_within_groups(is_new_group.cumsum())
    return counts


def fit_spherical_kmeans(
    unit_vectors: np.ndarray, k: int, num_iterations: int = 8
) -> np.ndarray:
    """Cluster unit vectors with spherical k-means and return up to ``k`` centroids.

    Half of the centroids are seeded from the first distinct vectors and the rest by farthest-first
    traversal, so that no cluster is left without a centroid.
    """
    distinct = unit_vectors[count_prior_duplicates(unit_vectors) == 0].astype(
        np.float32
    )
    seed_idx = list(range(min((k + 1) // 2, len(distinct))))
    max_similarity = (distinct @ distinct[seed_idx].T).max(axis=1)
    while len(seed_idx) < min(k, len(distinct)):
        seed_idx.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, distinct @ distinct[seed_idx[-1]])
    centroids = distinct[seed_idx]
    for _ in range(num_iterations):
        assignments = (distinct @ centroids.T).argmax(axis=1)
        sums = np.column_stack(
            [np.bincount(assignments, component) for component in distinct.T]
        )
        new_centroids = normalize_rows(sums[sums.any(axis=1)])[0]
        centroids = (
            new_centroids.astype(np.float32) if len(new_centroids) else centroids
        )
    return normalize_rows(centroids.astype(np.float64))[0]


def _to_byte_planes(array: np.ndarray) -> np.ndarray:
    return np.frombuffer(array, np.uint8).reshape(array.size, array.itemsize).T


def _combine_chunks(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
