"""Build rows of the document-by-n-gram incidence matrix and multiply blocks of those rows."""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfrank.llm.batches import (
    EncodedWords,
    combine_hashes,
    expand_ranges,
    sizes_to_offsets,
    rolling_reduce,
    slices_by_size,
)

_LENGTH_BITS, _HASH_BITS = 7, 56
# A dense matmul performs about this many multiplications in the time of one scatter-add.
_DENSE_SPEEDUP = 256
_CELLS_PER_CHUNK = 1 << 19


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct codes of each text's ``width``-word shingles, ASCII-lowercased.

    A text with fewer words yields one shingle, or none if it has no words. Each code packs the
    shingle's inverted length above its hash, so the longest and typically rarest sort first.
    """
    words = EncodedWords.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    byte_offsets = sizes_to_offsets(
        pc.binary_length(words.distinct).to_numpy()[words.codes]
    )
    inverted_lengths = np.maximum(
        (1 << _LENGTH_BITS) - 1 - (byte_offsets[width:] - byte_offsets[:-width]), 0
    )
    shingle_hashes = rolling_reduce(hashes, width, combine_hashes) >> np.uint64(
        64 - _HASH_BITS
    )
    codes = inverted_lengths << _HASH_BITS | shingle_hashes.view(np.int64)
    shingle_sets = []
    for start, stop in pairwise(words.offsets.tolist()):
        if stop - start >= width:
            doc_codes = np.sort(codes[start : stop - width + 1])
            shingle_sets.append(
                doc_codes[np.append(True, doc_codes[1:] != doc_codes[:-1])]
            )
        else:
            doc_hash = xxhash.xxh3_64_intdigest(hashes[start:stop].tobytes()) >> 1
            shingle_sets.append(np.array([doc_hash] if stop > start else [], np.int64))
    return shingle_sets


def count_overlaps(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Compute ``left @ right.T`` for sparse binary matrices given as per-row lists of columns.

    Each column contributes the outer product of its left and right rows. Sparse columns are
    accumulated with scatter-adds; frequent columns are gathered into dense blocks and multiplied.
    """
    shape = len(left), len(right)
    left_rows, right_rows = (
        pc.list_parent_indices(side).to_numpy() for side in (left, right)
    )
    encoded = pa.concat_arrays([left.flatten(), right.flatten()]).dictionary_encode()
    left_columns, right_columns = np.split(encoded.indices.to_numpy(), [len(left_rows)])
    left_sizes = np.bincount(left_columns, minlength=len(encoded.dictionary))
    right_sizes = np.bincount(right_columns, minlength=len(encoded.dictionary))
    is_dense = left_sizes * right_sizes * _DENSE_SPEEDUP >= shape[0] * shape[1]
    counts = np.zeros(shape, np.int32)

    dense_indices = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    dense_count = int(is_dense.sum())
    step = max(1, _CELLS_PER_CHUNK // max(shape))
    for start in range(0, dense_count, step):
        width = min(step, dense_count - start)
        left_block = _build_dense_block(
            left_rows, dense_indices[left_columns] - start, (shape[0], width)
        )
        right_block = _build_dense_block(
            right_rows, dense_indices[right_columns] - start, (shape[1], width)
        )
        counts += (left_block @ right_block.T).astype(np.int32)

    is_sparse = ~is_dense[left_columns] & (right_sizes[left_columns] > 0)
    rows = left_rows[is_sparse]
    columns = left_columns[is_sparse]
    if len(rows):
        postings = right_rows[np.argsort(right_columns)]
        offsets = sizes_to_offsets(right_sizes)
        for chunk in slices_by_size(right_sizes[columns], _CELLS_PER_CHUNK):
            sizes = right_sizes[columns[chunk]]
            matched_rows = postings[expand_ranges(offsets[columns[chunk]], sizes)]
            flat_indices = np.repeat(rows[chunk] * shape[1], sizes) + matched_rows
            np.add.at(counts.reshape(-1), flat_indices, np.int32(1))
    return counts


def jaccard_match_mask(
    left: pa.Array, right: pa.Array, threshold: Fraction
) -> np.ndarray:
    """Return a boolean mask of the set pairs whose Jaccard similarity is at least ``threshold``.

    Sets of sizes a and b meet threshold t if they share at least t / (1 + t) * (a + b) elements.
    """
    left_bounds, right_bounds = (
        threshold.numerator * pc.list_value_length(side).to_numpy().astype(np.int64)
        for side in (left, right)
    )
    scaled_overlaps = count_overlaps(left, right) * np.int64(
        threshold.numerator + threshold.denominator
    )
    scaled_overlaps -= left_bounds[:, None]
    return scaled_overlaps >= right_bounds


def _build_dense_block(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    block = np.zeros(shape, np.float32)
    in_bounds = (columns >= 0) & (columns < shape[1])
    block[rows[in_bounds], columns[in_bounds]] = 1
    return block
