"""Score a batch of query vectors against one size-bounded shard of candidates within a task.

A float32 matrix product prefilters the candidates, with a margin for rounding error. Only the
remaining candidates are rescored in float64, element by element, so scores are independent of
batching and identical vectors tie exactly.

A dot product cannot exceed the product of the two norms. Candidates are therefore sorted by
descending norm, and those whose norm is too small to reach a query's top k are pruned unscored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfrank.functions.vectors import (
    ArrowRows,
    count_prior_duplicates,
    pack_lists,
    index_within_groups,
    to_matrix,
    normalize_rows,
    unpack_lists,
)

# Rounded scores are compared to nine decimal places.
ROUNDING_SCALE = 1e9

RANKING_TYPE = "array<struct<candidate_id: bigint, score: double>>"
TARGET_RANKS_SCHEMA = (
    "query_id bigint, candidate_id bigint, score double, ahead bigint, ranked bigint"
)

# Scores are computed one tile of candidates at a time so that they fit in the CPU cache.
_TILE_WIDTH = 8192
_CELLS_PER_TILE = 1_000_000
_CELLS_PER_PASS = 130_000
# Above this many targets, sorting all candidates is cheaper than scanning them once per target.
_MAX_TARGETS_FOR_SCAN = 200

# Score matrix entries in coordinate format: query rows, candidate columns and scores.
_ScoredCells = tuple[np.ndarray, np.ndarray, np.ndarray]
_EMPTY_CELLS = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))


class SimilarityMetric(NamedTuple):
    """Whether vectors are L2-normalized and whether scores are rounded before comparison."""

    normalized: bool
    rounded: bool


DOT = SimilarityMetric(normalized=False, rounded=False)
ROUNDED_DOT = SimilarityMetric(normalized=False, rounded=True)
COSINE = SimilarityMetric(normalized=True, rounded=True)
UNROUNDED_COSINE = SimilarityMetric(normalized=True, rounded=False)


class CandidateShard(NamedTuple):
    """Candidate vectors by descending norm, stored as rows of ``exact`` and columns of ``coarse``.

    ``coarse`` and ``lengths`` (the norms) are divided by ``scale``. ``by_id`` holds the column
    indices sorted by id, and ``id_places`` is its inverse permutation. Every worker holds its own
    shard, so ``exact`` stays float32 when that is lossless to save memory.
    """

    ids: np.ndarray
    by_id: np.ndarray
    id_places: np.ndarray
    exact: np.ndarray
    coarse: np.ndarray
    lengths: np.ndarray
    scale: float
    earlier_copies: np.ndarray
    normalized: bool
    rounded: bool


def to_scoring_matrix(batch: ArrowRows, normalized: bool) -> np.ndarray:
    """Convert the ``factors`` column to a matrix, optionally L2-normalizing its rows."""
    matrix = to_matrix(batch["factors"])
    return normalize_rows(matrix)[0] if normalized else matrix


def build_shard(candidates: ArrowRows, measure: SimilarityMetric) -> CandidateShard:
    """Build a shard for scoring from rows of ``candidate_id`` and ``factors``."""
    ids = candidates["candidate_id"].to_numpy()
    dim = len(candidates["factors"][0]) if len(ids) else 0
    # Convert in small batches over two passes to avoid a second copy of the whole shard.
    batches = list(_slices(len(ids), dim, _CELLS_PER_PASS))
    norms = np.zeros(len(ids))
    for rows in batches:
        norms[rows] = normalize_rows(
            to_scoring_matrix(candidates[rows], measure.normalized)
        )[1]
    order = np.lexsort((ids, -norms))
    ids = ids[order]
    positions = np.argsort(order)
    scale = float(norms.max(initial=0)) or 1.0
    is_float32 = dim > 0 and candidates["factors"].type.value_type == pa.float32()
    dtype = np.float32 if is_float32 and not measure.normalized else np.float64
    vectors = np.empty((len(ids), dim), dtype)
    approx_vectors = np.empty((dim, len(ids)), np.float32)
    for rows in batches:
        converted = to_scoring_matrix(candidates[rows], measure.normalized)
        if converted.shape[1] != dim:
            raise ValueError("all vectors must be equally long")
        vectors[positions[rows]] = converted
    for rows in batches:
        approx_vectors[:, rows] = vectors[rows].T / np.float64(scale)
    by_id = np.argsort(ids)
    return CandidateShard(
        ids=ids,
        by_id=by_id,
        id_places=np.argsort(by_id),
        exact=vectors,
        coarse=approx_vectors,
        lengths=norms[order] / scale,
        scale=scale,
        earlier_copies=count_prior_duplicates(vectors),
        **measure._asdict(),
    )


def best_candidates(shard: CandidateShard, queries: ArrowRows) -> pa.ListArray:
    """Return the top ``depth`` candidates for each query, skipping its ``excluded`` ids.

    Results are sorted by descending score, then ascending id. The optional ``bar`` column sets
    an inclusive minimum score for each query.
    """
    vectors = to_scoring_matrix(queries, shard.normalized)
    k_values = np.minimum(queries["depth"].to_numpy(), len(shard.ids))
    has_min_scores = "bar" in queries.column_names
    min_scores = (
        queries["bar"].to_numpy() if has_min_scores else np.full(len(vectors), -np.inf)
    )
    results = [_EMPTY_CELLS]
    for k in np.unique(k_values[k_values > 0]).tolist():
        query_rows = np.flatnonzero(k_values == k)
        num_groups = min(max(256, 16 * k), len(shard.ids))
        for rows in _slices(
            len(query_rows), max(num_groups, _TILE_WIDTH), _CELLS_PER_TILE
        ):
            chunk = query_rows[rows]
            approx = _ApproxScores(shard, vectors, queries, chunk)
            top_k = _EMPTY_CELLS
            for row, column in _prefilter_top_k(
                shard, approx, k, num_groups, min_scores[chunk]
            ):
                score = _compute_exact_scores(shard, vectors, chunk[row], column)
                meets_min = score >= min_scores[chunk[row]]
                new_cells = chunk[row[meets_min]], column[meets_min], score[meets_min]
                top_k = _top_k_cells(shard, [top_k, new_cells], k)
            results.append(top_k)
    row, column, score = _concat_cells(results)
    order = np.argsort(row, kind="stable")
    entries = pa.StructArray.from_arrays(
        [shard.ids[column[order]], score[order]], ["candidate_id", "score"]
    )
    return pack_lists(entries, np.bincount(row, minlength=len(vectors)))


def count_ahead(shard: CandidateShard, queries: ArrowRows) -> pa.RecordBatch:
    """Count the candidates that outrank each target of a query; see TARGET_RANKS_SCHEMA.

    Targets carry a precomputed dot product and do not have to be in this shard.
    """
    vectors = to_scoring_matrix(queries, shard.normalized)
    target_ids, counts = unpack_lists(queries["target_ids"])
    query_rows = np.repeat(np.arange(len(vectors)), counts)
    targets = _RankTargets(
        query_rows, target_ids, unpack_lists(queries["target_scores"])[0]
    )
    shard_size = len(shard.ids)
    ahead, ranked = np.zeros((2, len(query_rows)), np.int64)
    for rows in _slices(len(vectors), min(shard_size, _TILE_WIDTH), _CELLS_PER_TILE):
        chunk = np.arange(rows.start, rows.stop)
        approx = _ApproxScores(shard, vectors, queries, chunk)
        target_idx = np.arange(*np.searchsorted(query_rows, [rows.start, rows.stop]))
        ranked[target_idx] = (
            shard_size - approx.excluded[query_rows[target_idx] - rows.start]
        )
        scan_idx = target_idx[counts[query_rows[target_idx]] <= _MAX_TARGETS_FOR_SCAN]
        scan_targets = targets.take(scan_idx)._replace(
            owners=query_rows[scan_idx] - rows.start
        )
        ahead[scan_idx] = _count_ahead_by_scan(
            shard, vectors[rows], scan_targets, approx
        )
        for query in chunk[counts[chunk] > _MAX_TARGETS_FOR_SCAN]:
            sort_idx = target_idx[query_rows[target_idx] == query]
            columns = approx.is_ranked(query - rows.start)
            ahead[sort_idx] = _count_ahead_by_sort(
                shard, vectors, targets.take(sort_idx), columns
            )
    columns = [
        queries["query_id"].to_numpy()[query_rows],
        targets.ids,
        targets.scores,
        ahead,
        ranked,
    ]
    return pa.record_batch(
        columns, ["query_id", "candidate_id", "score", "ahead", "ranked"]
    )


class _RankTargets(NamedTuple):
    """Target candidates to rank, each with its query's row index (``owners``) and exact score."""

    owners: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    def take(self, indices: np.ndarray) -> _RankTargets:
        return type(self)(*(column[indices] for column in self))


class _ApproxScores:
    """Float32 scores for a chunk of queries, approximating the exact scores divided by ``scales``.

    Excluded cells score -inf. All candidates tie for a zero query vector, so its scores decrease
    with candidate id to match the tie-break order.
    """

    def __init__(
        self,
        shard: CandidateShard,
        vectors: np.ndarray,
        queries: ArrowRows,
        chunk: np.ndarray,
    ):
        unit_vectors, norms = normalize_rows(vectors[chunk])
        self._shard = shard
        self._directions = unit_vectors.astype(np.float32)
        self._is_zero = norms == 0
        self.scales = norms * shard.scale
        self.margin = _score_error_margin(shard, vectors[chunk])
        excluded_ids = np.zeros(0, np.int64)
        self.excluded = np.zeros(len(chunk), np.int64)
        if "excluded" in queries.column_names:
            excluded_ids, self.excluded = unpack_lists(queries["excluded"].take(chunk))
        columns = shard.by_id[
            np.searchsorted(shard.ids, excluded_ids, sorter=shard.by_id)
        ]
        order = np.argsort(columns)
        self._hidden_rows = np.repeat(np.arange(len(chunk)), self.excluded)[order]
        self._hidden_columns = columns[order]

    def strip(self, rows: np.ndarray, start: int, width: int) -> np.ndarray:
        """Score query ``rows`` against a tile of up to ``width`` candidates from column ``start``."""
        scores = self._directions[rows] @ self._shard.coarse[:, start : start + width]
        scores[self._is_zero[rows]] = -self._shard.id_places[start : start + width]
        excluded = slice(*np.searchsorted(self._hidden_columns, [start, start + width]))
        positions = np.full(len(self.scales), -1)
        positions[rows] = np.arange(len(rows))
        row = positions[self._hidden_rows[excluded]]
        column = self._hidden_columns[excluded] - start
        scores[row[row >= 0], column[row >= 0]] = -np.inf
        return scores

    def is_ranked(self, row: int) -> np.ndarray:
        """Return a boolean mask of the candidates that the query in ``row`` does not exclude."""
        mask = np.ones(len(self._shard.ids), bool)
        mask[self._hidden_columns[self._hidden_rows == row]] = False
        return mask


def _count_ahead_by_scan(
    shard: CandidateShard,
    vectors: np.ndarray,
    targets: _RankTargets,
    approx: _ApproxScores,
) -> np.ndarray:
    """Count candidates ahead of each target using approximate scores, rescoring near ties exactly."""
    scales = approx.scales[targets.owners]
    id_scores = -np.searchsorted(shard.ids, targets.ids, sorter=shard.by_id).astype(
        np.float64
    )
    thresholds = np.divide(targets.scores, scales, out=id_scores, where=scales > 0)
    lower, upper = (
        np.float32(thresholds + sign * approx.margin)[:, None] for sign in (-1, 1)
    )
    ahead = np.zeros(len(thresholds), np.int64)
    for start in range(0, len(shard.ids), _TILE_WIDTH):
        active_idx = np.flatnonzero(thresholds - approx.margin <= shard.lengths[start])
        rows, inverse = np.unique(targets.owners[active_idx], return_inverse=True)
        scores = approx.strip(rows, start, _TILE_WIDTH)
        for batch in _slices(len(active_idx), scores.shape[1], _CELLS_PER_PASS):
            target_idx = active_idx[batch]
            batch_scores = scores[inverse[batch]]
            ahead_bits = np.packbits(batch_scores > upper[target_idx], axis=1)
            near_tie_bits = (
                np.packbits(batch_scores >= lower[target_idx], axis=1) ^ ahead_bits
            )
            row, byte = _nonzero_cells(near_tie_bits != 0)
            entry, bit = _nonzero_cells(
                np.unpackbits(near_tie_bits[row, byte, None], axis=1)
            )
            row = row[entry]
            column = start + 8 * byte[entry] + bit
            near_ties = targets.take(target_idx[row])
            score = _compute_exact_scores(shard, vectors, near_ties.owners, column)
            is_tied = score == near_ties.scores
            has_lower_id = shard.ids[column] < near_ties.ids
            is_ahead = (score > near_ties.scores) | (is_tied & has_lower_id)
            certain_counts = np.bitwise_count(ahead_bits).sum(axis=1, dtype=np.int32)
            ahead[target_idx] += certain_counts + np.bincount(
                row[is_ahead], minlength=len(target_idx)
            )
    return ahead


def _count_ahead_by_sort(
    shard: CandidateShard,
    vectors: np.ndarray,
    targets: _RankTargets,
    is_ranked: np.ndarray,
) -> np.ndarray:
    """Count candidates ahead of one query's targets by sorting targets and candidates together.

    Each target sorts before its own candidate entry, so it does not count itself.
    """
    columns = np.flatnonzero(is_ranked)
    scores = _compute_exact_scores(
        shard, vectors, np.full(len(columns), targets.owners[0]), columns
    )
    ids = np.concatenate([targets.ids, shard.ids[columns]])
    order = np.lexsort((ids, -np.concatenate([targets.scores, scores])))
    cumulative_counts = np.cumsum(order >= len(targets.ids))
    return cumulative_counts[np.argsort(order)[: len(targets.ids)]]


def _slices(num_rows: int, width: int, cells_per_slice: int) -> Iterator[slice]:
    """Split ``num_rows`` rows of the given width into slices of about ``cells_per_slice`` cells."""
    step = max(cells_per_slice // max(width, 1), 1)
    return (
        slice(start, min(start + step, num_rows)) for start in range(0, num_rows, step)
    )


def _prefilter_top_k(
    shard: CandidateShard,
    approx: _ApproxScores,
    k: int,
    num_groups: int,
    min_scores: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the cells that may meet their row's minimum score and be in its top ``k``.

    Columns are assigned round-robin to ``num_groups`` groups. The running group maxima give nearly
    the same threshold as a full top-k selection at much lower cost, and only groups that meet it
    are scanned. No threshold can separate near ties, so cells are yielded in bounded batches.
    """
    scales, margin = approx.scales, approx.margin
    thresholds = np.divide(
        min_scores, scales, out=np.full(len(scales), -np.inf), where=scales > 0
    )
    thresholds = np.maximum(thresholds - margin, np.finfo(np.float32).min)
    running_max = np.full((len(thresholds), num_groups), -np.inf, np.float32)
    width, buffer = num_groups * max(_TILE_WIDTH // num_groups, 1), [_EMPTY_CELLS]
    for start in range(0, len(shard.ids), width):
        rows = np.flatnonzero(thresholds <= shard.lengths[start])
        if len(rows) == 0:
            break
        scores = approx.strip(rows, start, width)
        if padding := -scores.shape[1] % num_groups:
            scores = np.pad(scores, [(0, 0), (0, padding)], constant_values=-np.inf)
        grouped = scores.reshape(len(rows), -1, num_groups)
        group_max = grouped.max(axis=1)
        active_idx = np.flatnonzero(group_max.max(axis=1) >= thresholds[rows])
        rows = rows[active_idx]
        group_max = group_max[active_idx]
        running_max[rows] = np.maximum(running_max[rows], group_max)
        kth_largest = np.partition(running_max[rows], -k, axis=1)[:, -k]
        thresholds[rows] = np.maximum(thresholds[rows], kth_largest - margin)
        positions, groups = _nonzero_cells(group_max >= thresholds[rows, None])
        for batch in _slices(len(positions), grouped.shape[1], _CELLS_PER_PASS):
            position, group = positions[batch], groups[batch]
            group_scores = grouped[active_idx[position], :, group]
            entry, offset = _nonzero_cells(
                group_scores >= thresholds[rows[position], None]
            )
            row = rows[position[entry]]
            column = start + offset * num_groups + group[entry]
            eligible = shard.earlier_copies[column] < k + approx.excluded[row]
            buffer.append(
                (row[eligible], column[eligible], group_scores[entry, offset][eligible])
            )
            if sum(len(cells[0]) for cells in buffer) > _CELLS_PER_PASS:
                filtered, buffer = _filter_by_threshold(buffer, thresholds), [
                    _EMPTY_CELLS
                ]
                yield filtered
    yield _filter_by_threshold(buffer, thresholds)


def _filter_by_threshold(
    parts: list[_ScoredCells], thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    row, column, score = _concat_cells(parts)
    return row[score >= thresholds[row]], column[score >= thresholds[row]]


def _top_k_cells(
    shard: CandidateShard, parts: list[_ScoredCells], k: int
) -> _ScoredCells:
    """Return the top ``k`` cells of each row, sorted by descending score."""
    row, column, score = _concat_cells(parts)
    order = np.lexsort((shard.ids[column], -_to_comparable_scores(shard, score), row))
    top_idx = order[index_within_groups(row[order]) < k]
    return row[top_idx], column[top_idx], score[top_idx]


def _concat_cells(parts: list[_ScoredCells]) -> _ScoredCells:
    return tuple(np.concatenate(part) for part in zip(*parts))


def _score_error_margin(shard: CandidateShard, vectors: np.ndarray) -> float:
    """Return the gap between two approximate scores above which their order is guaranteed."""
    float32_error = 2 * (len(shard.coarse) + 2) * float(np.finfo(np.float32).eps)
    rounding_error = 2 / ROUNDING_SCALE if shard.rounded else 0.0
    scales = normalize_rows(vectors)[1] * shard.scale
    return float32_error + min(
        rounding_error / float(scales[scales > 0].min(initial=np.inf)), 2.0
    )


def _nonzero_cells(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _compute_exact_scores(
    shard: CandidateShard, vectors: np.ndarray, row: np.ndarray, column: np.ndarray
) -> np.ndarray:
    scores = np.zeros(len(row))
    for batch in _slices(len(row), vectors.shape[1], _CELLS_PER_PASS):
        products = vectors[row[batch]] * shard.exact[column[batch]]
        # Unlike sum, cumsum guarantees left-to-right summation order.
        scores[batch] += products.cumsum(axis=1, out=products)[:, -1:].sum(axis=1)
    return scores


def _to_comparable_scores(shard: CandidateShard, scores: np.ndarray) -> np.ndarray:
    return np.rint(scores * ROUNDING_SCALE) if shard.rounded else scores
