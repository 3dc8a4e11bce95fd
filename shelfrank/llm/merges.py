"""Vectorized byte-pair encoding (BPE) merges over batches of words."""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

import numpy as np

from shelfrank.llm.batches import sizes_to_offsets

# A linear scan per merge is quadratic in word length, so longer words use a heap of ranks.
MAX_SCANNED_LENGTH = 128

_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """Lookup table from token pairs to their merge rank and merged token id."""

    def __init__(self, ids: Mapping[str, int], pairs: Sequence[Sequence[str]]):
        ranks = {
            ids[left] << 32 | ids[right]: rank
            for rank, (left, right) in enumerate(pairs)
        }
        keys = sorted(ranks)
        self._keys = np.array([*keys, np.iinfo(np.int64).max])
        self._ranks = np.array([*map(ranks.get, keys), _NO_MERGE], np.int32)
        self._merged = np.array([ids[left + right] for left, right in pairs], np.int32)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to each word in ``symbols``; return the tokens and new word offsets.

        Words of equal length are batched as rows of two matrices: their token ids and the merge
        ranks of adjacent pairs. Each step merges the lowest-ranked pair in every row, then batches
        the shortened rows with the words whose initial length matches the new width.
        """
        lengths = np.diff(offsets)
        tokens = np.full(len(symbols), -1, np.int32)
        max_width = int(min(lengths.max(initial=1), MAX_SCANNED_LENGTH))
        starts = offsets[:0]
        parts = np.zeros((0, max_width), np.int32)
        ranks = np.zeros((0, max_width - 1), np.int32)
        for width in range(max_width, 0, -1):
            new_starts = offsets[:-1][lengths == width]
            new_parts = symbols[new_starts[:, None] + np.arange(width)]
            starts = np.concatenate([starts, new_starts])
            parts = np.concatenate([parts, new_parts])
            ranks = np.concatenate(
                [ranks, self._rank(new_parts[:, :-1], new_parts[:, 1:])]
            )
            done = (ranks == _NO_MERGE).all(axis=1)
            tokens[starts[done, None] + np.arange(width)] = parts[done]
            if width > 1:
                starts = starts[~done]
                parts, ranks = self._delete_lowest(parts[~done], ranks[~done])
        if len(long_words := np.flatnonzero(lengths > MAX_SCANNED_LENGTH)):
            rank_by_pair = dict(zip(self._keys.tolist(), self._ranks.tolist()))
            for start, end in zip(offsets[long_words], offsets[long_words + 1]):
                merged = self._merge_by_heap(symbols[start:end].tolist(), rank_by_pair)
                tokens[start : start + len(merged)] = merged
        return tokens[tokens >= 0], sizes_to_offsets(tokens >= 0)[offsets]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], _NO_MERGE)

    def _delete_lowest(
        self, parts: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each row's leftmost lowest-ranked pair and recompute the two adjacent ranks."""
        n_rows, width = ranks.shape
        rows = np.arange(n_rows)
        merge_pos = ranks.argmin(axis=1)
        merged = self._merged[ranks[rows, merge_pos]]
        is_before_merge = np.arange(width) < merge_pos[:, None]
        parts = np.where(is_before_merge, parts[:, :-1], parts[:, 1:])
        ranks = np.where(is_before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
        parts[rows, merge_pos] = merged
        for boundaries in (merge_pos - 1, merge_pos):
            in_bounds = (boundaries >= 0) & (boundaries < width - 1)
            row = rows[in_bounds]
            boundary = boundaries[in_bounds]
            ranks[row, boundary] = self._rank(
                parts[row, boundary], parts[row, boundary + 1]
            )
        return parts, ranks

    def _merge_by_heap(
        self, parts: list[int], rank_by_pair: dict[int, int]
    ) -> list[int]:
        """Merge one long word in the same order as the linear scan, marking deleted parts as -1."""
        end = len(parts)
        parts.append(-1)
        next_pos = list(range(1, end + 2))
        prev_pos = list(range(-1, end))

        def get_pair_rank(pos: int) -> int | None:
            return rank_by_pair.get(parts[pos] << 32 | parts[next_pos[pos]])

        heap = [
            (rank, pos)
            for pos in range(end)
            if (rank := get_pair_rank(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_pair_rank(pos) != rank:
                continue
            deleted_pos = next_pos[pos]
            parts[pos], parts[deleted_pos] = int(self._merged[rank]), -1
            next_pos[pos], prev_pos[next_pos[deleted_pos]] = next_pos[deleted_pos], pos
            for neighbour in (prev_pos[pos], pos):
                if neighbour >= 0 and (rank := get_pair_rank(neighbour)) is not None:
                    heapq.heappush(heap, (rank, neighbour))
        return [part for part in parts if part >= 0]
