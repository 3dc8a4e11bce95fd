"""Build the suffix array and LCP array of one shard by external-memory induced sorting.

This is SA-IS (Nong, Zhang and Chan), with priority queues in place of buckets as in eSAIS
(Bingmann, Fischer and Osipov). A suffix is *L-type* if it is larger than the next one, otherwise
*S-type*; an *LMS* (leftmost S-type) suffix is an S-type suffix preceded by an L-type one. Once the
LMS suffixes are sorted, an ascending scan induces the order of all L-type suffixes, and a
descending scan that of all S-type ones. The LMS suffixes are sorted by ranking the LMS substrings
and recursing on the reduced text of ranks, which is at most half as long. LMS substrings are sorted
directly if their ranks fit in memory, and otherwise by one more round of induced sorting.

Each queue entry holds a suffix's position and the length of its longest common prefix (LCP) with
the previous entry. Queues and arrays spill to disk, and symbols are read from the memory-mapped
text, so the memory allocated by the sort does not grow with the shard size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import closing
from typing import NamedTuple

import numpy as np

from shelfrank.llm.external import (
    CHUNK_SIZE,
    ExternalPriorityQueue,
    SpillStorage,
    stable_argsort,
    steps,
)

MAX_LCP = (1 << 16) - 1

_LCP_BITS = 16
_INT64_MAX = np.iinfo(np.int64).max
_SAMPLES_PER_BUCKET = 16

# Batches of suffix positions, each position paired with its LCP with the previous suffix.
Seeds = Iterable[tuple[np.ndarray, np.ndarray]]


class _ScanBatch(NamedTuple):
    places: np.ndarray
    common: np.ndarray
    is_induced: np.ndarray
    induces: np.ndarray


def build_suffix_array(
    text: np.ndarray, alphabet_size: int, max_lcp: int, storage: SpillStorage
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array of a text whose symbols are below ``alphabet_size``.

    ``lcp[i]`` is the LCP of suffixes ``suffix_array[i - 1]`` and ``suffix_array[i]``, capped at
    ``max_lcp``. The LCP array is one element longer than the text and is 0 at both ends.
    """
    if not 0 < max_lcp <= MAX_LCP:
        raise ValueError(
            f"common prefixes are measured up to a length between 1 and {MAX_LCP}"
        )
    suffix_array = storage.zeros(len(text), np.int64)
    lcp = storage.zeros(len(text) + 1, np.uint16)
    if len(text) == 0:
        return suffix_array, lcp
    count = 0
    sorted_lms = _sort_lms_suffixes(text, alphabet_size, max_lcp, storage)
    for batch in _induced_sort(text, alphabet_size, sorted_lms, max_lcp, storage):
        rows = slice(count, count := count + len(batch.places))
        suffix_array[::-1][rows], lcp[::-1][rows] = batch.places, batch.common
    return suffix_array, lcp


def _sort_lms_suffixes(
    text: np.ndarray, alphabet_size: int, max_lcp: int, storage: SpillStorage
) -> Seeds:
    lms_positions = storage.concatenate(_find_lms_positions(text), np.int64)
    if len(lms_positions) <= storage.memory_items:
        ranks, num_ranks = _rank_lms_directly(text, alphabet_size, lms_positions)
    else:
        ranks, num_ranks = _rank_lms_by_induction(
            text, alphabet_size, lms_positions, storage
        )
    if num_ranks < len(ranks):
        order, reduced_lcp = build_suffix_array(ranks, num_ranks, max_lcp, storage)
    else:
        order = storage.zeros(len(ranks), np.int64)
        reduced_lcp = storage.zeros(len(ranks), np.uint16)
        for rows in steps(len(ranks)):
            order[ranks[rows]] = np.arange(rows.start, rows.stop)
    for rows in steps(len(ranks)):
        current = order[rows]
        previous = order[np.arange(rows.start, rows.stop) - 1]
        # Equal ranks imply equal LMS substrings, so only the first differing one is compared.
        known_lcp = lms_positions[current + reduced_lcp[rows]] - lms_positions[current]
        lcp = _compute_lcp(
            text, lms_positions[previous], lms_positions[current], known_lcp, max_lcp
        )
        if rows.start == 0:
            lcp[0] = 0
        yield lms_positions[current], lcp


def _find_lms_positions(text: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the LMS positions in chunks, followed by the text length as a sentinel."""
    run_starts = np.zeros(0, np.int64)
    is_increase = np.zeros(0, bool)
    for rows in steps(len(text) - 1):
        before, after = text[rows], text[1:][rows]
        changed = np.flatnonzero(before != after)
        run_starts = np.concatenate([run_starts[-1:], changed + rows.start + 1])
        is_increase = np.concatenate([is_increase[-1:], (after > before)[changed]])
        yield run_starts[:-1][~is_increase[:-1] & is_increase[1:]]
    yield np.array([len(text)])


def _rank_lms_directly(
    text: np.ndarray, alphabet_size: int, lms_positions: np.ndarray
) -> tuple[np.ndarray, int]:
    """Rank the LMS substrings in memory; return the ranks and the number of distinct ranks.

    Each pass breaks ties using as many further symbols as fit in a sort key. The end of a substring
    sorts after all symbols, because that position is S-type while in a longer substring it is L-type.
    """
    starts = lms_positions[:-1]
    ends = lms_positions[1:]
    ranks = np.zeros(len(starts), np.int64)
    tied = np.arange(len(starts))
    depth = 0
    bits = (alphabet_size + 1).bit_length()
    while len(tied):
        keys, positions, limits = ranks[tied], starts[tied] + depth, ends[tied]
        width = (63 - int(keys[-1]).bit_length()) // bits
        for _ in range(width):
            symbols = (text.take(positions, mode="clip") + np.int64(1)) * (
                positions < len(text)
            )
            keys = keys << bits | np.where(
                positions > limits, alphabet_size + 1, symbols
            )
            positions += 1
        order = keys.argsort()
        rows = np.arange(len(tied))
        depth = depth + width
        tied, keys = tied[order], keys[order]
        is_group_start, was_group_start = (
            np.diff(part, prepend=-1) != 0 for part in (keys, keys >> bits * width)
        )
        ranks[tied] += np.maximum.accumulate(
            rows * is_group_start
        ) - np.maximum.accumulate(rows * was_group_start)
        is_singleton = is_group_start & np.append(is_group_start[1:], True)
        tied = tied[~is_singleton & (positions - 1 <= limits)[order]]
    is_used = np.bincount(ranks) > 0
    return (is_used.cumsum() - 1).astype(np.uint32)[ranks], int(is_used.sum())


def _rank_lms_by_induction(
    text: np.ndarray,
    alphabet_size: int,
    lms_positions: np.ndarray,
    storage: SpillStorage,
) -> tuple[np.ndarray, int]:
    """Rank the LMS substrings like ``_rank_lms_directly``, but in bounded memory."""
    ranks = storage.zeros(len(lms_positions) - 1, np.uint32)
    lms_index_lookup = storage.zeros(len(text) // 2 + 1, np.uint32)
    for rows in steps(len(ranks)):
        lms_index_lookup[lms_positions[rows] // 2] = np.arange(rows.start, rows.stop)
    by_first_symbol = (
        (
            lms_positions[rows][
                stable_argsort(text[lms_positions[rows]].astype(np.int64))
            ],
            0,
        )
        for rows in steps(len(ranks))
    )
    descending_lms = storage.concatenate(
        (
            batch.places[batch.is_induced & ~batch.induces & (batch.places > 0)]
            for batch in _induced_sort(text, alphabet_size, by_first_symbol, 0, storage)
        ),
        np.int64,
    )
    num_ranks = 0
    for rows in steps(len(ranks)):
        positions = descending_lms[np.arange(rows.start - 1, rows.stop)]
        lms_indices = lms_index_lookup[positions // 2]
        lengths = lms_positions[lms_indices + 1] - positions + 1
        limits = np.where(lengths[:-1] == lengths[1:], lengths[1:], 0)
        is_new = (
            _compute_lcp(text, positions[:-1], positions[1:], 0, limits) < lengths[1:]
        )
        is_new[0] |= rows.start == 0
        ranks[lms_indices[1:]] = num_ranks + is_new.cumsum()
        num_ranks += int(is_new.sum())
    for rows in steps(len(ranks)):
        ranks[rows] = num_ranks - ranks[rows]
    return ranks, num_ranks


def _induced_sort(
    text: np.ndarray,
    alphabet_size: int,
    sorted_lms: Seeds,
    max_lcp: int,
    storage: SpillStorage,
) -> Iterator[_ScanBatch]:
    """Yield all suffixes in descending order, given the LMS suffixes in ascending order."""
    l_suffixes = storage.concatenate(
        (
            (batch.places << _LCP_BITS | batch.common)[batch.is_induced]
            for batch in _induction_scan(
                text, alphabet_size, sorted_lms, max_lcp, storage, upwards=True
            )
        ),
        np.int64,
    )[::-1]

    def iter_descending_seeds() -> Seeds:
        carried_lcp = 0
        for rows in steps(len(l_suffixes)):
            lcp = np.append(carried_lcp, l_suffixes[rows] & MAX_LCP)
            yield l_suffixes[rows] >> _LCP_BITS, lcp[:-1]
            carried_lcp = lcp[-1]

    return _induction_scan(
        text, alphabet_size, iter_descending_seeds(), max_lcp, storage, upwards=False
    )


def _induction_scan(
    text: np.ndarray,
    alphabet_size: int,
    seeds: Seeds,
    max_lcp: int,
    storage: SpillStorage,
    upwards: bool,
) -> Iterator[_ScanBatch]:
    """Pop suffixes in order, pushing each one's predecessor in the text if it is scanned later.

    A queue key is twice the rank of the first symbol in scan direction, plus one for a seed.
    Each batch pops as many entries as possible such that none it pushes would sort before them.
    A ``max_lcp`` of 0 disables LCP tracking.
    """

    def get_keys(positions: np.ndarray) -> np.ndarray:
        symbols = text[positions].astype(np.int64)
        return 2 * (symbols if upwards else alphabet_size - 1 - symbols)

    bucket_size = min(max(CHUNK_SIZE // 2, len(text) // 256), storage.memory_items)
    sample = np.random.default_rng(0).integers(
        len(text), size=len(text) // bucket_size * _SAMPLES_PER_BUCKET
    )
    # A symbol that is frequent enough to overflow a bucket gets dedicated buckets.
    splitters = np.sort(get_keys(sample))[::_SAMPLES_PER_BUCKET]
    bounds = np.unique(
        np.concatenate(
            [[0, 2 * alphabet_size], splitters, splitters + 1, splitters + 2]
        )
    )
    lcp_minima = _LcpMinima(
        storage.zeros(alphabet_size if max_lcp else 0, np.int64), max_lcp
    )

    with closing(ExternalPriorityQueue(bounds, storage.memory_items)) as queue:
        if upwards:
            # The empty suffix sorts first and induces the last suffix of the text.
            last_suffix = np.array([len(text) - 1])
            zero = np.zeros(1, np.int64)
            queue.push(get_keys(last_suffix), last_suffix << _LCP_BITS)
            if max_lcp:
                lcp_minima.advance(zero, zero, get_keys(last_suffix) >> 1)
        for positions, lcp in seeds:
            queue.push(get_keys(positions) + 1, positions << _LCP_BITS | lcp)

        count, last_key, last_position = CHUNK_SIZE, -1, 0
        while (entries := queue.peek(min(CHUNK_SIZE, 2 * count + 256))).shape[1]:
            keys, positions = entries[0], entries[1] >> _LCP_BITS
            target_keys = get_keys(positions - 1)
            induces = (target_keys >= keys) & (positions > 0)
            min_target_keys = np.minimum.accumulate(
                np.where(induces, target_keys, _INT64_MAX)
            )
            count = 1 + np.count_nonzero(min_target_keys[:-1] >= keys[1:])
            queue.pop(count)
            keys, positions, induces = keys[:count], positions[:count], induces[:count]
            lcp, is_induced = entries[1, :count] & MAX_LCP, keys & 1 == 0

            rows = induces.nonzero()[0]
            rows = rows[stable_argsort(target_keys[rows])]
            target_keys, values = target_keys[rows], positions[rows] - 1 << _LCP_BITS
            if max_lcp:
                # A symbol's first seed has not yet been compared with the preceding induced suffix.
                boundaries = (
                    np.concatenate([[last_key], keys[:-1]]) ^ keys == 1
                ).nonzero()[0]
                if len(boundaries):
                    previous = np.where(
                        boundaries > 0, positions[boundaries - 1], last_position
                    )
                    lcp[boundaries] = _compute_lcp(
                        text, previous, positions[boundaries], 1, max_lcp
                    )
                values |= lcp_minima.advance(lcp, rows, target_keys >> 1)
                last_key, last_position = keys[-1], positions[-1]
            queue.push(target_keys, values)
            yield _ScanBatch(positions, lcp, is_induced, induces)


class _LcpMinima:
    """Computes the LCPs of induced suffixes by range-minimum queries over the LCPs scanned so far.

    The LCP of two adjacent suffixes with the same first symbol is one plus the minimum LCP scanned
    between the two suffixes that induced them. From earlier batches, only values smaller than all
    later ones are needed (a monotonic stack), and there are at most ``max_lcp`` + 1 of those.
    """

    def __init__(self, last_inducers: np.ndarray, max_lcp: int):
        self._last_inducers = last_inducers
        self._cap = max_lcp
        self._ranks = np.zeros(1, np.int64)
        self._values = np.zeros(1, np.uint16)

    def advance(
        self, lcp: np.ndarray, rows: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Consume ``lcp`` and return the LCPs that ``rows`` induce under the ascending ``symbols``."""
        next_rank = self._ranks[-1] + 1
        inducer_indices = rows + len(self._ranks)
        ranks = np.concatenate(
            [self._ranks, np.arange(next_rank, next_rank + len(lcp))]
        )
        values = np.concatenate([self._values, lcp, [MAX_LCP]]).astype(np.uint16)
        inducers = ranks[inducer_indices]
        previous = self._last_inducers[symbols]
        np.copyto(previous[1:], inducers[:-1], where=symbols[1:] == symbols[:-1])
        np.maximum.at(self._last_inducers, symbols, inducers)

        ranges = np.empty(2 * len(rows), np.int64)
        ranges[0::2], ranges[1::2] = (
            ranks.searchsorted(previous, "right"),
            inducer_indices + 1,
        )
        range_minima = np.minimum.reduceat(values, ranges)[0::2]

        trailing_minima = np.minimum.accumulate(values[::-1])[::-1]
        keep_mask = trailing_minima[:-1] < trailing_minima[1:]
        keep_mask[-1] = True
        self._ranks, self._values = ranks[keep_mask], trailing_minima[:-1][keep_mask]
        return np.where(previous > 0, np.minimum(range_minima, self._cap - 1) + 1, 0)


def _compute_lcp(
    text: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    known_lcp: np.ndarray | int,
    limits: np.ndarray | int,
) -> np.ndarray:
    """Return the LCP of each suffix pair, comparing from ``known_lcp`` up to ``limits``."""
    limits = np.minimum(limits, len(text) - np.maximum(left, right))
    lengths = np.minimum(known_lcp, limits)
    rows, width = (lengths < limits).nonzero()[0], 1
    while len(rows):
        offsets = lengths[rows] + np.arange(width)[:, None]
        left_symbols, right_symbols = (
            text.take(side[rows] + offsets, mode="clip") for side in (left, right)
        )
        matched = np.logical_and.accumulate(left_symbols == right_symbols).sum(axis=0)
        lengths[rows] += matched
        rows = rows[(matched == width) & (lengths[rows] < limits[rows])]
        width = min(4 * width, 64)
    return np.minimum(lengths, limits)
