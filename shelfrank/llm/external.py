"""External-memory arrays and a priority queue that spill to local disk above a memory limit.

Spill files are anonymous temporary files in Spark's local directory and are removed when the task
ends. They are not needed for recovery: a retried task simply sorts its shard again.
"""

from __future__ import annotations

import os
import tempfile
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import IO

import numpy as np

# Number of elements processed per step of a scan.
CHUNK_SIZE = 1 << 14


class SpillStorage:
    """Allocate arrays in memory up to ``memory_items`` elements, and memory-map larger ones."""

    def __init__(self, memory_items: int):
        self.memory_items = memory_items

    def zeros(self, count: int, dtype: type) -> np.ndarray:
        """Allocate a zero-filled array."""
        if count <= self.memory_items:
            return np.zeros(count, dtype)
        with _create_spill_file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=count))

    def concatenate(self, chunks: Iterable[np.ndarray], dtype: type) -> np.ndarray:
        """Concatenate chunks whose total size is not known in advance."""
        chunks, buffered, count = iter(chunks), [np.zeros(0, dtype)], 0
        for chunk in chunks:
            buffered.append(chunk.astype(dtype))
            count += len(chunk)
            if count > self.memory_items:
                with _create_spill_file() as file:
                    file.writelines(
                        array.astype(dtype).tobytes()
                        for array in chain(buffered, chunks)
                    )
                    file.flush()
                    return np.asarray(np.memmap(file, dtype, "r+"))
        return np.concatenate(buffered)


class ExternalPriorityQueue:
    """A monotone priority queue of (key, value) entries, with FIFO order among equal keys.

    A pushed key must not be smaller than any key already popped. Bucket i covers the keys in
    ``[bounds[i], bounds[i + 1])`` and must either fit in memory or cover a single key. Only the
    front bucket is kept sorted; the others are queues of chunks, held in memory or on disk.
    """

    def __init__(self, bounds: np.ndarray, memory_items: int):
        self._bounds = bounds
        self._buckets: list[deque] = [deque() for _ in bounds[1:]]
        self._first = 0
        self._front = np.zeros((2, 0), np.int64)
        self._front_limit = 0
        self._unsorted: list[np.ndarray] = []
        self._unsorted_count = 0
        self._room = memory_items
        self._file: IO[bytes] | None = None

    def push(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add entries, which must already be sorted by key."""
        entries = np.array([keys, values])
        front_count = keys.searchsorted(self._front_limit)
        if front_count:
            merged = np.concatenate([self._front, entries[:, :front_count]], axis=1)
            self._front = merged.take(merged[0].argsort(kind="stable"), axis=1)
        if front_count < len(keys):
            self._unsorted.append(entries[:, front_count:])
            self._unsorted_count += len(keys) - front_count
            if self._unsorted_count > 8 * CHUNK_SIZE:
                self._distribute()

    def peek(self, count: int) -> np.ndarray:
        """Return keys and values of up to ``count`` next entries; empty only if the queue is."""
        if self._front.shape[1] == 0:
            self._load_front()
        return self._front[:, :count]

    def pop(self, count: int) -> None:
        """Remove the first ``count`` entries returned by the preceding ``peek``."""
        self._front = self._front[:, count:]

    def close(self) -> None:
        """Close the spill file and release its disk space."""
        if self._file is not None:
            self._file.close()

    def _load_front(self) -> None:
        self._distribute()
        while self._first < len(self._buckets) and not self._buckets[self._first]:
            self._first += 1
        if self._first == len(self._buckets):
            return
        bucket = self._buckets[self._first]
        chunks = []
        count = 0
        low, high = self._bounds[self._first : self._first + 2]
        is_single_key = high - low == 1
        while bucket and (count < CHUNK_SIZE or not is_single_key):
            chunks.append(self._restored(bucket.popleft()))
            count += chunks[-1].shape[1]
        front = np.concatenate(chunks, axis=1)
        # In a single-key bucket, new entries must queue behind the remaining chunks to stay FIFO.
        self._front_limit = low if is_single_key else high
        self._front = (
            front if is_single_key else front.take(stable_argsort(front[0]), axis=1)
        )

    def _distribute(self) -> None:
        if not self._unsorted:
            return
        entries = np.concatenate(self._unsorted, axis=1)
        if len(self._unsorted) > 1:
            entries = entries.take(stable_argsort(entries[0]), axis=1)
        self._unsorted, self._unsorted_count = [], 0
        offsets = entries[0].searchsorted(self._bounds)
        nonempty = np.flatnonzero(offsets[1:] > offsets[:-1])
        for bucket, start, stop in np.transpose(
            [nonempty, offsets[nonempty], offsets[nonempty + 1]]
        ).tolist():
            self._buckets[bucket].append(self._stored(entries[:, start:stop]))

    def _stored(self, chunk: np.ndarray) -> np.ndarray | tuple[int, int]:
        if chunk.shape[1] <= self._room:
            self._room -= chunk.shape[1]
            return chunk.copy()
        self._file = self._file or _create_spill_file()
        return self._file.seek(0, os.SEEK_END), self._file.write(chunk.tobytes())

    def _restored(self, stored: np.ndarray | tuple[int, int]) -> np.ndarray:
        if isinstance(stored, np.ndarray):
            self._room += stored.shape[1]
            return stored
        self._file.seek(stored[0])
        return np.frombuffer(self._file.read(stored[1]), np.int64).reshape(2, -1)


def steps(count: int) -> Iterator[slice]:
    """Split ``range(count)`` into consecutive slices of at most CHUNK_SIZE elements."""
    return (
        slice(start, min(start + CHUNK_SIZE, count))
        for start in range(0, count, CHUNK_SIZE)
    )


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return stable sort indices for keys below 2^32, several times faster than NumPy's argsort."""
    packed = keys << 31 | np.arange(len(keys))
    packed.sort()
    return packed & (1 << 31) - 1


def _create_spill_file() -> IO[bytes]:
    spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
    return tempfile.TemporaryFile(dir=spill_dir if os.path.isdir(spill_dir) else None)
