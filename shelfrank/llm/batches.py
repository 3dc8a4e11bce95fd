"""Run NumPy and Arrow kernels over text columns in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# A kernel's working memory is roughly 20x its batch size.
BATCH_BYTES = 2 << 20
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

Kernel = Callable[..., Sequence[pa.Array | np.ndarray | list]]

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Fibonacci hashing constant: 2^64 divided by the golden ratio, odd and with well-mixed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def apply_text_kernel(
    docs: DataFrame, schema: str, make_kernel: Callable[[], Kernel], *extra_cols: Column
) -> DataFrame:
    """Add the columns in ``schema`` by applying a kernel to ``text`` and ``extra_cols``.

    Each non-empty task creates one kernel and calls it on about BATCH_BYTES of text at a time.
    Only the text and ``extra_cols`` are sent to Python. Spark defaults to 64 MB Arrow batches,
    which both sides buffer several times, so the session's limit is lowered unless already set.
    """
    if docs.sparkSession.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        docs.sparkSession.conf.set(_MAX_BATCH_BYTES_CONF, 4 * BATCH_BYTES)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    @F.arrow_udf(output_schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or make_kernel()
            columns = batch.flatten()
            for chunk in slices_by_size(
                pc.binary_length(columns[0]).to_numpy(), BATCH_BYTES
            ):
                results = kernel(*(column[chunk] for column in columns))
                arrays = [
                    pa.array(result, field.type)
                    for result, field in zip(results, fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
        # Python workers are reused across tasks, so release the memory Arrow's pool would retain.
        del kernel
        pa.default_memory_pool().release_unused()

    inputs = [
        col.alias(f"input_{i}") for i, col in enumerate([text_or_empty(), *extra_cols])
    ]
    # Unpack with a generator expression so a downstream filter does not re-evaluate the UDF.
    outputs = F.inline(F.array(compute(F.struct(*inputs))))
    return docs.select(*columns_except(docs, output_schema.names), outputs)


def columns_except(df: DataFrame, excluded: Sequence[str]) -> list[Column]:
    """Return the columns of ``df`` that are not in ``excluded``, which must be lowercase."""
    escaped_names = [
        name.replace("`", "``") for name in df.columns if name.lower() not in excluded
    ]
    return [df[f"`{name}`"] for name in escaped_names]


def text_hash() -> Column:
    """Return a short hash of the text, used to distinguish rows with the same ``doc_id``."""
    return F.hash(text_or_empty())


def apply_kernel_with_findings(
    docs: DataFrame, findings: DataFrame, schema: str, make_kernel: Callable[[], Kernel]
) -> DataFrame:
    """Like ``apply_text_kernel``, but also pass each document's list of ``finding`` values.

    ``findings`` is keyed by ``doc_id`` and ``tag``. The join is the only shuffle of the text.
    """
    # Make the name longer than every existing column name to avoid a collision.
    temp_col = "findings" + "_" * max(map(len, docs.columns))
    grouped = findings.groupBy("doc_id", "tag").agg(
        F.collect_list("finding").alias("values")
    )
    packed = grouped.select(F.struct("*").alias(temp_col))
    # Use a shuffled hash join: a sort-merge join sorts both sides and would spill the text.
    joined = docs.join(
        packed.hint("shuffle_hash"),
        docs["doc_id"].eqNullSafe(packed[temp_col]["doc_id"])
        & (text_hash() == packed[temp_col]["tag"]),
        "left",
    )
    values = F.coalesce(packed[temp_col]["values"], F.array())
    return apply_text_kernel(joined, schema, make_kernel, values).drop(temp_col)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of total size at most ``limit``; an oversized element gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment delimited by ``offsets``."""
    return np.diff(sizes_to_offsets(values)[offsets])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and list ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets of a string array that has no nulls."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class EncodedWords(NamedTuple):
    """The flattened, dictionary-encoded words of a text batch; ``codes`` index ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split texts on ASCII whitespace and dictionary-encode the words."""
        split = pc.ascii_split_whitespace(texts)
        candidates = split.flatten()
        is_word = pc.binary_length(candidates).to_numpy() > 0
        encoded = candidates.filter(is_word).dictionary_encode()
        offsets = sizes_to_offsets(is_word)[split.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, one integer per distinct word, over the words of each text."""
        return segment_sums(word_values[self.codes], self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
            self.codes
        ]


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of 64-bit values."""
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    mixed *= _HASH_MULTIPLIER
    return mixed


def rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining possibly overlapping halves."""
    if len(values) < width:
        return values[:0]
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def iter_group_batches(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield an iterator of batches per group. The input must be sorted by the numeric ``keys``."""

    def iter_keyed_slices() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, stop in pairwise([0, *boundaries, batch.num_rows]):
                yield key_values[start].tolist(), batch.slice(start, stop - start)

    return (
        map(itemgetter(1), group)
        for _, group in groupby(iter_keyed_slices(), itemgetter(0))
    )


def iter_group_tables(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Like ``iter_group_batches``, but yield one table per group. Groups must fit in memory."""
    return map(pa.Table.from_batches, iter_group_batches(batches, keys))
