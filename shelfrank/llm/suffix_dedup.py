"""Exact substring deduplication: remove long repeated byte strings using sharded suffix arrays.

A *window* is a substring of length ``min_bytes``. Each shard has its own suffix array, so equal
windows must be routed to the same shard. Each window is therefore keyed by its *anchor* (its
minimizer: the shorter substring with the smallest hash). Consecutive windows with the same anchor
form a *segment* of text; collections of segments are named ``pieces`` in the code.

Segments are counted before any text is shuffled. Identical segments are sent to their shard once,
with a copy count, and a segment that shares its anchor with no other needs no comparison. The rest
are suffix-sorted. Hot anchors, which have too much text for one shard, are re-segmented with longer
anchors until the skew is gone. Nearby anchors are routed to the same shard, where overlapping
segments are merged again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.batches import (
    to_list_array,
    get_text_buffers,
    combine_hashes,
    expand_ranges,
    sizes_to_offsets,
    rolling_reduce,
    slices_by_size,
    iter_group_batches,
    text_hash,
    apply_text_kernel,
    apply_kernel_with_findings,
)
from shelfrank.llm.external import CHUNK_SIZE, SpillStorage, steps
from shelfrank.llm.induced_sorting import MAX_LCP, build_suffix_array
from shelfrank.session import get_compute_parallelism
from shelfrank.sources.scratch import Materializer, scratch_table, workspace

_SEPARATOR = 256
_MIN_SHARD_BYTES = 256 << 10
# Rare anchors whose first positions fall in the same block of this size share a shard.
_NEIGHBOURHOOD_BYTES = 4096
_RARE_ANCHORS_PER_SHARD = 256
_PLACE_MASK = np.uint64((1 << 17) - 1)
_PIECE_FIELDS = ["anchor", "digest", "start", "length", "repeats"]
_PIECES = "pieces array<struct<anchor: long, digest: long, start: int, length: int, repeats: int>>"
# Key of the text being segmented: a whole document, or a segment of one that starts at ``origin``.
_SOURCE = ["doc_id", "tag", "origin"]
_RESULT = """
    kept_bytes binary, removed_spans array<struct<start: int, end: int>>, n_bytes long,
    n_removed long
"""


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    shard_bytes: int = 8 << 20,
    memory_items: int = 2 << 20,
) -> DataFrame:
    """Add ``kept_bytes``, ``removed_spans``, ``n_bytes`` and ``n_removed`` to every row.

    A byte of the UTF-8 text is removed if it lies in a substring of length ``min_bytes`` that also
    occurs at another position in any document, including its own. All occurrences are removed, even
    overlapping ones, and matches never cross documents. Spans are the maximal removed runs, given
    as zero-based, half-open byte ranges. A span may end mid-character, so ``kept_bytes`` is binary.

    Shards hold about ``shard_bytes``. The sort keeps no array or queue with more than
    ``memory_items`` elements in memory, regardless of shard size.

    Null text is treated as empty, and text shorter than ``min_bytes`` is kept unchanged. Every row
    is a separate document, even if its id is null or repeated, so duplicate rows match each other.
    Texts are never truncated, and empty input gives empty output.
    """
    if not 0 < min_bytes <= MAX_LCP:
        raise ValueError(f"min_bytes must lie between 1 and {MAX_LCP}")
    texts = docs.select(
        "doc_id",
        text_hash().alias("tag"),
        F.lit(0).alias("origin"),
        F.lit(1).cast("long").alias("copies"),
        F.col("text").cast("binary").alias("text"),
    )
    sort_shard = partial(_find_repeated_windows, min_bytes, SpillStorage(memory_items))
    with workspace(docs.sparkSession) as materialize:
        anchor_bytes, toggles = (min_bytes + 2) // 3, []
        while True:
            pieces = materialize(_deduplicate_segments(texts, min_bytes, anchor_bytes))
            candidates = materialize(
                _with_segment_text(
                    _filter_ambiguous_anchors(pieces, materialize), texts
                )
            )
            is_hot = F.col("anchor_total") > shard_bytes // 2
            is_hot &= F.lit(anchor_bytes < min_bytes)
            sizes = dict(candidates.groupBy(is_hot).sum("length").collect())
            non_hot = candidates.filter(~is_hot)
            repeat_toggles = _sort_shards(
                non_hot, sizes.get(False, 0), shard_bytes, sort_shard
            )
            toggles += [_unique_segment_toggles(pieces, min_bytes), repeat_toggles]
            if not sizes.get(True):
                break
            # Cancel this pass's toggles for the hot segments; the next pass reprocesses them.
            toggles.append(
                _unique_segment_toggles(candidates.filter(is_hot), min_bytes)
            )
            texts = candidates.filter(is_hot).withColumn("origin", F.col("start"))
            anchor_bytes += (min_bytes - anchor_bytes + 1) // 2
        findings = scratch_table(_cancel_paired_toggles(toggles))
    return apply_kernel_with_findings(
        docs, findings, _RESULT, lambda: partial(_remove_spans_batch, min_bytes)
    )


def _deduplicate_segments(
    texts: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Return each distinct segment with its copy count and the location of one occurrence."""
    kernel = partial(_describe_segments, min_bytes, anchor_bytes)
    pieces = apply_text_kernel(texts, _PIECES, lambda: kernel)
    exploded = pieces.select(*_SOURCE, "copies", F.inline("pieces"))
    positioned = exploded.withColumn("start", F.col("origin") + F.col("start"))
    counted = positioned.groupBy("anchor", "digest").agg(
        F.sum(F.col("copies") * F.col("repeats")).alias("copies"),
        *(F.first(name).alias(name) for name in [*_SOURCE, "start", "length"]),
    )
    return counted.drop("digest")


def _filter_ambiguous_anchors(
    pieces: DataFrame, materialize: Materializer
) -> DataFrame:
    """Keep segments whose anchor has several distinct segments, at least one occurring only once."""
    block_index = F.expr(f"start DIV {_NEIGHBOURHOOD_BYTES}")
    locality_key = F.shiftleft(F.col("tag").cast("long"), 32) + block_index
    anchor_stats = pieces.groupBy("anchor").agg(
        F.count("*").alias("n"),
        F.min("copies").alias("fewest"),
        F.sum("length").alias("anchor_total"),
        F.min(locality_key).alias("neighbourhood"),
    )
    # Materializing this side forces a new shuffle for the join, so Spark can split skewed anchors.
    ambiguous_anchors = materialize(
        anchor_stats.filter("n > 1 AND fewest = 1").drop("n", "fewest")
    )
    return pieces.join(ambiguous_anchors.hint("shuffle_hash"), "anchor")


def _with_segment_text(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each segment's text, grouping by source to avoid copying a long text once per segment."""
    grouped = pieces.groupBy(*_SOURCE).agg(
        F.collect_list(F.struct("*")).alias("wanted")
    )

    def extract_segments(text: Column) -> Column:
        def with_text(segment: Column) -> Column:
            start = segment["start"] - segment["origin"] + 1
            return segment.withField(
                "text", F.substring(text, start, segment["length"])
            )

        return F.transform("wanted", with_text)

    join_condition = [grouped[name].eqNullSafe(texts[name]) for name in _SOURCE]
    joined = texts.join(grouped.hint("shuffle_hash"), join_condition)
    return joined.select(F.inline(F.transform(F.array("text"), extract_segments)[0]))


def _unique_segment_toggles(pieces: DataFrame, min_bytes: int) -> DataFrame:
    """Emit toggles at the start and end of the window range of each segment that occurs once.

    All windows of a document start out marked as repeated. Each ``finding`` is a toggle: a position
    from which that state is inverted, so two at the same position cancel. Only documents with a
    unique segment need an update, and the copies of a frequent segment are never looked up.
    """
    bounds = F.array("start", F.col("start") + F.col("length") - min_bytes + 1)
    return pieces.filter("copies = 1").select(
        "doc_id", "tag", F.explode(bounds).alias("finding")
    )


def _cancel_paired_toggles(switches: list[DataFrame]) -> DataFrame:
    toggles = reduce(DataFrame.unionByName, switches)
    return (
        toggles.groupBy(*toggles.columns).count().filter("count % 2 = 1").drop("count")
    )


def _sort_shards(
    pieces: DataFrame, total: int, shard_bytes: int, sort_shard: partial
) -> DataFrame:
    """Assign anchors to shards, repartition by shard, and find the repeated windows in each."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard_batches in iter_group_batches(batches, ["shard"]):
            yield from sort_shard(shard_batches)

    spark = pieces.sparkSession
    min_shards = min(spark.sparkContext.defaultParallelism, total // _MIN_SHARD_BYTES)
    num_shards = max(1 + total // shard_bytes, min_shards)
    is_rare = F.col("anchor_total") <= shard_bytes // _RARE_ANCHORS_PER_SHARD
    shard_key = F.when(is_rare, F.col("neighbourhood")).otherwise(F.col("anchor"))
    shard = F.pmod(F.xxhash64(shard_key), F.lit(num_shards)).cast("int").alias("shard")
    projected = pieces.select(shard, "doc_id", "tag", "start", "copies", "text")
    partitioned = projected.repartitionById(
        min(num_shards, 4 * get_compute_parallelism(spark)), "shard"
    )
    schema = projected.selectExpr("doc_id", "tag", "start AS finding").schema
    return partitioned.sortWithinPartitions(
        "shard", "doc_id", "tag", "start"
    ).mapInArrow(process_partition, schema)


def _describe_segments(min_bytes: int, anchor_bytes: int, texts: pa.Array) -> list:
    data, offsets = get_text_buffers(texts)
    pieces = [np.zeros((len(_PIECE_FIELDS), 0), np.int64)]
    counts = np.zeros(len(texts), np.int64)
    for row, size in enumerate(np.diff(offsets)):
        for windows in steps(size - min_bytes + 1):
            chunk = data[offsets[row] :][windows.start : windows.stop + min_bytes - 1]
            pieces.append(
                _split_into_segments(chunk, windows.start, min_bytes, anchor_bytes)
            )
            counts[row] += pieces[-1].shape[1]
    fields = np.concatenate(pieces, axis=1)
    typed = [*fields[:2], *fields[2:].astype(np.int32)]
    return [
        to_list_array(
            pa.StructArray.from_arrays(typed, _PIECE_FIELDS), sizes_to_offsets(counts)
        )
    ]


def _split_into_segments(
    text: np.ndarray, offset: int, min_bytes: int, anchor_bytes: int
) -> np.ndarray:
    """Split wherever the anchor position changes, so that no segment contains two equal windows."""
    hashes = rolling_reduce(text.astype(np.uint64), anchor_bytes, combine_hashes)
    packed = hashes & ~_PLACE_MASK | np.arange(len(hashes), dtype=np.uint64)
    minimizers = rolling_reduce(packed, min_bytes - anchor_bytes + 1, np.minimum)
    splits = np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
    starts = np.append(0, splits)
    ends = np.append(splits, len(minimizers)) + min_bytes - 1
    anchors = hashes[minimizers[starts] & _PLACE_MASK].view(np.int64)
    segment_bytes = map(
        text.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist())
    )
    digests = np.frombuffer(
        b"".join(map(xxhash.xxh3_64_digest, segment_bytes)), np.int64
    )
    _, first_indices, repeats = np.unique(
        digests, return_index=True, return_counts=True
    )
    fields = np.array([anchors, digests, starts + offset, ends - starts])
    return np.vstack([fields[:, first_indices], repeats])


def _find_repeated_windows(
    min_bytes: int, storage: SpillStorage, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build a shard's suffix array and emit toggles for repeated windows in its unique segments."""
    unique_batches = []

    def iter_symbol_chunks() -> Iterator[np.ndarray]:
        size = 0
        for batch in batches:
            symbols, offsets = _merge_overlapping_segments(batch)
            positioned = batch.append_column("offset", offsets + size)
            positioned = positioned.append_column(
                "length", pc.binary_length(batch["text"])
            )
            unique_batches.append(
                positioned.drop_columns("text").filter(pc.equal(batch["copies"], 1))
            )
            size += len(symbols)
            yield symbols

    text = storage.concatenate(iter_symbol_chunks(), np.uint16)
    suffix_array, lcp = build_suffix_array(text, _SEPARATOR + 1, min_bytes, storage)
    is_repeated = storage.zeros(len(text), bool)
    for rows in steps(len(text)):
        is_repeated[
            suffix_array[rows][np.maximum(lcp[rows], lcp[1:][rows]) == min_bytes]
        ] = True
    for batch in unique_batches:
        for rows in slices_by_size(batch["length"].to_numpy(), 16 * CHUNK_SIZE):
            yield _build_toggles(batch[rows], is_repeated, min_bytes)


def _merge_overlapping_segments(
    pieces: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted segments that overlap and delimit the rest; return the symbols and offsets."""
    data, offsets = get_text_buffers(pieces["text"])
    starts = pieces["start"].to_numpy()
    lengths = np.diff(offsets)
    ids = pieces["doc_id"].dictionary_encode(null_encoding="encode").indices
    is_same_text = (np.diff(ids) == 0) & (np.diff(pieces["tag"]) == 0)
    overlaps = np.append(
        0, np.maximum(starts[:-1] + lengths[:-1] - starts[1:], 0) * is_same_text
    )
    is_new = np.repeat(
        [False, True] * len(starts), np.ravel([overlaps, lengths - overlaps], "F")
    )
    positions = sizes_to_offsets(lengths - overlaps)[:-1]
    symbols = np.insert(
        data[is_new].astype(np.uint16), positions[overlaps == 0], _SEPARATOR
    )
    return symbols, positions - overlaps + np.cumsum(overlaps == 0)


def _build_toggles(
    pieces: pa.RecordBatch, is_repeated: np.ndarray, min_bytes: int
) -> pa.RecordBatch:
    """Return the document positions where runs of repeated windows start and end."""
    offsets = pieces["offset"].to_numpy()
    sizes = pieces["length"].to_numpy() - min_bytes + 2
    windows = expand_ranges(offsets, sizes)
    ends = np.cumsum(sizes)
    flags = is_repeated[windows]
    flags[ends - 1] = False
    changes = np.flatnonzero(np.diff(flags, prepend=False))
    segment_indices = np.searchsorted(ends, changes, "right")
    positions = (
        pieces["start"].to_numpy()[segment_indices]
        + windows[changes]
        - offsets[segment_indices]
    )
    doc_keys = pieces.select(["doc_id", "tag"]).take(segment_indices)
    return doc_keys.append_column("finding", pa.array(positions, pa.int32()))


def _remove_spans_batch(min_bytes: int, texts: pa.Array, switches: pa.Array) -> list:
    toggles_per_row = np.split(
        switches.flatten().to_numpy(), switches.value_lengths().to_numpy().cumsum()
    )
    rows = zip(texts.cast(pa.large_binary()).to_pylist(), toggles_per_row)
    return list(
        zip(
            *(
                _remove_spans(text, toggles.tolist(), min_bytes)
                for text, toggles in rows
            )
        )
    )


def _remove_spans(
    text: bytes, switches: list[int], min_bytes: int
) -> tuple[bytes, list, int, int]:
    num_windows = len(text) - min_bytes + 1
    run_bounds = (
        sorted({0, num_windows}.symmetric_difference(switches))
        if num_windows > 0
        else []
    )
    spans: list[tuple[int, int]] = []
    for run_start, run_end in zip(run_bounds[0::2], run_bounds[1::2]):
        start = spans.pop()[0] if spans and run_start <= spans[-1][1] else run_start
        spans.append((start, run_end + min_bytes - 1))
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    kept_bytes = b"".join(
        text[start:end] for start, end in zip(bounds[0::2], bounds[1::2])
    )
    return kept_bytes, spans, len(text), len(text) - len(kept_bytes)
