"""Deduplicate passages by hashing lines or paragraphs, keeping the first occurrence of each."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    text_hash,
    apply_text_kernel,
    apply_kernel_with_findings,
)

_SENTENCE_END_PATTERN = r"(?:[\n。！？]|[.!?]\s)\s*"
# The delimiter for each kind of unit. A unit includes its trailing whitespace.
UNIT_END_PATTERNS = {
    "paragraph": r"\n[^\S\n]*\n\s*",
    "line": r"\n\s*",
    "line_or_sentence": _SENTENCE_END_PATTERN,
    "phrase": _SENTENCE_END_PATTERN,
}
# Maximum words per phrase, since every window of this size contains a word that starts a phrase.
PHRASE_WORDS = 16
# Shorter parts of a long sentence would recur by chance, so they are hashed with adjacent words.
MIN_COMPARED_WORDS = 8

_SUBLINE_UNITS = ("line_or_sentence", "phrase")
# No sentence or phrase is hashed with this seed, so a whole line matches only other whole lines.
_LINE_SEED = 1 << 32
_WORD_WITH_SPACE = re.compile(r"\s*\S+\s*")
_UNITS_SCHEMA = "units array<struct<high: long, low: long, start: int, end: int>>"
_RESULT_SCHEMA = "kept_text string, removed_spans array<struct<start: int, end: int>>, n_removed long"


def find_repeated_lines(
    docs: DataFrame,
    unit: str = "phrase",
    min_chars: int = 100,
    rank_by: Column | str = "doc_id",
) -> DataFrame:
    """Add ``kept_text``, ``removed_spans`` and ``n_removed``, the number of characters removed.

    Texts are split into units, which are compared by 128-bit digests after NFKC, case and
    whitespace normalization. The first occurrence of each unit in the corpus is kept, ordered by
    ``rank_by`` with nulls last, then by id, then by position in the text. A duplicate line (or
    paragraph, if that is the unit) is removed regardless of its length. Duplicate parts of lines
    are removed only where they form a contiguous span of at least ``min_chars``, so a short phrase
    that recurs by chance is preserved; 0 removes every duplicate. Spans are zero-based,
    end-exclusive code point offsets into the original text.

    The default ``unit`` splits lines further: at sentence ends, and within long sentences at
    content-defined boundaries that depend only on nearby words. A passage pasted into the middle
    of a line, with or without punctuation, is therefore detected except for at most PHRASE_WORDS
    words at either end.

    Only the first occurrence of each digest is aggregated and joined back to its document, so a
    line that appears in every document causes no data skew.

    Null and whitespace-only texts are unchanged. Rows with the same id and text are treated as one
    document and get the same result; other ties on rank and id are broken by a hash of the text.
    Texts are never truncated, and an empty input gives an empty result.
    """
    if unit not in UNIT_END_PATTERNS:
        raise ValueError(f"a unit is one of {sorted(UNIT_END_PATTERNS)}, not {unit!r}")
    rank = F.col(rank_by) if isinstance(rank_by, str) else rank_by
    ranked = docs.select(rank.alias("rank"), "doc_id", text_hash().alias("tag"), "text")
    sort_keys = [F.isnull("doc_id").alias("lacks_id"), "doc_id", "tag", "start", "end"]
    if not isinstance(rank_by, str) or rank_by != "doc_id":
        sort_keys = [F.isnull("rank").alias("lacks_rank"), "rank", *sort_keys]

    def hash_units(texts: pa.Array) -> list:
        return [_hash_units(texts.to_pylist(), unit)]

    def remove_duplicates(texts: pa.Array, first_spans: pa.Array) -> list:
        spans_by_text = np.split(
            first_spans.flatten().to_numpy(),
            first_spans.value_lengths().to_numpy().cumsum(),
        )
        results = [
            _remove_duplicate_spans(text, spans, unit, min_chars)
            for text, spans in zip(texts.to_pylist(), spans_by_text)
        ]
        return list(zip(*results))

    units = apply_text_kernel(ranked, _UNITS_SCHEMA, lambda: hash_units)
    occurrences = units.select("rank", "doc_id", "tag", F.inline("units"))
    first_occurrences = occurrences.groupBy("high", "low").agg(
        F.min(F.struct(*sort_keys)).alias("winner")
    )
    packed_span = F.shiftleft(F.col("winner.start").cast("long"), 32) + F.col(
        "winner.end"
    )
    first_spans = first_occurrences.select(
        "winner.doc_id", "winner.tag", packed_span.alias("finding")
    )
    result = apply_kernel_with_findings(
        docs, first_spans, _RESULT_SCHEMA, lambda: remove_duplicates
    )
    return result.withColumn(
        "kept_text", F.when(F.isnotnull("text"), F.col("kept_text"))
    )


def remove_repeated_lines(docs: DataFrame, **options: object) -> DataFrame:
    """Return every row with its text deduplicated by ``find_repeated_lines``, ranking by id.

    If present, ``n_chars`` is updated where the text changed. All other columns are preserved.
    """
    other_columns = F.struct("*").dropFields("text").alias("others")
    deduplicated = find_repeated_lines(
        docs.select("doc_id", "text", other_columns), **options
    )
    updated_columns = {"text": F.col("kept_text")}
    if "n_chars" in docs.columns:
        length = F.length("kept_text").try_cast(docs.schema["n_chars"].dataType)
        is_modified = F.col("n_removed") > 0
        updated_columns["n_chars"] = F.when(is_modified, length).otherwise(
            F.col("others.n_chars")
        )
    columns = [
        updated_columns.get(name, F.col("others")[name]).alias(name)
        for name in docs.columns
    ]
    return deduplicated.select(*columns)


def _hash_units(texts: list[str], unit: str) -> pa.Array:
    """Return the digest and span of the first occurrence of each unit within each text."""
    digests, spans, counts = [], [], []
    for text in texts:
        first_spans: dict[bytes, tuple[int, int]] = {}
        for digest, span in _iter_units(text, unit):
            first_spans.setdefault(digest, span)
        digests += first_spans
        spans += first_spans.values()
        counts.append(len(first_spans))
    digest_halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
    fields = [*digest_halves.T, *np.array(spans, np.int32).reshape(-1, 2).T]
    units = pa.StructArray.from_arrays(fields, ["high", "low", "start", "end"])
    return to_list_array(units, sizes_to_offsets(counts))


def _iter_units(text: str, unit: str) -> Iterator[tuple[bytes, tuple[int, int]]]:
    """Yield each unit's digest and span. For sub-line units, whole lines follow with empty spans."""
    for start, end in _split_into_spans(text, unit):
        words = _normalize_words(text[start:end])
        if unit == "phrase" and len(words) >= PHRASE_WORDS:
            yield from _split_into_phrases(text[start:end], start, words)
        elif words:
            yield xxhash.xxh3_128_digest(" ".join(words).encode()), (start, end)
    if unit in _SUBLINE_UNITS:
        for start, end in _split_into_spans(text, "line"):
            line = " ".join(_normalize_words(text[start:end]))
            yield xxhash.xxh3_128_digest(line.encode(), _LINE_SEED), (start, start)


def _split_into_spans(text: str, unit: str) -> list[tuple[int, int]]:
    content_start = len(text) - len(text.lstrip())
    ends = [
        match.end()
        for match in re.compile(UNIT_END_PATTERNS[unit]).finditer(text, content_start)
    ]
    return [
        (start, end) for start, end in pairwise([0, *ends, len(text)]) if start < end
    ]


def _normalize_words(text: str) -> list[str]:
    return unicodedata.normalize("NFKC", text).casefold().split()


def _split_into_phrases(
    sentence: str, start: int, words: list[str]
) -> Iterator[tuple[bytes, tuple[int, int]]]:
    """Split a long sentence at offset ``start`` before each anchor in its normalized ``words``."""
    raw_words = _WORD_WITH_SPACE.findall(sentence)
    # Normalization expands a few characters to include spaces, where the original cannot be split.
    if len(raw_words) != len(words):
        words = [" ".join(_normalize_words(word)) for word in raw_words]
    offsets = list(accumulate(map(len, raw_words), initial=start))
    for first, last in pairwise(sorted({0, *_winnow_anchors(words), len(words)})):
        lookback = min(max(first + MIN_COMPARED_WORDS - len(words), 0), first)
        window = " ".join(
            words[first - lookback : max(last, first + MIN_COMPARED_WORDS)]
        )
        # The last phrases of a sentence may share a window, so ``lookback`` seeds the hash.
        yield xxhash.xxh3_128_digest(window.encode(), lookback), (
            offsets[first],
            offsets[last],
        )


def _winnow_anchors(words: list[str]) -> Iterator[int]:
    """Yield the index of the word with the smallest hash in each window of PHRASE_WORDS words.

    This is winnowing (Schleimer, Wilkerson and Aiken): identical windows select the same word.
    """
    hashes = [xxhash.xxh3_64_intdigest(word.encode()) for word in words]
    anchor = -1
    for first, last in enumerate(range(PHRASE_WORDS - 1, len(words))):
        if anchor < first:
            yield (anchor := hashes.index(min(hashes[first : last + 1]), first))
        elif hashes[last] < hashes[anchor]:
            yield (anchor := last)


def _find_duplicate_spans(
    text: str, first_spans: np.ndarray, unit: str, min_chars: int
) -> list[tuple[int, int]]:
    """Return the spans to remove, given a text's first occurrences packed as start << 32 | end."""
    kept_spans = [
        divmod(packed_span, 1 << 32) for packed_span in sorted(first_spans.tolist())
    ]
    units = [
        (0, 0),
        *((start, end) for start, end in kept_spans if start < end),
        (len(text), len(text)),
    ]
    gaps = [(start, end) for (_, start), (end, _) in pairwise(units) if start < end]
    if unit not in _SUBLINE_UNITS:
        return gaps
    kept_line_starts = {start for start, end in kept_spans if start == end}
    duplicate_lines = [
        (start, end)
        for start, end in _split_into_spans(text, "line")
        if start not in kept_line_starts
    ]
    duplicate_passages = [
        (start, end) for start, end in gaps if end - start >= min_chars
    ]
    merged: list[tuple[int, int]] = []
    for start, end in sorted(duplicate_lines + duplicate_passages):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_duplicate_spans(
    text: str, first_spans: np.ndarray, unit: str, min_chars: int
) -> tuple[str, list[tuple[int, int]], int]:
    """Return the deduplicated text, the removed spans and the number of characters removed."""
    if not text or text.isspace():
        return text, [], 0
    kept_parts, removed_spans, position = [], [], 0
    for start, end in _find_duplicate_spans(text, first_spans, unit, min_chars):
        preceding_text = text[position:start]
        content_end = start + len(text[start:end].rstrip())
        # Preserve the line break of a partially removed line.
        if preceding_text.rpartition("\n")[2].strip() and "\n" in text[content_end:end]:
            end = content_end
        kept_parts.append(preceding_text)
        removed_spans.append((start, end))
        position = end
    return (
        "".join(kept_parts) + text[position:],
        removed_spans,
        sum(end - start for start, end in removed_spans),
    )
