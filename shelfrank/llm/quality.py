"""Filter out documents that are repetitive or do not tokenize as prose with public vocabularies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.batches import (
    Kernel,
    EncodedWords,
    combine_hashes,
    rolling_reduce,
    segment_sums,
    apply_text_kernel,
)
from shelfrank.llm.vocabularies import (
    PieceCache,
    VocabularyFile,
    to_python_strings,
    prepend_space,
)

VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8


class QualityThresholds(NamedTuple):
    """Bounds on the token statistics of acceptable prose."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_fallback_share: float
    min_entropy: float


# Scripts with better vocabulary coverage have longer, more varied tokens. Latin-script prose has
# about six bits of entropy; below 4.8, one or a few tokens make up a fifth of the text.
SCRIPT_THRESHOLDS = {
    "Latin": QualityThresholds(1.5, 7.0, 0.25, 4.8),
    "Cyrillic": QualityThresholds(1.2, 6.0, 0.25, 4.5),
    "Greek": QualityThresholds(0.8, 5.0, 0.3, 3.5),
    "Arabic": QualityThresholds(0.8, 5.0, 0.3, 3.0),
    "Hebrew": QualityThresholds(0.8, 5.0, 0.3, 3.0),
    "Han": QualityThresholds(0.5, 3.0, 0.7, 3.5),
    "Hiragana": QualityThresholds(0.5, 4.0, 0.5, 3.5),
    "Katakana": QualityThresholds(0.5, 4.0, 0.5, 3.5),
    "Hangul": QualityThresholds(0.5, 4.0, 0.7, 3.0),
    "Devanagari": QualityThresholds(0.5, 4.0, 0.7, 3.0),
    "Thai": QualityThresholds(0.5, 4.0, 0.7, 3.0),
}
# Defaults for unlisted scripts, which may be encoded entirely as byte-fallback tokens.
OTHER_SCRIPT = "other"
OTHER_BAND = QualityThresholds(0.2, 7.0, 1.0, 2.0)

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    script string, n_tokens long, n_fallback_tokens long, token_entropy double
"""


def evaluate_quality(
    docs: DataFrame,
    vocabularies: Sequence[str] = VOCABULARIES,
    script_bands: Mapping[str, QualityThresholds] = SCRIPT_THRESHOLDS,
    language_bands: Mapping[str, QualityThresholds] | None = None,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add full-text quality metrics and ``base_failed``, ``reject_reason`` and ``kept`` columns.

    A text fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of its words are in 8-grams repeated within the text. Otherwise its words
    are tokenized with each vocabulary (``.model`` or ``.tiktoken``). The vocabulary producing the
    fewest tokens determines ``chars_per_token`` and ``fallback_share``, the fraction of tokens that
    encode only part of a character. ``token_entropy`` is the minimum collision entropy across
    vocabularies: -log2 of the probability that two tokens of the text are equal. Unlike Shannon
    entropy, it does not grow with text length, so one threshold works for all lengths. All three
    metrics must satisfy the thresholds for the row's ``lang`` if ``language_bands`` defines them,
    or otherwise those for its dominant ``script``.

    Null or empty texts have no words and are rejected, as are texts without letters, whose script
    is null. Rows are evaluated independently of their ids and without a shuffle, so duplicate rows
    get identical results and empty input gives an empty result.
    """
    vocab_files = [VocabularyFile.read(path) for path in vocabularies]
    if not vocab_files or any(
        file.suffix not in (".model", ".tiktoken") for file in vocab_files
    ):
        raise ValueError("fertility is measured with .model and .tiktoken vocabularies")
    scripts = list(script_bands)

    def make_kernel() -> Kernel:
        calculators = [_TokenStatsCalculator(file) for file in vocab_files]

        def compute_metrics(texts: pa.Array) -> list:
            words = EncodedWords.of(texts)
            token_counts, fallback_counts, entropy = map(
                np.stack, zip(*(calc(words) for calc in calculators))
            )
            best_idx = token_counts.argmin(axis=0), np.arange(len(texts))
            token_stats = [
                token_counts[best_idx],
                fallback_counts[best_idx],
                entropy.min(axis=0),
            ]
            return [
                *_compute_base_counts(texts, words),
                _detect_dominant_scripts(words, scripts),
                *token_stats,
            ]

        return compute_metrics

    n_words = F.col("n_words")
    n_tokens = F.col("n_tokens")
    is_short = n_words < min_words
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    chars_per_token = F.try_divide("word_chars", n_tokens)
    fallback_share = F.try_divide("n_fallback_tokens", n_tokens)
    thresholds = _lookup_thresholds(
        "script", {OTHER_SCRIPT: OTHER_BAND, **script_bands}
    )
    if language_bands:
        thresholds = F.coalesce(_lookup_thresholds("lang", language_bands), thresholds)
    reject_reason = (
        F.when(is_short, "too_short")
        .when(is_repetitive, "repetitive")
        .when(F.isnull("script"), "no_letters")
        .when(fallback_share > thresholds["max_fallback_share"], "byte_fallback")
        .when(chars_per_token < thresholds["min_chars_per_token"], "short_tokens")
        .when(chars_per_token > thresholds["max_chars_per_token"], "long_tokens")
        .when(F.col("token_entropy") < thresholds["min_entropy"], "low_entropy")
    )
    return apply_text_kernel(docs, _METRICS_SCHEMA, make_kernel).withColumns(
        {
            "chars_per_token": chars_per_token,
            "fallback_share": fallback_share,
            "base_failed": is_short | is_repetitive,
            "reject_reason": reject_reason,
            "kept": reject_reason.isNull(),
        }
    )


def filter_quality_documents(docs: DataFrame, **kwargs: object) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns unchanged."""
    input_cols = [name for name in ("text", "lang") if name in docs.columns]
    packed_df = docs.select(*input_cols, F.struct("*").alias("row"))
    return evaluate_quality(packed_df, **kwargs).filter("kept").select("row.*")


def _lookup_thresholds(
    column: str, thresholds_by_key: Mapping[str, QualityThresholds]
) -> Column:
    def to_struct(thresholds: QualityThresholds) -> Column:
        return F.struct(
            *(
                F.lit(float(value)).alias(name)
                for name, value in thresholds._asdict().items()
            )
        )

    cases = [
        F.when(F.col(column) == key, to_struct(thresholds))
        for key, thresholds in thresholds_by_key.items()
    ]
    return F.coalesce(*cases)


class _TokenStatsCalculator:
    """Computes the token count, fallback token count and token entropy of each text."""

    def __init__(self, vocab_file: VocabularyFile):
        vocabulary = vocab_file.open()
        self._encoded = PieceCache(vocabulary.encode)
        self._fallback_ids = vocabulary.fallback_ids()

    def __call__(
        self, words: EncodedWords
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        encoded = self._encoded.of_distinct(prepend_space(words.distinct))
        offsets = encoded.offsets.to_numpy()
        is_fallback = np.isin(encoded.values.to_numpy(), self._fallback_ids)
        counts = words.totals(np.diff(offsets))
        doc_prefixes = np.repeat(np.arange(len(counts)) << 32, counts)
        tokens = encoded.take(words.codes).values.to_numpy()
        unique_keys, frequencies = np.unique(doc_prefixes | tokens, return_counts=True)
        collisions = np.bincount(
            unique_keys >> 32, frequencies * (frequencies - 1.0), len(counts)
        )
        entropy = np.log2((counts * (counts - 1.0) + 1) / (collisions + 1))
        return counts, words.totals(segment_sums(is_fallback, offsets)), entropy


def _compute_base_counts(texts: pa.Array, words: EncodedWords) -> list[np.ndarray]:
    return [
        words.counts(),
        words.totals(pc.utf8_length(words.distinct).to_numpy()),
        words.totals(
            pc.count_substring_regex(words.distinct, SYMBOL_PATTERN).to_numpy()
        ),
        _count_duplicate_lines(texts),
        _count_repeated_words(words),
    ]


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    lines_per_doc = pc.split_pattern(texts, "\n")
    lines = lines_per_doc.flatten()
    has_word = pc.and_(pc.not_equal(lines, ""), pc.invert(pc.ascii_is_space(lines)))
    doc_indices = pc.list_parent_indices(lines_per_doc).filter(has_word).to_numpy()
    keys = np.sort(
        doc_indices << 32
        | lines.filter(has_word).dictionary_encode().indices.to_numpy()
    )
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(words: EncodedWords) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    doc_indices = words.owners()
    word_keys = (doc_indices << 32 | words.codes).view(np.uint64)
    # Keys include the document index, so an n-gram spanning two documents is always unique.
    ngram_hashes = rolling_reduce(word_keys, REPEAT_WINDOW, combine_hashes)
    sorted_hashes = np.sort(ngram_hashes)
    is_repeated = pc.is_in(
        pa.array(ngram_hashes),
        pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]),
    )
    padded = np.zeros(len(doc_indices) + REPEAT_WINDOW - 1, bool)
    padded[REPEAT_WINDOW - 1 :][: len(ngram_hashes)] = is_repeated.to_numpy(
        zero_copy_only=False
    )
    return segment_sums(
        rolling_reduce(padded, REPEAT_WINDOW, np.logical_or), words.offsets
    )


def _detect_dominant_scripts(words: EncodedWords, scripts: Sequence[str]) -> pa.Array:
    """Return each text's dominant script by character count, classifying words by first letter."""
    matches = pc.extract_regex(words.distinct, r"(?P<letter>\pL)")
    letters = pc.struct_field(matches, "letter").fill_null("").dictionary_encode()
    pattern = regex.compile(
        "|".join([*(rf"(\p{{{name}}})" for name in scripts), "(.)", "()"])
    )
    script_ids = [
        pattern.match(letter).lastindex - 1
        for letter in to_python_strings(letters.dictionary)
    ]
    word_scripts = np.array(script_ids, np.int64)[letters.indices.to_numpy()][
        words.codes
    ]
    shape = len(words.counts()), len(scripts) + 2
    lengths = pc.utf8_length(words.distinct).to_numpy()[words.codes]
    char_counts = np.bincount(
        words.owners() * shape[1] + word_scripts, lengths, np.prod(shape)
    )
    script_counts = char_counts.reshape(shape)[:, :-1]
    dominant_ids = pa.array(
        script_counts.argmax(axis=1), mask=~script_counts.any(axis=1)
    )
    return pa.array([*scripts, OTHER_SCRIPT]).take(dominant_ids)
