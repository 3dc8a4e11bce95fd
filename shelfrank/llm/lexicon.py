"""The vocabulary of words and character n-grams for which a text classifier has embeddings."""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.llm.batches import (
    EncodedWords,
    get_text_buffers,
    expand_ranges,
    sizes_to_offsets,
)

# In UTF-8 bytes, with words space-padded at both ends. Up to 8 bytes pack directly into a 64-bit key.
NGRAM_SIZES = range(3, 9)
MAX_ENTRIES_PER_KIND = 4096
NUM_COMMON_WORDS = 128

_PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„…–—"
_MIN_RISK_RATIO = 3
# Several forms of a stem in one text count as evidence, but a single long text must not dominate.
_MAX_COUNT_PER_TEXT = 3


class WordFeatures(NamedTuple):
    """Per-word features: the vocabulary row (0 if out of vocabulary) and the known n-grams."""

    word_rows: np.ndarray
    gram_rows: np.ndarray
    gram_offsets: np.ndarray

    def take(self, indices: np.ndarray) -> WordFeatures:
        """Return the features of the words at the given indices."""
        sizes = self.gram_offsets[indices + 1] - self.gram_offsets[indices]
        gram_rows = self.gram_rows[expand_ranges(self.gram_offsets[indices], sizes)]
        return WordFeatures(self.word_rows[indices], gram_rows, sizes_to_offsets(sizes))


class Lexicon(NamedTuple):
    """The selected words and n-grams, with their log risk ratios of positive to negative examples."""

    words: pa.Array
    word_risks: np.ndarray
    grams: pa.Array
    gram_risks: np.ndarray

    @classmethod
    def select(cls, words: EncodedWords, labels: np.ndarray) -> Lexicon:
        """Select features significantly associated with the label, plus common words for context.

        An embedding for every rare word would let the network overfit a small sample.
        """
        occurrences = _WordOccurrences(words, labels)
        normalized = _normalize_words(words.distinct)
        encoded = normalized.dictionary_encode()
        codes = encoded.indices.to_numpy()
        significant, log_risks = occurrences.telling(np.arange(len(normalized)), codes)
        by_frequency = np.argsort(
            -np.bincount(codes, occurrences.texts_per_word), kind="stable"
        )
        common = np.setdiff1d(by_frequency[:NUM_COMMON_WORDS], significant)
        vocabulary = encoded.dictionary.take(np.concatenate([significant, common]))
        grams, gram_risks = [], []
        for word_indices, keys in _grams(normalized):
            encoded = pa.array(keys).dictionary_encode()
            selected, selected_risks = occurrences.telling(
                word_indices, encoded.indices.to_numpy()
            )
            grams.append(encoded.dictionary.take(selected))
            gram_risks.append(selected_risks)
        word_risks = np.concatenate([log_risks, np.zeros(len(common))])
        return cls(
            vocabulary, word_risks, pa.concat_arrays(grams), np.concatenate(gram_risks)
        )

    def spell(self, words: pa.Array) -> WordFeatures:
        """Look up the features of each word, ignoring case and surrounding punctuation."""
        normalized, matches = _normalize_words(words), []
        for word_indices, keys in _grams(normalized):
            rows = pc.index_in(pa.array(keys), self.grams)
            known_indices = pc.indices_nonzero(rows.is_valid()).to_numpy()
            matches.append(
                word_indices[known_indices] << 32 | rows.drop_null().to_numpy()
            )
        pairs = np.sort(np.concatenate(matches))
        word_rows = pc.index_in(normalized, self.words).fill_null(-1).to_numpy() + 1
        sizes = np.bincount(pairs >> 32, minlength=len(words))
        return WordFeatures(word_rows, pairs & 0xFFFFFFFF, sizes_to_offsets(sizes))


class _WordOccurrences:
    """An inverted index from distinct words to the example texts that contain them."""

    def __init__(self, words: EncodedWords, labels: np.ndarray):
        postings = _sort_and_cap_duplicates(
            words.codes.astype(np.int64) << 32 | words.owners(), 1
        )
        self._texts = postings & 0xFFFFFFFF
        self._labels = labels
        self.texts_per_word = np.bincount(postings >> 32, minlength=len(words.distinct))
        self._positives_per_word = np.bincount(
            postings >> 32, labels[self._texts], len(words.distinct)
        )
        # Long texts contain more words, so the base rate is computed over postings, not texts.
        self._chance = (self._positives_per_word.sum() + 1) / (len(postings) + 2)

    def telling(
        self, word_indices: np.ndarray, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Given (word, feature) pairs, return the significant features and their log risk ratios."""
        totals = np.bincount(features, self.texts_per_word[word_indices])
        positives = np.bincount(features, self._positives_per_word[word_indices])
        is_candidate = (positives >= 2) & (
            self._risks(positives, totals) >= np.log(_MIN_RISK_RATIO)
        )
        word_indices = word_indices[is_candidate[features]]
        features = features[is_candidate[features]].astype(np.int64)

        sizes = self.texts_per_word[word_indices]
        text_indices = self._texts[
            expand_ranges(sizes_to_offsets(self.texts_per_word)[word_indices], sizes)
        ]
        pairs = _sort_and_cap_duplicates(
            np.repeat(features, sizes) << 32 | text_indices, _MAX_COUNT_PER_TEXT
        )
        features, rows, counts = np.unique(
            pairs >> 32, return_inverse=True, return_counts=True
        )
        positives = np.bincount(rows, self._labels[pairs & 0xFFFFFFFF], len(features))
        llr = sum(
            observed * np.log(np.maximum(observed, 1) / (counts * expected_rate))
            for observed, expected_rate in (
                (positives, self._chance),
                (counts - positives, 1 - self._chance),
            )
        )
        log_risks = self._risks(positives, counts)
        llr[log_risks < np.log(_MIN_RISK_RATIO)] = 0
        # Among n features, chance alone reaches a log-likelihood ratio (LLR) of about log n.
        llr_threshold = min(np.log(len(totals) + 1), 0.7 * llr.max(initial=0))
        selected = np.argsort(-llr, kind="stable")[:MAX_ENTRIES_PER_KIND]
        selected = selected[llr[selected] > llr_threshold]
        return features[selected], log_risks[selected]

    def _risks(self, positives: np.ndarray, counts: np.ndarray) -> np.ndarray:
        base_rate = self._chance
        return np.log(
            (positives / base_rate + 1) / ((counts - positives) / (1 - base_rate) + 1)
        )


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.utf8_trim(words, _PUNCTUATION)).cast(pa.string())


def _grams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, yield the word index and the key of every n-gram."""
    contents, offsets = get_text_buffers(
        pc.binary_join_element_wise("", words, "", " ")
    )
    padded = np.concatenate([contents, np.zeros(8, np.uint8)])
    byte_windows = np.ndarray(len(contents), "<u8", padded, strides=(1,)).copy()
    word_indices = np.repeat(np.arange(len(words)), np.diff(offsets))
    remaining_bytes = offsets[1:][word_indices] - np.arange(len(contents))
    for size in NGRAM_SIZES:
        in_bounds = remaining_bytes >= size
        yield word_indices[in_bounds], byte_windows[in_bounds] & np.uint64(
            (1 << 8 * size) - 1
        )


def _sort_and_cap_duplicates(values: np.ndarray, max_count: int) -> np.ndarray:
    """Sort non-negative values, keeping at most ``max_count`` occurrences of each."""
    values = np.sort(values)
    return values[values != np.append(np.full(max_count, -1), values)[: len(values)]]
