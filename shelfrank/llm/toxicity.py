"""Score documents for toxicity with a recurrent network trained on document labels.

Each word is represented by concatenating its word embedding with the sum of its character n-gram
embeddings, which generalizes to inflected and unseen forms. A bidirectional GRU with attention
pooling scores overlapping windows of words that cover the whole text. A document's score is the
maximum over its windows. This also applies in training, where only whole documents have labels.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.batches import (
    EncodedWords,
    expand_ranges,
    sizes_to_offsets,
    text_or_empty,
    apply_text_kernel,
)
from shelfrank.llm.incidence import build_shingle_sets
from shelfrank.llm.lexicon import Lexicon, WordFeatures
from shelfrank.llm.recurrent import Adam, ForwardPass, Weights, init_weights, sigmoid

_WINDOWS_PER_PASS = 512
_POSITIVES_PER_STEP, _NEGATIVES_PER_STEP = 12, 24
_INPUT_DROPOUT = 0.1


class TrainingConfig(NamedTuple):
    """Model hyperparameters and limits on the training sample.

    At most ``sample_rows`` labelled documents of at most ``max_example_bytes`` each are collected
    to the driver, with toxic ones capped at a quarter of ``sample_rows``. Scoring has no such limits.
    """

    sample_rows: int = 6000
    max_example_bytes: int = 16_384
    steps: int = 300
    learning_rate: float = 0.01
    vector_size: int = 8
    hidden_size: int = 16
    window: int = 32
    stride: int = 24
    seed: int = 0


class ToxicityModel(NamedTuple):
    """A trained toxicity classifier. Its bounded lexicon keeps it under a megabyte."""

    lexicon: Lexicon
    weights: Weights
    window: int
    stride: int

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity probability of each text's highest-scoring window."""
        words = EncodedWords.of(texts)
        embeddings = self.embed(self.lexicon.spell(words.distinct))
        windows, offsets = self.windows(words.codes, words.offsets)
        logits = np.maximum.reduceat(self.logits(embeddings, windows), offsets[:-1])
        return sigmoid(logits.astype(np.float64))

    def embed(self, features: WordFeatures) -> np.ndarray:
        """Return each word's embedding, followed by a zero row used to pad short texts."""
        dim = self.weights["words"].shape[1]
        embeddings = np.zeros((len(features.word_rows) + 1, 2 * dim), np.float32)
        embeddings[:-1, :dim] = self.weights["words"][features.word_rows]
        with_ngrams = np.flatnonzero(np.diff(features.gram_offsets))
        ngrams = self.weights["grams"][features.gram_rows]
        embeddings[with_ngrams, dim:] = np.add.reduceat(
            ngrams, features.gram_offsets[with_ngrams]
        )
        return embeddings

    def windows(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word codes of all windows, one per column, and each text's window offset.

        A text's last window ends with its last word. A short text has one window, padded with -1.
        """
        last_starts = np.maximum(offsets[:-1], offsets[1:] - self.window)
        counts = 1 - (offsets[:-1] - last_starts) // self.stride
        text_indices = np.repeat(np.arange(len(counts)), counts)
        starts = offsets[text_indices] + self.stride * expand_ranges(
            np.zeros_like(counts), counts
        )
        positions = (
            np.minimum(starts, last_starts[text_indices])
            + np.arange(self.window)[:, None]
        )
        padded = np.append(codes, -1)[
            np.where(positions < offsets[text_indices + 1], positions, -1)
        ]
        return padded, sizes_to_offsets(counts)

    def logits(self, embeddings: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Compute each window's logit, in batches small enough to fit in the CPU cache."""
        batches = np.array_split(
            windows, 1 + windows.shape[1] // _WINDOWS_PER_PASS, axis=1
        )
        return np.concatenate(
            [
                ForwardPass(self.weights, embeddings.take(batch, 0)).logits
                for batch in batches
            ]
        )


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used for model evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on a bounded sample of the documents whose ``toxic`` label is 0 or 1.

    Text is the only input feature. Other label values and rows with a null id are ignored; a
    document with both labels counts as toxic, and duplicates count once. With only one class, every
    text gets the same score, close to that label; with no labels, the same low score. Sampling is
    hash-based, so the same rows give the same model regardless of partitioning.
    """
    doc_labels = labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = doc_labels.agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    sample_hash = F.xxhash64("doc_id", F.lit(config.seed))
    quotas = {
        1: config.sample_rows // 4,
        0: config.sample_rows - config.sample_rows // 4,
    }
    positives, negatives = (
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(sample_hash, "doc_id")
        .limit(quota)
        for label, quota in quotas.items()
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    examples = texts.join(F.broadcast(positives.union(negatives)), "doc_id")
    short_examples = examples.filter(F.octet_length("text") <= config.max_example_bytes)
    sample = (
        short_examples.groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .toArrow()
    )
    sample = sample.sort_by("doc_id")
    num_toxic, num_labelled = doc_labels.agg(
        F.count_if(F.col("toxic") == 1), F.count("*")
    ).first()
    prior = (num_toxic + 0.1) / (num_labelled + 1)
    return fit_model(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), prior, config
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 if ``score >= threshold``.

    Every window is scored, regardless of text length. Null or empty text is scored as a single
    window of padding. Rows are scored independently without a shuffle, regardless of id, so
    duplicate rows get equal scores and empty input gives empty output.
    """

    def score_batch(texts: pa.Array) -> list:
        return [model.scores(texts)]

    scored = apply_text_kernel(docs, "score double", lambda: score_batch)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def fit_model(
    texts: pa.Array, labels: np.ndarray, prior: float, config: TrainingConfig
) -> ToxicityModel:
    """Train on labelled texts and calibrate to ``prior``, the toxic fraction of the corpus."""
    rng = np.random.default_rng(config.seed)
    rows = _deduplicate_examples(texts, labels)
    words = EncodedWords.of(texts.take(rows))
    labels = labels[rows]
    model = _init_model(Lexicon.select(words, labels), config, rng)
    positives = np.flatnonzero(labels == 1)
    negatives = np.flatnonzero(labels == 0)
    if len(positives) and len(negatives):
        features = model.lexicon.spell(words.distinct)
        optimizer = Adam(model.weights)
        for step in range(config.steps):
            batch_indices = np.append(
                rng.choice(positives, _POSITIVES_PER_STEP),
                rng.choice(negatives, _NEGATIVES_PER_STEP),
            )
            gradients = _compute_gradients(
                model, words, features, batch_indices, labels[batch_indices], rng
            )
            optimizer.step(gradients, config.learning_rate * (1 - step / config.steps))
        model.weights["offset"] -= np.log(_POSITIVES_PER_STEP / _NEGATIVES_PER_STEP)
    else:
        model.weights["readout"][:] = 0
    model.weights["offset"] += np.log(prior / (1 - prior))
    return model


def _deduplicate_examples(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return one row index per label and longest shingle, which near-duplicates usually share.

    A large cluster of duplicates would otherwise make every rare word in its text look predictive.
    """
    first_rows: dict[tuple[bytes, int], int] = {}
    for start in range(0, len(texts), 500):
        for row, shingles in enumerate(
            build_shingle_sets(texts.slice(start, 500), 8), start
        ):
            first_rows.setdefault((shingles[:1].tobytes(), labels[row]), row)
    return np.fromiter(first_rows.values(), np.int64)


def _init_model(
    lexicon: Lexicon, config: TrainingConfig, rng: np.random.Generator
) -> ToxicityModel:
    """Initialize embeddings from lexicon risk scores, so toxic windows stand out from the start."""

    def init_embeddings(risks: np.ndarray) -> np.ndarray:
        direction = rng.standard_normal(config.vector_size) / np.sqrt(
            config.vector_size
        )
        return (risks[:, None] * direction).astype(np.float32)

    weights = init_weights(2 * config.vector_size, config.hidden_size, rng)
    weights["words"] = init_embeddings(np.append(0, lexicon.word_risks))
    # Scale down because each word sums tens of n-gram embeddings.
    weights["grams"] = init_embeddings(lexicon.gram_risks / 4)
    return ToxicityModel(lexicon, weights, config.window, config.stride)


def _compute_gradients(
    model: ToxicityModel,
    words: EncodedWords,
    features: WordFeatures,
    batch_indices: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> Weights:
    """Return a minibatch's mean cross-entropy gradient, using each text's top-scoring window."""
    sizes = words.counts()[batch_indices]
    positions = expand_ranges(words.offsets[batch_indices], sizes)
    unique_codes, codes = np.unique(words.codes[positions], return_inverse=True)
    features = features.take(unique_codes)
    embeddings = model.embed(features)
    windows, offsets = model.windows(codes, sizes_to_offsets(sizes))
    logits = np.split(model.logits(embeddings, windows), offsets[1:-1])
    top_windows = windows[:, offsets[:-1] + list(map(np.argmax, logits))]

    # Apply dropout to the word and n-gram embeddings separately, so that either suffices alone.
    dim = embeddings.shape[1] // 2
    keep_mask = np.repeat(
        rng.random((*top_windows.shape, 2)) >= _INPUT_DROPOUT, dim, axis=2
    )
    forward = ForwardPass(
        model.weights, embeddings[top_windows] * keep_mask, for_training=True
    )
    d_logits = (sigmoid(forward.logits) - labels) / len(labels)
    gradients, d_inputs = forward.gradients(d_logits.astype(np.float32))
    d_embeddings = np.zeros_like(embeddings)
    np.add.at(d_embeddings, top_windows, d_inputs * keep_mask)

    active_codes = np.unique(top_windows[top_windows >= 0])
    features = features.take(active_codes)
    d_embeddings = d_embeddings[active_codes]
    d_ngrams = np.repeat(d_embeddings[:, dim:], np.diff(features.gram_offsets), axis=0)
    gradients |= {
        name: np.zeros_like(model.weights[name]) for name in ("words", "grams")
    }
    np.add.at(gradients["words"], features.word_rows, d_embeddings[:, :dim])
    np.add.at(gradients["grams"], features.gram_rows, d_ngrams)
    # Freeze the unknown-word embedding at zero, like padding, so text length carries no signal.
    gradients["words"][0] = 0
    return gradients
