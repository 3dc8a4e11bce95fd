"""Test the toxicity model's gradients and its predictions on unseen documents."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfrank.llm import queries
from shelfrank.llm.recurrent import ForwardPass, init_weights
from shelfrank.llm.toxicity import (
    TrainingConfig,
    fit_model,
    score_toxicity,
    train_toxicity_model,
)
from tests.conftest import sample_data_dir
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose

# Synthetic toxic terms: two standalone words and one stem with several suffixes.
TOXIC_WORDS = [
    "blagh",
    "Snivv!",
    *(f"zrok{suffix}" for suffix in ("a", "en", "ish", "ung", "ers")),
]
LABEL_SCHEMA = "doc_id long, toxic int"


def insulting(seed, n_words):
    rng = random.Random(seed)
    words = prose(seed, n_words).split(" ")
    for toxic_word in rng.choices(TOXIC_WORDS, k=2):
        words.insert(rng.randint(0, len(words)), toxic_word)
    return " ".join(words)


def make_labeled_examples(count):
    labels = np.array([int(n % 5 == 0) for n in range(count)])
    texts = [
        (insulting if toxic else prose)(n, 5 + n % 90) for n, toxic in enumerate(labels)
    ]
    return texts, labels


@pytest.fixture(scope="module")
def model():
    texts, labels = make_labeled_examples(400)
    return fit_model(pa.array(texts), labels, 0.2, TrainingConfig())


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: array.astype(float) for name, array in init_weights(3, 4, rng).items()
    }
    windows = rng.standard_normal((5, 2, 3))
    logit_grads = rng.standard_normal(2)

    weight_grads, input_grads = ForwardPass(
        weights, windows, for_training=True
    ).gradients(logit_grads)

    for array, gradient in [
        (windows, input_grads),
        *((weights[n], weight_grads[n]) for n in weights),
    ]:
        for index in np.ndindex(array.shape):
            baseline = ForwardPass(weights, windows).logits @ logit_grads
            array[index] += 1e-7
            numerical_grad = (
                ForwardPass(weights, windows).logits @ logit_grads - baseline
            ) / 1e-7
            array[index] -= 1e-7
            assert gradient[index] == pytest.approx(numerical_grad, abs=1e-5)


def test_detects_toxic_words_at_any_position_and_in_unseen_forms(model):
    words = prose(1000, 100).split()
    texts = [
        " ".join([*words[:n], "BLAGH,", *words[n:]]) for n in range(len(words) + 1)
    ]

    assert model.scores(pa.array([*texts, "such zrokism and zrokkery"])).min() > 0.5
    assert (
        model.scores(pa.array([prose(n, 300) for n in range(1000, 1050)])).max() < 0.5
    )


def test_scores_edge_case_rows_without_truncation(spark, model):
    long_text = prose(1, 400_000)
    texts = [*EDGE_CASE_TEXTS, long_text, long_text + " blagh", "snivv", "snivv"]
    docs = documents(spark, texts, ids=[None, *[1] * (len(texts) - 1)])

    rows = score_toxicity(docs.withColumn("score", F.lit("x")), model).collect()

    assert [row.predicted for row in rows] == [0] * (len(texts) - 3) + [1, 1, 1]
    assert all(0 <= row.score <= 1 for row in rows)
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    texts, labels = make_labeled_examples(400)
    edge_case_labels = [(None, 1), (1, None), (2, 7), (0, 0), (999, 1)]
    labels_df = spark.createDataFrame(
        [*enumerate(labels.tolist()), *edge_case_labels], LABEL_SCHEMA
    )
    docs = documents(spark, [*texts, None])
    config = TrainingConfig(sample_rows=200, steps=60)

    first_model = train_toxicity_model(docs, labels_df, config)
    second_model = train_toxicity_model(
        docs.union(docs).repartition(5), labels_df, config
    )

    assert np.array_equal(
        first_model.scores(pa.array(texts)), second_model.scores(pa.array(texts))
    )
    assert np.mean((first_model.scores(pa.array(texts)) >= 0.5) == labels) > 0.95


@pytest.mark.parametrize(
    "labels, predicted", [([], 0), ([(0, 0)], 0), ([(0, 1), (1, 1)], 1)]
)
def test_empty_or_single_class_labels_give_constant_score(spark, labels, predicted):
    docs = documents(spark, ["some words", None, "other words"])

    model = train_toxicity_model(docs, spark.createDataFrame(labels, LABEL_SCHEMA))

    results = {
        (row.score, row.predicted) for row in score_toxicity(docs, model).collect()
    }
    assert [result[1] for result in results] == [predicted]


def test_query_precision_and_recall_on_held_out_documents(spark):
    data_dir = sample_data_dir("sf0.1")
    labels = dict(
        spark.read.schema(LABEL_SCHEMA).parquet(f"{data_dir}/labels.parquet").collect()
    )

    rows = queries.toxicity_scores(spark, data_dir).collect()

    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    pairs = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    true_positives = pairs.count((1, 1))
    assert true_positives / (true_positives + pairs.count((0, 1))) > 0.9
    assert true_positives / (true_positives + pairs.count((1, 0))) > 0.85
