"""Tests that each stage of the corpus pipeline operates on the previous stage's output."""

from collections import Counter

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from shelfrank.sources.scratch import scratch_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    load_reference_tokenizer,
    prose,
)


def test_tokenized_output_reflects_all_stages(spark, data_dir):
    passage = prose(100, 70, line_words=100)
    clean_texts = [prose(n, 120) for n in range(20)] + [
        f"{prose(20, 200)} {passage} end."
    ]
    dirty_texts = [
        clean_texts[0],
        apply_random_edits(clean_texts[1], 1, 1),
        "word " * 50,
        None,
        f"{prose(21, 200)}\n{passage}",
    ]
    documents(spark, clean_texts + dirty_texts).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    tokenizer = load_reference_tokenizer("word_bpe_49k.json")

    rows = run(spark, data_dir).collect()

    expected = dict(enumerate(clean_texts)) | {25: prose(21, 200)}
    assert {row.doc_id: row.token_ids for row in rows} == {
        doc_id: tokenizer.encode(text).ids for doc_id, text in expected.items()
    }
    assert set(Counter(row.doc_id for row in rows).values()) == {1, 2}


def test_removes_short_duplicate_line_before_mixing(spark, data_dir):
    texts = [f"{prose(n, 30)}\nBack to top\n{prose(10 + n, 30)}" for n in range(3)]

    deduped = dict(STAGES)["substring_dedup"](spark, documents(spark, texts), data_dir)

    expected = [texts[0], *(text.replace("Back to top\n", "") for text in texts[1:])]
    assert sorted(deduped.collect()) == documents(spark, expected).collect()


def test_all_stages_handle_edge_case_rows_and_column_name_collisions(spark, data_dir):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 50_000),
        prose(2, 40),
        prose(2, 40),
        prose(3, 40),
    ]
    ids = [*range(10, 10 + len(EDGE_CASE_TEXTS)), 1, 2, 2, None]
    colliding_columns = (
        "kept tag digest size copies target units values component_id n_removed".split()
    )
    docs = documents(spark, texts, ids, sources=[None] * len(texts))
    docs = scratch_table(
        docs.withColumns({name: F.lit(name) for name in colliding_columns})
    )

    for name, stage in STAGES:
        result = stage(spark, docs, data_dir)

        assert name == STAGES[-1][0] or result.dtypes == docs.dtypes
        rows = result.select("doc_id", *colliding_columns).collect()
        assert {1, 2, None} <= {row.doc_id for row in rows}
        assert {row[1:] for row in rows} == {tuple(colliding_columns)}


def test_empty_input_returns_empty_result(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")

    assert run(spark, data_dir).collect() == []
