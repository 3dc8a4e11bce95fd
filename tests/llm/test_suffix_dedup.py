"""Test suffix array construction and substring deduplication against brute-force references."""

import os
import random
import tracemalloc
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfrank.llm import queries, suffix_dedup
from shelfrank.llm.external import SpillStorage
from shelfrank.llm.induced_sorting import build_suffix_array
from shelfrank.llm.queries_sql import REPEATED_BYTE_STRINGS
from shelfrank.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, apply_random_edits, prose
from tests.tables import assert_same_rows, run_sql


def brute_force_dedup(texts, window_size):
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[n : n + window_size]
        for text in texts
        for n in range(len(text) - window_size + 1)
    )
    for text in texts:
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window_size + 1):
            if window_counts[text[start : start + window_size]] > 1:
                removed_mask[start : start + window_size] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        yield kept_bytes, [(run[0], run[-1] + 1) for run in runs], len(text), int(
            removed_mask.sum()
        )


def assert_matches_brute_force(docs, window_size, **kwargs):
    rows = remove_repeated_bytes(docs, window_size, **kwargs).collect()

    assert len(rows) == docs.count()
    for row, expected in zip(
        rows, brute_force_dedup([row.text for row in rows], window_size)
    ):
        assert (
            row.kept_bytes,
            row.removed_spans,
            row.n_bytes,
            row.n_removed,
        ) == expected


@pytest.mark.parametrize("memory_items", [8, 1000])
@given(
    st.lists(st.integers(0, 3), max_size=40),
    st.integers(1, 5),
    st.sampled_from([1, 3, 200]),
)
@settings(max_examples=300, deadline=None, database=None)
def test_induced_sorting_matches_naive_suffix_sort(
    memory_items, symbols, repeats, max_lcp
):
    text = bytes(symbols * repeats)
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]])) for a, b in pairwise(expected)
    ]

    suffix_array, lcp = build_suffix_array(
        np.frombuffer(text, np.uint8), 4, max_lcp, SpillStorage(memory_items)
    )

    assert suffix_array.tolist() == expected
    assert lcp[1:-1].tolist() == [min(length, max_lcp) for length in expected_lcp]
    assert lcp[0] == lcp[-1] == 0


def test_sorts_shard_much_larger_than_memory_limit():
    text = " ".join(
        apply_random_edits(prose(n % 40, 1500), n, 30) for n in range(200)
    ).encode()
    symbols = np.frombuffer(text, np.uint8)

    tracemalloc.start()
    suffix_array, lcp = build_suffix_array(symbols, 256, 200, SpillStorage(20_000))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()

    assert peak_bytes < suffix_array.nbytes
    assert np.array_equal(np.sort(suffix_array), np.arange(len(text)))
    for rank in random.Random(0).sample(range(1, len(text)), 5000):
        prev_suffix, suffix = (
            text[start : start + 30_000] for start in suffix_array[rank - 1 : rank + 1]
        )
        assert prev_suffix < suffix
        assert lcp[rank] == len(os.path.commonprefix([prev_suffix[:200], suffix[:200]]))


@pytest.mark.parametrize("size", [1, 12, 200])
def test_removes_exactly_the_repeated_windows_from_edge_case_rows(spark, size):
    passage = prose(1, 200)
    long_text = prose(2, 12_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "ä" + passage[:199] + "é",
        "Ĥ" + passage[:199] + "è",
        passage[300:499],
    ]
    texts += [
        passage[300:499],
        passage[600:800],
        f"{passage[600:800]}|{passage[900:1100]}" * 2,
    ]
    texts += [
        long_text,
        apply_random_edits(long_text, 1, 60),
        prose(3, 90),
        prose(3, 90),
        "a" * 40_000,
    ]
    texts += [f"{n}echo " * n for n in range(25, 70)]
    docs = documents(
        spark, texts, ids=[None if n % 5 == 0 else n // 3 for n in range(len(texts))]
    )

    assert_matches_brute_force(
        docs.withColumns({"n_bytes": F.lit("x"), "tag": F.lit(1)}), size
    )


def test_frequent_line_is_distributed_across_shards(spark, monkeypatch):
    max_anchor_bytes = []
    original_sort_shards = suffix_dedup._sort_shards

    def sort_shards_spy(segments_df, *args):
        totals_df = segments_df.groupBy("anchor").agg(F.sum("length").alias("total"))
        max_anchor_bytes.append(totals_df.agg(F.max("total")).first()[0] or 0)
        return original_sort_shards(segments_df, *args)

    monkeypatch.setattr(suffix_dedup, "_sort_shards", sort_shards_spy)
    texts = [
        f"{prose(n % 250, 4)} see the terms of use {prose(n % 170, 4)}"
        for n in range(400)
    ]

    assert_matches_brute_force(
        documents(spark, texts), 36, shard_bytes=4000, memory_items=500
    )
    assert len(max_anchor_bytes) > 1 and max(max_anchor_bytes) <= 2000


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, small_shop):
    expected = run_sql(small_shop, REPEATED_BYTE_STRINGS, ["documents"])

    assert_same_rows(queries.repeated_byte_strings(spark, small_shop), expected)
