"""Tests that each source meets its target size using full epochs plus a quality-weighted sample."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfrank.llm import queries
from shelfrank.llm.mixing import mix_sources, plan_mixture
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.tables import assert_same_rows


def compute_expected_targets(sizes):
    """Allocate a 150% budget by weights 3, 1, 2, redistributing any excess over 2x source size."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)}
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            source: remaining_budget * weights[source] / sum(weights.values())
            for source in weights
        }
        if not (
            capped := [
                source for source in shares if shares[source] > 2 * sizes[source]
            ]
        ):
            return targets | shares
        for source in capped:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_meets_targets(plan):
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        rows = by_source[source]
        epochs = int(round(target / max(sizes[source], 1), 9))
        assert {row.source_size for row in rows} == {sizes[source]}
        assert [row.target for row in rows] == pytest.approx([target] * len(rows))
        assert all(
            row.taken in (epochs * row.size, min(epochs + 1, 2) * row.size)
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )


def make_skewed_documents(spark):
    sources = (
        ["hot"] * 300 + ["B"] * 100 + ["a"] * 3 + ["é"] * 200 + [None] * 40 + ["🙂"] * 9
    )
    texts = [prose(n, 1 + n % 37) for n in range(len(sources))]
    return documents(spark, [*texts, None, " "], sources=[*sources, "void", "～"])


def test_each_source_is_within_half_a_document_of_target(spark):
    docs = make_skewed_documents(spark)

    plan = plan_mixture(docs)

    assert_meets_targets(plan.collect())
    assert_same_rows(plan, plan_mixture(docs.repartition(5)))
    assert plan.collect() != plan_mixture(docs, seed=1).collect()


def test_samples_higher_quality_documents_more_often(spark):
    docs = documents(spark, ["word"] * 6000)
    quality_values = F.lit([1.0, 4.0, 0.0, float("nan"), None, -1.0])
    quality_col = F.get(quality_values, (docs.doc_id % 6).cast("int"))

    plan = plan_mixture(docs, {"web": 1}, budget_share=0.05, quality=quality_col)

    sample_counts = Counter(
        row.doc_id % 6 for row in plan.filter("copies = 1").collect()
    )
    assert sorted(sample_counts) == [0, 1] and sample_counts.total() == 300
    assert 2.5 < sample_counts[1] / sample_counts[0] < 5


def test_accepts_custom_source_weights_and_token_counts(spark):
    docs = documents(spark, ["x"] * 30, sources=["a", "b", None] * 10)

    plan = plan_mixture(docs, {"a": 3, None: 1}, budget_share=0.4, size=F.lit(100))

    assert dict(plan.groupBy("source").sum("taken").collect()) == {
        "a": 900,
        "b": 0,
        None: 300,
    }


def test_replicates_rows_as_planned_and_preserves_columns(spark):
    texts = [*EDGE_CASE_TEXTS, prose(1, 200_000), "twin", "twin", "other"]
    ids = [None if n % 2 else 5 for n in range(len(texts) - 3)] + [7] * 3
    docs = documents(spark, texts, ids)
    docs = docs.union(make_skewed_documents(spark)).withColumns(
        {n: F.lit(n) for n in ("size", "tag", "n", "a.b")}
    )

    mixed = mix_sources(docs)
    plan = plan_mixture(docs).collect()

    assert mixed.dtypes == docs.dtypes and len(plan) == docs.count()
    assert set(rows := mixed.collect()) <= set(docs.collect())
    copy_counts = Counter(
        (row.doc_id, row.source, len(row.text.encode().split())) for row in rows
    )
    assert copy_counts == Counter(
        (r.doc_id, r.source, r.size) for r in plan for _ in range(r.copies)
    )


def test_empty_input_returns_empty_result(spark):
    assert mix_sources(documents(spark, [])).collect() == []


def test_query_meets_all_targets(spark, medium_shop):
    assert_meets_targets(queries.source_mixture(spark, medium_shop).collect())
