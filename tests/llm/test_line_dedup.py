"""Tests that line deduplication keeps first occurrences and reports spans at original offsets."""

import random
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from shelfrank.llm import queries
from shelfrank.llm.line_dedup import (
    PHRASE_WORDS,
    find_repeated_lines,
    remove_repeated_lines,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.tables import assert_same_rows


def get_deduplicated_texts(docs, **options):
    rows = find_repeated_lines(docs, **options).orderBy("doc_id").collect()
    for row in rows:
        removed_offsets = {
            pos for start, end in row.removed_spans for pos in range(start, end)
        }
        remaining_text = "".join(
            char
            for pos, char in enumerate(row.text or "")
            if pos not in removed_offsets
        )
        assert (row.kept_text or "", row.n_removed) == (
            remaining_text,
            len(removed_offsets),
        )
    return [row.kept_text for row in rows]


@pytest.mark.parametrize("unit, end", [("line", "\n"), ("paragraph", "\n\n")])
def test_matches_sequential_deduplication(spark, unit, end):
    rng = random.Random(0)
    pool = [prose(n, rng.randint(3, 30)) for n in range(150)]
    corpus = [[pool[0], *rng.choices(pool, k=rng.randint(0, 6))] for _ in range(120)]
    seen, expected = set(), []
    for units in corpus:
        expected.append(
            "".join(u + end for u in units if not (u in seen or seen.add(u)))
        )

    docs = documents(spark, [end.join(units) + end for units in corpus])

    assert get_deduplicated_texts(docs, unit=unit, min_chars=0) == expected


def test_normalizes_case_whitespace_and_unicode_compatibility_forms(spark):
    docs = documents(
        spark, ["Die Straße ist ﬂach\nx", "é\n  die  STRASSE\tist flach \r\ny"]
    )

    assert get_deduplicated_texts(docs, min_chars=0) == [
        "Die Straße ist ﬂach\nx",
        "é\n  y",
    ]


def test_removes_duplicate_passage_within_line_but_keeps_short_repeats(spark):
    passage = prose(1, 60, line_words=100)
    first_sentence = passage[: passage.index(".") + 1]
    texts = [
        f"Thanks. Before {passage} after.",
        f"Other {passage}\nNext line.",
        "Mine. Thanks.",
    ]

    deduped = get_deduplicated_texts(documents(spark, texts))

    assert deduped == [texts[0], f"Other {first_sentence} \nNext line.", texts[2]]


@pytest.mark.parametrize(
    "settings", [{}, {"unit": "line_or_sentence"}, {"unit": "line"}]
)
def test_removes_duplicate_lines_regardless_of_length_or_frequency(spark, settings):
    # This licence line is synthetic test data.
    licence = "Free to share. No warranty."
    texts = [f"Top {n}\n{licence}\nEnd {n}" for n in range(30)] + [
        "x\nmine\nx\nok",
        "OK\nx\nyours",
    ]

    deduped = get_deduplicated_texts(documents(spark, texts), **settings)

    assert deduped == [
        texts[0],
        *(f"Top {n}\nEnd {n}" for n in range(1, 30)),
        "x\nmine\nok",
        "yours",
    ]


def test_short_line_and_matching_partial_line_are_not_duplicates(spark):
    texts = [
        "Hello. Thanks.\nMenu",
        "Thanks.\nMenu. Mine.",
        "Yours. Hello.\nMenu\nThanks. Bye.",
    ]

    deduped = get_deduplicated_texts(documents(spark, [*texts, "Thanks."]))

    assert deduped == [*texts[:2], "Yours. Hello.\nThanks. Bye.", ""]


def test_removes_equivalent_lines_with_different_lengths_or_sentence_boundaries(spark):
    first = f"{'ss' * 60}\nWait... what"

    assert get_deduplicated_texts(
        documents(spark, [first, f"{'ß' * 60}\na\nWait… what\nb"])
    ) == [first, "a\nb"]


def test_removes_short_paragraph_only_on_full_match(spark):
    docs = documents(spark, ["a\nb\n\nc", "a\nb\n\nc\nd"])

    assert get_deduplicated_texts(docs, unit="paragraph") == ["a\nb\n\nc", "c\nd"]


def make_unpunctuated_words(seed, n_words):
    return prose(seed, n_words).replace(".", "").split()


@pytest.mark.parametrize("n_sentence_ends", [0, 1, 2])
def test_removes_passage_within_long_sentences_except_boundary_words(
    spark, n_sentence_ends
):
    rng = random.Random(0)
    originals = []
    duplicates = []
    for seed in range(0, 1000, 5):
        passage = make_unpunctuated_words(seed, 51)
        for pos in rng.sample(range(51), n_sentence_ends):
            passage[pos] += "."
        padding = [
            make_unpunctuated_words(seed + n, rng.randint(0, 30)) for n in range(1, 5)
        ]
        originals.append(" ".join([*padding[0], "(", *passage, ")", *padding[1]]))
        duplicates.append(
            " ".join([*padding[2], "[", *passage, "]", *padding[3]]).upper()
        )

    deduped = get_deduplicated_texts(documents(spark, originals + duplicates))

    assert deduped[: len(originals)] == originals
    for text, remaining in zip(duplicates, deduped[len(originals) :], strict=True):
        assert remaining.startswith(text[: text.index("[") + 1])
        assert remaining.endswith(text[text.index("]") :])
        assert (
            len(remaining[remaining.index("[") + 1 : remaining.index("]")].split())
            < 2 * PHRASE_WORDS
        )


def test_keeps_long_sentences_of_common_words(spark):
    rng = random.Random(0)
    vocabulary = [f"common-word-{n}" for n in range(12)]
    texts = [" ".join(rng.choices(vocabulary, k=400)) for _ in range(200)]

    assert get_deduplicated_texts(documents(spark, texts), min_chars=200) == texts


def test_phrases_within_a_sentence_are_not_false_duplicates(spark):
    texts = [
        " ".join(make_unpunctuated_words(seed, 16 + seed % 30)) for seed in range(300)
    ]

    assert get_deduplicated_texts(documents(spark, texts), min_chars=0) == texts


def test_preserves_offsets_when_characters_normalize_to_multiple_words(spark):
    passage = " ".join(make_unpunctuated_words(1, 80))

    first, second = get_deduplicated_texts(
        documents(spark, [passage, f"a¨b c¨d {passage} e¨f"])
    )

    assert first == passage
    assert second.startswith("a¨b c¨d ") and second.endswith(" e¨f")
    assert set(second.split()[2:-1]) <= set(passage.split())
    assert len(second.split()[2:-1]) < 2 * PHRASE_WORDS


def test_splits_long_sentences_with_unicode_edge_cases_without_gaps(spark):
    rng = random.Random(0)
    characters = "abßİﬂ¨ﷺ\u0301한🙂\x00" * 2 + " \t\x1c\x85\xa0\u3000"
    texts = [" " + "".join(rng.choices(characters, k=300)) for _ in range(100)]
    texts.append(" ".join(make_unpunctuated_words(1, 100_000)))

    assert get_deduplicated_texts(documents(spark, texts * 2)) == texts + [""] * len(
        texts
    )


def test_rank_by_selects_kept_occurrence_with_nulls_last(spark):
    docs = documents(spark, ["same"] * 4, sources=[None, "web", "books", "books"])

    assert get_deduplicated_texts(docs, min_chars=0, rank_by="source") == [
        "",
        "",
        "same",
        "",
    ]


def test_preserves_columns_for_edge_case_rows(spark):
    long_text = prose(1, 400_000)
    repeated_text = prose(2, 30)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text,
        repeated_text,
        repeated_text,
        repeated_text,
    ]
    ids = [*range(10, 10 + len(EDGE_CASE_TEXTS)), 1, None, 2, 2, 3]
    extra_columns = {
        name: F.lit(name) for name in ("tag", "units", "kept_text", "others", "a.b")
    }

    deduped = remove_repeated_lines(
        documents(spark, texts, ids).withColumns(extra_columns)
    )

    expected = documents(
        spark, [*EDGE_CASE_TEXTS, long_text, "", repeated_text, repeated_text, ""], ids
    )
    expected = expected.withColumns(extra_columns)
    assert deduped.dtypes == expected.dtypes
    assert_same_rows(deduped, expected)


def test_deduplicates_lines_across_rows_with_same_id(spark):
    deduped = get_deduplicated_texts(
        documents(spark, ["same\na", "same\nb"], ids=[1, 1]), min_chars=0
    )

    assert sorted(deduped) in (["a", "same\nb"], ["b", "same\na"])


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_query_removes_duplicate_documents_and_lines_and_preserves_most_other_text(
    spark, medium_shop
):
    docs = spark.read.parquet(f"{medium_shop}/documents.parquet")
    result = queries.repeated_lines(spark, medium_shop).withColumnRenamed(
        "text", "kept"
    )
    rows = docs.join(result, "doc_id").orderBy("doc_id").collect()

    seen_texts = set()
    seen_lines = set()
    n_without_removed_passages = 0
    for row in rows:
        assert len(row.kept) + row.n_removed == len(row.text)
        assert row.text not in seen_texts or row.kept == ""
        seen_texts.add(row.text)
        duplicate_offsets = set()
        for line in re.finditer(r"\S(?:.*\S)?", row.text):
            words = tuple(unicodedata.normalize("NFKC", line[0]).casefold().split())
            if words in seen_lines:
                assert any(
                    a <= line.start() and line.end() <= b for a, b in row.removed_spans
                )
                duplicate_offsets.update(range(*line.span()))
            seen_lines.add(words)
        passage_lengths = [
            end - start
            for start, end in row.removed_spans
            if any(
                n not in duplicate_offsets and not row.text[n].isspace()
                for n in range(start, end)
            )
        ]
        # A passage's trailing line break counts towards the 100-character minimum but may be kept.
        assert all(length >= 100 - len("\n\n") for length in passage_lengths)
        assert duplicate_offsets or passage_lengths or row.kept == row.text
        n_without_removed_passages += not passage_lengths
    assert len(rows) == docs.count() > len(seen_texts)
    assert n_without_removed_passages > 0.75 * len(rows)
