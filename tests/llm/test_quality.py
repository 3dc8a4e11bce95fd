"""Test base metrics against a Python reference, and quality thresholds across writing scripts."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from shelfrank.llm import queries
from shelfrank.llm.quality import (
    QualityThresholds,
    evaluate_quality,
    filter_quality_documents,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.tables import assert_same_rows

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]

# The same short synthetic passage in several scripts.
SAMPLE_TEXTS_BY_SCRIPT = {
    "Latin": "Early in the morning the old baker opened her shop, and the smell of fresh bread "
    "drifted down the narrow street where children were already walking to school.",
    "Cyrillic": "Рано утром старый пекарь открыл свою лавку, и запах свежего хлеба поплыл по узкой "
    "улице, по которой дети уже шли в школу мимо реки.",
    "Greek": "Νωρίς το πρωί ο γέρος φούρναρης άνοιξε το μαγαζί του και η μυρωδιά του φρέσκου "
    "ψωμιού γέμισε τον στενό δρόμο όπου τα παιδιά πήγαιναν ήδη στο σχολείο.",
    "Arabic": "في الصباح الباكر فتح الخباز العجوز متجره وانتشرت رائحة الخبز الطازج في الشارع "
    "الضيق حيث كان الأطفال يمشون إلى المدرسة قرب النهر.",
    "Hangul": "이른 아침에 늙은 빵집 주인이 가게 문을 열자 갓 구운 빵 냄새가 좁은 거리를 따라 퍼졌고 "
    "아이들은 벌써 강을 지나 학교로 걸어가고 있었다.",
    "Devanagari": "सुबह सुबह बूढ़े नानबाई ने अपनी दुकान खोली और ताज़ी रोटी की खुशबू उस तंग गली में "
    "फैल गई जहाँ बच्चे पहले से ही स्कूल जा रहे थे।",
    "other": "დილით ადრე მოხუცმა მცხობელმა თავისი მაღაზია გააღო და ახალი პურის სუნი ვიწრო ქუჩაში "
    "გავრცელდა სადაც ბავშვები უკვე მდინარის გასწვრივ სკოლაში მიდიოდნენ.",
}


def compute_base_metrics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_base_metrics_match_python_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "B\n", "\n", " \n", "<é>\r\n", "a\tb"]
    texts = [*EDGE_CASE_TEXTS, prose(1, 400_000), "x " * 8, "x " * 8, "x " * 9]
    texts += [
        "".join(rng.choices(fragments[: rng.randint(2, 7)], k=n)) for n in range(150)
    ]

    evaluated_df = evaluate_quality(documents(spark, texts))

    expected = [(n, *compute_base_metrics(text)) for n, text in enumerate(texts)]
    assert_same_rows(evaluated_df.select("doc_id", *BASE_METRIC_COLUMNS), expected)
    assert evaluated_df.filter("base_failed AND kept").isEmpty()


def test_keeps_prose_in_every_script_and_rejects_low_quality_text(spark):
    rng = random.Random(0)
    words = SAMPLE_TEXTS_BY_SCRIPT["Latin"].split()
    random_strings = [
        "".join(rng.choices("qxzjQXZJ0123456789", k=9)) for _ in range(40)
    ]
    texts_by_reject_reason = {
        "too_short": "Too short.",
        "repetitive": " ".join(words * 3),
        "no_letters": " ".join(str(n * 7919) for n in range(40)),
        "byte_fallback": " ".join(
            word + chr(0x1F700 + n) for n, word in enumerate(words)
        ),
        "short_tokens": " ".join(random_strings),
        "low_entropy": " | ".join(words),
    }

    rows = evaluate_quality(
        documents(
            spark, [*SAMPLE_TEXTS_BY_SCRIPT.values(), *texts_by_reject_reason.values()]
        )
    ).collect()

    assert [
        (row.script, row.reject_reason) for row in rows[: len(SAMPLE_TEXTS_BY_SCRIPT)]
    ] == [(script, None) for script in SAMPLE_TEXTS_BY_SCRIPT]
    assert [row.reject_reason for row in rows[len(SAMPLE_TEXTS_BY_SCRIPT) :]] == list(
        texts_by_reject_reason
    )


def test_thresholds_can_be_overridden_per_language(spark):
    docs = documents(spark, [SAMPLE_TEXTS_BY_SCRIPT["Latin"]] * 3)
    docs = docs.withColumn(
        "lang", F.get(F.lit(["en", "de", None]), F.col("doc_id").cast("int"))
    )

    filtered_df = filter_quality_documents(
        docs, language_bands={"de": QualityThresholds(1, 2, 0.1, 4)}
    )

    assert [row.doc_id for row in filtered_df.collect()] == [0, 2]


def test_filter_preserves_schema_and_values_with_conflicting_column_names(spark):
    docs = documents(
        spark, [SAMPLE_TEXTS_BY_SCRIPT["Latin"]] * 3 + [None], ids=[None, 1, 1, 2]
    )
    docs = docs.withColumns(
        {name: F.lit(name) for name in ("kept", "n_words", "row", "a.b")}
    )

    filtered_df = filter_quality_documents(docs)

    assert (filtered_df.dtypes, filtered_df.collect()) == (
        docs.dtypes,
        docs.collect()[:3],
    )
    assert evaluate_quality(docs).filter("kept").count() == 3
    assert filter_quality_documents(documents(spark, [])).collect() == []


def test_query_agrees_with_quality_labels(spark, medium_shop):
    labels_df = spark.read.parquet(f"{medium_shop}/labels.parquet")

    evaluated_df = queries.quality_verdicts(spark, medium_shop).join(
        labels_df, "doc_id"
    )

    pass_rate = F.avg(F.col("kept").cast("int"))
    assert (
        evaluated_df.filter("quality = 1 AND NOT base_failed").agg(pass_rate).first()[0]
        > 0.99
    )
    assert evaluated_df.filter("quality = 0").agg(pass_rate).first()[0] < 0.1
