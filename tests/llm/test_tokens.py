"""Test token encoding, decoding and counting against the reference tokenizer libraries."""

import base64
import hashlib
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfrank.llm import queries
from shelfrank.llm.batches import BATCH_BYTES, segment_sums
from shelfrank.llm.bpe import BpeCodec, decode_tokens, encode_and_decode, encode_texts
from shelfrank.llm.token_counts import count_tokens
from shelfrank.llm.vocabularies import RANK_FILE_PATTERN, PieceCache, VocabularyFile
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    load_reference_tokenizer,
    prose,
    vocabulary_path,
)

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "　",
    "'s",
    "the",
    "aaa",
    "7",
    "<|endoftext|>",
    "▁",
]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=6)).map("".join)
TEXT_LIST_STRATEGY = st.lists(TEXT_STRATEGY, min_size=1)


def make_reference_token_counter(name):
    path = vocabulary_path(name)
    if name.endswith(".json"):
        tokenizer = load_reference_tokenizer(name)
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))
    if name.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text))
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "own", pat_str=RANK_FILE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_encode_and_decode_match_reference_tokenizer(name):
    codec = BpeCodec.read(name)
    tokenizer = load_reference_tokenizer(name)
    encode = codec.make_encoder()

    @given(TEXT_LIST_STRATEGY)
    @settings(max_examples=300, deadline=None, database=None)
    def check(texts):
        (ids,) = encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert ids.to_pylist() == expected
        assert codec.decode(ids).to_pylist() == tokenizer.decode_batch(expected, False)

    check()


@pytest.mark.parametrize(
    "name", [BYTE_BPE, WORD_BPE, "piece_bpe_32k.model", "byte_bpe_50k.tiktoken"]
)
def test_splitting_text_preserves_token_count(name):
    vocabulary = VocabularyFile.read(name).open()
    reference_count = make_reference_token_counter(name)

    @given(TEXT_LIST_STRATEGY)
    @settings(max_examples=300, deadline=None, database=None)
    def check(texts):
        pieces, offsets = vocabulary.cut(pa.array(texts))
        counts = segment_sums(vocabulary.lengths(pieces).to_numpy(), offsets)
        assert counts.tolist() == list(map(reference_count, texts))

    check()


def test_encodes_and_counts_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "same",
        "same",
        prose(1, 3000) * (1 + 2 * BATCH_BYTES // 20_000),
    ]
    docs = documents(spark, texts, ids=[None, *[7] * (len(texts) - 1)])
    docs = docs.withColumns(
        {"Token_Ids": F.lit("x"), "n_tokens": F.lit("y"), "a.b": F.lit(1)}
    )
    tokenizer = load_reference_tokenizer(WORD_BPE)
    reference_count = make_reference_token_counter(BYTE_BPE)

    rows = count_tokens(encode_and_decode(docs)).toArrow().to_pylist()

    assert [row["text"] for row in rows] == texts
    for row in rows:
        text = row["text"] or ""
        assert row["token_ids"] == tokenizer.encode(text, add_special_tokens=False).ids
        assert row["decoded_text"] == tokenizer.decode(
            row["token_ids"], skip_special_tokens=False
        )
        assert (row["n_bytes"], row["n_tokens"]) == (
            len(text.encode()),
            reference_count(text),
        )
        assert (row["over_limit"], row["a.b"]) == (row["n_tokens"] > 512, 1)


def test_byte_level_bpe_round_trip_is_lossless(spark):
    decoded_df = decode_tokens(
        encode_texts(documents(spark, EDGE_CASE_TEXTS), BYTE_BPE), BYTE_BPE
    )

    assert [row.decoded_text for row in decoded_df.collect()] == [
        t or "" for t in EDGE_CASE_TEXTS
    ]


def test_decode_skips_null_and_unknown_ids(spark):
    df = spark.createDataFrame(
        [(None,), ([64, None, -1, 10**6, 65],)], "token_ids array<int>"
    )

    assert [row.decoded_text for row in decode_tokens(df, BYTE_BPE).collect()] == [
        "",
        "ab",
    ]


def test_empty_input_returns_empty_result(spark):
    assert (
        count_tokens(decode_tokens(encode_texts(documents(spark, [])))).collect() == []
    )


def test_piece_cache_is_correct_after_eviction(monkeypatch):
    monkeypatch.setattr("shelfrank.llm.vocabularies.MAX_REMEMBERED_BYTES", 200)
    length_cache = PieceCache(pa.compute.utf8_length)

    for seed in range(20):
        words = prose(seed, 30).split()
        assert length_cache(pa.array(words)).to_pylist() == list(map(len, words))


def test_rejects_vocabulary_that_does_not_support_splitting(spark, tmp_path):
    config = json.loads(Path(vocabulary_path(BYTE_BPE)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))

    with pytest.raises(ValueError, match="across words"):
        count_tokens(documents(spark, ["a"]), str(tmp_path / "prefixed.json"))


def test_queries_match_reference_for_every_document(spark, small_shop):
    docs = pq.read_table(f"{small_shop}/documents.parquet").to_pylist()
    tokenizer = load_reference_tokenizer(WORD_BPE)
    reference_count = make_reference_token_counter(BYTE_BPE)

    digests = {
        row[0]: row[1:] for row in queries.token_digests(spark, small_shop).collect()
    }
    counts = {
        row[0]: row.n_tokens
        for row in queries.token_counts(spark, small_shop).collect()
    }

    assert counts == {doc["doc_id"]: reference_count(doc["text"]) for doc in docs}
    for doc in docs:
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        decimal_ids = " ".join(map(str, ids))
        assert digests[doc["doc_id"]] == (
            len(ids),
            sha256(decimal_ids),
            sha256(decoded),
        )
