"""Queries that run each corpus operator on a full table in a data directory with standard settings.

Token lists and raw bytes are reported as SHA-256 digests, so results are cheap to store and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.bpe import encode_and_decode
from shelfrank.llm.embedding_dedup import find_near_duplicates
from shelfrank.llm.jaccard import jaccard_join
from shelfrank.llm.line_dedup import find_repeated_lines
from shelfrank.llm.mixing import plan_mixture
from shelfrank.llm.quality import evaluate_quality
from shelfrank.llm.quotations import format_conversations
from shelfrank.llm.suffix_dedup import remove_repeated_bytes
from shelfrank.llm.tables import read_corpus_table
from shelfrank.llm.token_counts import count_tokens
from shelfrank.llm.toxicity import is_held_out, score_toxicity, train_toxicity_model


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    token_ids_str = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encode_and_decode(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(token_ids_str, 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents over 512 tokens."""
    counts_df = count_tokens(read_corpus_table(spark, data_dir, "documents"))
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with Jaccard similarity >= 0.9 on 3-word shingles, and count matches."""
    docs = read_corpus_table(spark, data_dir, "documents")
    clusters_df = jaccard_join(docs, shingle_words=3, threshold=0.9)
    return clusters_df.select("doc_id", "n_shingles", "component_id", "n_links")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans that duplicate earlier lines; return the cleaned text and the removed spans."""
    return find_repeated_lines(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        "removed_spans",
        F.col("kept_text").alias("text"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter result and rejection reason."""
    quality_df = evaluate_quality(read_corpus_table(spark, data_dir, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    token_cols = ["script", "chars_per_token", "fallback_share", "token_entropy"]
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "reject_reason", *token_cols
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mixture of 150% of the corpus size, cycling source weights through 3, 1 and 2."""
    plan_df = plan_mixture(read_corpus_table(spark, data_dir, "documents"))
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label embeddings with cosine similarity >= 0.93, and keep one per cluster."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by 200-byte substrings repeated in the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_bytes(docs, min_bytes=200).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on an 80% training split, and score all documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    scored_df = score_toxicity(docs, train_toxicity_model(docs, train_labels))
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort each conversation into reply order, strip quoted text and apply the chat template."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))
