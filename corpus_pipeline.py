"""Pipeline that turns raw documents into the token ids of a training mixture.

Each stage consumes the output of the previous one, and all but the last preserve the schema of
``documents``. Each result is materialized as Parquet on shared storage before the next stage
reads it, so losing an executor only reruns tasks of the current stage.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR RESULT_PATH
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.bpe import encode_and_decode
from shelfrank.llm.jaccard import drop_near_duplicates
from shelfrank.llm.line_dedup import remove_repeated_lines
from shelfrank.llm.mixing import mix_sources
from shelfrank.llm.quality import filter_quality_documents
from shelfrank.llm.tables import read_corpus_table
from shelfrank.session import start_session
from shelfrank.sources.scratch import scratch_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return filter_quality_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each cluster.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8.
    Rows with a null id or no words are kept, as are repeated copies of a retained row.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove text that duplicates earlier lines, then drop documents with no words left."""
    return remove_repeated_lines(docs).filter(F.col("text").rlike(r"\S"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the mixture weights, emitting each zero, one or two times.

    A null source is treated as its own source. Documents with no words are never sampled.
    """
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids``, token count and the SHA-256 of the decoded text.

    Null or empty text yields no tokens. The hash lets downstream consumers verify their decoder.
    """
    summary_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "decoded_sha256": F.sha2("decoded_text", 256),
    }
    return (
        encode_and_decode(docs)
        .withColumns(summary_columns)
        .drop("text", "decoded_text")
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Empty input produces an empty result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "result", help="a new path for the result, which is written as Parquet"
    )
    arguments = parser.parse_args()
    run(start_session("corpus pipeline"), arguments.data_dir).write.parquet(
        arguments.result
    )
