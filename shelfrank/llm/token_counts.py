"""Count tokens per document without storing the tokens."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.batches import Kernel, segment_sums, text_or_empty, apply_text_kernel
from shelfrank.llm.vocabularies import PieceCache, VocabularyFile


def count_tokens(
    docs: DataFrame, vocabulary: str = "byte_bpe_50k.json", token_limit: int = 512
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` to every row, without a shuffle.

    The count matches what the vocabulary's tokenizer library returns for the whole text, without
    BOS or EOS tokens. Texts are split at boundaries that no token can cross. The pieces are encoded
    in batches balanced by byte size, regardless of text length, and only their token counts are
    kept. Counts are cached per task to avoid re-encoding repeated pieces.

    Null or empty text has zero bytes and zero tokens. Rows are counted independently, regardless of
    id, so duplicate rows get equal counts and empty input gives empty output.
    """
    vocab_file = VocabularyFile.read(vocabulary)
    vocab_file.require_safe_cuts()

    def make_kernel() -> Kernel:
        tokenizer = vocab_file.open()
        cached_lengths = PieceCache(tokenizer.lengths)

        def count_batch(texts: pa.Array) -> list:
            pieces, offsets = tokenizer.cut(texts)
            return [segment_sums(cached_lengths(pieces).to_numpy(), offsets)]

        return count_batch

    with_byte_counts = docs.withColumn(
        "n_bytes", F.octet_length(text_or_empty()).cast("long")
    )
    with_token_counts = apply_text_kernel(
        with_byte_counts, "n_tokens long", make_kernel
    )
    return with_token_counts.withColumn("over_limit", F.col("n_tokens") > token_limit)
