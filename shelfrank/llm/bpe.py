"""Encode documents to token ids with byte-pair encoding (BPE), and decode them back to text.

The vocabulary is a byte-level BPE file in the tokenizers library's format. Merging and decoding
are implemented here. Only normalization and pre-tokenization are delegated to the library, since
their results depend on its Unicode tables.

Rows are processed independently of their ids and without a shuffle, so duplicate rows get identical
results and empty input gives empty output. Texts and words are never truncated.
"""

from __future__ import annotations

import json
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.batches import (
    Kernel,
    to_list_array,
    sizes_to_offsets,
    apply_text_kernel,
)
from shelfrank.llm.merges import MergeTable
from shelfrank.llm.vocabularies import (
    PieceCache,
    VocabularyFile,
    split_before_words,
    to_python_strings,
)

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Byte-level BPE maps these bytes to their own code points, and the rest to U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + i): byte for i, byte in enumerate(_NON_PRINTABLE_BYTES)
}
# During encoding, special tokens become single-character words, starting at this code point.
_FIRST_SPECIAL_CODEPOINT = 0x200


def encode_texts(docs: DataFrame, vocabulary: str = DEFAULT_VOCABULARY) -> DataFrame:
    """Add a ``token_ids`` column, which is an empty array for null or empty text.

    No BOS or EOS token is added, but special tokens that appear in the text map to their ids.
    """
    return apply_text_kernel(
        docs, "token_ids array<int>", BpeCodec.read(vocabulary).make_encoder
    )


def decode_tokens(df: DataFrame, vocabulary: str = DEFAULT_VOCABULARY) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded_text`` column, keeping special tokens.

    If the vocabulary has no decoder, the raw token strings are joined with spaces. Null and
    unknown ids are skipped, and a null array decodes to the empty string.
    """
    codec = BpeCodec.read(vocabulary)

    @F.arrow_udf("string")
    def decode(token_ids: pa.Array) -> pa.Array:
        return codec.decode(token_ids)

    return df.withColumn("decoded_text", decode("token_ids"))


def encode_and_decode(
    docs: DataFrame, vocabulary: str = DEFAULT_VOCABULARY
) -> DataFrame:
    """Add the output columns of ``encode_texts`` and ``decode_tokens`` in a single UDF pass."""
    codec = BpeCodec.read(vocabulary)

    def make_kernel() -> Kernel:
        encode = codec.make_encoder()

        def round_trip(texts: pa.Array) -> list:
            (token_ids,) = encode(texts)
            return [token_ids, codec.decode(token_ids)]

        return round_trip

    return apply_text_kernel(
        docs, "token_ids array<int>, decoded_text string", make_kernel
    )


class BpeCodec:
    """BPE encoder and decoder whose lookup tables are built once and serialized with the tasks."""

    @classmethod
    def read(cls, path: str) -> BpeCodec:
        """Load a vocabulary, rejecting anything other than plain byte-level BPE."""
        file = VocabularyFile.read(path)
        if file.suffix != ".json":
            raise ValueError(f"{path} is not a file of the tokenizers library")
        file.require_safe_cuts()
        return cls(file)

    def __init__(self, file: VocabularyFile):
        config = json.loads(file.contents)
        _validate_bpe_config(config)
        model = config["model"]
        tokenizer = file.open().tokenizer
        vocab = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = MergeTable(vocab, pairs)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._specials = {
            text: chr(_FIRST_SPECIAL_CODEPOINT + i)
            for i, text in enumerate(special_ids)
        }
        longest_first = sorted(special_ids, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Row 0 holds the ids of non-final characters, row 1 those of word-final characters.
        self._letter_ids = np.zeros(
            (2, _FIRST_SPECIAL_CODEPOINT + len(special_ids)), np.int32
        )
        self._letter_ids[:, _FIRST_SPECIAL_CODEPOINT:] = list(special_ids.values())
        for char in _CHAR_TO_BYTE:
            self._letter_ids[:, ord(char)] = vocab[char], vocab[char + word_suffix]

        self._restores_bytes = config["decoder"] is not None
        id_to_bytes = {
            token_id: self._spell(token)
            for token, token_id in (vocab | special_ids).items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
        )

    def make_encoder(self) -> Kernel:
        """Create a per-task encoding kernel that caches the merge result of each distinct word."""
        encode_pieces = PieceCache(self._encode_pieces)

        def encode(texts: pa.Array) -> list:
            pieces, offsets = split_before_words(texts, self._specials)
            tokens = encode_pieces(pieces)
            return [to_list_array(tokens.values, tokens.offsets.to_numpy()[offsets])]

        return encode

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to a string."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = sizes_to_offsets(
            pc.list_value_length(token_ids).fill_null(0).to_numpy()
        )
        if tokens.null_count:
            offsets = sizes_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        token_lists = to_list_array(tokens.drop_null(), offsets)
        if not self._restores_bytes:
            return pc.binary_join(token_lists, b" ").view(pa.string())
        joined = pc.binary_join(token_lists, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        words_by_piece = list(map(self._words, to_python_strings(pieces)))
        words = list(chain.from_iterable(words_by_piece))
        offsets = sizes_to_offsets(np.fromiter(map(len, words), np.int64))
        codepoints = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self._letter_ids[0][codepoints]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._letter_ids[1][codepoints[last_indices]]
        tokens, offsets = self._merges.apply(symbols, offsets)
        piece_offsets = sizes_to_offsets(
            np.fromiter(map(len, words_by_piece), np.int64)
        )
        return to_list_array(tokens, offsets[piece_offsets])

    def _words(self, piece: str) -> list[str]:
        """Pre-tokenize a piece into words with one character per byte. Merges never span words."""
        if piece in self._specials:
            return [self._specials[piece]]
        if len(parts := self._special_pattern.split(piece)) > 1:
            return [word for part in parts for word in self._words(part)]
        if self._normalizer is not None:
            piece = self._normalizer.normalize_str(piece)
        return [word for word, _ in self._splitter.pre_tokenize_str(piece)]

    def _spell(self, token: str) -> bytes:
        if self._restores_bytes and all(char in _CHAR_TO_BYTE for char in token):
            return bytes(map(_CHAR_TO_BYTE.get, token))
        return token.encode()


def _validate_bpe_config(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"] or {"type": "ByteLevel"}
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step_type = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1].get("type")
    if (model["type"], last_step_type, decoder["type"]) != (
        "BPE",
        "ByteLevel",
        "ByteLevel",
    ):
        raise ValueError("only byte-level BPE vocabularies are supported")
    unsupported = {"dropout", "continuing_subword_prefix", "ignore_merges"}
    unsupported |= {"single_word", "lstrip", "rstrip", "normalized"}
    for section in (model, *config["added_tokens"]):
        if used := sorted(option for option in unsupported if section.get(option)):
            raise ValueError(f"vocabularies with {used} are not supported")
