"""Load public tokenizer vocabularies and split texts without changing their tokenization."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from shelfrank.llm.batches import BATCH_BYTES, get_text_buffers, slices_by_size

MAX_VOCABULARY_BYTES = 64 << 20
MAX_REMEMBERED_BYTES = 32 << 20

# Pre-tokenization pattern expected by the byte-level vocabularies in rank files.
RANK_FILE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Has a split point next to every pattern that tokenizers are known to merge across whitespace.
_PROBE_TEXT = (
    " It's  a test.\nof the\r\n\r\ncut:\t1 234 ,  and \n so on's\n\n\n'd été . "
)


class VocabularyFile(NamedTuple):
    """A vocabulary file's contents, serialized with the tasks so executors need no local copy."""

    suffix: str
    contents: bytes

    @classmethod
    def read(cls, path: str) -> VocabularyFile:
        """Read a vocabulary file. A bare filename is resolved against ``TOKENIZER_DIR``."""
        is_bare_name = not os.path.dirname(path)
        file = Path(os.environ.get("TOKENIZER_DIR", "") if is_bare_name else "", path)
        if file.stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{file} is too large for a vocabulary")
        return cls(file.suffix, file.read_bytes())

    def open(self) -> JsonVocabulary | SentencePieceVocabulary | TiktokenVocabulary:
        """Load the vocabulary with the tokenizer library that matches its file extension."""
        loaders = {
            ".json": JsonVocabulary,
            ".model": SentencePieceVocabulary,
            ".tiktoken": TiktokenVocabulary,
        }
        if self.suffix not in loaders:
            raise ValueError(
                f"a vocabulary ends in one of {sorted(loaders)}, not {self.suffix!r}"
            )
        return loaders[self.suffix](self.contents)

    def require_safe_cuts(self) -> None:
        """Raise ``ValueError`` if splitting a probe text between words changes its tokens."""
        vocabulary = self.open()
        pieces, _ = vocabulary.cut(pa.array([_PROBE_TEXT]))
        full_text = pa.array(["".join(pieces.to_pylist())])
        if (
            vocabulary.encode(pieces).flatten()
            != vocabulary.encode(full_text).flatten()
        ):
            raise ValueError("this vocabulary has tokens that reach across words")


class JsonVocabulary:
    """A Hugging Face ``tokenizers`` file. Special-token strings are encoded as special tokens."""

    def __init__(self, contents: bytes):
        # Disable tokenizer threads because Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_buffer(contents)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into independently encodable pieces; return them and each text's offset."""
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        return split_before_words(texts, [token.content for token in added_tokens])

    def encode(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece."""
        return _to_id_list_array([encoding.ids for encoding in self._encodings(pieces)])

    def lengths(self, pieces: pa.Array) -> pa.Array:
        """Return the token count of each piece."""
        return pa.array(map(len, self._encodings(pieces)), pa.int32())

    def _encodings(self, pieces: pa.Array) -> list:
        return self.tokenizer.encode_batch_fast(
            to_python_strings(pieces), add_special_tokens=False
        )


class SentencePieceVocabulary:
    """A SentencePiece model. Every piece starts with the prefix space that the model would add."""

    def __init__(self, contents: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=contents)

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split at single spaces only, since runs of spaces or U+2581 markers are tokens too."""
        data, offsets = get_text_buffers(prepend_space(texts))
        is_boundary = data == 0x20
        is_boundary[1:] &= (data[:-1] != 0x20) & (data[:-1] != 0x81)
        is_boundary[:-1] &= (data[1:] != 0x20) & (data[1:] != 0xE2)
        return _split_at(data, offsets, is_boundary)

    def encode(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece."""
        unprefixed = to_python_strings(pc.utf8_slice_codeunits(pieces, 1))
        return _to_id_list_array(self._model.encode(unprefixed, num_threads=1))

    def lengths(self, pieces: pa.Array) -> pa.Array:
        """Return the token count of each piece."""
        return pc.list_value_length(self.encode(pieces))

    def fallback_ids(self) -> list[int]:
        """Return the ids of the byte-fallback tokens used for out-of-vocabulary characters."""
        return np.flatnonzero(
            self._model.is_byte(list(range(len(self._model))))
        ).tolist()


class TiktokenVocabulary:
    """A tiktoken rank file, without special tokens."""

    def __init__(self, contents: bytes):
        lines = map(bytes.split, contents.splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = tiktoken.Encoding(
            "ranks",
            pat_str=RANK_FILE_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into independently encodable pieces; return them and each text's offset."""
        return split_before_words(texts, [])

    def encode(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece."""
        return _to_id_list_array(
            list(map(self._encoding.encode_ordinary, to_python_strings(pieces)))
        )

    def lengths(self, pieces: pa.Array) -> pa.Array:
        """Return the token count of each piece."""
        return pc.list_value_length(self.encode(pieces))

    def fallback_ids(self) -> list[int]:
        """Return the ids of the tokens that contain a partial UTF-8 character."""
        ranks = self._ranks.items()
        return [
            rank
            for token, rank in ranks
            if token.decode(errors="ignore").encode() != token
        ]


class PieceCache:
    """A memory-bounded, per-task cache of a function's result for each piece."""

    # Tokenizer libraries allocate several objects per token, so keep each call small.
    _BYTES_PER_CALL = 256 << 10

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._pieces = pa.array([], pa.large_string())
        self._results = compute(self._pieces)

    def __call__(self, pieces: pa.Array) -> pa.Array:
        """Return the function's result for each piece, using batches balanced by byte size."""
        results = [self._results[:0]]
        for rows in slices_by_size(
            pc.binary_length(pieces).to_numpy(), 2 * BATCH_BYTES
        ):
            encoded = pieces[rows].dictionary_encode()
            results.append(self.of_distinct(encoded.dictionary).take(encoded.indices))
        return pa.concat_arrays(results)

    def of_distinct(self, pieces: pa.Array) -> pa.Array:
        """Return the function's result for each piece. The pieces must be distinct."""
        if self._pieces.nbytes + self._results.nbytes > MAX_REMEMBERED_BYTES:
            # Evict the newer half: frequent pieces appear early, so older entries are more useful.
            half = len(self._pieces) // 2
            self._pieces, self._results = self._pieces[:half], self._results[:half]
        pieces = pieces.cast(pa.large_string())
        input_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        batch_slices = slices_by_size(
            pc.binary_length(misses).to_numpy(), self._BYTES_PER_CALL
        )
        computed = [self._compute(misses[rows]) for rows in batch_slices]
        self._pieces = pa.concat_arrays([self._pieces, misses])
        self._results = pa.concat_arrays([self._results, *computed])
        return self._results.take(cache_indices)


def split_before_words(
    texts: pa.Array, special_tokens: Iterable[str]
) -> tuple[pa.Array, np.ndarray]:
    """Split before the last whitespace character preceding a word, as pre-tokenizers do.

    A whitespace run before a special token or at the end of a text is not split.
    Returns the pieces and each text's offset into them.
    """
    data, offsets = get_text_buffers(texts)
    is_word_start = np.arange(256) > 0x20
    is_word_start[
        [*_UNICODE_SPACE_LEAD_BYTES, *(token.encode()[0] for token in special_tokens)]
    ] = False
    is_boundary = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_boundary[:-1] &= is_word_start[data[1:]]
    return _split_at(data, offsets, is_boundary)


def prepend_space(texts: pa.Array) -> pa.Array:
    """Prepend a space to each text."""
    return pc.binary_replace_slice(texts, 0, 0, " ")


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert texts to Python strings without creating an Arrow scalar for each."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def _split_at(
    data: np.ndarray, offsets: np.ndarray, is_boundary: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    is_boundary = np.append(is_boundary, True)
    # Ignore a boundary at a text's last byte, since the lookahead byte belongs to the next text.
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    pieces = pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)
    return pieces, np.searchsorted(boundaries, offsets)


def _to_id_list_array(ids: list[list[int]]) -> pa.Array:
    return pa.array(ids, pa.list_(pa.int32()))
