"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
from pathlib import Path

from tokenizers import Tokenizer

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\x0b\x0c",
    "one",
    "Two Words",
    "  It's  ΟΔΟΣ İstanbul ǅ, they'RE 12,345   x\r\n\r\n  y  ",
    "é ́a 한국어 日本語のテキスト。 🙂🙂 \x00 \x1c\x85 ▁ ▁x",
    "a<|endoftext|>b  <|endoftext|>  <|startoftext|><|ENDOFTEXT|> <|endoftext",
    "ab" * 3000,
    "!" * 700 + " " * 300 + "\n" * 300 + "z",
]


def prose(seed, n_words, line_words=40):
    """Generate random text with few repeated words, split into sentences and lines."""
    rng = random.Random(seed)
    syllables = "an ber con da el fi gor hu in jo ka li mon ne or pa qui ra so tu ver wa".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    separators = [
        " " if n % 10 else ". " if n % line_words else ".\n" for n in range(1, n_words)
    ]
    return "".join(
        word + separator for word, separator in zip(words, [*separators, "."])
    )


def apply_random_edits(text, seed, n_edits):
    """Randomly replace, insert or delete up to ``n_edits`` words."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"x{rng.random()}"][: rng.randint(0, 2)]
    return " ".join(words)


def documents(spark, texts, ids=None, sources=None):
    """Create a documents DataFrame, with sequential ids from 0 unless ``ids`` is given."""
    ids, sources = ids or range(len(texts)), sources or ["web"] * len(texts)
    rows = [
        (doc_id, text, "en", source, None if text is None else len(text))
        for doc_id, text, source in zip(ids, texts, sources, strict=True)
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(3)


def vocabulary_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def load_reference_tokenizer(name):
    return Tokenizer.from_file(vocabulary_path(name))


def find_connected_components(ids, edges):
    """Map each id to the smallest id in its connected component."""
    roots = {node: node for node in ids}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots
