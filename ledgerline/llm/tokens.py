"""Token ids of whole texts, with words looked up before they are encoded.

The tokenizer splits at white space before it merges characters, so a text's ids
are those of its parts between spaces, one after another.  Words repeat, and a
word once encoded is kept in a bounded table of the Python worker.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

# Entries kept per worker before a table starts anew; about 100 MB each at most.
KEPT_WORDS = 500_000

# The tokenizer's own pattern for what is merged on its own.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")

# Up to here, Latin letters have one form only and lower case needs no context.
LAST_PLAIN = "ɏ"


def byte_letters() -> dict[int, str]:
    """The printable character by which byte-level vocabularies write each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder:
    """Encodes texts with a word-level BPE vocabulary file into little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        parts = text.replace("\n", " ").split(" ")
        known = self.words
        for word in set(parts).difference(known):
            known[word] = self.encode_word(word)
        return b"".join([known[word] for word in parts])

    def encode_word(self, word: str) -> bytes:
        if "<|" in word or not word.isprintable() or (word and max(word) > LAST_PLAIN):
            # Special tokens, combining marks, other scripts and odd white space: the library's full path.
            return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return b"".join([self.encode_piece(piece) for piece in PIECE.findall(word.lower())])

    def encode_piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            if len(self.pieces) > KEPT_WORDS:
                self.pieces.clear()
            spelled = "".join([self.letters[b] for b in piece.encode()])
            ids = np.array([token.id for token in self.model.tokenize(spelled)], dtype="<u4").tobytes()
            self.pieces[piece] = ids
        return ids


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for a vocabulary file, kept from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(path)
