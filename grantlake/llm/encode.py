"""Encoding whole texts with a tokenizer file inside Spark tasks."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

# A piece is a run of white space and the word after it. No token of the supported
# tokenizers crosses from a word into white space, so pieces encode independently.
_PIECE = re.compile(r"\s*\S+|\s+")
# White space on which regular-expression libraries disagree; such texts are encoded whole.
_UNUSUAL_SPACE = re.compile(r"[^\S \t\n\r]")


# A plain word and the punctuation after it, which every supported tokenizer separates.
_PLAIN = re.compile(r"( ?[A-Za-z]+)([.,;:!?]*)")


class _Pieces(dict):
    """Ids of pieces; those of a new piece are found once and kept."""

    def __init__(self, find):
        super().__init__()
        self._find = find

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = self._find(piece)
        return ids


class TextEncoder:
    """Encodes texts to token ids, each distinct piece once.

    The ids are those that the tokenizer gives for the whole text without
    special tokens. Known pieces are forgotten once there are ``keep`` of them,
    which bounds the memory of a worker.
    """

    def __init__(self, tokenizer_file: str, keep: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._model = self._tokenizer.model
        self._pieces, self._words = _Pieces(self._piece_ids), _Pieces(self._word_ids)
        self._keep = keep
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._plain_form = self._find_plain_form()

    def _library_ids(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _model_ids(self, word: str) -> bytes:
        return np.array([t.id for t in self._model.tokenize(word)], dtype="<u4").tobytes()

    def _find_plain_form(self):
        """How this tokenizer hands a plain word to its model, if it is one of the usual ways."""
        for form in (lambda w: w.replace(" ", "Ġ"), lambda w: w.strip().lower()):
            if all(self._library_ids(w) == self._model_ids(form(w)) for w in (" Word", "word", " unseenwordForm", "AB", " s")):
                return form
        return None

    def _word_ids(self, word: str) -> bytes:
        return self._model_ids(self._plain_form(word))

    def _piece_ids(self, piece: str) -> bytes:
        plain = self._plain_form and _PLAIN.fullmatch(piece)
        if not plain:
            return self._library_ids(piece)
        word, marks = plain.groups()
        return self._words[word] + (self._pieces[marks] if marks else b"")

    def encode(self, text: str | None) -> bytes:
        """Token ids of ``text`` as little-endian unsigned 32-bit integers; none for NULL."""
        if not text:
            return b""
        if _UNUSUAL_SPACE.search(text):
            return self._library_ids(text)
        if len(self._pieces) > self._keep:
            self._pieces.clear()
            self._words.clear()
        return b"".join(map(self._pieces.__getitem__, _PIECE.findall(text)))


@lru_cache(maxsize=2)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder per worker process and tokenizer file."""
    return TextEncoder(tokenizer_file)
