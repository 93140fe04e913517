"""Token ids of texts by a byte-level BPE tokenizer file, with a cache of encoded words.

A byte-level tokenizer never lets a token cross from a word into the space before the next one.
So a text may be cut before each single space, and each different piece encoded once.
The pieces are cut and encoded by the tokenizer's own rules; the ids equal those of whole texts.
What is remembered has a fixed size in bytes, and the task that filled it gives it back.
"""

from __future__ import annotations

import re

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

from tierline.llm.memory import give_back

CACHE_BYTES = 96 << 20
#: About what an entry takes besides its characters and ids.
_ENTRY_BYTES = 150
_BEFORE_WORD = re.compile(r" (?=\S)")
#: White space, a space, and more white space: here a cut before the space would change the tokens.
_WIDE_GAP = re.compile(r"\s (?:\s|\Z)")
#: The published split pattern of byte-level BPE, for text of printable ASCII, spaces and line feeds.
_ASCII_WORDS = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[A-Za-z]+| ?[0-9]+| ?[!-/:-@\[-`{-~]+|[ \n]+(?![!-~])|[ \n]+")
_PLAIN = re.compile(r"[\n -~]*\Z")


class _Pieces(dict):
    """Encoded pieces by their text; computes what it lacks and keeps it while there is room."""

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype):
        super().__init__()
        self.split, self.encode, self.dtype = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize, dtype
        self.words: dict[str, bytes] = {}  # of pieces with other characters, in the model's spelling
        self.free = CACHE_BYTES

    def clear(self) -> None:
        super().clear()
        self.words.clear()
        self.free = CACHE_BYTES

    def _ids(self, word: str) -> bytes:
        return np.array([token.id for token in self.encode(word)], self.dtype).tobytes()

    def _keep(self, cache: dict[str, bytes], text: str, ids: bytes) -> bytes:
        if self.free > 0:
            self.free -= _ENTRY_BYTES + len(text) + len(ids)
            cache[text] = ids
        return ids

    def _word(self, word: str) -> bytes:
        ids = self.words.get(word)
        return self._keep(self.words, word, self._ids(word)) if ids is None else ids

    def __missing__(self, piece: str) -> bytes:
        if not _PLAIN.match(piece):
            ids = b"".join([self._word(word) for word, _ in self.split(piece)])
        elif len(words := _ASCII_WORDS.findall(piece)) > 1:
            ids = b"".join([self[word] for word in words])
        else:
            ids = self._ids(piece.replace(" ", "Ġ").replace("\n", "Ċ"))
        return self._keep(self, piece, ids)


_encoders: dict[str, TextEncoder] = {}


def encoder_for(path: str) -> TextEncoder:
    """The process's encoder for a tokenizer file; :meth:`TextEncoder.forget` frees its words."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


class TextEncoder:
    """Encodes texts as the library does by default: it adds no special token, but knows their strings."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        splitter = self.tokenizer.pre_tokenizer
        by_words = isinstance(splitter, pre_tokenizers.ByteLevel) and not splitter.add_prefix_space and self.tokenizer.normalizer is None
        self.pieces = _Pieces(self.tokenizer, self.dtype) if by_words else None

    def forget(self) -> None:
        if self.pieces is not None:
            self.pieces.clear()
        give_back()

    def encode(self, text: str) -> np.ndarray:
        if self.pieces is None or any(token in text for token in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype)
        first, *rest = (_BEFORE_WORD.split(text) if _WIDE_GAP.search(text) else text.split(" "))
        pieces = self.pieces
        return np.frombuffer(pieces[first] + b"".join([pieces[" " + word] for word in rest]), self.dtype)
