"""Token counts of texts, without keeping any token.

Texts arrive in Arrow batches and are regrouped into runs of about equal bytes, so that a few very
long texts weigh no more than many short ones. A tokenizer that drops white space never joins words
across it: there, a long text is cut at white space, and each different word of a run is encoded
once. Other tokenizers get whole texts. Only lengths leave the function.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

RUN_BYTES = 1 << 20
CACHE_BYTES = 32 << 20
#: Texts that the tokenizer gets at once; what it returns for each takes about a kilobyte and more.
_BATCH = 1024
_ENTRY_BYTES = 150
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True


def balanced_runs(texts: pa.Array, limit: int, cut_long: bool) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Regroup texts into runs of at most ``limit`` bytes: (row of each part, the parts).

    With ``cut_long``, a text that crosses a run's end is cut before its last white space there; a
    stretch without any stays whole. Without it, runs end between texts. NULL counts as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    start, last = int(offsets[0]), int(offsets[-1])
    while start < last:
        end = min(start + limit, last)
        if end < last:
            whole = int(offsets[np.searchsorted(offsets, end, side="right") - 1])
            end = _last_space(data, start, end, last) if cut_long else max(whole, int(offsets[np.searchsorted(offsets, start, side="right")]))
        first, stop = np.searchsorted(offsets, start, side="right") - 1, np.searchsorted(offsets, end, side="left")
        bounds = np.clip(offsets[first : stop + 1], start, end) - start
        parts = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.tobytes()), pa.py_buffer(data[start:end]))
        yield np.arange(first, stop), parts
        start = end


def _last_space(data: np.ndarray, start: int, end: int, last: int) -> int:
    """Where to cut: the last white space in ``(start, end)``, else the first one behind it."""
    gaps = np.flatnonzero(_SPACES[data[start + 1 : end]])
    if len(gaps):
        return start + 1 + int(gaps[-1])
    while end < last:
        gaps = np.flatnonzero(_SPACES[data[end : end + (1 << 16)]])
        if len(gaps):
            return min(last, end + int(gaps[0]))
        end += 1 << 16
    return last


class TokenCounter:
    """Counts tokens with a tokenizer file, remembering a bounded number of words."""

    def __init__(self, path: str, run_bytes: int = RUN_BYTES):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.run_bytes = run_bytes
        self.known: dict[str, int] = {}
        self.free = CACHE_BYTES
        ids = [self.tokenizer.encode(text, add_special_tokens=False).ids for text in ("a b\n\t c ", "a", "b", "c", " ")]
        self.by_words = ids[0] == ids[1] + ids[2] + ids[3] and not ids[4]

    def _lengths(self, texts: list[str]) -> list[int]:
        batches = (texts[k : k + _BATCH] for k in range(0, len(texts), _BATCH))
        return [len(found) for batch in batches for found in self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)]

    def _word_lengths(self, words: list[str]) -> np.ndarray:
        known = self.known
        new = [word for word in words if word not in known]
        found = dict(zip(new, self._lengths(new)))
        lengths = np.fromiter((known[w] if w in known else found[w] for w in words), np.int64, len(words))
        for word, length in found.items():
            self.free -= _ENTRY_BYTES + 4 * len(word)
            if self.free < 0:
                break
            known[word] = length
        return lengths

    def count(self, texts: pa.Array) -> np.ndarray:
        totals = np.zeros(len(texts), np.int64)
        for rows, parts in balanced_runs(texts, self.run_bytes, self.by_words):
            if self.by_words:
                split = pc.ascii_split_whitespace(parts)
                words = split.flatten().dictionary_encode()
                upto = np.concatenate(([0], np.cumsum(self._word_lengths(words.dictionary.to_pylist())[words.indices.to_numpy()])))
                bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
                totals[rows] += upto[bounds[1:]] - upto[bounds[:-1]]
            else:
                totals[rows] += self._lengths(parts.to_pylist())
        return totals


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of each text by a tokenizer file that every worker can read.

    No begin or end token is added, nothing is cut off or padded, and strings of special tokens in a
    text count as the library's default has it. NULL and empty texts, and texts of white space alone
    where the tokenizer drops it, have 0 tokens. Each row is counted by itself, so repeated rows and
    other columns do not matter.
    """

    @F.arrow_udf(LongType())
    def lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(tokenizer_path)
        for texts in batches:
            yield pa.array(counter.count(texts), pa.int64())

    return lengths(text.cast("string"))
