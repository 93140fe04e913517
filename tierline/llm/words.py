"""Bulk word hashing: whole Arrow text columns to 64-bit word hashes, without a Python loop per word.

Words are maximal runs of characters other than the ASCII white space 0x09-0x0D and 0x20,
with A-Z lower-cased. Texts are handled in slices of bounded size; a text longer than a
slice is hashed in blocks that end at white space, so memory follows the slice, not the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x100000001B3
_MASK = (1 << 64) - 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: near inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, for n positions."""
    if "up" not in _powers or len(_powers["up"]) < n:
        size = max(n, 1 << 20)
        for name, factor in (("up", _BASE), ("down", pow(_BASE, -1, _MASK + 1))):
            table = np.full(size, factor, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def _hash_block(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start positions of the words in ``data``; a new text starts at each break."""
    word = _IS_WORD[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    inner = breaks[(breaks > 0) & (breaks < len(data))]
    begins[inner] = word[inner]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    up, down = _power_tables(len(data))
    values = (_LOWER[data].astype(np.uint64) + np.uint64(1)) * up[: len(data)]
    values *= word
    return mix(np.add.reduceat(values, starts) * down[starts]), starts


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows: (first row, UTF-8 bytes, text offsets in them).

    A run holds at most ``limit`` bytes unless a single text is longer. NULL counts as empty.
    """
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(len(texts), max(end, row + 1))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def hash_words(data: np.ndarray, offsets: np.ndarray, block: int = SLICE_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a slice's texts, and for each text where its words begin in them."""
    if len(data) <= block:
        hashes, starts = _hash_block(data, offsets)
        return hashes, np.searchsorted(starts, offsets)
    parts, positions, at = [], [], 0
    while at < len(data):
        end = min(len(data), at + block)
        while end < len(data):
            gaps = np.flatnonzero(~_IS_WORD[data[at:end]])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
                break
            end = min(len(data), end + block)
        hashes, starts = _hash_block(data[at:end], offsets - at)
        parts.append(hashes)
        positions.append(starts + at)
        at = end
    return np.concatenate(parts), np.searchsorted(np.concatenate(positions), offsets)


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` consecutive word hashes; empty when there are fewer."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) - width + 1, np.uint64)
    for k in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(total)]
    return mix(total)


def count_words(texts: pa.Array) -> np.ndarray:
    """Number of words of each text; NULL and empty texts have none."""
    counts = np.zeros(len(texts), np.int64)
    for first, data, offsets in text_slices(texts):
        word = _IS_WORD[data]
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        heads = offsets[:-1][offsets[:-1] < offsets[1:]]
        begins[heads] = word[heads]
        total = np.concatenate(([0], np.cumsum(begins)))
        counts[first : first + len(offsets) - 1] = total[offsets[1:]] - total[offsets[:-1]]
    return counts
