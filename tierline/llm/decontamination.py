"""Find benchmark items in a corpus, also when they were reworded, by latent semantic retrieval.

1. The vocabulary is the words of the benchmark. How many documents hold each is counted over the
   whole corpus and gives the TF-IDF weights.
2. A randomised singular value decomposition of the benchmark's TF-IDF passages gives a latent
   space of a few dimensions. Tasks sum their parts of the products; only a matrix of vocabulary
   by dimensions reaches the driver.
3. Every document is read in overlapping windows. A window whose latent vector points the way of
   an item's makes the item a candidate there.
4. A candidate stands if the longest common subsequence of words covers enough of the item, in one
   piece or summed over its clauses, whose order may have changed, and if its answer is there: the given answer's words, else the item's rarest words.

The benchmark is a query set that every task holds, so its size is checked.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.words import hash_words, text_slices

MOST_BENCHMARK_WORDS = 2_000_000
BLOCK = 16
CHUNK_BLOCKS = 4096
CLAUSE = 8
_WORD = re.compile(r"[^\x09-\x0D\x20]+")
_PAUSE = re.compile(r"[,;:.!?\u2026\u3001\u3002\uFF0C][^\w]*$")


@dataclass
class Item:
    """One benchmark item: its words, those that must be found for its answer, and its clauses' bounds."""

    item_id: int | None
    words: np.ndarray
    answer: np.ndarray
    clauses: list[int]


@dataclass
class LatentIndex:
    """Vocabulary (sorted word hashes), latent vectors of its words, and unit vectors of the items.

    ``item_needs`` is how far a window must reach along an item's vector: half of the item's own
    length, or less for an item longer than a window. Chance likeness of short vectors falls away.
    """

    vocabulary: np.ndarray
    word_vectors: np.ndarray
    item_vectors: np.ndarray
    item_needs: np.ndarray
    items: list[Item]


def lookup(vocabulary: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Position of each word in the vocabulary; its length for words that it lacks."""
    at = np.searchsorted(vocabulary, words)
    at[at == len(vocabulary)] = 0
    return np.where(vocabulary[at] == words, at, len(vocabulary))


def text_words(texts: list[str | None]) -> list[np.ndarray]:
    out = []
    for _, data, offsets in text_slices(pa.array(texts, pa.string())):
        words, bounds = hash_words(data, offsets)
        out += [words[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    return out


def document_frequencies(docs: DataFrame, text_col: str, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """Documents that hold each word of the vocabulary, and documents in all."""
    size = len(vocabulary)

    def run(batches):
        counts = np.zeros(size + 1, np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                words, bounds = hash_words(data, offsets)
                at = lookup(vocabulary, words)
                owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                held = np.unique((owner * (size + 1) + at)[at < size])
                counts[:size] += np.bincount(held % (size + 1), minlength=size)[:size]
            counts[size] += len(batch)
        word = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(counts[word])], ["word", "n"])

    rows = docs.select(F.col(text_col).cast("string")).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(size + 1, np.int64)
    for row in rows:
        counts[row["word"]] = row["n"]
    return counts[:size], int(counts[size])


def latent_basis(passages: DataFrame, text_col: str, vocabulary: np.ndarray, weights: np.ndarray, dims: int, rounds: int = 4, seed: int = 3) -> np.ndarray:
    """Leading right singular vectors of the passages' TF-IDF matrix, by randomised iteration.

    Each round multiplies the current basis by the matrix and its transpose, task by task, and
    makes the sum orthonormal again. Rows are words of the vocabulary.
    """
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(vocabulary), min(dims, len(vocabulary)))))[0]
    for _ in range(rounds):
        current = basis

        def part(batches, current=current):
            total = np.zeros_like(current)
            for batch in batches:
                for words in text_words(batch.column(0).to_pylist()):
                    at, counts = np.unique(lookup(vocabulary, words), return_counts=True)
                    at, counts = at[at < len(vocabulary)], counts[at < len(vocabulary)]
                    row = counts * weights[at]
                    row /= np.linalg.norm(row) or 1.0
                    total[at] += np.outer(row, row @ current[at])
            blocks = range(0, len(total), CHUNK_BLOCKS)
            yield pa.RecordBatch.from_arrays([pa.array(list(blocks), pa.int64()), pa.array([total[k : k + CHUNK_BLOCKS].tobytes() for k in blocks], pa.binary())], ["block", "part"])

        def add(parts: pd.DataFrame) -> pd.DataFrame:
            total = np.sum([np.frombuffer(p) for p in parts["part"]], axis=0)
            return pd.DataFrame({"block": [parts["block"].iloc[0]], "part": [total.tobytes()]})

        sums = passages.select(F.col(text_col).cast("string")).mapInArrow(part, "block long, part binary").groupBy("block").applyInPandas(add, "block long, part binary")
        product = np.concatenate([np.frombuffer(r["part"]) for r in sorted(sums.collect(), key=lambda r: r["block"])]).reshape(basis.shape)
        basis = np.linalg.qr(product)[0]
    return basis


def build_index(docs: DataFrame, benchmark: DataFrame, text_col: str, item_col: str, item_text_col: str, answer_col: str | None, dims: int) -> LatentIndex | None:
    """Read the benchmark, weigh its words over the corpus, and place its items in the latent space."""
    columns = [F.col(item_col).cast("long").alias("item"), F.col(item_text_col).cast("string").alias("text"), (F.col(answer_col).cast("string") if answer_col else F.lit(None).cast("string")).alias("answer")]
    rows = benchmark.select(*columns).filter("text is not null").distinct().orderBy("item", "text").limit(MOST_BENCHMARK_WORDS + 1).collect()
    texts, answers = text_words([r["text"] for r in rows]), text_words([r["answer"] for r in rows])
    if sum(map(len, texts)) > MOST_BENCHMARK_WORDS:
        raise ValueError(f"the benchmark has more than {MOST_BENCHMARK_WORDS} words; search for it in parts")
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *texts]))
    if not len(vocabulary):
        return None
    held, n_docs = document_frequencies(docs, text_col, vocabulary)
    weights = np.log((n_docs + 1) / (held + 1)) + 0.01
    basis = latent_basis(benchmark.filter(F.col(item_text_col).isNotNull()), item_text_col, vocabulary, weights, dims)
    word_vectors = np.concatenate([basis * weights[:, None], np.zeros((1, basis.shape[1]))]).astype(np.float32)
    items, vectors = [], []
    for row, words, answer in zip(rows, texts, answers):
        if len(words):
            at = lookup(vocabulary, words)
            rare = words[np.argsort(-weights[at], kind="stable")[: max(1, len(words) // 4)]]
            items.append(Item(row["item"], words, np.unique(answer if len(answer) else rare), clause_bounds(row["text"])))
            vectors.append(word_vectors[at].sum(axis=0))
    item_vectors = np.array(vectors)
    lengths = np.maximum(np.linalg.norm(item_vectors, axis=1), 1e-9)
    needs = lengths * 0.5 * np.minimum(1, 2 * BLOCK / np.array([len(i.words) for i in items]))
    return LatentIndex(vocabulary, word_vectors, item_vectors / lengths[:, None], needs, items)


def common_subsequence(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit operation on the item per word of text."""
    places: dict[int, int] = {}
    for k, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(item)) - 1
    row = full
    for word in text.tolist():
        if hit := places.get(word):
            match = row & hit
            row = ((row + match) | (row - match)) & full
    return len(item) - row.bit_count()


def clause_bounds(text: str) -> list[int]:
    """Where the clauses of a text begin, in words, and where the last one ends.

    A clause ends at a punctuation mark. Clauses have at least CLAUSE words, as shorter ones occur by
    chance, and those of twice that length or more are cut evenly, as not every pause is marked.
    """
    words = _WORD.findall(text)
    bounds = [0]
    for end in sorted({*(k + 1 for k, word in enumerate(words) if _PAUSE.search(word)), len(words)}):
        start, size = bounds[-1], end - bounds[-1]
        if end == len(words) or min(size, len(words) - end) >= CLAUSE:
            parts = max(1, size // CLAUSE)
            bounds += [start + size * k // parts for k in range(1, parts + 1)]
    return bounds


def common_share(item: Item, text: np.ndarray, least: float) -> float:
    """Share of the item's words that the text has in the item's order, or in the order of each clause.

    Clauses are looked for, each in stretches of twice its length, only where this can reach ``least``.
    """
    size = len(item.words)
    whole = common_subsequence(item.words, text) / size
    if whole >= least or np.isin(item.words, text).mean() < least:
        return whole
    total = 0
    for a, b in zip(item.clauses[:-1], item.clauses[1:]):
        width = b - a
        starts = range(0, max(1, len(text) - width), max(1, width // 2))
        total += max(common_subsequence(item.words[a:b], text[k : k + 2 * width]) for k in starts)
    return max(whole, total / size)


def _candidates(index: LatentIndex, at: np.ndarray, bounds: np.ndarray, least_cosine: float):
    """(text, item, first word, last word, cosine) of each window close to an item."""
    sizes = np.diff(bounds)
    n_blocks = -(-sizes // BLOCK)
    owner = np.repeat(np.arange(len(sizes)), n_blocks)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(n_blocks) - n_blocks, n_blocks)
    starts = bounds[owner] + nth * BLOCK
    for low in range(0, len(starts), CHUNK_BLOCKS):
        own, begin = owner[low : low + CHUNK_BLOCKS + 1], starts[low : low + CHUNK_BLOCKS + 1]
        end = min(int(begin[-1]) + BLOCK, int(bounds[own[-1] + 1]))
        sums = np.add.reduceat(index.word_vectors[at[begin[0] : end]], begin - begin[0], axis=0)
        pairs = sums.copy()
        joined = np.flatnonzero(own[1:] == own[:-1])
        pairs[joined] += sums[joined + 1]
        pairs = pairs[:CHUNK_BLOCKS]
        norms = np.maximum(np.linalg.norm(pairs, axis=1), 1e-9)
        along = pairs @ index.item_vectors.T
        window, item = np.nonzero((along >= index.item_needs) & (along >= least_cosine * norms[:, None]))
        for w, i in zip(window.tolist(), item.tolist()):
            yield int(own[w]), i, int(begin[w]), int(begin[w]) + 2 * BLOCK, float(along[w, i] / norms[w])


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    answer_col: str | None = None,
    dims: int = 96,
    least_cosine: float = 0.45,
    least_common: float = 0.7,
    least_answer: float = 0.6,
) -> DataFrame:
    """One row for each item found in each input row.

    Columns: ``doc_id``, ``item_id``, ``cosine`` (of the nearest window), ``common`` (share of the
    item's words in the common subsequence, of the whole or of its clauses) and ``answer`` (share of the answer's words nearby).
    Repeated documents are reported each, repeated items once. NULL and empty texts match nothing;
    NULL ids are kept. Without documents or items there are no rows. The index is built when this
    function is called; the search runs when the result is read.
    """
    schema = "doc_id long, item_id long, cosine double, common double, answer double"
    index = build_index(docs, benchmark, text_col, item_col, item_text_col, answer_col, dims)
    source = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    if index is None:
        return source.sparkSession.createDataFrame([], schema)

    def run(batches):
        for batch in batches:
            rows = []
            ids = batch.column(0).to_pylist()
            for first, data, offsets in text_slices(batch.column(1)):
                words, bounds = hash_words(data, offsets)
                best: dict[tuple[int, int], tuple[float, float, float]] = {}
                for text, i, start, end, cosine in _candidates(index, lookup(index.vocabulary, words), bounds, least_cosine):
                    item = index.items[i]
                    reach = len(item.words)
                    near = words[max(int(bounds[text]), start - reach) : min(int(bounds[text + 1]), end + reach)]
                    common = common_share(item, near, least_common)
                    answer = float(np.isin(item.answer, near).mean())
                    if common >= least_common and answer >= least_answer:
                        best[text, i] = max(best.get((text, i), (0.0, 0.0, 0.0)), (common, answer, cosine))
                rows += [(ids[first + text], index.items[i].item_id, cosine, common, answer) for (text, i), (common, answer, cosine) in best.items()]
            types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], ["doc_id", "item_id", "cosine", "common", "answer"])

    return source.mapInArrow(run, schema)
