"""Spelling variants: words one edit apart, each pointed to a much more frequent neighbour.

One inserted, deleted or replaced letter changes a word's letter counts by at most one per letter
and two in all. So words are points in the space of letter counts, one k-d tree per word length:

1. Words are counted, and a bounded sample of each length that needs it gives the tree's upper
   splits. Their boxes are the cells that Spark deals out.
2. Every word goes to its own cell, and to each cell of its length and of the next whose box is
   within one edit. A box is left out as soon as reaching it would take a second letter more or a
   second letter less.
3. Within a cell the tree goes on to small boxes, searched in the same way for all words at once.
   The pairs that remain are compared letter by letter.

A pair is met once: from its shorter word, or from the word with less of the letter that first
divides the two. A word's neighbours are summed up before they leave a cell.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.components import stored

#: Words per cell that the upper splits aim at, and sampled words per length that they are fitted on.
CELL_WORDS = 16_384
SAMPLE_WORDS = 50_000
_SAMPLED_PER_CELL = 32
_BOX_WORDS = 32
_PENDING_WORDS = 200_000
#: Basic Latin letters and the letters from A with grave to y with diaeresis, as dimensions.
_DIMENSIONS = 90
_DIMENSION = np.zeros(256, np.int64)
_DIMENSION[97:123] = np.arange(26)
_DIMENSION[192:256] = np.arange(26, 90)


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """Distinct words of whole texts with their number of occurrences: ``word``, ``n``.

    A word is a maximal run of the letters A-Z, a-z and U+00C0-U+00FF; only A-Z are lower-cased.
    NULL and empty texts have none. Each text is reduced to its distinct words where it is read.
    """
    pattern = re.compile(rb"[a-z\xc0-\xff]{%d,}" % min_letters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                # One byte per character; what is not Latin-1 becomes a question mark, which ends a word.
                letters = (text.as_py() or "").encode("latin-1", "replace").lower()
                counts.update(found[0] for found in pattern.finditer(letters))
                if len(counts) >= _PENDING_WORDS:
                    yield as_batch(counts)
                    counts = Counter()
        yield as_batch(counts)

    def as_batch(counts: Counter[bytes]) -> pa.RecordBatch:
        words = pa.array([word.decode("latin-1") for word in counts], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

    found = docs.select(F.col(text_col).cast("string")).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _letters(words: list[str], length: int) -> np.ndarray:
    """The words' character codes, one row per word; all have ``length`` letters."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), length)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each word has each letter, up to 255 times."""
    at = _DIMENSION[letters] + np.arange(len(letters))[:, None] * _DIMENSIONS
    counts = np.bincount(at.ravel(), minlength=len(letters) * _DIMENSIONS)
    return np.minimum(counts, 255).astype(np.uint8).reshape(-1, _DIMENSIONS)


def grow_tree(counts: np.ndarray, box_size: int) -> tuple | None:
    """A k-d tree over letter counts: (letter, most on the lower side, lower tree, upper tree).

    None stands for a box without further splits: it is small enough, or its words have equal counts.
    """
    if len(counts) <= box_size:
        return None
    most = np.floor(counts.mean(axis=0))
    above = (counts > most).mean(axis=0)
    letter = int(np.argmin(np.abs(above - 0.5)))
    if above[letter] in (0.0, 1.0):
        return None
    upper = counts[:, letter] > most[letter]
    return letter, int(most[letter]), grow_tree(counts[~upper], box_size), grow_tree(counts[upper], box_size)


def boxes_in_reach(tree: tuple | None, counts: np.ndarray, rows: np.ndarray, more: np.ndarray, less: np.ndarray, box: int = 1) -> Iterator[tuple]:
    """The boxes within one edit of the given words: (box, rows, more, less).

    ``more`` and ``less`` tell whether a word's partner there has one letter more, one letter less.
    A partner with a letter less is looked for only after one with a letter more, so that two words
    of one length meet once. Words that arrive with ``less`` set and not ``more`` seek longer words.
    """
    if not len(rows):
        return
    if tree is None:
        yield box, rows, more, less
        return
    letter, most, lower, upper = tree
    own = counts[rows, letter]
    cross = (own == most + 1) & more & ~less
    down = (own <= most) | cross
    yield from boxes_in_reach(lower, counts, rows[down], more[down], (less | cross)[down], 2 * box)
    cross = (own == most) & ~more
    up = (own > most) | cross
    yield from boxes_in_reach(upper, counts, rows[up], (more | cross)[up], less[up], 2 * box + 1)


def _upper_trees(words: DataFrame) -> dict[int, tuple | None]:
    """The upper splits of each length that has more words than fit a cell, fitted on a sample."""
    sizes = {r[0]: r[1] for r in words.groupBy(F.length("word")).count().filter(F.col("count") > CELL_WORDS).collect()}
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for length, n in sizes.items() for x in (length, min(1.0, SAMPLE_WORDS / n))])[F.length("word")]
    sample = words.filter(F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < share * (1 << 30)).select("word").toPandas()["word"]
    trees = {}
    for length, part in sample.groupby(sample.str.len()):
        cells = sizes[length] / CELL_WORDS
        trees[length] = grow_tree(letter_counts(_letters(list(part), length)), max(_SAMPLED_PER_CELL, int(len(part) / cells)))
    return trees


def _dealt(words: DataFrame, trees: dict[int, tuple | None]) -> DataFrame:
    """Each word once for every cell in its reach; ``more`` and ``less`` as the search left them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = np.array(batch.column(0).to_pylist(), dtype=object)
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            dealt = []
            for length in np.unique(lengths):
                part = np.flatnonzero(lengths == length)
                counts = letter_counts(_letters(words[part], length))
                rows, no = np.arange(len(part)), np.zeros(len(part), bool)
                for target, seeks_longer in ((length, no), (length + 1, ~no)):
                    for box, at, more, less in boxes_in_reach(trees.get(int(target)), counts, rows, no, seeks_longer):
                        dealt.append((part[at], np.full(len(at), target), np.full(len(at), box), more, less))
            if dealt:
                rows, *marks = map(np.concatenate, zip(*dealt))
                columns = batch.take(pa.array(rows)).columns + [pa.array(mark) for mark in marks]
                yield pa.RecordBatch.from_arrays(columns, ["word", "n", "length", "cell", "more", "less"])

    return words.select("word", "n").mapInArrow(run, "word string, n long, length long, cell long, more boolean, less boolean")


def _one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a != b).sum(axis=1) == 1


def _one_inserted(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether the longer word is the shorter one with one letter put in."""
    head = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    tail = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= short.shape[1]


def near_pairs(words: list[str], length: int, more: np.ndarray, less: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs one edit apart in a cell of words of ``length``, as row numbers.

    The cell's own words have neither flag set; the others visit it, and some are a letter shorter.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    at = np.zeros(len(words), np.int64)
    letters, counts, marks = {}, np.zeros((len(words), _DIMENSIONS), np.uint8), np.zeros(len(words), np.uint64)
    for size in (length - 1, length):
        rows = np.flatnonzero(sizes == size)
        letters[size] = _letters([words[k] for k in rows], size)
        at[rows] = np.arange(len(rows))
        counts[rows] = letter_counts(letters[size])
    for letter in range(_DIMENSIONS):
        marks ^= (counts[:, letter] & 1).astype(np.uint64) << np.uint64(letter % 64)
    home = (sizes == length) & ~more & ~less
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    tree = grow_tree(counts[home], _BOX_WORDS)
    for _, rows, went_more, went_less in boxes_in_reach(tree, counts, np.arange(len(words)), more, less):
        at_home = home[rows] & ~went_more & ~went_less
        points, seekers = rows[at_home], np.concatenate((rows[at_home], rows[~at_home]))
        block = max(1, (1 << 22) // max(1, len(points)))
        for first in range(0, len(seekers) if len(points) else 0, block):
            part = seekers[first : first + block]
            a, b = np.nonzero(np.bitwise_count(marks[part][:, None] ^ marks[points][None, :]) <= 2)
            twice = a + first >= b
            keep = (a + first >= len(points)) | ~twice
            a, b = part[a[keep]], points[b[keep]]
            short = sizes[a] < length
            for seek, size, test in ((a[~short], length, _one_replaced), (a[short], length - 1, _one_inserted)):
                point = b[~short] if size == length else b[short]
                step = max(1, (1 << 24) // length)
                for k in range(0, len(seek), step):
                    x, y = seek[k : k + step], point[k : k + step]
                    near = test(letters[size][at[x]], letters[length][at[y]])
                    found.append((x[near], y[near]))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _neighbours(cell: pa.Table) -> pa.Table:
    """Per word of a cell that has near words there: their number, and the most frequent of them."""
    words, n = cell["word"].to_pylist(), cell["n"].to_numpy()
    a, b = near_pairs(words, cell["length"][0].as_py(), cell["more"].to_numpy(), cell["less"].to_numpy())
    text = np.array(words, dtype=object)
    pairs = pd.DataFrame({"row": np.concatenate((a, b)), "near": np.concatenate((b, a))})
    pairs["near_n"], pairs["near"] = n[pairs["near"]], text[pairs["near"]]
    pairs = pairs.sort_values(["row", "near_n", "near"], ascending=[True, False, True])
    best = pairs.drop_duplicates("row")
    return pa.table(
        {
            "word": pa.array(text[best["row"]], pa.string()),
            "n_near": pa.array(pairs.groupby("row").size().to_numpy(), pa.int64()),
            "near_n": pa.array(best["near_n"], pa.int64()),
            "near": pa.array(best["near"], pa.string()),
        }
    )


def near_words(words: DataFrame) -> DataFrame:
    """Per word with near words: ``word``, ``n_near``, and the most frequent one as ``near``, ``near_n``.

    Of equally frequent ones the first in code-point order is named.
    """
    cells = _dealt(words, _upper_trees(words)).groupBy("length", "cell")
    found = cells.applyInArrow(_neighbours, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    merged = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return merged.select("word", "n_near", (-F.col("best.rank")).alias("near_n"), "best.near")


def _roots(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """Follow ``word -> form`` to the end of each chain; every round doubles the distance covered."""
    roots = stored(spark, forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = stored(spark, roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")


def group_spellings(spark: SparkSession, counted: DataFrame, min_ratio: int = 10) -> DataFrame:
    """Group spelling variants under the form that they most likely stand for.

    ``counted`` has distinct words as ``word``, made of the letters that :func:`count_words` takes,
    and their occurrences as ``n``; further columns are left out. Per word: ``form``, its most
    frequent near word (ties: the first in code-point order) if that is at least ``min_ratio``
    times as frequent, else NULL; ``root``, the last form reached from it, or the word itself;
    ``n``; ``n_near``; ``form_n``. An empty table gives no rows.
    """
    words = stored(spark, counted.select("word", "n"), "words")
    near = words.join(near_words(words), "word", "left")
    is_form = F.col("near_n") >= min_ratio * F.col("n")
    forms = stored(
        spark,
        near.select(
            "word",
            F.when(is_form, F.col("near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("near_n")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = _roots(spark, forms.filter("form is not null"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
