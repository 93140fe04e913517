"""Near-duplicate documents by an exact Jaccard join on word n-grams, vertically partitioned.

A document is the set of its distinct word n-grams, hashed to 64 bits. The hash order is the
global order of all n-grams, and it is cut into fragments:

1. Documents with equal sets form one class; only one copy of a set goes on from a task.
2. Each fragment receives its slice of every set. There an n-gram held by two or more sets is
   *shared*; the others can never count towards an overlap and end here. The shared counts of
   all fragments are summed per set: a set with less than the asked share of shared n-grams
   has no partner and leaves. Passages that many documents quote do not keep them in.
3. The remaining sets meet through prefixes: ordered by frequency, two similar sets share one
   of their rarest n-grams. Sets connected in this way form a region, which holds all of their
   possible partners.
4. Within a region, overlaps are counted fragment by fragment and summed per pair. A region
   too large for one task is dealt out as pairs of blocks. Only links that keep a block
   connected leave the task, so a group of copies yields a link per member, not per pair.

No candidate is dropped and no group is capped: the result equals that of comparing all pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.components import connected_components, stored
from tierline.llm.memory import give_back, giving_back
from tierline.llm.words import hash_words, rolling, text_slices

FRAGMENT_GRAMS = 4_000_000
BLOCK_SETS = 1024
_EMPTY = hashlib.blake2b(b"", digest_size=16).digest()


def gram_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct n-gram hashes); a text of fewer words gives its whole sequence."""
    for first, data, offsets in text_slices(texts):
        words, bounds = hash_words(data, offsets)
        grams = rolling(words, width)
        for k in range(len(bounds) - 1):
            start, end = bounds[k], bounds[k + 1]
            if end - start >= width:
                found = grams[start : end - width + 1]
            else:
                found = rolling(words[start:end], max(1, end - start))
            yield first + k, np.unique(found)


def _set_id(grams: np.ndarray) -> bytes:
    return hashlib.blake2b(grams.tobytes(), digest_size=16).digest()


def document_sets(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """Per document: its id, ``set_id`` (equal for equal n-gram sets) and ``n_shingles``."""

    def run(batches):
        for batch in batches:
            ids, sizes = [], []
            for _, grams in gram_sets(batch.column(1), width):
                ids.append(_set_id(grams))
                sizes.append(len(grams))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), pa.array(sizes, pa.int64())],
                ["doc", "set_id", "n_shingles"],
            )

    source = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(run, "doc long, set_id binary, n_shingles long")


def _fragments(docs: DataFrame, text_col: str, width: int, n_fragments: int) -> DataFrame:
    """Slices of the distinct sets of each task, packed per fragment of the hash order."""

    def pack(sets: list[tuple[bytes, np.ndarray]]):
        grams = np.concatenate([g for _, g in sets])
        owner = np.repeat(np.arange(len(sets)), [len(g) for _, g in sets])
        fragment = ((grams >> np.uint64(32)) * np.uint64(n_fragments)) >> np.uint64(32)
        order = np.argsort(fragment.astype(np.uint32), kind="stable")
        cuts = np.searchsorted(fragment[order], np.arange(n_fragments + 1))
        ids = np.frombuffer(b"".join(i for i, _ in sets), "V16")
        sizes = np.array([len(g) for _, g in sets], np.int32)
        rows = []
        for f in range(n_fragments):
            part = order[cuts[f] : cuts[f + 1]]
            if len(part):
                held, counts = np.unique(owner[part], return_counts=True)
                rows.append((f, ids[held].tobytes(), sizes[held].tobytes(), counts.astype(np.int32).tobytes(), grams[part].tobytes()))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 4)],
            ["fragment", "ids", "sizes", "counts", "grams"],
        )

    def run(batches):
        seen, sets, held = set(), [], 0
        for batch in batches:
            for _, grams in gram_sets(batch.column(0), width):
                key = _set_id(grams)
                if key in seen or not len(grams):
                    continue
                seen.add(key)
                sets.append((key, grams))
                held += len(grams)
                if held >= FRAGMENT_GRAMS // 4:
                    yield pack(sets)
                    sets, held = [], 0
        if sets:
            yield pack(sets)
        del seen, sets
        give_back()

    schema = "fragment int, ids binary, sizes binary, counts binary, grams binary"
    return docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(run, schema)


def _frequencies(grams: np.ndarray) -> np.ndarray:
    """How often each n-gram occurs in ``grams``; sorted in eighths, to hold little besides them."""
    frequency = np.empty(len(grams), np.uint32)
    for eighth in range(8):
        inside = np.flatnonzero((grams & np.uint64(7)) == eighth)
        some = grams[inside]
        order = np.argsort(some)
        some = some[order]
        runs = np.flatnonzero(np.concatenate((np.ones(min(1, len(some)), bool), some[1:] != some[:-1])))
        held = np.diff(np.append(runs, len(some)))
        frequency[inside[order]] = np.repeat(held, held)
    return frequency


def _shared_in_fragment(n_buckets: int):
    """Of one fragment: its n-grams held by two or more sets, with their frequency.

    They are packed by set, and the sets by a hash of their id, so that a fragment gives at most
    ``n_buckets`` rows, however many sets it touches. The n-grams of a set lie together from the
    start, so only the sets are put in order.
    """

    def run(part: pd.DataFrame) -> pd.DataFrame:
        ids = np.frombuffer(b"".join(part["ids"]), "V16")
        sizes = np.frombuffer(b"".join(part["sizes"]), np.int32)
        counts = np.frombuffer(b"".join(part["counts"]), np.int32)
        grams = np.frombuffer(b"".join(part["grams"]), np.uint64)
        first = np.unique(ids, return_index=True)[1]
        if len(first) < len(ids):
            once = np.zeros(len(ids), bool)
            once[first] = True
            grams = grams[np.repeat(once, counts)]
            ids, sizes, counts = ids[once], sizes[once], counts[once]
        frequency = _frequencies(grams)
        shared = frequency > 1
        grams, frequency = grams[shared], frequency[shared]
        held = np.bincount(np.repeat(np.arange(len(ids), dtype=np.int32), counts)[shared], minlength=len(ids)).astype(np.int32)
        starts = np.cumsum(held, dtype=np.int64) - held
        bucket = np.frombuffer(ids.tobytes(), np.uint32)[::4] % np.uint32(n_buckets)
        sets = np.flatnonzero(held)
        sets = sets[np.argsort(bucket[sets], kind="stable")]
        buckets, lows = np.unique(bucket[sets], return_index=True)
        rows = []
        for b, low, high in zip(buckets, lows, np.append(lows[1:], len(sets))):
            of = sets[low:high]
            n = held[of]
            inside = np.repeat(starts[of] - (np.cumsum(n, dtype=np.int64) - n), n) + np.arange(n.sum())
            rows.append((int(b), ids[of].tobytes(), sizes[of].tobytes(), n.tobytes(), grams[inside].tobytes(), frequency[inside].tobytes()))
        return pd.DataFrame(rows, columns=["bucket", "ids", "sizes", "counts", "grams", "frequency"])

    return run


def _ordered_sets(percent: int):
    """Of one bucket: sum each set's shared n-grams over all fragments and keep sets with enough.

    Their n-grams come rarest first, with the prefix of that order in which similar sets meet.
    """

    def run(part: pd.DataFrame) -> pd.DataFrame:
        counts = np.frombuffer(b"".join(part["counts"]), np.int32)
        names, first, owner = np.unique(np.frombuffer(b"".join(part["ids"]), "V16"), return_index=True, return_inverse=True)
        sizes = np.frombuffer(b"".join(part["sizes"]), np.int32)[first].astype(np.int64)
        total = np.bincount(owner, counts, len(names)).astype(np.int64)
        enough = 100 * total >= percent * sizes
        owner = np.repeat(owner.astype(np.int32), counts)
        inside = enough[owner]
        owner = owner[inside]
        grams = np.frombuffer(b"".join(part["grams"]), np.uint64)[inside]
        frequency = np.frombuffer(b"".join(part["frequency"]), np.uint32)[inside]
        grams = grams[np.lexsort((grams, frequency, owner))]
        ends = np.cumsum(total * enough)
        rows = []
        for s in np.flatnonzero(enough):
            n, held = int(sizes[s]), grams[ends[s] - total[s] : ends[s]]
            prefix = n - -(-percent * n // 100) + 1 - (n - len(held))
            rows.append((names[s].tobytes(), n, held.tobytes(), held[: max(0, prefix)].view(np.int64)))
        return pd.DataFrame(rows, columns=["set_id", "n", "grams", "prefix"])

    return run


def overlaps(sets: list[np.ndarray], fragment: int = 4096, dense_from: int = 12) -> np.ndarray:
    """Overlap sizes of all pairs of a block: partial counts per vocabulary fragment, summed."""
    m = len(sets)
    total = np.zeros(m * m, np.int64)
    grams = np.concatenate(sets)
    owner = np.repeat(np.arange(m), [len(s) for s in sets])
    order = np.lexsort((owner, grams))
    grams, owner = grams[order], owner[order]
    _, word, held = np.unique(grams, return_inverse=True, return_counts=True)
    few = held[word] < dense_from
    rare, rare_owner = word[few], owner[few]
    for step in range(1, dense_from - 1):
        same = np.flatnonzero(rare[step:] == rare[:-step]) if len(rare) > step else []
        if not len(same):
            break
        total += np.bincount(rare_owner[same] * m + rare_owner[same + step], minlength=m * m)
    total = total.reshape(m, m)
    total += total.T
    word, owner = np.unique(word[~few], return_inverse=True)[1], owner[~few]
    for start in range(0, int(word.max()) + 1 if len(word) else 0, fragment):
        inside = (word >= start) & (word < start + fragment)
        holds = np.zeros((m, fragment), np.float32)
        holds[owner[inside], word[inside] - start] = 1
        total += (holds @ holds.T).astype(np.int64)
    return total


def _links_in_block(percent: int):
    """For one pair of blocks: each linked set with the first set it is connected to."""

    def run(part: pd.DataFrame) -> pd.DataFrame:
        ids, n = part["set_id"].tolist(), part["n"].to_numpy()
        shared = overlaps([np.frombuffer(g, np.uint64) for g in part["grams"]])
        linked = 100 * shared >= percent * (n[:, None] + n[None, :] - shared)
        if part["low"].iloc[0] != part["high"].iloc[0]:
            block = part["block"].to_numpy()
            linked &= block[:, None] != block[None, :]
        np.fill_diagonal(linked, True)
        label = np.arange(len(ids))
        while True:
            new = np.where(linked, label[None, :], len(ids)).min(axis=1)
            new = new[new]
            if (new == label).all():
                break
            label = new
        far = np.flatnonzero(label != np.arange(len(ids)))
        return pd.DataFrame({"a": [ids[k] for k in far], "b": [ids[label[k]] for k in far]}, dtype=object)

    return run


def _similar_sets(spark: SparkSession, docs: DataFrame, text_col: str, width: int, percent: int, n_grams: int) -> DataFrame:
    """Links between different sets, enough to connect all that are similar."""
    n_fragments = max(1, math.ceil(n_grams / FRAGMENT_GRAMS))
    shared = (
        _fragments(docs, text_col, width, n_fragments)
        .groupBy("fragment")
        .applyInPandas(giving_back(_shared_in_fragment(n_fragments)), "bucket int, ids binary, sizes binary, counts binary, grams binary, frequency binary")
    )
    ordered = shared.groupBy("bucket").applyInPandas(giving_back(_ordered_sets(percent)), "set_id binary, n long, grams binary, prefix array<long>")
    sets = stored(spark, ordered, "gram-sets")

    postings = sets.select("set_id", F.explode("prefix").alias("gram"))
    heads = postings.groupBy("gram").agg(F.min("set_id").alias("head"), F.count("*").alias("k")).filter("k > 1")
    meets = postings.join(heads, "gram").filter("set_id != head").select("set_id", "head").distinct()
    regions = stored(spark, connected_components(spark, meets), "regions")
    blocks = regions.groupBy("root").agg(F.ceil(F.count("*") / F.lit(BLOCK_SETS)).cast("int").alias("blocks"))
    members = (
        sets.select("set_id", "n", "grams")
        .join(regions.withColumnRenamed("node", "set_id"), "set_id")
        .join(blocks, "root")
        .withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    )
    return members.groupBy("root", "low", "high").applyInPandas(_links_in_block(percent), "a binary, b binary")


def ngram_jaccard_join(
    spark: SparkSession,
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Group documents whose word n-gram sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: ``doc_id`` (long), ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id reachable over links, itself included. Repeated rows and
    equal texts share a component. A text that is NULL, empty or only white space has an empty
    set and is linked with nothing: its component is its own id. A NULL id is kept and never
    is a component's id unless no row of the component has one. An empty table gives no rows.
    """
    sets = stored(spark, document_sets(docs, id_col, text_col, width), "document-sets")
    classes = sets.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc").alias("least"), F.first("n_shingles").alias("n"))
    n_grams = classes.agg(F.sum("n")).first()[0] or 0
    links = _similar_sets(spark, docs, text_col, width, percent, n_grams)
    roots = connected_components(spark, links).withColumnRenamed("node", "set_id")
    joined = classes.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    least = joined.groupBy("root").agg(F.min("least").alias("component_id"))
    named = joined.join(least, "root").select("set_id", "component_id")
    return sets.join(named, "set_id", "left").select(
        F.col("doc").alias("doc_id"),
        "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("doc")).otherwise(F.col("component_id")).alias("component_id"),
    )
