"""Find license texts by diagonal voting over word k-grams.

Every rolling k-gram hash of a document is joined with the positions of that k-gram in the
license templates. A match at document word d and template word t votes for the diagonal d - t:
an unbroken copy puts all of its votes on one diagonal, and an inserted or missing word moves
the rest to a neighbour. Votes are summed per diagonal, neighbouring diagonals are merged, and
a span stands when it covers enough of the template.

Words are lower-cased runs of ASCII letters, digits and all characters beyond ASCII.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.llm import words


@dataclass(frozen=True)
class Template:
    """A license phrase or notice. ``cover`` is the share of its k-grams that a span must have."""

    label: str
    text: str
    cover: float = 1.0


#: The names of public licenses, in the words that make them up. The sentence around them is free.
NAMES = {
    "mit": ("mit license", "mit licence", "mit licensed", "expat license"),
    "apache-2.0": ("apache license", "apache licence", "apache 2 0", "apache 2 license", "asl 2 0"),
    "gpl": ("gnu general public license", "gnu general public licence", "gpl", "gplv2", "gplv3", "gpl2", "gpl3"),
    "lgpl": ("lesser general public license", "lesser gpl", "library general public license", "lgpl", "lgplv2", "lgplv3", "lgpl2", "lgpl3"),
    "agpl": ("affero general public license", "affero gpl", "agpl", "agplv3", "agpl3"),
    "gfdl": ("gnu free documentation license", "gfdl"),
    "mpl": ("mozilla public license", "mpl 1 1", "mpl 2 0", "mplv2"),
    "epl": ("eclipse public license", "epl 1 0", "epl 2 0"),
    "bsd": ("bsd license", "bsd licence", "bsd licensed", "bsd style license", "bsd 2 clause", "bsd 3 clause", "2 clause bsd", "3 clause bsd", "new bsd", "simplified bsd", "modified bsd"),
    "isc": ("isc license", "isc licence", "isc licensed"),
    "zlib": ("zlib license", "zlib libpng license"),
    "bsl-1.0": ("boost software license", "bsl 1 0"),
    "artistic": ("artistic license",),
    "unlicense": ("the unlicense", "unlicense org"),
    "cc0": ("cc0", "cc zero", "creative commons zero"),
    "cc-by": ("creative commons attribution", "creativecommons org licenses by"),
    "cc-by-sa": ("cc by sa", "attribution sharealike", "attribution share alike", "licenses by sa"),
    "cc-by-nd": ("cc by nd", "attribution noderivatives", "attribution noderivs", "attribution no derivatives", "licenses by nd"),
    "cc-by-nc": ("cc by nc", "attribution noncommercial", "attribution non commercial", "licenses by nc"),
    "cc-by-nc-sa": ("cc by nc sa", "attribution noncommercial sharealike", "attribution non commercial share alike", "licenses by nc sa"),
    "cc-by-nc-nd": ("cc by nc nd", "attribution noncommercial noderivatives", "attribution noncommercial noderivs", "attribution non commercial no derivatives", "licenses by nc nd"),
}
TEXTS = "license_texts"
LEAST_WORDS = 15
LONGEST_GRAM = 3


def license_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a slice's texts under this module's idea of a word."""
    return words.hash_words(_SPACED[data], offsets)


_SPACED = np.arange(256, dtype=np.uint8)
_SPACED[[c for c in range(128) if not chr(c).isalnum()]] = 32


def template_grams(templates: Sequence[Template]) -> list[tuple[int, int, int]]:
    """(k-gram hash, template, position) with k the template's length, at most LONGEST_GRAM."""
    rows = []
    for t, template in enumerate(templates):
        data = np.frombuffer(template.text.encode(), np.uint8)
        hashes, _ = license_words(data, np.array([0, len(data)]))
        grams = words.rolling(hashes, min(len(hashes), LONGEST_GRAM)).view(np.int64)
        rows += [(int(g), t, p) for p, g in enumerate(grams)]
    return rows


def _paragraphs(text: str) -> list[str]:
    """Paragraphs of at least LEAST_WORDS words, with everything between words as one space."""
    found = (" ".join(re.sub(r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]", " ", p).lower().split()) for p in re.split(r"\n\s*\n", text))
    return [p for p in found if p.count(" ") >= LEAST_WORDS - 1]


def _word_runs(text: str) -> set[tuple[str, ...]]:
    parts = text.split()
    return {tuple(parts[k : k + LONGEST_GRAM]) for k in range(len(parts) - LONGEST_GRAM + 1)}


@cache
def notices(cover: float = 0.6) -> tuple[Template, ...]:
    """The names of public licenses, and every paragraph of their published texts.

    A paragraph needs ``cover``, so an edited or partial copy of a license is found too. Licenses
    borrow from each other: a paragraph that another license could cover tells nothing and is left out.
    A license that names another one, as the LGPL does the GPL, mentions both.
    """
    texts = set()
    for file in files(__package__).joinpath(TEXTS).iterdir():
        label = file.name.removesuffix(".txt").partition("_")[0]
        texts.update((label, paragraph) for paragraph in _paragraphs(file.read_text("utf-8")))
    ordered = sorted(texts)
    holders = defaultdict(list)
    for k, (_, text) in enumerate(ordered):
        for run in _word_runs(text):
            holders[run].append(k)
    found = [Template(label, name) for label, names in NAMES.items() for name in names]
    for label, text in ordered:
        own = _word_runs(text)
        shared = Counter(k for run in own for k in holders[run] if ordered[k][0] != label)
        if max(shared.values(), default=0) < cover * len(own):
            found.append(Template(label, text, cover))
    return tuple(found)


def _document_grams(wanted: np.ndarray, widths: Sequence[int]):
    """Each text's word count, and its k-grams that occur in a template, with their positions.

    The templates' hashes are few and fixed. Testing for them here is the first half of the join:
    k-grams that no template has would not survive it. Texts with equal hits have equal keys; a text
    without hits has a key of its own, so that such texts spread over all tasks of a join.
    """
    kinds = pa.list_(pa.struct([("gram", pa.int64()), ("place", pa.int32())]))

    def found(texts: pa.Array) -> pa.Array:
        counts, keys, grams = [np.zeros(0, np.int64)], [], []
        for _, data, offsets in words.text_slices(texts):
            hashes, bounds = license_words(data, offsets)
            counts.append(np.diff(bounds))
            hits = []
            for width in widths:
                rolled = words.rolling(hashes, width).view(np.int64)
                near = np.minimum(np.searchsorted(wanted, rolled), len(wanted) - 1)
                at = np.flatnonzero(wanted[near] == rolled)
                owner = np.searchsorted(bounds, at, side="right") - 1
                inside = at + width <= bounds[owner + 1]
                hits.append((owner[inside], at[inside] - bounds[owner[inside]], rolled[at[inside]]))
            owner, place, gram = (np.concatenate(c) for c in zip(*hits))
            order = np.argsort(owner, kind="stable")
            owner, place, gram = owner[order], place[order], gram[order]
            cuts = np.searchsorted(owner, np.arange(len(bounds)))
            for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                grams.append([{"gram": g, "place": p} for g, p in zip(gram[a:b].tolist(), place[a:b].tolist())])
                named = gram[a:b].tobytes() + place[a:b].tobytes() if b > a else data[offsets[k] : offsets[k + 1]]
                keys.append(hashlib.blake2b(named, digest_size=16).digest())
        columns = [pa.array(np.concatenate(counts), pa.int64()), pa.array(keys, pa.binary()), pa.array(grams, kinds)]
        return pa.StructArray.from_arrays(columns, ["n_words", "key", "grams"])

    return F.arrow_udf(found, "n_words long, key binary, grams array<struct<gram:long,place:int>>")


def scan_licenses(spark: SparkSession, docs: DataFrame, templates: Sequence[Template], text_col: str = "text", slack: int = 2) -> DataFrame:
    """Add ``n_words`` and ``licenses``: spans of templates, in the order of their start.

    A span has ``first`` (its first word, from 0), ``last`` (where its last k-gram starts),
    ``template`` (an index), ``label`` and ``score``, the share of the template's k-grams found.
    Diagonals up to ``slack`` apart merge, except for templates that must be covered in full.
    NULL and empty texts have no words and no spans. Every input row, repeated ones too, comes
    back once. An empty table gives no rows.
    """
    rows = template_grams(templates)
    wanted = np.unique(np.array([r[0] for r in rows], np.int64))
    size = Counter(r[1] for r in rows)
    widths = sorted({min(LONGEST_GRAM, len(t.text.split())) for t in templates})
    places = spark.createDataFrame(
        [(g, t, p, templates[t].label, templates[t].cover, size[t], slack if templates[t].cover < 1 else 0) for g, t, p in rows],
        "gram long, template int, position int, label string, cover double, grams int, slack int",
    )
    scan = _document_grams(wanted, widths)(F.col(text_col).cast("string"))
    hits = docs.select(scan.alias("scan")).filter("size(scan.grams) > 0").select("scan.key", "scan.grams").dropDuplicates(["key"])
    facts = ["label", "cover", "grams", "slack"]
    votes = (
        hits.select("key", F.inline("grams"))
        .join(F.broadcast(places), "gram")
        .groupBy("key", "template", (F.col("place") - F.col("position")).alias("diagonal"), *facts)
        .agg(F.collect_set("position").alias("positions"), F.min("place").alias("first"), F.max("place").alias("last"))
    )
    order = Window.partitionBy("key", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > F.col("slack"), F.lit(True))
    spans = (
        votes.withColumn("apart", apart.cast("int"))
        .withColumn("run", F.sum("apart").over(order))
        .groupBy("key", "template", "run", "label", "cover", "grams")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.size(F.array_distinct(F.flatten(F.collect_list("positions")))).alias("covered"))
        .withColumn("score", F.col("covered") / F.col("grams"))
        .filter("score >= cover")
        .groupBy("key")
        .agg(F.array_sort(F.collect_list(F.struct("first", "last", "template", "label", "score"))).alias("licenses"))
    )
    scanned = docs.select(F.struct("*").alias("row"), scan.alias("scan"))
    none = F.array().cast("array<struct<first:int,last:int,template:int,label:string,score:double>>")
    return scanned.join(spans, scanned["scan.key"] == spans["key"], "left").select("row.*", "scan.n_words", F.coalesce("licenses", none).alias("licenses"))
