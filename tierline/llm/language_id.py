"""Identify languages by compression: the language whose sample text shortens a text most.

Each language has a raw-content zstandard dictionary, cut from texts of that language. A text is
compressed with each dictionary in turn, and the smallest result names the language. Letter case
says nothing about the language, so both sides are lower-cased. When the
runner-up is nearly as small, the text is like no language in particular and may be rejected.
"""

from __future__ import annotations


import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
SEGMENT = 1 << 14


def sample_dictionaries(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", samples: int = 200, excerpt: int = 600) -> dict[str, bytes]:
    """Sample text per language: excerpts of at most ``samples`` different labelled texts each.

    The texts are picked by their hash, so the choice does not depend on order or partitions. Only
    hashes are ranked, first within groups of each language, so that a common language is not ranked
    in one task; the excerpts are fetched afterwards. Rows without a label or text are left
    out. The result is bounded by samples x excerpt characters per language.
    """
    known = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter("lang is not null and text != ''")
    keyed = known.withColumn("pick", F.xxhash64("text"))
    picks = keyed.select("lang", "pick").distinct()
    for group in (["lang", F.pmod("pick", F.lit(16))], ["lang"]):
        order = Window.partitionBy(*group).orderBy("pick")
        picks = picks.withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= samples).drop("nth")
    texts = keyed.join(F.broadcast(picks.select("lang", "pick")), ["lang", "pick"]).groupBy("lang", "pick").agg(F.min(F.left("text", F.lit(excerpt))).alias("text"))
    found: dict[str, list[str]] = {}
    for row in texts.orderBy("lang", "pick").collect():
        found.setdefault(row["lang"], []).append(row["text"])
    return {lang: "\n".join(parts).lower().encode() for lang, parts in found.items()}


class Classifier:
    """Compares the compressed sizes of a text under all dictionaries."""

    def __init__(self, dictionaries: dict[str, bytes], level: int = 6):
        self.languages = sorted(dictionaries)
        self.compressors = []
        for lang in self.languages:
            sample = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            sample.precompute_compress(level=level)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=sample, write_content_size=False, write_dict_id=False))

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, margin): by how much the best size undercuts the second, as a share of it."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        data = text.lower().encode()
        parts = [data[k : k + SEGMENT] for k in range(0, len(data), SEGMENT)]
        sizes = [sum(len(c.compress(part)) for part in parts) for c in self.compressors]
        best = min(range(len(sizes)), key=sizes.__getitem__)
        others = [s for k, s in enumerate(sizes) if k != best] or [len(data) + sizes[best]]
        return self.languages[best], (min(others) - sizes[best]) / min(others)


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text", least_margin: float = 0.001) -> DataFrame:
    """Add ``language``: struct of ``lang``, ``score`` (0 to 1) and ``accepted``.

    A text that is NULL, empty or without a letter is ``und`` with score 0, and not accepted; so is
    every text when nothing was learned. ``accepted`` is false where the margin is narrower than
    ``least_margin``. All other columns and all rows, repeated ones too, stay.
    """
    ready: list[Classifier] = []

    def run(texts: pa.Array) -> pa.Array:
        if not ready:
            ready.append(Classifier(dictionaries))
        found = [ready[0].predict(text.as_py()) for text in texts]
        langs, margins = [f[0] for f in found], [f[1] for f in found]
        accepted = [lang != UNDETERMINED and margin >= least_margin for lang, margin in found]
        columns = [pa.array(langs, pa.string()), pa.array(margins, pa.float64()), pa.array(accepted, pa.bool_())]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "accepted"])

    return docs.withColumn("language", F.arrow_udf(run, "lang string, score double, accepted boolean")(F.col(text_col).cast("string")))
