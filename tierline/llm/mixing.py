"""Mix the sources of a corpus to target weights by repeating or thinning their documents.

Sizes are summed per source, a target is derived for each source, and a document is emitted
floor(rate) times plus once more with a probability equal to the rate's fraction, where rate is
its source's target over its source's size. The extra copy is drawn from a hash of the seed and
the document's id, so reruns agree and no state is shared between tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tierline.llm.components import stored
from tierline.llm.words import count_words


@F.arrow_udf(LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """Words per text: runs of characters other than ASCII white space."""
    return pa.array(count_words(texts), pa.int64())


def source_targets(sizes: DataFrame, weights: Sequence[float], max_rate: float) -> DataFrame:
    """Split the total size over the sources by weight, none above ``max_rate`` times its size.

    ``sizes`` has ``source`` and ``source_size``. Sources in code-point order, NULL last, take the
    weights in turn. What a source cannot take goes to the others by weight: with the sources in
    order of limit over weight, those that reach their limit come first, and one level per unit of
    weight serves the rest. The table has one short row per source.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(turn - 1, F.lit(len(weights))) + 1).cast("int"))
    by_fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = by_fill.rowsBetween(Window.unboundedPreceding, -1), by_fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        sizes.withColumns({"weight": weight, "most": F.col("source_size") * F.lit(float(max_rate))})
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("level", (F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
        .withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
        .withColumn("common", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
        .select("source", "source_size", F.when(F.col("full"), F.col("most")).otherwise(F.col("common") * F.col("weight")).alias("target"))
    )


def planned_copies(
    spark: SparkSession,
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    max_rate: float = 3.0,
    seed: int = 17,
) -> DataFrame:
    """Every input row with what the mix does to it.

    Adds to the columns of ``docs`` the struct ``mix``: ``size`` (words; 0 for NULL text),
    ``source_size``, ``target`` (words the mix takes from the source) and ``copies``. Repeated rows
    have equal ids and so equal copies. A source without words has the target 0, and its documents
    are not taken. An empty table gives no rows. The targets are a stored table with one row per
    source, so that the planner knows its size when it picks the join.
    """
    size = word_count(F.col(text_col).cast("string"))
    sizes = docs.select(F.col(source_col).alias("source"), size.alias("size")).groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(spark, source_targets(sizes, weights, max_rate), "mix-targets")
    targets = targets.select(F.struct("source", "source_size", "target").alias("mix_source"))
    rate = F.when(F.col("mix_source.source_size") > 0, F.col("mix_source.target") / F.col("mix_source.source_size")).otherwise(F.lit(0.0))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    mix = F.struct(size.alias("size"), "mix_source.source_size", "mix_source.target", copies.alias("copies"))
    return docs.join(targets, F.col(source_col).eqNullSafe(F.col("mix_source.source")), "left").withColumn("mix", mix).drop("mix_source")


def mixed(planned: DataFrame) -> DataFrame:
    """The mixed corpus: each row of :func:`planned_copies` as often as planned, without ``mix``."""
    taken = planned.filter("mix.copies > 0")
    return taken.withColumn("mix", F.explode(F.sequence(F.lit(1), F.col("mix.copies").cast("int")))).drop("mix")
