"""A trie of conversations: which openings are shared, by whom, and what sharing them would save.

A node is a distinct sequence of first turns. The trie is built by cutting the sequences at half
depth, again and again, for all parts at once:

* Going up, every two neighbouring parts of a conversation join; their names join to the name of
  the longer part.
* Going down, each part is cut in the middle. What lies before the cut gets a name, under which the
  lower part goes on as a trie of its own, next to the upper one.
* Totals of the lower parts are then grafted on the upper ones by the same two passes.

So the number of steps is the logarithm of the longest conversation, and no step gathers a
conversation, or the conversations behind a node, in one place. Names are 128-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.llm.components import stored
from tierline.llm.mixing import word_count

_CHUNK_BYTES = 1 << 20


def numbered(spark: SparkSession, rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """Add ``at``, each row's place in its group from 0, without gathering a group.

    Rows are sorted across tasks; a place counts the group's rows in earlier tasks and in its own.
    """
    keys = [F.col(group).asc_nulls_first(), *order]
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_place", F.monotonically_increasing_id())
    placed = stored(spark, placed, "placed").withColumn("_task", F.shiftright("_place", 33))
    parts = placed.groupBy(group, "_task").agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(F.col(group).alias("_group"), F.col("_task").alias("_part"), (before - F.col("_first")).alias("_shift"))
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_task") == F.col("_part"))
    return placed.join(parts, same).select(*rows.columns, (F.col("_place") + F.col("_shift")).alias("at"))


def _joined_halves(spark: SparkSession, rows: DataFrame, combine: Callable[[Column, Column], Column]) -> list[DataFrame]:
    """Going up: for each depth of recursion, the parts with the values of their upper and lower half.

    ``rows`` has ``conv_id``, ``at`` and ``value``. The last table has one part per conversation.
    """
    halves, longest = [], rows.agg(F.max("at")).first()[0] or 0
    for _ in range(longest.bit_length()):
        side = [F.max(F.when(F.col("at") % 2 == k, F.col("value"))).alias(name) for k, name in enumerate(("upper", "lower"))]
        joined = rows.groupBy("conv_id", F.shiftright("at", 1).alias("part")).agg(*side)
        halves.append(stored(spark, joined.select("conv_id", F.col("part").alias("at"), "upper", "lower"), "halves"))
        rows = halves[-1].withColumn("value", combine(F.col("upper"), F.col("lower")))
    return halves


def _cut(conversations: DataFrame, start: Column, halves: list[DataFrame], to_upper: Callable[..., Column], to_lower: Callable[..., Column]) -> DataFrame:
    """Going down: cut every part in the middle and hand a value on to both halves.

    Returns ``conv_id``, ``at`` and the value that reached the place, as ``given``.
    """
    parts = conversations.select("conv_id", F.lit(0).cast("long").alias("at"), start.alias("given"))
    for half in reversed(halves):
        both = parts.join(half, ["conv_id", "at"])
        sides = [F.struct((F.col("at") * 2 + k).alias("at"), give(F.col("given"), F.col("upper"), F.col("lower")).alias("given")) for k, give in enumerate((to_upper, to_lower))]
        cut = F.when(F.col("lower").isNull(), F.array(sides[0])).otherwise(F.array(*sides))
        parts = both.select("conv_id", F.explode(cut).alias("side")).select("conv_id", "side.*")
    return parts


def _hash(*parts: Column) -> Column:
    return F.unhex(F.md5(F.concat(*parts)))


def id_list_digests(ids: DataFrame) -> DataFrame:
    """SHA-256 of each ``name``'s ids in ascending order, comma-joined: ``name``, ``digest``.

    Ids are joined to long pieces where they lie in order. Only pieces meet in a name's task, and
    they pass through it one by one.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, first, held, size = None, None, [], 0
        for batch in batches:
            for key, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if held and (key != name or size >= _CHUNK_BYTES):
                    yield piece(name, first, held)
                    held, size = [], 0
                if not held:
                    name, first = key, conv_id
                held.append(str(conv_id))
                size += len(held[-1]) + 1
        if held:
            yield piece(name, first, held)

    def piece(name: bytes, first: int, held: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"name": [name], "first": [first], "ids": [",".join(held)]})

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, digest = None, None
        for batch in batches:
            for key, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if key == name:
                    digest.update(b",")
                elif digest:
                    yield pa.RecordBatch.from_pydict({"name": [name], "digest": [digest.hexdigest()]})
                if key != name:
                    name, digest = key, hashlib.sha256()
                digest.update(ids.encode())
        if digest:
            yield pa.RecordBatch.from_pydict({"name": [name], "digest": [digest.hexdigest()]})

    in_order = ids.select("name", "conv_id").repartitionByRange("name", "conv_id").sortWithinPartitions("name", "conv_id")
    joined = in_order.mapInArrow(pieces, "name binary, first long, ids string")
    return joined.repartition("name").sortWithinPartitions("name", "first").mapInArrow(digests, "name binary, digest string")


def conversation_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one at depth 0.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; further columns are left out. Turns
    follow each other by ``turn``, NULL first; those with the same number, in an order given by their
    content alone. NULL role or text counts as empty. ``conversations`` may list ids (``conv_id``) that
    have no turns. Turns without an id belong to no conversation. Without conversations, no rows.

    A node is known by its depth and ``conv_id``, the smallest of its conversations. ``saved_tokens``
    sums, over the node and all below it, the words of a node's last turn for every conversation
    after the first. ``ends_sha256`` is a digest of the ids of the conversations that end there.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.col("turn"),
        _hash(F.length(role).cast("string"), F.lit(":"), role, text).alias("value"),
        word_count(text).alias("words"),
    )
    steps = numbered(spark, content, "conv_id", [F.col("turn").asc_nulls_first(), F.col("value")]).select("conv_id", "at", "value", "words")
    lengths = steps.groupBy("conv_id").agg(F.count("*").alias("at"))
    if conversations is not None:
        listed = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long"), F.lit(0).cast("long").alias("at"))
        lengths = lengths.unionByName(listed).groupBy("conv_id").agg(F.max("at").alias("at"))
    ends = lengths.withColumns({"value": F.lit(b""), "words": F.lit(None).cast("long")})
    steps = stored(spark, steps.unionByName(ends), "turns")
    members = steps.filter("words is null").select("conv_id")

    halves = _joined_halves(spark, steps.select("conv_id", "at", "value"), lambda upper, lower: _hash(upper, F.coalesce(lower, F.lit(b""))))
    names = _cut(members, F.lit(b""), halves, lambda given, upper, lower: given, lambda given, upper, lower: _hash(given, upper))
    named = stored(spark, names.join(steps.drop("value"), ["conv_id", "at"]).withColumnRenamed("given", "name"), "prefixes")
    above = named.select("conv_id", (F.col("at") + 1).alias("at"), F.col("name").alias("parent"), F.col("words").alias("last_words"))
    path = named.select("conv_id", "at", "name", F.col("words").isNull().alias("ends")).join(above, ["conv_id", "at"], "left")
    path = stored(spark, path, "paths")

    # Each node's own share is laid on the path of its smallest conversation, summed from below, and
    # added up over all conversations that pass the node.
    owned = path.groupBy("at", "name").agg(
        F.min("conv_id").alias("conv_id"),
        ((F.count("*") - 1) * F.coalesce(F.max("last_words"), F.lit(0))).alias("saved"),
        F.min("ends").cast("long").alias("leaf"),
    )
    nothing = F.lit(0).cast("long")
    shares = path.select("conv_id", "at").join(owned.drop("name"), ["conv_id", "at"], "left")
    shares = stored(spark, shares.select("conv_id", "at", F.struct(*[F.coalesce(c, nothing).alias(c) for c in ("saved", "leaf")]).alias("value")), "shares")

    def total(a: Column, b: Column) -> Column:
        return F.struct(*[(a[c] + F.coalesce(b[c], nothing)).alias(c) for c in ("saved", "leaf")])

    grafts = _cut(
        members,
        F.struct(nothing.alias("saved"), nothing.alias("leaf")),
        _joined_halves(spark, shares, total),
        lambda given, upper, lower: total(given, lower),
        lambda given, upper, lower: given,
    )
    below = grafts.join(shares, ["conv_id", "at"]).select("conv_id", "at", total(F.col("value"), F.col("given")).alias("total"))
    nodes = stored(
        spark,
        path.join(below, ["conv_id", "at"])
        .groupBy("at", "name")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.max("parent").alias("parent"),
            F.count("*").alias("n_convs"),
            F.sum("total.leaf").alias("n_leaves"),
            F.sum("total.saved").alias("saved_tokens"),
        ),
        "nodes",
    )
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(children, "name", "left").join(id_list_digests(path.filter("ends")), "name", "left").join(parents, "parent", "left")
    return found.select(
        "conv_id",
        F.col("at").alias("depth"),
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", nothing).alias("n_children"),
        "n_leaves",
        "saved_tokens",
        F.coalesce("digest", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
