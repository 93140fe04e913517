"""Versioned state tables for ``foreachBatch`` jobs.

Each micro-batch reads the state committed by the latest earlier batch and writes a new
version under its own batch id, then records a commit marker. A batch that is run again
after a failure (Structured Streaming retries it with the same id) reads the same
earlier version and overwrites its own output, so every batch counts exactly once.

Three kinds of tables share the commits. A small table is written whole for each version. A table of
keyed rows stores what each batch changed (``change``, ``current``). A large table that is often read
lies in parts by hash of its key, and a version replaces only the parts it touches (``HashedTable``).
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tierline.operators import quality
from tierline.sources import storage


def _version(batch_id: int) -> str:
    return f"v={batch_id:012d}"


class VersionedState:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def committed(self) -> list[int]:
        names = storage.list_names(self.spark, f"{self.root}/_commits")
        return sorted(int(n) for n in names if n.isdigit())

    def latest_before(self, batch_id: int) -> int | None:
        earlier = [b for b in self.committed() if b < batch_id]
        return earlier[-1] if earlier else None

    def latest(self) -> int | None:
        done = self.committed()
        return done[-1] if done else None

    def path(self, table: str, batch_id: int) -> str:
        return f"{self.root}/{table}/{_version(batch_id)}"

    def read(self, table: str, batch_id: int | None) -> DataFrame | None:
        if batch_id is None:
            return None
        return self.spark.read.parquet(self.path(table, batch_id))

    def write(self, table: str, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(table, batch_id))

    def append_path(self, table: str, batch_id: int) -> str:
        return f"{self.root}/{table}/batch={batch_id:012d}"

    def read_appended(self, table: str, schema) -> DataFrame:
        """All committed batches of an append-only table; a batch that is not committed is the newest."""
        latest = self.latest()
        if latest is None:
            return self.spark.createDataFrame([], schema)
        with_batch = StructType(list(schema.fields) + [StructField("batch", LongType())])
        df = self.spark.read.schema(with_batch).parquet(f"{self.root}/{table}")
        return df.filter(F.col("batch") <= latest).drop("batch")

    def change(self, table: str, batch_id: int, rows: DataFrame, keys: Sequence[str]) -> None:
        """Store the new rows of the keys that a batch touched, one row per key.

        The n-th batch also takes in the changes of the batches before it, as many as the largest power
        of two that divides n, less one. So every other batch writes only its own rows, a row is written
        again about log2(n) times in all, and a reader opens about log2(n) folders.
        """
        n = len([b for b in self.committed() if b < batch_id]) + 1
        rows = rows.withColumn("_change", F.lit(n))
        if earlier := self._change_folders(table, n - 1, n - (n & -n)):
            rows = quality.keep_latest(rows.unionByName(self.spark.read.parquet(*earlier)), keys, ["_change"])
        rows.write.mode("overwrite").parquet(self._change_folder(table, n))

    def current(self, table: str, batch_id: int | None, keys: Sequence[str]) -> DataFrame | None:
        """The newest row of every key as of a batch; None before the first."""
        if batch_id is None:
            return None
        folders = self._change_folders(table, len([b for b in self.committed() if b <= batch_id]), 0)
        return quality.keep_latest(self.spark.read.parquet(*folders), keys, ["_change"]).drop("_change")

    def _change_folder(self, table: str, n: int) -> str:
        return f"{self.root}/{table}/n={n:012d}"

    def _change_folders(self, table: str, n: int, after: int) -> list[str]:
        """Folders that together hold the changes of the batches after ``after`` up to the n-th."""
        found = []
        while n > after:
            found.append(self._change_folder(table, n))
            n -= n & -n
        return found

    def commit(self, batch_id: int) -> None:
        storage.write_text(self.spark, f"{self.root}/_commits/{batch_id}", "")


def matching(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows whose keys occur in ``wanted``; NULL matches NULL."""
    names = wanted.select(*[F.col(k).alias(f"_wanted_{k}") for k in keys]).distinct()
    return rows.join(names, reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_wanted_{k}")) for k in keys]), "left_semi")


class HashedTable:
    """A table in parts by hash of its key, of which each version replaces only some parts.

    A small file beside the parts lists, for each version, where every part was last written. Parts
    that were replaced stay on disk for readers of earlier versions.
    """

    def __init__(self, state: VersionedState, name: str, key: str, schema: StructType, parts: int):
        self.state, self.name, self.key, self.schema, self.parts = state, name, key, schema, parts

    def part(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")

    def homes(self, version: int | None) -> dict[int, int]:
        """The version that last wrote each part that has rows."""
        text = None if version is None else storage.read_text(self.state.spark, f"{self.state.root}/{self.name}/parts-{version}")
        return {int(part): home for part, home in json.loads(text or "{}").items()}

    def read(self, version: int | None, only: Collection[int] | None = None) -> DataFrame:
        """The table as of a version, or some of its parts."""
        homes = {part: home for part, home in self.homes(version).items() if only is None or part in only}
        if not homes:
            return self.state.spark.createDataFrame([], self.schema)
        return self.state.spark.read.schema(self.schema).parquet(*[f"{self.state.path(self.name, home)}/part={part}" for part, home in sorted(homes.items())])

    def replace(self, version: int, before: int | None, rows: DataFrame, parts: Collection[int]) -> None:
        """Write ``rows``, the whole new content of ``parts``; other parts stay as they were ``before``."""
        path = self.state.path(self.name, version)
        placed = rows.select(*self.schema.names, self.part().alias("part"))
        placed.hint("rebalance", F.col("part")).write.mode("overwrite").partitionBy("part").parquet(path)
        written = [int(name.removeprefix("part=")) for name in storage.list_names(self.state.spark, path) if name.startswith("part=")]
        homes = {part: home for part, home in self.homes(before).items() if part not in parts} | dict.fromkeys(written, version)
        storage.write_text(self.state.spark, f"{self.state.root}/{self.name}/parts-{version}", json.dumps(homes))
