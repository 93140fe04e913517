"""The run-summary ledger: scanning JSON writes, resolving current entries, reporting.

A ledger is a table of writes ``(host, written_at, doc)``, where ``doc`` is the JSON
text of one summary object or an array of them. Writes are only ever appended; the
current state is resolved on read (the latest write of a run wins), so an upsert never
rewrites a table while it is being read, and applying the same writes twice changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

ENTRY_SCHEMA = StructType(
    [
        StructField("run_id", StringType()),
        StructField("timestamp", StringType()),
        StructField("source_file", StringType()),
        StructField(
            "layers",
            StructType(
                [
                    StructField("bronze", StructType([StructField("rows_in", LongType()), StructField("rows_out", LongType())])),
                    StructField(
                        "silver",
                        StructType(
                            [
                                StructField("rows_in", LongType()),
                                StructField("rows_valid", LongType()),
                                StructField("rows_quarantined", LongType()),
                            ]
                        ),
                    ),
                    StructField("gold", MapType(StringType(), LongType())),
                ]
            ),
        ),
        StructField("status", StringType()),
        StructField("elapsed_seconds", DoubleType()),
    ]
)

GOLD_TYPE = ArrayType(StructType([StructField("dataset", StringType()), StructField("rows", LongType())]))

ENTRY_COLUMNS = (
    "host",
    "run_id",
    "written_at",
    "timestamp",
    "source_file",
    "status",
    "elapsed_seconds",
    "bronze_rows_in",
    "bronze_rows_out",
    "silver_rows_in",
    "silver_rows_valid",
    "silver_rows_quarantined",
    "gold",
)


def gold_pairs(gold_map: Column) -> Column:
    """A map of report -> rows as an array of (dataset, rows) in document order."""
    return F.transform(
        F.map_entries(gold_map), lambda e: F.struct(e["key"].alias("dataset"), e["value"].alias("rows"))
    )


def parse_entries(writes: DataFrame, doc_col: str = "doc") -> DataFrame:
    """One row per summary object in each write, with its array position ``_pos``.

    A doc that is not valid JSON yields no rows, and neither do elements of an array that
    are not objects; the rest of the job goes on. Columns:
    the write's other columns, ``_pos``, ``_has_bronze``, ``_has_silver`` and the
    flattened entry columns.
    """
    doc = F.col(doc_col)
    text = F.regexp_replace(doc, r"^\s+", "")
    # As the only element of an array and as the only value of an object: more text behind the value fails one of the two.
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    is_valid = alone & (F.size(F.json_object_keys(F.concat(F.lit('{"value":'), text, F.lit("}")))) == 1)
    objects = (
        F.when(is_valid & text.startswith("["), F.from_json(text, ArrayType(StringType())))
        .when(is_valid & text.startswith("{"), F.array(text))
    )
    entries = F.transform(F.filter(objects, lambda o: F.coalesce(o.startswith("{"), F.lit(False))), lambda o: F.from_json(o, ENTRY_SCHEMA))
    keep = [c for c in writes.columns if c != doc_col]
    exploded = writes.select(*keep, F.posexplode_outer(entries).alias("_pos", "_e")).filter(F.col("_e").isNotNull())
    e = F.col("_e")
    return exploded.select(
        *keep,
        F.col("_pos"),
        e["run_id"].alias("run_id"),
        e["timestamp"].alias("timestamp"),
        e["source_file"].alias("source_file"),
        e["status"].alias("status"),
        e["elapsed_seconds"].alias("elapsed_seconds"),
        e["layers"]["bronze"].isNotNull().alias("_has_bronze"),
        e["layers"]["silver"].isNotNull().alias("_has_silver"),
        e["layers"]["bronze"]["rows_in"].alias("bronze_rows_in"),
        e["layers"]["bronze"]["rows_out"].alias("bronze_rows_out"),
        e["layers"]["silver"]["rows_in"].alias("silver_rows_in"),
        e["layers"]["silver"]["rows_valid"].alias("silver_rows_valid"),
        e["layers"]["silver"]["rows_quarantined"].alias("silver_rows_quarantined"),
        F.when(e["layers"]["gold"].isNotNull(), gold_pairs(e["layers"]["gold"])).alias("gold"),
    )


def scan(writes: DataFrame) -> DataFrame:
    """Typed ledger entries, repeated writes included, in the public column order."""
    return parse_entries(writes).select(*ENTRY_COLUMNS)


def _winner(entries: DataFrame, keys: list[Column | str], order: list[str]) -> DataFrame:
    """Per key, the entry that sorts last by ``order`` (map-side combined ``max``)."""
    key_names = [k if isinstance(k, str) else None for k in keys]
    rest = [c for c in entries.columns if c not in order and c not in key_names]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    out = entries.groupBy(*keys).agg(F.max(packed).alias("_w"))
    return out.select(*[c for c in out.columns if c != "_w"], "_w.*")


def current(entries: DataFrame) -> DataFrame:
    """Per (host, run_id), the latest written entry; within a write the later position.

    The winner replaces the whole entry: nothing is merged from older versions. Entries
    without a run id are left out.
    """
    return _winner(entries.filter(F.col("run_id").isNotNull()), ["host", "run_id"], ["written_at", "_pos"])


def short_id(col: str = "run_id") -> Column:
    return F.substring(F.col(col), 1, 8)


def best_by_short_id(entries: DataFrame) -> DataFrame:
    """Per (host, first 8 characters of run_id), the last entry: the one a run matches."""
    keyed = entries.filter(F.col("run_id").isNotNull()).withColumn("_short", short_id())
    return _winner(keyed, ["host", "_short"], ["written_at", "_pos"])


def lookup(runs: DataFrame, entries: DataFrame) -> DataFrame:
    """Attach to each run (host, run_id, status) its matching ledger entry, if any."""
    best = best_by_short_id(entries).select(
        "host",
        F.col("_short").alias("run_id"),
        F.col("run_id").alias("summary_run_id"),
        F.col("status").alias("summary_status"),
        "source_file",
        "elapsed_seconds",
    )
    return runs.select("host", "run_id", "status").join(best, ["host", "run_id"], "left")


def drop_first(text: Column, token: str) -> Column:
    """``text`` with the first occurrence of ``token`` removed."""
    at = F.instr(text, token)
    after = F.substr(text, at + F.lit(len(token)))
    return F.when(at > 0, F.concat(F.substring_index(text, token, 1), after)).otherwise(text)


def gold_label(name: Column) -> Column:
    """Report name without its first ``gold_``, underscores as spaces."""
    return F.replace(drop_first(name, "gold_"), F.lit("_"), F.lit(" "))


def report(entries_now: DataFrame) -> DataFrame:
    """Per current entry: bronze and silver counts and one row per Gold report."""
    base = entries_now.select(
        "host",
        "run_id",
        "_has_bronze",
        "_has_silver",
        "bronze_rows_in",
        "bronze_rows_out",
        "silver_rows_in",
        "silver_rows_valid",
        "silver_rows_quarantined",
        "gold",
    )

    def items(section: str, cond: Column, pairs: list[tuple[str, Column]]) -> DataFrame:
        return base.filter(cond).select(
            "host",
            "run_id",
            F.lit(section).alias("section"),
            F.inline(F.array(*[F.struct(F.lit(k).alias("item"), v.cast("bigint").alias("value")) for k, v in pairs])),
        )

    bronze = items("bronze", F.col("_has_bronze"), [("rows_in", F.col("bronze_rows_in")), ("rows_out", F.col("bronze_rows_out"))])
    silver = items(
        "silver",
        F.col("_has_silver"),
        [
            ("rows_in", F.col("silver_rows_in")),
            ("rows_valid", F.col("silver_rows_valid")),
            ("rows_quarantined", F.coalesce(F.col("silver_rows_quarantined"), F.lit(0))),
        ],
    )
    gold_rows = base.filter(F.col("gold").isNotNull()).select("host", "run_id", F.inline("gold"))
    gold = gold_rows.select(
        "host",
        "run_id",
        F.lit("gold").alias("section"),
        gold_label(F.col("dataset")).alias("item"),
        F.col("rows").cast("bigint").alias("value"),
    )
    return bronze.unionByName(silver).unionByName(gold)


def gaps(runs: DataFrame, entries_now: DataFrame, placeholders: tuple[str, ...] = ("no-id", "--------")) -> DataFrame:
    """Runs that logged but left no current summary, and current summaries with no logs."""
    keyed = entries_now.select("host", F.col("run_id").alias("full_id"), short_id().alias("run_id"))
    log_only = (
        runs.filter(~F.col("run_id").isin(*placeholders))
        .select("host", "run_id")
        .join(keyed.select("host", "run_id"), ["host", "run_id"], "left_anti")
        .select(F.lit("log_only").alias("kind"), "host", "run_id")
    )
    summary_only = keyed.join(runs.select("host", "run_id"), ["host", "run_id"], "left_anti").select(
        F.lit("summary_only").alias("kind"), "host", F.col("full_id").alias("run_id")
    )
    return log_only.unionByName(summary_only)


def row_flow(entries_now: DataFrame) -> DataFrame:
    """How each run's Silver input split into valid, quarantined and deduplicated rows."""
    q = F.coalesce(F.col("silver_rows_quarantined"), F.lit(0))
    dedup = F.col("silver_rows_in") - F.col("silver_rows_valid") - q
    return entries_now.filter(F.col("_has_silver")).select(
        "host",
        "run_id",
        F.col("silver_rows_in").alias("rows_in"),
        F.col("silver_rows_valid").alias("rows_valid"),
        q.cast("bigint").alias("rows_quarantined"),
        dedup.cast("bigint").alias("rows_deduplicated"),
        F.try_divide(dedup.cast("double"), F.col("silver_rows_in").cast("double")).alias("dedup_share"),
    )
