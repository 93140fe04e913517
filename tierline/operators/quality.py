"""Rule-based validation with quarantine, and keep-latest deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.rules import InRange, OneOf, Rule

FLAG = "_is_quarantined"
REASON = "_quarantine_reason"
BLOCK_ROWS = 2048


def reason_expr(rules: Sequence[Rule], sep: str = "; ") -> Column:
    """Failure reasons in rule order, joined by ``sep``; ``''`` (never NULL) when all pass."""
    return F.concat_ws(sep, *[F.when(r.fails(), F.lit(r.reason)) for r in rules])


def validate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``_is_quarantined`` and ``_quarantine_reason``; no row is dropped."""
    return df.withColumn(REASON, reason_expr(rules)).withColumn(FLAG, F.col(REASON) != F.lit("")).select(
        *df.columns, FLAG, REASON
    )


def failing_columns(rules: Sequence[Rule]) -> Column:
    """Array of the columns whose rule fails, in rule order; empty when none fail."""
    return F.array_compact(F.array(*[F.when(r.fails(), F.lit(r.column)) for r in rules]))


def range_rules(rules: Sequence[Rule]) -> list[Rule]:
    return [r for r in rules if isinstance(r, InRange)]


def set_rules(rules: Sequence[Rule]) -> list[Rule]:
    return [r for r in rules if isinstance(r, OneOf)]


def split(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows without the two flag columns, and quarantined rows with them."""
    valid = flagged.filter(~F.col(FLAG)).drop(FLAG, REASON)
    quarantine = flagged.filter(F.col(FLAG))
    return valid, quarantine


def keep_latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key, the greatest by ``order_by``; all NULL keys form one group.

    Spark keeps only the first row of each key in a task before it shuffles, so a key that
    holds a large share of all rows - a shared kiosk id, say - never lands whole in one task.
    Columns that nobody reads later are pruned.
    """
    latest = Window.partitionBy(*keys).orderBy(*[F.desc(c) for c in order_by])
    return df.withColumn("_nth", F.row_number().over(latest)).filter("_nth = 1").drop("_nth")


def keep_latest_ids(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """The keys with the order columns of their surviving row (a narrow keep-latest)."""
    return keep_latest(df.select(*keys, *order_by), keys, order_by)


def placed(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Columns of a table read from Parquet files, with the file and number of each row."""
    return table.select(*columns, F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def rows_at(table: DataFrame, places: DataFrame) -> DataFrame:
    """The rows of a Parquet table at the given places: shuffled once, evenly, and never sorted."""
    chosen = places.select("_file", "_row").hint("shuffle_hash")
    return placed(table, table.columns).join(chosen, ["_file", "_row"], "left_semi").select(table.columns)


def keep_latest_stored(table: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """``keep_latest`` for a wide table, which must come straight from the Parquet reader.

    Only the keys, the order columns and the place of each row are sorted. The whole rows are then
    picked by their place: they are shuffled once, evenly whatever the keys are, and never sorted.
    """
    return rows_at(table, keep_latest(placed(table, list(dict.fromkeys([*keys, *order_by]))), keys, order_by))


def marks(places: DataFrame) -> DataFrame:
    """The given places of rows in Parquet files as a bit per row, in blocks of each file's rows.

    The marks take about a quarter of a byte per row of the table, so they can be sent to every task.
    """
    blocks = places.select("_file", F.expr(f"_row div {BLOCK_ROWS}").alias("_block"), (F.col("_row") % BLOCK_ROWS).alias("_bit"))
    bits = F.substring(F.bitmap_construct_agg("_bit"), 1, BLOCK_ROWS // 8)
    return blocks.repartition("_file", "_block").groupBy("_file", "_block").agg(bits.alias("_bits"))


def latest_marks(table: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """``marks`` of the rows of a Parquet table that ``keep_latest`` keeps."""
    return marks(keep_latest(placed(table, list(dict.fromkeys([*keys, *order_by]))), keys, order_by))


def marked_rows(table: DataFrame, marked: DataFrame) -> DataFrame:
    """The rows of a Parquet table that have a mark of ``marks``; they are not shuffled."""
    blocks = placed(table, table.columns).withColumn("_block", F.expr(f"_row div {BLOCK_ROWS}"))
    byte = F.expr(f"cast(conv(hex(substring(_bits, cast(_row % {BLOCK_ROWS} div 8 as int) + 1, 1)), 16, 10) as int)")
    is_set = byte.bitwiseAND(F.expr("shiftleft(1, cast(_row % 8 as int))")) != 0
    return blocks.join(F.broadcast(marked), ["_file", "_block"]).filter(is_set).select(table.columns)
