"""Order-dependent scans (forward fill, runs of equal values) without unbounded windows.

A window over a whole partition key - every line of one host, every line of one run -
puts that key in one task, and one host or run can hold a large share of all rows. Here
the order ``(file, line)`` is cut into blocks of at most ``block_size`` lines of one
file. Each block is scanned with a bounded window; a summary table with one row per
block carries what the scan needs from all earlier blocks (the last value seen, the
segment count so far), and is joined back on the block key.

The same carry mechanism continues a scan from an earlier batch: pass ``carry`` with
the state at the end of the previous batch, and the result equals one scan over both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16


def _with_block(df: DataFrame, line: str, block_size: int) -> DataFrame:
    return df.withColumn("_blk", F.floor(F.col(line) / F.lit(block_size)).cast("bigint"))


def forward_fill(
    df: DataFrame,
    part: Sequence[str],
    file: str,
    line: str,
    value: str,
    out: str,
    block_size: int = DEFAULT_BLOCK,
    carry: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: ``value`` if present, else the last present value earlier in
    ``(file, line)`` order within ``part``, else ``carry``'s ``_carry`` for the part,
    else NULL.
    """
    part = list(part)
    d = _with_block(df, line, block_size)
    bkey = part + [file, "_blk"]
    upto = Window.partitionBy(*bkey).orderBy(line).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_local", F.last(F.col(value), ignorenulls=True).over(upto))
    blocks = d.groupBy(*bkey).agg(F.max_by(F.col("_local"), F.col(line)).alias("_last"))
    before = Window.partitionBy(*part).orderBy(file, "_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.last("_last", ignorenulls=True).over(before)).drop("_last")
    if carry is not None:
        blocks = blocks.join(carry.select(*part, "_carry"), part, "left")
        fill_in = F.coalesce(F.col("_before"), F.col("_carry"))
    else:
        fill_in = F.col("_before")
    blocks = blocks.select(*bkey, fill_in.alias("_in"))
    joined = d.join(blocks, bkey, "left")
    return joined.withColumn(out, F.coalesce(F.col("_local"), F.col("_in"))).drop("_blk", "_local", "_in")


def segments(
    df: DataFrame,
    part: Sequence[str],
    file: str,
    line: str,
    value: str,
    out: str,
    block_size: int = DEFAULT_BLOCK,
    carry: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``, the 1-based number of the run of equal ``value``s each row is in.

    Within ``part``, rows in ``(file, line)`` order form maximal runs of equal values;
    rows of other parts in between do not split a run, and returning to an earlier
    value starts a new one. ``carry`` (``part`` + ``_prev_value``, ``_prev_seg``) gives
    the last value and run number of an earlier scan to continue from.
    """
    part = list(part)
    d = _with_block(df, line, block_size)
    bkey = part + [file, "_blk"]
    w = Window.partitionBy(*bkey).orderBy(line)
    d = d.withColumn("_prev", F.lag(value).over(w)).withColumn("_rn", F.row_number().over(w))
    d = d.withColumn("_chg", ((F.col("_rn") > 1) & ~F.col(value).eqNullSafe(F.col("_prev"))).cast("int"))
    blocks = d.groupBy(*bkey).agg(
        F.min_by(F.col(value), F.col(line)).alias("_first"),
        F.max_by(F.col(value), F.col(line)).alias("_last"),
        F.sum("_chg").alias("_inner"),
    )
    order = Window.partitionBy(*part).orderBy(file, "_blk")
    blocks = blocks.withColumn("_prev_last", F.lag("_last").over(order)).withColumn("_bn", F.row_number().over(order))
    if carry is not None:
        blocks = blocks.join(carry.select(*part, "_prev_value", "_prev_seg"), part, "left")
    else:
        blocks = blocks.withColumn("_prev_value", F.lit(None).cast(df.schema[value].dataType)).withColumn(
            "_prev_seg", F.lit(None).cast("bigint")
        )
    has_prev = (F.col("_bn") > 1) | F.col("_prev_seg").isNotNull()
    prev_value = F.when(F.col("_bn") > 1, F.col("_prev_last")).otherwise(F.col("_prev_value"))
    first_starts = F.when(~has_prev, 1).when(~F.col("_first").eqNullSafe(prev_value), 1).otherwise(0)
    blocks = blocks.withColumn("_fs", first_starts).withColumn("_tot", F.col("_fs") + F.col("_inner"))
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn(
        "_base",
        F.coalesce(F.sum("_tot").over(earlier), F.lit(0)) + F.coalesce(F.col("_prev_seg"), F.lit(0)),
    ).select(*bkey, "_fs", "_base")
    joined = d.join(blocks, bkey, "left")
    starts = F.when(F.col("_rn") == 1, F.col("_fs")).otherwise(F.col("_chg"))
    running = Window.partitionBy(*bkey).orderBy(line).rowsBetween(Window.unboundedPreceding, 0)
    return (
        joined.withColumn("_st", starts)
        .withColumn(out, (F.col("_base") + F.sum("_st").over(running)).cast("bigint"))
        .drop("_blk", "_prev", "_rn", "_chg", "_fs", "_base", "_st")
    )
