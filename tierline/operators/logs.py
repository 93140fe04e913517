"""Log analytics: parse job log lines, attribute them to runs, and summarise runs.

Records of one host are ordered by ``(log_file, line_no)``: a host's rotated files
sort by name in the order written, and a file continues where the previous one
stopped. Hosts are independent. Order-dependent steps use ``operators.ordered``, so no
task holds all lines of a host or of a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.operators import ordered

NO_ID = "no-id"
SEP_PATTERN = r" \| "
RUN_ID_IN_MESSAGE = r"\[run_id=([0-9a-f]+)\]"
LEADING_LAYER = r"^\[(bronze|silver|gold)\]"
RECORD_COLUMNS = ("host", "log_file", "line_no", "ts", "level", "run_id", "layer", "module", "func", "msg")

# Message markers of a run's outcome, tested in this order, ignoring case.
STATUS_MARKERS: tuple[tuple[str, str], ...] = (
    ("pipeline complete", "success"),
    ("pipeline failed", "failed"),
    ("[dry-run]", "dry_run"),
)


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("host", "log_file", "line_no")) -> DataFrame:
    """Records from raw lines of the three layouts; lines of fewer than 5 fields are dropped.

    ``line`` is split on the literal `` | ``. 7 or more fields: time, level, run id, layer,
    module, function, then the message is the rest rejoined. 6: no layer (``general``).
    5: no run id field; it comes from ``[run_id=<hex>]`` in the message, and the layer
    from a leading ``[Bronze]``, ``[Silver]`` or ``[Gold]``.
    """
    parts = F.split(F.col(line_col), SEP_PATTERN)
    n = F.size(parts)

    def g(i: int) -> Column:
        return F.get(parts, i)

    msg = (
        F.when(n >= 7, F.array_join(F.slice(parts, 7, F.greatest(n - 6, F.lit(1))), " | "))
        .when(n == 6, g(5))
        .otherwise(g(4))
    )
    base = lines.select(*keep, parts.alias("_p"), n.alias("_n"), _strip(msg).alias("msg")).filter(F.col("_n") >= 5)
    p = F.col("_p")
    nn = F.col("_n")

    def at(i: int) -> Column:
        return F.get(p, i)

    run_field = F.when(nn >= 6, _strip(at(2))).otherwise(F.regexp_extract(F.col("msg"), RUN_ID_IN_MESSAGE, 1))
    lead = F.regexp_extract(F.lower(F.col("msg")), LEADING_LAYER, 1)
    layer = (
        F.when(nn >= 7, F.lower(_strip(at(3))))
        .when(nn == 6, F.lit("general"))
        .otherwise(F.when(lead != "", lead).otherwise(F.lit("general")))
    )
    module = F.when(nn >= 7, at(4)).when(nn == 6, at(3)).otherwise(at(2))
    func = F.when(nn >= 7, at(5)).when(nn == 6, at(4)).otherwise(at(3))
    return base.select(
        *keep,
        _strip(at(0)).alias("ts"),
        F.lower(_strip(at(1))).alias("level"),
        F.nullif(run_field, F.lit("")).alias("run_id"),
        layer.alias("layer"),
        _strip(module).alias("module"),
        _strip(func).alias("func"),
        "msg",
    )


def status_of(msg: Column) -> Column:
    """``success``, ``failed``, ``dry_run`` or NULL from a message, ignoring case."""
    low = F.lower(msg)
    expr = None
    for marker, status in STATUS_MARKERS:
        cond = low.contains(marker)
        expr = F.when(cond, F.lit(status)) if expr is None else expr.when(cond, F.lit(status))
    return expr


def attribute(records: DataFrame, block_size: int = ordered.DEFAULT_BLOCK, carry: DataFrame | None = None) -> DataFrame:
    """Add ``run_group``: own run id, else the last one seen earlier on the host, else ``no-id``."""
    filled = ordered.forward_fill(records, ["host"], "log_file", "line_no", "run_id", "_rg", block_size, carry)
    return filled.withColumn("run_group", F.coalesce(F.col("_rg"), F.lit(NO_ID))).drop("_rg")


def with_status(records: DataFrame) -> DataFrame:
    return records.withColumn("status", status_of(F.col("msg")))


def _pos(*extra: Column) -> Column:
    return F.struct(F.col("log_file"), F.col("line_no"), *extra)


def rollup_parts(grouped: DataFrame) -> DataFrame:
    """Per (host, run_group): counts and the structs that later merges can combine."""
    is_error = F.col("level").isin("error", "critical")
    return grouped.groupBy("host", "run_group").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.min(_pos(F.col("ts").alias("ts"))).alias("_first"),
        F.max(_pos(F.col("ts").alias("ts"))).alias("_last"),
        F.max(F.when(F.col("status").isNotNull(), _pos(F.col("status").alias("status")))).alias("_status"),
        F.count_if(is_error).alias("error_lines"),
        F.max(F.when(is_error, _pos(F.col("msg").alias("msg")))).alias("_error"),
    )


def merge_rollup_parts(parts: DataFrame) -> DataFrame:
    """Combine rollup parts of the same run from several batches."""
    return parts.groupBy("host", "run_group").agg(
        F.sum("line_count").alias("line_count"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.max("_status").alias("_status"),
        F.sum("error_lines").alias("error_lines"),
        F.max("_error").alias("_error"),
    )


def rollup_final(parts: DataFrame) -> DataFrame:
    """host, run_id, line_count, first_ts, last_ts and latest status (``running`` if none)."""
    return parts.select(
        "host",
        F.col("run_group").alias("run_id"),
        F.col("line_count").cast("bigint").alias("line_count"),
        F.col("_first.ts").alias("first_ts"),
        F.col("_last.ts").alias("last_ts"),
        F.coalesce(F.col("_status.status"), F.lit("running")).alias("status"),
    )


def rollup(grouped: DataFrame) -> DataFrame:
    return rollup_final(rollup_parts(grouped))


def failed_errors(parts: DataFrame) -> DataFrame:
    """Runs whose latest status is ``failed``, with error count and last error message."""
    final = parts.withColumn("status", F.coalesce(F.col("_status.status"), F.lit("running")))
    return final.filter(F.col("status") == "failed").select(
        "host",
        F.col("run_group").alias("run_id"),
        F.col("_last.ts").alias("last_ts"),
        F.col("error_lines").cast("bigint").alias("error_lines"),
        F.col("_error.msg").alias("last_error"),
    )


def layer_segments(
    grouped: DataFrame, block_size: int = ordered.DEFAULT_BLOCK, carry: DataFrame | None = None
) -> DataFrame:
    """Each record with ``segment_no`` of its run's consecutive same-layer stretch."""
    return ordered.segments(grouped, ["host", "run_group"], "log_file", "line_no", "layer", "segment_no", block_size, carry)


def segment_counts(segmented: DataFrame) -> DataFrame:
    """One row per segment: host, run_id, segment_no, layer and line_count."""
    return segmented.groupBy("host", "run_group", "segment_no").agg(
        F.first("layer").alias("layer"), F.count(F.lit(1)).alias("line_count")
    ).select(
        "host",
        F.col("run_group").alias("run_id"),
        "segment_no",
        "layer",
        F.col("line_count").cast("bigint"),
    )


def level_stats_parts(grouped: DataFrame) -> DataFrame:
    """Level counters of a set of records (without the run count)."""
    lv = F.col("level")
    return grouped.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(lv == "debug").alias("debug"),
        F.count_if(lv == "info").alias("info"),
        F.count_if(lv == "warning").alias("warning"),
        F.count_if(lv.isin("error", "critical")).alias("error"),
    )


def level_stats(grouped: DataFrame) -> DataFrame:
    """Total, debug, info, warning and error (``critical`` included) records; runs seen."""
    lv = F.col("level")
    return grouped.agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        F.count_if(lv == "debug").cast("bigint").alias("debug"),
        F.count_if(lv == "info").cast("bigint").alias("info"),
        F.count_if(lv == "warning").cast("bigint").alias("warning"),
        F.count_if(lv.isin("error", "critical")).cast("bigint").alias("error"),
        F.count_distinct(F.col("host"), F.col("run_group")).cast("bigint").alias("runs"),
    )


def search(records: DataFrame, level: str | None, term: str | None) -> DataFrame:
    """Records of exactly ``level`` whose message contains ``term``, ignoring case."""
    out = records
    if level is not None:
        out = out.filter(F.col("level") == F.lit(level))
    if term:
        out = out.filter(F.lower(F.col("msg")).contains(term.lower()))
    return out.select("host", "log_file", "line_no", "ts", "msg")
