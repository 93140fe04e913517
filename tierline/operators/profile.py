"""Data profiling: previews, schema profile, numeric summaries and validation tallies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from tierline.functions.numeric import exact_mean
from tierline.sources.storage import new_run_dir
from tierline.functions.rules import Rule
from tierline.operators.quality import FLAG, REASON


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """First ``n`` rows in ``order_by`` order (a per-partition top-k, then a merge)."""
    return df.orderBy(*order_by).limit(n)


def schema_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark type name, present values, row count.

    A value is present when it is neither NULL nor NaN. One aggregate computes all
    counts in a single scan.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for k, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        ok = c.isNotNull()
        if isinstance(f.dataType, (DoubleType, FloatType)):
            ok = ok & ~F.isnan(c)
        aggs.append(F.count_if(ok).alias(f"_c{k}"))
    counts = df.agg(*aggs)
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(k + 1).cast("bigint").alias("position"),
                        F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"_c{k}").cast("bigint").alias("non_null"),
                        F.col("_rows").cast("bigint").alias("row_count"),
                    )
                    for k, f in enumerate(fields)
                ]
            )
        )
    )


def numeric_columns(df: DataFrame, among: Sequence[str] | None = None) -> list[str]:
    names = set(among) if among is not None else None
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, NumericType) and (names is None or f.name in names)
    ]


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column index, value) for every present value: NULL and NaN are skipped."""
    return df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(k).alias("_k"), F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias("v"))
                    for k, c in enumerate(columns)
                ]
            )
        )
    ).filter(F.col("v").isNotNull())


def _moments(long: DataFrame, mean_scale: int | None) -> DataFrame:
    return long.groupBy("_k").agg(
        F.count("v").alias("count"),
        exact_mean("v", mean_scale).alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )


def _frame(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    spark = df.sparkSession
    return spark.createDataFrame([(k, c) for k, c in enumerate(columns)], "_k int, column_name string")


def exact_quantiles(long: DataFrame, probs: Sequence[float], partitions: int | None = None) -> DataFrame:
    """Exact linearly interpolated quantiles of ``v`` per ``_k``, fully distributed.

    ``percentile`` keeps every distinct value of a column in one task, which an id-like
    column at scale cannot afford. Here values are counted per (column, value), range
    partitioned so each task holds a slice of the value order, ranked by a running sum
    inside each slice plus the counts of all earlier slices (a table of one row per
    slice and column), and finally the two order statistics around each quantile
    position are picked by their rank intervals.
    """
    spark = long.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    freq = long.groupBy("_k", "v").agg(F.count(F.lit(1)).alias("c"))
    # Stored once: the slices are read twice, and their borders come from a sample.
    path = new_run_dir(spark, "value-slices")
    freq.repartitionByRange(partitions, "_k", "v").withColumn("_p", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    slice_totals = ranged.groupBy("_p", "_k").agg(F.sum("c").alias("t"))
    before = Window.partitionBy("_k").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slice_totals.select("_p", "_k", F.coalesce(F.sum("t").over(before), F.lit(0)).alias("off"))
    within = Window.partitionBy("_p", "_k").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    # offsets has partitions x columns rows: its size is set by parameters, not data.
    ranked = ranged.join(F.broadcast(offsets), ["_p", "_k"]).select(
        "_k",
        "v",
        (F.col("off") + F.sum("c").over(within) - F.col("c")).alias("r_lo"),
        (F.col("off") + F.sum("c").over(within) - F.lit(1)).alias("r_hi"),
    )
    n = long.groupBy("_k").agg(F.count(F.lit(1)).alias("n"))
    targets = n.select(
        "_k",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(q_i).alias("_q"), (F.lit(q) * (F.col("n") - 1)).alias("pos"))
                    for q_i, q in enumerate(probs)
                ]
            )
        ),
    ).select(
        "_k",
        "_q",
        "pos",
        F.inline(
            F.array(
                F.struct(F.lit(0).alias("_side"), F.floor("pos").cast("bigint").alias("rank")),
                F.struct(F.lit(1).alias("_side"), F.ceil("pos").cast("bigint").alias("rank")),
            )
        ),
    )
    # targets has columns x probabilities x 2 rows, also bounded by parameters.
    targets = targets.withColumnRenamed("_k", "_tk")
    picked = ranked.join(
        F.broadcast(targets),
        (F.col("_k") == F.col("_tk")) & (F.col("rank") >= F.col("r_lo")) & (F.col("rank") <= F.col("r_hi")),
    ).select("_k", "_q", "pos", "_side", "rank", "v")
    lo = picked.filter(F.col("_side") == 0).select("_k", "_q", "pos", F.col("rank").alias("lo_rank"), F.col("v").alias("v_lo"))
    hi = picked.filter(F.col("_side") == 1).select("_k", "_q", F.col("v").alias("v_hi"))
    q = lo.join(hi, ["_k", "_q"]).select(
        "_k",
        "_q",
        (F.col("v_lo") + (F.col("pos") - F.col("lo_rank")) * (F.col("v_hi") - F.col("v_lo"))).alias("q"),
    )
    return q.groupBy("_k").pivot("_q", list(range(len(probs)))).agg(F.first("q"))


def describe(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    approx: bool = False,
    accuracy: int = 10000,
    mean_scale: int | None = 6,
) -> DataFrame:
    """count, mean, sample deviation, min, quartiles and max per numeric column.

    NULL and NaN are skipped. Quartiles interpolate linearly between order statistics
    (the first quartile of 1..4 is 1.75). ``approx=True`` uses ``percentile_approx``
    whose rank error is at most ``n / accuracy``; the other statistics stay exact.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    long = _long_values(df, cols)
    moments = _moments(long, mean_scale)
    probs = [0.25, 0.5, 0.75]
    if approx:
        quart = long.groupBy("_k").agg(
            F.percentile_approx("v", probs, accuracy).alias("_qs")
        ).select("_k", *[F.col("_qs")[i].alias(str(i)) for i in range(3)])
    else:
        quart = exact_quantiles(long, probs)
    frame = _frame(df, cols)
    out = (
        F.broadcast(frame)
        .join(moments, "_k", "left")
        .join(quart, "_k", "left")
        .select(
            "_k",
            "column_name",
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            F.col("mean").cast("double").alias("mean"),
            F.col("std").cast("double").alias("std"),
            F.col("min").cast("double").alias("min"),
            F.col("`0`").cast("double").alias("p25"),
            F.col("`1`").cast("double").alias("p50"),
            F.col("`2`").cast("double").alias("p75"),
            F.col("max").cast("double").alias("max"),
        )
    )
    return out.orderBy("_k").drop("_k")


def value_counts(df: DataFrame, col: str, name: str | None = None, count_name: str = "rows") -> DataFrame:
    """Rows per distinct whole value, most frequent first, ties by value ascending."""
    name = name or col
    return (
        df.groupBy(F.col(col).alias(name))
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.desc(count_name), F.asc(name))
    )


def flagged_sample(flagged: DataFrame, order_by: Sequence[str], columns: Sequence[str], n: int = 20) -> DataFrame:
    """First ``n`` flagged rows in ``order_by`` order, with the chosen columns."""
    return flagged.filter(F.col(FLAG)).orderBy(*order_by).limit(n).select(*columns)


def rule_failures(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows failing each rule, one output row per rule (a row can fail several)."""
    counts = df.agg(*[F.count_if(r.fails()).alias(f"_f{k}") for k, r in enumerate(rules)])
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(k + 1).cast("bigint").alias("rule_no"),
                        F.lit(r.column).alias("column_name"),
                        F.lit(r.reason).alias("reason"),
                        F.col(f"_f{k}").cast("bigint").alias("failures"),
                    )
                    for k, r in enumerate(rules)
                ]
            )
        )
    )


def flagged_share_by(flagged: DataFrame, by: str, carry: Sequence[str] = ()) -> DataFrame:
    """Rows, flagged rows and their share per value of ``by``, worst first."""
    return (
        flagged.groupBy(by)
        .agg(
            *[F.max(c).alias(c) for c in carry],
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(FLAG)).alias("flagged_rows"),
        )
        .withColumn("flagged_share", F.col("flagged_rows") / F.col("rows"))
        .orderBy(F.desc("flagged_share"), by)
    )


def validation_tally(flagged: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Bronze totals and the Silver valid/quarantined split in one aggregation pipeline.

    Per key: its row count, flagged count and the flag of its latest row (map-side
    combined, as in keep-latest); then one global sum. ``distinct_keys`` counts NULL once.
    """
    per_key = flagged.groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col(FLAG)).alias("_flagged"),
        F.max(F.struct(*[F.col(c) for c in order_by], F.col(FLAG))).alias("_latest"),
    )
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum("_flagged"), F.lit(0)).cast("bigint").alias("flagged_rows"),
        F.count_if(~F.col(f"_latest.{FLAG}")).cast("bigint").alias("valid_rows"),
        F.count_if(F.col(f"_latest.{FLAG}")).cast("bigint").alias("quarantined_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
    )


def displaced_valid(flagged: DataFrame, key: str, order_by: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """Keys whose latest row is flagged although another of their rows passed.

    One aggregate per key finds the latest row (with ``carry`` columns and reason) and
    counts passing rows; NULL keys are left out.
    """
    per_key = flagged.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.max(F.struct(*[F.col(c) for c in order_by], *[F.col(c).alias(f"_c_{c}") for c in carry], F.col(REASON))).alias(
            "_latest"
        ),
        F.count_if(F.col(REASON) == F.lit("")).alias("valid_rows_lost"),
    )
    return per_key.filter((F.col(f"_latest.{REASON}") != F.lit("")) & (F.col("valid_rows_lost") > 0)).select(
        key,
        *[F.col(f"_latest._c_{c}").alias(c) for c in carry],
        F.col(f"_latest.{REASON}").alias(REASON),
        F.col("valid_rows_lost").cast("bigint"),
    )
