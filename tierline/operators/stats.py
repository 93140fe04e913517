"""Gold statistics: pairwise correlation, factor impact and group profiles.

Each report is one scan and one aggregation: rows are expanded inside the map stage and
partially aggregated there, so only a handful of rows per report and partition are
shuffled, whatever the input size. Correlation sums matrices in Arrow batches instead.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType, StringType

from tierline.functions.bins import Bins
from tierline.functions.numeric import exact_mean, round_half_even


def _batch_moments(x: np.ndarray) -> np.ndarray:
    """For all pairs of columns: count, both means and the three sums of products of deviations.

    Entry (i, j) covers the rows where both columns are present. Values are taken relative to each
    column's first one, so that a large common offset costs no digits.
    """
    present = ~np.isnan(x)
    first = x[present.argmax(axis=0), np.arange(x.shape[1])]
    first = np.where(np.isnan(first), 0.0, first)
    v, p = np.where(present, x - first, 0.0), present.astype(float)
    n, sums, squares = p.T @ p, v.T @ p, (v * v).T @ p
    some = np.maximum(n, 1.0)
    spread = squares - sums * sums / some
    spread = np.where(spread <= 1e-13 * squares, 0.0, spread)
    mean = first[:, None] + sums / some
    return np.stack([n, mean, mean.T, spread, spread.T, v.T @ v - sums * sums.T / some])


def _joined_moments(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Moments of two sets of rows together."""
    n = a[0] + b[0]
    share = b[0] / np.maximum(n, 1.0)
    dx, dy, weight = b[1] - a[1], b[2] - a[2], a[0] * share
    return np.stack([n, a[1] + dx * share, a[2] + dy * share, a[3] + b[3] + dx * dx * weight, a[4] + b[4] + dy * dy * weight, a[5] + b[5] + dx * dy * weight])


def _task_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per pair of columns for all batches of a task."""
    total = None
    for batch in batches:
        if batch.num_rows:
            found = _batch_moments(np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns]))
            total = found if total is None else _joined_moments(total, found)
    if total is not None:
        i, j = np.triu_indices(total.shape[1], 1)
        used = total[0, i, j] > 0
        i, j = i[used], j[used]
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), *[pa.array(m[i, j]) for m in total]], ["i", "j", "n", "mx", "my", "sx", "sy", "sxy"])


def pairwise_correlation(df: DataFrame, columns: Sequence[str], places: int = 4) -> DataFrame:
    """Pearson r for every pair ``i < j`` of ``columns``, in long form.

    Each task turns its rows into matrices of counts, means and products of deviations, by matrix
    products over Arrow batches, and returns one row per pair; these are then joined to the moments
    of all rows. A pair uses only the rows where both values are present. A constant column or fewer
    than two rows give NULL.
    """
    cols = list(columns)
    parts = df.select(*[F.col(c).cast("double").alias(f"c{k}") for k, c in enumerate(cols)]).mapInArrow(
        _task_moments, "i int, j int, n double, mx double, my double, sx double, sy double, sxy double"
    )
    pair = Window.partitionBy("i", "j")
    dx, dy = (F.col(m) - F.sum(F.col("n") * F.col(m)).over(pair) / F.sum("n").over(pair) for m in ("mx", "my"))
    moments = parts.withColumns({"dx": dx, "dy": dy}).groupBy("i", "j").agg(
        F.sum(F.expr("sxy + n * dx * dy")).alias("cxy"),
        *[F.sum(F.expr(f"s{k} + n * d{k} * d{k}")).alias(f"v{k}") for k in "xy"],
        *[F.sum(F.expr(f"n * m{k} * m{k}")).alias(f"q{k}") for k in "xy"],
    )
    # Deviations as small as the rounding of the mean are those of a constant.
    varies = (F.col("vx") > 1e-26 * F.col("qx")) & (F.col("vy") > 1e-26 * F.col("qy"))
    r = F.when(varies, F.try_divide(F.col("cxy"), F.sqrt("vx") * F.sqrt("vy")))
    names = F.array(*[F.lit(c) for c in cols])
    pairs = [(i, j) for i in range(len(cols)) for j in range(i + 1, len(cols))]
    # The full pair list (a fixed-size table), so pairs without two qualifying rows
    # still appear, as NULL.
    all_pairs = df.sparkSession.createDataFrame(pairs, "i int, j int")
    return (
        F.broadcast(all_pairs)
        .join(moments, ["i", "j"], "left")
        .select(
            F.col("i"),
            F.col("j"),
            F.element_at(names, F.col("i") + 1).alias("variable_1"),
            F.element_at(names, F.col("j") + 1).alias("variable_2"),
            round_half_even(r, places).alias("correlation"),
            round_half_even(F.abs(r), places).alias("abs_correlation"),
        )
    )


def strongest(corr: DataFrame, min_abs: float) -> DataFrame:
    """Pairs with rounded |r| of at least ``min_abs``, strongest first, then pair order."""
    return (
        corr.filter(F.col("abs_correlation") >= F.lit(min_abs))
        .orderBy(F.desc("abs_correlation"), "i", "j")
        .select("variable_1", "variable_2", "correlation", "abs_correlation")
    )


def top_pairs(corr: DataFrame, min_abs: float, n: int = 5) -> DataFrame:
    """The ``n`` strongest pairs with their rank (a top-k report)."""
    kept = corr.filter(F.col("abs_correlation") >= F.lit(min_abs))
    top = kept.orderBy(F.desc("abs_correlation"), "i", "j").limit(n)
    # Ranking the at most n rows left after the limit needs no partitioning.
    w = _small_window()
    return top.select(
        F.row_number().over(w).cast("bigint").alias("rank"),
        "variable_1",
        "variable_2",
        "correlation",
        "abs_correlation",
    )


def _small_window():
    return Window.orderBy(F.desc("abs_correlation"), "i", "j")


def level_text(col: str, data_type) -> F.Column:
    """A factor level as text: labels unchanged, integers as digits, floats with a decimal."""
    c = F.col(col)
    if isinstance(data_type, (DoubleType, FloatType)):
        whole = (c == F.floor(c)) & (F.abs(c) < F.lit(1e15))
        return F.when(whole, F.concat(c.cast("bigint").cast("string"), F.lit(".0"))).otherwise(c.cast("string"))
    return c.cast("string")


def factor_impact(
    df: DataFrame,
    factors: Sequence[str],
    outcomes: Sequence[tuple[str, str]],
    count_col: str,
    places: int = 2,
    mean_scale: int | None = 6,
    label_orders: dict[str, Bins] | None = None,
) -> DataFrame:
    """Outcome means and a count per observed level of each factor, stacked long.

    One ``GROUPING SETS`` aggregate handles all factors: the map side expands each row
    once per factor and partially aggregates, so the input is scanned and shuffled once.
    Factors missing from ``df`` are skipped; NULL levels are dropped. Rows come out in
    factor order, then level order (numeric, or the bins' label order).
    """
    present_factors = [f for f in factors if f in df.columns]
    if not present_factors:
        raise ValueError("none of the factor columns is present")
    label_orders = label_orders or {}
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [round_half_even(exact_mean(src, mean_scale), places).alias(name) for src, name in outcomes]
    aggs.append(F.count(count_col).alias("sample_count"))
    grouped = df.groupingSets([[f] for f in present_factors], *present_factors).agg(
        *aggs, F.grouping_id().alias("_gid")
    )
    n = len(present_factors)
    f_idx = level = sort_num = sort_txt = None
    for idx, f in enumerate(present_factors):
        # grouping_id sets a bit for each column that is NOT grouped; the set for
        # factor idx leaves only that factor's bit clear.
        is_set = F.col("_gid") == F.lit((1 << n) - 1 - (1 << (n - 1 - idx)))
        dtype = types[f]
        if isinstance(dtype, StringType) and f in label_orders:
            num, txt = label_orders[f].position(F.col(f)).cast("double"), F.col(f)
        elif isinstance(dtype, StringType):
            num, txt = F.lit(None).cast("double"), F.col(f)
        else:
            num, txt = F.col(f).cast("double"), F.lit(None).cast("string")
        pick = (lambda acc, v: F.when(is_set, v) if acc is None else acc.when(is_set, v))
        f_idx = pick(f_idx, F.lit(idx))
        level = pick(level, level_text(f, dtype))
        sort_num = pick(sort_num, num)
        sort_txt = pick(sort_txt, txt)
    names = F.array(*[F.lit(f) for f in present_factors])
    out = grouped.select(
        f_idx.alias("_f"),
        sort_num.alias("_n"),
        sort_txt.alias("_t"),
        F.element_at(names, f_idx + 1).alias("lifestyle_factor"),
        level.alias("factor_level"),
        *[F.col(name) for _, name in outcomes],
        F.col("sample_count"),
    ).filter(F.col("factor_level").isNotNull())
    return out.orderBy("_f", "_n", "_t").drop("_f", "_n", "_t")


def group_profiles(
    df: DataFrame,
    by: str,
    levels: Sequence[str],
    features: Sequence[str],
    places: int = 2,
    mean_scale: int | None = 6,
) -> DataFrame:
    """Mean, sample deviation and size of each feature for each listed level.

    Always ``len(levels) * len(features)`` rows. One grouped aggregate computes every
    statistic; the fixed level list is left-joined so absent levels show count 0 and
    NULL statistics. ``sample_count`` is the level's row count even where the feature
    is NULL.
    """
    spark: SparkSession = df.sparkSession
    # One (feature index, value) row per feature, NULL values kept so count(*) is the
    # level's size; a few narrow aggregates per (level, feature) instead of a wide row.
    long = df.filter(F.col(by).isin(*levels)).select(
        F.col(by),
        F.inline(
            F.array(*[F.struct(F.lit(k).alias("_fk"), F.col(f).cast("double").alias("_v")) for k, f in enumerate(features)])
        ),
    )
    stats = long.groupBy(by, "_fk").agg(
        round_half_even(exact_mean("_v", mean_scale), places).alias("mean_value"),
        round_half_even(F.stddev_samp("_v"), places).alias("std_value"),
        F.count(F.lit(1)).alias("_n"),
    )
    frame = spark.createDataFrame(
        [(i, lv, k, f) for i, lv in enumerate(levels) for k, f in enumerate(features)],
        f"_lv int, {by} string, _fk int, feature string",
    )
    # frame has levels x features rows, fixed by the parameters.
    joined = F.broadcast(frame).join(stats, [by, "_fk"], "left")
    return joined.select(
        "_lv",
        "_fk",
        F.col(by).alias("risk_level"),
        "feature",
        "mean_value",
        "std_value",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("sample_count"),
    ).orderBy("_lv", "_fk").select("risk_level", "feature", "mean_value", "std_value", "sample_count")


def is_integral(data_type) -> bool:
    return isinstance(data_type, IntegralType)
