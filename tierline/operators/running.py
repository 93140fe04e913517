"""Report sums that can be taken back: statistics of a table whose rows are replaced over time.

A report is kept as a small table of sums. A new row adds its share and a displaced row subtracts its
own, so a change costs as much as the rows that changed. Sums are exact decimals of values to six
places: what was added goes away without a trace, in any order. Reports follow from the sums alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.bins import Bins
from tierline.functions.numeric import round_half_even
from tierline.operators import stats

VALUE = "decimal(18,6)"
SUM = "decimal(38,6)"
PRODUCT_SUM = "decimal(38,12)"
SUMS = ("rows", "n", "x", "y", "xx", "yy", "xy")
SUMS_SCHEMA = f"kind string, a int, b int, level string, rows long, n long, x {SUM}, y {SUM}, xx {PRODUCT_SUM}, yy {PRODUCT_SUM}, xy {PRODUCT_SUM}"


def changes(added: DataFrame, removed: DataFrame) -> DataFrame:
    """New and displaced rows as one table, with ``_sign`` 1 and -1."""
    return added.withColumn("_sign", F.lit(1)).unionByName(removed.withColumn("_sign", F.lit(-1)))


def _value(name: str) -> Column:
    return F.nanvl(F.col(name).cast("double"), F.lit(None).cast("double")).try_cast(VALUE)


def _sums(parts: DataFrame, kind: str) -> DataFrame:
    """Signed sums of ``x`` and ``y`` where both are present, per ``a``, ``b`` and ``level``."""
    sign = F.col("_sign")
    both = F.col("x").isNotNull() & F.col("y").isNotNull()

    def total(value: Column, data_type: str) -> Column:
        return F.coalesce(F.sum(F.when(both, value * sign)), F.lit(0)).cast(data_type)

    x, y = F.col("x"), F.col("y")
    return parts.groupBy("a", "b", "level").agg(
        F.sum(sign).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(both, sign)), F.lit(0)).cast("long").alias("n"),
        total(x, SUM).alias("x"),
        total(y, SUM).alias("y"),
        total(x * x, PRODUCT_SUM).alias("xx"),
        total(y * y, PRODUCT_SUM).alias("yy"),
        total(x * y, PRODUCT_SUM).alias("xy"),
    ).select(F.lit(kind).alias("kind"), "*")


def pair_sums(changed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sums behind the correlation of each pair ``a < b`` of columns."""
    first = changed.select("_sign", F.array(*[_value(c) for c in columns]).alias("_v")).select("_sign", "_v", F.posexplode("_v").alias("a", "x"))
    pairs = first.filter("x is not null").select("_sign", "a", "x", F.posexplode("_v").alias("b", "y")).filter("a < b and y is not null")
    return _sums(pairs.withColumn("level", F.lit(None).cast("string")), "pair")


def group_sums(changed: DataFrame, kind: str, groups: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sums of each measure (``b``) for each value of each grouping column (``a``, ``level``)."""
    types = {f.name: f.dataType for f in changed.schema.fields}
    levels = F.array(*[stats.level_text(g, types[g]) for g in groups])
    values = F.array(*[_value(m) for m in measures])
    by_level = changed.select("_sign", values.alias("_v"), F.posexplode(levels).alias("a", "level")).filter("level is not null")
    return _sums(by_level.select("_sign", "a", "level", F.posexplode("_v").alias("b", "x")).withColumn("y", F.col("x")), kind)


def merged(sums: DataFrame) -> DataFrame:
    """Add up sums of several changes; groups without rows disappear."""
    types = dict(f.split(" ") for f in SUMS_SCHEMA.split(", "))
    return sums.groupBy("kind", "a", "b", "level").agg(*[F.sum(c).cast(types[c]).alias(c) for c in SUMS]).filter("rows != 0")


def _mean(total: str = "x") -> Column:
    return F.try_divide(F.col(total).cast("double"), F.col("n").cast("double"))


def _spread(xy: str, x: str, y: str) -> Column:
    """n times the sum of products of deviations, taken in decimals before it is rounded."""
    n = F.col("n").cast("decimal(12,0)")
    exact = F.try_subtract(F.try_multiply(n, F.col(xy)), F.try_multiply(F.col(x), F.col(y))).cast("double")
    return F.coalesce(exact, F.col("n") * F.col(xy).cast("double") - F.col(x).cast("double") * F.col(y).cast("double"))


def correlations(sums: DataFrame, columns: Sequence[str], min_abs: float, places: int = 4) -> DataFrame:
    """The strongest correlations, as :func:`stats.strongest` reports them."""
    r = F.try_divide(_spread("xy", "x", "y"), F.sqrt(_spread("xx", "x", "x")) * F.sqrt(_spread("yy", "y", "y")))
    names = F.array(*[F.lit(c) for c in columns])
    pairs = sums.filter("kind = 'pair'").select(
        F.col("a").alias("i"),
        F.col("b").alias("j"),
        F.get(names, F.col("a")).alias("variable_1"),
        F.get(names, F.col("b")).alias("variable_2"),
        round_half_even(r, places).alias("correlation"),
        round_half_even(F.abs(r), places).alias("abs_correlation"),
    )
    return stats.strongest(pairs, min_abs)


def factor_impact(sums: DataFrame, factors: Sequence[str], outcomes: Sequence[tuple[str, str]], label_orders: dict[str, Bins], places: int = 2) -> DataFrame:
    """Outcome means and sizes per level, as :func:`stats.factor_impact` reports them.

    The measures are the outcomes and, last, the column whose present values are counted.
    """
    means = [F.max(F.when(F.col("b") == k, round_half_even(_mean(), places))).alias(name) for k, (_, name) in enumerate(outcomes)]
    size = F.max(F.when(F.col("b") == len(outcomes), F.col("n"))).alias("sample_count")
    place = F.coalesce(*[F.when(F.col("a") == k, label_orders[f].position(F.col("level"))) for k, f in enumerate(factors) if f in label_orders], F.lit(None).cast("int"))
    found = sums.filter("kind = 'factor'").groupBy("a", "level").agg(*means, size)
    ordered = found.orderBy("a", place, F.col("level").try_cast("double"), "level")
    return ordered.select(F.get(F.array(*[F.lit(f) for f in factors]), F.col("a")).alias("lifestyle_factor"), F.col("level").alias("factor_level"), *[n for _, n in outcomes], "sample_count")


def group_profiles(sums: DataFrame, levels: Sequence[str], features: Sequence[str], places: int = 2) -> DataFrame:
    """Mean, sample deviation and size per level and feature, as :func:`stats.group_profiles` reports them."""
    n = F.col("n").cast("double")
    deviation = F.when(F.col("n") > 1, F.sqrt(F.greatest(_spread("xx", "x", "x"), F.lit(0.0)) / (n * (n - 1))))
    frame = sums.sparkSession.createDataFrame([(i, lv, k, f) for i, lv in enumerate(levels) for k, f in enumerate(features)], "_lv int, level string, b int, feature string")
    found = F.broadcast(frame).join(sums.filter("kind = 'profile'").drop("a"), ["level", "b"], "left").orderBy("_lv", "b")
    return found.select(
        F.col("level").alias("risk_level"),
        "feature",
        round_half_even(_mean(), places).alias("mean_value"),
        round_half_even(deviation, places).alias("std_value"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("sample_count"),
    )
