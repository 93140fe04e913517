"""Means and CSV cells keep values of any size and precision; quartiles do not depend on settings."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tierline.functions import exact_mean
from tierline.operators import profile, stats


@pytest.mark.parametrize("values, mean", [([1e-7, 3e-7], 2e-7), ([1e23, 3e23], 2e23), ([0.1, 0.2], 0.15), ([None, 4.0], 4.0), ([None], None)])
def test_mean(spark, values, mean):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = df.agg(exact_mean("v")).first()[0]
    assert got is None if mean is None else got == pytest.approx(mean, rel=1e-12)


def test_quartiles_without_exchange_reuse(spark):
    df = spark.range(20_000).select((F.pmod(F.col("id") * 7919, F.lit(20_011))).cast("double").alias("v"))
    with_reuse = profile.describe(df, ["v"]).collect()
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        assert profile.describe(df, ["v"]).collect() == with_reuse
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    values = sorted(r["v"] for r in df.collect())
    assert with_reuse[0]["p50"] == (values[9_999] + values[10_000]) / 2


def test_correlation_of_odd_columns(spark):
    """Large offsets, missing values and constants, over several tasks, against plain sums."""
    draw = random.Random(3)
    rows = [(1e9 + k, 1e9 + draw.random(), 0.1 if k % 2 else None, None if k % 3 else k * draw.random(), math.nan if k % 5 else 2.0 * k) for k in range(1000)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, e double").repartition(5)
    got = {(r["i"], r["j"]): r["correlation"] for r in stats.pairwise_correlation(df, list("abcde")).collect()}
    assert len(got) == 10
    for (i, j), r in got.items():
        pairs = [(Fraction(row[i]), Fraction(row[j])) for row in rows if all(v is not None and v == v for v in (row[i], row[j]))]
        n, x, y = len(pairs), sum(p[0] for p in pairs), sum(p[1] for p in pairs)
        spread = [n * sum(p[a] * p[b] for p in pairs) - (x, y)[a] * (x, y)[b] for a, b in ((0, 0), (1, 1), (0, 1))]
        if min(spread[:2]) == 0:
            assert r is None
        else:
            assert abs(r - float(spread[2]) / math.sqrt(spread[0]) / math.sqrt(spread[1])) < 6e-5
    assert [r["correlation"] for r in stats.pairwise_correlation(df.limit(1), ["a", "b"]).collect()] == [None]
    assert [r["correlation"] for r in stats.pairwise_correlation(df.limit(0), ["a", "b"]).collect()] == [None]
