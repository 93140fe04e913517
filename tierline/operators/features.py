"""Derived columns: labelled bins and simple arithmetic enrichments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.bins import Bins, bin_column


def add_bin(df: DataFrame, name: str, source: str, bins: Bins) -> DataFrame:
    return df.withColumn(name, bin_column(source, bins))


def sleep_efficiency(rem: str = "rem_percentage", deep: str = "deep_sleep_percentage") -> Column:
    """REM share plus deep-sleep share; NULL (or NaN) in either gives NULL."""
    total = F.col(rem) + F.col(deep)
    return F.nanvl(total, F.lit(None).cast("double"))


def enrich(df: DataFrame, bins: dict) -> DataFrame:
    """Add ``bmi_category``, ``age_group``, ``sleep_efficiency`` and ``caffeine_category``.

    ``bins`` maps each category name to ``(source column, Bins)``; the four columns are
    added in one projection, in this order.
    """
    bmi_src, bmi_bins = bins["bmi_category"]
    age_src, age_bins = bins["age_group"]
    caf_src, caf_bins = bins["caffeine_category"]
    return df.withColumns(
        {
            "bmi_category": bin_column(bmi_src, bmi_bins),
            "age_group": bin_column(age_src, age_bins),
            "sleep_efficiency": sleep_efficiency(),
            "caffeine_category": bin_column(caf_src, caf_bins),
        }
    )
