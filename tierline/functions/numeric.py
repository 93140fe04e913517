"""Numeric column helpers: NaN handling, half-to-even rounding and order-independent means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def is_floating(data_type: DataType) -> bool:
    return isinstance(data_type, (DoubleType, FloatType))


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL; other values, NULL included, pass through."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def present(col: Column | str, floating: bool = True) -> Column:
    """True when the value is neither NULL nor (for floating columns) NaN."""
    c = F.col(col) if isinstance(col, str) else col
    if floating:
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def round_half_even(col: Column | str, places: int) -> Column:
    """Scale, round half to even, scale back; ``+ 0.0`` turns -0.0 into 0.0.

    This is the scaled-rint rounding of NumPy, so 1.015 rounds to 1.01 (its binary
    value lies below the tie), where decimal rounding would give 1.02.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**places)
    return F.rint(c * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def exact_mean(col: Column | str, scale: int | None = 6) -> Column:
    """Mean that does not depend on summation order.

    Where every value has at most ``scale`` decimal places and fits ``decimal(28, scale)``,
    the sum is exact and a rounded mean is the same on every partitioning. Any other values,
    such as 1e-7 or 1e23, and ``scale=None`` use the floating ``avg``.
    """
    c = F.col(col) if isinstance(col, str) else col
    if scale is None:
        return F.avg(c)
    fixed = c.try_cast(f"decimal(28,{scale})")
    faithful = F.bool_and(F.when(c.isNotNull(), F.coalesce(fixed.cast("double") == c, F.lit(False))))
    exact = F.try_divide(F.try_sum(fixed).cast("double"), F.count(c).cast("double"))
    return F.coalesce(F.when(faithful, exact), F.avg(c))
