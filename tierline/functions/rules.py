"""Validation rules as data that yield a failure predicate and a reason text.

Every predicate is NULL-safe: a NULL (or NaN) value fails instead of slipping through,
since ``NOT (NULL BETWEEN lo AND hi)`` is itself NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


class Rule:
    column: str

    def fails(self) -> Column:
        raise NotImplementedError

    @property
    def reason(self) -> str:
        raise NotImplementedError


@dataclass(frozen=True)
class InRange(Rule):
    """Fails outside the inclusive range ``[lo, hi]``, or on NULL or NaN."""

    column: str
    lo: float
    hi: float

    def fails(self) -> Column:
        c = F.col(self.column)
        ok = c.between(F.lit(self.lo), F.lit(self.hi)) & ~F.isnan(c.cast("double"))
        return ~F.coalesce(ok, F.lit(False))

    @property
    def reason(self) -> str:
        return f"{self.column} out of range"


@dataclass(frozen=True)
class OneOf(Rule):
    """Fails unless the value is exactly one of ``values`` (case and spaces count)."""

    column: str
    values: tuple[str, ...]

    def fails(self) -> Column:
        ok = F.col(self.column).isin(*self.values)
        return ~F.coalesce(ok, F.lit(False))

    @property
    def reason(self) -> str:
        return f"{self.column} invalid value"


@dataclass(frozen=True)
class NotNull(Rule):
    """Fails when the value is missing; ``floating=True`` also fails on NaN."""

    column: str
    floating: bool = False

    def fails(self) -> Column:
        c = F.col(self.column)
        if self.floating:
            return c.isNull() | F.isnan(c)
        return c.isNull()

    @property
    def reason(self) -> str:
        return f"{self.column} is null"
