"""Labelled binning of a numeric column into a string category."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bins:
    """Consecutive bins between ``edges``, one label per bin.

    ``closed="left"`` gives ``[lo, hi)`` bins and ``closed="right"`` gives ``(lo, hi]``.
    Values outside all bins, NULL and NaN give NULL.
    """

    edges: tuple[float, ...]
    labels: tuple[str, ...]
    closed: str = "left"

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1:
            raise ValueError("a Bins needs exactly one more edge than labels")
        if list(self.edges) != sorted(self.edges):
            raise ValueError("bin edges must be ascending")
        if self.closed not in ("left", "right"):
            raise ValueError("closed must be 'left' or 'right'")

    def position(self, label: Column) -> Column:
        """1-based position of a label in bin order (0 when it is not a label)."""
        return F.array_position(F.array(*[F.lit(x) for x in self.labels]), label)


def bin_column(col: Column | str, bins: Bins) -> Column:
    """``CASE WHEN`` chain over the bins; there is no ``ELSE``, so misses are NULL."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for lo, hi, label in zip(bins.edges[:-1], bins.edges[1:], bins.labels):
        if bins.closed == "left":
            cond = (c >= F.lit(lo)) & (c < F.lit(hi))
        else:
            cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    # NaN compares greater than every number in Spark; make it miss explicitly.
    return F.when(~F.isnan(c.cast("double")), expr)
