"""Column-expression helpers shared by the operators (all JVM-side built-ins)."""

from tierline.functions.numeric import (
    exact_mean,
    nan_to_null,
    present,
    round_half_even,
)
from tierline.functions.bins import Bins, bin_column
from tierline.functions.rules import InRange, NotNull, OneOf, Rule

__all__ = [
    "Bins",
    "InRange",
    "NotNull",
    "OneOf",
    "Rule",
    "bin_column",
    "exact_mean",
    "nan_to_null",
    "present",
    "round_half_even",
]
