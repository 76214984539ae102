"""Column expressions shared by every job: null-safe division, strict sums, clean doubles.

All of them are built-in Spark expressions, so they stay inside generated code.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_double(c: str | Column) -> Column:
    """The value as a double, with NaN turned into NULL.

    Spark treats ``NaN != 0`` and ``NaN > 0`` as true, so a NaN left in the data would pass the
    zero and sign filters that the profit measures rely on.
    """
    c = as_col(c).cast("double")
    return F.when(~F.isnan(c), c)


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator``; NULL when the divisor is zero or either side is NULL."""
    return F.try_divide(as_col(numerator), as_col(denominator))


def strict_sum(c: str | Column) -> Column:
    """Sum of a group that is NULL as soon as one term is NULL.

    Spark's ``sum`` skips NULLs, which would divide totals taken over different rows. Both
    halves are ordinary partial aggregates, so the guard keeps map-side combining.
    """
    c = as_col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def all_present(cols: Iterable[str | Column]) -> Column:
    """True when none of ``cols`` is NULL (the complete-case rule)."""
    condition = F.lit(True)
    for c in cols:
        condition = condition & as_col(c).isNotNull()
    return condition
