"""Sums over all other members of a group, for each member."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Members of a group are dealt into so many parts, so that no task needs all rows of a large group.
PARTS = 256


def _sums_beside(df: DataFrame, keys: list[str], member: str, columns: list[str], prefix: str) -> DataFrame:
    """``df`` with the sums of the rows before and after each row of its ``keys``, zero if there are none."""
    # Two running sums from both ends; a frame that ends at the last row would be summed anew for each row.
    ends = [Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
            for order in (F.col(member).asc(), F.col(member).desc())]
    zero = F.lit(0)
    return df.withColumns({prefix + c: F.coalesce(F.sum(c).over(ends[0]), zero) + F.coalesce(F.sum(c).over(ends[1]), zero)
                           for c in columns})


def sums_of_others(df: DataFrame, keys: list[str], member: str, columns: list[str]) -> DataFrame:
    """``df`` with ``others_<column>`` for each of ``columns``: its sum over the group's other members.

    ``df`` holds one row per ``keys`` and ``member``. Others are added up, never subtracted from the
    total, so the sums stay accurate where one member holds nearly everything. NULLs count as zero.
    """
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(member), F.lit(PARTS)))
    parts = dealt.groupBy(*keys, "_part").agg(*[F.sum(c).alias(c) for c in columns])
    parts = _sums_beside(parts, keys, "_part", columns, "_outside_").drop(*columns)
    inside = _sums_beside(dealt, [*keys, "_part"], member, columns, "_inside_")
    return inside.join(parts, [*keys, "_part"]).select(
        *df.columns, *[(F.col(f"_inside_{c}") + F.col(f"_outside_{c}")).alias(f"others_{c}") for c in columns])
