"""Balanced-panel selection: keep the entities observed in the most periods.

"Balanced" means best covered: an entity stays when its row count equals the largest row
count of its group, even if no entity covers every selected year. Counting happens after
conversion and the year filter, so the conversion factor can change the membership.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.operators.keys import join_on_keys


def observation_counts(df: DataFrame, keys: list[str], entity: str = "countrycode",
                       period: str = "year") -> DataFrame:
    """Per ``keys`` and entity: ``n_rows`` and the first and last period present."""
    return df.groupBy(*keys, entity).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(period).alias("first_year"),
        F.max(period).alias("last_year"),
    )


def balanced_members(df: DataFrame, keys: list[str], entity: str = "countrycode") -> DataFrame:
    """``keys, entity, n_rows`` of the entities whose row count is the largest of their group.

    Counting is a partial aggregate, so an entity holding a large share of the rows costs no
    more than any other. The largest count per group is a table of one row per group; without
    keys it is a scalar subquery.
    """
    counts = df.groupBy(*keys, entity).agg(F.count(F.lit(1)).alias("n_rows"))
    if not keys:
        best = counts.select(F.max("n_rows")).scalar()
        return counts.where(F.col("n_rows") == best)
    best = counts.groupBy(*keys).agg(F.max("n_rows").alias("_best"))
    return (
        join_on_keys(counts, best, keys)
        .where(F.col("n_rows") == F.col("_best"))
        .drop("_best")
    )


def keep_members(df: DataFrame, members: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``df`` whose ``on`` values occur in ``members`` (a semi join).

    ``members`` holds one row per entity; Spark broadcasts it when it passes the size threshold,
    so the panel rows are filtered where they lie, without a shuffle.
    """
    return join_on_keys(df, members.select(*on), on, "left_semi")
