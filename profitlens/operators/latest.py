"""Latest version of each keyed row, for tables that receive revised loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: str = "loaded_at") -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order``, all columns unchanged.

    Exact repeats collapse into one row. ``max_by`` is a partial aggregate, so a key that is
    loaded many times is reduced map-side before the shuffle, and no sort is needed.
    """
    others = [c for c in df.columns if c not in keys]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order)).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in others]).select(
        *df.columns
    )
