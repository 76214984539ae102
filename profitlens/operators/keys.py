"""Joining per-group results back onto rows, with or without group keys."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on the columns named ``keys``, keeping one copy of each key.

    Rows whose key is NULL never match, as in SQL; the jobs drop NULL group keys before
    grouping. Spark broadcasts ``right`` when it passes the size threshold and otherwise
    shuffles both sides by key; adaptive execution splits a skewed key's partition.
    """
    return left.join(right, keys, how)


def attach_per_key(rows: DataFrame, per_key: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Add ``column`` of ``per_key`` (one row per key) to every row of ``rows``.

    Without keys, ``per_key`` has a single row: its value is attached as a scalar subquery,
    evaluated once, rather than through a join without keys.
    """
    if not keys:
        return rows.withColumn(column, per_key.select(column).scalar())
    return join_on_keys(rows, per_key.select(*keys, column), keys, "left")
