"""Revised rows as they stood at earlier times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profitlens.operators.latest import latest_per_key

VALID_FROM = "valid_from"
VALID_UNTIL = "valid_until"


def utc_month(moment: Column | str) -> Column:
    """The first day of the month of a timestamp in UTC, whatever the session's time zone."""
    days = F.floor(F.unix_micros(moment) / F.lit(86_400_000_000)).cast("int")
    return F.trunc(F.date_from_unix_date(days), "month")


def monthly_revisions(df: DataFrame, keys: list[str], order: str = "loaded_at") -> DataFrame:
    """Every row that was the latest of its ``keys`` at the end of some month, and how long it was.

    It counts for the months from ``valid_from`` to before ``valid_until``, which is NULL for the row
    that still counts. Rows of a key replaced within their month, and exact repeats, are left out. A
    key has at most one row a month, so the window over a key stays small.
    """
    latest = latest_per_key(df.withColumn(VALID_FROM, utc_month(F.col(order))), [*keys, VALID_FROM], order)
    following = Window.partitionBy(*keys).orderBy(VALID_FROM)
    return latest.withColumn(VALID_UNTIL, F.lead(VALID_FROM).over(following))


def counts_in(month: Column) -> Column:
    """Whether a row of :func:`monthly_revisions` was the latest one at the end of ``month``."""
    return (month >= F.col(VALID_FROM)) & (F.col(VALID_UNTIL).isNull() | (month < F.col(VALID_UNTIL)))
