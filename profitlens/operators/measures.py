"""Profit measures: per-row ratios, currency conversion and ratios of sums per group.

The rate of profit (``rop``, percent), profit share (``ps``) and output-capital ratio (``ocr``)
of a group are always ratios of summed amounts, never means of row ratios.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.functions.columns import ratio, strict_sum
from profitlens.operators.keys import attach_per_key

AMOUNTS = ("capital", "output", "profit")
FACTORS = ("ppp", "xr")


def check_factor(factor: str) -> str:
    """The conversion column for ``factor`` (``ppp`` or ``xr``, any case); others are rejected."""
    name = str(factor).lower()
    if name not in FACTORS:
        raise ValueError(f"unknown conversion factor {factor!r}; use 'ppp' or 'xr'")
    return name


def net_measures(df: DataFrame) -> DataFrame:
    """Country-panel measures from gross output ``G``, capital ``K``, labour share and depreciation.

    ``profit = (1 - lab_share)*G - delta*K``, ``output = G - delta*K``, ``rop = 100*profit/K`` and
    ``ps = (1 - lab_share) - delta*K/G``: the row's profit share is taken over *gross* output,
    while sums over rows use the netted ``output``. ``ocr`` is the input's own ratio.
    """
    g, k = F.col("gross_output"), F.col("capital")
    share, delta = F.col("lab_share"), F.col("delta")
    return df.withColumns(
        {
            "profit": (1 - share) * g - delta * k,
            "output": g - delta * k,
        }
    ).withColumns(
        {
            "rop": 100 * ratio("profit", k),
            "ps": (1 - share) - ratio(delta * k, g),
        }
    )


def gross_ratios(df: DataFrame) -> DataFrame:
    """``ocr = output/capital``, ``ps = profit/output``, ``rop = 100*ps*ocr``; NULL on zero divisors."""
    return df.withColumns(
        {"ocr": ratio("output", "capital"), "ps": ratio("profit", "output")}
    ).withColumn("rop", 100 * F.col("ps") * F.col("ocr"))


def convert_currency(df: DataFrame, factor: str, amounts=AMOUNTS) -> DataFrame:
    """Rows with a ``factor`` rate, with ``amounts`` divided by it (a zero rate gives NULL amounts)."""
    f = F.col(check_factor(factor))
    return df.where(f.isNotNull()).withColumns({a: ratio(a, f) for a in amounts})


def as_year(bound: int | datetime.date) -> int:
    """A year, given as a number or as any day of it."""
    return bound.year if isinstance(bound, datetime.date) else int(bound)


def year_range(df: DataFrame, start: int | datetime.date | None = None,
               end: int | datetime.date | None = None, period: str = "year") -> DataFrame:
    """Rows with ``start <= period <= end``, both years or dates; an omitted bound is open."""
    if start is not None:
        df = df.where(F.col(period) >= F.lit(as_year(start)))
    if end is not None:
        df = df.where(F.col(period) <= F.lit(as_year(end)))
    return df


def ratios_of_sums(df: DataFrame, keys: list[str], period: str = "year") -> DataFrame:
    """Per ``keys`` and period: ``rop, ps, ocr`` from strict sums of capital, output and profit.

    One NULL amount blanks the sum it belongs to and every ratio using that sum.
    """
    sums = df.groupBy(*keys, period).agg(
        strict_sum("capital").alias("_k"),
        strict_sum("output").alias("_y"),
        strict_sum("profit").alias("_p"),
    )
    return sums.select(
        *keys,
        period,
        (100 * ratio("_p", "_k")).alias("rop"),
        ratio("_p", "_y").alias("ps"),
        ratio("_y", "_k").alias("ocr"),
    )


def entity_count(df: DataFrame, keys: list[str], entity: str = "countrycode") -> DataFrame:
    """Exact number of distinct ``entity`` values per ``keys`` over all periods."""
    return df.groupBy(*keys).agg(F.count_distinct(entity).alias("n_countries"))


def rate_series(df: DataFrame, keys: list[str], entity: str = "countrycode",
                period: str = "year") -> DataFrame:
    """Yearly ratios of sums per ``keys``, each row carrying the group's ``n_countries``."""
    series = ratios_of_sums(df, keys, period)
    return attach_per_key(series, entity_count(df, keys, entity), keys, "n_countries")
