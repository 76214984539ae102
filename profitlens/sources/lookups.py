"""Lookup tables: exchange rates, purchasing power parities and income classes.

Raw files are read by column name, so wider files work. Each lookup ends with one row per key;
a key that would need a choice between two different values fails the job instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.functions.columns import clean_double


def single_value_per_key(df: DataFrame, keys: list[str], value: str, what: str) -> DataFrame:
    """One row per key of ``df``, carrying its only value of ``value``.

    Exact repeats collapse. Two different values for one key (a NULL and a number count as
    different) raise an error when the value is used. The check is a single partial aggregate:
    map-side combining absorbs repeated keys before the shuffle.
    """
    v = F.col(value)
    grouped = df.groupBy(*keys).agg(
        F.min(v).alias("_lo"),
        F.max(v).alias("_hi"),
        F.count(v).alias("_present"),
        F.count(F.lit(1)).alias("_rows"),
    )
    conflict = (F.col("_lo") != F.col("_hi")) | (
        (F.col("_present") > 0) & (F.col("_present") < F.col("_rows"))
    )
    message = F.concat(
        F.lit(f"two different {what} for one key: "),
        F.to_json(F.struct(*[F.col(k) for k in keys])),
    )
    return grouped.select(
        *keys, F.when(conflict, F.raise_error(message)).otherwise(F.col("_hi")).alias(value)
    )


def _rate_rows(raw: DataFrame, value: str) -> DataFrame:
    return raw.select(
        F.col("LOCATION").alias("countrycode"),
        F.col("TIME").cast("int").alias("year"),
        clean_double("Value").alias(value),
    ).where(F.col("countrycode").isNotNull() & F.col("year").isNotNull())


def exchange_rates(raw: DataFrame) -> DataFrame:
    """``countrycode, year, xr``: national currency per US dollar.

    Missing and zero rates are dropped, so a zero can never be divided by.
    """
    rows = _rate_rows(raw, "xr").where(F.col("xr").isNotNull() & (F.col("xr") != 0))
    return single_value_per_key(rows, ["countrycode", "year"], "xr", "exchange rates")


def parities(raw: DataFrame) -> DataFrame:
    """``countrycode, year, ppp``. Zero and missing parities stay as rows.

    A zero or missing parity still counts as a match for the industry panel, and a zero parity
    blanks the converted amounts of its year instead of removing the row.
    """
    return single_value_per_key(
        _rate_rows(raw, "ppp"), ["countrycode", "year"], "ppp", "parities"
    )


def income_classes(raw: DataFrame) -> DataFrame:
    """``countrycode, wb_income_group``, one row per economy; a repeated code fails the job."""
    grouped = raw.groupBy("countrycode").agg(
        F.count(F.lit(1)).alias("_rows"), F.max("wb_income_group").alias("_group")
    )
    message = F.concat(F.lit("income class given twice for "), F.col("countrycode"))
    return grouped.select(
        "countrycode",
        F.when(F.col("_rows") > 1, F.raise_error(message))
        .otherwise(F.col("_group"))
        .alias("wb_income_group"),
    )
