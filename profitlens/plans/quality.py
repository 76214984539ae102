"""Quarantine reports: the raw rows and cells the panels do not use, each with its reason.

They let a data team see why an economy or a year is missing from a series without rerunning
the panel build by hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profitlens.functions.columns import all_present
from profitlens.plans.country_panel import (
    FIRST_YEAR,
    KEYS,
    RAW_COLUMNS,
    REQUIRED,
    raw_country_accounts,
)
from profitlens.plans.industry_panel import (
    EXCLUDED,
    VARIABLES,
    YEARS,
    distinct_accounts,
)

COUNTRY_REASONS = ("superseded", "repeat", "before_1950", "incomplete")
INDUSTRY_REASONS = ("no_name", "excluded", "no_parity", "no_exchange_rate", "unknown_variable")


def country_rows_rejected(raw: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """Every raw national-accounts row the country panel does not use, with ``reason``.

    The first reason that applies: ``superseded`` (a later load of the same key exists),
    ``repeat`` (an exact copy of the row the panel uses), ``before_1950``, ``incomplete``.
    Identical rejected rows appear as often as they occur.

    The accounts are read once: copies are counted per distinct row, and the latest load of a key
    is found among these.
    """
    copies = raw_country_accounts(raw).groupBy(*RAW_COLUMNS).agg(F.count("*").cast("int").alias("_n"))
    latest = F.max("loaded_at").over(Window.partitionBy(*KEYS))
    unused = F.when(F.col("year") < first_year, "before_1950").when(~all_present(REQUIRED), "incomplete")
    extra = F.array_repeat(F.lit("repeat"), F.col("_n") - 1)
    reasons = F.when(F.col("loaded_at") < latest, F.array_repeat(F.lit("superseded"), F.col("_n"))).when(
        unused.isNull(), extra).otherwise(F.concat(extra, F.array(unused)))
    return copies.select(*RAW_COLUMNS, reasons.alias("_reasons")).select(
        *RAW_COLUMNS, F.explode("_reasons").alias("reason"))


def industry_cells_rejected(accounts: DataFrame, names: DataFrame, parities: DataFrame,
                            rates: DataFrame, years=YEARS, excluded=EXCLUDED,
                            variables=VARIABLES) -> DataFrame:
    """Every (country, code, variable, year) cell the industry panel does not carry.

    The first reason that applies: ``no_name`` (no entry in the names sheet), ``excluded``,
    ``no_parity``, ``no_exchange_rate`` (no rate row for the economy and year), and
    ``unknown_variable`` for variables the panel has no column for. NULL cells count as cells;
    exact repeat rows count once. Every lookup is one row per key, joined to the cells.
    """
    rows = distinct_accounts(accounts, years)
    cells = rows.select(
        "country", "code", "variable",
        F.explode(F.array(*[F.lit(y) for y in years])).alias("year"),
    )
    named = names.select(F.col("Acronym").alias("country")).distinct().withColumn("_named", F.lit(True))
    has_ppp = parities.select(F.col("countrycode").alias("country"), "year").withColumn(
        "_ppp", F.lit(True)
    )
    has_xr = rates.select(F.col("countrycode").alias("country"), "year").withColumn(
        "_xr", F.lit(True)
    )
    joined = (
        cells.join(named, "country", "left")
        .join(has_ppp, ["country", "year"], "left")
        .join(has_xr, ["country", "year"], "left")
    )
    reason = (
        F.when(F.col("_named").isNull(), F.lit("no_name"))
        .when(F.col("country").isin(list(excluded)), F.lit("excluded"))
        .when(F.col("_ppp").isNull(), F.lit("no_parity"))
        .when(F.col("_xr").isNull(), F.lit("no_exchange_rate"))
        .when(~F.col("variable").isin(list(variables)), F.lit("unknown_variable"))
    )
    return joined.select("country", "code", "variable", F.col("year").cast("int"),
                         reason.alias("reason")).where(F.col("reason").isNotNull())
