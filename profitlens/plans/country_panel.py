"""The country-by-year panel built from national accounts.

Steps: the latest load of each (countrycode, year); years from 1950; complete cases over the
eight columns the measures use; net profit measures; then the income group and both
conversion rates attached by left joins, so rows without a rate stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.functions.columns import all_present, clean_double
from profitlens.operators.latest import latest_per_key
from profitlens.operators.measures import net_measures

KEYS = ["countrycode", "year"]
# Columns of the national accounts that must all be present for a row to enter the panel.
REQUIRED = ["countrycode", "country", "year", "delta", "LabShare", "rhonatcur", "Knatcur",
            "XGDPnatcur"]
RAW_COLUMNS = REQUIRED + ["pop", "loaded_at"]
PANEL_COLUMNS = ["countrycode", "country", "year", "delta", "lab_share", "capital", "output",
                 "profit", "ocr", "ps", "rop", "wb_income_group", "ppp", "xr"]
FIRST_YEAR = 1950


def raw_country_accounts(raw: DataFrame) -> DataFrame:
    """The raw account columns by name, with doubles cleaned of NaN."""
    doubles = ["delta", "LabShare", "rhonatcur", "Knatcur", "XGDPnatcur", "pop"]
    return raw.select(
        F.col("countrycode").cast("string"),
        F.col("country").cast("string"),
        F.col("year").cast("int"),
        *[clean_double(c).alias(c) for c in doubles],
        F.col("loaded_at").cast("timestamp"),
    ).select(*RAW_COLUMNS)


def current_accounts(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The latest load of every (countrycode, year) with ``columns`` (default: all raw ones).

    Only the listed columns enter the latest-row aggregate, so the scan reads no others.
    """
    keep = RAW_COLUMNS if columns is None else [c for c in RAW_COLUMNS if c in set(columns)]
    return latest_per_key(raw_country_accounts(raw).select(*keep), KEYS, "loaded_at")


# Columns the panel needs from each current account row.
PANEL_INPUT = REQUIRED + ["loaded_at"]


def qualifies(first_year: int = FIRST_YEAR):
    """True for current account rows that enter the panel: year floor and complete cases."""
    return (F.col("year") >= first_year) & all_present(REQUIRED)


def panel_rows(current: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """Measures of the current accounts that pass the year floor and the complete-case rule."""
    return panel_measures(current.where(qualifies(first_year)))


def panel_measures(current: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Net measures of current account rows, whether or not they qualify for the panel.

    Columns named in ``carry`` are passed through unchanged.
    """
    return net_measures(
        current.select(
            *carry,
            "countrycode",
            "country",
            "year",
            "delta",
            F.col("LabShare").alias("lab_share"),
            F.col("Knatcur").alias("capital"),
            F.col("XGDPnatcur").alias("gross_output"),
            F.col("rhonatcur").alias("ocr"),
        )
    )


def attach_lookups(rows: DataFrame, classes: DataFrame, parities: DataFrame,
                   rates: DataFrame) -> DataFrame:
    """Left-join income group by code and both rates by code and year.

    The lookups hold one row per key (they fail otherwise), so the joins never multiply rows.
    Spark broadcasts each lookup when it passes the size threshold.
    """
    return (
        rows.join(classes, "countrycode", "left")
        .join(parities, KEYS, "left")
        .join(rates, KEYS, "left")
    )


def country_panel(accounts: DataFrame, classes: DataFrame, parities: DataFrame,
                  rates: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """The country panel: one row per (countrycode, year), columns ``PANEL_COLUMNS``.

    ``accounts`` is the raw national-accounts table; ``classes``, ``parities`` and ``rates``
    are the prepared lookups of :mod:`profitlens.sources.lookups`.
    """
    rows = panel_rows(current_accounts(accounts, PANEL_INPUT), first_year)
    return attach_lookups(rows, classes, parities, rates).select(*PANEL_COLUMNS)
