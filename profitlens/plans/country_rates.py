"""Rate-of-profit series from the country panel: world, income group and country level.

World and group series are ratios of sums over converted amounts; the balanced variants keep
only the entities with the most observations in the selected years. Every function takes the
panel and returns a lazy DataFrame; one call computes every group at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.operators.balance import balanced_members, keep_members, observation_counts
from profitlens.operators.keys import attach_per_key
from profitlens.operators.measures import (
    convert_currency,
    rate_series,
    ratios_of_sums,
    year_range,
)

DEFAULT_START = 1960
GROUP = "wb_income_group"
SERIES_COLUMNS = ["year", "rop", "ps", "ocr", "n_countries"]


def converted_rows(panel: DataFrame, factor: str = "ppp", start: int | None = DEFAULT_START,
                   end: int | None = None) -> DataFrame:
    """Panel rows with a rate, amounts in US dollars, inside the year range."""
    return year_range(convert_currency(panel, factor), start, end)


def _grouped_rows(panel: DataFrame, factor: str, start, end, group: str | None) -> DataFrame:
    rows = converted_rows(panel, factor, start, end).where(F.col(GROUP).isNotNull())
    if group is not None:
        rows = rows.where(F.col(GROUP) == F.lit(group))
    return rows


def balanced_series(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Ratios of sums per ``keys`` over each group's best-covered countries."""
    members = balanced_members(rows, keys)
    series = ratios_of_sums(keep_members(rows, members, [*keys, "countrycode"]), keys)
    n = members.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_countries"))
    return attach_per_key(series, n, keys, "n_countries")


def global_rate_all(panel: DataFrame, factor: str = "ppp", start: int | None = DEFAULT_START,
                    end: int | None = None) -> DataFrame:
    """World ``year, rop, ps, ocr, n_countries`` over every country with a rate."""
    return rate_series(converted_rows(panel, factor, start, end), []).select(*SERIES_COLUMNS)


def global_rate_balanced(panel: DataFrame, factor: str = "ppp",
                         start: int | None = DEFAULT_START, end: int | None = None) -> DataFrame:
    """World series restricted to the countries with the most observations (the default view)."""
    return balanced_series(converted_rows(panel, factor, start, end), []).select(*SERIES_COLUMNS)


def group_rate_all(panel: DataFrame, factor: str = "ppp", start: int | None = DEFAULT_START,
                   end: int | None = None, group: str | None = None) -> DataFrame:
    """Per income group, ratios of sums over all its countries; unclassified countries left out."""
    rows = _grouped_rows(panel, factor, start, end, group)
    return rate_series(rows, [GROUP]).select(GROUP, *SERIES_COLUMNS)


def group_rate_balanced(panel: DataFrame, factor: str = "ppp",
                        start: int | None = DEFAULT_START, end: int | None = None,
                        group: str | None = None) -> DataFrame:
    """Per income group, ratios of sums over the group's best-covered countries."""
    rows = _grouped_rows(panel, factor, start, end, group)
    return balanced_series(rows, [GROUP]).select(GROUP, *SERIES_COLUMNS)


def balanced_panel_members(panel: DataFrame, factor: str = "ppp",
                           start: int | None = DEFAULT_START, end: int | None = None) -> DataFrame:
    """``countrycode, n_rows`` of the countries the balanced world series keeps."""
    return balanced_members(converted_rows(panel, factor, start, end), []).select(
        "countrycode", "n_rows"
    )


def balanced_panel_members_by_group(panel: DataFrame, factor: str = "ppp",
                                    start: int | None = DEFAULT_START,
                                    end: int | None = None) -> DataFrame:
    """``wb_income_group, countrycode, n_rows`` of the countries each balanced group keeps."""
    rows = _grouped_rows(panel, factor, start, end, None)
    return balanced_members(rows, [GROUP]).select(GROUP, "countrycode", "n_rows")


def observation_counts_by_country(panel: DataFrame, factor: str = "ppp",
                                  start: int | None = DEFAULT_START,
                                  end: int | None = None) -> DataFrame:
    """Rows per country after conversion and the year filter, with the first and last year."""
    return observation_counts(converted_rows(panel, factor, start, end), []).select(
        "countrycode", "n_rows", "first_year", "last_year"
    )


def country_rate_series(panel: DataFrame, start: int | None = DEFAULT_START,
                        end: int | None = None, country: str | None = None) -> DataFrame:
    """Each country's stored yearly ``ocr, ps, rop``: no conversion and no sums.

    The stored ``ps`` is profit over gross output, so it differs from a one-country aggregate;
    ``rop`` agrees with it.
    """
    rows = year_range(panel, start, end)
    if country is not None:
        rows = rows.where(F.col("country") == F.lit(country))
    return rows.select("countrycode", "country", "year", "ocr", "ps", "rop")


def conversion_factor_comparison(panel: DataFrame, start: int | None = DEFAULT_START,
                                 end: int | None = None) -> DataFrame:
    """World ratios of sums under parities and under exchange rates, side by side per year."""
    def suffixed(factor: str) -> DataFrame:
        series = global_rate_all(panel, factor, start, end)
        return series.select(
            "year", *[F.col(c).alias(f"{c}_{factor}") for c in SERIES_COLUMNS[1:]]
        )

    return suffixed("ppp").join(suffixed("xr"), "year", "full_outer").select(
        "year",
        *[f"{c}_ppp" for c in SERIES_COLUMNS[1:]],
        *[f"{c}_xr" for c in SERIES_COLUMNS[1:]],
    )


def rate_coverage_gaps(panel: DataFrame) -> DataFrame:
    """Per country: panel years, and how many lack a parity, have a zero one, or lack a rate."""
    return panel.groupBy("countrycode").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.count_if(F.col("ppp").isNull()).alias("no_ppp"),
        F.count_if(F.col("ppp") == 0).alias("zero_ppp"),
        F.count_if(F.col("xr").isNull()).alias("no_xr"),
    )
