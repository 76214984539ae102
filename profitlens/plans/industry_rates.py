"""Rate-of-profit series from the industry panel: world, country and industry level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.functions.columns import all_present, ratio, strict_sum
from profitlens.operators.dispersion import dispersion
from profitlens.operators.measures import AMOUNTS, FACTORS, convert_currency, rate_series, year_range
from profitlens.plans.industry_panel import PANEL_COLUMNS
from profitlens.plans.plain_sql import INDUSTRY_PANEL_CTE

DEFAULT_START = 1960
INDUSTRY_START = 2000
SERIES_COLUMNS = ["year", "rop", "ps", "ocr", "n_countries"]

# How far the industries' rates lie apart, in plain SQL (DuckDB).
INDUSTRY_RATE_DISPERSION_SQL = "WITH " + INDUSTRY_PANEL_CTE + """,
kept AS (SELECT * FROM complete WHERE capital > 0 AND year >= 2000),
means AS (
  SELECT countrycode, year, count(*) AS n, sum(capital) AS k, sum(capital * rop) / sum(capital) AS mean_rop,
    median(rop) AS median_rop
  FROM kept GROUP BY 1, 2)
SELECT m.countrycode, m.year, any_value(m.n)::BIGINT AS n_industries, any_value(m.mean_rop) AS mean_rop,
  sqrt(sum(c.capital / m.k * (c.rop - m.mean_rop) ** 2)) AS sd_rop, any_value(m.median_rop) AS median_rop
FROM kept c JOIN means m ON m.countrycode = c.countrycode AND m.year = c.year
GROUP BY 1, 2"""


def economy_panel(panel: DataFrame) -> DataFrame:
    """The amounts of each economy and year, summed over its industries in national currency.

    One missing amount makes its sum missing. Both conversion rates stay, so the series that don't tell
    industries apart can be computed from these few rows instead of the whole industry panel.
    """
    return panel.groupBy("countrycode", "country", "year", *FACTORS).agg(
        *[strict_sum(a).alias(a) for a in AMOUNTS])


def global_rate_from_industries(panel: DataFrame, factor: str = "ppp",
                                start: int | None = DEFAULT_START,
                                end: int | None = None) -> DataFrame:
    """World ratios of sums over all economies and industries, converted by ``factor``.

    No complete-case, zero-capital or balance filter: one missing amount blanks its year.
    """
    rows = year_range(convert_currency(panel, factor), start, end)
    return rate_series(rows, []).select(*SERIES_COLUMNS)


def region_rate_from_industries(panel: DataFrame, regions: DataFrame, factor: str = "ppp",
                                start: int | None = DEFAULT_START,
                                end: int | None = None) -> DataFrame:
    """The ratios of :func:`global_rate_from_industries` within each geographic region.

    ``regions`` gives the ``region`` of each ``countrycode``; economies without one are left out.
    """
    rows = panel.join(regions.select("countrycode", "region"), "countrycode")
    rows = year_range(convert_currency(rows, factor), start, end)
    return rate_series(rows, ["region"]).select("region", *SERIES_COLUMNS)


def country_rate_from_industries(panel: DataFrame, start: int | None = DEFAULT_START,
                                 end: int | None = None,
                                 country: str | None = None) -> DataFrame:
    """Per country name and year: industries summed in national currency, then the ratios."""
    rows = year_range(panel, start, end)
    if country is not None:
        rows = rows.where(F.col("country") == F.lit(country))
    sums = rows.groupBy("country", "year").agg(
        strict_sum("capital").alias("capital"),
        strict_sum("profit").alias("profit"),
        strict_sum("output").alias("output"),
    )
    ratios = sums.withColumns(
        {"ocr": ratio("output", "capital"), "ps": ratio("profit", "output")}
    )
    return ratios.withColumn("rop", 100 * F.col("ocr") * F.col("ps")).select(
        "country", "year", "capital", "profit", "output", "ocr", "ps", "rop"
    )


def complete_rows(panel: DataFrame) -> DataFrame:
    """Panel rows without a NULL in any column and with non-zero capital.

    Every variable counts, even ones no ratio uses; zero output or capital already leaves a
    NULL ratio, so those rows go too.
    """
    return panel.where(all_present(PANEL_COLUMNS) & (F.col("capital") != 0))


def _select_industry(rows: DataFrame, industry: str | None) -> DataFrame:
    if industry is not None:
        rows = rows.where(F.col("description") == F.lit(industry))
    return rows


def industry_global_rate(panel: DataFrame, factor: str = "ppp",
                         start: int | None = INDUSTRY_START, end: int | None = None,
                         industry: str | None = None) -> DataFrame:
    """Per industry description and year: world ratios of sums over complete rows.

    The complete-case and capital rules apply before conversion, so a zero parity keeps its
    rows and blanks the ratios of that industry-year.
    """
    rows = _select_industry(complete_rows(panel), industry)
    rows = year_range(convert_currency(rows, factor), start, end)
    return rate_series(rows, ["description"]).select("description", *SERIES_COLUMNS)


def industry_country_series(panel: DataFrame, start: int | None = INDUSTRY_START,
                            end: int | None = None, industry: str | None = None,
                            country: str | None = None) -> DataFrame:
    """Each economy-industry's stored yearly ``ocr, ps, rop`` from complete rows."""
    rows = year_range(_select_industry(complete_rows(panel), industry), start, end)
    if country is not None:
        rows = rows.where(F.col("country") == F.lit(country))
    return rows.select("countrycode", "country", "code", "description", "year",
                       "ocr", "ps", "rop")


def industry_rate_dispersion(panel: DataFrame, start: int | None = INDUSTRY_START,
                             end: int | None = None) -> DataFrame:
    """Per economy and year, how far the rates of profit of its industries lie apart.

    Over complete rows with capital above zero: the mean weighted by capital, the deviation from it and
    the median. Rates that equalise would bring the deviation down over the years. Only proportions of
    capital count, so the currency doesn't matter.
    """
    rows = year_range(complete_rows(panel), start, end).where(F.col("capital") > 0)
    return dispersion(rows, ["countrycode", "year"], "rop", "capital").select(
        "countrycode", "year", F.col("n").alias("n_industries"), F.col("mean").alias("mean_rop"),
        F.col("sd").alias("sd_rop"), F.col("median").alias("median_rop"))
