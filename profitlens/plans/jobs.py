"""Named jobs: each takes a Spark session and the folder holding the raw tables.

Every job reads the raw tables of the folder, builds its plan from the library's operators and
returns a lazy DataFrame. Jobs that write tables put them in a fresh folder under the session's
shared folder (``spark.checkpoint.dir``) and return the rows read back from what was written.
Parameters are the dashboard defaults: parities, from 1960 (2000 for industries), no end
year.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlens.config import new_output_dir
from profitlens.operators import catalog
from profitlens.plans import (
    comparison,
    dashboard,
    decomposition,
    influence,
    inputs,
    names,
    quality,
    rate_change,
    vintages,
    year_ranges,
)
from profitlens.plans import country_rates as cr
from profitlens.plans import industry_rates as ir
from profitlens.plans.industry_panel import AMOUNT_VARIABLES, industry_economies, industry_members
from profitlens.plans.profitability import profitability
from profitlens.sources.csv import export_csv
from profitlens.sources.tables import (
    INCOME_CLASSES,
    INDUSTRY_ACCOUNTS,
    INDUSTRY_NAMES,
    read_table,
    write_and_read_back,
)

# Country names whose availability in the industry panel is checked; the first is the
# dashboard's default country.
REQUESTED_COUNTRIES = ["United States", "United Kingdom", "Taiwan"]


# Lookup tables -------------------------------------------------------------------------------

def load_exchange_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Clean exchange rates written as a table: one rate per economy and year."""
    out = new_output_dir(spark, "exchange_rates")
    return write_and_read_back(spark, inputs.exchange_rates(spark, folder), out)


def load_parities(spark: SparkSession, folder: str) -> DataFrame:
    """Parities written as a table, zero and missing parities kept."""
    out = new_output_dir(spark, "parities")
    return write_and_read_back(spark, inputs.parities(spark, folder), out)


def load_income_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Income group by economy code written as a table."""
    out = new_output_dir(spark, "income_classes")
    return write_and_read_back(spark, inputs.income_classes(spark, folder), out)


# Panels --------------------------------------------------------------------------------------

def build_country_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The country panel written as a table, then read back."""
    out = new_output_dir(spark, "country_panel")
    return write_and_read_back(spark, inputs.country_panel_of(spark, folder), out)


def build_industry_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The industry panel written as a table, then read back."""
    out = new_output_dir(spark, "industry_panel")
    return write_and_read_back(spark, inputs.industry_panel_of(spark, folder), out)


# Country-panel series ------------------------------------------------------------------------

def global_rate_all(spark: SparkSession, folder: str) -> DataFrame:
    return cr.global_rate_all(inputs.country_panel_of(spark, folder))


def global_rate_balanced(spark: SparkSession, folder: str) -> DataFrame:
    return cr.global_rate_balanced(inputs.country_panel_of(spark, folder))


def group_rate_all(spark: SparkSession, folder: str) -> DataFrame:
    return cr.group_rate_all(inputs.country_panel_of(spark, folder))


def group_rate_balanced(spark: SparkSession, folder: str) -> DataFrame:
    return cr.group_rate_balanced(inputs.country_panel_of(spark, folder))


def balanced_panel_members(spark: SparkSession, folder: str) -> DataFrame:
    return cr.balanced_panel_members(inputs.country_panel_of(spark, folder))


def balanced_panel_members_by_group(spark: SparkSession, folder: str) -> DataFrame:
    return cr.balanced_panel_members_by_group(inputs.country_panel_of(spark, folder))


def observation_counts_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return cr.observation_counts_by_country(inputs.country_panel_of(spark, folder))


def country_rate_series(spark: SparkSession, folder: str) -> DataFrame:
    return cr.country_rate_series(inputs.country_panel_of(spark, folder))


def conversion_factor_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return cr.conversion_factor_comparison(inputs.country_panel_of(spark, folder))


def rate_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return cr.rate_coverage_gaps(inputs.country_panel_of(spark, folder))


# Industry-panel series -----------------------------------------------------------------------

def _amounts(spark: SparkSession, folder: str) -> DataFrame:
    """The industry panel with only the amounts that ratios of sums need."""
    return inputs.industry_panel_of(spark, folder, AMOUNT_VARIABLES)


def _industry_members(spark: SparkSession, folder: str) -> DataFrame:
    return industry_members(*inputs.industry_inputs(spark, folder))


def global_rate_from_industries(spark: SparkSession, folder: str) -> DataFrame:
    return ir.global_rate_from_industries(_amounts(spark, folder))


def country_rate_from_industries(spark: SparkSession, folder: str) -> DataFrame:
    return ir.country_rate_from_industries(_amounts(spark, folder))


def industry_global_rate(spark: SparkSession, folder: str) -> DataFrame:
    return ir.industry_global_rate(inputs.industry_panel_of(spark, folder))


def industry_country_series(spark: SparkSession, folder: str) -> DataFrame:
    return ir.industry_country_series(inputs.industry_panel_of(spark, folder))


# Public entry point ----------------------------------------------------------------------------

def profitability_default_view(spark: SparkSession, folder: str) -> DataFrame:
    """The entry point with every default: balanced world series from the country panel."""
    return profitability(country_panel=inputs.country_panel_of(spark, folder))


# World-series decompositions and trends --------------------------------------------------------

def _world(spark: SparkSession, folder: str) -> DataFrame:
    return cr.global_rate_balanced(inputs.country_panel_of(spark, folder))


def growth_decomposition_global(spark: SparkSession, folder: str) -> DataFrame:
    return decomposition.growth_of(_world(spark, folder), [])


def level_decomposition_global(spark: SparkSession, folder: str) -> DataFrame:
    return decomposition.levels_of(_world(spark, folder), [])


def linear_trend_global(spark: SparkSession, folder: str) -> DataFrame:
    return decomposition.trend_of_rop(_world(spark, folder), [], "linear")


def quadratic_trend_global(spark: SparkSession, folder: str) -> DataFrame:
    return decomposition.trend_of_rop(_world(spark, folder), [], "quadratic")


def cubic_trend_global(spark: SparkSession, folder: str) -> DataFrame:
    return decomposition.trend_of_rop(_world(spark, folder), [], "cubic")


def loess_trend_global(spark: SparkSession, folder: str) -> DataFrame:
    return decomposition.trend_of_rop(_world(spark, folder), [], "loess")


def loess_trend_grid_global(spark: SparkSession, folder: str) -> DataFrame:
    return decomposition.loess_curve(_world(spark, folder), [])


# Per-country, per-group and per-industry decompositions and trends -----------------------------

def _countries(spark: SparkSession, folder: str) -> DataFrame:
    return cr.country_rate_series(inputs.country_panel_of(spark, folder))


def _groups(spark: SparkSession, folder: str) -> DataFrame:
    return cr.group_rate_balanced(inputs.country_panel_of(spark, folder))


def _industries(spark: SparkSession, folder: str) -> DataFrame:
    return ir.industry_global_rate(inputs.industry_panel_of(spark, folder))


def _country_industries(spark: SparkSession, folder: str) -> DataFrame:
    return ir.industry_country_series(inputs.industry_panel_of(spark, folder))


COUNTRY_INDUSTRY_KEYS = ["countrycode", "code", "description"]


def growth_decomposition_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return decomposition.growth_of(_countries(spark, folder), ["countrycode"], carry=("country",))


def growth_decomposition_by_group(spark: SparkSession, folder: str) -> DataFrame:
    return decomposition.growth_of(_groups(spark, folder), [cr.GROUP])


def growth_decomposition_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    return decomposition.growth_of(_industries(spark, folder), ["description"])


def growth_decomposition_by_country_industry(spark: SparkSession, folder: str) -> DataFrame:
    return decomposition.growth_of(_country_industries(spark, folder), COUNTRY_INDUSTRY_KEYS)


def level_decomposition_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return decomposition.levels_of(_countries(spark, folder), ["countrycode"])


def level_decomposition_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    return decomposition.levels_of(_industries(spark, folder), ["description"])


def linear_trend_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return decomposition.trend_of_rop(_countries(spark, folder), ["countrycode"], "linear")


def quadratic_trend_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return decomposition.trend_of_rop(_countries(spark, folder), ["countrycode"], "quadratic")


def cubic_trend_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return decomposition.trend_of_rop(_countries(spark, folder), ["countrycode"], "cubic")


def loess_trend_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return decomposition.trend_of_rop(_countries(spark, folder), ["countrycode"], "loess")


def trend_ocr_ps_by_group(spark: SparkSession, folder: str) -> DataFrame:
    return decomposition.trend_of_levels(_groups(spark, folder), [cr.GROUP], "linear")


def linear_trend_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    return decomposition.trend_of_rop(_industries(spark, folder), ["description"], "linear")


def loess_trend_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    return decomposition.trend_of_rop(_industries(spark, folder), ["description"], "loess")


def linear_trend_by_country_industry(spark: SparkSession, folder: str) -> DataFrame:
    return decomposition.trend_of_rop(_country_industries(spark, folder), COUNTRY_INDUSTRY_KEYS,
                                      "linear")


# Catalogue -------------------------------------------------------------------------------------

def industry_list(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.numbered_values(_industry_members(spark, folder), "description")


def country_list(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.numbered_values(inputs.country_panel_of(spark, folder), "country")


def income_group_list(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.numbered_values(inputs.country_panel_of(spark, folder), cr.GROUP)


def panel_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.coverage(inputs.country_panel_of(spark, folder),
                            _industry_members(spark, folder))


def country_availability_in_industries(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.availability(spark, REQUESTED_COUNTRIES, _industry_members(spark, folder))


def panel_source_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return comparison.panel_source_comparison(
        _countries(spark, folder),
        ir.country_rate_from_industries(_amounts(spark, folder)),
    )


# Quarantine reports ----------------------------------------------------------------------------

def country_rows_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Unused national-accounts rows with their reason, written as a table and read back."""
    report = quality.country_rows_rejected(inputs.country_accounts(spark, folder))
    return write_and_read_back(spark, report, new_output_dir(spark, "country_rows_rejected"))


def industry_cells_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Industry cells that miss the panel with their reason, written as a table and read back."""
    report = quality.industry_cells_rejected(
        read_table(spark, folder, INDUSTRY_ACCOUNTS),
        read_table(spark, folder, INDUSTRY_NAMES),
        inputs.parities(spark, folder),
        inputs.exchange_rates(spark, folder),
    )
    return write_and_read_back(spark, report, new_output_dir(spark, "industry_cells_rejected"))


# CSV downloads ---------------------------------------------------------------------------------

def export_global_series_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The default world series (without the country count) as a CSV folder, read back."""
    rows = _world(spark, folder).select("year", "rop", "ps", "ocr")
    return export_csv(spark, rows, new_output_dir(spark, "global_series_csv"))


def export_group_series_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced income-group series as CSV, one sub-folder per group, read back."""
    rows = _groups(spark, folder).select(cr.GROUP, "year", "rop", "ps", "ocr")
    return export_csv(spark, rows, new_output_dir(spark, "group_series_csv"), [cr.GROUP])


def export_country_series_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Every country's stored yearly ratios as CSV, read back."""
    return export_csv(spark, _countries(spark, folder),
                      new_output_dir(spark, "country_series_csv"))


def export_industry_global_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Every industry's world series as CSV, one sub-folder per industry, read back."""
    rows = _industries(spark, folder).select("description", "year", "rop", "ps", "ocr")
    return export_csv(spark, rows, new_output_dir(spark, "industry_global_csv"),
                      group_by="description")


def export_industry_country_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Every economy-industry's stored yearly ratios as CSV, read back."""
    return export_csv(spark, _country_industries(spark, folder),
                      new_output_dir(spark, "industry_country_csv"))


# Further series of the same dashboard views -------------------------------------------------

def loess_trend_by_country_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Loess trend of every economy-industry's stored rate of profit."""
    return decomposition.trend_of_rop(_country_industries(spark, folder), COUNTRY_INDUSTRY_KEYS,
                                      "loess")


def growth_decomposition_global_from_industries(spark: SparkSession, folder: str) -> DataFrame:
    """Growth decomposition of the world series summed from the industry panel."""
    series = ir.global_rate_from_industries(_amounts(spark, folder))
    return decomposition.growth_of(series, [])


def trend_ocr_ps_global(spark: SparkSession, folder: str) -> DataFrame:
    """Straight-line trends of the default world series' output-capital ratio and profit share."""
    return decomposition.trend_of_levels(_world(spark, folder), [], "linear")


def trend_grid_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Every country's trend curves of the rate of profit, by all methods, as its chart draws them."""
    return decomposition.trend_curves(_countries(spark, folder), ["countrycode"])


def group_rate_from_industries_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly ratios of sums per geographic region, from the industry panel."""
    return ir.region_rate_from_industries(_amounts(spark, folder),
                                          read_table(spark, folder, INCOME_CLASSES))


def global_rate_vintages(spark: SparkSession, folder: str) -> DataFrame:
    """The default world series as it stood after each month of loads."""
    return vintages.global_rate_vintages(*inputs.country_inputs(spark, folder))


def dashboard_series(spark: SparkSession, folder: str) -> DataFrame:
    """Every series the dashboard shows from 1960 to 2019, under both factors, in one stored table."""
    return dashboard.store_series(
        spark, inputs.country_panel_of(spark, folder), inputs.industry_panel_of(spark, folder),
        new_output_dir(spark, "dashboard"), datetime.date(1960, 1, 2), datetime.date(2019, 1, 2))


def global_rate_change_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Every country's part in each yearly change of the default world rate of profit."""
    return rate_change.global_rate_change_by_country(inputs.country_panel_of(spark, folder))


def global_rate_without_country(spark: SparkSession, folder: str) -> DataFrame:
    """The default world rate of profit without each of its countries in turn."""
    return influence.global_rate_without_country(inputs.country_panel_of(spark, folder))


def balanced_range_choices(spark: SparkSession, folder: str) -> DataFrame:
    """For every range of years since 1960, how many countries the balanced world series keeps."""
    return year_ranges.balanced_range_choices(inputs.country_panel_of(spark, folder))


def industry_rate_dispersion(spark: SparkSession, folder: str) -> DataFrame:
    """How far the rates of profit of each economy's industries lie apart, per year."""
    return ir.industry_rate_dispersion(inputs.industry_panel_of(spark, folder))


def panel_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Economies that the country panel and the industry panel name differently."""
    return names.name_conflicts(inputs.country_panel_of(spark, folder),
                                industry_economies(*inputs.industry_inputs(spark, folder)))


def _world_and_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The balanced series of the world and of every income group, told apart by ``level, member``."""
    columns = ["year", "rop", "ps", "ocr"]
    return _world(spark, folder).select(F.lit("global").alias("level"), F.lit("").alias("member"), *columns).union(
        _groups(spark, folder).select(F.lit("group"), cr.GROUP, *columns))


def trend_grid_world_and_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The trend curves in the world's and the income groups' charts, by all methods."""
    curves = decomposition.measure_curves(_world_and_groups(spark, folder), ["level", "member"])
    return curves.withColumnRenamed("member", cr.GROUP)


def loess_chart_curves(spark: SparkSession, folder: str) -> DataFrame:
    """The loess curves of the rate of profit as charts draw them: world, income groups and countries."""
    columns = ["level", "member", "year", "rop"]
    countries = _countries(spark, folder).select(F.lit("country"), "countrycode", "year", "rop")
    series = _world_and_groups(spark, folder).select(*columns).union(countries)
    return decomposition.blended_curves(series, ["level", "member"])
