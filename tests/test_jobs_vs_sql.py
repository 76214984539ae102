"""Every job with a plain-SQL statement of its result matches DuckDB on the test tables.

Runs on the regular tables and on the copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from profitlens.plans import jobs
from profitlens.plans import plain_sql as sql
from profitlens.plans.industry_rates import INDUSTRY_RATE_DISPERSION_SQL
from profitlens.plans.influence import GLOBAL_RATE_WITHOUT_COUNTRY_SQL
from profitlens.plans.names import PANEL_NAME_CONFLICTS_SQL
from profitlens.plans.rate_change import GLOBAL_RATE_CHANGE_BY_COUNTRY_SQL
from profitlens.plans.year_ranges import BALANCED_RANGE_CHOICES_SQL
from tests.compare import assert_same_rows, duckdb_rows

CASES = {
    "load_exchange_rates": (jobs.load_exchange_rates, sql.LOAD_EXCHANGE_RATES_SQL),
    "load_parities": (jobs.load_parities, sql.LOAD_PARITIES_SQL),
    "load_income_classes": (jobs.load_income_classes, sql.LOAD_INCOME_CLASSES_SQL),
    "build_country_panel": (jobs.build_country_panel, sql.COUNTRY_PANEL_SQL),
    "global_rate_all": (jobs.global_rate_all, sql.GLOBAL_RATE_ALL_SQL),
    "global_rate_balanced": (jobs.global_rate_balanced, sql.GLOBAL_RATE_BALANCED_SQL),
    "profitability_default_view": (jobs.profitability_default_view, sql.GLOBAL_RATE_BALANCED_SQL),
    "balanced_panel_members": (jobs.balanced_panel_members, sql.BALANCED_PANEL_MEMBERS_SQL),
    "balanced_panel_members_by_group": (jobs.balanced_panel_members_by_group,
                                        sql.BALANCED_PANEL_MEMBERS_BY_GROUP_SQL),
    "group_rate_all": (jobs.group_rate_all, sql.GROUP_RATE_ALL_SQL),
    "group_rate_balanced": (jobs.group_rate_balanced, sql.GROUP_RATE_BALANCED_SQL),
    "observation_counts_by_country": (jobs.observation_counts_by_country,
                                      sql.OBSERVATION_COUNTS_BY_COUNTRY_SQL),
    "rate_coverage_gaps": (jobs.rate_coverage_gaps, sql.RATE_COVERAGE_GAPS_SQL),
    "country_rate_series": (jobs.country_rate_series, sql.COUNTRY_RATE_SERIES_SQL),
    "country_list": (jobs.country_list, sql.COUNTRY_LIST_SQL),
    "income_group_list": (jobs.income_group_list, sql.INCOME_GROUP_LIST_SQL),
    "linear_trend_global": (jobs.linear_trend_global, sql.LINEAR_TREND_GLOBAL_SQL),
    "level_decomposition_global": (jobs.level_decomposition_global,
                                   sql.LEVEL_DECOMPOSITION_GLOBAL_SQL),
    "growth_decomposition_global": (jobs.growth_decomposition_global,
                                    sql.GROWTH_DECOMPOSITION_GLOBAL_SQL),
    "conversion_factor_comparison": (jobs.conversion_factor_comparison,
                                     sql.CONVERSION_FACTOR_COMPARISON_SQL),
    "country_rows_rejected": (jobs.country_rows_rejected, sql.COUNTRY_ROWS_REJECTED_SQL),
    "build_industry_panel": (jobs.build_industry_panel, sql.INDUSTRY_PANEL_SQL),
    "global_rate_from_industries": (jobs.global_rate_from_industries,
                                    sql.GLOBAL_RATE_FROM_INDUSTRIES_SQL),
    "country_rate_from_industries": (jobs.country_rate_from_industries,
                                     sql.COUNTRY_RATE_FROM_INDUSTRIES_SQL),
    "industry_global_rate": (jobs.industry_global_rate, sql.INDUSTRY_GLOBAL_RATE_SQL),
    "industry_country_series": (jobs.industry_country_series, sql.INDUSTRY_COUNTRY_SERIES_SQL),
    "industry_list": (jobs.industry_list, sql.INDUSTRY_LIST_SQL),
    "panel_coverage": (jobs.panel_coverage, sql.PANEL_COVERAGE_SQL),
    "global_rate_change_by_country": (jobs.global_rate_change_by_country,
                                      GLOBAL_RATE_CHANGE_BY_COUNTRY_SQL),
    "industry_rate_dispersion": (jobs.industry_rate_dispersion, INDUSTRY_RATE_DISPERSION_SQL),
    "global_rate_without_country": (jobs.global_rate_without_country, GLOBAL_RATE_WITHOUT_COUNTRY_SQL),
    "balanced_range_choices": (jobs.balanced_range_choices, BALANCED_RANGE_CHOICES_SQL),
    "panel_name_conflicts": (jobs.panel_name_conflicts, PANEL_NAME_CONFLICTS_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, tables, name):
    folder = os.path.join(data_root, tables)
    job, query = CASES[name]
    result = job(spark, folder)
    columns, want = duckdb_rows(folder, query)
    assert result.columns == columns
    got = [tuple(r) for r in result.collect()]
    assert_same_rows(got, want)
